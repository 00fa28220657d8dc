"""Housing and urban shares on small built tables."""

from popstats.analyses import housing


def test_urban_share_tells_unknown_from_absent_parts(spark):
    # State, part, population: QA has no rural part, QB a rural part of unknown population.
    rows = [("QA", 1, "U", 10), ("QB", 1, "U", 10), ("QB", 2, "R", None), ("QC", 1, "U", 1), ("QC", 2, "R", 3)]
    area = spark.createDataFrame(
        [(2020, state, "085", *rest) for state, *rest in rows],
        "YEAR int, STUSAB string, SUMLEV string, LOGRECNO long, UR string, POP100 long",
    )
    got = {r["stusab"]: r["urban_share"] for r in housing.state_urbanization_change(area).collect()}
    assert got == {"QA": 1.0, "QB": None, "QC": 0.25}
