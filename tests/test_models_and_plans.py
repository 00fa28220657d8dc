"""The growth model against numpy, adjusted counts against their totals, and district plans against plain cuts."""

import random

import numpy as np
import pytest

from popstats.analyses.adjustment import adjusted_counts, dealt_units
from popstats.analyses.apportionment import district_plan
from popstats.analyses.growth_model import least_squares

FACTORS = ("a", "b")


def model(spark, rows):
    df = spark.createDataFrame([(float(a), float(b), None if y is None else float(y)) for a, b, y in rows], "a double, b double, y double")
    return {r["term"]: tuple(r)[1:] for r in least_squares(df, "y", FACTORS).collect()}


def test_least_squares_equals_numpy(spark):
    rng = np.random.default_rng(4)
    x = np.column_stack([np.ones(200), rng.normal(1e6, 3, 200), rng.normal(0, 1e-3, 200)])
    y = x @ [3, 0.5, 2000] + rng.normal(0, 1, 200)
    got = model(spark, [*zip(x[:, 1], x[:, 2], y), (1, 1, None)])
    centred = x - [0, 1e6, 0]
    found, rest, *_ = np.linalg.lstsq(centred, y, rcond=None)
    errors = np.sqrt(np.diag(np.linalg.inv(centred.T @ centred)) * rest[0] / 197)
    for i, term in enumerate(["a", "b"], 1):
        assert got[term][:2] == pytest.approx((found[i], errors[i]), rel=1e-6)
        assert got[term][2] == pytest.approx(1 - rest[0] / ((y - y.mean()) ** 2).sum())
    assert got["intercept"][0] == pytest.approx(found[0] - 1e6 * found[1], rel=1e-6)


def test_models_without_an_answer(spark):
    rows = [(1, 2, 3), (2, 1, 4), (5, 5, 1), (3, 9, 2)]
    assert set(model(spark, rows[:3]).values()) == {(None, None, None, 3)}
    assert set(model(spark, [(a, 2 * a, y) for a, _, y in rows]).values()) == {(None, None, None, 4)}
    assert set(model(spark, [(a, 7, y) for a, _, y in rows]).values()) == {(None, None, None, 4)}
    constant = model(spark, [(a, b, 5) for a, b, _ in rows])
    assert constant["intercept"][0] == pytest.approx(5) and constant["a"][2] is None


@pytest.mark.parametrize("seed", range(3))
def test_adjusted_counts_keep_both_kinds_of_totals(spark, seed):
    rng = random.Random(seed)
    groups = ["white", "black", "asian", "other"]
    counts = [(f"{i % 2}", f"t{i}", *(rng.choice([0, 0, 1, 3, 40, 900]) for _ in groups)) for i in range(60)]
    totals = []
    for state in "01":
        sums = [0] * len(groups)
        for row in counts:
            if row[0] == state:
                cells = list(row[2:])
                if cells[0] and cells[3]:
                    moved = (cells[0] + 9) // 10
                    cells[0], cells[3] = cells[0] - moved, cells[3] + moved
                sums = [a + b for a, b in zip(sums, cells)]
        totals.append((state, *sums))
    schema = ", ".join(f"{g} long" for g in groups)
    areas = spark.createDataFrame(counts, f"state string, area string, {schema}")
    rows = adjusted_counts(areas, spark.createDataFrame(totals, f"state string, {schema}"), groups).collect()
    got = {(r["area"], r["race_group"]): r for r in rows}
    assert len(got) == len(rows) == len(counts) * len(groups)
    factors = {}
    for state, area, *cells in counts:
        mine = [got[area, g] for g in groups]
        assert [r["count"] for r in mine] == cells
        assert sum(r["adjusted"] for r in mine) == sum(cells)
        assert sum(r["fitted"] for r in mine) == pytest.approx(sum(cells))
        for r in mine:
            assert r["adjusted"] >= 0 and abs(r["adjusted"] - r["fitted"]) < 2 and (r["count"] or not r["adjusted"])
        # The cells of an area differ from its counts by the factors of its state's groups only.
        scaled = {g: r["fitted"] / r["count"] for g, r in zip(groups, mine) if r["count"]}
        for g in scaled:
            for h in scaled:
                assert factors.setdefault((state, g, h), scaled[g] / scaled[h]) == pytest.approx(scaled[g] / scaled[h], rel=1e-6)
    for state, *sums in totals:
        for g, total in zip(groups, sums):
            mine = [r for (area, group), r in got.items() if group == g and int(area[1:]) % 2 == int(state)]
            assert sum(r["adjusted"] for r in mine) == total
            assert sum(r["fitted"] for r in mine) == pytest.approx(total, abs=1e-6)


def test_totals_without_a_table_are_refused(spark):
    areas = spark.createDataFrame([("0", "a", 5, 0), ("0", "b", 0, 5)], "state string, area string, x long, y long")
    with pytest.raises(ValueError):
        adjusted_counts(areas, spark.createDataFrame([("0", 6, 4)], "state string, x long, y long"), ["x", "y"])


def test_units_move_out_of_the_way():
    # The first kind fills the group that the second one needs.
    given = dealt_units({(0b11, 1): 5, (0b01, 1): 5}, [5, 5])
    assert given == {(0b11, 1): [0, 5], (0b01, 1): [5, 0]}
    with pytest.raises(ValueError):
        dealt_units({(0b01, 1): 5}, [4, 1])


def plain_plan(tracts, districts):
    out = {}

    def cut(part, first, due, axis):
        if due == 1:
            out.update({t[0]: first for t in part})
            return
        half, before, total, sides = due // 2, 0, sum(t[1] for t in part), ([], [])
        for t in sorted(part, key=lambda t: (t[2 + axis], t[0])):
            sides[not (before + t[1] / 2) * due < total * half].append(t)
            before += t[1]
        cut(sides[0], first, half, 1 - axis)
        cut(sides[1], first + half, due - half, 1 - axis)

    cut(tracts, 1, districts, 0)
    return out


@pytest.mark.parametrize("districts", [1, 2, 7, 12])
def test_district_plan(spark, districts):
    rng = random.Random(districts)
    tracts = [(f"t{i:03d}", rng.choice([0, 5, 40, 41]), rng.randrange(9), rng.randrange(9)) for i in range(90)]
    rows = [(s, *t) for s, part in (("01", tracts[:60]), ("02", tracts[60:88]), ("03", tracts[88:])) for t in part]
    got = district_plan(spark.createDataFrame(rows, "state string, tract string, population long, east long, north long"), districts)
    want = {s: plain_plan([t[1:] for t in rows if t[0] == s], districts) for s in ("01", "02", "03")}
    for r in got.collect():
        assert r["district"] == want[r["state"]][r["tract"]]
        same = [t[2] for t in rows if t[0] == r["state"] and want[t[0]][t[1]] == r["district"]]
        assert r["district_population"] == sum(same)
    assert got.count() == len(rows)
