"""Linked groups, name matching and distances against plain comparisons of all pairs."""

import itertools
import math
import os
import random

import numpy as np

from popstats.analyses.nearby import population_within, sums_within
from popstats.analyses.tracts import tract_comparable_groups
from popstats.operators.components import linked_groups
from popstats.sources.tables import read_table


def plain_groups(pairs):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in pairs:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {x: find(x) for x in root}


def test_linked_groups(spark):
    rng = random.Random(5)
    pairs = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)]
    pairs += [(1000 + i, 1001 + i) for i in range(60)] + [(2000, 2001 + i) for i in range(40)] + [(7, 7), (9999, 9999)]
    df = spark.createDataFrame([*pairs, (5, None), (None, None)], "a long, b long")
    rows = linked_groups(df, "a", "b").collect()
    assert len(rows) == len({r["member"] for r in rows})
    assert {r["member"]: r["group"] for r in rows} == plain_groups(pairs)
    assert linked_groups(df.limit(0), "a", "b").collect() == []


def test_tract_groups_cover_the_same_ground(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    overlaps = read_table(spark, root, "tract_relationship")
    pairs = [(f"a{r['GEOID_TRACT_10']}", f"b{r['GEOID_TRACT_20']}") for r in overlaps.collect()]
    want = {}
    for tract, group in plain_groups(pairs).items():
        want.setdefault(group, []).append(tract)
    rows = tract_comparable_groups(read_table(spark, root, "area_counts"), overlaps).collect()
    got = sorted([*(f"a{t}" for t in r["tracts_2010"]), *(f"b{t}" for t in r["tracts_2020"])] for r in rows)
    assert got == sorted(sorted(x) for x in want.values())
    area = read_table(spark, root, "area_counts").where("SUMLEV = '140'").dropDuplicates(["YEAR", "STUSAB", "LOGRECNO"])
    people = {}
    for r in area.collect():
        tract = (r["YEAR"], f"{r['STATE']}{r['COUNTY']}{r['TRACT']}")
        people[tract] = people.get(tract, 0) + (r["POP100"] or 0)
    for r in rows:
        assert r["group_id"] == min(r["tracts_2020"])
        for year in (2010, 2020):
            assert (r[f"pop_{year}"] or 0) == sum(people.get((year, t), 0) for t in r[f"tracts_{year}"])


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            above, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, above + (x != y))
    return row[-1]


def test_sums_within_reach_of_a_crowd():
    rng = np.random.default_rng(4)
    crowd = np.stack([rng.uniform(0.7, 0.71, 3000), rng.uniform(-0.01, 0.01, 3000)])
    globe = np.stack([np.arcsin(rng.uniform(-1, 1, 3000)), rng.uniform(-np.pi, np.pi, 3000)])
    for points, reaches in ((crowd, (0.0005, 0.004, 0.1)), (globe, (0.05, 1.0, 2.5, 3.2))):
        values = np.stack([np.ones(3000, int), rng.integers(0, 100, 3000)], axis=1)
        here = points[:, :300]
        apart = np.sin((here[0][:, None] - points[0]) / 2) ** 2
        apart += np.cos(here[0])[:, None] * np.cos(points[0]) * np.sin((here[1][:, None] - points[1]) / 2) ** 2
        for reach in reaches:
            near = 2 * np.arcsin(np.sqrt(np.minimum(apart, 1))) <= reach
            assert (sums_within(reach, here, points, values) == near @ values).all()


def test_population_within_a_distance(spark):
    rng = random.Random(8)
    places = [(rng.uniform(-89.9, 89.9), rng.uniform(-180, 180)) for _ in range(100)]
    places += [(rng.uniform(40, 41), rng.uniform(-100, -99)) for _ in range(100)]
    places += [(89.95, x) for x in (0.0, 90.0, -179.0)] + [(0.1, 179.95), (0.1, -179.95), (0.1, -179.95)]
    areas = [(str(i), rng.randrange(1000), lat, lon) for i, (lat, lon) in enumerate(places)]

    def unit(lat, lon):
        lat, lon = math.radians(lat), math.radians(lon)
        return math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)

    def km(a, b):
        return 2 * 6371 * math.asin(min(1, math.dist(unit(*a), unit(*b)) / 2))

    df = spark.createDataFrame(areas, "area string, population long, latitude double, longitude double")
    got = {r["area"]: (r["areas_nearby"], r["population_nearby"]) for r in population_within(df, 50).collect()}
    for name, _, *here in areas:
        near = [people for _, people, *there in areas if km(here, there) <= 50]
        assert got[name] == (len(near), sum(near))
