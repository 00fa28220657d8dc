"""Clusters against plain k-means over whole numbers."""

import hashlib
import math
import os

import numpy as np
import pytest

from popstats.llm.clustering import Bisectors, clusters, clusters_job

SCHEMA = "vec_id long, embedding array<float>, label int, cluster string, distance double"


def plain(rows, k, rounds, size):
    """vec_id, cluster and distance of each kept row, and the final centroids."""
    kept = [
        (i, [math.floor(1024 * x) for x in e])
        for i, e in rows
        if e is not None and len(e) == size and all(x is not None and math.isfinite(x) for x in e)
    ]
    order = sorted(kept, key=lambda r: (r[0] is None, hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        centroids = [[sum(x) // len(groups[n]) for x in zip(*groups[n])] if n in groups else c for n, c in enumerate(centroids)]
    return [(i, nearest(v)[1], nearest(v)[0]) for i, v in kept], centroids


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_stored_embeddings(spark, data_dir, name):
    root = os.path.join(data_dir, name)
    rows = [(r["vec_id"], r["embedding"]) for r in spark.read.parquet(f"{root}/embeddings.parquet").collect()]
    want, centroids = plain(rows, 8, 10, 64)
    got = clusters_job(spark, root).collect()
    assert sorted((r["vec_id"], r["cluster"], r["distance"]) for r in got) == sorted(want)
    for r in got:
        assert r["centroid_sha256"] == hashlib.sha256(",".join(map(str, centroids[r["cluster"]])).encode()).hexdigest()
        assert r["cluster_inertia"] == sum(d for _, c, d in want if c == r["cluster"])
        assert r["inertia"] == sum(d for _, _, d in want)


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.0, 0.0]), (1, [0.0, 0.0]), (None, [1.0, 1.0]), (2, [-1.0, 0.5]), (3, None), (4, []), (5, [1.0]),
            (6, [1.0, None]), (7, [nan, 0.0]), (8, [0.0, -inf]), (9, [1e-9, -1e-9]), (10, [0.5, 0.5]), (11, [0.0, 0.0])]
    df = spark.createDataFrame([(i, e, 0, "x", 0.5) for i, e in rows], SCHEMA).repartition(3)
    for k in (1, 3, 20):
        want, _ = plain(rows, k, 4, 2)
        got = [(r["vec_id"], r["cluster"], r["distance"]) for r in clusters(df, k=k, rounds=4, size=2).collect()]
        assert sorted(map(repr, got)) == sorted(map(repr, want))
    assert clusters(df.limit(0)).collect() == []


def test_huge_components_stay_within_a_long(spark):
    df = spark.createDataFrame([(1, [3e38, -3e38], 0, "", 0.0), (2, [0.0, 0.0], 0, "", 0.0)], SCHEMA)
    assert all(r["distance"] >= 0 for r in clusters(df, k=1, rounds=1, size=2).collect())


def test_tournament_finds_the_nearest_and_prefers_smaller_numbers():
    rng = np.random.default_rng(1)
    for _ in range(50):
        centroids = rng.integers(-3, 4, (6, 3))
        vectors = rng.integers(-4, 5, (40, 3))
        distances = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
        assert (Bisectors(centroids).nearest(vectors) == distances.argmin(axis=1)).all()
