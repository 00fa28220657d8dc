"""The mix against targets worked out step by step."""

import re
from collections import defaultdict

import pytest
from odd_rows import odd_documents, pairs, stored_documents

from popstats.llm.mixing import mixed, mixture


def targets(sizes):
    """Hand out the whole, fix the sources over their limit, and share the excess among the others again."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    rest, share, fixed = set(names), 1.5 * sum(sizes.values()), {}
    while True:
        unit = share / (sum(weight[s] for s in rest) or 1)
        over = {s for s in rest if weight[s] * unit > 2 * sizes[s]}
        if not over:
            return fixed | {s: weight[s] * unit for s in rest}
        fixed |= {s: 2.0 * sizes[s] for s in over}
        share -= sum(2 * sizes[s] for s in over)
        rest -= over


@pytest.mark.parametrize("name", ["stored", "odd"])
def test_taken_words_meet_the_targets(spark, name):
    df = stored_documents(spark)[0] if name == "stored" else odd_documents(spark).where("doc_id IS NULL OR doc_id <> 3")
    sources, sizes, largest = {}, defaultdict(int), defaultdict(int)
    for r in df.select("doc_id", "source", "text").collect():
        n = len(re.findall(r"[^\x20\x09-\x0D]+", r["text"] or ""))
        sources[r["doc_id"]] = r["source"]
        sizes[r["source"]] += n
        largest[r["source"]] = max(largest[r["source"]], n)
    want, taken, got = targets(sizes), defaultdict(int), mixture(df).collect()
    assert len(got) == df.count()
    for r in got:
        source = sources[r["doc_id"]]
        assert r["source_size"] == sizes[source] and r["target"] == pytest.approx(want[source])
        assert r["taken"] == r["copies"] * r["size"] and 0 <= r["copies"] <= 2
        taken[source] += r["taken"]
    for source, words in taken.items():
        assert abs(words - want[source]) <= 2 * largest[source]
    assert sorted(map(repr, got)) == sorted(map(repr, mixture(df.repartition(5)).collect()))


def test_copies_are_rows_of_the_mix(spark):
    df, _ = stored_documents(spark)
    copies = {r["doc_id"]: r["copies"] for r in mixture(df).collect() if r["copies"]}
    got = mixed(df)
    assert got.columns == df.columns
    assert {r["doc_id"]: r["count"] for r in got.groupBy("doc_id").count().collect()} == copies


def test_rows_without_an_id_and_with_a_repeated_id_are_mixed(spark):
    rows = [(None, "a b", "s"), (1, "a b", "s"), (1, "a b", "s"), (2, "a b", "s")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    copies = {}
    for r in mixture(df).collect():
        copies[r["doc_id"]] = max(copies.get(r["doc_id"], 0), r["copies"])
    taken = [r["doc_id"] for r in mixed(df).collect()]
    assert {d: taken.count(d) for d in copies} == {d: n * (2 if d == 1 else 1) for d, n in copies.items()}


def test_sources_without_words_and_empty_table(spark):
    df = spark.createDataFrame([(1, None, "a"), (2, " ", None)], "doc_id long, text string, source string")
    assert [(r["target"], r["taken"]) for r in mixture(df).collect()] == [(0.0, 0)] * 2
    assert mixture(df.limit(0)).collect() == []
    assert pairs(mixed(df)) == []
