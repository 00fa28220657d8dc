"""Benchmark passages against a search at every position."""

import hashlib
import os
import re

import pytest
from odd_rows import TEXTS, odd_documents, pairs, stored_documents

from popstats.llm.decontamination import contamination, without_benchmark


def words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def expected(rows, items):
    windows = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[i : i + 10]), set()).add(str(item))
    lengths = {len(w) for w in windows}
    out = []
    for doc, text in rows:
        w, hit, found = words(text), set(), set()
        for n in lengths:
            for i in range(len(w) - n + 1):
                if items := windows.get(tuple(w[i : i + n])):
                    hit.update(range(i, i + n))
                    found |= items
        sha = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        out.append((doc, len(w), len(hit), len(found), sha, bool(hit)))
    return sorted(map(repr, out))


@pytest.mark.parametrize("block_bytes", [1_000_000, 900])
def test_stored_documents(spark, block_bytes):
    df, rows = stored_documents(spark)
    benchmark = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "benchmark.parquet"))
    got = contamination(df, benchmark, block_bytes=block_bytes).collect()
    assert sorted(map(repr, map(tuple, got))) == expected(rows, [(r["item_id"], r["text"]) for r in benchmark.collect()])
    assert any(r["contaminated"] for r in got)


@pytest.mark.parametrize("block_bytes", [1_000_000, 1])
def test_odd_documents_and_items(spark, block_bytes):
    df = odd_documents(spark)
    items = [(1, None), (2, ""), (3, "one"), (4, "C, d"), (4, "C, d"), (10, TEXTS[10]), (5, "same text"), (6, TEXTS[19][900:1200])]
    items += [(7, "a b c d e f g h a b c d"), (8, "déjà vu"), (9, "...")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = contamination(df, benchmark, block_bytes=block_bytes).collect()
    assert sorted(map(repr, map(tuple, got))) == expected(pairs(df), items)
    kept = without_benchmark(df, benchmark)
    assert kept.columns == df.columns
    hit = {r["doc_id"] for r in got if r["contaminated"]}
    assert {d for d, _ in pairs(kept)} == {d for d, _ in pairs(df)} - hit


def test_empty_tables(spark):
    df = odd_documents(spark)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert not any(r["contaminated"] for r in contamination(df, benchmark).collect())
    assert contamination(df.limit(0), benchmark).collect() == []
