"""Fingerprints and near-duplicate groups against a plain version that compares all pairs."""

import re

import numpy as np
import pytest
import xxhash
from odd_rows import odd_documents, pairs, stored_documents

from popstats.llm.simhash import links_within, linked_prints, near_duplicates, one_per_group
from popstats.operators.components import linked_groups


def plain_print(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def plain_roots(nodes, linked):
    """The smallest node reachable from each."""
    root = {x: x for x in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in linked:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {x: find(x) for x in nodes}


def expected(rows):
    prints = {}
    for doc, text in rows:
        prints.setdefault(plain_print(text), []).append(doc)
    keys = sorted(prints)
    roots = plain_roots(keys, [(a, b) for a in keys for b in keys if a < b and (a ^ b).bit_count() <= 4])
    smallest = {}
    for k, docs in prints.items():
        ids = [d for d in docs if d is not None]
        smallest[roots[k]] = min(ids + ([smallest[roots[k]]] if smallest.get(roots[k]) is not None else []), default=None)
    return sorted((repr(d), f"{k:016x}", smallest[roots[k]]) for k, docs in prints.items() for d in docs)


@pytest.mark.parametrize("name", ["stored", "odd"])
def test_groups_equal_a_comparison_of_all_pairs(spark, name):
    df, rows = stored_documents(spark) if name == "stored" else (odd_documents(spark), None)
    rows = rows or pairs(df)
    got = near_duplicates(df).collect()
    assert sorted((repr(r[0]), r[1], r[2]) for r in got) == expected(rows)


def test_one_document_of_each_group_stays_with_its_columns(spark):
    df = odd_documents(spark)
    kept = one_per_group(df)
    assert kept.columns == df.columns
    groups = {r["doc_id"]: r["component_id"] for r in near_duplicates(df).collect()}
    assert {r["doc_id"] for r in kept.collect()} == {d for d, c in groups.items() if d is None or d == c}


def test_large_buckets_dealt_over_tiles_lose_no_link(spark):
    rng = np.random.default_rng(5)
    base = rng.integers(-(2**63), 2**63, 12)
    flips = [0, *(1 << b for b in range(0, 60, 3))]
    values = sorted({int(np.int64(b) ^ np.int64(f)) for b in base for f in flips} | set(map(int, rng.integers(-(2**63), 2**63, 200))))
    df = spark.createDataFrame([(v,) for v in values], "print long")
    links = [(a, b) for i, a in enumerate(values) for b in values[i + 1 :] if ((a ^ b) & (2**64 - 1)).bit_count() <= 4]
    linked = {x for link in links for x in link}
    want = {x: r for x, r in plain_roots(values, links).items() if x in linked}
    for agreeing, rows in ((1, 3), (2, 3), (2, 4096), (3, 4096)):
        got = linked_groups(linked_prints(df, 4, agreeing, rows), "low", "high")
        assert {r["member"]: r["group"] for r in got.collect()} == want


def test_tiles_within_a_bucket_find_chains():
    values = np.array([0, 0b1111, 0b11111111, 2**40 - 1, 1 << 63], np.uint64)
    assert [(low, list(m)) for low, m in links_within(values, 4, tile=2)] == [(-(2**63), [0, 15, 255])]


def test_components_of_a_long_chain(spark):
    df = spark.range(1, 200).selectExpr("id as a", "id - 1 as b")
    assert {(r["member"], r["group"]) for r in linked_groups(df, "a", "b").collect()} == {(i, 0) for i in range(200)}


def test_empty_table(spark):
    assert near_duplicates(odd_documents(spark).limit(0)).collect() == []
