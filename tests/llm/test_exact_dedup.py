"""Exact duplicates against a dictionary of whole texts."""

import hashlib
import re
import tracemalloc
from collections import defaultdict

import pytest
from odd_rows import odd_documents, pairs, stored_documents

from popstats.llm.exact_dedup import NODE_BYTES, OwnerTrie, common_length, exact_duplicates, one_spaced


def plain(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


@pytest.mark.parametrize("name,trie_bytes", [("stored", 64_000_000), ("odd", 64_000_000), ("odd", 50), ("stored", 20_000)])
def test_owners_equal_those_of_a_dictionary(spark, name, trie_bytes):
    df, rows = stored_documents(spark) if name == "stored" else (odd_documents(spark), None)
    rows = rows or pairs(df)
    groups = defaultdict(list)
    for doc, text in rows:
        groups[plain(text)].append(doc)
    want = []
    for text, docs in groups.items():
        keep = min((d for d in docs if d is not None), default=None)
        sha = hashlib.sha256(text.encode()).hexdigest()
        want += [(d, keep, len(docs), d == keep, sha) for d in docs]
    assert sorted(map(repr, map(tuple, exact_duplicates(df, trie_bytes).collect()))) == sorted(map(repr, want))


def test_trie_keeps_smallest_owner_and_counts():
    trie = OwnerTrie()
    rows = [(b"abc", 5), (b"ab", 4), (b"abd", None), (b"abc", 2), (b"", 9), (b"abd", 7), (b"x", 1), (b"", 3)]
    for text, owner in rows:
        trie.insert(text, owner, 1)
    assert list(trie.spill()) == [(b"", 3, 2), (b"ab", 4, 1), (b"abc", 2, 2), (b"abd", 7, 2), (b"x", 1, 1)]
    assert trie.bytes == 5 + 4 * NODE_BYTES
    assert [x[0] for x in trie.spill_largest()] == [b"ab", b"abc", b"abd"] and trie.bytes == 1 + NODE_BYTES


def test_memory_of_short_texts_is_counted():
    trie = OwnerTrie()
    tracemalloc.start()
    for i in range(30_000):
        trie.insert(b"%012d" % (i * 7919 % 1_000_003), i, 1)
    used = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert used / 2 < trie.bytes < used * 2


def test_common_length_and_spaces():
    for a, b in [(b"", b"a"), (b"aab", b"aac"), (b"abc", b"abcd"), (b"x", b"y"), (b"a" * 99 + b"b", b"a" * 100)]:
        assert common_length(a, b) == next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    for text in ["", " ", "\n\n", " a", "a\t", " a \r\n b ", "a\x1cb", "a\xa0"]:
        assert one_spaced(text.encode()) == plain(text).encode()


def test_empty_table(spark):
    assert exact_duplicates(odd_documents(spark).limit(0)).collect() == []
