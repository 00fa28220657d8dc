"""Repeated passages against a dictionary of every window."""

import re

import numpy as np
import pytest
from odd_rows import odd_documents, pairs, stored_documents

from popstats.llm.repeated_passages import repeated_passages, word_codes


def plain(rows, length):
    """doc_id, words, removed words, kept text and removed passages of each row."""
    split = [(doc, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for doc, text in rows]
    owner = {}
    for doc, words in split:
        for i in range(len(words) - length + 1):
            window = tuple(words[i : i + length])
            if doc is not None:
                owner[window] = min(doc, owner.get(window, doc))
    out = []
    for doc, words in split:
        gone = set()
        for i in range(len(words) - length + 1):
            if doc is not None and owner[tuple(words[i : i + length])] < doc:
                gone.update(range(i, i + length))
        passages = [(i, next(j for j in range(i, len(words) + 1) if j not in gone)) for i in sorted(gone) if i - 1 not in gone]
        out.append((doc, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone), passages))
    return out


def found(df, **options):
    rows = repeated_passages(df, **options).collect()
    return [(r["doc_id"], r["n_words"], r["n_removed"], r["kept"], [(x["start"], x["end"]) for x in r["removed"]]) for r in rows]


SENTENCE = "a line that many pages of one site hold and that is longer than thirteen words in all"
PASSAGES = [
    SENTENCE, f"before it {SENTENCE} after it", f"{SENTENCE} {SENTENCE}", SENTENCE.replace(" ", "\n\t"), SENTENCE.upper(),
    " ".join(SENTENCE.split()[:13]), " ".join(SENTENCE.split()[:12]), "a " * 40, "a " * 13, "x\x00y " * 20, "ü ß " * 9,
]


@pytest.mark.parametrize("options", [{}, {"block_bytes": 300, "bucket_words": 7}, {"length": 1, "block_bytes": 50_000}])
def test_odd_rows(spark, options):
    df = odd_documents(spark, PASSAGES + PASSAGES[::-1])
    assert sorted(map(repr, found(df, **options))) == sorted(map(repr, plain(pairs(df), options.get("length", 13))))


def test_stored_documents(spark):
    df, rows = stored_documents(spark, "sf0.01")
    want = plain(rows, 13)
    assert sum(x[2] for x in want) > 1000
    assert sorted(map(repr, found(df.repartition(4), block_bytes=400_000))) == sorted(map(repr, want))


def test_no_documents_or_no_words(spark):
    df = odd_documents(spark)
    assert found(df.limit(0)) == []
    assert found(df.where("text is null")) == [(0, 0, 0, "", [])]


def test_equal_words_have_equal_codes():
    text = b"one two one three two one "
    letters = np.frombuffer(text, np.uint8)
    ends = np.flatnonzero(letters == 32)
    codes = word_codes(letters, np.concatenate([[0], ends[:-1] + 1]), ends).tolist()
    assert [codes.index(c) for c in codes] == [0, 1, 0, 3, 1, 0]
