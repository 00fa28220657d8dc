"""Aligned tokens against whole texts encoded at once and every pair counted in a dictionary."""

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from odd_rows import odd_documents, pairs, stored_documents
from tokenizers import Tokenizer

from popstats.llm.token_alignment import BYTE_LEVEL, PIECES, PerfectHash, aligned_tokens, byte_of_sign

# Made-up texts with every kind of white space and with signs that one tokenizer reads as white space.
SPACES = ["a  b", " a", "\na b\n", "a \n b", "a\tb c", "x\r\ny", "x▁y z", "a b c", "　a", "a\n\nb", "it's <s> </s> <unk>", "\x1c a"]


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, BYTE_LEVEL))
    a.encode_special_tokens = True
    return a, sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, PIECES))


def plain_groups(text, a, b):
    """Groups of (ids of a, ids of b), or none."""
    if not text:
        return []
    signs = byte_of_sign()
    ids_a, ids_b = a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text)
    tokens_a = [bytes(signs[c] for c in a.id_to_token(i)) for i in ids_a]
    tokens_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
    if not b"".join(tokens_a) == b"".join(tokens_b) == f" {text}".encode():
        return []
    ends_a, ends_b = (np.cumsum(list(map(len, t))).tolist() for t in (tokens_a, tokens_b))
    groups, i, k = [], 0, 0
    for end in sorted(set(ends_a) & set(ends_b)):
        j, m = ends_a.index(end, i) + 1, ends_b.index(end, k) + 1
        groups.append((ids_a[i:j], ids_b[k:m]))
        i, k = j, m
    return groups


def plain(rows, a, b):
    docs = [(doc, plain_groups(text, a, b)) for doc, text in rows]
    linked = [[(x, y) for xs, ys in groups for x in xs for y in ys] for _, groups in docs]
    counts = Counter(pair for links in linked for pair in set(links))
    most = defaultdict(int)
    for (x, _), n in counts.items():
        most[x] = max(most[x], n)
    out = []
    for (doc, groups), links in zip(docs, linked):
        text = ";".join(f"{','.join(map(str, xs))}|{','.join(map(str, ys))}" for xs, ys in groups)
        out.append((
            doc, sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups), len(links),
            sum(counts[p] == most[p[0]] for p in links), sum(counts[p] for p in links),
            hashlib.sha256(text.encode()).hexdigest() if groups else "",
        ))
    return out


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_documents(spark, tokenizers, name):
    if name == "odd":
        df = odd_documents(spark, SPACES).where("length(text) < 10000 or text is null")
        rows = pairs(df)
    else:
        df, rows = stored_documents(spark, name)
    got = [tuple(r) for r in aligned_tokens(df).collect()]
    assert sorted(map(repr, got)) == sorted(map(repr, plain(rows, *tokenizers)))


def test_no_documents(spark):
    df = odd_documents(spark)
    assert aligned_tokens(df.limit(0)).collect() == []
    assert [tuple(r) for r in aligned_tokens(df.where("text is null")).collect()] == [(0, 0, 0, 0, 0, 0, 0, "")]


def test_perfect_hash_numbers_every_key_once():
    rng = np.random.default_rng(2)
    for n in (0, 1, 2, 100, 50_000):
        keys = np.unique(rng.integers(0, 1 << 40, n))
        number = PerfectHash.of(keys)
        assert sorted(number(keys).tolist()) == list(range(len(keys)))
        assert len(number(keys + 1)) == len(keys)
        assert sum(64 * len(x) for x in number.levels) <= 6 * len(keys) + 64 * len(number.levels)
