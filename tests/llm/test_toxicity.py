"""Restoring disguised words, and accuracy on held-out documents. Insults and disguises are made up for the tests."""

import os
import zlib

import numpy as np
from odd_rows import odd_documents, stored_documents

from popstats.llm.common import WordMemo
from popstats.llm.toxicity import BUCKETS, Channel, ToxicityModel, bucket, letter_counts, spaced_words, toxicity

CORPUS = "the idiot said that a clown was stupid and the good old table is in the garden " * 50


def counts_of(spark, text):
    return letter_counts(spark.createDataFrame([(text,), (None,)], "text string"))


def test_channel_restores_disguised_words(spark):
    channel = Channel(counts_of(spark, CORPUS))
    for disguised, plain in {
        "1d10t": "idiot", "i.d.i.o.t": "idiot", "idiooot": "idiot", "(clown)": "clown", "st*upid": "stupid", "cl0wn!": "clown",
        "$tup1d": "stupid", "good": "good", "garden,": "garden", "2024": "", "": "", "...": "",
    }.items():
        assert channel.restore(disguised) == plain, disguised


def test_doubled_letters_and_parted_words(spark):
    channel = Channel(counts_of(spark, CORPUS + "a moron called us at noon " * 50))
    for disguised, plain in {"stuupid": "stupid", "mooron": "moron", "iddiot": "idiot", "good": "good", "noon": "noon", "called": "called"}.items():
        assert channel.restore(disguised) == plain, disguised
    clean = [f"the good old table number {i} is in the garden".encode() for i in range(60)]
    rude = [f"the {w} said that you are number {i}".encode() for i in range(10) for w in ("idiot", "stupid")]
    model = ToxicityModel(clean + rude, [0] * 60 + [1] * 20, channel)
    memo = WordMemo(model.evidence)
    for text in (b"you stuupid", b"you st upid", b"you id iot", b"you 1d iot", b"you st up id"):
        assert model.score(text, memo) > 0.5, text
    assert model.parted(b"the idiot is in a table".split()) == [] == model.parted(b"i d i o t".split())


def test_spaced_words():
    assert spaced_words("a i d i o t is é t é x y".encode().split()) == [b"aidiot", "étéxy".encode()]
    assert spaced_words(b"a b cd e".split()) == []


def test_letter_counts_cover_all_texts(spark):
    df = spark.createDataFrame([("xab AB",)] * 30, "text string").repartition(7)
    counts = letter_counts(df)
    assert len(counts) == BUCKETS
    assert counts[bucket(*map(ord, "ab "))] == 60 and counts[bucket(ord("x"), ord("a"), ord("b"))] == 30


def test_disguised_insults_are_scored_like_plain_ones():
    clean = [f"the good old table number {i} is in the garden".encode() for i in range(60)]
    rude = [f"the {w} said that you are number {i}".encode() for i in range(10) for w in ("idiot", "clown")]
    channel = Channel(np.ones(BUCKETS))
    channel.restore = lambda w: {"1d10t": "idiot"}.get(w, w)
    model = ToxicityModel(clean + rude, [0] * 60 + [1] * 20, channel)
    memo = WordMemo(model.evidence)
    assert model.score(b"you 1d10t", memo) > 0.5 > model.score(b"the table is in the garden", memo)


def test_held_out_documents(spark):
    df, rows = stored_documents(spark, "sf0.1")
    labels = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "labels.parquet"))
    truth = {r["doc_id"]: r["toxic"] for r in labels.collect()}
    got = toxicity(df, labels).collect()
    assert len(got) == len(rows)
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0) for r in got)
    held = [(truth[r["doc_id"]], r["predicted"]) for r in got if r["held_out"] and r["doc_id"] in truth]
    rude = [p for t, p in held if t == 1]
    clean = [p for t, p in held if t == 0]
    assert sum(rude) / len(rude) > 0.85 and sum(clean) / len(clean) < 0.02


def test_odd_and_empty_tables(spark):
    df = odd_documents(spark)
    labels = spark.createDataFrame([(5, 1), (5, 1), (6, None), (7, 0), (None, 1)], "doc_id long, toxic int")
    got = toxicity(df, labels).collect()
    assert len(got) == df.count() and all(0 <= r["score"] <= 1 and r["held_out"] is not None for r in got)
    assert {r["score"] for r in toxicity(df, labels.limit(0)).collect()} == {0.5}
    assert toxicity(df.limit(0), labels).collect() == []
