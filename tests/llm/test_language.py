"""Suffix automata against substring search, and accuracy on held-out documents."""

import re
import zlib

from odd_rows import odd_documents, pairs, stored_documents

from popstats.llm.language import SuffixAutomaton, identify, phrases, training_words, with_language


def test_phrases_are_longest_matches():
    training = " abracadabra abba banana"

    def plain(word):
        count = 0
        while word:
            n = next((n for n in range(len(word), 0, -1) if word[:n] in training), 1)
            word, count = word[n:], count + 1
        return count

    start = SuffixAutomaton(training).linked()
    for word in [" abba", " bab", "cadabranana", "zz", " ", "azb", "anazan", "é", "racadabba"]:
        assert phrases(start, word) == plain(word), word


def test_held_out_accuracy(spark):
    df, _ = stored_documents(spark, "sf0.01")
    truth = {r["doc_id"]: r["lang"] for r in df.select("doc_id", "lang").collect()}
    got = identify(df).collect()
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2) and 0 <= r["score"] <= 1 for r in got)
    held = [r for r in got if r["held_out"]]
    assert len(got) == len(truth) and len(held) > 100
    assert sum(truth[r["doc_id"]] == r["lang_pred"] for r in held) / len(held) > 0.98


def test_texts_without_letters_are_undetermined(spark):
    df = odd_documents(spark)
    got = {r["doc_id"]: r["lang_pred"] for r in identify(df).collect()}
    for doc, text in pairs(df):
        assert (got[doc] == "und") == (not re.search(r"[^\W\d_]", text or ""))
        assert got[doc] in ("und", "en", "fr")
    kept = with_language(df)
    assert kept.columns == df.columns
    assert {d for d, _ in pairs(kept)} == {d for d, lang in got.items() if d is None or lang != "und"}


def test_only_wanted_languages_stay(spark):
    rows = [(i, "the old house by the sea" if i % 2 else "la maison près du fleuve", "en" if i % 2 else "fr") for i in range(40)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r["lang"] for r in with_language(df, ["fr"]).collect()} == {"fr"}
    assert with_language(df).count() == 40


def test_sampled_texts_are_read_whole(spark):
    rows = [(i, "a " * 30 + "end", "en") for i in range(3)] + [(3, "short", "en"), (4, "b " * 30 + "fin", "fr")]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert training_words(df, 1, 20) == {"en": " short", "fr": " b fin"}
    assert set(training_words(df, 2, 20)["en"].split()) == {"short", "a", "end"}


def test_no_labels_and_empty_table(spark):
    df = spark.createDataFrame([(1, "hello", None)], "doc_id long, text string, lang string")
    assert [r["lang_pred"] for r in identify(df).collect()] == ["und"]
    assert identify(df.limit(0)).collect() == []
