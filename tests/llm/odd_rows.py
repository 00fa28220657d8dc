"""Small document tables for the tests; all texts are made up."""

import os

import pyarrow.parquet as pq

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, component_id string, print int"

LONG = " ".join(f"word{i % 977} of{i % 31}" for i in range(60_000))

TEXTS = [
    None, "", "   \n\t ", "one", "One  ONE\none", " one", "one ", "a b c d", "A B C D", "a b c d e", "a b c d e f g h",
    "ça été déjà vu", "ΑΣ ΣΑΣ ß İ ﬁ", "x" * 5000, "123 456 --- 789", "a\x00b \x1c c\x85d", "<|endoftext|> it's we'll",
    "漢字 かな 한국어", "é ́x", LONG, LONG + " end", "the same text again", "the same text again",
]


def odd_documents(spark, extra=()):
    """Nulls, empty and long texts, repeated rows and ids, and extra columns with names the operators use themselves."""
    rows = [(i, t, [None, "en", "fr"][i % 3], [None, "b", "a"][i % 3], 0, 9, "x", 1) for i, t in enumerate(TEXTS)]
    rows += [(None, "no id", None, None, None, None, None, None), (3, "one", "en", "b", 0, 9, "x", 1)]
    rows += [(1000 + i, t, "en", "b", 0, 9, "x", 1) for i, t in enumerate(extra)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def stored_documents(spark, name="sf0.001"):
    """The documents of a stored folder as a DataFrame and as (doc_id, text) pairs."""
    path = os.path.join(os.environ["TEST_DATA_DIR"], name, "documents.parquet")
    table = pq.read_table(path, columns=["doc_id", "text"]).to_pydict()
    return spark.read.parquet(path), list(zip(table["doc_id"], table["text"]))


def pairs(df):
    return [(r["doc_id"], r["text"]) for r in df.select("doc_id", "text").collect()]
