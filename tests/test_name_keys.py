"""County name keys ignore case, accents, punctuation and the kind word."""

import random

from pyspark.sql import functions as F

from popstats.plans.validation import ACCENTED, UNACCENTED, normalized_name

SUFFIXES = ["", " County", " PARISH", " Borough", " Census Area", " city"]


def random_names(seed: int, n: int) -> list[str]:
    rnd = random.Random(seed)
    letters = "abcdefghijklmnopqrstuvwxyz" + ACCENTED
    names = []
    for _ in range(n):
        words = ["".join(rnd.choice(letters) for _ in range(rnd.randint(1, 8))) for _ in range(rnd.randint(1, 3))]
        sep = rnd.choice([" ", "-", ". ", "  "])
        names.append(sep.join(words) + rnd.choice(SUFFIXES))
    return names


def test_keys_ignore_case_and_accents(spark):
    plain = str.maketrans(ACCENTED, UNACCENTED)
    names = random_names(11, 300)
    rows = [(x, x.upper(), x.translate(plain), x.replace("-", " ")) for x in names]
    df = spark.createDataFrame(rows, "name string, upper string, plain string, spaced string")
    keys = df.select(*[normalized_name(F.col(c)).alias(c) for c in df.columns]).collect()
    for r in keys:
        assert r["name"] == r["upper"] == r["plain"] == r["spaced"], r
        assert r["name"] == r["name"].strip() and "  " not in r["name"]


def test_kind_word_is_removed_only_at_the_end(spark):
    df = spark.createDataFrame(
        [("Lake County",), ("County Line",), ("Doña Ana County",), ("Valdez-Cordova Census Area",), ("Þórsæ Borough",)], "n string"
    )
    got = [r[0] for r in df.select(normalized_name(F.col("n"))).collect()]
    assert got == ["lake", "county line", "dona ana", "valdez cordova", "thorsae"]
