"""Personal data against plain patterns. Addresses and numbers are made up for the tests."""

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from odd_rows import odd_documents, pairs, stored_documents

from popstats.llm.personal_data import FILTER_BUCKETS, passing, personal_data, personal_spans, picked, sanitise, words_near

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else (d * 2 if d < 5 else d * 2 - 9)
    return total % 10 == 0


def plain_spans(text):
    found = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if (
                kind == "email"
                or (kind == "ip" and all(int(x) <= 255 for x in m[0].split(".")))
                or (kind == "card" and 16 <= len(digits) <= 19 and luhn(digits))
                or (kind == "phone" and 8 <= len(digits) <= 15)
            ):
                found.append((kind, *m.span()))
    return found


ODD = [
    "a@b.c_d@e.f x@y z@@w.de @a.b a@b-.c.", "1.2.3.4.5.6.7.8 256.1.1.1 001.02.3.0004 1.2.3", "4111 1111 1111 1111-1",
    "4111111111111111 +1 (212) 555-0100, ++49 30 1234567)", "+1 ((((( 5", "é +44 20 7946 0958", "9" * 3000, "a" * 3000 + "@",
]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(["a", "@", ".", "1", "25", "4111111111111111", "-", " ", "+", "(", "é", "_", "300"]), max_size=25).map("".join))
def test_spans_equal_the_plain_patterns(text):
    assert personal_spans(text) == plain_spans(text)


@pytest.mark.parametrize("name", ["stored", "odd"])
def test_documents(spark, name):
    df, rows = stored_documents(spark) if name == "stored" else (odd_documents(spark, ODD), None)
    want = []
    for doc, text in rows or pairs(df):
        spans = plain_spans(text)
        joined = ",".join(":".join(map(str, x)) for x in spans)
        counts = [sum(x[0] == k for x in spans) for k in PATTERNS]
        want.append((doc, *counts, hashlib.sha256(joined.encode()).hexdigest(), joined))
    got = personal_data(df).collect()
    assert sorted(repr(tuple(r)[:6]) for r in got) == sorted(repr(x[:6]) for x in want)
    texts = {x[0]: x[6] for x in want}
    assert all(r["spans"].startswith(texts[r["doc_id"]]) for r in got if r["doc_id"] != 3)


def test_disclosing_words_are_found_everywhere(spark):
    texts = [f"ring zorbulon on +1 (212) 555-0100 about number {i}" for i in range(4)] + ["dear Zorbulon, hello"]
    texts += [f"write telno +1 (212) 555-{i:04} now" for i in range(200, 230)] + [f"about the weather {i} ring" for i in range(300)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r for r in personal_data(df, left=0.2).collect()}
    row = got[4]
    assert row["spans"] == "term:5:14" and [t["action"] for t in row["terms"]] == ["remove"]
    assert sanitise(texts[4], row["spans"], ["remove"]) == "dear  hello"
    assert {t["action"] for t in got[10]["terms"]} == {"generalise"}
    assert sanitise(texts[10], got[10]["spans"], [t["action"] for t in got[10]["terms"]]).startswith("[TERM] [TERM] [PHONE]")
    assert got[100]["terms"] is None and got[100]["spans"] == ""


def test_short_names_disclose_too(spark):
    texts = [f"ring Kim on +1 (212) 555-0100 about number {i}" for i in range(4)] + ["dear Kim, hello"]
    texts += [f"ring us on day {i} about the weather" for i in range(300)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["spans"] for r in personal_data(df, left=0.2).collect()}
    assert got[4] == "term:5:9" and got[100] == ""


def test_a_name_seen_once_or_twice_discloses(spark):
    texts = ["ring Zorbulon on +1 (212) 555-0100", "ring Quixby on +1 (212) 555-0101", "ring Quixby on +1 (212) 555-0101"]
    texts += [f"ring us on day {i} about the weather" for i in range(300)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["spans"] for r in personal_data(df).collect()}
    assert [got[i].split(",")[1:] for i in range(3)] == [["term:5:13"], ["term:5:11"], ["term:5:11"]] and got[100] == ""


def test_empty_table(spark):
    assert personal_data(odd_documents(spark).limit(0)).collect() == []


@settings(max_examples=200, deadline=None)
@given(st.text("ab  \n", max_size=60), st.text("ab  \n", max_size=60), st.integers(1, 4))
def test_words_near_equal_those_of_the_whole_text(before, after, reach):
    link = " " + "x" * 300 + " "
    for text, start in ((before + "@" + after, len(before)), (before + link + "@" + link + after, len(before) + len(link))):
        want = text[:start].split()[-reach:] + text[start + 1 :].split()[:reach]
        assert words_near(text, start, start + 1, reach) == want


def test_a_name_behind_a_long_link_discloses(spark):
    # Made-up people and numbers.
    link = "http://" + "x" * 300
    rows = [(i, f"call Zora {link} +1 202 555 0100 now") for i in range(4)] + [(i, "call me now") for i in range(4, 60)]
    got = personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all("term:5:9" in r["spans"].split(",") for r in got if r["doc_id"] < 4)


def test_filter_passes_its_terms(spark):
    terms = [0, 1, 63, 64, -1, -(1 << 63), (1 << 63) - 1, 12345678901]
    passes = picked(spark.createDataFrame([(x,) for x in terms], "term long"))
    assert all(passing(passes, x) for x in terms)
    assert int(np.unpackbits(passes).sum()) == len({x % FILTER_BUCKETS for x in terms})
