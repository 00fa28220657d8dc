"""Chat formatting: an exact round trip. Turns with control strings are made up for the tests."""

import hashlib
import os

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from popstats.llm.chat import END, START, format_turn, formatted_conversations, parse, render

PIECES = st.lists(st.sampled_from([START, END, "<", "|", "\\", "<\\|", "\n", "\\n", "im_end|>", "a", "é", " "]), max_size=8)


@settings(max_examples=500, deadline=None)
@given(PIECES.map("".join), PIECES.map("".join), PIECES.map("".join))
def test_parsing_gives_back_every_turn(role, text, other):
    formatted = format_turn(role, text) + format_turn("user", other)
    assert [x[:2] for x in parse(formatted)] == [(role, text), ("user", other)]


def test_plain_text_is_left_as_it_is():
    assert format_turn("user", "1 < 2 | 3 \\ 4\n") == render("user", "1 < 2 | 3 \\ 4\n")
    with pytest.raises(ValueError):
        parse("no turn")


def expected(rows):
    conversations = {}
    for conv, turn, role, text in rows:
        conversations.setdefault(conv, []).append((turn is None, turn or 0, format_turn(role or "", text or ""), role or "", text or ""))
    out = []
    for conv, turns in conversations.items():
        turns.sort()
        said = "".join(x[4] for x in turns if x[3] == "assistant")
        whole = "".join(f"{x[3]}\n{x[4]}\n" for x in turns)
        sha = [hashlib.sha256(x.encode()).hexdigest() for x in (whole, said)]
        out.append((conv, len(turns), sha[0], len(said), sha[1], sum(len(x[2]) for x in turns)))
    return sorted(map(repr, out))


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_stored_conversations(spark, name):
    path = os.path.join(os.environ["TEST_DATA_DIR"], name, "conversations.parquet")
    rows = [(r["conv_id"], r["turn"], r["role"], r["text"]) for r in pq.read_table(path).to_pylist()]
    rows.append((None, 0, "user", "no conversation"))
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5)
    assert sorted(map(repr, map(tuple, formatted_conversations(df).collect()))) == expected(rows)
    assert formatted_conversations(df.limit(0)).collect() == []
