"""Format conversations with a chat template that can be read back exactly.

A turn is written as ``<|im_start|>role``, a line break, the text and
``<|im_end|>`` with a line break. Each rendered turn is parsed again by a
deterministic parser. If the parser recovers another role or text, the source
holds something that conflicts with the grammar; a backslash is put into each
control string then, and the parser takes it out. No turn is written before
the parser has given back its source. Formatted turns of a
conversation, joined in order, are the formatted conversation.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"
OPENING = re.compile(r"<(\\*)\|")
ESCAPED = re.compile(r"<\\(\\*)\|")


def escape(text: str) -> str:
    """Put a backslash into every ``<|`` of a text, also into those that hold some already."""
    return OPENING.sub(r"<\\\1|", text)


def escape_role(role: str) -> str:
    """Put a backslash before backslashes and control strings of a role, and write line breaks as ``\\n``."""
    return re.sub(r"\\|\n|(?<=<)\|", lambda m: "\\n" if m[0] == "\n" else "\\" + m[0], role)


def plain_role(written: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], written)


def render(role: str, text: str) -> str:
    return f"{START}{role}\n{text}{END}\n"


def parse(formatted: str) -> list[tuple[str, str, int, int]]:
    """Role, text and the text's place in ``formatted`` for every turn; ValueError if it breaks the grammar."""
    turns, at = [], 0
    while at < len(formatted):
        line = formatted.find("\n", at)
        end = formatted.find(END, line)
        if not formatted.startswith(START, at) or line < 0 or end < 0 or formatted[end + len(END)] != "\n":
            raise ValueError(f"no turn at {at}")
        role = plain_role(formatted[at + len(START) : line])
        turns.append((role, ESCAPED.sub(r"<\1|", formatted[line + 1 : end]), line + 1, end))
        at = end + len(END) + 1
    return turns


def format_turn(role: str, text: str) -> str:
    """Render a turn, and escape its text and then its role until the parser gives back the source."""
    for written in ((role, text), (role, escape(text)), (escape_role(role), escape(text))):
        formatted = render(*written)
        try:
            if [x[:2] for x in parse(formatted)] == [(role, text)]:
                return formatted
        except (ValueError, IndexError):
            continue
    raise ValueError(f"no way to write a turn of {role!r}")


def formatted_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``turn`` and the ``formatted`` turn of every row; null roles and texts count as empty."""

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            roles, texts = batch.column("role").to_pylist(), batch.column("text").to_pylist()
            turns = pa.array([format_turn(r or "", t or "") for r, t in zip(roles, texts)], pa.string())
            yield pa.record_batch([batch.column("conv_id"), batch.column("turn"), turns], ["conv_id", "turn", "formatted"])

    columns = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), "role", "text")
    return columns.mapInArrow(formatted, "conv_id long, turn long, formatted string")


class Reading:
    """Running digests of one conversation that is read back turn by turn."""

    def __init__(self) -> None:
        self.turns = self.loss = self.length = 0
        self.all, self.learned = hashlib.sha256(), hashlib.sha256()

    def take(self, formatted: str) -> None:
        self.length += len(formatted)
        for role, text, _, _ in parse(formatted):
            self.turns += 1
            self.all.update(f"{role}\n{text}\n".encode())
            if role == LEARNED_ROLE:
                self.loss += len(text)
                self.learned.update(text.encode())


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Read formatted turns back and return a row per conversation.

    ``turns_sha256`` covers role, line break, text and line break of each
    turn; ``loss_chars`` and ``loss_sha256`` cover the assistant's texts, which
    are what a model learns to write. Turns are taken in order of their
    number, null last and ties by content. A conversation is streamed, never
    held, so it may be of any length.
    """
    schema = pa.schema(
        [
            ("conv_id", pa.int64()),
            ("n_turns", pa.int64()),
            ("turns_sha256", pa.string()),
            ("loss_chars", pa.int64()),
            ("loss_sha256", pa.string()),
            ("formatted_chars", pa.int64()),
        ]
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, reading, rows = None, None, []

        def ended() -> tuple:
            return (
                current, reading.turns, reading.all.hexdigest(), reading.loss, reading.learned.hexdigest(), reading.length
            )

        def packed() -> pa.RecordBatch:
            return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

        for batch in batches:
            for conversation, turn in zip(batch.column("conv_id").to_pylist(), batch.column("formatted").to_pylist()):
                if reading is None or conversation != current:
                    if reading is not None:
                        rows.append(ended())
                    current, reading = conversation, Reading()
                reading.take(turn)
            if len(rows) > 5000:
                yield packed()
                rows = []
        if reading is not None:
            rows.append(ended())
            yield packed()

    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_last(), "formatted")
    result = (
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
    return ordered.mapInArrow(read, result)


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Format all conversations and return what reading them back gives, a row per conversation.

    Repeated rows are turns of their own; rows without a ``conv_id`` form one
    conversation; columns other than ``conv_id``, ``turn``, ``role`` and
    ``text`` are ignored.
    """
    return conversation_digests(formatted_turns(conversations))
