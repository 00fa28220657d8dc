"""Exact duplicates, found by inserting whole texts into radix tries.

Texts meet in partitions by their length and content hash. There a compressed
radix trie (a Patricia trie) takes each text byte for byte; the node where a
text ends keeps the smallest id that came by and the number of copies. A trie
over its memory bound spills its largest subtree: the owners found there are
sent on and merged by digest at the end. The same trie first runs over each
stored part of the table, so copies are counted before any text is shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from popstats.llm.common import DOCUMENTS, stored, texts_as_bytes
from popstats.sources.tables import read_table


def one_spaced(text: bytes) -> bytes:
    """The text with each run of ASCII white space, also at its ends, replaced by one space."""
    inner = b" ".join(text.split())
    if not text or not inner:
        return text[:1] and b" "
    return b" " * text[:1].isspace() + inner + b" " * text[-1:].isspace()


def common_length(a: bytes, b: bytes) -> int:
    """The length of the longest common prefix, by halving."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


#: About what a node takes beside its label.
NODE_BYTES = 300


class Node:
    """An edge's bytes, the nodes below by their first byte and, where a text ends, its owner and copies."""

    __slots__ = ("label", "below", "owner", "copies")

    def __init__(self, label: bytes, owner: int | None = None, copies: int = 0):
        self.label = label
        self.below: dict[int, Node] = {}
        self.owner = owner
        self.copies = copies


class OwnerTrie:
    """A radix trie of texts; ``bytes`` is about what its nodes and their labels take."""

    def __init__(self) -> None:
        self.root = Node(b"")
        self.bytes = 0

    def insert(self, text: bytes, owner: int | None, copies: int) -> None:
        node, at = self.root, 0
        while at < len(text):
            following = node.below.get(text[at])
            if following is None:
                node.below[text[at]] = Node(text[at:], owner, copies)
                self.bytes += len(text) - at + NODE_BYTES
                return
            label = following.label
            if text.startswith(label, at):
                node, at = following, at + len(label)
                continue
            same = common_length(label, text[at : at + len(label)])
            middle = Node(label[:same])
            self.bytes += NODE_BYTES
            node.below[text[at]] = middle
            following.label = label[same:]
            middle.below[label[same]] = following
            node, at = middle, at + same
        if node.copies:
            owner = min((x for x in (node.owner, owner) if x is not None), default=None)
        node.owner = owner
        node.copies += copies

    def spill(self, node: Node | None = None, before: bytes = b"") -> Iterator[tuple[bytes, int | None, int]]:
        """Text, owner and copies of every text at and below a node, in byte order; all of the trie by default."""
        rest = [(node or self.root, before)]
        while rest:
            node, before = rest.pop()
            text = before + node.label
            if node.copies:
                yield text, node.owner, node.copies
            rest.extend((node.below[x], text) for x in sorted(node.below, reverse=True))

    def spill_largest(self) -> Iterator[tuple[bytes, int | None, int]]:
        """Take the root's largest subtree out of the trie and return what it held."""
        sizes = {first: sum(len(x.label) + NODE_BYTES for x in nodes_of(node)) for first, node in self.root.below.items()}
        first = max(sizes, key=sizes.get)
        self.bytes -= sizes[first]
        yield from self.spill(self.root.below.pop(first))


def nodes_of(node: Node) -> Iterator[Node]:
    rest = [node]
    while rest:
        yield (node := rest.pop())
        rest.extend(node.below.values())


def digest(text: bytes) -> bytes:
    return hashlib.sha256(text).digest()


OWNED = "length long, digest binary, owner long, copies long, text binary"


def owned(texts: DataFrame, trie_bytes: int, with_text: bool) -> DataFrame:
    """Owner and copies of the texts of each partition; a text may come again after a spill."""
    schema = pa.schema(
        [("length", pa.int64()), ("digest", pa.binary()), ("owner", pa.int64()), ("copies", pa.int64()), ("text", pa.binary())]
    )

    def packed(found: Iterator[tuple[bytes, int | None, int]]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for text, owner, copies in found:
            rows.append((len(text), digest(text), owner, copies, text if with_text else None))
            size += len(text) + 100
            if size > 4_000_000:
                yield pa.record_batch(list(zip(*rows)), schema=schema)
                rows, size = [], 0
        if rows:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = OwnerTrie()
        for batch in batches:
            ids, copies = batch.column("owner").to_pylist(), batch.column("copies").to_pylist()
            for text, owner, n in zip(texts_as_bytes(batch.column("text")), ids, copies):
                trie.insert(text if not with_text else one_spaced(text), owner, n)
                while trie.bytes > trie_bytes:
                    yield from packed(trie.spill_largest())
        yield from packed(trie.spill())

    return texts.mapInArrow(own, OWNED)


def exact_duplicates(documents: DataFrame, trie_bytes: int = 64_000_000) -> DataFrame:
    """For every row: the id that its text keeps (``keep_id``), ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal if they are identical once each run of white space is one
    space; null counts as empty. The smallest id of a group stays. Rows without an id
    count as copies and stay only in a group without any id. Rows that repeat
    the kept id all count as kept. Columns other than ``doc_id`` and ``text``
    are ignored.
    """
    columns = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = columns.select(F.col("doc_id").alias("owner"), F.lit(1).cast("long").alias("copies"), "text")
    distinct = owned(rows, trie_bytes, with_text=True)
    owners = (
        owned(distinct.repartition("length", "digest"), trie_bytes, with_text=False)
        .groupBy("digest")
        .agg(F.min("owner").alias("keep_id"), F.sum("copies").alias("group_size"))
    )
    # Stored, so that Spark may split the join where one text has very many copies.
    owners = stored(owners, "text_owners")

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [digest(one_spaced(x)) for x in texts_as_bytes(batch.column("text"))]
            yield pa.record_batch([batch.column("doc_id"), pa.array(found, pa.binary())], ["doc_id", "digest"])

    return (
        columns.mapInArrow(digests, "doc_id long, digest binary")
        .join(owners, "digest")
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )
    )


def exact_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """The kept copy of each text among all documents of a data folder."""
    return exact_duplicates(read_table(spark, root, DOCUMENTS))
