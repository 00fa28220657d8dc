"""Passages that documents repeat from earlier ones, found in suffix trees split by prefix.

A window of ``length`` words is known by its anchor: of the runs of ``length``
// 2 words in it, the one with the smallest hash. Only suffixes that start at
an anchor enter a tree, with the words before them that their windows reach
back to. Equal windows have equal anchors, so those of all documents meet in
the subtree of one prefix, which is small enough for one task; there whole
words decide. A node that holds a window of several documents is a repeat, and
repeats that overlap in a document join into its longest repeated passages.

Most windows occur once. Hashes find those that may have a partner before any
text is sent, and a part of the corpus sends each of its windows once, so a
line that every page holds is no more work than another.
"""

from __future__ import annotations

import functools
import uuid
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from popstats.llm.common import DOCUMENTS, stored, texts_as_bytes
from popstats.llm.token_files import open_folder
from popstats.session import fresh_output
from popstats.sources.tables import read_table

BASE = 0x9E3779B97F4A7C15
NO_ID = np.iinfo(np.int64).min
PIECE = ["prefix", "text", "owner", "block", "place"]
BLOCK = pa.schema([("doc_id", pa.int64()), ("text", pa.binary())])


@functools.lru_cache(maxsize=8)
def powers(base: int, n: int) -> np.ndarray:
    """base**0, base**1, ... as 64-bit integers that wrap around."""
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n - 1, base, np.uint64)]))


def mixed(codes: np.ndarray) -> np.ndarray:
    codes = (codes ^ (codes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return codes ^ (codes >> np.uint64(29))


def word_codes(letters: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, from sums over stretches of text."""
    codes = np.empty(len(starts), np.uint64)
    for at in range(0, len(starts), 200_000):
        first, last = starts[at : at + 200_000], ends[at : at + 200_000]
        piece = letters[first[0] : last[-1]].astype(np.uint64) + np.uint64(1)
        room = 1 << len(piece).bit_length()
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(piece * powers(BASE, room)[: len(piece)])])
        inverse = powers(pow(BASE, -1, 1 << 64), room)
        low, high = first - first[0], last - first[0]
        codes[at : at + 200_000] = (sums[high] - sums[low]) * inverse[low]
    return mixed(codes)


class Block:
    """Some documents in order of their ids, with their words, each followed by one space."""

    def __init__(self, table: pa.Table, length: int, buckets: int):
        self.length = length
        texts = table.column("text").to_pylist()
        self.ids = np.array([x if x is not None else NO_ID for x in table.column("doc_id").to_pylist()], np.int64)
        self.text = b"".join(texts)
        self.letters = np.frombuffer(self.text, np.uint8)
        self.ends = np.flatnonzero(self.letters == 32)
        self.starts = np.concatenate([np.zeros(1, np.int64), self.ends + 1])[:-1]
        #: The words before each document, and before the end.
        self.first = np.searchsorted(self.ends, np.cumsum([0, *map(len, texts)], dtype=np.int64))
        self.doc = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(self.first))
        self.count(buckets)

    def hashes(self, codes: np.ndarray, words: int) -> np.ndarray:
        """The hash of each run of ``words`` words."""
        n = max(0, len(codes) - words + 1)
        sums = np.zeros(n, np.uint64)
        for k in range(words):
            sums *= np.uint64(BASE)
            sums += codes[k : n + k]
        return mixed(sums)

    def count(self, buckets: int) -> None:
        """Give equal windows one slot; a slot's key tells its bucket and 32 bits of the hash."""
        codes = word_codes(self.letters, self.starts, self.ends)
        self.prefixes = self.hashes(codes, max(1, self.length // 2))
        sums = self.hashes(codes, self.length)
        del codes
        n = len(sums)
        inside = self.doc[:n] == self.doc[self.length - 1 :][:n]
        self.windows = np.flatnonzero(inside & (self.ids != NO_ID)[self.doc[:n]]).astype(np.int32)
        sums = sums[self.windows]
        keys = ((sums >> np.uint64(32)) % np.uint64(buckets) << np.uint64(32)) | (sums & np.uint64(0xFFFFFFFF))
        del sums
        order = np.argsort(keys).astype(np.int32)
        keys = keys[order]
        new = np.ones(len(keys), bool)
        new[1:] = keys[1:] != keys[:-1]
        self.slot = np.empty(len(keys), np.int32)
        self.slot[order] = np.cumsum(new, dtype=np.int32) - 1
        self.keys = keys[new]
        self.shared = np.zeros(len(self.keys), bool)
        if len(keys):
            docs, at = self.doc[self.windows[order]], np.flatnonzero(new)
            self.shared = np.minimum.reduceat(docs, at) != np.maximum.reduceat(docs, at)
        self.bounds = np.searchsorted(self.keys, np.arange(buckets + 1, dtype=np.uint64) << np.uint64(32))

    def repeats(self, answers: list[dict] | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The windows that may repeat, the number of each one's text, and the window where each text comes first."""
        may = self.shared.copy()
        for x in answers or []:
            low, high = self.bounds[x["bucket"]], self.bounds[x["bucket"] + 1]
            may[low:high] |= np.unpackbits(np.frombuffer(x["bits"], np.uint8), count=high - low).astype(bool)
        at = self.windows[may[self.slot]]
        known: dict[bytes, int] = {}
        text, ends = self.text, self.ends[at + (self.length - 1)].tolist()
        numbers = [known.setdefault(text[a:b], len(known)) for a, b in zip(self.starts[at].tolist(), ends)]
        numbers = np.array(numbers, np.int32)
        return at, numbers, at[np.unique(numbers, return_index=True)[1]]

    def pieces(self, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Neighbouring windows with one anchor as one piece: its anchor's hash, first window and number of windows."""
        anchor, least = first.copy(), self.prefixes[first]
        for step in range(1, self.length - max(1, self.length // 2) + 1):
            here = self.prefixes[first + step]
            anchor[here < least] = first[here < least] + step
            least = np.minimum(least, here)
        new = np.ones(len(first), bool)
        new[1:] = (np.diff(first) != 1) | (np.diff(anchor) != 0)
        at = np.flatnonzero(new)
        return least[at].view(np.int64), at, np.diff(np.append(at, len(first)))


def write_blocks(documents: DataFrame, folder: str, block_bytes: int) -> DataFrame:
    """Write the documents' words into files of about ``block_bytes``; returns ``block``, ``file`` and ``words``."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        system.create_dir(path, recursive=True)
        number = TaskContext.get().partitionId() << 32
        ids, texts, size = [], [], 0

        def closed() -> pa.RecordBatch:
            name = f"{path}/{uuid.uuid4().hex}"
            rows = pa.record_batch([pa.array(ids, pa.int64()), pa.array(texts, pa.binary())], schema=BLOCK)
            with system.open_output_stream(name) as out:
                with pa.ipc.new_stream(out, BLOCK, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
                    writer.write_batch(rows.sort_by("doc_id"))
            words = sum(x.count(b" ") for x in texts)
            return pa.record_batch([pa.array([number]), pa.array([name]), pa.array([words])], ["block", "file", "words"])

        for batch in batches:
            for doc, text in zip(batch.column("doc_id").to_pylist(), texts_as_bytes(batch.column("text"))):
                words = text.split()
                ids.append(doc)
                texts.append(b" ".join(words) + b" " if words else b"")
                size += len(texts[-1])
                if size >= block_bytes:
                    yield closed()
                    ids, texts, size, number = [], [], 0, number + 1
        if ids:
            yield closed()

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return stored(rows.mapInArrow(write, "block long, file string, words long"), "passage_blocks")


def repeated_passages(
    documents: DataFrame, length: int = 13, block_bytes: int = 10_000_000, bucket_words: int = 2_000_000
) -> DataFrame:
    """Each document without the words that an earlier document has in a passage of ``length`` words or more.

    Words stand between ASCII white space. A word goes if a window of
    ``length`` words around it also starts in a document with a smaller
    ``doc_id``; windows are judged on the texts as given. Returns ``doc_id``,
    ``n_words``, ``n_removed``, ``kept`` (the other words, joined by one space)
    and ``removed`` (the longest removed passages as word numbers, ``end``
    exclusive). Every row gives one row. A null or empty text has no words.
    Rows that repeat an id don't remove each other's words; rows without an id
    keep all words and remove none. Other columns are ignored.
    """
    spark = documents.sparkSession
    folder = fresh_output(spark, "passages")
    blocks = write_blocks(documents, folder, block_bytes)
    n_blocks, words = blocks.select(F.count("*"), F.coalesce(F.sum("words"), F.lit(0))).first()
    buckets = 1 + words // bucket_words

    def on_blocks(work: Callable[[dict, Block], Iterator[pa.RecordBatch]]) -> Callable:
        """``work`` on one block after the other, each gone from memory before the next is read."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            system, _ = open_folder(folder)
            for row in (x for batch in batches for x in batch.to_pylist()):
                with system.open_input_stream(row["file"]) as source:
                    yield from work(row, Block(pa.ipc.open_stream(source).read_all(), length, buckets))

        return run

    def keys(row: dict, block: Block) -> Iterator[pa.RecordBatch]:
        data = pa.py_buffer((block.keys & np.uint64(0xFFFFFFFF)).astype("<u4"))
        offsets = pa.py_buffer((block.bounds * 4).astype(np.int32))
        packed = pa.Array.from_buffers(pa.binary(), buckets, [None, offsets, data])
        yield pa.record_batch(
            [pa.array(np.arange(buckets, dtype=np.int32)), pa.array(np.full(buckets, row["block"])), packed],
            ["bucket", "block", "keys"],
        )

    def met(table: pa.Table) -> pa.Table:
        """Which keys of a bucket more than one block holds, as a bit for each."""
        parts = [np.frombuffer(x, "<u4") for x in table.column("keys").to_pylist()]
        every = np.sort(np.concatenate(parts))
        twice = np.append(every[1:][every[1:] == every[:-1]], np.uint32(0xFFFFFFFF))
        # A last key that need not repeat: whole words decide later.
        bits = [np.packbits(twice[np.searchsorted(twice, x)] == x).tobytes() for x in parts]
        return pa.table([table.column("block"), table.column("bucket"), pa.array(bits, pa.binary())], ["block", "bucket", "bits"])

    def suffixes(row: dict, block: Block) -> Iterator[pa.RecordBatch]:
        _, _, first = block.repeats(row["answers"])
        prefixes, place, windows = block.pieces(first)
        begin = first[place]
        ends = block.ends[begin + windows + (length - 2)].tolist()
        texts = [block.text[a:b] for a, b in zip(block.starts[begin].tolist(), ends)]
        columns = [prefixes, texts, block.ids[block.doc[begin]], np.full(len(place), row["block"]), place]
        rows = pa.record_batch(list(map(pa.array, columns, [pa.int64(), pa.binary()] + [pa.int64()] * 3)), PIECE)
        yield from (rows.slice(at, 20_000) for at in range(0, len(rows), 20_000))

    def later_windows(subtree: list[tuple[bytes, int, int, int]]) -> Iterator[tuple[int, int]]:
        """Block and place of the windows that also stand in a piece of a smaller document."""
        smallest: dict[bytes, int] = {}
        found = []
        for text, owner, block, place in subtree:
            words = text.split(b" ")
            for i in range(len(words) - length + 1):
                window = b" ".join(words[i : i + length])
                found.append((window, owner, block, place + i))
                if smallest.setdefault(window, owner) > owner:
                    smallest[window] = owner
        return ((block, place) for window, owner, block, place in found if smallest[window] < owner)

    def below_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prefix, subtree = None, []
        for batch in chain(batches, [None]):
            found: list[tuple[int, int]] = []
            for following, *piece in zip(*(c.to_pylist() for c in batch.columns)) if batch else [(None,)]:
                if following != prefix:
                    if len(subtree) > 1:
                        found.extend(later_windows(subtree))
                    prefix, subtree = following, []
                subtree.append(piece)
            blocks, places = np.array(found, np.int64).reshape(-1, 2).T
            yield pa.record_batch([pa.array(blocks), pa.array(places.astype(np.int32))], ["block", "place"])

    def cut(row: dict, block: Block) -> Iterator[pa.RecordBatch]:
        at, numbers, first = block.repeats(row["answers"])
        elsewhere = np.zeros(len(first), bool)
        elsewhere[row["places"] or []] = True
        owners = block.ids[block.doc[first]]
        yield from without(block, at[elsewhere[numbers] | (owners[numbers] < block.ids[block.doc[at]])])

    spread = max(1, min(n_blocks, 100_000))
    hashes = blocks.select("block", "file").repartition(spread).mapInArrow(on_blocks(keys), "bucket int, block long, keys binary")
    answers = hashes.groupBy("bucket").applyInArrow(met, "block long, bucket int, bits binary")
    answers = answers.groupBy("block").agg(F.collect_list(F.struct("bucket", "bits")).alias("answers"))
    asked = stored(blocks.select("block", "file").join(answers.hint("merge"), "block", "left"), "passage_candidates")
    trees = (
        asked.repartition(spread)
        .mapInArrow(on_blocks(suffixes), "prefix long, text binary, owner long, block long, place long")
        .repartition("prefix")
        .sortWithinPartitions("prefix")
    )
    later = trees.mapInArrow(below_nodes, "block long, place int")
    later = stored(later.groupBy("block").agg(F.collect_list("place").alias("places")), "passage_repeats")
    result = "doc_id long, n_words long, n_removed long, kept string, removed array<struct<start: int, end: int>>"
    return asked.join(later.hint("merge"), "block", "left").repartition(spread).mapInArrow(on_blocks(cut), result)


def without(block: Block, hits: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The rows of a block's documents, given the first words of the windows to remove."""
    n = len(block.ends)
    steps = np.zeros(n + 1, np.int64)
    np.add.at(steps, hits, 1)
    np.add.at(steps, hits + block.length, -1)
    gone = np.cumsum(steps)[:-1] > 0
    before = np.concatenate([[0], np.cumsum(gone)])
    removed = np.diff(before[block.first])
    sizes = block.ends - block.starts + 1
    kept = block.letters[np.repeat(~gone, sizes)].tobytes()
    ends = np.concatenate([[0], np.cumsum(np.where(gone, 0, sizes))])[block.first].tolist()
    # A gap after each document keeps passages of two documents apart.
    padded = np.zeros(n + len(block.ids) + 1, np.int8)
    padded[np.flatnonzero(gone) + block.doc[gone] + 1] = 1
    edges = np.diff(padded)
    start, end = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    bases = block.first[:-1] + np.arange(len(block.ids))
    owner = np.searchsorted(bases, start, side="right") - 1
    passages = pa.StructArray.from_arrays(
        [pa.array((x - bases[owner]).astype(np.int32)) for x in (start, end)], ["start", "end"]
    )
    lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(block.ids) + 1)).astype(np.int32)), passages)
    texts = [kept[a : max(a, b - 1)].decode() for a, b in zip(ends, ends[1:])]
    columns = [pa.array(block.ids, mask=block.ids == NO_ID), pa.array(np.diff(block.first)), pa.array(removed), pa.array(texts, pa.string()), lists]
    whole = pa.record_batch(columns, ["doc_id", "n_words", "n_removed", "kept", "removed"])
    for at in range(0, len(whole), 2000):
        yield whole.slice(at, 2000)


def repeated_passages_job(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document of a data folder repeats earlier ones, and the SHA-256 of what stays."""
    found = repeated_passages(read_table(spark, root, DOCUMENTS))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
