"""Find benchmark passages inside documents with a Wu-Manber search over words.

A test string is a window of ten consecutive words of a benchmark item. The
search looks at the last two words under a window laid over the document. A
shift table says how far that pair lies from the nearest place where it ends a
test string; a pair in no test string lets the search skip nine words. Where
the shift is zero, the pair selects the few test strings that end in it, and a
direct comparison confirms an occurrence.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from popstats.llm.common import BENCHMARK, DOCUMENTS, stored, texts_as_bytes
from popstats.sources.tables import read_table

#: Words are runs of a-z, 0-9 and all characters outside ASCII; every other byte separates.
WORD_BYTES = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else 0x20
    for b in range(256)
)


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


class WordPatterns:
    """Wu-Manber tables of test strings that all have ``length`` words."""

    def __init__(self, length: int):
        self.length = length
        self.block = min(2, length)
        self.shifts: dict[object, int] = {}
        self.buckets: dict[object, dict[tuple[bytes, ...], set[str]]] = {}

    def key(self, words: tuple[bytes, ...] | list[bytes], end: int) -> object:
        """The block of words that ends before ``end``."""
        return (words[end - 2], words[end - 1]) if self.block == 2 else words[end - 1]

    def add(self, window: tuple[bytes, ...], item: str) -> None:
        for end in range(self.block, self.length + 1):
            key, shift = self.key(window, end), self.length - end
            self.shifts[key] = min(shift, self.shifts.get(key, shift))
        self.buckets.setdefault(self.key(window, self.length), {}).setdefault(window, set()).add(item)

    def find(self, words: list[bytes]) -> Iterator[tuple[int, set[str]]]:
        """Start and items of every occurrence."""
        length, shifts, farthest = self.length, self.shifts, self.length - self.block + 1
        end, count = length, len(words)
        pairs = self.block == 2
        while end <= count:
            key = (words[end - 2], words[end - 1]) if pairs else words[end - 1]
            shift = shifts.get(key, farthest)
            if shift:
                end += shift
                continue
            items = self.buckets[key].get(tuple(words[end - length : end]))
            if items:
                yield end - length, items
            end += 1


def patterns_of(items: Iterable[tuple[str, bytes]], window: int) -> list[WordPatterns]:
    """Tables for all windows of the items, one per length: items shorter than ``window`` are one test string each."""
    tables: dict[int, WordPatterns] = {}
    for item, text in items:
        words = words_of(text)
        length = min(window, len(words))
        if length:
            table = tables.setdefault(length, WordPatterns(length))
            for at in range(len(words) - length + 1):
                table.add(tuple(words[at : at + length]), item)
    return list(tables.values())


def search(documents: DataFrame, items: list[tuple[str, bytes]], window: int) -> DataFrame:
    """``doc_id``, ``n_words``, the hit stretches of words ``hits`` (``a`` to before ``b``) and the ``items`` found."""
    shared = documents.sparkSession.sparkContext.broadcast(items)
    result = "doc_id long, row long, n_words long, hits array<struct<a: long, b: long>>, items array<string>"
    hit_type = pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())]))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = patterns_of(shared.value, window)
        for batch in batches:
            counts, hits, names = [], [], []
            for text in texts_as_bytes(batch.column("text")):
                words = words_of(text)
                inside, named = None, set()
                for table in tables:
                    for start, items in table.find(words):
                        inside = np.zeros(len(words) + 2, np.int8) if inside is None else inside
                        inside[start + 1 : start + 1 + table.length] = 1
                        named |= items
                edges = [] if inside is None else np.flatnonzero(np.diff(inside)).tolist()
                counts.append(len(words))
                hits.append([{"a": a, "b": b} for a, b in zip(edges[::2], edges[1::2])])
                names.append(sorted(named))
            yield pa.record_batch(
                [
                    batch.column("doc_id"),
                    batch.column("row"),
                    pa.array(counts, pa.int64()),
                    pa.array(hits, hit_type),
                    pa.array(names, pa.list_(pa.string())),
                ],
                ["doc_id", "row", "n_words", "hits", "items"],
            )

    return documents.mapInArrow(found, result)


def item_blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[list[tuple[str, bytes]]]:
    """The benchmark in blocks of about ``block_bytes`` bytes of text, fetched a part at a time."""
    block, size = [], 0
    rows = benchmark.where(F.col("item_id").isNotNull() & F.col("text").isNotNull())
    for item, text in rows.select(F.col("item_id").cast("string"), F.encode("text", "UTF-8")).toLocalIterator():
        block.append((item, bytes(text)))
        size += len(text)
        if size >= block_bytes:
            yield block
            block, size = [], 0
    yield block


def contamination(
    documents: DataFrame, benchmark: DataFrame, window: int = 10, block_bytes: int = 1_000_000
) -> DataFrame:
    """Which words of each document lie in passages of the benchmark.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside any occurrence),
    ``n_items`` and ``items_sha256`` (of the ids found, sorted as text and
    joined by commas) and ``contaminated``. The benchmark is searched for in
    blocks, each over all documents, so it may be of any size. Null and empty
    texts have no words. Items without an id or text are not searched for;
    repeated items count once. Every row of ``documents`` gives one row, also
    if its id is null or repeated; other columns are ignored.
    """
    columns = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = None
    for block in item_blocks(benchmark, block_bytes):
        if found is None:
            first = block
            found = search(columns.withColumn("row", F.lit(0).cast("long")), block, window)
            continue
        if first is not None:
            columns = stored(columns.withColumn("row", F.monotonically_increasing_id()), "numbered_documents")
            found, first = stored(search(columns, first, window), "hits"), None
        found = found.union(stored(search(columns, block, window), "hits"))
    if first is None:
        found = found.groupBy("row").agg(
            F.first("doc_id").alias("doc_id"),
            F.first("n_words").alias("n_words"),
            F.array_sort(F.flatten(F.collect_list("hits"))).alias("hits"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        )
    # Stretches come in order of their start: count what lies past all earlier ones.
    covered = F.aggregate(
        "hits",
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")),
        lambda s, x: F.struct(
            (s["n"] + F.greatest(x["b"] - F.greatest(x["a"], s["end"]), F.lit(0))).alias("n"),
            F.greatest(s["end"], x["b"]).alias("end"),
        ),
        lambda s: s["n"],
    )
    return found.select(
        "doc_id",
        "n_words",
        covered.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("items") > 0).alias("contaminated"),
    )


def without_benchmark(documents: DataFrame, benchmark: DataFrame, **options: int) -> DataFrame:
    """The rows of ``documents`` that hold no benchmark passage, with all their columns.

    Rows that share an id stay or go together; rows without an id stay.
    """
    hit = contamination(documents, benchmark, **options).where("contaminated").select("doc_id")
    return documents.join(hit, "doc_id", "left_anti")


def contamination_job(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in all documents of a data folder."""
    return contamination(read_table(spark, root, DOCUMENTS), read_table(spark, root, BENCHMARK))
