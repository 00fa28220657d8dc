"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has 64 bits; similar texts differ in few of them.
Fingerprints are cut into pieces, two more than the bits that may differ, so
two linked fingerprints agree in two pieces. All fingerprints that agree in two
pieces meet in one bucket, and the bucket is compared exactly, tile by tile.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from popstats.llm.common import DOCUMENTS, stored, texts_as_bytes
from popstats.operators.components import linked_groups
from popstats.sources.tables import read_table

BITS = 64
SHINGLES_AT_ONCE = 255 * 256


def fingerprint(text: bytes, shingle_words: int, seed: int) -> int:
    """The SimHash of a text: each bit is set if it is set in over half of the shingles' hashes.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    A text shorter than a shingle is one shingle; a text without words has
    fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    last = min(shingle_words, len(words)) - 1
    starts = (ends - lengths)[: len(words) - last].tolist()
    ends = ends[last:].tolist()
    digest = xxhash.xxh64_digest
    votes = np.zeros(BITS, np.int64)
    for at in range(0, len(starts), SHINGLES_AT_ONCE):
        spans = zip(starts[at : at + SHINGLES_AT_ONCE], ends[at : at + SHINGLES_AT_ONCE])
        hashes = b"".join([digest(joined[a:b], seed) for a, b in spans])
        # Rows of zeros fill up to a multiple of 255, the most a byte can count.
        hashes += bytes(-len(hashes) % (255 * BITS // 8))
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 255, BITS)
        votes += bits.sum(axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > len(starts)).tobytes(), "big", signed=True)


def fingerprints(documents: DataFrame, shingle_words: int, seed: int) -> DataFrame:
    """``doc_id`` and ``print`` (the fingerprint as a signed long) of every document; a null text counts as empty."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(x, shingle_words, seed) for x in texts_as_bytes(batch.column("text"))]
            yield pa.record_batch([batch.column("doc_id"), pa.array(prints, pa.int64())], ["doc_id", "print"])

    columns = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return columns.mapInArrow(hashed, "doc_id long, print long")


def links_within(values: np.ndarray, distance: int, tile: int = 512) -> Iterator[tuple[int, np.ndarray]]:
    """Groups of linked values: the smallest value of each group and its other members.

    Values are ordered by their number of set bits. Two values whose numbers
    differ by more than ``distance`` can't be linked, so a tile of rows is
    compared only with the stretch that its numbers allow.
    """
    values = values[np.argsort(np.bitwise_count(values), kind="stable")]
    ones = np.bitwise_count(values).astype(np.int64)
    linked = np.zeros(len(values), bool)
    for at in range(0, len(values), tile):
        rows = values[at : at + tile]
        stop = np.searchsorted(ones, ones[at + len(rows) - 1] + distance, "right")
        for other in range(at, stop, 8 * tile):
            columns = values[other : min(stop, other + 8 * tile)]
            near = np.bitwise_count(rows[:, None] ^ columns) <= distance
            if other == at:
                np.fill_diagonal(near, False)
            linked[at : at + len(rows)] |= near.any(axis=1)
            linked[other : other + len(columns)] |= near.any(axis=0)
    rest = values[linked]
    while len(rest):
        group, front, rest = [rest[:1]], rest[:1], rest[1:]
        while len(front) and len(rest):
            near = np.zeros(len(rest), bool)
            for at in range(0, len(front), tile):
                near |= (np.bitwise_count(front[at : at + tile, None] ^ rest) <= distance).any(axis=0)
                if near.all():
                    break
            front, rest = rest[near], rest[~near]
            group.append(front)
        members = np.sort(np.concatenate(group).view(np.int64))
        yield int(members[0]), members[1:]


def linked_prints(prints: DataFrame, distance: int, agreeing: int = 2, tile_rows: int = 4096) -> DataFrame:
    """Links ``low``, ``high`` that connect all fingerprints within ``distance`` bits of each other.

    ``prints`` has distinct values in ``print``. They are cut into
    ``distance + agreeing`` pieces. Bits that differ lie in at most
    ``distance`` of them, so linked fingerprints agree in ``agreeing`` pieces
    at least. More of these mean more copies of each fingerprint, but buckets
    so much smaller that comparisons stay few among billions. A bucket of
    more than ``tile_rows`` fingerprints is dealt out over tiles, and each
    pair of tiles is one unit of work, so no task holds a large bucket.
    """
    count = distance + agreeing
    cuts = [BITS * i // count for i in range(count + 1)]
    masks = [sum((1 << b) - (1 << a) for a, b in some) for some in combinations(zip(cuts, cuts[1:]), agreeing)]
    pieces = [
        F.struct(F.lit(i).alias("piece"), F.col("print").bitwiseAND(int(np.uint64(mask).astype(np.int64))).alias("value"))
        for i, mask in enumerate(masks)
    ]
    cut = prints.select("print", F.inline(F.array(*pieces)))
    large = (
        cut.groupBy("piece", "value")
        .count()
        .where(F.col("count") > tile_rows)
        .select("piece", "value", F.ceil(F.col("count") / tile_rows).cast("int").alias("tiles"))
    )
    own = F.pmod(F.xxhash64("print"), F.col("tiles")).cast("int")
    others = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other")
    dealt = cut.join(large, ["piece", "value"], "left").withColumn("tiles", F.coalesce("tiles", F.lit(1)))
    dealt = dealt.select("piece", "value", "print", "tiles", own.alias("own"), others)
    buckets = (
        dealt.where("tiles = 1 or own <> other")
        .groupBy("piece", "value", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"))
        .agg(F.collect_list("print").alias("prints"))
        .where(F.size("prints") > 1)
        .select("prints")
    )

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("prints")
            values = column.values.to_numpy(zero_copy_only=False).view(np.uint64)
            ends = column.offsets.to_numpy()
            for a, b in zip(ends, ends[1:]):
                for low, members in links_within(values[a:b], distance):
                    yield pa.record_batch([np.full(len(members), low), members], ["low", "high"])

    return buckets.mapInArrow(compared, "low long, high long")


def near_duplicates(documents: DataFrame, shingle_words: int = 4, distance: int = 4, seed: int = 42) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row of ``documents``.

    Documents whose fingerprints differ in at most ``distance`` bits are
    linked, and ``component_id`` is the smallest id that links lead to, the
    document's own included. Null and empty texts share fingerprint 0. Rows
    without an id take part and get the smallest id of their group, null if
    it has none. Rows that repeat an id are each returned; other columns of
    ``documents`` are ignored.
    """
    hashed = stored(fingerprints(documents, shingle_words, seed), "simhash_prints")
    first = hashed.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    groups = linked_groups(linked_prints(first.select("print"), distance), "low", "high")
    rooted = first.join(groups.withColumnRenamed("member", "print"), "print", "left")
    rooted = stored(rooted.select("print", "first_id", F.coalesce("group", "print").alias("root")), "simhash_roots")
    # Stored, so that Spark may split the join where one group has very many fingerprints.
    smallest = stored(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "simhash_smallest")
    # Stored, so that Spark may split the join where one fingerprint has very many documents.
    known = stored(rooted.join(smallest, "root").select("print", "component_id"), "near_duplicate_groups")
    return hashed.join(known, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_per_group(documents: DataFrame, **options: int) -> DataFrame:
    """The rows of ``documents`` whose id is the smallest of its near-duplicate group, with all their columns.

    Rows that share an id stay or go together; rows without an id stay.
    """
    found = near_duplicates(documents, **options)
    dropped = found.where(F.col("doc_id") != F.col("component_id")).select("doc_id")
    return documents.join(dropped, "doc_id", "left_anti")


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents of a data folder."""
    return near_duplicates(read_table(spark, root, DOCUMENTS))
