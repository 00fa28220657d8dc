"""Token ids of a corpus in Arrow files of equal-length sequences.

The documents' ids, each document closed by an end id, are joined in order of
``doc_id`` and cut into sequences of one length. An ids file is an Arrow IPC
file whose batches hold two fixed-size-list columns, ``ids`` and ``mask``
(false where the last sequence is filled up). All sequences have the same
width, so a memory-mapped file gives any of them without reading or copying
the rest (``sequence``). Beside it lies an index file with the id and the
number of tokens of each document.
"""

from __future__ import annotations

import functools
import os
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from popstats.llm.common import DOCUMENTS, texts_as_bytes
from popstats.session import fresh_output
from popstats.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
#: Signs that stand apart from the letters before them, without those of control strings and contractions.
PUNCTUATION = "!\"#$%&()*+,-./:;=?@[\\]^_`{}~"
FILES = "shard int, ids_file string, index_file string, documents long, tokens long"


class WordTokenizer:
    """Encodes texts with a tokenizer file that treats words apart by white space on their own.

    Each distinct word is encoded once and kept as bytes, so a text's ids are
    the joined bytes of its words. ``limit`` bounds the kept words. The tokenizer
    treats letters and the punctuation after them apart as well, so new words
    are put together from such parts, which are far fewer.
    """

    def __init__(self, path: str, limit: int = 1_000_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.known: dict[bytes, bytes] = {}
        self.parts: dict[str, bytes] = {}
        self.limit = limit
        self.last = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.last[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True

    def encode(self, texts: list[bytes]) -> Iterator[bytes]:
        """The ids of each text as packed integers of ``dtype``, worked out for some texts at a time."""
        some, size = [], 0
        for text in texts:
            some.append(text.split())
            size += len(text)
            if size > 2_000_000:
                yield from self.joined(some)
                some, size = [], 0
        yield from self.joined(some)

    def joined(self, split: list[list[bytes]]) -> list[bytes]:
        known = self.known
        if len(known) > self.limit:
            known.clear()
        self.learn({w for words in split for w in words if w not in known})
        return [b"".join(map(known.__getitem__, words)) for words in split]


    def learn(self, words: Iterable[bytes]) -> None:
        """Encode new words, those of letters with punctuation after them by parts."""
        split, whole = [], []
        for word in words:
            text = word.decode()
            letters = text.rstrip(PUNCTUATION)
            if letters.isalpha():
                split.append((word, letters.lower() if letters.isascii() else letters, text[len(letters) :]))
            else:
                whole.append(text)
        if len(self.parts) > self.limit // 2:
            self.parts.clear()
        new = list({x for _, *both in split for x in both if x not in self.parts})
        rows = [new[at : at + 500] for at in range(0, len(new), 500)]
        for row, ids in zip(rows, self.ids_of([" ".join(row) for row in rows])):
            ends = np.flatnonzero(self.last[ids]) + 1
            if len(ends) == len(row) - ("" in row):
                size, data = ids.itemsize, ids.tobytes()
                cuts = (np.concatenate([[0], ends]) * size).tolist()
                self.parts.update(zip(filter(None, row), (data[a:b] for a, b in zip(cuts, cuts[1:]))))
            else:
                self.parts.update(zip(row, (x.tobytes() for x in self.ids_of(row))))
        self.parts[""] = b""
        self.known.update((word, self.parts[letters] + self.parts[rest]) for word, letters, rest in split)
        self.known.update(zip((x.encode() for x in whole), (x.tobytes() for x in self.ids_of(whole))))

    def ids_of(self, texts: list[str]) -> Iterator[np.ndarray]:
        for at in range(0, len(texts), 10_000):
            for x in self.tokenizer.encode_batch_fast(texts[at : at + 10_000], add_special_tokens=False):
                yield np.array(x.ids, self.dtype)


@functools.lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per worker process, so tasks share the words encoded before."""
    return WordTokenizer(path)


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder named by a URI or a plain path."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", uri))


def write_token_files(
    documents: DataFrame, folder: str, tokenizer_path: str, end_id: int = 1, length: int = 1024, batch_rows: int = 64
) -> list[dict]:
    """Encode all documents and write their files into ``folder``; returns a row per pair of files, in order.

    Documents are dealt out by ranges of ``doc_id``, null first; each range
    fills files of its own. Files have unique names and only those of
    finished tasks are returned, so a repeated task leaves no wrong data.
    A null text counts as empty and holds the end id alone.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokenizer(tokenizer_path)
        end = np.array([end_id], encoder.dtype).tobytes()
        shard = TaskContext.get().partitionId()
        system, path = open_folder(folder)
        system.create_dir(path, recursive=True)
        name = f"{path}/{shard:06d}-{uuid.uuid4().hex}"
        ids_type = pa.list_(pa.from_numpy_dtype(encoder.dtype), length)
        schema = pa.schema({"ids": ids_type, "mask": pa.list_(pa.bool_(), length)})
        index = pa.schema({"doc_id": pa.int64(), "n_tokens": pa.int64()})
        pending, held, total, count = [], 0, 0, 0
        block = length * batch_rows * encoder.dtype.itemsize

        def sequences(data: bytes) -> pa.RecordBatch:
            ids = np.frombuffer(data, encoder.dtype)
            room = -len(ids) % length
            mask = np.arange(len(ids) + room) < len(ids)
            ids = np.pad(ids, (0, room))
            lists = [pa.FixedSizeListArray.from_arrays(pa.array(x), length) for x in (ids, mask)]
            return pa.record_batch(lists, schema=schema)

        with (
            system.open_output_stream(f"{name}.arrow") as out,
            system.open_output_stream(f"{name}.index.arrow") as index_out,
            pa.ipc.new_file(out, schema) as writer,
            pa.ipc.new_file(index_out, index) as index_writer,
        ):
            for batch in batches:
                encoded = [x + end for x in encoder.encode(texts_as_bytes(batch.column("text")))]
                sizes = pa.array([len(x) // encoder.dtype.itemsize for x in encoded], pa.int64())
                index_writer.write_batch(pa.record_batch([batch.column("doc_id"), sizes], schema=index))
                count += len(encoded)
                for x in encoded:
                    pending.append(x)
                    held += len(x)
                    total += len(x) // encoder.dtype.itemsize
                    if held >= block:
                        data = b"".join(pending)
                        whole = len(data) - len(data) % block
                        for at in range(0, whole, block):
                            writer.write_batch(sequences(data[at : at + block]))
                        pending, held = [data[whole:]], len(data) - whole
            if held:
                writer.write_batch(sequences(b"".join(pending)))
        if count:
            row = {"shard": shard, "ids_file": f"{name}.arrow", "index_file": f"{name}.index.arrow"}
            yield pa.RecordBatch.from_pylist([row | {"documents": count, "tokens": total}], pa_schema(FILES))

    ordered = (
        documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    # Sorted here and not by Spark, which would run the write twice to find the ranges of a sort.
    return sorted((x.asDict() for x in ordered.mapInArrow(write, FILES).collect()), key=lambda x: x["shard"])


def pa_schema(ddl: str) -> pa.Schema:
    """The Arrow schema of a list of long, int and string columns."""
    kinds = {"int": pa.int32(), "long": pa.int64(), "string": pa.string()}
    return pa.schema([(name, kinds[kind]) for name, kind in (x.split() for x in ddl.split(", "))])


def sequence(path: str, number: int, batch_rows: int = 64) -> tuple[np.ndarray, np.ndarray]:
    """Ids and mask of one sequence of a local ids file, mapped and not copied."""
    file = pa.ipc.open_file(pa.memory_map(path))
    batch = file.get_batch(number // batch_rows)
    ids, mask = (batch.column(i)[number % batch_rows].values for i in (0, 1))
    return ids.to_numpy(), mask.to_numpy(zero_copy_only=False)


def read_token_files(spark: SparkSession, folder: str, files: list[dict]) -> DataFrame:
    """One row per document from its files: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``start`` is the number of ids before the document in the whole corpus;
    ``ids_crc32`` covers its ids as little-endian 32-bit integers.
    """
    start, parts = 0, []
    for x in files:
        parts.append((x["ids_file"], x["index_file"], start))
        start += x["tokens"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, _ = open_folder(folder)
        for part in (x for batch in batches for x in batch.to_pylist()):
            at = part["start"]
            with system.open_input_file(part["ids_file"]) as a, system.open_input_file(part["index_file"]) as b:
                ids_file, index_file = pa.ipc.open_file(a), pa.ipc.open_file(b)
                stretches = (ids_file.get_batch(i) for i in range(ids_file.num_record_batches))
                ids = np.empty(0, np.uint32)
                for i in range(index_file.num_record_batches):
                    index = index_file.get_batch(i)
                    sizes = index.column("n_tokens").to_numpy()
                    sums = np.zeros(len(sizes), np.int64)
                    for k, size in enumerate(sizes.tolist()):
                        while size:
                            if not len(ids):
                                batch = next(stretches)
                                flat, mask = (batch.column(c).flatten() for c in ("ids", "mask"))
                                ids = flat.filter(mask).to_numpy().astype("<u4")
                            taken, ids = ids[:size], ids[size:]
                            sums[k] = zlib.crc32(taken.tobytes(), int(sums[k]))
                            size -= len(taken)
                    starts = at + np.cumsum(sizes) - sizes
                    at += int(sizes.sum())
                    columns = [index.column("doc_id"), pa.array(starts), pa.array(sizes), pa.array(sums)]
                    yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    listed = spark.createDataFrame(parts, "ids_file string, index_file string, start long")
    result = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return listed.repartition(max(1, len(parts))).mapInArrow(read, result)


def token_index(documents: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Write the token files of ``documents`` into the shared work folder and return each document's place in them.

    ``tokenizer_path`` defaults to the word tokenizer in the folder that the
    environment variable TOKENIZER_DIR names. Rows that repeat an id are each
    encoded, side by side; columns other than ``doc_id`` and ``text`` are
    ignored; an empty table gives no file and no row.
    """
    spark = documents.sparkSession
    folder = fresh_output(spark, "tokens")
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return read_token_files(spark, folder, write_token_files(documents, folder, path))


def token_index_job(spark: SparkSession, root: str) -> DataFrame:
    """Each document's place and checksum in the token files of a data folder."""
    return token_index(read_table(spark, root, DOCUMENTS))
