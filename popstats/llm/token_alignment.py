"""Tokens of two tokenizers aligned with each other, and how often the corpus aligns them.

Both tokenizers cut the same bytes. Where tokens of both end at one offset, a
group ends, and the tokens of a group are linked. The first pass over the
documents counts in how many of them each pair of ids is linked. The distinct
pairs get a minimal perfect hash, so their counts are a dense vector without
keys to search; each task sums its documents first, then the vectors of all
tasks are summed. A second pass aligns the documents again and looks the pairs
up, with their keys verified.

Neither tokenizer has a token that goes on from a word into the white space
after it, so every stretch of text from one space to the next is aligned once
and remembered.
"""

from __future__ import annotations

import functools
import hashlib
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from popstats.llm.common import DOCUMENTS
from popstats.llm.token_files import open_folder
from popstats.session import fresh_output
from popstats.sources.tables import read_table

BYTE_LEVEL = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"
SHARDS = 32
TABLE = "shard int, levels array<binary>, codes binary, docs binary, best binary"
UNEVEN_SPACE = re.compile(r"\s\s|^\s|\s\Z")
CUT = re.compile(r"(?<=\S)(?=[ \n]\S)")


class PerfectHash:
    """Gives n distinct keys the numbers 0 to n - 1 in about 4 bits a key.

    Each level has a bit for every place that one key alone hashes to; keys
    that share a place go on to the next level. A key's number is the number of
    bits before its own. Other keys get any number or -1.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.before = [np.concatenate([[0], np.cumsum(np.bitwise_count(x), dtype=np.int64)]) for x in levels]

    @staticmethod
    def places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (keys.astype(np.uint64) + np.uint64(level * 0x632BE5AB + 1)) * np.uint64(0x9E3779B97F4A7C15)
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return ((mixed >> np.uint64(32)) % np.uint64(size)).astype(np.int64)

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            size = 64 * (len(keys) // 32 + 1)
            at = cls.places(keys, len(levels), size)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(np.packbits(alone, bitorder="little").view("<u8"))
            keys = keys[~alone[at]]
        return cls(levels)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        out, rest, first = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
        for level, (bits, before) in enumerate(zip(self.levels, self.before)):
            at = self.places(keys[rest], level, 64 * len(bits))
            word, bit = bits[at >> 6], (at & 63).astype(np.uint64)
            here = (word >> bit & np.uint64(1)).astype(bool)
            lower = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            out[rest[here]] = (first + before[at >> 6] + lower)[here]
            rest, first = rest[~here], first + before[-1]
        return out


class PairCounts:
    """The counts of all linked pairs, read from the files that the first pass left."""

    def __init__(self, folder: str, ids_b: int):
        system, path = open_folder(folder)
        self.ids_b, self.shards = ids_b, {}
        for row in pq.read_table(path, filesystem=system).to_pylist():
            number = PerfectHash([np.frombuffer(x, "<u8") for x in row["levels"]])
            vectors = [np.frombuffer(row[name], kind) for name, kind in (("codes", "<i8"), ("docs", "<i8"), ("best", "?"))]
            self.shards[row["shard"]] = (number, *vectors)

    def __call__(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The documents of each pair, and whether no other pair of its first id has more.

        A pair that only documents without tokens hold has none.
        """
        docs, best = np.zeros(len(codes), np.int64), np.zeros(len(codes), np.int64)
        shard = codes // self.ids_b % SHARDS
        for s in np.unique(shard).tolist():
            at = np.flatnonzero(shard == s)
            if s in self.shards:
                number, known, counts, flags = self.shards[s]
                places = number(codes[at])
                counted = (places >= 0) & (known[places] == codes[at])
                docs[at], best[at] = counts[places] * counted, flags[places] & counted
        return docs, best


def byte_of_sign() -> dict[str, int]:
    """The byte that each sign of a byte-level vocabulary stands for: itself if it prints, else one from 256 on."""
    prints = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in prints]
    return {chr(b): b for b in prints} | {chr(256 + i): b for i, b in enumerate(others)}


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted values without repeats."""
    ordered = np.sort(values)
    return ordered[np.concatenate([np.ones(min(1, len(ordered)), bool), ordered[1:] != ordered[:-1]])]


def ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each start, ``size`` numbers each, in a row."""
    return np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


class Aligner:
    """Aligns stretches of text and remembers them; ``limit`` bounds how many."""

    def __init__(self, path_a: str, path_b: str, limit: int = 1_200_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.a = Tokenizer.from_file(path_a)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=path_b)
        signs = byte_of_sign()
        names = {i: token for token, i in self.a.get_vocab().items()}
        self.bytes_a = [bytes(signs[x] for x in names.get(i, "") if x in signs) for i in range(max(names) + 1)]
        self.ids_b = self.b.vocab_size()
        pieces = map(self.b.id_to_piece, range(self.ids_b))
        self.bytes_b = [
            bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)
        ]
        if any(re.search(r"\S[ \n]", x.decode(errors="replace")) for x in [*self.bytes_a, *self.bytes_b]):
            raise ValueError("a token goes on from a word into white space")
        self.sizes_a, self.sizes_b = (np.array(list(map(len, x))) for x in (self.bytes_a, self.bytes_b))
        self.limit, self.counts = limit, None
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        #: By stretch: ids of both (-1: not aligned), groups, links, where its links begin; best links and sum of counts.
        self.table = np.zeros((0, 7), np.int64)
        self.links = np.zeros(0, np.int64)
        self.groups: list[str] = []
        self.new: list[tuple[np.ndarray, np.ndarray]] = []

    def use_counts(self, counts: PairCounts | None) -> None:
        """From now on look up the links of stretches in ``counts``."""
        if counts is not None and counts is not self.counts:
            self.look_up(counts, self.table, self.links)
        self.counts = counts

    @staticmethod
    def look_up(counts: PairCounts, rows: np.ndarray, links: np.ndarray) -> None:
        """Fill in the best links and the sum of counts of stretches whose links stand in a row."""
        ends = np.cumsum(rows[:, 3])
        for column, values in zip((6, 5), counts(links)):
            sums = np.concatenate([[0], np.cumsum(values)])
            rows[:, column] = sums[ends] - sums[ends - rows[:, 3]]

    def stretches(self, text: str) -> list[str]:
        """The text cut before each space or line end between words; a stretch's own first space is left out."""
        if not UNEVEN_SPACE.search(text):
            return text.replace("\n", " \n").split(" ")
        parts = CUT.split(f" {text}")
        return [x[1:] if x[0] == " " and len(x) > 1 and not x[1].isspace() else x for x in parts]

    def numbers(self, texts: list[str]) -> list[np.ndarray]:
        """The numbers of each text's stretches; new stretches are aligned first."""
        if len(self.known) > self.limit:
            self.forget()
        split = [self.stretches(x) if x else [] for x in texts]
        new = list({x for parts in split for x in parts if x not in self.known})
        plain = [x for x in new if x[0] != " " and not x[-1].isspace()]
        for at in range(0, len(plain), 500):
            self.learn(plain[at : at + 500])
        for x in new:
            if x not in self.known:
                self.learn([x])
        if self.new:
            rows, links = (np.concatenate(x) for x in zip(*self.new))
            rows[:, 4] = len(self.links) + np.cumsum(rows[:, 3]) - rows[:, 3]
            if self.counts:
                self.look_up(self.counts, rows, links)
            self.table, self.links, self.new = np.concatenate([self.table, rows]), np.concatenate([self.links, links]), []
        return [np.array(list(map(self.known.__getitem__, parts)), np.int64) for parts in split]

    def learn(self, parts: list[str]) -> None:
        """Align stretches that stand in a row as one text."""
        whole = [x if x[0] in " \n" else f" {x}" for x in parts]
        text = "".join(whole)
        a = self.a.encode_batch_fast([text], add_special_tokens=False)[0].ids
        # The second tokenizer puts a space before the text.
        b = self.b.encode(text[1:]) if text[0] == " " else self.b.encode(text)[1:]
        data = text.encode()
        if b"".join(map(self.bytes_a.__getitem__, a)) != data or b"".join(map(self.bytes_b.__getitem__, b)) != data:
            if len(parts) > 1:
                for x in parts:
                    self.learn([x])
                return
            a, b = [], []
        self.known.update(zip(parts, range(len(self.groups), len(self.groups) + len(parts))))
        ids_a, ids_b = np.array(a, np.int64), np.array(b, np.int64)
        ends_a, ends_b = np.cumsum(self.sizes_a[ids_a]), np.cumsum(self.sizes_b[ids_b])
        ends = np.intersect1d(ends_a, ends_b, assume_unique=True)
        group_a, group_b = np.searchsorted(ends, ends_a), np.searchsorted(ends, ends_b)
        part = np.searchsorted(np.cumsum([len(x.encode()) for x in whole]), ends)
        in_a, in_b = np.bincount(group_a, minlength=len(ends)), np.bincount(group_b, minlength=len(ends))
        from_b = np.cumsum(in_b) - in_b
        partners = in_b[group_a]
        links = np.repeat(ids_a, partners) * self.ids_b + ids_b[ragged(from_b[group_a], partners)]

        rows = np.zeros((len(parts), 7), np.int64)
        for column, of in enumerate((part[group_a], part[group_b], part, np.repeat(part[group_a], partners))):
            rows[:, column] = np.bincount(of, minlength=len(parts))
        if not a:
            rows[:, 0] = -1
        self.new.append((rows, links))
        cuts_a, cuts_b = (np.concatenate([[0], np.cumsum(x)]).tolist() for x in (in_a, in_b))
        names_a, names_b = list(map(str, a)), list(map(str, b))
        texts = [
            f"{','.join(names_a[i:j])}|{','.join(names_b[k:m])}" for i, j, k, m in zip(cuts_a, cuts_a[1:], cuts_b, cuts_b[1:])
        ]
        at = np.concatenate([[0], np.cumsum(rows[:, 2])]).tolist()
        self.groups.extend(";".join(texts[i:j]) for i, j in zip(at, at[1:]))


@functools.lru_cache(maxsize=1)
def aligner(path_a: str, path_b: str) -> Aligner:
    """One aligner per worker process, so tasks share the stretches aligned before."""
    return Aligner(path_a, path_b)


@functools.lru_cache(maxsize=1)
def pair_counts(folder: str, ids_b: int) -> PairCounts:
    return PairCounts(folder, ids_b)


def sliced(batches: Iterator[pa.RecordBatch], size: int = 2_000_000) -> Iterator[tuple[pa.Array, list[str]]]:
    """Ids and texts of some documents at a time, null as empty."""
    for batch in batches:
        texts = [x or "" for x in batch.column("text").to_pylist()]
        start, held = 0, 0
        for end, text in enumerate(texts, 1):
            held += len(text)
            if held >= size or end == len(texts):
                yield batch.column("doc_id")[start:end], texts[start:end]
                start, held = end, 0


def linked_documents(batches: Iterator[pa.RecordBatch], ready: Callable[[], Aligner]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct linked pairs and their number of documents, for all documents of a task; pairs may come again."""
    known, held = ready(), []

    def merged() -> tuple[np.ndarray, np.ndarray]:
        codes, at = np.unique(np.concatenate([x for x, _ in held]), return_inverse=True)
        return codes, np.bincount(at, np.concatenate([n for _, n in held])).astype(np.int64)

    for _, texts in sliced(batches):
        found = []
        for doc, stretches in enumerate(known.numbers(texts)):
            once = distinct(stretches)
            if len(once) and known.table[once, 0].min() >= 0:
                found.append((doc, once))
        if not found:
            continue
        stretch = np.concatenate([x for _, x in found])
        links = known.table[stretch, 3]
        doc = np.repeat(np.repeat([d for d, _ in found], [len(x) for _, x in found]), links)
        codes = known.links[ragged(known.table[stretch, 4], links)]
        held.append(np.unique(distinct(doc << 40 | codes) & ((1 << 40) - 1), return_counts=True))
        if sum(len(x) for x, _ in held) > 4_000_000:
            held = [merged()]
    if held:
        yield merged()


def aligned_tokens(documents: DataFrame, path_a: str | None = None, path_b: str | None = None) -> DataFrame:
    """How each document's tokens of two tokenizers align, and how usual its links are.

    Returns ``doc_id``, ``n_a`` and ``n_b`` tokens, ``n_groups``, ``n_links``, ``n_best`` (links
    that no other partner of their first id beats in documents), ``count_sum``
    (documents that link the same ids, summed over the links) and ``groups_sha256``
    (of the groups written as ``a1,a2|b1;a3|b2,b3``). ``path_a`` names a byte-level
    tokenizer file and ``path_b`` a sentencepiece model; both default to files in
    the folder of the environment variable TOKENIZER_DIR. Control strings in a
    text are plain text. A text that is null, empty or not restored by both
    tokenizers has no tokens: zeros and ''. Rows that repeat an id count as
    documents of their own. Other columns are ignored.

    The table of pairs has at most one entry per pair of vocabulary entries; a
    worker holds it with 17 bytes an entry.
    """
    path_a = path_a or os.path.join(os.environ["TOKENIZER_DIR"], BYTE_LEVEL)
    path_b = path_b or os.path.join(os.environ["TOKENIZER_DIR"], PIECES)
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    folder = fresh_output(documents.sparkSession, "token_pairs")

    def ready() -> Aligner:
        known = aligner(path_a, path_b)
        known.use_counts(None)
        return known

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for codes, docs in linked_documents(batches, ready):
            shard = codes // ready().ids_b % SHARDS
            for s in range(SHARDS):
                mine = shard == s
                columns = [pa.array([s], pa.int32()), *(pa.array([x[mine].tobytes()], pa.binary()) for x in (codes, docs))]
                yield pa.record_batch(columns, ["shard", "codes", "docs"])

    def summed(table: pa.Table) -> pa.Table:
        """The perfect hash of a shard's pairs and the sum of the tasks' counts; all pairs of a first id are here."""
        codes, docs = (np.frombuffer(b"".join(table.column(c).to_pylist()), "<i8") for c in ("codes", "docs"))
        pairs = distinct(codes)
        number = PerfectHash.of(pairs)
        total, keys = np.zeros(len(pairs), np.int64), np.empty(len(pairs), np.int64)
        np.add.at(total, number(codes), docs)
        keys[number(pairs)] = pairs
        first = keys // ids_b
        most = np.zeros(first.max(initial=0) + 1, np.int64)
        np.maximum.at(most, first, total)
        vectors = [[x.tobytes()] for x in (keys, total, total == most[first])]
        columns = [table.column("shard")[:1], pa.array([[x.tobytes() for x in number.levels]], pa.list_(pa.binary()))]
        return pa.table([*columns, *(pa.array(x, pa.binary()) for x in vectors)], ["shard", "levels", "codes", "docs", "best"])

    ids_b = sentencepiece.SentencePieceProcessor(model_file=path_b).vocab_size()
    counted = rows.mapInArrow(count, "shard int, codes binary, docs binary")
    counted.groupBy("shard").applyInArrow(summed, TABLE).write.parquet(folder)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = aligner(path_a, path_b)
        known.use_counts(pair_counts(folder, ids_b))
        for ids, texts in sliced(batches):
            sums, digests = np.zeros((len(texts), 7), np.int64), []
            for doc, stretches in enumerate(known.numbers(texts)):
                found = known.table[stretches]
                if len(found) and found[:, 0].min() >= 0:
                    sums[doc] = found.sum(axis=0)
                    groups = ";".join(map(known.groups.__getitem__, stretches.tolist()))
                    digests.append(hashlib.sha256(groups.encode()).hexdigest())
                else:
                    digests.append("")
            numbers = [pa.array(sums[:, i]) for i in (0, 1, 2, 3, 5, 6)]
            names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
            yield pa.record_batch([ids, *numbers, pa.array(digests, pa.string())], names)

    result = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    return rows.mapInArrow(look_up, result)


def aligned_tokens_job(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of all documents of a data folder align."""
    return aligned_tokens(read_table(spark, root, DOCUMENTS))
