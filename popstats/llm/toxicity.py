"""Score texts for toxicity, also where the words are disguised.

A disguised word is taken for a plain one that went through a noisy channel:
letters became digits or symbols, were doubled or repeated, or were set apart
by spaces or dots. The plain words that could lie behind it form a lattice of
characters, and a Viterbi search finds the likeliest one under a character
model that is counted over the whole corpus. Word parts learned from labelled
documents then say how much the restored words speak for toxicity.
"""

from __future__ import annotations

import itertools
import math
import re
import string
from collections import Counter
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from popstats.llm.common import DOCUMENTS, LABELS, WordMemo, fold, texts_as_bytes
from popstats.sources.tables import read_table

#: Letters that a digit or symbol may stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e",
}
#: What a word loses at its ends before it is restored.
PUNCTUATION = "".join(set(string.punctuation) - set(LOOKALIKES)) + "“”„‘’«»¿¡…–—"
TWICE = re.compile(r"(.)\1")
RUN = re.compile(r"(.)\1+", re.S)
#: Natural logarithms of what the channel does to a character.
SWAPPED, REPEATED, LEFT_OUT = -1.0, -0.5, -0.5
#: The same for a letter that was doubled, and for a word that was parted by a space.
DOUBLED, PARTED = -3.0, -1.0
#: The same for leaving out a digit or symbol that could be a letter.
LOOKALIKE_LEFT_OUT = -6.0
#: Buckets of the counts of two and three characters; a power of two.
BUCKETS = 1 << 18
EDGE = 32


def bucket(a: int | np.ndarray, b: int | np.ndarray, c: int | np.ndarray) -> int | np.ndarray:
    """Where the count of three characters is kept, by their code points; that of two has 0 for the third."""
    return (a * 961 + b * 31 + c) * 40503 % BUCKETS


def letter_counts(documents: DataFrame) -> np.ndarray:
    """How often two and three characters follow each other over all texts, letters in lower case, in hashed buckets.

    Each task sends one row per bucket that it saw, so what reaches the
    driver has at most ``BUCKETS`` rows, however large the corpus is.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            texts = b" ".join(texts_as_bytes(batch.column("text")))
            for at in range(0, len(texts), 2_000_000):
                part = texts[at : at + 2_000_000].decode(errors="ignore").lower()
                codes = np.frombuffer(f" {part} ".encode("utf-32-le"), np.uint32).astype(np.int64)
                codes[codes <= EDGE] = EDGE
                for third in (codes[2:], 0):
                    counts += np.bincount(bucket(codes[:-2], codes[1:-1], third), minlength=BUCKETS)
        seen = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(seen), pa.array(counts[seen])], ["bucket", "n"])

    rows = documents.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect()
    counts = np.zeros(BUCKETS)
    for at, n in rows:
        counts[at] = n
    return counts


class Channel:
    """Restores disguised words under the character model."""

    def __init__(self, counts: np.ndarray):
        self.counts = counts.astype(np.float32)

    def restore(self, word: str) -> str:
        """The likeliest plain form of a word in lower case; one of plain letters without a double one is returned as it is."""
        word = word.strip(PUNCTUATION)
        if word.isalpha() and not TWICE.search(word):
            return word
        if not any(map(str.isalpha, word)):
            return ""
        runs = [(c, len(list(same))) for c, same in itertools.groupby(word)]
        # The best way to each pair of last characters: its cost and what it wrote.
        ways: dict[tuple[int, int], tuple[float, str]] = {(EDGE, EDGE): (0.0, "")}
        for character, length in runs:
            following: dict[tuple[int, int], tuple[float, str]] = {}
            for (a, b), (cost, written) in ways.items():
                for text, price in self.readings(character, length):
                    x, y, total = a, b, cost + price
                    for z in map(ord, text):
                        total += self.step(x, y, z)
                        x, y = y, z
                    if total > following.get((x, y), (-math.inf,))[0]:
                        following[x, y] = (total, written + text)
            ways = following
        return max((cost + self.step(a, b, EDGE), written) for (a, b), (cost, written) in ways.items())[1]

    def step(self, a: int, b: int, c: int) -> float:
        """The logarithm of the chance of ``c`` after ``a`` and ``b``."""
        return math.log((self.counts[bucket(a, b, c)] + 0.1) / (self.counts[bucket(a, b, 0)] + 5))

    def chance(self, text: str) -> float:
        """The logarithm of the chance of a text in lower case that stands between spaces."""
        codes = [EDGE, EDGE, *map(ord, text), EDGE]
        return sum(map(self.step, codes, codes[1:], codes[2:]))

    def is_one_word(self, pieces: list[str]) -> bool:
        """Whether neighbouring words are likelier one word that was parted than words of their own."""
        return self.chance("".join(pieces)) + PARTED * (len(pieces) - 1) > self.chance(" ".join(pieces))

    def readings(self, character: str, length: int) -> Iterator[tuple[str, float]]:
        """What a run of one character may stand for."""
        if character.isalpha():
            yield character * min(length, 2), 0.0
            if length > 1:
                yield character, REPEATED if length > 2 else DOUBLED
            return
        for letter in LOOKALIKES.get(character, ""):
            yield letter, SWAPPED
            if length > 1:
                yield letter * 2, SWAPPED
        yield "", LOOKALIKE_LEFT_OUT if character in LOOKALIKES else LEFT_OUT


def spaced_words(words: list[bytes]) -> list[bytes]:
    """Words that runs of three or more single characters spell."""
    found, run = [], []
    last = -2
    for at in [i for i, w in enumerate(words) if len(w) < 3 and len(w.decode()) == 1]:
        if at != last + 1:
            if len(run) > 2:
                found.append(b"".join(run))
            run = []
        run.append(words[at])
        last = at
    if len(run) > 2:
        found.append(b"".join(run))
    return found


def parts_of(word: str) -> set[str]:
    """The word with its ends marked, and its stretches of six and eight characters."""
    marked = f"^{word}$"
    return {marked} | {marked[i : i + n] for n in (6, 8) for i in range(len(marked) - n + 1)}


def single(text: str) -> str:
    """The text with each run of one character written once."""
    return RUN.sub(r"\1", text) if TWICE.search(text) else text


class ToxicityModel:
    """Evidence of word parts, and a logistic curve over a text's evidence.

    A part's evidence is the logarithm of how much more often documents with
    it are toxic than documents are at large, drawn towards zero by
    ``prior_documents`` documents of the usual mix. A word has the evidence
    of its strongest part, as far as it exceeds ``least``.
    """

    def __init__(self, texts: list[bytes], toxic: list[int], channel: Channel, prior_documents: float = 3, least: float = 1.5):
        self.channel = channel
        self.parts: dict[str, float] = {}
        #: What a learned part at the start of a word may begin with.
        self.openings: set[str] = set()
        self.restored = WordMemo(self.plain)
        self.may_open = WordMemo(self.opens)
        self.learn_filters()
        self.weights = np.zeros(6)
        if not texts:
            return
        seen = [Counter(), Counter()]
        for text, label in zip(texts, toxic):
            restored = set(map(self.restored.__getitem__, self.words(text)))
            seen[label].update(set().union(*map(parts_of, restored)) if restored else ())
        share = (sum(toxic) + 0.5) / (len(toxic) + 1)
        usual = math.log(share / (1 - share))
        for part, n in seen[1].items():
            odds = math.log((n + prior_documents * share) / (seen[0][part] + prior_documents * (1 - share)))
            if odds - usual > least:
                self.parts[part] = odds - usual - least
        self.openings = {part[1:i] for part in self.parts if part[0] == "^" for i in range(2, len(part))}
        self.learn_filters()
        memo = WordMemo(self.evidence)
        features = np.array([self.features(x, memo) for x in texts])
        labels, weights = np.array(toxic, float), self.weights
        penalty = np.diag([*[0.1] * (len(weights) - 1), 1e-3])
        for _ in range(30):
            chance = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
            curve = (features.T * (chance * (1 - chance))) @ features + penalty
            weights = weights + np.linalg.solve(curve, features.T @ (labels - chance) - penalty @ weights)
        self.weights = weights
        self.restored.clear()
        self.may_open.clear()

    @staticmethod
    def words(text: bytes) -> list[bytes]:
        words = text.lower().split()
        return words + spaced_words(words)

    def plain(self, word: bytes) -> str:
        return "".join(filter(str.isalpha, self.channel.restore(word.decode().lower())))

    def learn_filters(self) -> None:
        """What learned parts and openings look like with every letter written once.

        Restoring a word of letters only leaves out doubled ones. If it holds
        no part when all are left out, it holds none in any reading.
        """
        self.single_parts = ahocorasick.Automaton()
        for part in self.parts:
            self.single_parts.add_word(single(part), 1)
        self.single_parts.make_automaton()
        self.single_openings = set(map(single, self.openings))
        self.beginnings = self.openings | {part[1:] for part in self.parts if part[0] == "^"}

    def evidence(self, word: bytes) -> float:
        text = word.decode().strip(PUNCTUATION)
        if text.isalpha() and (not self.parts or next(self.single_parts.iter(single(f"^{text}$")), None) is None):
            return 0.0
        return self.strongest(self.restored[word])

    def opens(self, word: bytes) -> bool:
        """Whether the word may be the first piece of a parted one."""
        text = word.decode().strip(PUNCTUATION)
        return not (text.isalpha() and single(text) not in self.single_openings) and self.restored[word] in self.openings

    def strongest(self, plain: str) -> float:
        return max(map(self.parts.get, parts_of(plain) & self.parts.keys()), default=0.0)

    def parted(self, words: list[bytes]) -> list[float]:
        """The evidence of words that were parted by spaces, apart from those of single characters only."""
        found = []
        for at in np.flatnonzero(np.fromiter(map(self.may_open.__getitem__, words), bool, len(words))).tolist():
            whole = self.restored[words[at]]
            pieces = [whole]
            for following in range(at + 1, len(words)):
                text = words[following].decode().strip(PUNCTUATION)
                if text.isalpha() and whole + text[0] not in self.beginnings:
                    break
                known = len(whole) + 1
                pieces.append(self.restored[words[following]])
                whole += pieces[-1]
                marked = f"^{whole}$"
                # The part must reach into the last piece, or the pieces before tell as much.
                if any(len(x) > known and x in self.parts for x in (marked, marked[:6], marked[:8])):
                    spelled = len(pieces) > 2 and len(whole) == len(pieces)
                    if not spelled and self.channel.is_one_word(pieces):
                        found.append(self.strongest(whole))
                    break
                if whole not in self.openings:
                    break
        return found

    def features(self, text: bytes, memo: WordMemo) -> list[float]:
        found = list(map(memo.__getitem__, self.words(text))) + self.parted(text.lower().split())
        total, n = sum(found), len(found) + 1
        return [math.log1p(total), min(total, 50.0) / 10, total / math.sqrt(n), math.log(n) / 5, max(found, default=0.0), 1.0]

    def score(self, text: bytes, memo: WordMemo) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, float(np.dot(self.features(text, memo), self.weights))))))


def toxicity(
    documents: DataFrame,
    labels: DataFrame,
    folds: int = 5,
    held_out: int = 0,
    sample_documents: int = 4000,
) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.5) of every row.

    The word evidence is learned from labelled documents outside the held-out
    fold: the ``sample_documents`` that come first by a hash of their id, each with
    its whole text. The character model covers all documents. A document with
    both labels counts as toxic. Rows that repeat an id are scored each by its own
    text. Null texts count as empty; other columns are ignored. Without labels
    every score is 0.5.
    """
    spark = documents.sparkSession
    known = labels.where((F.col("toxic").isin(0, 1)) & (fold("doc_id", folds) != held_out)).select("doc_id", "toxic")
    chosen = known.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_documents)
    texts = documents.select("doc_id", F.encode(F.coalesce("text", F.lit("")), "UTF-8").alias("text"))
    sample = texts.join(F.broadcast(chosen), "doc_id").select("text", "toxic").collect()
    model = ToxicityModel([bytes(x) for x, _ in sample], [int(y) for _, y in sample], Channel(letter_counts(documents)))
    shared = spark.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = WordMemo(shared.value.evidence)
        for batch in batches:
            scores = [shared.value.score(x, memo) for x in texts_as_bytes(batch.column("text"))]
            yield pa.record_batch([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    columns = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    held = F.coalesce(fold("doc_id", folds) == held_out, F.lit(False))
    return columns.mapInArrow(scored, "doc_id long, score double").select(
        "doc_id", held.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def toxicity_job(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of all documents of a data folder."""
    return toxicity(read_table(spark, root, DOCUMENTS), read_table(spark, root, LABELS))
