"""Identify the language of a text by cross-parsing entropy.

For each language a suffix automaton holds some labelled words. A text is read
from left to right in phrases, each the longest that occurs in those words. A
text in the automaton's language needs few phrases, so the language with the
fewest phrases, weighed by what a phrase costs, is the answer. Phrases end
with their word. A word's phrases are thus counted once, wherever it occurs.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from popstats.llm.common import DOCUMENTS, WordMemo, fold, texts_as_bytes
from popstats.sources.tables import read_table

UNKNOWN = "und"
#: Bits for the count of one language's phrases in a text.
COUNT_BITS = 48


def letters_of(word: bytes) -> str:
    """The lower-case letters of a word, marks and digits left out."""
    text = word.decode().lower()
    return text if text.isalpha() else "".join(filter(str.isalpha, text))


class SuffixAutomaton:
    """All substrings of a text, as the states that each state's next characters lead to; state 0 is the start."""

    def __init__(self, text: str):
        self.size = len(text)
        outgoing: list[dict[str, int]] = [{}]
        links, lengths, last = [-1], [0], 0
        for character in text:
            new = len(outgoing)
            outgoing.append({})
            lengths.append(lengths[last] + 1)
            links.append(0)
            at = last
            while at >= 0 and character not in outgoing[at]:
                outgoing[at][character] = new
                at = links[at]
            if at >= 0:
                target = outgoing[at][character]
                if lengths[target] != lengths[at] + 1:
                    copy = len(outgoing)
                    outgoing.append(dict(outgoing[target]))
                    lengths.append(lengths[at] + 1)
                    links.append(links[target])
                    while at >= 0 and outgoing[at].get(character) == target:
                        outgoing[at][character] = copy
                        at = links[at]
                    links[target] = target = copy
                links[new] = target
            last = new
        self.steps = outgoing

    def linked(self) -> dict[str, dict]:
        """The start as a dictionary from characters to the states behind them, which are such dictionaries too."""
        states: list[dict[str, dict]] = [{} for _ in self.steps]
        for state, targets in zip(states, self.steps):
            state.update((character, states[target]) for character, target in targets.items())
        return states[0]


def phrases(start: dict[str, dict], word: str) -> int:
    """The number of longest matches that the word falls into; an unknown character is a phrase of its own."""
    count, state = 0, start
    for character in word:
        following = state.get(character)
        if following is None:
            count += 1
            following = start.get(character, start)
        elif state is start:
            count += 1
        state = following
    return count


def training_words(documents: DataFrame, sample_documents: int, sample_characters: int) -> dict[str, str]:
    """Distinct words of each language from a bounded sample of its labelled documents, read whole.

    The sample takes ``sample_documents`` rows per language, in the order of a
    hash of their id. Texts of more than ``sample_characters`` characters are
    taken only where there are too few others.
    """
    labelled = documents.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    order = Window.partitionBy("lang").orderBy("long", F.xxhash64("doc_id"), "doc_id")
    chosen = (
        labelled.select("doc_id", "lang", (F.length("text") > sample_characters).alias("long"))
        .withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= sample_documents)
        .drop("long")
    )
    texts = labelled.select("doc_id", "text")
    words: dict[str, dict[str, None]] = {}
    for row in texts.join(F.broadcast(chosen), "doc_id").orderBy("lang", "place").toLocalIterator():
        words.setdefault(row["lang"], {}).update(dict.fromkeys(map(letters_of, row["text"].encode().split())))
    return {lang: "".join(f" {w}" for w in found if w) for lang, found in words.items()}


def languages(documents: DataFrame, training: dict[str, str]) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every row, from the labelled words of each language.

    ``score`` is the runner-up's lead in cost, 0 for a tie and near 1 for a
    clear answer; ties go to the first language by name. A text that is null
    or has no letter is ``und`` with score 0, and so is every text if nothing
    is labelled.
    """
    names = sorted(x for x in training if training[x])
    shared = documents.sparkSession.sparkContext.broadcast([SuffixAutomaton(training[x]) for x in names])

    def guess(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        costs = [math.log2(x.size + 1) for x in shared.value]
        starts = [x.linked() for x in shared.value]

        def counts(word: bytes) -> int:
            letters = letters_of(word)
            marked = f" {letters}"
            return sum(phrases(x, marked) << COUNT_BITS * i for i, x in enumerate(starts)) if letters else 0

        memo = WordMemo(counts)
        for batch in batches:
            found, scores = [], []
            for text in texts_as_bytes(batch.column("text")):
                total = sum(map(memo.__getitem__, text.lower().split()))
                bits = [(total >> COUNT_BITS * i & (1 << COUNT_BITS) - 1) * cost for i, cost in enumerate(costs)]
                least = min(bits, default=0)
                found.append(names[bits.index(least)] if total else UNKNOWN)
                others = sorted(bits)[1:2] or [2 * least]
                scores.append(1 - least / others[0] if total else 0.0)
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(found, pa.string()), pa.array(scores, pa.float64())],
                ["doc_id", "lang_pred", "score"],
            )

    columns = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return columns.mapInArrow(guess, "doc_id long, lang_pred string, score double")


def identify(
    documents: DataFrame,
    folds: int = 4,
    held_out: int = 2,
    sample_documents: int = 100,
    sample_characters: int = 2000,
) -> DataFrame:
    """Predict every document's language, learning from labelled documents outside the held-out fold.

    Adds to ``languages`` the column ``held_out``: whether the CRC-32 of the
    id leaves the remainder ``held_out`` by ``folds``. Labels and ids play no
    part in a prediction. Columns other than ``doc_id``, ``text`` and
    ``lang`` are ignored.
    """
    learned = documents.where(fold("doc_id", folds) != held_out)
    training = training_words(learned, sample_documents, sample_characters)
    held = F.coalesce(fold("doc_id", folds) == held_out, F.lit(False)).alias("held_out")
    return languages(documents, training).select("doc_id", held, "lang_pred", "score")


def with_language(documents: DataFrame, wanted: Collection[str] | None = None, **options: int) -> DataFrame:
    """The rows of ``documents`` whose text is in one of the ``wanted`` languages, or in any if none are named.

    Texts without letters go. Rows that share an id stay or go together; rows without an id stay.
    """
    found = identify(documents, **options)
    other = F.col("lang_pred") == UNKNOWN
    if wanted is not None:
        other |= ~F.col("lang_pred").isin(*wanted)
    rejected = found.where(other).select("doc_id")
    return documents.join(rejected, "doc_id", "left_anti")


def identify_job(spark: SparkSession, root: str) -> DataFrame:
    """The language of all documents of a data folder."""
    return identify(read_table(spark, root, DOCUMENTS))
