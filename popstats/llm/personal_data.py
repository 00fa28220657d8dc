"""Find and remove personal data, and the words that give it away.

E-mail and IP addresses, card and phone numbers are found by their form. Other
words can reveal them as well: a name that the corpus holds only beside one
phone number tells that number. How much a word reveals is measured over the
corpus. If a share ``p`` of the documents with the word have the entity beside
it, the word leaves ``-log2 p`` bits unknown of the ``-log2 q`` bits that the
entity, in a share ``q`` of all documents, has otherwise. A word that leaves
little is removed. One that doesn't settle the entity but its kind is
generalised to that kind. ``p`` is an estimate that starts from ``q``, so that
a word seen once or twice is judged as well.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from popstats.llm.common import DOCUMENTS, stored, texts_as_bytes
from popstats.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
TERM = "term"

BEFORE_AT = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
# A run of digits is tried from its first digit only: a later start finds nothing else.
IP = re.compile(r"(?<![0-9])[0-9]++\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile("[0-9]")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Buckets of the filter that picks out words before they are looked up; a power of two.
FILTER_BUCKETS = 1 << 26
#: How many documents the share of documents at large counts for in the estimate of a word's own share.
PRIOR_DOCUMENTS = 0.5


def emails(text: str) -> Iterator[tuple[int, int]]:
    start, at = 0, text.find("@")
    while at >= 0:
        local = start + len(text[start:at].rstrip(BEFORE_AT))
        match = DOMAIN.match(text, at) if local < at else None
        if match:
            yield local, match.end()
        start = match.end() if match else at + 1
        at = text.find("@", start)


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def personal_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of every address and number in a text, by kind and start."""
    found = [("email", a, b) for a, b in emails(text)]
    if DIGIT.search(text):
        for m in IP.finditer(text):
            if all(len(x.lstrip("0")) < 4 and int(x) <= 255 for x in m[0].split(".")):
                found.append(("ip", *m.span()))
        for m in CARD.finditer(text):
            if m.end() - m.start() >= 16:
                digits = m[0].replace(" ", "").replace("-", "")
                if 16 <= len(digits) <= 19 and passes_luhn(digits):
                    found.append(("card", *m.span()))
        if "+" in text:
            for m in PHONE.finditer(text):
                if 8 <= len(DIGIT.findall(m[0])) <= 15:
                    found.append(("phone", *m.span()))
    return found


def term_of(word: str) -> bytes:
    """A word without punctuation at its ends, in lower case; empty if it has no letter."""
    term = word.strip(".,;:!?()[]\"'*#$%&").lower()
    return term.encode() if any(map(str.isalpha, term)) else b""


def key_of(value: bytes) -> int:
    return xxhash.xxh64_intdigest(value) - (1 << 63)


def words_near(text: str, start: int, end: int, reach: int) -> list[str]:
    """The ``reach`` words before ``start`` and after ``end``, however long they are."""
    size = 40 * reach
    while True:
        before, after = text[max(0, start - size) : start].split(), text[end : end + size].split()
        # The word at a cut may be a part of one, so there must be one more than is needed.
        if (len(before) > reach or size >= start) and (len(after) > reach or end + size >= len(text)):
            return before[-reach:] + after[:reach]
        size *= 2


def mentions(documents: DataFrame, reach: int) -> DataFrame:
    """``doc_id``, ``spans`` and, for every entity, the words at most ``reach`` words away from it.

    ``near`` holds the kind, the key of the entity's text and the key of each word.
    """
    span = pa.struct([("kind", pa.string()), ("a", pa.int64()), ("b", pa.int64())])
    pair = pa.struct([("kind", pa.string()), ("entity", pa.int64()), ("term", pa.int64())])

    def around(text: str, spans: list[tuple[str, int, int]]) -> set[tuple[str, int, int]]:
        found = set()
        for kind, a, b in spans:
            entity = key_of(text[a:b].encode())
            found |= {(kind, entity, key_of(t)) for t in map(term_of, words_near(text, a, b, reach)) if t}
        return found

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, near = [], []
            for text in batch.column("text").to_pylist():
                own = personal_spans(text or "")
                spans.append([dict(zip(("kind", "a", "b"), x)) for x in own])
                near.append([dict(zip(("kind", "entity", "term"), x)) for x in around(text, own)] if own else [])
            arrays = [batch.column("doc_id"), pa.array(spans, pa.list_(span)), pa.array(near, pa.list_(pair))]
            yield pa.record_batch(arrays, ["doc_id", "spans", "near"])

    schema = "doc_id long, spans array<struct<kind: string, a: long, b: long>>"
    return documents.mapInArrow(find, schema + ", near array<struct<kind: string, entity: long, term: long>>")


def picked(terms: DataFrame) -> np.ndarray:
    """A filter of ``FILTER_BUCKETS`` buckets, one bit each, that passes all ``terms`` and few other words.

    Spark puts the bits together into 64-bit words, so at most a million rows come back for any number of terms.
    """
    buckets = terms.select(F.pmod("term", F.lit(FILTER_BUCKETS)).alias("b"))
    rows = buckets.groupBy(F.expr("b div 64").alias("at")).agg(F.expr("bit_or(shiftleft(1L, int(b % 64)))").alias("bits")).toPandas()
    passes = np.zeros(FILTER_BUCKETS // 64, "<i8")
    passes[rows["at"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64)
    return passes.view(np.uint8)


def passing(passes: np.ndarray, key: int | np.ndarray) -> int | np.ndarray:
    """Whether the filter passes a key, or each of several."""
    at = key % FILTER_BUCKETS
    return passes[at >> 3] >> (at & 7) & 1


def term_counts(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """``term`` and ``n``, the number of documents that have it, for all of ``terms``; others may come too."""
    shared = documents.sparkSession.sparkContext.broadcast(picked(terms))

    def table(counts: Counter[int]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(counts.keys(), pa.int64()), pa.array(counts.values(), pa.int64())], ["term", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passes, keys, counts = shared.value, {}, Counter()
        for batch in batches:
            for text in texts_as_bytes(batch.column("text")):
                found = set()
                for word in set(text.split()):
                    key = keys.get(word)
                    if key is None:
                        term = term_of(word.decode())
                        key = key_of(term) if term else 0
                        key = keys[word] = key if term and passing(passes, key) else 0
                    if key:
                        found.add(key)
                counts.update(found)
            if len(keys) > 400_000:
                keys.clear()
            if len(counts) > 400_000:
                yield table(counts)
                counts.clear()
        yield table(counts)

    return documents.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))


def disclosing_terms(documents: DataFrame, found: DataFrame, left: float) -> DataFrame:
    """``term`` and ``action`` of the words that leave at most the share ``left`` of an entity or its kind unknown."""
    near = found.select("doc_id", F.inline("near"))
    by_term = near.select("doc_id", "term").distinct().groupBy("term").agg(F.count("*").alias("beside"))
    by_term = stored(by_term, "terms_near_any")
    counts = stored(term_counts(documents, by_term), "term_counts")
    total = documents.count()
    # No entity is rarer than one document, so a word with a lower share than this discloses none.
    highest = (F.col("beside") + PRIOR_DOCUMENTS) / (F.col("n") + PRIOR_DOCUMENTS)
    possible = by_term.join(counts, "term").where(highest >= max(total, 1) ** -left * 0.999).select("term", "n")
    possible = stored(possible, "possible_terms")
    shared = documents.sparkSession.sparkContext.broadcast(picked(possible))

    def only_possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(passing(shared.value, batch.column("term").to_numpy()).astype(bool)))

    # Very common words are gone before the joins, where each would be one large group.
    near = near.mapInArrow(only_possible, near.schema)
    by_entity = near.groupBy("term", "kind", "entity").agg(F.count("*").alias("beside"))
    by_kind = near.select("doc_id", "term", "kind").distinct().groupBy("term", "kind").agg(F.count("*").alias("beside"))

    def share_left(entities: tuple[DataFrame, DataFrame], by: list[str]) -> DataFrame:
        joined = entities[0].join(possible, "term").join(entities[1], by)
        usual = F.col("holders") / F.lit(total)
        share = (F.col("beside") + PRIOR_DOCUMENTS * usual) / (F.col("n") + PRIOR_DOCUMENTS)
        return joined.where(-F.log2(F.least(share, F.lit(1.0))) <= -F.log2(usual) * left).select("term").distinct()

    spans = found.select("doc_id", F.explode(F.array_distinct("near.entity")).alias("entity"))
    holders = spans.groupBy("entity").agg(F.count("*").alias("holders"))
    kinds = found.select(F.explode(F.array_distinct("spans.kind")).alias("kind")).groupBy("kind")
    removed = share_left((by_entity, holders), ["entity"]).withColumn("action", F.lit("remove"))
    general = share_left((by_kind, kinds.agg(F.count("*").alias("holders"))), ["kind"])
    return removed.union(general.join(removed, "term", "left_anti").withColumn("action", F.lit("generalise")))


def term_spans(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """``doc_id`` and ``terms``: start, end and action of every disclosing word of a document."""
    shared = documents.sparkSession.sparkContext.broadcast(picked(terms))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passes, known = shared.value, {}

        def key(word: str) -> int:
            if word not in known:
                if len(known) > 400_000:
                    known.clear()
                term = term_of(word)
                value = key_of(term) if term else 0
                known[word] = value if term and passing(passes, value) else 0
            return known[word]

        for batch in batches:
            rows = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                if text and any(map(key, set(text.split()))):
                    rows += [(doc, key(m[0]), *m.span()) for m in WORD.finditer(text) if key(m[0])]
            arrays = [pa.array([r[i] for r in rows], pa.int64()) for i in range(4)]
            yield pa.record_batch(arrays, ["doc_id", "term", "a", "b"])

    found = documents.mapInArrow(find, "doc_id long, term long, a long, b long").join(terms, "term")
    return found.groupBy("doc_id").agg(F.array_sort(F.collect_set(F.struct("a", "b", "action"))).alias("terms"))


def personal_data(documents: DataFrame, reach: int = 5, left: float = 0.1) -> DataFrame:
    """The personal data of every row of ``documents``.

    Returns ``doc_id``, the number of spans per kind (``n_email``, ``n_ip``,
    ``n_card``, ``n_phone``), ``base_sha256`` over them, ``spans`` (all spans as
    kind:start:end, comma-joined, disclosing words last with the kind
    ``term``) and ``terms``, the disclosing words with what to do with them. A
    word counts as disclosing if it stands at most ``reach`` words from the
    entity and leaves at most the share ``left`` of it unknown. Words are looked up in every document, also in
    those without the entity.

    A null text counts as empty. Rows that share an id share their disclosing
    words; rows without an id have none. Other columns are ignored.
    """
    columns = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = stored(mentions(columns, reach), "personal_spans")
    terms = stored(disclosing_terms(columns, found, left), "disclosing_terms")
    own = stored(term_spans(columns, terms), "disclosing_spans")
    joined = found.select("doc_id", "spans").join(own, "doc_id", "left")

    def listed(column: str, kind: Callable[[F.Column], F.Column]) -> F.Column:
        return F.transform(column, lambda x: F.concat_ws(":", kind(x), x["a"], x["b"]))

    base = listed("spans", lambda x: x["kind"])
    extra = F.coalesce(listed("terms", lambda x: F.lit(TERM)), F.array().cast("array<string>"))
    counts = [F.size(F.filter("spans", lambda x: x["kind"] == k)).cast("long").alias(f"n_{k}") for k in KINDS]
    return joined.select(
        "doc_id",
        *counts,
        F.sha2(F.array_join(base, ","), 256).alias("base_sha256"),
        F.array_join(F.concat(base, extra), ",").alias("spans"),
        "terms",
    )


def sanitise(text: str, spans: str, actions: list[str]) -> str:
    """The text with each span replaced by its kind in brackets; disclosing words to be removed go.

    ``spans`` is that column of ``personal_data``; ``actions`` holds the action of each disclosing word in order.
    """
    left, cuts = iter(actions), []
    for kind, a, b in (x.split(":") for x in spans.split(",") if x):
        removed = kind == TERM and next(left) == "remove"
        cuts.append((int(a), int(b), "" if removed else f"[{kind.upper()}]"))
    out, at = [], 0
    for a, b, put in sorted(cuts):
        if a >= at:
            out += [text[at:a], put]
        at = max(at, b)
    return "".join([*out, text[at:]])


def personal_data_job(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in all documents of a data folder."""
    return personal_data(read_table(spark, root, DOCUMENTS))
