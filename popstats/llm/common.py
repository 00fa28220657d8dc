"""What the corpus operations share: stored steps, byte access to text columns and word caches."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from popstats.session import fresh_output

DOCUMENTS = "documents"
PAGES = "pages"
BENCHMARK = "benchmark"
LABELS = "labels"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a step to the shared work folder and read it back.

    Later steps then start from files that every executor can reach, so a
    lost executor costs a read and not the work behind the step.
    """
    spark = df.sparkSession
    path = fresh_output(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def texts_as_bytes(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of a text column, null as empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def fold(id_column: str, folds: int) -> Column:
    """A stable fold number of a row, from the CRC-32 of its id written as text."""
    return F.crc32(F.col(id_column).cast("string")) % folds


class WordMemo(dict):
    """Values of words, worked out once per distinct word and worker.

    ``limit`` bounds the memory: a full memo is emptied and fills again with
    the words then in use, which changes no value.
    """

    def __init__(self, value_of: Callable[[bytes], object], limit: int = 400_000):
        super().__init__()
        self.value_of = value_of
        self.limit = limit

    def __missing__(self, word: bytes) -> object:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = self.value_of(word)
        return value
