"""Readers for the text tables and small helpers that the operators share."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.session import checkpoint_root


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of the folder ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def pick(df: DataFrame, **columns: str) -> DataFrame:
    """Only the named columns, renamed: ``pick(df, id="doc_id")``; other columns cannot clash."""
    return df.select(*(df[source].alias(name) for name, source in columns.items()))


#: Size of the bitmap of :func:`member_test`, whatever the number of ids.
BITMAP_BITS = 1 << 24
_BUCKET_BITS = 1 << 15


def member_test(ids: DataFrame, column: str = "id", salt: int = 0) -> Callable[[Column], Column]:
    """A test that every id of ``ids`` passes and that few others pass; which ones depends on ``salt``.

    It keeps most rows of a large table out of a join with ``ids``. The bitmap behind it takes
    2 MB at any size; with very many ids more rows pass, and the join decides about them. Spark looks the
    bits up itself, so a task that also runs Python functions needs no second Python process for it.
    """
    def place(value: Column) -> Column:
        return F.pmod(F.xxhash64(value, *[F.lit(salt)] * bool(salt)), F.lit(BITMAP_BITS))

    spots = ids.select((place(F.col(column)) + 1).alias("at"))
    bits = np.zeros(BITMAP_BITS // 8, np.uint8)
    for row in spots.groupBy(F.bitmap_bucket_number("at").alias("bucket")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("bits")).toLocalIterator():
        start = (row["bucket"] - 1) * _BUCKET_BITS // 8
        bits[start:start + _BUCKET_BITS // 8] = np.frombuffer(row["bits"], np.uint8)
    words = ids.sparkSession.createDataFrame(pa.table({"words": pa.array([bits.view("<i8")], pa.list_(pa.int64()))}))

    def test(value: Column) -> Column:
        at = place(value)
        word = F.get(words.scalar(), F.shiftright(at, 6).cast("int"))
        return F.getbit(word, F.pmod(at, F.lit(64)).cast("int")) == 1

    return test


def exact_member_test(ids: DataFrame, others: DataFrame) -> Callable[[Column], Column]:
    """A test that every ``id`` of ``ids`` passes and none of ``others``; neither has nulls or ids of the other.

    It selects rows of a large table where they lie, without a join that moves them. A bitmap of
    the ids lets some others pass; a second one of these takes them out again, a third one returns the
    ids that the second took out by mistake, and so on until nothing is left. Each list is a small part of
    the one two before.
    """
    tests = []
    while not tests or not ids.isEmpty():
        tests.append(member_test(ids, salt=len(tests)))
        ids, others = settled(others.where(tests[-1](F.col("id")))), ids

    def test(value: Column) -> Column:
        passed = tests[-1](value)
        for earlier in reversed(tests[:-1]):
            passed = earlier(value) & ~passed
        return passed

    return test
