"""Scans in arrival order without funnelling the data through one task.

A running count or running maximum in arrival order is a prefix computation.
A plain ``Window`` with no partition (or partitioned by a hot key) would put
every row in one task. Instead the rows are range-partitioned on the order
columns into contiguous *blocks*; each block is scanned on its own, the small
table of per-block totals (one row per block, or per key and block) is scanned
once, and the prefix of the earlier blocks is joined back. The numbered blocks
are checkpointed to the shared checkpoint folder, because range bounds come
from a sample: every reader of the blocks, and any recomputation after a lost
executor, must see the same numbering. The block table is
bounded by the number of blocks (times the number of keys), and adaptive
execution turns that join into a broadcast once it has measured the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.session import checkpoint_root


def _num_blocks(df: DataFrame, num_blocks: int | None) -> int:
    if num_blocks:
        return num_blocks
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def arrival_blocks(df: DataFrame, order_cols: Sequence[str], num_blocks: int | None = None,
                   block_col: str = "block") -> DataFrame:
    """Range-partition on ``order_cols`` and number the contiguous blocks in order.

    The result is checkpointed (eagerly) so the numbering is fixed once.
    """
    n = _num_blocks(df, num_blocks)
    checkpoint_root(df.sparkSession)
    blocked = df.repartitionByRange(n, *order_cols).withColumn(block_col, F.spark_partition_id())
    return blocked.checkpoint(eager=True)


def _order(order_cols: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in order_cols]


def prior_max(df: DataFrame, value_col: str, order_cols: Sequence[str], out_col: str,
              num_blocks: int | None = None) -> DataFrame:
    """Add ``out_col``: the largest ``value_col`` among rows strictly earlier in order.

    Null when no earlier row has a value. ``order_cols`` must give every row a
    distinct position.
    """
    blocked = arrival_blocks(df, order_cols, num_blocks, "_block")
    earlier_in_block = Window.partitionBy("_block").orderBy(*_order(order_cols)).rowsBetween(
        Window.unboundedPreceding, -1)
    local = blocked.withColumn("_local", F.max(value_col).over(earlier_in_block))
    block_max = blocked.groupBy("_block").agg(F.max(value_col).alias("_block_max"))
    earlier_blocks = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = block_max.select("_block", F.max("_block_max").over(earlier_blocks).alias("_before"))
    joined = local.join(before, "_block", "left")
    return joined.withColumn(out_col, F.greatest("_local", "_before")).drop(
        "_block", "_local", "_before")


def running_count(df: DataFrame, key_col: str, order_cols: Sequence[str], out_col: str,
                  num_blocks: int | None = None) -> DataFrame:
    """Add ``out_col``: rows with the same ``key_col`` (nulls alike) at or before this row."""
    blocked = arrival_blocks(df, order_cols, num_blocks, "_block")
    in_block = Window.partitionBy(key_col, "_block").orderBy(*_order(order_cols))
    local = blocked.withColumn("_local", F.row_number().over(in_block))
    totals = blocked.groupBy(key_col, "_block").agg(F.count(F.lit(1)).alias("_n"))
    earlier_blocks = Window.partitionBy(key_col).orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    before = totals.select(
        F.col(key_col).alias("_key"), F.col("_block").alias("_b"),
        F.coalesce(F.sum("_n").over(earlier_blocks), F.lit(0)).alias("_before"))
    joined = local.join(
        before, local[key_col].eqNullSafe(before["_key"]) & (local["_block"] == before["_b"]))
    return joined.withColumn(out_col, F.col("_local") + F.col("_before")).drop(
        "_block", "_local", "_before", "_key", "_b")
