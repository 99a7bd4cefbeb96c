"""Looking back along each key's own timeline without one task per key.

Rows are range-partitioned by key and time into blocks, and each key is windowed within its
blocks. The last row of each key and block goes into a small table, where the key's first row in
a later block finds its predecessor. A key with very many rows is so spread over many tasks,
even if they all fall on one day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.operators.ordered import arrival_blocks


def timeline(df: DataFrame, key: str, order: Sequence[str], num_blocks: int | None = None) -> DataFrame:
    """``df`` in numbered blocks (column ``_block``) for :func:`carried`; ``order`` ranks a key's rows."""
    return arrival_blocks(df, [key, *order], num_blocks, "_block")


def carried(blocked: DataFrame, key: str, order: Sequence[str], within: Column, last: Column, name: str) -> DataFrame:
    """``blocked`` with column ``name``: ``within`` over the rows of the same key and block, or where
    that is null the newest non-null ``last`` (an aggregate) of the key's earlier blocks.

    Keys must not be null.
    """
    ends = blocked.groupBy(key, "_block").agg(last.alias("_last"))
    earlier = Window.partitionBy(key).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.select(key, "_block", F.last("_last", ignorenulls=True).over(earlier).alias("_carried"))
    here = blocked.withColumn("_here", within.over(Window.partitionBy(key, "_block").orderBy(*order)))
    return (here.join(ends, [key, "_block"]).withColumn(name, F.coalesce("_here", "_carried"))
            .drop("_here", "_carried"))
