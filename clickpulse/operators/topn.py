"""Top-N per group with deterministic tie-breaking.

``row_number`` over ``(group) ORDER BY count DESC, key ASC`` ranks 1..N with
ties broken by the smaller key. Spark plans a partial ``WindowGroupLimit``
before the shuffle, so each map task sends at most N rows per group no matter
how many keys a group has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, group_cols: Sequence[str], count_col: str, key_cols: Sequence[str],
          n: int = 5, rank_col: str = "rnk") -> DataFrame:
    """Keep the ``n`` rows with the highest ``count_col`` per group, ranked 1..n."""
    if n <= 0:
        raise ValueError("n must be positive")
    order = [F.col(count_col).desc()] + [F.col(k).asc_nulls_first() for k in key_cols]
    window = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(window)).where(F.col(rank_col) <= n)


def top_n_overall(df: DataFrame, count_col: str, key_cols: Sequence[str], n: int = 5,
                  rank_col: str = "rnk") -> DataFrame:
    """Global top-N: each task keeps its own best ``n`` before one small final sort."""
    order = [F.col(count_col).desc()] + [F.col(k).asc_nulls_first() for k in key_cols]
    best = df.orderBy(*order).limit(n)
    window = Window.orderBy(*order)
    return best.withColumn(rank_col, F.row_number().over(window))
