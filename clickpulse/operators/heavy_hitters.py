"""Approximate per-window top-N with a bounded count error (heavy hitters).

Each Spark task summarises its own rows per pane: it keeps the keys whose local
count exceeds ``epsilon`` times the pane's local total, plus its local top N.
Only these summaries (at most ``N + 1/epsilon`` keys per pane and task) are
shuffled, however many distinct keys the data holds. A key loses at most
``epsilon`` times a pane's local total in each task, so over a window its
summed estimate is never above its true count and at most ``epsilon * V`` below
it, where ``V`` is the window's total. Ranking by these estimates lists every
key whose true count beats the N-th true count by more than ``epsilon * V`` and
no key that trails it by more, and keeping each task's local top N guarantees
every window still has ``min(N, keys)`` candidates.

The summaries are built with pandas inside ``mapInPandas``: a plain DataFrame
aggregation cannot be limited to the rows of one task without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickpulse.functions.time import duration_seconds, pane_of
from clickpulse.operators.sliding_top import sliding_top_n

DEFAULT_EPSILON = 0.01
#: Counts of batches that a task lets wait, at least, before it adds them up.
MERGED_ROWS = 1 << 18


def _added_up(parts: list[pd.DataFrame]) -> pd.DataFrame:
    return pd.concat(parts).groupby(["pane", "key"], sort=False, dropna=False, as_index=False)["n"].sum()


def _summarise(n: int, epsilon: float):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts, waiting = [], 0
        for batch in batches:
            parts.append(batch.groupby(["pane", "key"], sort=False, dropna=False).size().rename("n").reset_index())
            waiting += len(parts[-1])
            if waiting > max(len(parts[0]), MERGED_ROWS):  # so that a row is merged a few times, not once per batch
                parts, waiting = [_added_up(parts)], 0
        if not parts:
            return
        table = _added_up(parts).sort_values(["pane", "n", "key"], ascending=[True, False, True])
        totals = table.groupby("pane")["n"].transform("sum")
        local_rank = table.groupby("pane").cumcount() + 1
        keep = (local_rank <= n) | (table["n"] > epsilon * totals)
        yield table.loc[keep, ["pane", "key", "n"]]
    return summarise


def approx_top_n(df: DataFrame, key_col: str, ts_col: str, size, slide, n: int = 5,
                 epsilon: float = DEFAULT_EPSILON, count_col: str = "view_count") -> DataFrame:
    """``window_end_ms, <key_col>, <count_col>, rnk``: approximate top ``n`` per window."""
    if not 0 < epsilon < 1:
        raise ValueError("epsilon must lie in (0, 1)")
    slide_s = duration_seconds(slide)
    key_type = df.schema[key_col].dataType
    schema = T.StructType([T.StructField("pane", T.LongType()),
                           T.StructField("key", key_type),
                           T.StructField("n", T.LongType())])
    rows = df.select(pane_of(ts_col, slide_s).alias("pane"), F.col(key_col).alias("key"))
    summaries = rows.mapInPandas(_summarise(n, epsilon), schema)
    panes = summaries.groupBy("pane", F.col("key").alias(key_col)).agg(F.sum("n").alias("n"))
    return sliding_top_n(panes, key_col, size, slide, n, count_col=count_col)
