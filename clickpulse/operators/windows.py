"""Sliding and tumbling event-time window counts.

A sliding window of ``size`` seconds that advances by ``slide`` seconds is the
union of ``size / slide`` consecutive panes of ``slide`` seconds. Rows are
counted once per (pane, key) with map-side partial aggregation, so hot keys
collapse inside each map task. The pane counts are then exchanged by key and block of
time, at most two rows for each, and only in that task added to the windows that contain
the pane (12 for an hour by five minutes, 120 for ten minutes by five seconds). A key's windows in a
block are one array there, so a task holds pane counts, never a row for each key and window.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.functions.time import duration_seconds, has_window, pane_of, tumbling_end_ms


def windows_per_row(size, slide) -> int:
    """How many sliding windows hold a row: the size in slides."""
    size_s, slide_s = duration_seconds(size), duration_seconds(slide)
    if size_s <= 0 or slide_s <= 0 or size_s % slide_s:
        raise ValueError("window size must be a positive multiple of the slide")
    return size_s // slide_s


def pane_counts(df: DataFrame, keys: Sequence[str], ts_col: str, slide,
                weight: Column | None = None) -> DataFrame:
    """Rows (or summed ``weight``) per (pane, *keys): columns ``pane, *keys, n``."""
    slide_s = duration_seconds(slide)
    n = F.count(F.lit(1)) if weight is None else F.sum(weight)
    return df.where(has_window(ts_col)).groupBy(
        pane_of(ts_col, slide_s).alias("pane"), *keys).agg(n.alias("n"))


def in_blocks(panes: DataFrame, keys: Sequence[str], k: int, lost_col: str | None = None) -> DataFrame:
    """``block, first, last, *keys, n``: pane counts by block of ``k`` windows.

    A pane ``p`` lies in the ``k`` windows numbered ``p + 1`` to ``p + k``, so in one or two blocks;
    ``first`` and ``last`` are its windows' places in the block. The first ``lost_col`` windows are
    skipped. Exchanged by key and block, a key never has more than a block's panes in one task.
    """
    lost = F.col(lost_col) if lost_col else F.lit(0)
    reach = panes.select(*keys, "n", (F.col("pane") + lost + 1).alias("from"), (F.col("pane") + k).alias("to"))
    cut = reach.where("from <= to").withColumn("block", F.explode(F.array_distinct(F.array(pane_of("from", k), pane_of("to", k)))))
    start = F.col("block") * k
    return cut.select("block", (F.greatest("from", start) - start).cast("int").alias("first"),
                      (F.least(F.col("to"), start + (k - 1)) - start).cast("int").alias("last"),
                      *keys, "n")


def _window_totals(k: int):
    """The counts of a block's ``k`` windows from lists of first window, last window and count."""

    @F.arrow_udf("array<bigint>")
    def totals(first: pa.Array, last: pa.Array, n: pa.Array) -> pa.Array:
        at = np.repeat(np.arange(len(n)) * (k + 1), n.value_lengths().to_numpy(zero_copy_only=False))
        steps = np.zeros(len(n) * (k + 1), np.int64)
        np.add.at(steps, at + first.flatten().to_numpy(), n.flatten().to_numpy())
        np.subtract.at(steps, at + last.flatten().to_numpy() + 1, n.flatten().to_numpy())
        counts = steps.reshape(-1, k + 1).cumsum(axis=1)[:, :-1]
        return pa.ListArray.from_arrays(pa.array(np.arange(len(n) + 1) * k, pa.int32()), pa.array(counts.ravel()))

    return totals("first", "last", "n")


def block_counts(panes: DataFrame, keys: Sequence[str], k: int, lost_col: str | None = None,
                 together: Sequence[str] | None = None) -> DataFrame:
    """``block, *keys, counts``: each key's counts in all ``k`` windows of a block, as one array.

    Rows of a block that agree in the keys ``together`` (all, if not given) end up in one task.
    """
    dealt = in_blocks(panes, keys, k, lost_col).repartition("block", *(keys if together is None else together))
    lists = dealt.groupBy("block", *keys).agg(*(F.collect_list(c).alias(c) for c in ("first", "last", "n")))
    return lists.select("block", *keys, _window_totals(k).alias("counts"))


def panes_to_windows(panes: DataFrame, keys: Sequence[str], size, slide,
                     count_col: str = "view_count", lost_col: str | None = None) -> DataFrame:
    """Sum pane counts into every sliding window containing the pane.

    A pane ``p`` (covering ``[p*slide, (p+1)*slide)``) lies in the windows ending at
    ``(p+1)*slide ... (p+k)*slide`` with ``k = size / slide``; the first ``lost_col`` of them are
    skipped. Only pane counts are exchanged: the windows are filled in the task that has all
    counts of a key in a block of time.
    """
    slide_s, k = duration_seconds(slide), windows_per_row(size, slide)
    windows = block_counts(panes, keys, k, lost_col).select("block", *keys, F.posexplode("counts").alias("at", count_col))
    return windows.where(F.col(count_col) > 0).select(
        ((F.col("block") * k + F.col("at")) * F.lit(slide_s * 1000)).alias("window_end_ms"), *keys, count_col)


def sliding_counts(df: DataFrame, keys: Sequence[str], ts_col: str = "ts_s",
                   size="1 hour", slide="5 minutes", count_col: str = "view_count") -> DataFrame:
    """Rows per (sliding window, *keys): ``window_end_ms, *keys, <count_col>``.

    A row at second ``t`` lies in every window whose end ``e`` is a multiple of
    the slide with ``t < e <= t + size``. Windows without rows give no row.
    """
    return panes_to_windows(pane_counts(df, keys, ts_col, slide), keys, size, slide, count_col)


def tumbling_counts(df: DataFrame, keys: Sequence[str] = (), ts_col: str = "ts_s",
                    size="1 hour", count_col: str = "event_count") -> DataFrame:
    """Rows per (tumbling window, *keys): ``window_end_ms, *keys, <count_col>``."""
    size_s = duration_seconds(size)
    return df.where(has_window(ts_col)).groupBy(tumbling_end_ms(ts_col, size_s).alias("window_end_ms"), *keys).agg(
        F.count(F.lit(1)).alias(count_col))


def lost_windows(ts_s: str, cutoff_s: str, size, slide) -> Column:
    """How many of a row's sliding windows end at or before second ``cutoff_s``.

    A row at second ``t`` lies in the windows ending at ``(p+1)*slide .. (p+k)*slide``
    (``p`` its pane, ``k = size / slide``); the ones ending at or before the cutoff
    are the first ones, so the windows a late row can still join are a contiguous
    tail. A null cutoff loses nothing.
    """
    slide_s, k = duration_seconds(slide), windows_per_row(size, slide)
    lost = F.least(F.greatest(pane_of(cutoff_s, slide_s) - pane_of(ts_s, slide_s), F.lit(0)),
                   F.lit(k))
    return F.when(F.col(cutoff_s).isNull(), F.lit(0)).otherwise(lost).cast("int")


def tail_pane_counts(df: DataFrame, keys: Sequence[str], ts_col: str, lost_col: str,
                     slide) -> DataFrame:
    """Rows per (pane, *keys, lost windows): columns ``pane, *keys, <lost_col>, n``."""
    slide_s = duration_seconds(slide)
    return df.groupBy(pane_of(ts_col, slide_s).alias("pane"), *keys, F.col(lost_col)).agg(
        F.count(F.lit(1)).alias("n"))


def sliding_tail_counts(df: DataFrame, keys: Sequence[str], ts_col: str, lost_col: str,
                        size, slide, count_col: str = "view_count") -> DataFrame:
    """Like :func:`sliding_counts`, but each row skips its first ``lost_col`` windows.

    Rows are pre-counted per (pane, *keys, lost), so the fan-out still applies to
    aggregated counts rather than to rows.
    """
    grouped = tail_pane_counts(df, keys, ts_col, lost_col, slide)
    return panes_to_windows(grouped, keys, size, slide, count_col, lost_col)
