"""In-order event time on the behavior feed, judged in arrival order.

The streaming jobs treat event time as in order: once a record with event
second ``s`` has arrived, every window ending at or before ``s`` is closed and
later views cannot join it. These batch jobs apply the same rule exactly to a
whole table: each record's ``seen_ts_s`` is the largest event second among the
records that arrived before it (``received_at``, then ``arrival_seq``; a
redelivered record counts at its first arrival).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.functions.behavior import is_view
from clickpulse.operators.dedupe import one_per_record
from clickpulse.operators.ordered import prior_max
from clickpulse.operators.windows import lost_windows
from clickpulse.plans.items import WINDOW_SIZE, WINDOW_SLIDE
from clickpulse.sources.tables import read_table

ARRIVAL_ORDER = ("received_at", "arrival_seq")


def views_with_seen(events: DataFrame, num_blocks: int | None = None) -> DataFrame:
    """Views (one per record) with ``seen_ts_s`` from records of any behavior."""
    records = one_per_record(events.select(
        "arrival_seq", "received_at", "user_id", "item_id", "behavior", "ts_s"))
    seen = prior_max(records, "ts_s", ARRIVAL_ORDER, "seen_ts_s", num_blocks)
    return seen.where(is_view("behavior")).drop("behavior")


def late_view_rows(events: DataFrame, size=WINDOW_SIZE, slide=WINDOW_SLIDE,
                   num_blocks: int | None = None) -> DataFrame:
    """Views that lose at least one sliding window to in-order event time."""
    marked = views_with_seen(events, num_blocks).withColumn(
        "lost_windows", lost_windows("ts_s", "seen_ts_s", size, slide))
    return marked.where(F.col("lost_windows") > 0).select(
        "arrival_seq", "item_id", "ts_s", "seen_ts_s", "lost_windows")


def late_view_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_view_rows(read_table(spark, data_dir, "user_behavior"))


# Expected-result SQL (DuckDB); the tables are views of the same names.
LATE_VIEW_ROWS_SQL = r"""
WITH records AS (SELECT DISTINCT * FROM user_behavior),
seen AS (
  SELECT *, max(ts_s) OVER (ORDER BY received_at, arrival_seq
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_ts_s
  FROM records),
marked AS (
  SELECT arrival_seq, item_id, ts_s, seen_ts_s,
         CAST(least(greatest(CAST(floor(seen_ts_s / 300) AS BIGINT)
                             - CAST(floor(ts_s / 300) AS BIGINT), 0), 12) AS INTEGER)
           AS lost_windows
  FROM seen
  WHERE regexp_replace(behavior, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = 'pv'
    AND seen_ts_s IS NOT NULL)
SELECT * FROM marked WHERE lost_windows > 0
"""
