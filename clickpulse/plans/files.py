"""Jobs over landed behavior CSV files: validated ingest with a quarantine, the
hot-item, page-view, unique-visitor and funnel jobs end to end, and the replay
of landed lines into a message topic.

Each good line is one record; identical lines on different rows count twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.plans import items, traffic
from clickpulse.plans.kv import page_view_fields
from clickpulse.session import checkpoint_root, new_work_dir
from clickpulse.sinks.kv import KeyValueLog, KeyValueWriter
from clickpulse.sinks.topic import ordered_records, publish
from clickpulse.sources.behavior import (
    behavior_field_only,
    behavior_line_rejects,
    ingest_behavior_lines,
)
from clickpulse.sources.tables import read_table

PAGE_VIEW_NAMESPACE = "pvCount1"
FUNNEL_NAMESPACE = "FunnelPlotCount"


def file_hot_items(lines: DataFrame, n: int = items.TOP_N, on_error: str = "drop",
                   show: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """Hot items per sliding hour from landed lines.

    Bad lines are dropped, or stop the job with ``on_error="fail"``. ``show`` gets the finished
    rankings, for example to print their reports.
    """
    ranked = items.hot_items(ingest_behavior_lines(lines, on_error), n, dedupe=False)
    if show is not None:
        checkpoint_root(lines.sparkSession)
        ranked = ranked.checkpoint()
        show(ranked)
    return ranked


def file_page_views(lines: DataFrame, write: KeyValueWriter | None = None) -> DataFrame:
    """Hourly views from landed lines; optionally upserted into ``pvCount1`` by clock label."""
    events = ingest_behavior_lines(lines, on_error="drop")
    pv = traffic.page_views(events, dedupe=False)
    if write is not None:
        write(PAGE_VIEW_NAMESPACE, page_view_fields(pv), 0)
    return pv


def file_unique_visitors(lines: DataFrame) -> DataFrame:
    """Hourly distinct viewing users from landed lines."""
    return traffic.unique_visitors(ingest_behavior_lines(lines, on_error="drop"))


def file_funnel_counts(lines: DataFrame, write: KeyValueWriter | None = None) -> DataFrame:
    """Lines per trimmed fourth field (numbers unchecked); optionally upserted into
    ``FunnelPlotCount``."""
    counts = behavior_field_only(lines).groupBy("behavior").agg(
        F.count(F.lit(1)).alias("event_count"))
    if write is not None:
        write(FUNNEL_NAMESPACE, counts.where(F.col("behavior").isNotNull()).select(
            F.col("behavior").alias("field"), F.col("event_count").alias("value")), 0)
    return counts


def replay_lines(lines: DataFrame, num_partitions: int = 1) -> DataFrame:
    """Landed lines as keyless topic records, each file's lines in order in one partition."""
    return ordered_records(lines.select("file_name", "line_no", "value"), "file_name",
                           ["line_no"], num_partitions)


def publish_behavior_lines(lines: DataFrame, bootstrap_servers: str, topic: str,
                           num_partitions: int) -> None:
    """Replay landed lines into ``topic`` (needs the Kafka connector)."""
    publish(replay_lines(lines, num_partitions), bootstrap_servers, topic, "partition")


def _store(spark: SparkSession) -> KeyValueLog:
    """A new key-value store for one run of a job."""
    return KeyValueLog(spark, new_work_dir(spark, "key-values"))


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "behavior_lines")


def ingest_behavior_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_behavior_lines(_lines(spark, data_dir), on_error="drop")


def behavior_line_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return behavior_line_rejects(_lines(spark, data_dir))


def file_hot_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return file_hot_items(_lines(spark, data_dir), show=items.print_item_reports)


def file_page_views_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return file_page_views(_lines(spark, data_dir), _store(spark).writer())


def file_unique_visitors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return file_unique_visitors(_lines(spark, data_dir))


def file_funnel_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return file_funnel_counts(_lines(spark, data_dir), _store(spark).writer())


def publish_behavior_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay_lines(_lines(spark, data_dir)).select("file_name", "line_no", "value")


# Expected-result SQL (DuckDB) for the landed-file jobs; the tables are views of the same names.
TRIM_SQL = r"'^[\x00-\x20]+|[\x00-\x20]+$'"
INTEGER_SQL = r"'^[+-]?[0-9]+$'"

PARSED_LINES_SQL = f"""
WITH pieces AS (
  SELECT file_name, line_no, value,
         string_split(rtrim(coalesce(value, ''), ','), ',') AS p
  FROM behavior_lines),
fields AS (
  SELECT file_name, line_no, value, len(p) AS n,
         regexp_replace(p[1], {TRIM_SQL}, '', 'g') AS u,
         regexp_replace(p[2], {TRIM_SQL}, '', 'g') AS i,
         regexp_replace(p[3], {TRIM_SQL}, '', 'g') AS c,
         regexp_replace(p[4], {TRIM_SQL}, '', 'g') AS behavior,
         regexp_replace(p[5], {TRIM_SQL}, '', 'g') AS t
  FROM pieces),
typed AS (
  SELECT file_name, line_no, value, n, behavior,
         CASE WHEN regexp_full_match(u, {INTEGER_SQL}) THEN TRY_CAST(u AS BIGINT) END AS user_id,
         CASE WHEN regexp_full_match(i, {INTEGER_SQL}) THEN TRY_CAST(i AS BIGINT) END AS item_id,
         CASE WHEN regexp_full_match(c, {INTEGER_SQL}) THEN TRY_CAST(c AS INTEGER) END AS category_id,
         CASE WHEN regexp_full_match(t, {INTEGER_SQL}) THEN TRY_CAST(t AS BIGINT) END AS ts_s
  FROM fields)
SELECT *, n >= 5 AND user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL
          AND ts_s IS NOT NULL AS good
FROM typed
"""

INGEST_BEHAVIOR_SQL = f"""
SELECT file_name, line_no, user_id, item_id, category_id, behavior, ts_s,
       make_timestamp(ts_s * 1000000) AS event_time
FROM ({PARSED_LINES_SQL}) WHERE good
"""

BEHAVIOR_LINE_REJECTS_SQL = f"""
SELECT file_name, line_no, value FROM ({PARSED_LINES_SQL}) WHERE NOT good
"""

FILE_HOT_ITEMS_SQL = f"""
WITH counts AS (
  SELECT (CAST(floor(ts_s / 300) AS BIGINT) + k) * 300000 AS window_end_ms, item_id,
         count(*) AS view_count
  FROM ({PARSED_LINES_SQL}), range(1, 13) AS slides(k)
  WHERE good AND behavior = 'pv'
  GROUP BY ALL)
SELECT window_end_ms, item_id, view_count,
       CAST(row_number() OVER (PARTITION BY window_end_ms ORDER BY view_count DESC, item_id)
            AS INTEGER) AS rnk
FROM counts
QUALIFY rnk <= 5
"""

FILE_PAGE_VIEWS_SQL = f"""
SELECT (CAST(floor(ts_s / 3600) AS BIGINT) + 1) * 3600000 AS window_end_ms, count(*) AS pv
FROM ({PARSED_LINES_SQL}) WHERE good AND behavior = 'pv'
GROUP BY 1
"""

FILE_UNIQUE_VISITORS_SQL = f"""
SELECT (CAST(floor(ts_s / 3600) AS BIGINT) + 1) * 3600000 AS window_end_ms,
       count(DISTINCT user_id) AS uv
FROM ({PARSED_LINES_SQL}) WHERE good AND behavior = 'pv'
GROUP BY 1
"""

FILE_FUNNEL_COUNTS_SQL = f"""
SELECT regexp_replace(p[4], {TRIM_SQL}, '', 'g') AS behavior, count(*) AS event_count
FROM (SELECT string_split(rtrim(coalesce(value, ''), ','), ',') AS p FROM behavior_lines)
WHERE len(p) >= 4
GROUP BY 1
"""

PUBLISH_BEHAVIOR_LINES_SQL = "SELECT file_name, line_no, value FROM behavior_lines"
