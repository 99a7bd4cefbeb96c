"""How far records arrive behind the newest event time, for choosing the delays of streaming jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpulse.operators.dedupe import one_per_record
from clickpulse.operators.ordered import prior_max
from clickpulse.plans.web import ARRIVAL_ORDER, PARSED_LOG_SQL, requests
from clickpulse.sources.tables import read_table


def arrival_lag(records: DataFrame, order: Sequence[str] = ARRIVAL_ORDER) -> DataFrame:
    """``lag_s, record_count, later_count``: records by their distance to the newest earlier event time.

    A record that is not behind, or came first, has lag 0. ``later_count`` is the number of records with a
    greater lag: those that a job waiting ``lag_s`` would still find late. The last sum runs over one
    row for each distinct number of seconds.
    """
    exact = lambda column: F.col(column).cast("decimal(20,0)")
    seen = prior_max(records.select(*order, "ts_s"), "ts_s", order, "seen_s")
    lag = F.greatest(F.coalesce(exact("seen_s") - exact("ts_s"), F.lit(0)), F.lit(0)).cast("decimal(20,0)")
    counts = seen.groupBy(lag.alias("lag_s")).agg(F.count(F.lit(1)).alias("record_count"))
    greater = Window.orderBy(F.col("lag_s").desc()).rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumn("later_count", F.coalesce(F.sum("record_count").over(greater), F.lit(0)))


def arrival_lag_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lags of behavior events and of web requests, told apart by ``source``."""
    events = read_table(spark, data_dir, "user_behavior").select(*ARRIVAL_ORDER, "ts_s")
    lines = read_table(spark, data_dir, "access_log_lines")
    parts = {"user_behavior": one_per_record(events), "access_log_lines": requests(lines)}
    first, second = (arrival_lag(records).select(F.lit(source).alias("source"), "lag_s", "record_count", "later_count")
                     for source, records in parts.items())
    return first.unionByName(second)


ARRIVAL_LAG_SQL = f"""
WITH records AS (
  SELECT 'user_behavior' AS source, * FROM (SELECT DISTINCT received_at, arrival_seq, ts_s FROM user_behavior)
  UNION ALL
  SELECT 'access_log_lines', received_at, arrival_seq, ts_s FROM ({PARSED_LOG_SQL}) WHERE good),
lags AS (
  SELECT source, greatest(coalesce(max(CAST(ts_s AS HUGEINT)) OVER (
           PARTITION BY source ORDER BY received_at, arrival_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
         - ts_s, 0), 0) AS lag_s
  FROM records),
counts AS (SELECT source, lag_s, count(*) AS n FROM lags GROUP BY ALL)
SELECT source, CAST(lag_s AS DECIMAL(20, 0)) AS lag_s, n AS record_count,
       CAST(coalesce(sum(n) OVER (PARTITION BY source ORDER BY lag_s DESC
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS later_count
FROM counts
"""
