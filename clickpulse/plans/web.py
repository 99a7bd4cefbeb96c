"""Hot URLs and request traffic over the web access log.

Lines that fail the log layout are left out. Event time is the parsed clock
time; windows are ten minutes sliding by five seconds (120 per line). The
lateness rule lets a window accept lines for one second of delay plus sixty
seconds of allowed lateness after its end, judged in arrival order.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.functions.time import duration_seconds, tumbling_end_ms
from clickpulse.operators.heavy_hitters import DEFAULT_EPSILON, approx_top_n
from clickpulse.operators.ordered import prior_max
from clickpulse.operators.reports import window_reports
from clickpulse.operators.revisions import late_panes, revised_top_n
from clickpulse.operators.sliding_top import sliding_top_n
from clickpulse.operators.topn import top_n_overall
from clickpulse.operators.windows import (
    lost_windows,
    pane_counts,
    sliding_counts,
    sliding_tail_counts,
    tail_pane_counts,
)
from clickpulse.session import checkpoint_root
from clickpulse.sinks.console import report_printer
from clickpulse.sources.tables import read_table
from clickpulse.sources.text import read_landed_lines
from clickpulse.sources.weblog import ingest_web_log, web_log_rejects

URL_WINDOW_SIZE = "10 minutes"
URL_WINDOW_SLIDE = "5 seconds"
DELAY = "1 second"
LATENESS = "60 seconds"
TOP_N = 5
ARRIVAL_ORDER = ("received_at", "arrival_seq")
# Log2 of the number of buckets in a HyperLogLog sketch; the standard error is below 1%.
SKETCH_LG_K = 14

# Report layout of the hot-URL console job: a header with the window end
# ("时间:" = time), one line per rank ("NO<i>: URL=<url> 访问量=<count>", i.e.
# URL / requests), and a closing line of 23 asterisks.
URL_REPORT_HEADER = "时间:"
URL_REPORT_LINE = "NO%d: URL=%s 访问量=%d"
URL_REPORT_FOOTER = "*" * 23


def requests(lines: DataFrame, position: Sequence[str] = ARRIVAL_ORDER, on_error: str = "drop") -> DataFrame:
    """Parsed requests with ``ts_s``, the event time in epoch seconds."""
    good = ingest_web_log(lines, on_error, position)
    return good.withColumn("ts_s", F.unix_seconds("event_time"))


def url_window_counts(lines: DataFrame, size=URL_WINDOW_SIZE, slide=URL_WINDOW_SLIDE) -> DataFrame:
    """``window_end_ms, url, view_count`` for every URL requested in each sliding window."""
    return sliding_counts(requests(lines).select("url", "ts_s"), ["url"], "ts_s", size, slide)


def hot_urls(lines: DataFrame, n: int = TOP_N, size=URL_WINDOW_SIZE,
             slide=URL_WINDOW_SLIDE) -> DataFrame:
    """The ``n`` most requested URLs per sliding window, ties to the smaller URL.

    One scan: requests are counted per pane and only these counts are exchanged.
    """
    panes = pane_counts(requests(lines).select("url", "ts_s"), ["url"], "ts_s", slide)
    return sliding_top_n(panes, "url", size, slide, n)


def approx_hot_urls(lines: DataFrame, n: int = TOP_N, size=URL_WINDOW_SIZE,
                    slide=URL_WINDOW_SLIDE, epsilon: float = DEFAULT_EPSILON) -> DataFrame:
    """Approximate ``n`` most requested URLs per sliding window, counts within
    ``epsilon`` times the window's requests."""
    reqs = requests(lines).select("url", "ts_s")
    return approx_top_n(reqs, "url", "ts_s", size, slide, n, epsilon)


def with_seen_time(lines: DataFrame, num_blocks: int | None = None,
                   order: Sequence[str] = ARRIVAL_ORDER, on_error: str = "drop") -> DataFrame:
    """Parsed requests with ``seen_s``: the latest event second among earlier arrivals."""
    reqs = requests(lines, order, on_error).select(*order, "url", "event_time", "ts_s")
    return prior_max(reqs, "ts_s", order, "seen_s", num_blocks)


def _with_lost(lines: DataFrame, size, slide, delay, lateness, num_blocks,
               order: Sequence[str] = ARRIVAL_ORDER, on_error: str = "drop") -> DataFrame:
    """Parsed requests with ``seen_s`` and ``lost_windows`` under the lateness rule."""
    tolerance = duration_seconds(delay) + duration_seconds(lateness)
    seen = with_seen_time(lines, num_blocks, order, on_error).withColumn("_cutoff", F.col("seen_s") - tolerance)
    return seen.withColumn("lost_windows", lost_windows("ts_s", "_cutoff", size, slide))


def late_url_counts(lines: DataFrame, size=URL_WINDOW_SIZE, slide=URL_WINDOW_SLIDE,
                    delay=DELAY, lateness=LATENESS, num_blocks: int | None = None) -> DataFrame:
    """URL counts per sliding window counting only (line, window) pairs that arrive
    before any earlier line has an event time at or after window end + delay + lateness.

    The windows a line can still join are a contiguous tail of its windows, so
    lines are pre-counted per (pane, url, lost windows) and only those counts
    are fanned out.
    """
    marked = _with_lost(lines, size, slide, delay, lateness, num_blocks)
    return sliding_tail_counts(marked, ["url"], "ts_s", "lost_windows", size, slide)


def dropped_late_requests(lines: DataFrame, size=URL_WINDOW_SIZE, slide=URL_WINDOW_SLIDE,
                          delay=DELAY, lateness=LATENESS,
                          num_blocks: int | None = None) -> DataFrame:
    """Lines losing at least one window to lateness, with how many they lose."""
    marked = _with_lost(lines, size, slide, delay, lateness, num_blocks)
    return marked.where(F.col("lost_windows") > 0).select(
        "arrival_seq", "url", "event_time",
        F.timestamp_seconds("seen_s").alias("seen_time"), "lost_windows")


def hot_urls_late(lines: DataFrame, n: int = TOP_N, size=URL_WINDOW_SIZE, slide=URL_WINDOW_SLIDE,
                  delay=DELAY, lateness=LATENESS, num_blocks: int | None = None,
                  order: Sequence[str] = ARRIVAL_ORDER, on_error: str = "drop") -> DataFrame:
    """The final ``n`` most requested URLs per window after the lateness rule.

    ``order`` names the columns that tell in which order the lines arrived.
    """
    marked = _with_lost(lines, size, slide, delay, lateness, num_blocks, order, on_error)
    panes = tail_pane_counts(marked, ["url"], "ts_s", "lost_windows", slide)
    return sliding_top_n(panes, "url", size, slide, n, "lost_windows")


def url_report(ranked: DataFrame, *by: str) -> DataFrame:
    """One text report per window (and value of the columns ``by``) from ranked hot-URL rows."""
    line = F.format_string(URL_REPORT_LINE, "rnk", "url", "view_count")
    return window_reports(ranked, line, URL_REPORT_HEADER, URL_REPORT_FOOTER, by=by)


def file_hot_urls(spark: SparkSession, path: str, n: int = TOP_N, on_error: str = "fail",
                  show: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """Hot URLs under the lateness rule from the web log text files under ``path``, of any size.

    Lines arrive in the order of file name and position. A bad line stops the job, or is left out with
    ``on_error="drop"``. ``show`` gets the finished rankings, for example to print their reports.
    """
    ranked = hot_urls_late(read_landed_lines(spark, path), n, order=("file_name", "line_no"), on_error=on_error)
    if show is not None:
        checkpoint_root(spark)
        ranked = ranked.checkpoint()
        show(ranked)
    return ranked


#: Prints the report of every window of ranked URLs.
print_url_reports = report_printer(url_report)


def revised_hot_urls(lines: DataFrame, n: int = TOP_N, size=URL_WINDOW_SIZE, slide=URL_WINDOW_SLIDE,
                     delay=DELAY, lateness=LATENESS, num_blocks: int | None = None) -> DataFrame:
    """``window_end_ms, revision, url, view_count, rnk``: the ranking of each window once its end is ``delay``
    behind the newest line, and a new one whenever late lines have been added to it."""
    delay_s = duration_seconds(delay)
    panes = late_panes(with_seen_time(lines, num_blocks), ["url"], size, slide, delay_s + duration_seconds(lateness), delay_s)
    return revised_top_n(panes, "url", size, slide, n).drop("tick")


def hot_urls_report(lines: DataFrame, n: int = TOP_N) -> DataFrame:
    """``window_end_ms, report`` for the final ranking of every window."""
    return url_report(hot_urls_late(lines, n))


def top_urls_overall(lines: DataFrame, n: int = TOP_N) -> DataFrame:
    """The ``n`` most requested URLs over the whole log."""
    counts = requests(lines).groupBy("url").agg(F.count(F.lit(1)).alias("view_count"))
    return top_n_overall(counts, "view_count", ["url"], n).select("url", "view_count", "rnk")


def hourly_requests(lines: DataFrame, size="1 hour") -> DataFrame:
    """``window_end_ms, requests, unique_ips`` per tumbling window."""
    reqs = requests(lines)
    return reqs.groupBy(tumbling_end_ms("ts_s", duration_seconds(size)).alias("window_end_ms")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct("ip").alias("unique_ips"))


def approx_hourly_unique_ips(lines: DataFrame, size="1 hour", lg_k: int = SKETCH_LG_K) -> DataFrame:
    """``window_end_ms, ip_estimate`` from mergeable HyperLogLog sketches."""
    address = F.concat(F.lit("="), "ip")  # sketches leave out empty text
    reqs = requests(lines)
    return reqs.groupBy(tumbling_end_ms("ts_s", duration_seconds(size)).alias("window_end_ms")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(address, lg_k)).cast("double").alias("ip_estimate"))


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "access_log_lines")


def ingest_web_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_web_log(_lines(spark, data_dir), on_error="drop")


def web_log_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return web_log_rejects(_lines(spark, data_dir))


def url_window_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return url_window_counts(_lines(spark, data_dir))


def hot_urls_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hot_urls(_lines(spark, data_dir))


def late_url_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_url_counts(_lines(spark, data_dir))


def hot_urls_late_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hot_urls_late(_lines(spark, data_dir))


def hot_urls_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hot_urls_report(_lines(spark, data_dir))


def dropped_late_requests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dropped_late_requests(_lines(spark, data_dir))


def approx_hot_urls_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_hot_urls(_lines(spark, data_dir))


def top_urls_overall_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_urls_overall(_lines(spark, data_dir))


def hourly_requests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_requests(_lines(spark, data_dir))


def approx_hourly_unique_ips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_hourly_unique_ips(_lines(spark, data_dir))


# Expected-result SQL (DuckDB) for the access-log jobs; the tables are views of the same names.
TRIM_SQL = r"'^[\x00-\x20]+|[\x00-\x20]+$'"

PARSED_LOG_SQL = f"""
WITH pieces AS (
  SELECT arrival_seq, received_at, value,
         string_split(rtrim(coalesce(value, ''), ' '), ' ') AS p
  FROM access_log_lines),
fields AS (
  SELECT arrival_seq, received_at, value, len(p) AS n,
         regexp_replace(p[1], {TRIM_SQL}, '', 'g') AS ip,
         regexp_replace(p[4], {TRIM_SQL}, '', 'g') AS t,
         regexp_replace(p[6], {TRIM_SQL}, '', 'g') AS method,
         regexp_replace(p[7], {TRIM_SQL}, '', 'g') AS url
  FROM pieces),
parts AS (
  SELECT *, regexp_extract(t, '^([0-9]{{2}})/([0-9]{{2}})/([0-9]{{4}}|[0-9]{{2}}):([0-9]{{2}}):([0-9]{{2}}):([0-9]{{2}})$',
                           ['d', 'mo', 'y', 'h', 'mi', 's']) AS tm
  FROM fields),
timed AS (
  SELECT *, CASE WHEN tm.d <> '' AND CAST(tm.h AS INT) <= 23 AND CAST(tm.mi AS INT) <= 59
                      AND CAST(tm.s AS INT) <= 59
            THEN try_strptime(printf('%04d-%s-%s %s:%s:%s',
                     CASE WHEN length(tm.y) = 2 THEN 2000 + CAST(tm.y AS INT) ELSE CAST(tm.y AS INT) END,
                     tm.mo, tm.d, tm.h, tm.mi, tm.s), '%Y-%m-%d %H:%M:%S') END AS event_time
  FROM parts)
SELECT arrival_seq, received_at, value, ip, event_time, method, url,
       CAST(epoch(event_time) AS BIGINT) AS ts_s,
       n >= 7 AND event_time IS NOT NULL AS good
FROM timed
"""

INGEST_WEB_LOG_SQL = f"""
SELECT arrival_seq, received_at, ip, event_time, method, url
FROM ({PARSED_LOG_SQL}) WHERE good
"""

WEB_LOG_REJECTS_SQL = f"""
SELECT arrival_seq, value FROM ({PARSED_LOG_SQL}) WHERE NOT good
"""

URL_WINDOW_COUNTS_SQL = f"""
SELECT (CAST(floor(ts_s / 5) AS BIGINT) + i) * 5000 AS window_end_ms, url, count(*) AS view_count
FROM ({PARSED_LOG_SQL}), range(1, 121) AS slides(i)
WHERE good
GROUP BY ALL
"""

HOT_URLS_SQL = f"""
SELECT window_end_ms, url, view_count,
       CAST(row_number() OVER (PARTITION BY window_end_ms ORDER BY view_count DESC, url)
            AS INTEGER) AS rnk
FROM ({URL_WINDOW_COUNTS_SQL})
QUALIFY rnk <= 5
"""

SEEN_LOG_SQL = f"""
SELECT *, max(ts_s) OVER (ORDER BY received_at, arrival_seq
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_s
FROM ({PARSED_LOG_SQL}) WHERE good
"""

LATE_URL_COUNTS_SQL = f"""
SELECT (CAST(floor(ts_s / 5) AS BIGINT) + i) * 5000 AS window_end_ms, url, count(*) AS view_count
FROM ({SEEN_LOG_SQL}), range(1, 121) AS slides(i)
WHERE seen_s IS NULL OR seen_s < (CAST(floor(ts_s / 5) AS BIGINT) + i) * 5 + 61
GROUP BY ALL
"""

HOT_URLS_LATE_SQL = f"""
SELECT window_end_ms, url, view_count,
       CAST(row_number() OVER (PARTITION BY window_end_ms ORDER BY view_count DESC, url)
            AS INTEGER) AS rnk
FROM ({LATE_URL_COUNTS_SQL})
QUALIFY rnk <= 5
"""

HOT_URLS_REPORT_SQL = f"""
SELECT window_end_ms,
       '时间:' || strftime(make_timestamp(window_end_ms * 1000), '%Y-%m-%d %H:%M:%S') || '.0'
       || chr(10) || string_agg('NO' || rnk || ': URL=' || url || ' 访问量=' || view_count,
                                chr(10) ORDER BY rnk)
       || chr(10) || repeat('*', 23) AS report
FROM ({HOT_URLS_LATE_SQL})
GROUP BY window_end_ms
"""

DROPPED_LATE_REQUESTS_SQL = f"""
SELECT arrival_seq, url, event_time, make_timestamp(seen_s * 1000000) AS seen_time,
       CAST(lost AS INTEGER) AS lost_windows
FROM (SELECT *, least(greatest(CAST(floor((seen_s - 61) / 5) AS BIGINT)
                               - CAST(floor(ts_s / 5) AS BIGINT), 0), 120) AS lost
      FROM ({SEEN_LOG_SQL}) WHERE seen_s IS NOT NULL)
WHERE lost > 0
"""

TOP_URLS_OVERALL_SQL = f"""
SELECT url, count(*) AS view_count,
       CAST(row_number() OVER (ORDER BY count(*) DESC, url) AS INTEGER) AS rnk
FROM ({PARSED_LOG_SQL}) WHERE good
GROUP BY url
QUALIFY rnk <= 5
"""

HOURLY_REQUESTS_SQL = f"""
SELECT (CAST(floor(ts_s / 3600) AS BIGINT) + 1) * 3600000 AS window_end_ms,
       count(*) AS requests, count(DISTINCT ip) AS unique_ips
FROM ({PARSED_LOG_SQL}) WHERE good
GROUP BY 1
"""
