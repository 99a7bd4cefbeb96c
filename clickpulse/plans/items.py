"""Most viewed items and categories: sliding-hour rankings, whole-feed rankings,
per-window count tables, text reports and the truncated mean event time.

Views are rows whose trimmed behavior is ``pv``; redelivered copies (rows
sharing ``arrival_seq``) count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.functions.behavior import is_view
from clickpulse.operators.dedupe import one_per_record
from clickpulse.operators.heavy_hitters import DEFAULT_EPSILON, approx_top_n
from clickpulse.operators.reports import window_reports
from clickpulse.operators.sliding_top import sliding_top_n, sliding_top_n_by
from clickpulse.operators.topn import top_n, top_n_overall
from clickpulse.operators.windows import pane_counts, sliding_counts
from clickpulse.sinks.console import report_printer
from clickpulse.sources.tables import read_table

WINDOW_SIZE = "1 hour"
WINDOW_SLIDE = "5 minutes"
TOP_N = 5

# Report layout of the hot-items console job: a header with the window end, one
# line per rank ("No<i>:商品id=<item>浏览量=<count>", i.e. item id / views), and
# a closing line of 17 asterisks.
ITEM_REPORT_HEADER = "time:"
ITEM_REPORT_LINE = "No%d:商品id=%d浏览量=%d"
ITEM_REPORT_FOOTER = "*" * 17


def distinct_views(events: DataFrame, *columns: str, dedupe: bool = True) -> DataFrame:
    """Views projected to ``columns``; with ``dedupe``, one row per record (``arrival_seq``).

    Sources without redelivery (parsed files, topic positions) pass ``dedupe=False``.
    """
    views = events.where(is_view("behavior"))
    if not dedupe:
        return views.select(*columns)
    cols = ["arrival_seq", *[c for c in columns if c != "arrival_seq"]]
    return one_per_record(views.select(*cols))


def item_window_counts(events: DataFrame, size=WINDOW_SIZE, slide=WINDOW_SLIDE,
                       dedupe: bool = True) -> DataFrame:
    """``window_end_ms, item_id, view_count`` for every item viewed in each sliding window."""
    views = distinct_views(events, "item_id", "ts_s", dedupe=dedupe).where(
        F.col("item_id").isNotNull())
    return sliding_counts(views, ["item_id"], "ts_s", size, slide)


def hot_items(events: DataFrame, n: int = TOP_N, size=WINDOW_SIZE,
              slide=WINDOW_SLIDE, dedupe: bool = True) -> DataFrame:
    """The ``n`` most viewed items per sliding window, ties to the smaller item id.

    One scan: views are counted per pane and only these counts are exchanged.
    """
    views = distinct_views(events, "item_id", "ts_s", dedupe=dedupe).where(
        F.col("item_id").isNotNull())
    return sliding_top_n(pane_counts(views, ["item_id"], "ts_s", slide), "item_id", size, slide, n)


def item_report(ranked: DataFrame) -> DataFrame:
    """One text report per window from ranked hot-item rows."""
    line = F.format_string(ITEM_REPORT_LINE, "rnk", "item_id", "view_count")
    return window_reports(ranked, line, ITEM_REPORT_HEADER, ITEM_REPORT_FOOTER)


#: Prints the report of every window of ranked items.
print_item_reports = report_printer(item_report)


def hot_items_report(events: DataFrame, n: int = TOP_N) -> DataFrame:
    """``window_end_ms, report`` for every window with ranked hot items."""
    return item_report(hot_items(events, n))


def hot_categories(events: DataFrame, n: int = TOP_N, size=WINDOW_SIZE,
                   slide=WINDOW_SLIDE) -> DataFrame:
    """The ``n`` most viewed categories per sliding window (each view's own category)."""
    views = distinct_views(events, "category_id", "ts_s").where(F.col("category_id").isNotNull())
    counts = sliding_counts(views, ["category_id"], "ts_s", size, slide)
    ranked = top_n(counts, ["window_end_ms"], "view_count", ["category_id"], n)
    return ranked.select("window_end_ms", "category_id", "view_count", "rnk")


def hot_items_by_category(events: DataFrame, n: int = TOP_N, size=WINDOW_SIZE,
                          slide=WINDOW_SLIDE) -> DataFrame:
    """The ``n`` most viewed items within each category per sliding window."""
    views = distinct_views(events, "category_id", "item_id", "ts_s").where(
        F.col("item_id").isNotNull() & F.col("category_id").isNotNull())
    panes = pane_counts(views, ["category_id", "item_id"], "ts_s", slide)
    return sliding_top_n_by(panes, "category_id", "item_id", size, slide, n)


def top_items_overall(events: DataFrame, n: int = TOP_N) -> DataFrame:
    """The ``n`` most viewed items over the whole feed."""
    views = distinct_views(events, "item_id").where(F.col("item_id").isNotNull())
    counts = views.groupBy("item_id").agg(F.count(F.lit(1)).alias("view_count"))
    return top_n_overall(counts, "view_count", ["item_id"], n).select(
        "item_id", "view_count", "rnk")


def approx_hot_items(events: DataFrame, n: int = TOP_N, size=WINDOW_SIZE, slide=WINDOW_SLIDE,
                     epsilon: float = DEFAULT_EPSILON) -> DataFrame:
    """Approximate ``n`` most viewed items per sliding window, counts within
    ``epsilon`` times the window's views, for feeds with very many items."""
    views = distinct_views(events, "item_id", "ts_s").where(F.col("item_id").isNotNull())
    return approx_top_n(views, "item_id", "ts_s", size, slide, n, epsilon)


def mean_event_time(events: DataFrame) -> DataFrame:
    """Per item, the sum of ``ts_s`` divided by the record count, truncated toward zero.

    The sum is a DECIMAL(38,0), which cannot overflow for any realistic count.
    """
    records = one_per_record(
        events.where(F.col("item_id").isNotNull()).select("arrival_seq", "item_id", "ts_s"))
    per_item = records.groupBy("item_id").agg(
        F.sum(F.col("ts_s").cast("decimal(38,0)")).alias("total"),
        F.count(F.lit(1)).alias("records"))
    return per_item.select(
        "item_id",
        F.expr("CAST(total DIV records AS DOUBLE)").alias("mean_ts_s"))


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_behavior")


def hot_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hot_items(_events(spark, data_dir))


def item_window_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return item_window_counts(_events(spark, data_dir))


def hot_items_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hot_items_report(_events(spark, data_dir))


def hot_categories_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hot_categories(_events(spark, data_dir))


def hot_items_by_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hot_items_by_category(_events(spark, data_dir))


def top_items_overall_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_items_overall(_events(spark, data_dir))


def approx_hot_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_hot_items(_events(spark, data_dir))


def mean_event_time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return mean_event_time(_events(spark, data_dir))


# Expected-result SQL (DuckDB) for the item rankings; the tables are views of the same names.
VIEWS_SQL = r"""
  SELECT DISTINCT arrival_seq, user_id, item_id, category_id, ts_s
  FROM user_behavior
  WHERE regexp_replace(behavior, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = 'pv'
"""

ITEM_WINDOW_COUNTS_SQL = f"""
WITH views AS ({VIEWS_SQL})
SELECT (CAST(floor(ts_s / 300) AS BIGINT) + i) * 300000 AS window_end_ms, item_id,
       count(*) AS view_count
FROM views, range(1, 13) AS slides(i)
WHERE item_id IS NOT NULL
GROUP BY ALL
"""

HOT_ITEMS_SQL = f"""
SELECT window_end_ms, item_id, view_count,
       CAST(row_number() OVER (PARTITION BY window_end_ms
                               ORDER BY view_count DESC, item_id) AS INTEGER) AS rnk
FROM ({ITEM_WINDOW_COUNTS_SQL})
QUALIFY rnk <= 5
"""

HOT_CATEGORIES_SQL = f"""
WITH views AS ({VIEWS_SQL}),
counts AS (
  SELECT (CAST(floor(ts_s / 300) AS BIGINT) + i) * 300000 AS window_end_ms, category_id,
         count(*) AS view_count
  FROM views, range(1, 13) AS slides(i)
  WHERE category_id IS NOT NULL
  GROUP BY ALL)
SELECT window_end_ms, category_id, view_count,
       CAST(row_number() OVER (PARTITION BY window_end_ms
                               ORDER BY view_count DESC, category_id) AS INTEGER) AS rnk
FROM counts
QUALIFY rnk <= 5
"""

HOT_ITEMS_BY_CATEGORY_SQL = f"""
WITH views AS ({VIEWS_SQL}),
counts AS (
  SELECT (CAST(floor(ts_s / 300) AS BIGINT) + i) * 300000 AS window_end_ms, category_id,
         item_id, count(*) AS view_count
  FROM views, range(1, 13) AS slides(i)
  WHERE category_id IS NOT NULL AND item_id IS NOT NULL
  GROUP BY ALL)
SELECT window_end_ms, category_id, item_id, view_count,
       CAST(row_number() OVER (PARTITION BY window_end_ms, category_id
                               ORDER BY view_count DESC, item_id) AS INTEGER) AS rnk
FROM counts
QUALIFY rnk <= 5
"""

TOP_ITEMS_OVERALL_SQL = f"""
WITH views AS ({VIEWS_SQL})
SELECT item_id, count(*) AS view_count,
       CAST(row_number() OVER (ORDER BY count(*) DESC, item_id) AS INTEGER) AS rnk
FROM views
WHERE item_id IS NOT NULL
GROUP BY item_id
QUALIFY rnk <= 5
"""

MEAN_EVENT_TIME_SQL = """
WITH records AS (SELECT DISTINCT arrival_seq, item_id, ts_s FROM user_behavior
                 WHERE item_id IS NOT NULL)
SELECT item_id, CAST(sum(CAST(ts_s AS HUGEINT)) // count(*) AS DOUBLE) AS mean_ts_s
FROM records
GROUP BY item_id
"""

HOT_ITEMS_REPORT_SQL = f"""
WITH ranked AS ({HOT_ITEMS_SQL})
SELECT window_end_ms,
       'time:' || strftime(make_timestamp(window_end_ms * 1000), '%Y-%m-%d %H:%M:%S') || '.0' || chr(10)
       || string_agg('No' || rnk || ':商品id=' || item_id || '浏览量=' || view_count, chr(10)
                     ORDER BY rnk)
       || chr(10) || repeat('*', 17) AS report
FROM ranked
GROUP BY window_end_ms
"""
