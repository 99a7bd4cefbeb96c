"""Hand-computed results on tiny inputs: window edges, padding, ties, a second day,
late log lines, report layouts and the bitmap hash vectors."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from clickpulse.plans import items, web
from clickpulse.sources.behavior import ingest_behavior_lines
from clickpulse.sources.tables import ACCESS_LOG_LINES, BEHAVIOR_LINES

UTC = dt.timezone.utc

BEHAVIOR_LOG = [
    "1,10,100,pv,1511654400",
    "2,10,100,pv,1511654460",
    "1,20,200,pv,1511654699",
    "1,10,100,cart,1511654699",
    "3, 30 ,300, pv ,1511654700",
    "3,20,200,pv,1511654760,extra",
    "2,20,200,fav,1511655000",
    "9,10,100,buy,1511657999",
    "4,10,100,pv,1511658000",
    "5,10,100,pv,1511740800",
]

WEB_LOG = [
    "192.0.2.1 - - 20/05/2015:21:09:50 +0000 GET /a",
    "192.0.2.2 - - 20/05/15:21:09:52 +0800 POST /a?x=1",
    "192.0.2.3 - - 20/05/2015:21:10:30 +0000 GET /b",
    "192.0.2.1 - - 20/05/2015:21:09:55 +0000 GET /a",
    "192.0.2.3 - - 20/05/2015:21:11:40 +0000 GET /b",
    "192.0.2.3 - - 20/05/2015:21:11:40 +0000 GET /b",
    "192.0.2.1 - - 20/05/2015:21:09:56 +0000 GET /a",
]


def behavior_events(spark):
    lines = spark.createDataFrame(
        [("log.csv", i + 1, v) for i, v in enumerate(BEHAVIOR_LOG)], BEHAVIOR_LINES)
    parsed = ingest_behavior_lines(lines)
    return parsed.select(F.col("line_no").alias("arrival_seq"),
                         F.current_timestamp().alias("received_at"), "user_id", "item_id",
                         "category_id", "behavior", "ts_s")


def web_lines(spark):
    start = dt.datetime(2015, 5, 20, 21, 0, tzinfo=UTC)
    return spark.createDataFrame(
        [(i, start + dt.timedelta(seconds=i), "web1", v) for i, v in enumerate(WEB_LOG)],
        ACCESS_LOG_LINES)


def test_hot_items_windows(spark):
    ranked = items.hot_items(behavior_events(spark)).collect()
    by_end = {}
    for r in ranked:
        by_end.setdefault(r.window_end_ms, []).append((r.rnk, r.item_id, r.view_count))
    assert sorted(by_end[1511654700000]) == [(1, 10, 2), (2, 20, 1)]
    assert sorted(by_end[1511655000000]) == [(1, 10, 2), (2, 20, 2), (3, 30, 1)]
    assert sorted(by_end[1511658300000]) == [(1, 10, 1), (2, 20, 1), (3, 30, 1)]
    two = items.hot_items(behavior_events(spark), n=2).where("window_end_ms = 1511658300000")
    assert sorted((r.item_id, r.rnk) for r in two.collect()) == [(10, 1), (20, 2)]
    counts = items.item_window_counts(behavior_events(spark))
    assert counts.agg(F.sum("view_count")).first()[0] == 84


def test_item_report_layout(spark):
    reports = {r.window_end_ms: r.report
               for r in items.hot_items_report(behavior_events(spark)).collect()}
    assert reports[1511654700000] == (
        "time:2017-11-26 00:05:00.0\nNo1:商品id=10浏览量=2\nNo2:商品id=20浏览量=1\n*****************")


def test_url_lateness_rule(spark):
    lines = web_lines(spark)
    plain = {(r.window_end_ms, r.url): r.view_count for r in web.url_window_counts(lines).collect()}
    late = {(r.window_end_ms, r.url): r.view_count for r in web.late_url_counts(lines).collect()}
    assert plain[(1432156200000, "/a")] == 3 and plain[(1432156200000, "/a?x=1")] == 1
    assert late[(1432156200000, "/a")] == 2 and late[(1432156200000, "/a?x=1")] == 1
    assert late[(1432156240000, "/a")] == 3 and late[(1432156240000, "/b")] == 1
    assert sum(plain.values()) == 840 and sum(late.values()) == 832
    dropped = web.dropped_late_requests(lines).collect()
    assert [(r.arrival_seq, r.lost_windows) for r in dropped] == [(6, 8)]


def test_url_report_layout(spark):
    reports = {r.window_end_ms: r.report for r in web.hot_urls_report(web_lines(spark)).collect()}
    assert reports[1432156200000] == (
        "时间:2015-05-20 21:10:00.0\nNO1: URL=/a 访问量=2\nNO2: URL=/a?x=1 访问量=1\n"
        "***********************")
