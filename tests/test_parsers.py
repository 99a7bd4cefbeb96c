"""Line and payload parsers: hand-written inputs with edge cases, and the law that
good rows and quarantined rows together cover every input exactly once."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from clickpulse.plans import topic as topic_plans
from clickpulse.sources.behavior import behavior_line_rejects, ingest_behavior_lines
from clickpulse.sources.tables import BEHAVIOR_LINES, ACCESS_LOG_LINES, TOPIC_RECORDS, read_table
from clickpulse.sources.topic import topic_decode, topic_rejects
from clickpulse.sources.weblog import ingest_web_log, web_log_rejects

UTC = dt.timezone.utc


def lines_df(spark, values):
    return spark.createDataFrame(
        [("f.csv", i + 1, v) for i, v in enumerate(values)], BEHAVIOR_LINES)


def test_behavior_lines_edge_cases(spark):
    values = [
        "1,10,100,pv,1511654400",          # plain
        "3, 30 ,300, pv ,1511654700",      # padded fields
        "3,20,200,pv,1511654760,extra",    # extra field ignored
        "4,\t20\t,200,cart,1511654760\r",  # tabs and a carriage return
        "+5,-6,7,,8,,,",                   # signs, empty behavior, trailing empties
        "user_id,item_id,category_id,behavior,timestamp",  # header
        "1,10,100,pv",                     # short
        "1,1.5,100,pv,1511654400",         # fraction
        "1,10,2147483648,pv,1511654400",   # category beyond 32 bits
        "1,99999999999999999999,1,pv,1",   # id beyond 64 bits
        "1;10;100;pv;1511654400",          # other separator
        "",                                # empty line
        "1,2,3,,,",                        # trailing empties leave too few fields
    ]
    df = lines_df(spark, values)
    good = {r.line_no: r for r in ingest_behavior_lines(df, on_error="drop").collect()}
    assert sorted(good) == [1, 2, 3, 4, 5]
    assert (good[2].item_id, good[2].behavior) == (30, "pv")
    assert good[4].item_id == 20 and good[4].ts_s == 1511654760
    assert (good[5].user_id, good[5].item_id, good[5].behavior, good[5].ts_s) == (5, -6, "", 8)
    assert good[1].event_time.replace(tzinfo=UTC) == dt.datetime(2017, 11, 26, tzinfo=UTC)
    rejects = {r.line_no: r for r in behavior_line_rejects(df).collect()}
    assert sorted(rejects) == list(range(6, 14))
    assert all(r.reason for r in rejects.values())
    assert rejects[12].value == ""


def test_behavior_fail_mode_raises(spark):
    df = lines_df(spark, ["1,10,100,pv,1511654400", "1,10,100,pv"])
    with pytest.raises(Exception, match="bad input line"):
        ingest_behavior_lines(df, on_error="fail").collect()
    assert ingest_behavior_lines(df.limit(1), on_error="fail").count() == 1


def test_access_log_edge_cases(spark):
    rows = [
        "192.0.2.1 - - 20/05/2015:21:09:50 +0000 GET /a",
        "192.0.2.2 - - 20/05/15:21:09:52 +0800 POST /a?x=1",      # two-digit year
        "192.0.2.3 - - 20/05/2015:21:10:30 +0000 get /b extra",    # extra field, lower-case
        "192.0.2.3 - - 20/05/2015:21:10:30 +0000 GET /c\r",        # carriage return trimmed
        "192.0.2.1 - - 32/05/2015:21:09:55 +0000 GET /a",          # impossible day
        "192.0.2.1 - - 20/05/2015:24:00:00 +0000 GET /a",          # impossible hour
        "192.0.2.1 - - 29/02/2015:10:00:00 +0000 GET /a",          # not a leap year
        "192.0.2.1 - - [20/05/2015:21:09:55 +0000] GET /a",        # bracketed common log
        "192.0.2.1 - - 20/05/2015:21:09:55",                       # truncated
        "",                                                        # empty
        "192.0.2.1 - - 2/05/2015:21:09:55 +0000 GET /a",           # one-digit day
    ]
    df = spark.createDataFrame(
        [(i, dt.datetime(2027, 1, 1, tzinfo=UTC), "web1", v) for i, v in enumerate(rows)],
        ACCESS_LOG_LINES)
    good = {r.arrival_seq: r for r in ingest_web_log(df, on_error="drop").collect()}
    assert sorted(good) == [0, 1, 2, 3]
    assert good[1].event_time.replace(tzinfo=UTC) == dt.datetime(2015, 5, 20, 21, 9, 52,
                                                                   tzinfo=UTC)
    assert good[2].method == "get" and good[2].url == "/b"
    assert good[3].url == "/c"
    assert good[1].url == "/a?x=1"
    bad = {r.arrival_seq: r.reason for r in web_log_rejects(df).collect()}
    assert sorted(bad) == list(range(4, 11)) and all(bad.values())


def test_topic_payloads_and_round_trip(spark):
    payloads = [
        b"1,10,100,pv,1511654400",
        b"1,10,100,pv,1511654400,extra",
        "1,10,100,商品,1511654400".encode(),
        b"\xff\xfe1\x00,\x00",           # invalid UTF-8 (made up for the test)
        b"",
        None,
        b'{"user_id": 1}',
        b"1,10,100,pv",
    ]
    rows = [("t", 0, i, dt.datetime(2027, 1, 1, tzinfo=UTC), None, p)
            for i, p in enumerate(payloads)]
    df = spark.createDataFrame(rows, TOPIC_RECORDS)
    good = {r.kafka_offset: r for r in topic_decode(df).collect()}
    assert sorted(good) == [0, 1, 2] and good[2].behavior == "商品"
    bad = {r.kafka_offset: r for r in topic_rejects(df).collect()}
    assert sorted(bad) == [3, 4, 5, 6, 7]
    assert bad[5].value is None and bytes(bad[3].value) == payloads[3]


def test_encode_then_decode_gives_values_back(spark, data_root):
    events = read_table(spark, os.path.join(data_root, "sf0.001"), "user_behavior")
    encoded = topic_plans.encode_events(events)
    records = encoded.select(
        F.lit("t").alias("topic"), F.lit(0).alias("kafka_partition"),
        F.col("arrival_seq").alias("kafka_offset"), F.current_timestamp().alias("kafka_ts"),
        F.lit(None).cast("binary").alias("record_key"), F.encode("value", "UTF-8").alias("value"))
    decoded = topic_decode(records).select(
        F.col("kafka_offset").alias("arrival_seq"), "user_id", "item_id", "category_id",
        "behavior", "ts_s")
    clean = events.dropDuplicates(["arrival_seq"]).where(
        F.col("item_id").isNotNull() & F.col("category_id").isNotNull()
        & F.col("behavior").isNotNull() & ~F.col("behavior").contains(",")
        & (F.col("behavior") == F.trim("behavior"))
        & F.col("behavior").rlike(r"^[^\x00-\x20].*[^\x00-\x20]$|^[^\x00-\x20]$"))
    expected = clean.select("arrival_seq", "user_id", "item_id", "category_id", "behavior", "ts_s")
    want = set(map(tuple, expected.collect()))
    got = set(map(tuple, decoded.collect()))
    assert want and want <= got


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_quarantines_cover_every_line(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    lines = read_table(spark, path, "behavior_lines")
    good = ingest_behavior_lines(lines, on_error="drop").select("file_name", "line_no")
    bad = behavior_line_rejects(lines).select("file_name", "line_no")
    assert good.unionAll(bad).groupBy("file_name", "line_no").count().where("count > 1").count() == 0
    assert good.count() + bad.count() == lines.count()

    log = read_table(spark, path, "access_log_lines")
    assert (ingest_web_log(log, on_error="drop").count() + web_log_rejects(log).count()
            == log.count())

    records = read_table(spark, path, "topic_records")
    assert topic_decode(records).count() + topic_rejects(records).count() == records.count()
