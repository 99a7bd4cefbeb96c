"""Landed text files become numbered lines that the parsers accept, however they are cut for reading."""

from __future__ import annotations

import os
import random
import tempfile

import pytest

from clickpulse.plans import web
from clickpulse.sources.behavior import ingest_behavior_lines
from clickpulse.sources.text import numbered, read_landed_lines, read_landed_lines_stream


@pytest.fixture
def small_splits(spark):
    """Files are read in splits of 300 bytes."""
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, "300")
    yield
    spark.conf.set(name, before)


def test_numbered_lines_and_ingest(spark):
    folder = tempfile.mkdtemp(prefix="landed-")
    with open(os.path.join(folder, "a.csv"), "w", newline="") as f:
        f.write("1,10,100,pv,1511654400\n2,10,100,pv,1511654460\r\n\n3,20,200,buy,1511654500\n")
    with open(os.path.join(folder, "b.csv"), "w", newline="") as f:
        f.write("user_id,item_id,category_id,behavior,timestamp\n4,30,300,cart,1511654600")
    with open(os.path.join(folder, "empty.csv"), "w"):
        pass
    lines = read_landed_lines(spark, folder)
    got = sorted((os.path.basename(r.file_name), r.line_no, r.value) for r in lines.collect())
    assert got == [
        ("a.csv", 1, "1,10,100,pv,1511654400"),
        ("a.csv", 2, "2,10,100,pv,1511654460\r"),
        ("a.csv", 3, ""),
        ("a.csv", 4, "3,20,200,buy,1511654500"),
        ("b.csv", 1, "user_id,item_id,category_id,behavior,timestamp"),
        ("b.csv", 2, "4,30,300,cart,1511654600"),
    ]
    good = ingest_behavior_lines(lines, on_error="drop")
    assert sorted(r.user_id for r in good.collect()) == [1, 2, 3, 4]


@pytest.mark.parametrize("most_broadcast", [10**6, 0])
def test_a_file_in_many_splits_has_the_same_lines(spark, small_splits, monkeypatch, most_broadcast):
    monkeypatch.setattr("clickpulse.sources.text.MOST_BROADCAST", most_broadcast)
    folder, rng, expected = tempfile.mkdtemp(prefix="landed-"), random.Random(1), set()
    for name in ("a.log", "b.log"):
        lines = [rng.choice(["", "\r", "x y\r", "é" * rng.randint(1, 400), "plain"]) for _ in range(400)]
        with open(os.path.join(folder, name), "w", newline="") as f:
            f.write("\n".join(lines) + "\n")
        expected |= {(name, i, line) for i, line in enumerate(lines, 1)}
    found = read_landed_lines(spark, folder)
    assert found.rdd.getNumPartitions() > 8
    rows = [(os.path.basename(r.file_name), r.line_no, r.value) for r in found.collect()]
    assert len(rows) == len(expected) and set(rows) == expected


def test_hot_urls_from_log_files(spark, small_splits):
    folder = tempfile.mkdtemp(prefix="landed-")
    line = "1.1.1.1 - - 05/03/2027:{:02}:{:02}:00 +0000 GET /{}\n"
    with open(os.path.join(folder, "access-1.log"), "w", newline="") as f:
        f.writelines(line.format(10, i % 20, "ab"[i % 2]) for i in range(40))
    with open(os.path.join(folder, "access-2.log"), "w", newline="") as f:
        f.write(line.format(10, 0, "too-late") + line.format(11, 0, "c"))
    shown = []
    found = web.file_hot_urls(spark, folder, show=lambda ranked: shown.append(ranked.count()))
    # Once minute 19 is reached, the second round and the late line come too late for this window.
    assert {(r.url, r.view_count, r.rnk) for r in found.where("window_end_ms = 1804241400000").collect()} == {
        ("/a", 5, 1), ("/b", 5, 2)}
    assert found.where("url = '/too-late'").count() == 0 and found.where("url = '/c'").count() == 120
    assert shown == [found.count()]
    with open(os.path.join(folder, "access-3.log"), "w") as f:
        f.write("a bad line\n")
    with pytest.raises(Exception, match="fewer than 7"):
        web.file_hot_urls(spark, folder).collect()
    assert web.file_hot_urls(spark, folder, on_error="drop").count() == found.count()


def test_landed_files_stream_into_ingest(spark):
    folder = tempfile.mkdtemp(prefix="landed-")
    for i, body in enumerate(["1,10,100,pv,1511654400\nbad line\n",
                              "2,20,200,pv,1511654460\n3,30,300,fav,1511654470\n"]):
        path = os.path.join(folder, f"part-{i}.csv")
        with open(path, "w") as f:
            f.write(body)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
    good, bad = [], []

    def handle(batch, batch_id):
        lines = numbered(batch)
        good.append([r.user_id for r in ingest_behavior_lines(lines, on_error="drop").collect()])
        bad.extend((r.line_no, r.value) for r in lines.where("value = 'bad line'").collect())

    stream = read_landed_lines_stream(spark, folder, max_files_per_trigger=1)
    stream.writeStream.foreachBatch(handle).trigger(availableNow=True).start().awaitTermination()
    assert good == [[1], [2, 3]] and bad == [(2, "bad line")]
