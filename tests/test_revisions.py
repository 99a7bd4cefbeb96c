"""Ranked sliding windows, first and revised, against plain loops over made-up log lines."""

from __future__ import annotations

import os
import random
import tempfile
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from clickpulse.operators.sliding_top import sliding_top_n
from clickpulse.operators.windows import pane_counts, panes_to_windows
from clickpulse.plans import web
from clickpulse.sources.tables import ACCESS_LOG_LINES

START = 1_804_204_800  # 2027-03-05 00:00:00


def made_up_lines() -> list[tuple[int, str]]:
    """Event seconds and URLs in arrival order: some lines are up to two minutes late."""
    rng = random.Random(7)
    lines, now = [], START
    for _ in range(400):
        now += rng.choice([0, 0, 1, 2, 5, 20])
        late = rng.choice([0, 0, 0, 1, 3, 8, 30, 61, 62, 120])
        lines.append((now - late, "/" + rng.choice("aaabbcdefghijé")))
    return lines


def best(counts: Counter, n: int = 5) -> list[tuple]:
    ranked = sorted(counts.items(), key=lambda row: (-row[1], row[0]))[:n]
    return [(url, count, rank) for rank, (url, count) in enumerate(ranked, 1)]


def revisions_of(lines: list[tuple[int, str]]) -> set[tuple]:
    """Rank every window that is due each time a line moves the clock, and the rest at the end."""
    clock, counts, waiting, number, rows = None, defaultdict(Counter), set(), Counter(), set()

    def rank(windows) -> None:
        for end in windows:
            waiting.discard(end)
            number[end] += 1
            rows.update((end * 1000, number[end], *row) for row in best(counts[end]))

    for second, url in lines:
        for end in range(second // 5 * 5 + 5, second // 5 * 5 + 605, 5):
            if clock is None or clock < end + 61:
                counts[end][url] += 1
                waiting.add(end)
        if clock is None or second > clock:
            clock = second
            rank([end for end in waiting if end < clock - 1])
    rank(list(waiting))
    return rows


def table(spark, lines: list[tuple[int, str]]):
    rows = spark.createDataFrame([(i, s, url) for i, (s, url) in enumerate(lines)], "arrival_seq bigint, s bigint, url string")
    stamp = F.date_format(F.timestamp_seconds("s"), "dd/MM/yyyy:HH:mm:ss")
    return rows.select("arrival_seq", F.timestamp_seconds(F.lit(START) + F.col("arrival_seq")).alias("received_at"),
                       F.lit("s").alias("server"), F.concat(F.lit("1.1.1.1 - - "), stamp, F.lit(" +0000 GET "), "url").alias("value"))


def test_revisions_of_a_whole_table(spark):
    lines = made_up_lines()
    found = web.revised_hot_urls(table(spark, lines)).collect()
    expected = revisions_of(lines)
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected
    assert max(r.revision for r in found) > 3


def test_best_of_sliding_windows_in_small_pieces(spark, monkeypatch):
    monkeypatch.setattr("clickpulse.operators.sliding_top.MOST_CELLS", 40)
    rng = random.Random(1)
    rows = [(rng.randint(-300, 300), rng.choice([None, "a", "b", "é", "z", *map(str, range(60))])) for _ in range(1500)]
    rows += [(s, "hot") for s in range(-200, 200) for _ in range(3)]
    panes = pane_counts(spark.createDataFrame(rows, "ts_s bigint, key string"), ["key"], "ts_s", 5)
    counts = defaultdict(Counter)
    for second, key in rows:
        for end in range(second // 5 * 5 + 5, second // 5 * 5 + 65, 5):
            counts[end * 1000][key] += 1
    every = panes_to_windows(panes, ["key"], 60, 5).collect()
    assert {tuple(r) for r in every} == {(end, key, n) for end, of in counts.items() for key, n in of.items()}
    top = defaultdict(list)
    for end, key, n, rank in sorted(map(tuple, sliding_top_n(panes, "key", 60, 5, 4).collect()), key=lambda r: (r[0], r[3])):
        top[end].append((key, n))
    order = lambda row: (-row[1], row[0] is not None, row[0] or "")
    assert top == {end: sorted(of.items(), key=order)[:4] for end, of in counts.items()}


def test_no_lines(spark):
    assert web.revised_hot_urls(spark.createDataFrame([], ACCESS_LOG_LINES)).count() == 0
    assert web.hot_urls(spark.createDataFrame([], ACCESS_LOG_LINES)).count() == 0
