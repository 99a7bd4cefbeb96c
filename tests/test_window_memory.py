"""Window jobs hold pane counts in memory, not a row for each key and window."""

from __future__ import annotations

import random
from collections import Counter

import pandas as pd

from clickpulse.operators import heavy_hitters
from clickpulse.operators.sliding_top import sliding_top_n_by
from clickpulse.operators.windows import pane_counts, sliding_counts


def test_windows_are_listed_after_the_last_aggregation(spark, capsys):
    rows = spark.createDataFrame([("a", 7), ("a", 8), (None, 900)], "url string, ts_s long")
    counts = sliding_counts(rows, ["url"], "ts_s", "10 minutes", "5 seconds")
    assert counts.groupBy("url").sum("view_count").count() == 2
    counts.explain()
    plan = capsys.readouterr().out
    assert "Aggregate" not in plan[:plan.index("Generate")]


def test_best_of_each_group_over_several_batches(spark):
    rng = random.Random(5)
    rows = [(rng.choice([1, 1, 1, 2, 3]), rng.randrange(40), rng.randrange(-4000, 9000)) for _ in range(3000)]
    counts = Counter((w, g, k) for g, k, t in rows for w in range(t // 300 + 1, t // 300 + 13))
    expected = set()
    for window, group in {(w, g) for w, g, _ in counts}:
        best = sorted((-n, k) for (w, g, k), n in counts.items() if (w, g) == (window, group))[:3]
        expected |= {(window * 300000, group, k, -n, i) for i, (n, k) in enumerate(best, 1)}
    panes = pane_counts(spark.createDataFrame(rows, "g int, k long, t long"), ["g", "k"], "t", "5 minutes")
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, 7)
    try:
        found = sliding_top_n_by(panes, "g", "k", "1 hour", "5 minutes", 3).collect()
    finally:
        spark.conf.set(setting, before)
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_summaries_add_batches_up_a_few_times_only(monkeypatch):
    calls, added_up = [], heavy_hitters._added_up
    monkeypatch.setattr(heavy_hitters, "MERGED_ROWS", 1000)
    monkeypatch.setattr(heavy_hitters, "_added_up", lambda parts: calls.append(1) or added_up(parts))
    batches = [pd.DataFrame({"pane": 0, "key": range(i * 100, i * 100 + 101)}) for i in range(200)]
    table = pd.concat(heavy_hitters._summarise(5, 0.01)(iter(batches)))
    assert table["key"].tolist() == [100, 200, 300, 400, 500] and set(table["n"]) == {2}
    assert len(calls) < 12
