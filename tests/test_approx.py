"""Approximate jobs checked against exact results with their stated bounds."""

from __future__ import annotations

import os
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from clickpulse.operators.heavy_hitters import approx_top_n
from clickpulse.operators.windows import sliding_counts
from clickpulse.plans import items, web
from clickpulse.sources.tables import read_table


def check_heavy_hitters(exact: pd.DataFrame, approx: pd.DataFrame, key: str, n: int,
                        epsilon: float):
    """Every window: listed keys near the top, clear winners listed, counts within bounds."""
    assert set(approx.window_end_ms) == set(exact.window_end_ms)
    exact = exact.rename(columns={"view_count": "c"})
    ranked = exact.sort_values(["window_end_ms", "c"], ascending=[True, False])
    position = ranked.groupby("window_end_ms").cumcount() + 1
    per_window = exact.groupby("window_end_ms").agg(volume=("c", "sum"), keys=("c", "size"))
    per_window["c_n"] = ranked[position == n].set_index("window_end_ms")["c"]
    per_window["c_n"] = per_window["c_n"].fillna(0)
    per_window["slack"] = epsilon * per_window["volume"]

    got = approx.merge(exact, on=["window_end_ms", key], how="left").merge(
        per_window, left_on="window_end_ms", right_index=True)
    assert got["c"].notna().all(), "a listed key never occurs in its window"
    assert (got["c"] >= got["c_n"] - got["slack"]).all()
    assert ((got["view_count"] - got["c"]).abs() <= got["slack"]).all()

    sizes = approx.groupby("window_end_ms").size()
    expected_sizes = per_window["keys"].clip(upper=n)
    assert (sizes.sort_index() == expected_sizes.sort_index()).all()
    ordered = approx.sort_values(["window_end_ms", "rnk"])
    assert (ordered.groupby("window_end_ms").cumcount() + 1 == ordered["rnk"]).all()
    assert (ordered.groupby("window_end_ms")["view_count"].diff().fillna(0) <= 0).all()

    winners = exact.merge(per_window, left_on="window_end_ms", right_index=True)
    winners = winners[winners["c"] > winners["c_n"] + winners["slack"]]
    listed = winners.merge(approx[["window_end_ms", key]], on=["window_end_ms", key],
                           how="left", indicator=True)
    assert (listed["_merge"] == "both").all()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_approx_hot_items_and_urls(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    events = read_table(spark, path, "user_behavior")
    check_heavy_hitters(items.item_window_counts(events).toPandas(),
                        items.approx_hot_items(events).toPandas(), "item_id", 5, 0.01)
    lines = read_table(spark, path, "access_log_lines")
    check_heavy_hitters(web.url_window_counts(lines).toPandas(),
                        web.approx_hot_urls(lines).toPandas(), "url", 5, 0.01)


def test_heavy_hitters_prune_many_keys(spark):
    rng = random.Random(7)
    rows = []
    for _ in range(20000):
        hot = rng.random() < 0.3
        key = rng.choice([1, 2, 3]) if hot else rng.randrange(10, 5000)
        rows.append((key, 1_700_000_000 + rng.randrange(0, 7200)))
    df = spark.createDataFrame(rows, "k long, ts_s long").repartition(6)
    epsilon = 0.05
    exact = sliding_counts(df, ["k"], "ts_s", "1 hour", "5 minutes").toPandas()
    approx = approx_top_n(df, "k", "ts_s", "1 hour", "5 minutes", 5, epsilon).toPandas()
    check_heavy_hitters(exact.rename(columns={"k": "k"}), approx, "k", 5, epsilon)


def test_repartitioning_does_not_change_exact_results(spark, data_root):
    events = read_table(spark, os.path.join(data_root, "sf0.001"), "user_behavior")
    a = items.hot_items(events).collect()
    b = items.hot_items(events.repartition(7, F.rand(3))).collect()
    assert sorted(a) == sorted(b)
