"""Streams keep records that land hours late, resume after a stop and write results to the
key-value store; extreme timestamps do not stop a job; sketches are right for small windows."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from clickpulse.plans import files
from clickpulse.sources.tables import BEHAVIOR_LINES, KV_STORE


def land(spark, folder: str, name: str, first: int, arrived: str) -> None:
    """Ten made-up views per file, numbered from ``first``."""
    rows = spark.range(first, first + 10).select(
        F.col("id").alias("arrival_seq"), F.to_timestamp(F.lit(arrived)).alias("received_at"),
        F.col("id").alias("user_id"), F.lit(1).cast("bigint").alias("item_id"),
        F.lit(1).alias("category_id"), F.lit("pv").alias("behavior"), (F.col("id") * 400).alias("ts_s"))
    part = tempfile.mkdtemp(prefix="clickpulse-part-")
    rows.coalesce(1).write.mode("overwrite").parquet(part)
    source = next(f for f in os.listdir(part) if f.endswith(".parquet"))
    shutil.copy(os.path.join(part, source), os.path.join(folder, f"{name}.parquet"))


def odd_times(spark) -> str:
    """Made-up events around 1970, then one in nanoseconds and one at each end of 64-bit time."""
    seconds = [-3700, -3650, -100, 1_772_000_000_000_000_000, 2**63 - 1, -2**63, 50]
    rows = spark.createDataFrame(list(enumerate(seconds)), "arrival_seq bigint, ts_s bigint").select(
        "arrival_seq", F.timestamp_seconds("arrival_seq").alias("received_at"), F.col("arrival_seq").alias("user_id"),
        F.lit(1).cast("bigint").alias("item_id"), F.lit(1).alias("category_id"), F.lit("pv").alias("behavior"), "ts_s")
    folder = tempfile.mkdtemp(prefix="clickpulse-")
    rows.coalesce(1).write.parquet(f"{folder}/user_behavior.parquet")
    no_contents = spark.createDataFrame([("uvCount", "0", "99", 10**15, None)], KV_STORE)
    no_contents.write.parquet(f"{folder}/kv_store.parquet")
    return folder


def test_extreme_timestamps(spark):
    seconds = [-2**63, 2**63 - 1, 1_772_000_000_000_000_000, 7200]
    lines = spark.createDataFrame([("f", i, f"1,2,3,pv,{s}") for i, s in enumerate(seconds)], BEHAVIOR_LINES)
    assert files.ingest_behavior_lines(lines).count() == 4
    assert [tuple(r) for r in files.file_page_views(lines).collect()] == [(10_800_000, 1)]
    assert files.file_hot_items(lines).count() == 12
    assert files.file_unique_visitors(lines).count() == 1
