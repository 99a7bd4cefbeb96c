"""Declared schemas of the landed tables and batch / streaming readers for them.

Tables are read with their declared schema rather than an inferred one, so a
drifting file fails loudly instead of silently changing column types.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

USER_BEHAVIOR = T.StructType([
    T.StructField("arrival_seq", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("category_id", T.IntegerType()),
    T.StructField("behavior", T.StringType()),
    T.StructField("ts_s", T.LongType()),
])

BEHAVIOR_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])

ACCESS_LOG_LINES = T.StructType([
    T.StructField("arrival_seq", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("server", T.StringType()),
    T.StructField("value", T.StringType()),
])

TOPIC_RECORDS = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("kafka_ts", T.TimestampType()),
    T.StructField("record_key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

KV_STORE = T.StructType([
    T.StructField("namespace", T.StringType()),
    T.StructField("field", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("version", T.LongType()),
    T.StructField("written_at", T.TimestampType()),
])

SCHEMAS = {
    "user_behavior": USER_BEHAVIOR,
    "behavior_lines": BEHAVIOR_LINES,
    "access_log_lines": ACCESS_LOG_LINES,
    "topic_records": TOPIC_RECORDS,
    "shopper_events": USER_BEHAVIOR,
    "kv_store": KV_STORE,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of a landed table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_table_stream(spark: SparkSession, path: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of the Parquet files of table ``name`` landing under ``path``."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
