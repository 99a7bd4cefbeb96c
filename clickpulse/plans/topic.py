"""Jobs over the message topic that carries behavior events as CSV text: decoding
with a quarantine, hot items from the topic, and publishing typed events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.operators.dedupe import one_per_record
from clickpulse.plans import items
from clickpulse.sinks.topic import publish
from clickpulse.sources.behavior import EVENT_COLUMNS
from clickpulse.sources.tables import read_table
from clickpulse.sources.topic import topic_decode, topic_rejects


def topic_hot_items(records: DataFrame, n: int = items.TOP_N) -> DataFrame:
    """Hot items per sliding hour from decoded topic records (each position counts once)."""
    return items.hot_items(topic_decode(records), n, dedupe=False)


def encode_events(events: DataFrame) -> DataFrame:
    """``arrival_seq, value``: one CSV text record per source record.

    Integers in plain decimal, behavior as stored, and a null column as an empty field.
    """
    records = one_per_record(events.select("arrival_seq", *EVENT_COLUMNS))
    fields = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in EVENT_COLUMNS]
    return records.select("arrival_seq", F.concat_ws(",", *fields).alias("value"))


def publish_events(events: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish typed events as keyless CSV records (needs the Kafka connector)."""
    publish(encode_events(events), bootstrap_servers, topic)


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_records")


def topic_decode_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return topic_decode(_records(spark, data_dir))


def topic_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return topic_rejects(_records(spark, data_dir))


def topic_hot_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return topic_hot_items(_records(spark, data_dir))


def topic_encode_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return encode_events(read_table(spark, data_dir, "user_behavior"))


# Expected-result SQL (DuckDB); the tables are views of the same names.
TOPIC_ENCODE_SQL = """
SELECT DISTINCT arrival_seq,
       concat_ws(',', coalesce(CAST(user_id AS VARCHAR), ''), coalesce(CAST(item_id AS VARCHAR), ''),
                 coalesce(CAST(category_id AS VARCHAR), ''), coalesce(behavior, ''),
                 coalesce(CAST(ts_s AS VARCHAR), '')) AS value
FROM user_behavior
"""
