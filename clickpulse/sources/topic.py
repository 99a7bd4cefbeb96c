"""Message-topic records carrying behavior events as UTF-8 CSV text.

The record layout is the one a topic consumer sees (topic, partition, offset,
append time, key, value). A payload is good when it is non-empty valid UTF-8
whose text parses as a behavior record; the record key is ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.sources.behavior import EVENT_COLUMNS, parse_behavior_text

POSITION = ["topic", "kafka_partition", "kafka_offset"]

REASON_NULL = "null payload"
REASON_EMPTY = "empty payload"
REASON_UTF8 = "payload is not valid UTF-8"


def decode_records(records: DataFrame) -> DataFrame:
    """Records with the decoded fields and ``reason`` (null for a good record)."""
    text = F.col("value").cast("string")
    utf8_ok = F.is_valid_utf8(text)
    payload_reason = (F.when(F.col("value").isNull(), F.lit(REASON_NULL))
                      .when(F.length("value") == 0, F.lit(REASON_EMPTY))
                      .when(~utf8_ok, F.lit(REASON_UTF8)))
    staged = records.select(*POSITION, "kafka_ts", "value",
                            payload_reason.alias("_payload_reason"),
                            F.when(utf8_ok, text).alias("_text"))
    parsed = parse_behavior_text(
        staged, F.col("_text"), [*POSITION, "kafka_ts", "value", "_payload_reason"])
    return parsed.withColumn("reason", F.coalesce("_payload_reason", "reason")).drop(
        "_payload_reason")


def topic_decode(records: DataFrame) -> DataFrame:
    """Typed events of good records with their topic position."""
    return decode_records(records).where(F.col("reason").isNull()).select(
        *POSITION, "kafka_ts", *EVENT_COLUMNS)


def topic_rejects(records: DataFrame) -> DataFrame:
    """Quarantine rows: position, unchanged payload bytes and reason of each bad record."""
    return decode_records(records).where(F.col("reason").isNotNull()).select(
        *POSITION, "value", "reason")


def subscribe(spark: SparkSession, bootstrap_servers: str, topic: str,
              starting_offsets: str = "latest") -> DataFrame:
    """Stream of a topic's records in the layout the decoders expect.

    A first run starts at the topic's end (``latest``) unless told otherwise;
    afterwards the query's checkpoint decides where to resume. Needs the Spark
    Kafka connector on the classpath.
    """
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", bootstrap_servers)
           .option("subscribe", topic)
           .option("startingOffsets", starting_offsets)
           .load())
    return raw.select("topic", F.col("partition").alias("kafka_partition"),
                      F.col("offset").alias("kafka_offset"),
                      F.col("timestamp").alias("kafka_ts"),
                      F.col("key").alias("record_key"), "value")
