"""Behavior events as comma-separated text: landed CSV lines and topic payloads.

A record is ``user_id,item_id,category_id,behavior,timestamp`` with no header
and no quoting. Trailing empty fields are dropped, fields after the fifth are
ignored, and each of the five is trimmed of U+0000-U+0020. Ids and the epoch
second timestamp are signed 64-bit decimal integers, the category a signed
32-bit one; the behavior is any text and keeps its case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.functions.text import materialized, parse_int, parse_long, split_fields, trim_edges
from clickpulse.sources.validation import keep_good

# Largest |seconds| whose microsecond timestamp fits in 64 bits.
MAX_TIMESTAMP_SECONDS = 9_223_372_036_854

REASON_SHORT = "fewer than 5 comma-separated fields"
REASON_USER = "user_id is not a 64-bit integer"
REASON_ITEM = "item_id is not a 64-bit integer"
REASON_CATEGORY = "category_id is not a 32-bit integer"
REASON_TS = "timestamp is not a 64-bit integer"

EVENT_COLUMNS = ["user_id", "item_id", "category_id", "behavior", "ts_s"]


def event_time(ts_s: Column) -> Column:
    """Epoch seconds as a UTC timestamp; null where a timestamp cannot hold it."""
    return F.when(ts_s.between(-MAX_TIMESTAMP_SECONDS, MAX_TIMESTAMP_SECONDS), F.timestamp_seconds(ts_s))


def parse_behavior_text(df: DataFrame, text: Column, keep: list[str]) -> DataFrame:
    """``keep`` columns plus the five typed fields and ``reason`` (null when good).

    The split and the typed record are each computed once per row (see
    :func:`materialized`), however many filters and columns use them.
    """
    split = df.select(*keep, materialized(
        split_fields(F.coalesce(text, F.lit("")), ",", needed=5)).alias("_pieces"))
    pieces = F.col("_pieces")
    piece = [trim_edges(F.get(pieces, i)) for i in range(5)]
    record = F.struct(
        F.size(pieces).alias("n"),
        parse_long(piece[0]).alias("user_id"),
        parse_long(piece[1]).alias("item_id"),
        parse_int(piece[2]).alias("category_id"),
        piece[3].alias("behavior"),
        parse_long(piece[4]).alias("ts_s"),
    )
    parsed = split.select(*keep, materialized(record).alias("_r"))
    reason = (F.when(F.col("_r.n") < 5, F.lit(REASON_SHORT))
              .when(F.col("_r.user_id").isNull(), F.lit(REASON_USER))
              .when(F.col("_r.item_id").isNull(), F.lit(REASON_ITEM))
              .when(F.col("_r.category_id").isNull(), F.lit(REASON_CATEGORY))
              .when(F.col("_r.ts_s").isNull(), F.lit(REASON_TS)))
    return parsed.select(*keep, *[f"_r.{c}" for c in EVENT_COLUMNS], reason.alias("reason"))


def parse_behavior_lines(lines: DataFrame) -> DataFrame:
    """Landed lines with their typed fields, ``event_time`` and ``reason``."""
    parsed = parse_behavior_text(lines, F.col("value"), ["file_name", "line_no", "value"])
    return parsed.withColumn("event_time", event_time(F.col("ts_s")))


def ingest_behavior_lines(lines: DataFrame, on_error: str = "fail") -> DataFrame:
    """Typed events keyed by ``file_name, line_no``; bad lines fail the run or are dropped."""
    parsed = parse_behavior_lines(lines)
    describe = F.concat_ws(" ", "file_name", F.col("line_no").cast("string"), "reason")
    return keep_good(parsed, F.col("reason"), describe, on_error).select(
        "file_name", "line_no", *EVENT_COLUMNS, "event_time")


def behavior_line_rejects(lines: DataFrame) -> DataFrame:
    """Quarantine rows ``file_name, line_no, value, reason`` for every bad line."""
    parsed = parse_behavior_lines(lines)
    return parsed.where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "value", "reason")


def behavior_field_only(lines: DataFrame) -> DataFrame:
    """The fourth field of lines with at least four fields, trimmed; numbers unchecked."""
    pieces = split_fields(F.coalesce(F.col("value"), F.lit("")), ",", needed=4)
    return lines.where(F.size(pieces) >= 4).select(
        trim_edges(F.get(pieces, 3)).alias("behavior"))
