"""Web server access log: raw lines to typed requests, with a reason for each bad line.

A line is seven or more fields separated by single spaces::

    ip - - dd/MM/yyyy:HH:mm:ss +hhmm METHOD url

Fields 1, 4, 6 and 7 (trimmed of U+0000-U+0020) are the client address, the
local clock time, the method and the URL with its query string. The UTC offset
is ignored and the clock time is read as UTC. A two-digit year means 20yy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.functions.text import materialized, split_fields, trim_edges
from clickpulse.sources.validation import keep_good

# dd/MM/yyyy:HH:mm:ss or dd/MM/yy:HH:mm:ss, every field two digits (four for a long year).
LOG_TIME = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}|[0-9]{2}):([0-9]{2}):([0-9]{2}):([0-9]{2})\z"

REASON_SHORT = "fewer than 7 space-separated fields"
REASON_TIME = "time is not a real dd/MM/yyyy:HH:mm:ss or dd/MM/yy:HH:mm:ss"

#: Columns that say where a line of the landed table stands in arrival order.
POSITION = ("arrival_seq", "received_at")
REQUEST_COLUMNS = [*POSITION, "ip", "event_time", "method", "url"]


def log_time(text) -> "F.Column":
    """Parse the log's clock time as UTC; null unless it is a real date and time.

    One pattern check validates the layout; the fields then sit at fixed
    positions (the year is four or two digits, the clock is the last eight).
    """
    def number(start: int, length: int):
        return F.substring(text, start, length).cast("int")

    long_year = F.length(text) == 19
    year = F.when(long_year, number(7, 4)).otherwise(F.lit(2000) + number(7, 2))
    hour, minute, second = number(-8, 2), number(-5, 2), number(-2, 2)
    stamp = F.try_make_timestamp(year, number(4, 2), number(1, 2), hour, minute, second,
                                 F.lit("UTC"))
    valid = text.rlike(LOG_TIME) & (hour <= 23) & (minute <= 59) & (second <= 59)
    return F.when(valid, stamp)


def parse_access_log(lines: DataFrame, position: Sequence[str] = POSITION) -> DataFrame:
    """All lines with their parsed fields and ``reason`` (null for a good line).

    ``position`` names the columns that tell where a line stands; they are kept.

    The split of the line and then the parsed record are each computed once per
    row (see :func:`materialized`), however many filters and columns use them.
    """
    split = lines.select(*position, "value", materialized(
        split_fields(F.coalesce(F.col("value"), F.lit("")), " ", needed=7)).alias("_pieces"))
    pieces = F.col("_pieces")
    time_text = trim_edges(F.get(pieces, 3))
    record = F.struct(
        F.size(pieces).alias("n"),
        trim_edges(F.get(pieces, 0)).alias("ip"),
        log_time(time_text).alias("event_time"),
        trim_edges(F.get(pieces, 5)).alias("method"),
        trim_edges(F.get(pieces, 6)).alias("url"),
    )
    parsed = split.select(*position, "value", materialized(record).alias("_r"))
    reason = (F.when(F.col("_r.n") < 7, F.lit(REASON_SHORT))
              .when(F.col("_r.event_time").isNull(), F.lit(REASON_TIME)))
    return parsed.select(*position, "value", "_r.ip", "_r.event_time",
                         "_r.method", "_r.url", reason.alias("reason"))


def ingest_web_log(lines: DataFrame, on_error: str = "fail", position: Sequence[str] = POSITION) -> DataFrame:
    """Typed requests: the columns of ``position``, then ``ip, event_time, method, url``.

    ``on_error="fail"`` stops the job at the first bad line; ``"drop"`` leaves bad
    lines out (see :func:`web_log_rejects` for the quarantine).
    """
    parsed = parse_access_log(lines, position)
    describe = F.concat_ws(" ", *(F.col(c).cast("string") for c in position), F.col("reason"))
    return keep_good(parsed, F.col("reason"), describe, on_error).select(*position, "ip", "event_time", "method", "url")


def web_log_rejects(lines: DataFrame) -> DataFrame:
    """Quarantine rows ``arrival_seq, value, reason`` for every bad line."""
    parsed = parse_access_log(lines)
    return parsed.where(F.col("reason").isNotNull()).select("arrival_seq", "value", "reason")
