"""Event-time arithmetic on epoch seconds, independent of the session time zone.

Windows are epoch-aligned and half-open ``[start, end)``. A window is named by
its exclusive end in epoch milliseconds (``window_end_ms``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}


#: Windows up to 30,000 years long around seconds within this limit end in 64-bit milliseconds.
WINDOW_SECONDS_LIMIT = 9_222_000_000_000_000 - 1_000_000_000_000
#: Beyond every window end, yet far from the ends of 64-bit seconds.
CLOCK_LIMIT = 10_000_000_000_000_000


def duration_seconds(text: str | int) -> int:
    """Seconds in a duration such as ``"5 minutes"``, ``"1 hour"`` or ``"61 seconds"``."""
    if isinstance(text, int):
        return text
    amount, unit = text.strip().split()
    unit = unit.lower().rstrip("s")
    if unit not in SECONDS:
        raise ValueError(f"unknown duration unit in {text!r}")
    return int(amount) * SECONDS[unit]


def pane_of(ts_s: str, slide_s: int) -> Column:
    """Index of the ``slide_s``-second pane holding second ``ts_s``: exact floor division of any 64-bit time."""
    return F.expr(f"`{ts_s}` div {int(slide_s)} - if(`{ts_s}` % {int(slide_s)} < 0, 1, 0)")


def has_window(ts_s: str) -> Column:
    """Whether the window ends around second ``ts_s`` fit in 64-bit milliseconds."""
    return F.col(ts_s).between(-WINDOW_SECONDS_LIMIT, WINDOW_SECONDS_LIMIT)


def clock_second(ts_s: str) -> Column:
    """Second ``ts_s``, or the nearest one that leaves room to add and subtract durations.

    The result lies before, in or after exactly the windows that ``ts_s`` does.
    """
    return F.greatest(F.least(F.col(ts_s), F.lit(CLOCK_LIMIT)), F.lit(-CLOCK_LIMIT))


def tumbling_end_ms(ts_s: str, size_s: int) -> Column:
    """End in epoch ms of the tumbling window of ``size_s`` seconds holding ``ts_s``."""
    return (pane_of(ts_s, size_s) + F.lit(1)) * F.lit(size_s * 1000)


def clock_label(end_ms: Column) -> Column:
    """UTC clock time ``HH:mm:ss`` of an epoch-millisecond instant."""
    second_of_day = F.pmod(F.floor(end_ms / F.lit(1000)), F.lit(86400))
    return F.format_string(
        "%02d:%02d:%02d",
        (second_of_day / 3600).cast("int"),
        (F.pmod(second_of_day, F.lit(3600)) / 60).cast("int"),
        F.pmod(second_of_day, F.lit(60)).cast("int"),
    )


def report_time(end_ms: Column) -> Column:
    """UTC time as ``yyyy-MM-dd HH:mm:ss.S`` (one fractional digit, tenths)."""
    days = F.floor(end_ms / F.lit(86_400_000)).cast("int")
    tenths = (F.pmod(end_ms, F.lit(1000)) / 100).cast("int")
    return F.concat(
        F.date_format(F.date_from_unix_date(days), "yyyy-MM-dd"),
        F.lit(" "),
        clock_label(end_ms),
        F.lit("."),
        tenths.cast("string"),
    )

