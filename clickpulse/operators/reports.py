"""Fixed-layout text reports, one per window, built from ranked rows.

Each window holds at most N ranked rows, so gathering them into one array per
window is bounded by N regardless of input size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.functions.time import report_time


def window_reports(ranked: DataFrame, line: Column, header_prefix: str, footer: str,
                   rank_col: str = "rnk", by: Sequence[str] = ()) -> DataFrame:
    """``window_end_ms, *by, report``: header line, one line per rank in order, footer line.

    ``by`` names further columns that tell the rankings of a window apart.
    """
    per_window = ranked.groupBy("window_end_ms", *by).agg(
        F.sort_array(F.collect_list(F.struct(F.col(rank_col).alias("r"), line.alias("l"))))
        .alias("lines"))
    body = F.transform("lines", lambda x: x["l"])
    header = F.concat(F.lit(header_prefix), report_time(F.col("window_end_ms")))
    return per_window.select(
        "window_end_ms", *by,
        F.array_join(F.concat(F.array(header), body, F.array(F.lit(footer))), "\n").alias("report"),
    )
