"""Removal of redelivered copies.

A record delivered twice arrives as two rows with the same ``arrival_seq`` and
identical values in every column, so one row per ``arrival_seq`` is the record.
Because copies agree on every column, ``DISTINCT`` over the projected columns
(which include ``arrival_seq``) keeps exactly one row per record; it plans as a
hash aggregate even when text columns ride along, where keeping the first value
per key would fall back to a sort-based aggregate. Rows spread evenly over the
shuffle, and partial aggregation drops copies that share a map task before
anything is sent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def one_per_record(df: DataFrame, key: str = "arrival_seq") -> DataFrame:
    """Keep one row per source record (``key``); other columns are carried as they are.

    Relies on copies being identical in every column. Project the columns a job
    needs *before* calling this, so only those travel through the shuffle.
    """
    if key not in df.columns:
        raise ValueError(f"the projection must keep the record key {key!r}")
    return df.distinct()
