"""Shared handling of lines that fail validation: fail the run or leave them out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ON_ERROR_MODES = ("fail", "drop")


def check_mode(on_error: str) -> None:
    if on_error not in ON_ERROR_MODES:
        raise ValueError(f"on_error must be one of {ON_ERROR_MODES}, not {on_error!r}")


def keep_good(parsed: DataFrame, reason: Column, describe: Column, on_error: str) -> DataFrame:
    """Rows whose ``reason`` is null. In ``fail`` mode the first bad row stops the job.

    The check sits in a filter, where the optimizer cannot prune it away the way
    it would prune an unused column.
    """
    check_mode(on_error)
    if on_error == "drop":
        return parsed.where(reason.isNull())
    failing = F.raise_error(F.concat(F.lit("bad input line: "), describe))
    return parsed.where(F.when(reason.isNotNull(), failing.cast("boolean")).otherwise(F.lit(True)))
