"""Predicates and projections over behavior events."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickpulse.functions.text import trim_edges

# The behavior code of an item view; matching is case-sensitive after trimming.
VIEW = "pv"


def clean_behavior(col: str | Column = "behavior") -> Column:
    """Behavior trimmed of U+0000-U+0020 at both ends, case kept; null stays null."""
    return trim_edges(col)


def is_view(col: str | Column = "behavior") -> Column:
    """True for item views; null behavior is not a view."""
    return F.coalesce(clean_behavior(col) == F.lit(VIEW), F.lit(False))
