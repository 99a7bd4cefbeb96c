"""Text helpers that mirror the feed's line formats exactly, as JVM-side expressions."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 through U+0020: control characters and the space, which every
# field of the landed formats is trimmed of at both ends.
EDGE_CHARACTERS = "".join(chr(code) for code in range(0x21))

# An optionally signed run of ASCII decimal digits and nothing else.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def trim_edges(col: Column | str) -> Column:
    """Trim characters U+0000-U+0020 from both ends; null stays null."""
    return F.trim(F.col(col) if isinstance(col, str) else col, F.lit(EDGE_CHARACTERS))


def split_fields(col: Column | str, separator: str, needed: int | None = None) -> Column:
    """Split at every ``separator`` and drop trailing empty pieces.

    Removing the trailing run of separators first and then splitting without a
    limit gives the same pieces as a split that discards trailing empty strings.
    With ``needed``, only the first ``needed`` pieces are split off (the rest stays
    in one last piece), which keeps long lines cheap when later fields are unused;
    the first ``needed`` pieces, and whether there are at least that many, do not
    change.
    """
    c = F.col(col) if isinstance(col, str) else col
    limit = -1 if needed is None else needed + 1
    return F.split(F.rtrim(c, F.lit(separator)), re.escape(separator), limit)


def parse_long(piece: Column) -> Column:
    """Signed 64-bit integer from decimal text with an optional sign; null otherwise."""
    return F.when(piece.rlike(INTEGER_TEXT), piece.try_cast("bigint"))


def parse_int(piece: Column) -> Column:
    """Signed 32-bit integer from decimal text with an optional sign; null otherwise."""
    return F.when(piece.rlike(INTEGER_TEXT), piece.try_cast("int"))



def materialized(col: Column) -> Column:
    """``col`` produced by a generator (``explode`` of a one-element array).

    The optimizer inlines a projected expression into every filter and
    projection above it; an expensive value such as the split of a long line
    would then be recomputed for each reference. Filters on a generator's output
    stay above the generator, so the value is computed once per row.
    """
    return F.explode(F.array(col))
