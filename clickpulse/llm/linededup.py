"""Removal of lines that several documents repeat, such as menus, notices and shared passages.

Every line gets a key: the line without white space at its ends, with A-Z in lower case, hashed to
128 bits. Spark counts the distinct documents of each key. Of a key that enough documents hold, only
the document with the smallest id keeps its lines. The others get a list of the line positions that
go, and put their text together again without them. Only keys and positions are exchanged to find
these lines; a text moves once, to meet its list.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickpulse.llm.tables import pick

WHITE_SPACE = " \t\n\v\f\r"


def _keys(min_chars: int):
    """A function from texts to the keys of their lines; lines that are too short have none."""

    @F.arrow_udf("array<binary>")
    def keys(texts: pa.Array) -> pa.Array:
        lines = pc.split_pattern(pc.fill_null(texts, "").cast(pa.large_string()), "\n")
        plain = pc.ascii_lower(pc.ascii_trim(lines.flatten(), characters=WHITE_SPACE))
        long_enough = pc.if_else(pc.greater_equal(pc.utf8_length(plain), min_chars), plain.cast(pa.large_binary()), None)
        hashes = pa.array([line and hashlib.md5(line, usedforsecurity=False).digest()
                           for line in long_enough.to_pylist()], pa.binary())
        return pa.ListArray.from_arrays(lines.offsets.cast(pa.int32()), hashes)

    return keys


@F.arrow_udf(T.StringType())
def _without(texts: pa.Array, positions: pa.Array) -> pa.Array:
    """The texts without the lines at ``positions``, counted from 0."""
    kept = []
    for text, gone in zip(texts.to_pylist(), positions.to_pylist(), strict=True):
        if gone:
            gone = set(gone)
            text = "\n".join(line for at, line in enumerate(text.split("\n")) if at not in gone)
        kept.append(text or "")
    return pa.array(kept, pa.string())


def without_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                           min_chars: int = 10, min_documents: int = 2) -> DataFrame:
    """Columns id, text, n_lines, n_dropped: every document without the lines it repeats.

    A line of at least ``min_chars`` characters that at least ``min_documents`` documents hold goes,
    except in the one with the smallest id, which keeps all its copies. A null text counts as an
    empty one, which is one empty line. Rows with the same id are one document whose parts
    are returned apart; a null id is an id of its own that comes before all others.
    """
    rows = pick(docs, id=id_column, text=text_column).withColumn("version", F.xxhash64("text"))
    lines = (rows.select("id", "version", F.posexplode(_keys(min_chars)("text")).alias("at", "key"))
             .where(F.col("key").isNotNull()))
    no_id = F.max(F.col("id").isNull())
    holders = lines.groupBy("key").agg(
        (F.count_distinct("id") + no_id.cast("int")).alias("n_documents"),
        F.when(~no_id, F.min("id")).alias("keeper")).where(F.col("n_documents") >= min_documents)
    # The second join column gives both sides an exchange of their own, which lets Spark split
    # the rows of a very common line over many tasks.
    lead = F.substring("key", 1, 1).alias("lead")
    gone = (lines.select("*", lead).join(holders.select("*", lead), ["key", "lead"])
            .where(~F.col("id").eqNullSafe(F.col("keeper")))
            .groupBy(F.col("id").alias("of"), F.col("version").alias("of_version"))
            .agg(F.collect_set("at").alias("gone")))
    found = rows.join(gone, F.col("id").eqNullSafe(F.col("of")) & (F.col("version") == F.col("of_version")), "left")
    n_breaks = F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit("")))
    return found.select("id", _without("text", "gone").alias("text"),
                        (F.coalesce(n_breaks, F.lit(0)) + 1).cast("bigint").alias("n_lines"),
                        F.greatest(F.size("gone"), F.lit(0)).cast("bigint").alias("n_dropped"))
