"""Landed text files of any size read as numbered lines.

Spark reads a large file in several splits, in different tasks, so no task knows how many lines come
before its own. Each line is therefore first read with its split and its place in it. The lines of
every split are counted, a running sum over the splits of a file gives the number of its
first line, and that small table is joined back. Only a compressed file is one split.

A line ends at a line feed and nowhere else: a carriage return before it stays on the line (the
parsers trim it), and a final line feed does not start an extra empty line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpulse.session import checkpoint_root

SPLIT = ["file_name", "split_start"]
#: The table of splits is broadcast up to this many rows, about 100 MB; beyond that it is joined by a shuffle.
MOST_BROADCAST = 1_000_000


def _with_fixed_splits(spark: SparkSession) -> SparkSession:
    """A session like ``spark`` in which the same files are always cut into the same splits.

    Otherwise Spark cuts small files by the number of cores, which may change between two reads.
    """
    session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(name):
            session.conf.set(name, value)
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    return session


def _placed(lines: DataFrame) -> DataFrame:
    """Lines with the split that they were read in."""
    return lines.select(F.col("_metadata.file_path").alias("file_name"),
                        F.col("_metadata.file_block_start").alias("split_start"), "value")


def numbered(lines: DataFrame) -> DataFrame:
    """``file_name, line_no, value`` of lines just read with ``file_name, split_start, value``.

    The lines are counted at once; the result reads them again.
    """
    lines = lines.withColumn("row", F.monotonically_increasing_id())  # a task reads a split's lines in order
    splits = lines.groupBy(*SPLIT).agg(F.count("*").alias("n"), F.min("row").alias("first_row"))
    earlier = Window.partitionBy("file_name").orderBy("split_start").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.select(*SPLIT, (F.coalesce(F.sum("n").over(earlier), F.lit(0)) + 1 - F.col("first_row")).alias("shift"))
    checkpoint_root(lines.sparkSession)
    starts = starts.checkpoint()
    if starts.count() <= MOST_BROADCAST:
        starts = F.broadcast(starts)
    return lines.join(starts, SPLIT).select("file_name", (F.col("row") + F.col("shift")).alias("line_no"), "value")


def read_landed_lines(spark: SparkSession, path: str) -> DataFrame:
    """``file_name, line_no, value`` for every line of the text files under ``path``."""
    return numbered(_placed(_with_fixed_splits(spark).read.text(path, lineSep="\n")))


def read_landed_lines_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The lines of newly landed files as a stream: ``file_name, split_start, value``.

    Apply :func:`numbered` to each micro-batch: a file always lands in one batch as a whole.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _placed(reader.text(path, lineSep="\n"))
