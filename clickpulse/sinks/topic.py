"""Publishing rows to a message topic as keyless text records.

Records keep a chosen order within a topic partition when each Spark task
writes the rows of whole groups (for example, whole files) in that order to one
partition; order across groups is not kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ordered_records(df: DataFrame, group_col: str, order_cols: Sequence[str],
                    num_partitions: int) -> DataFrame:
    """Rows laid out so each group lands in one topic partition, in order.

    Adds ``partition`` (the topic partition of the group) and sorts each task's
    rows by group then order, which is the order a producer in that task sends.
    """
    target = F.pmod(F.xxhash64(group_col), F.lit(num_partitions)).cast("int")
    return (df.withColumn("partition", target)
            .repartition(group_col)
            .sortWithinPartitions(group_col, *order_cols))


def publish(records: DataFrame, bootstrap_servers: str, topic: str,
            partition_col: str | None = None) -> None:
    """Write ``value`` (text) as keyless records to ``topic``; needs the Kafka connector."""
    cols = [F.lit(None).cast("binary").alias("key"), F.encode("value", "UTF-8").alias("value")]
    if partition_col:
        cols.append(F.col(partition_col).cast("int").alias("partition"))
    (records.select(*cols).write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers)
     .option("topic", topic)
     .save())
