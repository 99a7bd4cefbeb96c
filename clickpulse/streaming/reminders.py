"""Reminders of items that stay in the cart, under the exact clock of arriving records.

The clock is the largest event second of all records so far. A cart falls due an hour after its event
second on that clock, or when it arrives if that has passed. Whether a buy came in time depends only on
the clock just before the buy: it did if it arrived before the cart, or while the clock had not yet
reached the cart's hour. So each buy is stored once with what the clock showed, and no record has to be
looked at one by one.

Folders under the work folder hold the state: ``progress`` (the clock after each batch), ``open`` (carts
that are not yet due) and ``buys`` (by day, as a late cart may ask for an old one). ``emitted`` holds the
reminders. Each batch writes sub-folders of its own, so a replayed batch changes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from clickpulse.functions.behavior import clean_behavior
from clickpulse.functions.time import pane_of
from clickpulse.operators.ordered import prior_max
from clickpulse.session import new_work_dir
from clickpulse.streaming.batches import batch_path, read_batches, write_batch
from clickpulse.streaming.jobs import ARRIVAL_ORDER, AVAILABLE_NOW, once_per_record, start_batches, table_stream

PATIENCE_SECONDS = 3600
DAY = 86_400
#: Batch number of the reminders that the end of input makes due.
AT_END = 1 << 62

REMINDERS = T.StructType([T.StructField(name, T.LongType()) for name in ("arrival_seq", "user_id", "item_id", "cart_ts_s")])


def _within(later: Column, earlier: Column, seconds: int) -> Column:
    """Whether ``later`` is less than ``seconds`` after ``earlier`` or before it, for any 64-bit times."""
    return (later < earlier) | F.coalesce(F.try_subtract(later, earlier) < seconds, F.lit(False))


class CartReminders:
    """Finds the carts of each micro-batch that fall due without a buy."""

    PROGRESS = T.StructType([T.StructField("batch_id", T.LongType()), T.StructField("clock_s", T.LongType())])
    CARTS = T.StructType([T.StructField("received_at", T.TimestampType()), *REMINDERS.fields])
    BUYS = T.StructType([T.StructField("received_at", T.TimestampType()), *REMINDERS.fields[:3],
                         T.StructField("ts_s", T.LongType()), T.StructField("seen_s", T.LongType()),
                         T.StructField("day", T.LongType())])

    def __init__(self, work_dir: str, patience_seconds: int = PATIENCE_SECONDS):
        self.patience = patience_seconds
        self.progress, self.open, self.buys, self.emitted_dir = (
            os.path.join(work_dir, name) for name in ("progress", "open", "buys", "emitted"))

    def _state(self, spark: SparkSession, batch_id: int) -> tuple[int | None, DataFrame]:
        """The clock and the open carts that batch ``batch_id`` left."""
        if batch_id < 0:
            return None, spark.createDataFrame([], self.CARTS)
        clock = spark.read.schema(self.PROGRESS).parquet(batch_path(self.progress, batch_id)).first()["clock_s"]
        return clock, spark.read.schema(self.CARTS).parquet(batch_path(self.open, batch_id))

    def process(self, records: DataFrame, batch_id: int) -> None:
        """Fold one micro-batch in; all its records move the clock."""
        spark = records.sparkSession
        before, carts = self._state(spark, batch_id - 1)
        rows = prior_max(records.select(*ARRIVAL_ORDER, "user_id", "item_id", "ts_s",
                                        clean_behavior("behavior").alias("step")), "ts_s", ARRIVAL_ORDER, "seen_here")
        rows = rows.withColumn("seen_s", F.greatest("seen_here", F.lit(before).cast("bigint")))
        known = rows.where(F.col("item_id").isNotNull())
        write_batch(known.where("step = 'buy'").select(*self.BUYS.fieldNames()[:-1], pane_of("ts_s", DAY).alias("day")),
                    self.buys, batch_id, partition_by="day")
        here = rows.agg(F.max("ts_s")).first()[0]
        clock = max((c for c in (before, here) if c is not None), default=None)
        carts = carts.unionByName(known.where("step = 'cart'").withColumnRenamed("ts_s", "cart_ts_s")
                                  .select(*self.CARTS.fieldNames()))
        early = F.lit(True) if clock is None else _within(F.lit(clock), F.col("cart_ts_s"), self.patience)
        write_batch(carts.where(early), self.open, batch_id)
        self._emit(carts.where(~early), batch_id)
        write_batch(spark.createDataFrame([(batch_id, clock)], self.PROGRESS), self.progress, batch_id)

    def _emit(self, due: DataFrame, number: int) -> None:
        """Write the carts of ``due`` that no buy has settled in time."""
        buys = read_batches(due.sparkSession, self.buys, self.BUYS).alias("b")
        first_day = pane_of("cart_ts_s", DAY)
        # A buy within the hour is of the cart's day or the next.
        asked = due.withColumn("day", F.explode(F.array(first_day, first_day + 1))).alias("c")
        cart, bought, seen = F.col("c.cart_ts_s"), F.col("b.ts_s"), F.col("b.seen_s")
        arrived_first = F.struct("b.received_at", "b.arrival_seq") < F.struct("c.received_at", "c.arrival_seq")
        settled = asked.join(
            buys, (F.col("c.day") == F.col("b.day")) & (F.col("c.user_id") == F.col("b.user_id"))
            & (F.col("c.item_id") == F.col("b.item_id")) & (bought >= cart) & _within(bought, cart, self.patience)
            & (arrived_first | seen.isNull() | _within(seen, cart, self.patience)), "left_semi")
        write_batch(due.join(settled.select("arrival_seq"), "arrival_seq", "left_anti").select(*REMINDERS.fieldNames()),
                    self.emitted_dir, number)

    def close_all(self, spark: SparkSession) -> None:
        """End of input: all open carts fall due."""
        last = read_batches(spark, self.progress, self.PROGRESS).agg(F.max("batch_id")).first()[0]
        self._emit(self._state(spark, -1 if last is None else last)[1], AT_END)

    def emitted(self, spark: SparkSession) -> DataFrame:
        """All reminders so far."""
        return read_batches(spark, self.emitted_dir, REMINDERS)


def start_cart_reminders(events: DataFrame, work_dir: str,
                         trigger: dict = AVAILABLE_NOW) -> tuple[StreamingQuery, CartReminders]:
    """Remind users of carts that they have not bought within an hour, once each, as they fall due."""
    reminders = CartReminders(work_dir)
    return start_batches(once_per_record(events), work_dir, reminders.process, trigger), reminders


def finish(spark: SparkSession, query: StreamingQuery, reminders: CartReminders) -> DataFrame:
    """Wait for the end of input and return all reminders."""
    query.awaitTermination()
    reminders.close_all(spark)
    return reminders.emitted(spark)


def stream_cart_reminders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the shopper events to their end; one row per reminder."""
    work = new_work_dir(spark, "stream-cart-reminders")
    return finish(spark, *start_cart_reminders(table_stream(spark, data_dir, "shopper_events"), work))


#: Steps through due times: a cart is due at its own arrival or at the first record that takes the clock there.
CART_REMINDERS_SQL = r"""
WITH r AS (
  SELECT *, row_number() OVER w AS place, max(ts_s) OVER (w ROWS UNBOUNDED PRECEDING) AS clock
  FROM (SELECT DISTINCT arrival_seq, received_at, user_id, item_id, ts_s,
               regexp_replace(behavior, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS step FROM shopper_events)
  WINDOW w AS (ORDER BY received_at, arrival_seq)),
ticks AS (SELECT clock, min(place) AS place FROM r GROUP BY clock),
due AS (
  SELECT c.arrival_seq, c.user_id, c.item_id, c.ts_s, greatest(c.place, coalesce(t.place, 9223372036854775807)) AS due_at
  FROM (SELECT *, ts_s + 3600 AS due_s FROM r WHERE step = 'cart' AND item_id IS NOT NULL) c
  ASOF LEFT JOIN ticks t ON c.due_s <= t.clock)
SELECT arrival_seq, user_id, item_id, ts_s AS cart_ts_s
FROM due d
WHERE NOT EXISTS (SELECT 1 FROM r b WHERE b.step = 'buy' AND b.user_id = d.user_id AND b.item_id = d.item_id
                  AND b.ts_s >= d.ts_s AND b.ts_s < d.ts_s + 3600 AND b.place <= d.due_at)
"""
