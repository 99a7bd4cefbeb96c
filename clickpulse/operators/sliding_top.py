"""Top-N of every sliding window from pane counts, without a row for each key and window.

Pane counts are exchanged by block of time and group of keys. A task then has all counts of its keys in a
block and turns them into a small matrix of keys by windows, a few keys at a time. It keeps
only the best ``n`` of each window, and a last ranking merges what the tasks kept. A key whose
count over the whole block cannot reach any window's best ``n`` is skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from clickpulse.functions.time import duration_seconds
from clickpulse.operators.topn import top_n
from clickpulse.operators.windows import block_counts, in_blocks, windows_per_row

#: Cells of the matrix of keys by windows that a task fills at a time.
MOST_CELLS = 1 << 20
#: The keys of a block are dealt to so many tasks; each keeps ``n`` rows for every window.
KEY_GROUPS = 8


class BestOfBlock:
    """The ``n`` largest counts of each of ``k`` windows; keys must be added in ascending order."""

    def __init__(self, k: int, n: int):
        self.k, self.n = k, n
        self.counts = np.zeros((n, k), np.int64)
        self.keys = np.full((n, k), None, object)
        self.last_key, self.last_counts = None, np.zeros(k, np.int64)

    def add(self, keys: pa.Array, first: np.ndarray, last: np.ndarray, n: np.ndarray) -> None:
        """Rows of a key may go on in the next call, so the last key is held back."""
        found = keys.dictionary_encode(null_encoding="encode")
        codes, names = found.indices.to_numpy(), found.dictionary
        alive = np.bincount(codes, n) > self.counts[-1].min()
        alive[[0, -1]] = True
        rows = alive[codes]
        codes, names = np.cumsum(alive)[codes[rows]] - 1, names.filter(pa.array(alive)).to_pylist()
        steps = np.zeros((len(names), self.k + 1), np.int64)
        np.add.at(steps, (codes, first[rows]), n[rows])
        np.subtract.at(steps, (codes, last[rows] + 1), n[rows])
        counts = steps.cumsum(axis=1)[:, :-1]
        if names[0] == self.last_key:
            counts[0] += self.last_counts
        else:
            self._keep([self.last_key], self.last_counts[None])
        self._keep(names[:-1], counts[:-1])
        self.last_key, self.last_counts = names[-1], counts[-1]

    def _keep(self, names: list, counts: np.ndarray) -> None:
        if not names:
            return
        both = np.concatenate([self.counts, counts])
        order = both * len(both) + np.arange(len(both))[::-1, None]  # of equal counts the earlier key is larger
        top = np.sort(np.partition(order, -self.n, axis=0)[-self.n:], axis=0)[::-1]
        best = len(both) - 1 - top % len(both)
        window = np.arange(self.k)
        new = np.array([None] * self.n + names, object)[best]
        self.keys = np.where(best < self.n, self.keys[np.minimum(best, self.n - 1), window], new)
        self.counts = both[best, window]

    def rows(self) -> tuple[np.ndarray, list, np.ndarray]:
        """Window places, keys and counts of what is left in the end."""
        self._keep([self.last_key], self.last_counts[None])
        rank, window = np.nonzero(self.counts)
        return window, self.keys[rank, window].tolist(), self.counts[rank, window]


def _best(k: int, n: int, key_type: pa.DataType):
    def rows(block: int, best: BestOfBlock) -> pa.RecordBatch:
        window, keys, counts = best.rows()
        return pa.RecordBatch.from_arrays([pa.array(block * k + window), pa.array(keys, key_type), pa.array(counts)],
                                          ["window", "key", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, best = None, None
        for whole in batches:
            for start in range(0, len(whole), max(1, MOST_CELLS // k)):
                batch = whole.slice(start, max(1, MOST_CELLS // k))
                blocks = batch["block"].to_numpy()
                cuts = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), len(blocks)]
                for a, b in zip(cuts, cuts[1:]):
                    if blocks[a] != block:
                        if best:
                            yield rows(block, best)
                        block, best = int(blocks[a]), BestOfBlock(k, n)
                    part = batch.slice(a, b - a)
                    best.add(part["key"], *(part[c].to_numpy() for c in ("first", "last", "n")))
        if best:
            yield rows(block, best)

    return run


def sliding_top_n(panes: DataFrame, key: str, size, slide, n: int, lost_col: str | None = None,
                  count_col: str = "view_count") -> DataFrame:
    """``window_end_ms, <key>, <count_col>, rnk``: the ``n`` largest counts of every sliding window.

    ``panes`` holds ``pane, <key>, n``, optionally with the number of first windows that a row skips.
    Of equal counts the smaller key comes first.
    """
    k, key_type = windows_per_row(size, slide), panes.schema[key].dataType
    group = F.pmod(F.xxhash64("key"), F.lit(KEY_GROUPS))
    dealt = in_blocks(panes, [key], k, lost_col).withColumnRenamed(key, "key").repartition("block", group)
    schema = T.StructType([T.StructField("window", T.LongType()), T.StructField("key", key_type),
                           T.StructField("n", T.LongType())])
    kept = dealt.sortWithinPartitions("block", "key").mapInArrow(_best(k, n, to_arrow_type(key_type)), schema)
    counts = kept.select((F.col("window") * (duration_seconds(slide) * 1000)).alias("window_end_ms"),
                         F.col("key").alias(key), F.col("n").alias(count_col))
    return top_n(counts, ["window_end_ms"], count_col, [key], n)


def _ranked(k: int, n: int):
    """Ranks rows (block, group, key, counts) in ascending order, a batch at a time.

    Of a group that goes on in the next batch only the counts that are still among the best are held back.
    """
    def rank(rows: pa.Table, more: bool) -> tuple[pa.RecordBatch, pa.Table]:
        counts = rows["counts"].combine_chunks().flatten().to_numpy().reshape(-1, k).copy()
        begins = np.ones(len(rows), bool)
        begins[1:] = np.logical_or(*(pc.not_equal(c[1:], c[:-1]).to_numpy() for c in (rows["block"], rows["group"])))
        group = begins.cumsum()
        row, window = np.nonzero(counts)
        order = np.lexsort((row, -counts[row, window], window, group[row]))
        row, window = row[order], window[order]
        place = group[row] * k + window
        rnk = np.arange(len(row)) - np.searchsorted(place, place) + 1
        best = rnk <= n
        row, window, rnk = row[best], window[best], rnk[best]
        done = group[row] < group[-1] if more else np.ones(len(row), bool)
        kept = np.zeros_like(counts)
        kept[row[~done], window[~done]] = counts[row[~done], window[~done]]
        held = np.unique(row[~done])
        waiting = rows.take(held).drop(["counts"]).append_column("counts", pa.ListArray.from_arrays(
            pa.array(np.arange(len(held) + 1) * k, pa.int32()), pa.array(kept[held].ravel())))
        row, window = row[done], window[done]
        found = rows.take(row)
        return pa.RecordBatch.from_arrays(
            [pa.array(found["block"].to_numpy() * k + window), found["group"].combine_chunks(), found["key"].combine_chunks(),
             pa.array(counts[row, window]), pa.array(rnk[done].astype(np.int32))], ["window", "group", "key", "n", "rnk"]), waiting

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in batches:
            if len(batch):
                rows = pa.table({c: batch[c] for c in ("block", "group", "key", "counts")})
                found, waiting = rank(rows if waiting is None else pa.concat_tables([waiting.cast(rows.schema), rows]), True)
                yield found
        if waiting is not None:
            yield rank(waiting, False)[0]

    return run


def sliding_top_n_by(panes: DataFrame, group: str, key: str, size, slide, n: int, count_col: str = "view_count") -> DataFrame:
    """``window_end_ms, <group>, <key>, <count_col>, rnk``: the ``n`` largest counts of each group in every window.

    ``panes`` holds ``pane, <group>, <key>, n`` without null groups or keys. Of equal counts the smaller key
    comes first. A task has all keys of a group in a block of time, and ranks them in one pass.
    """
    k, types = windows_per_row(size, slide), panes.schema
    counts = block_counts(panes, [group, key], k, together=[group]).select(
        "block", F.col(group).alias("group"), F.col(key).alias("key"), "counts")
    schema = T.StructType([T.StructField("window", T.LongType()), T.StructField("group", types[group].dataType),
                           T.StructField("key", types[key].dataType), T.StructField("n", T.LongType()),
                           T.StructField("rnk", T.IntegerType())])
    return counts.sortWithinPartitions("block", "group", "key").mapInArrow(_ranked(k, n), schema).select(
        (F.col("window") * (duration_seconds(slide) * 1000)).alias("window_end_ms"), F.col("group").alias(group),
        F.col("key").alias(key), F.col("n").alias(count_col), "rnk")
