"""Sinks: the key-value write log is idempotent per batch, the Redis target pipelines
one HSET per field, and replayed lines keep their order within a file."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from clickpulse.plans import files
from clickpulse.sources.tables import BEHAVIOR_LINES

UTC = dt.timezone.utc


def rows(spark, **fields):
    return spark.createDataFrame(list(fields.items()), "field string, value long")


def held(store, namespace="n"):
    return {r.field: r.value for r in store.contents(namespace).collect()}


class FakePipeline:
    """Stands in for a Redis pipeline; records commands in a shared file."""

    def __init__(self, path):
        self.path, self.pending = path, []

    def hset(self, name, key, value):
        self.pending.append(f"{name}\t{key}\t{value}")

    def execute(self):
        with open(self.path, "a") as out:
            out.write("".join(line + "\n" for line in self.pending))
        self.pending = []


class FakeClient:
    def __init__(self, path):
        self.path = path

    def pipeline(self, transaction=False):
        return FakePipeline(self.path)


def test_replayed_lines_keep_file_order(spark):
    rows = [(f"file{f}.csv", n, f"{f},{n}") for f in range(5) for n in range(1, 40)]
    lines = spark.createDataFrame(rows, BEHAVIOR_LINES).orderBy(F.rand(1))
    records = files.replay_lines(lines, num_partitions=3)
    per_task = records.rdd.glom().collect()
    seen_files = {}
    for task in per_task:
        for row in task:
            seen_files.setdefault(row.file_name, []).append((row.line_no, row.partition))
    for name, entries in seen_files.items():
        assert [n for n, _ in entries] == sorted(n for n, _ in entries)
        assert len({p for _, p in entries}) == 1
    assert sum(len(v) for v in seen_files.values()) == len(rows)
