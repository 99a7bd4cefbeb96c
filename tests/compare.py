"""Order-insensitive comparison of a Spark result with rows from DuckDB or Python."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile
from collections import Counter

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def normalize(value):
    """A comparable form of one value: timestamps as UTC microseconds, floats rounded."""
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, dt.datetime):
        aware = value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)
        return (aware - EPOCH) // dt.timedelta(microseconds=1)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    return value


def spark_rows(df) -> list[tuple]:
    return [tuple(normalize(v) for v in row) for row in df.collect()]


def duck_rows(con, sql: str, columns: list[str]) -> tuple[list[str], list[tuple]]:
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    rows = [tuple(normalize(v) for v in row) for row in rel.fetchall()]
    return names, rows


def assert_same_rows(got: list[tuple], expected: list[tuple]):
    g, e = Counter(got), Counter(expected)
    missing, extra = e - g, g - e
    assert not missing and not extra, (
        f"{len(got)} rows vs {len(expected)} expected; "
        f"missing {list(missing.items())[:5]}; extra {list(extra.items())[:5]}")


def assert_matches_sql(df, con, sql: str):
    """The DataFrame has the SQL's column names and exactly its rows (as a multiset).

    The Spark result is written to a scratch Parquet folder and compared inside
    DuckDB with ``EXCEPT ALL`` in both directions, cast to the SQL's column types.
    """
    con.execute(f"CREATE OR REPLACE TEMP VIEW expected AS {sql}")
    described = con.execute("DESCRIBE expected").fetchall()
    names, types = [r[0] for r in described], [r[1] for r in described]
    assert names == df.columns, f"columns {df.columns} != {names}"
    path = os.path.join(tempfile.mkdtemp(prefix="clickpulse-result-"), "result")
    df.write.parquet(path)
    casts = ", ".join(f'CAST("{n}" AS {t}) AS "{n}"' for n, t in zip(names, types))
    con.execute(f"CREATE OR REPLACE TEMP VIEW got AS SELECT {casts} "
                f"FROM read_parquet('{path}/*.parquet')")
    missing = con.execute("SELECT * FROM (SELECT * FROM expected EXCEPT ALL "
                          "SELECT * FROM got) LIMIT 5").fetchall()
    extra = con.execute("SELECT * FROM (SELECT * FROM got EXCEPT ALL "
                        "SELECT * FROM expected) LIMIT 5").fetchall()
    counts = con.execute("SELECT (SELECT count(*) FROM expected), (SELECT count(*) FROM got)"
                         ).fetchone()
    assert not missing and not extra, (
        f"{counts[1]} rows vs {counts[0]} expected; missing {missing}; extra {extra}")
