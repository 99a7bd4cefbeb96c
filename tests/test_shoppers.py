"""Recommendations and cart reminders for shoppers."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from clickpulse.streaming import reminders
from tests.compare import assert_matches_sql
from tests.conftest import duck_for


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_reminders_equal_sql(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    assert_matches_sql(reminders.stream_cart_reminders_job(spark, path), duck_for(path), reminders.CART_REMINDERS_SQL)


def _by_the_record(rows: list[tuple]) -> set[int]:
    """Reminders found by going through made-up records one at a time."""
    clock, carts, buys, found, seen = None, [], [], set(), set()

    def settle(now):
        for cart in list(carts):
            if now is None or now >= cart[2] + 3600:
                carts.remove(cart)
                if not any(b[:2] == (cart[0], cart[1]) and cart[2] <= b[2] < cart[2] + 3600 for b in buys):
                    found.add(cart[3])

    for seq, _, user, item, _, behavior, ts in rows:
        if seq in seen:
            continue
        seen.add(seq)
        if item is not None and behavior == "cart":
            carts.append((user, item, ts, seq))
        if item is not None and behavior == "buy":
            buys.append((user, item, ts))
        clock = ts if clock is None else max(clock, ts)
        settle(clock)
    settle(None)
    return found
