"""Stored bitmaps merge into the distinct counts of longer windows; sketches count the empty address."""

from __future__ import annotations

import random
from clickpulse.plans import web
from clickpulse.sources.tables import ACCESS_LOG_LINES


def test_empty_address_is_an_address(spark):
    lines = [(1, None, "s", " - - 05/03/2027:10:00:00 +0000 GET /a"), (2, None, "s", "1.1.1.1 - - 05/03/2027:11:00:00 +0000 GET /a"),
             (3, None, "s", " - - 05/03/2027:11:00:00 +0000 GET /a")]
    table = spark.createDataFrame(lines, ACCESS_LOG_LINES)
    assert sorted(r.ip_estimate for r in web.approx_hourly_unique_ips(table).collect()) == [1.0, 2.0]
