"""The command-line runner writes a job's result as Parquet."""

from __future__ import annotations

import os
import tempfile

import pytest

from clickpulse.__main__ import main, resolve


def test_cli_writes_job_output(spark, data_root):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "pv")
    main(["plans.traffic.page_views_job", os.path.join(data_root, "sf0.001"), out])
    written = spark.read.parquet(out)
    assert written.columns == ["window_end_ms", "pv"] and written.count() > 0


def test_cli_rejects_other_names():
    with pytest.raises(SystemExit):
        resolve("plans.traffic.page_views")
