"""Runs that meet, repeat or stop: stored rows of one never harm another."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from aquaflow.plans.store import read_written, write_table
from aquaflow.sources.tables import  WATER_READINGS

DAY = dt.datetime(2026, 3, 2)


def folder(name: str) -> str:
    return os.path.join(tempfile.mkdtemp(prefix="aquaflow-runs-"), name)


def test_earlier_versions_stay_readable(spark):
    first = write_table(spark.range(3), "versions_test")
    write_table(spark.range(5), "versions_test")
    assert first.count() == 3 and read_written(spark, "versions_test").count() == 5


def readings(spark, rows):
    """Rows of (building, meter, minutes from DAY, cold, hot, delay in minutes)."""
    at = [DAY + dt.timedelta(minutes=r[2]) for r in rows]
    return spark.createDataFrame([(r[0], r[1], t, float(r[3]), float(r[4]), t + dt.timedelta(minutes=r[5]))
                                  for r, t in zip(rows, at, strict=True)], WATER_READINGS)
