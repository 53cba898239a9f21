"""Column helpers: number texts, percent texts, zone-free time arithmetic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from aquaflow.functions import texts, timefn


def test_number_texts(spark):
    values = [0.0, 1e-05, 0.125, 0.1 + 0.2, 123456789.0, -0.5, 2.5e20, None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(texts.shortest_decimal("x")).collect()]
    assert got == ["0.0", "0.00001", "0.125", "0.30000000000000004", "123456789.0", "-0.5",
                   "250000000000000000000.0", None]
    assert all(float(g) == v for g, v in zip(got, values) if v is not None)
    two = [r[0] for r in df.select(texts.two_decimals("x")).collect()]
    assert two[:4] == ["0.00", "0.00", "0.12", "0.30"]


def test_percent_text(spark):
    df = spark.createDataFrame([(0.1286,), (0.125,), (12.3,), (0.05,)], "x double")
    got = [r[0] for r in df.select(texts.percent_4("x")).collect()]
    assert got == ["  13%", "  13%", "1230%", "   5%"]


def test_time_helpers_ignore_session_zone(spark):
    ts = dt.datetime(2026, 3, 29, 2, 35, 12, 500000)
    df = spark.createDataFrame([(ts,)], "t timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for zone in ("UTC", "Europe/Berlin", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            r = df.select(timefn.trunc_hour("t").alias("h"), timefn.epoch_micros("t").alias("e"),
                          timefn.day_start("t").alias("d")).collect()[0]
            results.append(tuple(r))
        assert results[0] == results[1] == results[2]
        assert results[0][0] == dt.datetime(2026, 3, 29, 2, 0)
        assert results[0][1] == int((ts - dt.datetime(1970, 1, 1)).total_seconds() * 1_000_000)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
