"""Incident risk: it learns from the past only, and beats a constant."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
from pyspark.sql import functions as F

from aquaflow.operators import incidents, risk
from aquaflow.operators import series as series_ops
from aquaflow.plans import monitoring
from aquaflow.sources.tables import read_table


def risks(raw, first, last):
    series = series_ops.house_series(raw)
    days = risk.building_days(series, incidents.incident_events(incidents.incident_flags(series)))
    return {(r.id_house, r.day): r for r in risk.risk_forecast(days, first, last).collect()}


def test_later_readings_change_no_risk(spark, sf001):
    raw = read_table(spark, sf001, "water_readings")
    later = F.col("time_5min") >= F.lit("2026-03-18").cast("timestamp_ntz")
    changed = raw.withColumn("water_hot", F.when(later, F.col("water_hot") * 0.3).otherwise(F.col("water_hot")))
    before, after = risks(raw, "2026-03-16", "2026-03-19"), risks(changed, "2026-03-16", "2026-03-19")
    known = [k for k in before if k[1] <= dt.date(2026, 3, 18)]
    assert known and all(before[k].risk == after[k].risk for k in known)
    assert any(before[k].risk != after[k].risk for k in before if k[1] > dt.date(2026, 3, 18))


def test_risks_beat_one_constant_probability(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    rows = monitoring.incident_risk_forecast(spark, data_dir).collect()
    days = spark.read.parquet(data_dir + "/water_readings.parquet").select("id_house", F.to_date("time_5min").alias("day")).distinct()
    started = monitoring.incident_events(spark, data_dir).filter("type_incdnt = 1").select("id_house", F.to_date("time_5min").alias("day")).distinct()
    past = F.col("day") < F.lit("2026-03-16").cast("date")
    constant = started.filter(past).count() / days.filter(past).count()
    had = {tuple(r) for r in started.collect()}
    assert len(rows) >= 500 and all(((r.id_house, r.day) in had) == r.had_incident for r in rows)
    assert np.mean([(r.risk - r.had_incident) ** 2 for r in rows]) < np.mean([(constant - r.had_incident) ** 2 for r in rows])


def test_features_look_back_only(spark):
    # Made-up days: incidents on the first and second day, one warning on the second, none on the third.
    at = [dt.datetime(2026, 3, d, 9) for d in (1, 2, 4)]
    series = spark.createDataFrame([(1, t) for t in at], "id_house long, time_5min timestamp_ntz")
    events = spark.createDataFrame([(1, at[0], 1), (1, at[1], 1), (1, at[1], 1), (1, at[1], 3)],
                                   "id_house long, time_5min timestamp_ntz, type_incdnt int")
    found = risk.building_days(series, events).orderBy("day").collect()
    assert [r.had_incident for r in found] == [True, True, False] and [r.has_past for r in found] == [False, True, True]
    third = found[2]
    assert (third.rate, third.incidents, third.warnings, third.latest) == tuple(
        round(x * 4) / 4 for x in (np.log(10 / 2), np.log(4 / 3), np.log(2 / 3), 1))


def test_weights_of_empty_and_one_sided_histories():
    assert (risk.fitted(np.zeros((0, 4)), np.zeros(0), np.zeros(0)) == 0).all()
    weights = risk.fitted(np.zeros((1, 4)), np.array([50.0]), np.array([50.0]))
    assert 3 < weights[0] < 12
