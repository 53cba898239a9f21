"""Fault signs by hand, period statistics within their stated error, and reactions to incidents."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from aquaflow.operators import faults, incidents
from aquaflow.operators.series import current_meter_rows
from aquaflow.plans import loading, monitoring
from aquaflow.sources.tables import WATER_READINGS, read_table
from tests.test_clean_table import shuffles

DAY, STEP = dt.datetime(2026, 3, 1), dt.timedelta(minutes=5)


def signs(spark, rows):
    found = faults.fault_signs(spark.createDataFrame(rows, "meter_id long, time_5min timestamp_ntz, water_consumption double, water_hot double"))
    return {r.meter_id: r for r in found.collect()}


def test_trends_and_jumps_are_found_and_steady_meters_left_alone(spark):
    # Made-up meters: 1 steady, 2 losing two points of hot water a day, 3 with one jump, 4 steady with one odd day.
    rows = [(m, DAY + dt.timedelta(days=d) + k * STEP, 0.1, round(0.1 * (1 - (0.02 * d if m == 2 else 0.5 * (m == 4 and d == 3))), 9))
            for m in (1, 2, 3, 4) for d in range(9) for k in range(30)]
    rows[2 * 270 + 40] = (*rows[2 * 270 + 40][:2], 0.31, 0.31)
    found = signs(spark, rows)
    assert [found[m].n_surges for m in (1, 2, 3, 4)] == [0, 0, 1, 0]
    assert [found[m].drifting for m in (1, 2, 3, 4)] == [False, True, False, False]
    assert found[2].drift_per_day == pytest.approx(0.02) and found[4].drift_per_day == pytest.approx(0)


def test_meters_with_few_days_or_no_values(spark):
    found = signs(spark, [(1, DAY, None, None), (2, DAY, 1.0, 0.1), (2, DAY + 3 * STEP, 0.0, None)])
    assert [(r.n_surges, r.n_days, r.drift_per_day, r.drifting) for r in (found[1], found[2])] == [(0, 0, None, False), (0, 1, None, False)]


def test_fault_signs_need_one_shuffle(spark):
    # Made-up readings every ten minutes; an hour on both sides counts, ends included.
    rows = [(1, DAY + 2 * k * STEP, 1.0 if k == 6 else 0.4 if 0 < k < 12 else 0.3, 0.1) for k in range(13)]
    current = current_meter_rows(spark.createDataFrame([(5, *r, DAY) for r in rows], WATER_READINGS), ["meter_id"])
    found = faults.fault_signs(current)
    assert shuffles(found) == 1
    assert found.first().n_surges == 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_ranges_are_within_the_stated_error(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    raw = read_table(spark, data_dir, "water_readings").selectExpr("id_house", "meter_id", "to_date(time_5min) AS day").distinct().toPandas()
    hourly = monitoring.hourly_diff(spark, data_dir).selectExpr("to_date(time_1hour) AS day", "abs(diffr_ratio) AS ratio").dropna().toPandas()
    rows = loading.period_statistics_approx(spark, data_dir).collect()
    assert len(rows) == len({(r.from_day, r.to_day) for r in rows}) == 231
    for r in rows:
        known = raw[(raw.day >= r.from_day) & (raw.day <= r.to_day)]
        ratio = hourly[(hourly.day >= r.from_day) & (hourly.day <= r.to_day)].ratio.to_numpy()
        assert r.n_houses == pytest.approx(known.id_house.nunique(), rel=0.05) and r.n_meters == pytest.approx(known.meter_id.nunique(), rel=0.05)
        assert r.n_hours == len(ratio)
        assert min(np.mean(ratio <= r.median_ratio), np.mean(ratio >= r.median_ratio)) >= 0.49
        assert np.mean(ratio <= r.p95_ratio) >= 0.94 and np.mean(ratio >= r.p95_ratio) >= 0.04


def test_a_command_answers_the_latest_incident_before_it(spark):
    # Made-up events and commands of one building.
    at = [DAY + dt.timedelta(hours=h) for h in range(9)]
    events = spark.createDataFrame([(1, at[1], 1), (1, at[2], 2), (1, at[4], 1), (1, at[6], 2), (1, at[7], 1)],
                                   "id_house long, time_5min timestamp_ntz, type_incdnt int")
    taken = spark.createDataFrame([(1, 10, "Work", at[0]), (1, 12, "New", at[3]), (1, 11, "Work", at[3]), (1, 13, "Repair", at[4]), (2, 14, "New", at[5])],
                                  "id_house long, command_id long, status_incident string, received_at timestamp_ntz")
    found = incidents.incident_response(events, taken).orderBy("start_time").collect()
    assert [(r.start_time, r.end_time, r.command_id, r.status_incident, r.minutes) for r in found] == [
        (at[1], at[2], 11, "Work", 120.0), (at[4], at[6], 13, "Repair", 0.0), (at[7], None, None, None, None)]
