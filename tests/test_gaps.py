"""Completed readings by hand and against a plain-Python version, over made-up meters."""

from __future__ import annotations

import datetime as dt
import random
from statistics import mean, median

import pytest

from aquaflow.operators import gaps

SCHEMA = "meter_id long, time_5min timestamp_ntz, id_house long, water_consumption double, water_hot double"
START, STEP = dt.datetime(2026, 3, 5, 23, 50), dt.timedelta(minutes=5)


def completed(spark, rows):
    found = gaps.completed(spark.createDataFrame(rows, SCHEMA))
    assert found.columns == gaps.COMPLETED
    return sorted(map(tuple, found.collect()))


def test_gaps_take_the_building_before_them_and_usual_values(spark):
    rows = [(1, START, 10, 0.2, None), (1, START + 3 * STEP, 11, None, None), (1, START + 4 * STEP, 11, 0.4, None),
            (2, START + dt.timedelta(minutes=1), 12, 9.0, 9.0), (2, START + 2 * STEP, 13, 0.5, 0.1)]
    assert completed(spark, rows) == [
        (1, START, 10, 0.2, None, False, True),
        (1, START + STEP, 10, pytest.approx(0.2), None, True, True),
        (1, START + 2 * STEP, 10, pytest.approx(0.4), None, True, True),
        (1, START + 3 * STEP, 11, pytest.approx(0.4), None, True, True),
        (1, START + 4 * STEP, 11, 0.4, None, False, True),
        (2, START + STEP, 12, pytest.approx(0.5), pytest.approx(0.1), True, True),
        (2, START + 2 * STEP, 13, 0.5, 0.1, False, False)]
    assert completed(spark, []) == []


def test_estimates_match_a_plain_version(spark):
    rng = random.Random(3)
    times = [START + k * STEP for k in range(9 * 288)]
    values = {t: round(rng.random(), 3) for t in times if rng.random() < 0.7}
    values |= {times[0]: 0.5, times[-1]: 0.5}

    def alike(t):
        return t.weekday() >= 5, t.hour * 12 + t.minute // 5

    usual, days = {}, {}
    for t in times:
        days[alike(t)] = days.get(alike(t), 0) + 1
        usual.setdefault(alike(t), []).extend([values[t]] if t in values else [])
    found = completed(spark, [(1, t, 7, v, 0.0) for t, v in values.items()])
    assert [r[1] for r in found] == times
    for _, t, _, cold, hot, filled, _ in found:
        weekend, slot = alike(t)
        near = [median(usual[weekend, s]) for s in range(slot - 2, slot + 3) if usual.get((weekend, s)) for _ in range(days[weekend, s])]
        assert hot == 0 and filled == (t not in values)
        assert cold == (pytest.approx(mean(near)) if filled else values[t])
