"""Building series and incident flags against a plain-Python replay of the
rules on random small inputs with repeats, corrections, nulls and gaps."""

from __future__ import annotations

import datetime as dt
import random
from fractions import Fraction

import pytest

from aquaflow.operators import incidents, series


def _random_readings(seed: int):
    # Made-up telemetry: two buildings, three meters, repeats and corrections.
    rnd = random.Random(seed)
    t0 = dt.datetime(2026, 1, 1)
    rows = []
    for meter, house in ((1, 10), (2, 10), (3, 20)):
        for i in range(60):
            if rnd.random() < 0.1:
                continue
            t = t0 + dt.timedelta(minutes=5 * i)
            cold = rnd.choice([None, 0.0, 0.01, 0.02, 0.05, 0.1, 0.11, 0.099, 0.5])
            hot = rnd.choice([None, 0.0, 0.009, 0.018, 0.045, 0.09, 0.1, 0.099, 0.45])
            recv = t + dt.timedelta(minutes=rnd.randint(1, 300))
            rows.append((house, meter, t, cold, hot, recv))
            if rnd.random() < 0.2:
                rows.append((house, meter, t, cold, hot, recv))
            if rnd.random() < 0.2:
                rows.append((house, meter, t, rnd.choice([None, 0.03, 0.2]), hot, recv + dt.timedelta(hours=1)))
    return rows


def _expected_series(rows):
    current = {}
    for r in rows:
        key = (r[1], r[2])
        rank = (r[5], r[3] is not None, r[3] or 0.0, r[4] is not None, r[4] or 0.0, r[0])
        if key not in current or rank > current[key][0]:
            current[key] = (rank, r)
    out = {}
    for _, r in current.values():
        c, h, n = out.get((r[0], r[2]), (None, None, 0))
        out[(r[0], r[2])] = (None if c is None and r[3] is None else Fraction(str(c or 0)) + Fraction(str(r[3] or 0))
                             if r[3] is not None or c is not None else None,
                             None if h is None and r[4] is None else Fraction(str(h or 0)) + Fraction(str(r[4] or 0))
                             if r[4] is not None or h is not None else None, n + 1)
    return out


def _expected_flags(series_rows):
    flags = {}
    by_house = {}
    for (house, t), (c, h, _) in sorted(series_rows.items()):
        by_house.setdefault(house, []).append((t, c, h))
    for house, rows in by_house.items():
        prev_f1 = None
        for i, (t, c, h) in enumerate(rows):
            f5 = int(c is not None and h is not None and c > Fraction("0.01") and abs(c - h) > Fraction("0.1") * c)
            frame = rows[max(0, i - 11): i + 1]
            cs = [x[1] for x in frame if x[1] is not None]
            hs = [x[2] for x in frame if x[2] is not None]
            c1h, h1h = (sum(cs) if cs else None), (sum(hs) if hs else None)
            f1 = int(c1h is not None and h1h is not None and c1h > Fraction("0.05") and abs(c1h - h1h) > c1h / 10)
            flags[(house, t)] = (f5, f1, prev_f1)
            prev_f1 = f1
    return flags


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_series_and_flags_against_plain_python(spark, seed):
    rows = _random_readings(seed)
    df = spark.createDataFrame(rows, "id_house long, meter_id long, time_5min timestamp_ntz, "
                                     "water_consumption double, water_hot double, received_at timestamp_ntz")
    expected = _expected_series(rows)
    got = {(r.id_house, r.time_5min): r for r in series.house_series(df).collect()}
    assert set(got) == set(expected)
    for key, (c, h, n) in expected.items():
        r = got[key]
        assert r.n_meters == n
        assert (r.water_consumption is None) == (c is None) and (r.water_hot is None) == (h is None)
        if c is not None:
            assert r.water_consumption == float(c)
        if h is not None:
            assert r.water_hot == float(h)
    flags = _expected_flags(expected)
    all_rows = {(r.id_house, r.time_5min): r for r in incidents.all_flags(series.house_series(df)).collect()}
    for key, (f5, f1, p1) in flags.items():
        r = all_rows[key]
        assert (r.fl_incident_5min, r.fl_incident_1h, r.prev_fl_incident_1h) == (f5, f1, p1), key
