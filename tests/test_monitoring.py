"""Monitoring jobs against their plain-SQL statements, and hand-worked cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from aquaflow.operators import incidents, series
from aquaflow.plans import monitoring, monitoring_sql
from tests.compare import assert_same_rows, duck_rows

JOBS = [
    ("house_series", monitoring_sql.HOUSE_SERIES),
    ("cold_hot_diff_5min", monitoring_sql.COLD_HOT_DIFF_5MIN),
    ("hourly_rollup", monitoring_sql.HOURLY_ROLLUP),
    ("hourly_diff", monitoring_sql.HOURLY_DIFF),
    ("hourly_on_the_hour_override", monitoring_sql.HOURLY_ON_THE_HOUR_OVERRIDE),
    ("incident_flags", monitoring_sql.INCIDENT_FLAGS),
    ("incident_events", monitoring_sql.INCIDENT_EVENTS),
    ("traffic_light", monitoring_sql.TRAFFIC_LIGHT),
    ("traffic_light_counts", monitoring_sql.TRAFFIC_LIGHT_COUNTS),
    ("traffic_light_timeline", monitoring_sql.TRAFFIC_LIGHT_TIMELINE),
    ("daily_incident_history", monitoring_sql.DAILY_INCIDENT_HISTORY),
    ("events_per_house_type", monitoring_sql.EVENTS_PER_HOUSE_TYPE),
    ("top_recent_incidents", monitoring_sql.TOP_RECENT_INCIDENTS),
    ("incident_summary", monitoring_sql.INCIDENT_SUMMARY),
    ("house_recent_hours", monitoring_sql.HOUSE_RECENT_HOURS),
    ("house_day_readings", monitoring_sql.HOUSE_DAY_READINGS),
    ("monitoring_batch_run", monitoring_sql.MONITORING_BATCH_RUN),
    ("incident_durations", monitoring_sql.INCIDENT_DURATIONS),
    ("incident_repair_time", monitoring_sql.INCIDENT_REPAIR_TIME),
    ("house_health_share", monitoring_sql.HOUSE_HEALTH_SHARE),
]


@pytest.mark.parametrize("name,sql", JOBS, ids=[j[0] for j in JOBS])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_sql(spark, request, folder, name, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(getattr(monitoring, name)(spark, data_dir), duck_rows(data_dir, sql))


def _golden_series(spark):
    # Made-up readings of one building: cold 10 throughout except one
    # interval where both readings are missing.
    hot = [10, 10, 10, 8, 10, 8, 5, 10, 8, 10, 10, 8, None, 10, 10, 10]
    t0 = dt.datetime(2026, 1, 1)
    rows = [(1, t0 + dt.timedelta(minutes=5 * i), None if h is None else 10.0,
             None if h is None else float(h)) for i, h in enumerate(hot)]
    return spark.createDataFrame(
        rows, "id_house long, time_5min timestamp_ntz, water_consumption double, water_hot double"), t0


def test_events_alternate(spark, sf001):
    ev = monitoring.incident_events(spark, sf001).filter(F.col("type_incdnt") != 3)
    rows = ev.orderBy("id_house", "time_5min").collect()
    last = {}
    for r in rows:
        expected = 1 if last.get(r.id_house, 2) == 2 else 2
        assert r.type_incdnt == expected
        last[r.id_house] = r.type_incdnt


def test_adding_older_version_keeps_series(spark, sf0001):
    from aquaflow.sources.tables import read_table
    raw = read_table(spark, sf0001, "water_readings")
    older = (raw.limit(50).withColumn("received_at", F.col("received_at") - F.expr("INTERVAL 3 DAYS"))
             .withColumn("water_consumption", F.lit(99.0)))
    a = series.house_series(raw)
    b = series.house_series(raw.unionByName(older))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
