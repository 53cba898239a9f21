"""Retraining log jobs and the held-out acceptance of the forecast model."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from aquaflow.operators import model as md
from aquaflow.operators import series
from aquaflow.plans import model, model_sql
from aquaflow.sources.tables import read_table
from tests.compare import assert_same_rows, duck_rows
from tests.test_clean_table import shuffles


@pytest.mark.parametrize("name,sql", [("retrain_log_append", model_sql.RETRAIN_LOG_APPEND),
                                      ("retrain_history", model_sql.RETRAIN_HISTORY),
                                      ("retrain_overview", model_sql.RETRAIN_OVERVIEW)])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_sql(spark, request, folder, name, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(getattr(model, name)(spark, data_dir), duck_rows(data_dir, sql))


def test_history_ids_follow_order(spark, odd):
    rows = model.retrain_history(spark, odd).orderBy("id").collect()
    assert [r.id for r in rows] == list(range(len(rows)))
    dates = [r.date for r in rows]
    nulls = [d for d in dates if d is None]
    assert dates[:len(nulls)] == nulls
    rest = dates[len(nulls):]
    assert rest == sorted(rest, reverse=True)


def test_given_name_and_empty_status_are_kept(spark):
    row = md.log_row(spark, "2026-03-20 12:34:56", model_name="m1", status="").collect()[0]
    assert (row.model_name, row.status_relearn) == ("m1", "")
    default = md.log_row(spark, "2026-03-20 12:34:56").collect()[0]
    assert default.model_name == "model_20260320_123456" and default.status_relearn == "started"


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_forecast_beats_naive_and_covers(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    fc = model.forecast_retrain(spark, data_dir)
    assert fc.filter(~((F.col("yhat_lower") <= F.col("yhat")) & (F.col("yhat") <= F.col("yhat_upper")))).count() == 0
    assert fc.groupBy("id_house", "ds").count().filter("count > 1").count() == 0
    s = series.house_series(read_table(spark, data_dir, "water_readings"))
    q = md.forecast_quality(fc, s).collect()[0]
    assert q.mae_model <= q.mae_naive and q.coverage >= 0.7
    log = model.read_log(spark, model._stored_log(spark, data_dir)).collect()
    statuses = [r.status_relearn for r in log if r.model_name == "model_20260320_123456"]
    assert "started" in statuses and "success" in statuses


def test_log_keeps_rows_of_earlier_runs(spark, sf0001):
    before = {tuple(r) for r in model.retrain_log_append(spark, sf0001, model_name="first").collect()}
    after = {tuple(r) for r in model.retrain_log_append(spark, sf0001, model_name="second").collect()}
    assert before < after and {r[0] for r in after - before} == {"second"}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_quality_of_runs_is_logged_and_good(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    log = model._stored_log(spark, data_dir)
    before = {tuple(r) for r in model.read_log(spark, log).collect()}
    rows = model.forecast_model_quality(spark, data_dir).toPandas()
    for _, run in rows.groupby("cutoff"):
        n = run.n_pairs.sum()
        assert n >= 1000
        assert (run.model_mae * run.n_pairs).sum() <= (run.naive_mae * run.n_pairs).sum()
        assert (run.share_inside * run.n_pairs).sum() >= 0.7 * n
    assert before < {tuple(r) for r in model.read_log(spark, log).collect()}
    figures = model.read_quality(spark, log).filter("status_relearn = 'success'").toPandas()
    assert set(zip(figures.cutoff, figures.id_house, strict=True)) == set(zip(rows.cutoff, rows.id_house, strict=True))


def test_failed_runs_are_logged_without_figures(spark, sf0001):
    log = model._stored_log(spark, sf0001)
    with pytest.raises(ZeroDivisionError), model.logged_run(spark, log, "2026-01-02 03:04:05"):
        raise ZeroDivisionError
    assert [r.status_relearn for r in model.read_log(spark, log).filter("model_name = 'model_20260102_030405'").orderBy("status_relearn").collect()] \
        == ["failed", "started"]


def test_house_quality_by_hand(spark):
    # Made-up readings: two intervals a day apart for building 1, none that pair up for building 2.
    day, hour = dt.datetime(2026, 3, 1), dt.timedelta(hours=1)
    series = spark.createDataFrame(
        [(1, day, 1.0), (1, day + 24 * hour, 3.0), (1, day + hour, None), (1, day + 25 * hour, 5.0), (2, day + 24 * hour, 1.0)],
        "id_house long, time_5min timestamp_ntz, water_consumption double")
    forecast = spark.createDataFrame([(h, day + k * hour, 2.5, 2.0, 3.0) for h in (1, 2) for k in (24, 25)],
                                     "id_house long, ds timestamp_ntz, yhat double, yhat_lower double, yhat_upper double")
    assert sorted(map(tuple, md.house_quality(forecast, series).collect())) == [(1, 1, 2.0, 0.5, 1.0), (2, 0, None, None, None)]


def test_training_shuffles_readings_once(spark):
    # Made-up readings of two weekdays and, for building 2, too few of them.
    start = dt.datetime(2026, 3, 2)
    rows = [(h, start + k * dt.timedelta(minutes=5), float(1 + k // 288)) for h, n in ((1, 576), (2, 200)) for k in range(n)]
    series = spark.createDataFrame(rows, "id_house long, time_5min timestamp_ntz, water_consumption double")
    profile = md.train_profile(series, "2026-03-04 00:00:00")
    assert shuffles(profile) == 1
    assert {tuple(r)[3:] for r in profile.collect()} == {(1.5, 2.0 / 1.5, -0.5, 0.5, 1.5)} and profile.count() == 288
    forecast = md.forecast_profile(profile, "2026-03-07 00:00:00", "2026-03-07 01:00:00").collect()
    assert len(forecast) == 12 and {tuple(map(float, r[2:])) for r in forecast} == {(2.0, 2.0 / 1.5, 2.0 * 2.0 / 1.5)}
