"""Forecast model jobs: the retraining log and the retraining run."""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aquaflow.operators import model as md
from aquaflow.operators import series as series_ops
from aquaflow.plans import defaults
from aquaflow.plans.store import write_table
from aquaflow.session import table_path
from aquaflow.sources.tables import read_table

LOG_TABLE = "retrain_log"


def _stored_log(spark: SparkSession, data_dir: str) -> str:
    """Path of the stored log of a data folder, which starts with that folder's
    own log; every entry has a folder below it, so writers never meet."""
    path = table_path(spark, f"{LOG_TABLE}-{hashlib.sha256(data_dir.encode()).hexdigest()[:12]}")
    try:
        spark.read.schema(md.LOG_SCHEMA).parquet(f"{path}/entry-0")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        read_table(spark, data_dir, "retrain_log").select(*md.LOG_SCHEMA.fieldNames()).write.mode("ignore").parquet(f"{path}/entry-0")
    return path


def append_log(row: DataFrame, path: str, quality: DataFrame | None = None) -> None:
    """Append rows to the stored retraining log, with the run's ``quality``
    figures if there are any.  The figures come first, so an entry that should
    have some always has them."""
    entry = uuid.uuid4().hex
    if quality is not None:
        quality.write.parquet(f"{path}/quality-{entry}")
    row.select(*md.LOG_SCHEMA.fieldNames()).write.parquet(f"{path}/entry-{entry}")


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """All rows of the stored retraining log."""
    return spark.read.schema(md.LOG_SCHEMA).parquet(f"{path}/entry-*")


def read_quality(spark: SparkSession, path: str) -> DataFrame:
    """The quality figures of all logged runs, each with its log entry."""
    def entry(kind: str):
        return F.regexp_extract("_metadata.file_path", f"/{kind}-([0-9a-f]+)/", 1).alias("entry")

    log = spark.read.schema(md.LOG_SCHEMA).parquet(f"{path}/entry-*").select("*", entry("entry"))
    figures = spark.read.parquet(f"{path}/quality-*").select("*", entry("quality"))
    return log.join(figures, "entry").drop("entry")


def retrain_log_append(spark: SparkSession, data_dir: str, model_name: str | None = None,
                       status: str | None = None, now: str = defaults.RETRAIN_NOW) -> DataFrame:
    """Record the start of a retraining run: one row is added to the stored
    log, which keeps the rows of all earlier runs; returns the log."""
    path = _stored_log(spark, data_dir)
    append_log(md.log_row(spark, now, model_name, status), path)
    return read_log(spark, path)


def retrain_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The retraining log newest first with a running id."""
    return md.retrain_history(read_table(spark, data_dir, "retrain_log"))


def retrain_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs, successes and failures per forecast model."""
    return md.retrain_overview(read_table(spark, data_dir, "retrain_log"))


def forecast_retrain(spark: SparkSession, data_dir: str, cutoff: str = defaults.RETRAIN_CUTOFF,
                     horizon_end: str = defaults.RETRAIN_HORIZON_END, now: str = defaults.RETRAIN_NOW,
                     model_name: str | None = None) -> DataFrame:
    """Retrain the cold-water forecast on readings before ``cutoff`` and write
    five-minute forecasts up to ``horizon_end`` for every building with
    enough recent readings.  Logs 'started' before and 'success' or 'failed'
    after the run; returns the written forecast table."""
    log = _stored_log(spark, data_dir)
    series = series_ops.house_series(read_table(spark, data_dir, "water_readings"))
    with logged_run(spark, log, now, model_name):
        return _trained_forecast(series, cutoff, horizon_end)


def _trained_forecast(series: DataFrame, cutoff: str, horizon_end: str) -> DataFrame:
    """Train on the series before ``cutoff`` and write the forecast up to ``horizon_end``."""
    window = write_table(md.training_window(series, cutoff), "forecast_training_series")
    # The forecast needs the profile's shapes and its buildings; it is trained once.
    profile = write_table(md.train_profile(window, cutoff), "forecast_profile")
    return write_table(md.forecast_profile(profile, cutoff, horizon_end), "forecast_model")


@contextmanager
def logged_run(spark: SparkSession, log: str, now: str, model_name: str | None = None) -> Iterator[dict]:
    """Log a run as 'started' and, when the block ends, as 'success' or 'failed'.

    Figures that the block puts under ``quality`` are stored with the last entry.
    """
    name, found = model_name or md.default_model_name(md.parse_ts(now)), {}
    append_log(md.log_row(spark, now, name, "started"), log)
    try:
        yield found
    except Exception:
        append_log(md.log_row(spark, now, name, "failed"), log)
        raise
    append_log(md.log_row(spark, now, name, "success"), log, found.get("quality"))


def forecast_model_quality(spark: SparkSession, data_dir: str, cutoffs: Sequence[str] = defaults.QUALITY_CUTOFFS) -> DataFrame:
    """Retrain at each cutoff and measure the forecast of the two days after it,
    per building, against repeating the value one day earlier.

    A run only learns from readings before its cutoff.  It is logged under the
    cutoff's time, with its figures; returns the figures of all runs.
    """
    log = _stored_log(spark, data_dir)
    series = write_table(series_ops.house_series(read_table(spark, data_dir, "water_readings")), "house_series")
    runs = []
    for cutoff in cutoffs:
        start = md.parse_ts(cutoff)
        end = start + dt.timedelta(days=2)
        with logged_run(spark, log, cutoff) as run:
            forecast = _trained_forecast(series, cutoff, str(end))
            held_out = series.filter(F.col("time_5min").between(md.ts_literal(start - dt.timedelta(days=1)), md.ts_literal(end)))
            quality = md.house_quality(forecast, held_out).select(md.ts_literal(start).alias("cutoff"), "*")
            run["quality"] = write_table(quality, "forecast_quality")
            runs.append(run["quality"])
    return reduce(DataFrame.unionByName, runs)
