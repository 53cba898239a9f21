"""Report-text jobs for the building page, the district report and the
assistant context."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aquaflow.operators import differences, forecast as fc, incidents, recent, reports as rp
from aquaflow.operators import series as series_ops
from aquaflow.operators import serving as sv
from aquaflow.plans import defaults
from aquaflow.plans.monitoring import TOP_COLUMNS
from aquaflow.plans.store import write_table
from aquaflow.sources.tables import read_table


def _events(spark, data_dir):
    series = series_ops.house_series(read_table(spark, data_dir, "water_readings"))
    return incidents.incident_events(incidents.incident_flags(series))


def _top(spark, data_dir, as_of):
    return recent.top_recent_incidents(_events(spark, data_dir), read_table(spark, data_dir, "house_registry"),
                                       as_of)


def house_incident_lines(spark: SparkSession, data_dir: str, as_of: str = defaults.REPORT_TIME,
                         hours_back: int = defaults.HISTORY_HOURS) -> DataFrame:
    """Per building: incident and warning lines of the last 720 hours."""
    return rp.house_incident_lines(_events(spark, data_dir), read_table(spark, data_dir, "house_registry"),
                                   as_of, hours_back)


def region_incident_lines(spark: SparkSession, data_dir: str, as_of: str = defaults.REPORT_TIME) -> DataFrame:
    """The district's ten newest events as text lines."""
    return rp.region_incident_lines(_top(spark, data_dir, as_of).select(*TOP_COLUMNS))


def reading_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per building: the 24 newest hourly readings as text lines."""
    hourly = differences.hourly_rollup(series_ops.house_series(read_table(spark, data_dir, "water_readings")))
    return rp.reading_lines(recent.house_recent_hours(hourly))


def forecast_sample_lines(spark: SparkSession, data_dir: str, as_of: str = defaults.FORECAST_AS_OF,
                          seed: int = defaults.SAMPLE_SEED) -> DataFrame:
    """Next-day forecast lines of five sampled buildings."""
    registry = read_table(spark, data_dir, "house_registry")
    next_day = fc.forecast_next_day(read_table(spark, data_dir, "consumption_forecast"), registry, as_of)
    return rp.forecast_sample_lines(next_day, registry, seed=seed)


def house_context_text(spark: SparkSession, data_dir: str, as_of: str = defaults.REPORT_TIME) -> DataFrame:
    """Per building: address, status, recent readings and ratios, next-day
    forecast and incident history as one context text, all as of ``as_of``."""
    registry = read_table(spark, data_dir, "house_registry")
    # The series feeds both the hourly lines and the incident history; it is
    # stored once so it is computed once.
    series = write_table(series_ops.house_series(read_table(spark, data_dir, "water_readings")), "house_series")
    t = F.lit(as_of).cast("timestamp_ntz")
    hourly = differences.hourly_rollup(series.filter(F.col("time_5min") <= t))
    readings_text = rp.reading_lines(recent.house_recent_hours(hourly), with_ratio=True)
    forecast_rows = fc.forecast_next_day(read_table(spark, data_dir, "consumption_forecast"), registry, as_of)
    events = incidents.incident_events(incidents.incident_flags(series))
    incidents_text = rp.house_incident_lines(events, registry, as_of, defaults.HISTORY_HOURS)
    return rp.house_context_text(registry, read_table(spark, data_dir, "house_status"), readings_text,
                                 forecast_rows, incidents_text)


def region_context_text(spark: SparkSession, data_dir: str, as_of: str = defaults.REPORT_TIME,
                        region: str = defaults.DISTRICT, seed: int = defaults.SAMPLE_SEED) -> DataFrame:
    """The district context text: counters, ten newest events, sampled
    next-day forecast and problem buildings, as of ``as_of``."""
    registry = read_table(spark, data_dir, "house_registry")
    status = read_table(spark, data_dir, "house_status")
    # The newest events feed two sections; they are stored once.
    top = write_table(_top(spark, data_dir, as_of), "region_top_recent_incidents")
    next_day = fc.forecast_next_day(read_table(spark, data_dir, "consumption_forecast"), registry, as_of)
    return rp.region_context_text(
        region, sv.region_counters(status, registry), rp.region_incident_lines(top.select(*TOP_COLUMNS)),
        recent.incident_summary(top), rp.forecast_sample_lines(next_day, registry, seed=seed),
        fc.forecast_summary(next_day), sv.problem_houses_a(status, registry))
