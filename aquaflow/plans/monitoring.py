"""Offline monitoring jobs: telemetry → series → hourly tables → incident
events → building health → daily chart.

Each job reads the raw tables of ``data_dir``, runs the operators and, where
the job's output is a stored table, writes it (replacing the previous
version) and returns the stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aquaflow.operators import differences, health, incidents, quality, recent, risk, series as series_ops
from aquaflow.plans import defaults
from aquaflow.plans.store import write_table
from aquaflow.sources.tables import read_table

TOP_COLUMNS = ["rank", "id_house", "address", "time_str", "change_1h_percent",
               "type_incdnt", "type_incdnt_str", "comment_incdnt"]


def _series(spark: SparkSession, data_dir: str) -> DataFrame:
    return series_ops.house_series(read_table(spark, data_dir, "water_readings"))


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return incidents.incident_events(incidents.incident_flags(_series(spark, data_dir)))


def house_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """One cold and one hot reading per building and five-minute interval."""
    return _series(spark, data_dir)


def cold_hot_diff_5min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-minute cold-minus-hot difference table (written)."""
    return write_table(differences.cold_hot_diff_5min(_series(spark, data_dir)), "cold_hot_diff_5min")


def hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly cold and hot sums per building (written)."""
    return write_table(differences.hourly_rollup(_series(spark, data_dir)), "hourly_rollup")


def hourly_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly cold-minus-hot difference and ratio per building."""
    return differences.hourly_diff(differences.hourly_rollup(_series(spark, data_dir)))


def hourly_on_the_hour_override(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly sums replaced by the reading taken exactly on the hour."""
    return differences.on_the_hour_override(_series(spark, data_dir))


def incident_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged five-minute rows (written)."""
    return write_table(incidents.incident_flags(_series(spark, data_dir)), "incident_flags")


def incident_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incident start, end and warning events (written)."""
    return write_table(_events(spark, data_dir), "incident_events")


def traffic_light(spark: SparkSession, data_dir: str, as_of: str = defaults.REPORT_TIME) -> DataFrame:
    """Red / yellow / green health of every registered building (written)."""
    status = health.traffic_light(_events(spark, data_dir), read_table(spark, data_dir, "house_registry"), as_of)
    return write_table(status, "house_health")


def traffic_light_counts(spark: SparkSession, data_dir: str, as_of: str = defaults.REPORT_TIME) -> DataFrame:
    """Buildings per health colour."""
    status = health.traffic_light(_events(spark, data_dir), read_table(spark, data_dir, "house_registry"), as_of)
    return health.traffic_light_counts(status)


def traffic_light_timeline(spark: SparkSession, data_dir: str, start: str = defaults.TIMELINE_START,
                           end: str = defaults.TIMELINE_END) -> DataFrame:
    """Every hourly change of a building's colour over the history."""
    return health.health_timeline(_events(spark, data_dir), read_table(spark, data_dir, "house_registry"),
                                  start, end)


def daily_incident_history(spark: SparkSession, data_dir: str, as_of: str = defaults.REPORT_TIME) -> DataFrame:
    """30-day chart of critical and warning events plus today's row (written)."""
    events = write_table(_events(spark, data_dir), "incident_events")
    status = health.traffic_light(events, read_table(spark, data_dir, "house_registry"), as_of)
    return write_table(health.daily_incident_history(events, status, as_of), "daily_incident_history")


def events_per_house_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event counts with first and last time per building and type."""
    return health.events_per_house_type(_events(spark, data_dir))


def top_recent_incidents(spark: SparkSession, data_dir: str, as_of: str = defaults.REPORT_TIME) -> DataFrame:
    """Ten newest incidents and warnings of the last 24 hours with addresses."""
    top = recent.top_recent_incidents(_events(spark, data_dir), read_table(spark, data_dir, "house_registry"), as_of)
    return top.select(*TOP_COLUMNS)


def incident_summary(spark: SparkSession, data_dir: str, as_of: str = defaults.REPORT_TIME) -> DataFrame:
    """Counts, newest time and summary sentence of the ten newest events."""
    top = recent.top_recent_incidents(_events(spark, data_dir), read_table(spark, data_dir, "house_registry"), as_of)
    return recent.incident_summary(top)


def house_recent_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 24 newest hourly rows per building with the hourly ratio."""
    return recent.house_recent_hours(differences.hourly_rollup(_series(spark, data_dir)))


def house_day_readings(spark: SparkSession, data_dir: str, id_house: int = defaults.DETAIL_HOUSE,
                       day: str = defaults.DETAIL_DAY) -> DataFrame:
    """One building's five-minute readings for one day, read from raw
    telemetry narrowed to the day and to the building's meters."""
    start, stop = recent.day_bounds(day)
    return series_ops.building_day_series(read_table(spark, data_dir, "water_readings"), id_house, start, stop)


def incident_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start, end and length of every incident per building."""
    return health.incident_durations(_events(spark, data_dir))


def incident_repair_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly incident counts and repair times per building."""
    return health.incident_repair_time(health.incident_durations(_events(spark, data_dir)))


def house_health_share(spark: SparkSession, data_dir: str, start: str = defaults.TIMELINE_START,
                       end: str = defaults.TIMELINE_END) -> DataFrame:
    """Buildings and shares per colour at the end of each day."""
    registry = read_table(spark, data_dir, "house_registry")
    changes = health.health_timeline(_events(spark, data_dir), registry, start, end)
    return health.health_share(changes, registry, start, end)


def monitoring_batch_run(spark: SparkSession, data_dir: str, as_of: str = defaults.REPORT_TIME) -> DataFrame:
    """The whole offline monitoring job at one reporting time.

    Writes the building series, the five-minute and hourly difference tables,
    the hourly rollup, the flagged rows, the events, the status table and the
    daily chart, each replacing its previous version; returns the status
    rows.  Stages read their inputs back from the written tables, so the
    series is computed once and a lost executor recomputes from storage.
    """
    series = write_table(_series(spark, data_dir), "house_series")
    write_table(differences.cold_hot_diff_5min(series), "cold_hot_diff_5min")
    hourly = write_table(differences.hourly_rollup(series), "hourly_rollup")
    write_table(differences.hourly_diff(hourly), "hourly_diff")
    flags = write_table(incidents.incident_flags(series), "incident_flags")
    events = write_table(incidents.incident_events(flags), "incident_events")
    status = write_table(health.traffic_light(events, read_table(spark, data_dir, "house_registry"), as_of),
                         "house_health")
    write_table(health.daily_incident_history(events, status, as_of), "daily_incident_history")
    return status


def leak_volume_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaked water per day and its daily growth, the dashboard's headline figures."""
    raw = read_table(spark, data_dir, "water_readings")
    return quality.leak_volume_daily(series_ops.current_meter_rows(raw))


def incident_revisions(spark: SparkSession, data_dir: str, as_of: str = defaults.REPORT_TIME) -> DataFrame:
    """Events known at ``as_of`` against those found with all later arrivals.

    Events depend on no later interval, so intervals after ``as_of`` are left
    out at the scan."""
    until = F.lit(as_of).cast("timestamp_ntz")
    raw = read_table(spark, data_dir, "water_readings").filter(F.col("time_5min") <= until)
    known, final = (incidents.incident_events(incidents.incident_flags(series)) for series in series_ops.known_and_final_series(raw, until))
    return incidents.incident_revisions(known, final)


def incident_risk_forecast(spark: SparkSession, data_dir: str, first: str = defaults.RISK_FIRST_DAY,
                           last: str = defaults.RISK_LAST_DAY) -> DataFrame:
    """Probability per building and day that an incident starts, known the
    evening before, and whether one did (written)."""
    series = write_table(_series(spark, data_dir), "house_series")
    events = incidents.incident_events(incidents.incident_flags(series))
    days = write_table(risk.building_days(series, events), "building_days")
    return write_table(risk.risk_forecast(days, first, last), "incident_risk")
