"""Loading jobs: registry import and keys, the clean reading table, load
quality reports and the column lists of the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from aquaflow.operators import differences, faults, gaps, periods, quality
from aquaflow.operators.series import current_meter_rows, house_series
from aquaflow.plans import defaults
from aquaflow.plans.store import new_run_path, write_table
from aquaflow.sources import readings as rd
from aquaflow.sources import registry as rg
from aquaflow.sources.tables import read_stored, read_table, table_location

RAW_TABLES = ["water_readings", "consumption_forecast", "house_registry", "house_status",
              "registry_raw", "status_commands", "retrain_log"]


def registry_import(spark: SparkSession, data_dir: str, district: str = defaults.DISTRICT) -> DataFrame:
    """Clean building registry of one district (written, replacing the previous)."""
    raw = read_stored(spark, data_dir, "registry_raw")
    return write_table(rg.registry_import(raw, district), "registry_clean")


def registry_csv_import(spark: SparkSession, path: str, district: str = defaults.DISTRICT) -> DataFrame:
    """Clean building registry of one district from the city's CSV export at
    ``path`` (written, replacing the previous)."""
    return write_table(rg.registry_import(rg.read_registry_csv(spark, path), district), "registry_clean")


def house_key_assign(spark: SparkSession, data_dir: str, district: str = defaults.DISTRICT,
                     seed: int = 42) -> DataFrame:
    """Keyed building table: the clean registry numbered 1..n (written)."""
    clean = rg.registry_import(read_stored(spark, data_dir, "registry_raw"), district)
    return write_table(rg.assign_house_keys(clean, seed), "registry_keyed")


def readings_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean reading table from raw telemetry, partitioned by day (written).

    A full load rebuilds the whole table, so a rerun replaces every day
    instead of appending; later batches merge day by day (readings_upsert)."""
    clean = rd.current_rows_with_versions(read_table(spark, data_dir, "water_readings"))
    path = new_run_path(spark, "readings_clean")
    stored = rd.with_day(clean)
    stored.write.partitionBy("day").parquet(path)
    return spark.read.schema(stored.schema).parquet(path).select(*rd.CLEAN_COLUMNS, "n_versions")


def readings_upsert(spark: SparkSession, table: str, batch: DataFrame) -> DataFrame:
    """Merge a batch of raw rows into the stored clean table at ``table``
    (days touched by the batch are rewritten); returns the merged table."""
    merged = rd.upsert_batch(spark, table, batch)
    return merged.select(*rd.CLEAN_COLUMNS)


def readings_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row quality report of the raw telemetry."""
    return quality.readings_profile(read_table(spark, data_dir, "water_readings"))


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing five-minute intervals per meter."""
    return quality.reading_gaps(read_table(spark, data_dir, "water_readings"))


def reporting_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct buildings and meters per day, exact row counts."""
    return quality.reporting_counts_approx(read_table(spark, data_dir, "water_readings"))


def meter_constant_runs(spark: SparkSession, data_dir: str, min_intervals: int = 24) -> DataFrame:
    """Stuck meters: runs of identical readings of at least two hours."""
    return quality.constant_runs(current_meter_rows(read_table(spark, data_dir, "water_readings")), min_intervals)


def meter_fault_signs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surges of cold water and the drift of hot against cold water, per meter."""
    raw = read_table(spark, data_dir, "water_readings")
    owners = quality.reading_gaps(raw).select("meter_id", "id_house")
    return faults.fault_signs(current_meter_rows(raw, ["meter_id"])).join(owners, "meter_id").select("meter_id", "id_house", *faults.SIGNS)


def period_statistics_approx(spark: SparkSession, data_dir: str, first: str = defaults.STATISTICS_FIRST_DAY,
                             last: str = defaults.STATISTICS_LAST_DAY) -> DataFrame:
    """Reporting buildings and meters and usual deviations for every range of
    days, from one stored summary per day (written)."""
    raw = read_table(spark, data_dir, "water_readings")
    hourly = differences.hourly_diff(differences.hourly_rollup(house_series(raw)))
    return periods.range_statistics(write_table(periods.daily_summaries(raw, hourly), "daily_summaries"), first, last)


def readings_gap_fill(current: DataFrame) -> DataFrame:
    """Current meter rows completed by estimates, which are marked (written)."""
    return write_table(gaps.completed(current), "readings_completed")


def meter_reporting_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival delay per meter and day: median, 95th percentile, maximum."""
    return quality.reporting_delay(read_table(spark, data_dir, "water_readings"))


def late_row_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of rows later than 1, 2, 6 and 24 hours, per day."""
    return quality.late_row_share(read_table(spark, data_dir, "water_readings"))


def table_column_list(spark: SparkSession, data_dir: str, tables: list[str] | None = None) -> DataFrame:
    """Each raw table's stored column names in order, comma-joined.

    Reads only the Parquet footers (the schema), not the data.
    """
    rows = []
    for name in tables or RAW_TABLES:
        columns = spark.read.parquet(table_location(data_dir, name)).columns
        rows.append((name, ", ".join(columns), len(columns)))
    schema = T.StructType([T.StructField("table_name", T.StringType()),
                           T.StructField("columns", T.StringType()),
                           T.StructField("n_columns", T.IntegerType())])
    return spark.createDataFrame(rows, schema)


def registry_refresh(spark: SparkSession, data_dir: str, district: str = defaults.DISTRICT) -> DataFrame:
    """Keyed building table after a new registry import (written); import rows
    that can't be used are written to a table of their own with the reason."""
    clean = write_table(rg.registry_import(read_stored(spark, data_dir, "registry_raw"), district), "registry_clean")
    write_table(rg.set_aside(clean), "registry_set_aside")
    return write_table(rg.refresh_keyed(read_table(spark, data_dir, "house_registry"), clean), "registry_keyed")
