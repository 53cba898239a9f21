"""Table upkeep: replace the stored readings of chosen buildings, fill test stands.

When a meter is repaired, its building's readings are replaced wholesale by
corrected rows, and the building's five-minute differences and hourly sums
are recomputed.  Only the day partitions the old or the new rows of those
buildings fall in are rewritten; other buildings' rows in those days are
carried over unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aquaflow.operators import differences, series as series_ops
from aquaflow.operators.upkeep import copied_rows, delete_keys
from aquaflow.plans.store import write_table
from aquaflow.sources import readings as rd
from aquaflow.sources.tables import read_table


def replace_house_readings(spark: SparkSession, table_path: str, corrections: DataFrame) -> dict[str, DataFrame]:
    """Replace every stored reading of the buildings in ``corrections`` by the
    corrected raw rows and recompute their derived tables.

    Returns the recomputed building series, five-minute differences and
    hourly sums of those buildings (also written as tables).
    """
    corrections = corrections.select(*rd.RAW_COLUMNS)
    chosen = corrections.select("id_house").distinct()
    stored = rd.read_clean(spark, table_path)
    old_days = stored.join(chosen, "id_house", "left_semi").select("day")
    new_days = corrections.select(F.to_date("time_5min").alias("day"))
    days = old_days.union(new_days).distinct()
    kept = (stored.join(days, "day", "left_semi").join(chosen, "id_house", "left_anti")
            .select(*rd.CLEAN_COLUMNS, "day"))
    replaced = kept.unionByName(rd.current_rows(corrections))
    rd.write_clean(replaced, table_path, days)
    current = (rd.read_clean(spark, table_path).join(chosen, "id_house", "left_semi")
               .select("id_house", "meter_id", "time_5min", "water_consumption", "water_hot", "received_at"))
    series = write_table(series_ops.building_series(current), "replaced_house_series")
    diff5 = write_table(differences.cold_hot_diff_5min(series), "replaced_cold_hot_diff_5min")
    hourly = write_table(differences.hourly_rollup(series), "replaced_hourly_rollup")
    return {"series": series, "diff_5min": diff5, "hourly": hourly}


def fill_test_stands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the test stands with their donor's data, so that faults can be tried
    there.  Of registry rows that share a registry number the one with the
    smallest key is the donor, the others are its stands.

    Writes the five-minute series, the hourly sums and the forecasts, in which
    all that stood under a stand's key is replaced; other buildings stay as
    they are.  Returns the stands' hourly rows.
    """
    registry = read_table(spark, data_dir, "house_registry").select("id_house", "unom")
    donors = registry.groupBy("unom").agg(F.min("id_house").alias("source"))
    stands = registry.join(donors, "unom").filter(F.col("id_house") != F.col("source")).select(
        "source", F.col("id_house").alias("target"))
    keys = stands.select(F.col("target").alias("id_house"))

    series = write_table(series_ops.house_series(read_table(spark, data_dir, "water_readings")), "house_series")
    series = write_table(delete_keys(series, keys, "id_house").unionByName(copied_rows(series, stands)), "stand_series")
    hourly = write_table(differences.hourly_rollup(series), "stand_hourly")
    forecast = read_table(spark, data_dir, "consumption_forecast")
    write_table(delete_keys(forecast, keys, "id_house").unionByName(copied_rows(forecast.distinct(), stands)), "stand_forecast")
    return (hourly.join(stands, hourly["id_house"] == stands["target"])
            .select("id_house", "time_1hour", F.col("source").alias("donor_id"), "water_cold", "water_hot"))
