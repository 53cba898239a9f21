"""Newest-first views: top recent incidents, a building's recent hours and day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aquaflow import params
from aquaflow.functions.labels import display_address, event_label
from aquaflow.operators.differences import hourly_ratio
from aquaflow.functions.texts import short_time
from aquaflow.functions.timefn import hours, parse_ts, ts_literal


def top_recent_incidents(events: DataFrame, registry: DataFrame, as_of: str | dt.datetime,
                         window_hours: int = params.SHORT_WINDOW_HOURS, limit: int = 10) -> DataFrame:
    """The ``limit`` newest incidents (type 1) and warnings (type 3) of the
    district in the last ``window_hours`` hours, with addresses.

    Ties on time go to the smaller id_house.  The limit is the feature (a
    top-k report): Spark plans it as a per-partition top-k followed by a
    single small merge.
    """
    t = ts_literal(as_of)
    ev = events.filter(F.col("type_incdnt").isin(params.EVENT_INCIDENT, params.EVENT_WARNING)
                       & F.col("time_5min").between(t - hours(window_hours), t))
    joined = ev.join(registry.select("id_house", "simple_address"), "id_house", "inner")
    top = joined.orderBy(F.col("time_5min").desc(), F.col("id_house").asc()).limit(limit)
    rank = Window.orderBy(F.col("time_5min").desc(), F.col("id_house").asc())
    return top.select(
        F.row_number().over(rank).cast("int").alias("rank"),
        "id_house",
        display_address("simple_address").alias("address"),
        short_time("time_5min").alias("time_str"),
        F.col("diffr_prcnt_1h").alias("change_1h_percent"),
        "type_incdnt",
        event_label("type_incdnt").alias("type_incdnt_str"),
        "comment_incdnt",
        "time_5min")


def incident_summary(top: DataFrame) -> DataFrame:
    """One row of counts over the top-recent rows and a summary sentence."""
    typ = F.col("type_incdnt")
    agg = top.agg(F.count(F.lit(1)).alias("total"),
                  F.count(F.when(typ == params.EVENT_INCIDENT, 1)).alias("incident_count"),
                  F.count(F.when(typ == params.EVENT_WARNING, 1)).alias("warning_count"),
                  F.max("time_5min").alias("latest_time"))
    latest = F.coalesce(short_time("latest_time"), F.lit(params.NO_DATA))
    summary = F.concat(
        F.lit("Всего инцидентов и предупреждений за последние 24 ч: "), F.col("total").cast("string"),
        F.lit(". Инциденты (1): "), F.col("incident_count").cast("string"),
        F.lit(", Предупреждения (3): "), F.col("warning_count").cast("string"),
        F.lit(". Последний инцидент/предупреждение: "), latest, F.lit("."))
    return agg.select("total", "incident_count", "warning_count", "latest_time", summary.alias("summary"))


def house_recent_hours(hourly: DataFrame, n: int = 24) -> DataFrame:
    """Per building, its ``n`` newest hourly rows with cold, hot and the
    hourly ratio (computed on the row itself: the hourly difference table is
    a projection of the rollup, so no join is needed).

    ``row_number() <= n`` per building is a per-group top-k; Spark applies it
    partially before the shuffle, so only n rows per building and map task
    move.
    """
    rows = hourly.withColumn("diffr_ratio", hourly_ratio())
    w = Window.partitionBy("id_house").orderBy(F.col("time_1hour").desc())
    return (rows.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= n)
            .select("id_house", F.col("rank").cast("int").alias("rank"), "time_1hour",
                    "water_cold", "water_hot", "diffr_ratio"))


def day_bounds(day: str | dt.date):
    """Midnight of ``day`` and of the next day, as literals."""
    d = parse_ts(f"{day}T00:00:00") if isinstance(day, str) else dt.datetime.combine(day, dt.time())
    return ts_literal(d), ts_literal(d + dt.timedelta(days=1))


def house_day_readings(series: DataFrame, id_house: int, day: str | dt.date) -> DataFrame:
    """One building's five-minute readings for one calendar day, from a
    stored building series (filters on its own columns reach the scan)."""
    start, stop = day_bounds(day)
    return (series.filter((F.col("id_house") == F.lit(id_house))
                          & (F.col("time_5min") >= start) & (F.col("time_5min") < stop))
            .select("id_house", "time_5min", "water_consumption", "water_hot", "n_meters"))
