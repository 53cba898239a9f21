"""Arriving readings scored against the stored forecast, continuously.

Building readings are released as in the incident stream, once final.  Each
micro-batch joins them with the stored forecast and goes on from the last day of
residual rows (``day_rows`` intervals with a forecast) that the batch before it
left per building.  For every new interval it stores the past-day verdict with
the batch rule: the absolute gap between summed forecast and summed cold water,
its share of the forecast, and the norm / incident / warning text.  The latest row
per building is the building's current verdict.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aquaflow import params
from aquaflow.functions.exact import as_double, exact, exact_lit, share_exceeds_or_equals
from aquaflow.operators.forecast import distinct_forecast
from aquaflow.operators.series import building_series
from aquaflow.sources.versions import read_parts
from aquaflow.streaming.final_rows import BATCH, interval_limit, read_batch, release_final, run_batches, write_batch

RESIDUAL = ["id_house", "ds", "yhat", "water_consumption"]
VERDICT_SCHEMA = T.StructType([
    T.StructField("id_house", T.LongType()), T.StructField("ds", T.TimestampNTZType()),
    T.StructField("yhat", T.DoubleType()), T.StructField("water_consumption", T.DoubleType()),
    T.StructField("sum_model_prev_24h", T.DoubleType()), T.StructField("sum_cold_prev_24h", T.DoubleType()),
    T.StructField("diffr_prev_24h", T.DoubleType()), T.StructField("prcnt_diffr_prev_24h", T.DoubleType()),
    T.StructField("word_prev_24", T.StringType())])
#: Verdicts and carried rows of one micro-batch: a row may be either or both.
STORED = T.StructType([*VERDICT_SCHEMA, T.StructField("new", T.BooleanType()), T.StructField("carried", T.BooleanType()), BATCH])


def scored(residual: DataFrame, state: DataFrame, day_rows: int = params.ROWS_PER_DAY, norm_band: float = params.NORM_BAND,
           incident_share: float = params.INCIDENT_SHARE) -> DataFrame:
    """Past-day verdicts of residual rows that follow the carried ones in time;
    sums over the day are differences of exact running sums."""
    rows = residual.select(*RESIDUAL).withColumn("new", F.lit(True)).unionByName(state.select(*RESIDUAL).withColumn("new", F.lit(False)))
    w = Window.partitionBy("id_house").orderBy("ds", "yhat")
    upto, whole = w.rowsBetween(Window.unboundedPreceding, 0), w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    cold = exact("water_consumption")
    rows = rows.select("*", F.sum(exact("yhat")).over(upto).alias("_m"), F.coalesce(F.sum(cold).over(upto), F.lit(0)).alias("_c"),
                       F.count(cold).over(upto).alias("_n"), (F.count(F.lit(1)).over(whole) - F.count(F.lit(1)).over(upto)).alias("_later"))

    def day(running: str):
        return F.col(running) - F.coalesce(F.lag(running, day_rows).over(w), F.lit(0))

    rows = rows.select("*", day("_m").alias("_model"), F.when(day("_n") > 0, day("_c")).alias("_cold"))
    model, gap = F.col("_model"), F.abs(F.col("_model") - F.col("_cold"))
    word = (F.when(gap <= exact_lit(norm_band), params.VERDICT_PREV[0])
            .when((model > 0) & share_exceeds_or_equals(gap, model, incident_share), params.VERDICT_PREV[1]).otherwise(params.VERDICT_PREV[2]))
    carried = F.col("_later") < day_rows - 1
    return rows.filter(F.col("new") | carried).select(
        *RESIDUAL, as_double(model).alias("sum_model_prev_24h"), as_double(F.col("_cold")).alias("sum_cold_prev_24h"),
        as_double(gap).alias("diffr_prev_24h"), F.when(model != 0, as_double(gap) / as_double(model)).alias("prcnt_diffr_prev_24h"),
        word.alias("word_prev_24"), "new", carried.alias("carried"))


def run_scoring_stream(spark: SparkSession, stream: DataFrame, forecast: DataFrame, work_dir: str,
                       grace_hours: int = 2) -> DataFrame:
    """Score everything available; returns all verdict rows so far.  Progress is
    kept below ``work_dir``; a later run resumes from it."""
    verdicts = f"{work_dir}/verdicts"

    def take(batch: DataFrame, batch_id: int) -> None:
        final = release_final(batch, batch_id, f"{work_dir}/readings", interval_limit(grace_hours))
        first, last = final.agg(F.min("time_5min"), F.max("time_5min")).first()
        period = F.col("ds").between(F.lit(first).cast("timestamp_ntz"), F.lit(last).cast("timestamp_ntz"))
        actual = building_series(final).select("id_house", F.col("time_5min").alias("ds"), "water_consumption")
        residual = actual.join(distinct_forecast(forecast.filter(period)), ["id_house", "ds"])
        state = read_batch(batch.sparkSession, verdicts, STORED, batch_id - 1).filter("carried")
        write_batch(scored(residual, state), verdicts, batch_id)

    run_batches(stream, f"{work_dir}/checkpoint", take)
    return read_parts(spark, verdicts, "batch_id", STORED).filter("new").select(*VERDICT_SCHEMA.fieldNames())


def current_verdicts(verdicts: DataFrame) -> DataFrame:
    """The latest verdict row per building."""
    w = Window.partitionBy("id_house").orderBy(F.col("ds").desc(), F.col("yhat").desc())
    return verdicts.withColumn("_k", F.row_number().over(w)).filter(F.col("_k") == 1).drop("_k")
