"""Cold-water forecast model and the retraining log.

The model is a per-building daily profile with a level correction:

* shape: for every day type (weekday or weekend) and five-minute slot of the
  day, the median of the building's cold readings over the training days
  (the median minimises absolute error and ignores spikes);
* level: the building's cold water over the last 24 hours before the cutoff
  divided by what the shape predicts for those hours, so a building whose
  consumption shifted (a repaired leak, a new tenant) is forecast at its
  current level;
* band: the building's 5th and 95th percentile of training residuals,
  scaled by the level.

Training works on windows of one building's readings, scoring on a join by
building and slot; the forecast grid is generated per building with
``sequence``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aquaflow.functions.ranking import global_position
from aquaflow.functions.texts import day_text
from aquaflow.functions.timefn import parse_ts, ts_literal

LOG_SCHEMA = T.StructType([T.StructField("model_name", T.StringType()),
                           T.StructField("date_relearn", T.DateType()),
                           T.StructField("status_relearn", T.StringType())])
FORECAST_COLUMNS = ["id_house", "ds", "yhat", "yhat_lower", "yhat_upper"]


def default_model_name(now: dt.datetime) -> str:
    """'model_' followed by the time as yyyyMMdd_HHmmss."""
    return "model_" + now.strftime("%Y%m%d_%H%M%S")


def log_row(spark: SparkSession, now: str | dt.datetime, model_name: str | None = None,
            status: str | None = None) -> DataFrame:
    """One retraining-log row; a given name or status is used as given, even
    empty text, otherwise the default name and 'started'."""
    now = parse_ts(now)
    name = default_model_name(now) if model_name is None else model_name
    return spark.createDataFrame([(name, now.date(), "started" if status is None else status)], LOG_SCHEMA)


def retrain_history(log: DataFrame) -> DataFrame:
    """The log newest first (nulls first), ties by name then status, with a
    running id from 0 and the date as yyyy-MM-dd text."""
    order = [F.col("date_relearn").desc_nulls_first(), F.col("model_name").asc_nulls_first(),
             F.col("status_relearn").asc_nulls_first()]
    numbered = global_position(log.select("model_name", "date_relearn", "status_relearn"), order)
    return numbered.select((F.col("position") - 1).cast("int").alias("id"),
                           F.date_format("date_relearn", "yyyy-MM-dd").alias("date"),
                           "model_name", "status_relearn")


def retrain_overview(log: DataFrame) -> DataFrame:
    """Per model: its logged runs, how many succeeded and failed, and the day of
    the last success as text."""
    def count(status: str) -> Column:
        return F.count(F.when(F.col("status_relearn") == status, 1)).alias(f"n_{status}")

    last = F.max(F.when(F.col("status_relearn") == "success", F.col("date_relearn")))
    return log.groupBy("model_name").agg(F.count(F.lit(1)).alias("n_runs"), count("success"), count("failed"),
                                         day_text(last).alias("last_success"))


def _slot(ts: Column) -> Column:
    return (F.hour(ts) * 12 + F.floor(F.minute(ts) / 5)).cast("int")


def _weekend(ts: Column) -> Column:
    return F.dayofweek(ts).isin(1, 7)


def training_window(series: DataFrame, cutoff: str | dt.datetime) -> DataFrame:
    """The series rows the profile is trained on: all before ``cutoff``."""
    return series.filter(F.col("time_5min") < ts_literal(parse_ts(cutoff)))


def train_profile(series: DataFrame, cutoff: str | dt.datetime, eligible_days: int = 7, min_readings: int = 288) -> DataFrame:
    """Fit the per-building shape, level and band.

    Buildings qualify with at least ``min_readings`` non-null cold readings in
    the ``eligible_days`` days before ``cutoff``.  Returns a row per building,
    weekend or not, and slot: its ``shape``, and the building's level, lo, hi and
    fallback.  The readings are shuffled once, by building; windows over its slots
    and over all of it then see each reading once.
    """
    cut = parse_ts(cutoff)
    end = ts_literal(cut)
    ts = F.col("time_5min")
    train = (series.filter((ts < end) & F.col("id_house").isNotNull() & F.col("water_consumption").isNotNull())
             .select("id_house", _weekend(ts).alias("weekend"), _slot(ts).alias("slot"),
                     (ts >= ts_literal(cut - dt.timedelta(days=1))).alias("last_day"),
                     (ts >= ts_literal(cut - dt.timedelta(days=eligible_days))).alias("recent"),
                     F.col("water_consumption").alias("cold")))
    house, slot = Window.partitionBy("id_house"), Window.partitionBy("id_house", "weekend", "slot").orderBy("cold")
    whole_slot = slot.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    fitted = (train.repartition("id_house")
              .withColumns({"shape": F.percentile("cold", 0.5).over(whole_slot), "_first": F.row_number().over(slot) == 1})
              .withColumns({"_n": F.count(F.when(F.col("recent"), 1)).over(house), "fallback": F.median("cold").over(house),
                            "_actual": F.sum(F.when(F.col("last_day"), F.col("cold"))).over(house),
                            "_fit": F.sum(F.when(F.col("last_day"), F.col("shape"))).over(house),
                            "_q": F.percentile_approx(F.col("cold") - F.col("shape"), [0.05, 0.95], 10000).over(house)}))
    return (fitted.filter(F.col("_first") & (F.col("_n") >= min_readings))
            .select("id_house", "weekend", "slot", "shape",
                    F.coalesce(F.when(F.col("_fit") > 0, F.col("_actual") / F.col("_fit")), F.lit(1.0)).alias("level"),
                    F.least(F.col("_q")[0], F.lit(0.0)).alias("lo"),
                    F.greatest(F.col("_q")[1], F.lit(0.0)).alias("hi"),
                    "fallback"))


def forecast_profile(profile: DataFrame, start: str | dt.datetime, end: str | dt.datetime) -> DataFrame:
    """Five-minute forecasts from ``start`` (included) to ``end`` (excluded)
    for every building of a trained ``profile``."""
    last = parse_ts(end) - dt.timedelta(minutes=5)
    shapes = profile.groupBy("id_house", "slot").agg(F.max(F.when(F.col("weekend"), F.col("shape"))).alias("_weekend"),
                                                     F.max(F.when(~F.col("weekend"), F.col("shape"))).alias("_weekday"))
    houses = profile.groupBy("id_house").agg(*(F.max(c).alias(c) for c in ("level", "lo", "hi", "fallback")))
    grid = houses.select("*", F.explode(F.sequence(ts_literal(start), ts_literal(last), F.expr("INTERVAL 5 MINUTES"))).alias("ds"))
    scored = (grid.withColumn("slot", _slot(F.col("ds"))).join(shapes, ["id_house", "slot"], "left")
              .withColumn("_base", F.when(_weekend(F.col("ds")), F.coalesce("_weekend", "_weekday", "fallback"))
                          .otherwise(F.coalesce("_weekday", "_weekend", "fallback"))))
    level = F.col("level")
    return scored.select("id_house", "ds", (F.col("_base") * level).alias("yhat"),
                         ((F.col("_base") + F.col("lo")) * level).alias("yhat_lower"),
                         ((F.col("_base") + F.col("hi")) * level).alias("yhat_upper"))


def forecast_quality(forecast: DataFrame, series: DataFrame) -> DataFrame:
    """Held-out check: model MAE, MAE of repeating the value one day earlier,
    and the share of actuals inside the band, over all buildings."""
    actual = series.select("id_house", F.col("time_5min").alias("ds"), F.col("water_consumption").alias("cold"))
    day_before = series.select("id_house", (F.col("time_5min") + F.expr("INTERVAL 1 DAY")).alias("ds"),
                               F.col("water_consumption").alias("naive"))
    j = (forecast.join(actual, ["id_house", "ds"]).join(day_before, ["id_house", "ds"], "left")
         .filter(F.col("cold").isNotNull()))
    both = F.col("naive").isNotNull()
    return j.agg(
        F.avg(F.when(both, F.abs(F.col("cold") - F.col("yhat")))).alias("mae_model"),
        F.avg(F.when(both, F.abs(F.col("cold") - F.col("naive")))).alias("mae_naive"),
        F.avg(F.abs(F.col("cold") - F.col("yhat"))).alias("mae_model_all"),
        F.avg(((F.col("yhat_lower") <= F.col("cold")) & (F.col("cold") <= F.col("yhat_upper"))).cast("double"))
        .alias("coverage"),
        F.count(F.lit(1)).alias("n"))



def house_quality(forecast: DataFrame, series: DataFrame) -> DataFrame:
    """How good a forecast was, per building in it.

    Compared are the intervals with an actual value both then and exactly one
    day earlier (``n_pairs``): the mean absolute error of repeating the earlier
    value and of the forecast, and the share of values inside the band; all
    three are null without a pair.
    """
    actual = series.select("id_house", F.col("time_5min").alias("ds"), F.col("water_consumption").alias("cold")).dropna()
    earlier = actual.select("id_house", (F.col("ds") + F.expr("INTERVAL 1 DAY")).alias("ds"), F.col("cold").alias("repeated"))
    pairs = actual.join(earlier, ["id_house", "ds"])
    inside = (F.col("yhat_lower") <= F.col("cold")) & (F.col("cold") <= F.col("yhat_upper"))
    return (forecast.join(pairs, ["id_house", "ds"], "left").groupBy("id_house")
            .agg(F.count("cold").alias("n_pairs"), F.avg(F.abs(F.col("cold") - F.col("repeated"))).alias("naive_mae"),
                 F.avg(F.abs(F.col("cold") - F.col("yhat"))).alias("model_mae"),
                 F.avg(F.when(F.col("cold").isNotNull(), inside.cast("double"))).alias("share_inside")))
