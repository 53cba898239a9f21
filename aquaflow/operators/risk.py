"""The probability that a building's next incident starts on a given day.

Each building and day has features of the days before it: how often incidents
started, how many incidents and warnings there were a day, and whether the last
day had one.  A logistic regression weighs them.  The weights for a day are
learned from earlier days alone, so nothing that happens later changes a risk.

Features are rounded, and days are counted by their features.  So learning
needs one small table of whole numbers, however many buildings there are, and
gives the same weights whatever the order of the rows.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aquaflow.functions.timefn import parse_ts

FEATURES = ["rate", "incidents", "warnings", "latest"]
#: Days that the features look back, and the step that they are rounded to.
LOOK_BACK, STEP = 28, 0.25
#: Days that a building is taken to have had before, with and without an incident: a few
#: days of history alone say little.
USUAL_WITH, USUAL_DAYS = 8, 10
#: Pull of the weights towards zero, and steps of the search for them.
RIDGE, NEWTON_STEPS = 1.0, 25


def building_days(series: DataFrame, events: DataFrame) -> DataFrame:
    """One row per building and day with readings: ``had_incident``, whether it
    ``has_past``, and the rounded FEATURES of the days before."""
    kind = F.col("type_incdnt")
    counts = events.groupBy("id_house", F.to_date("time_5min").alias("day")).agg(
        F.count(F.when(kind == 1, 1)).alias("n1"), F.count(F.when(kind == 3, 1)).alias("n3"))
    days = series.select("id_house", F.to_date("time_5min").alias("day")).distinct().join(counts, ["id_house", "day"], "left").fillna(0)
    number = F.unix_date("day")
    by_day = Window.partitionBy("id_house").orderBy(number)
    recent = by_day.rangeBetween(-LOOK_BACK, -1)
    had = (F.col("n1") > 0).cast("int")

    def past(value: Column) -> Column:
        return F.coalesce(F.sum(value).over(recent), F.lit(0))

    seen = past(F.lit(1))
    rate = (past(had) + USUAL_WITH) / (seen + USUAL_DAYS)
    features = [F.log(rate / (1 - rate)), F.log((past(F.col("n1")) + 1) / (seen + 1)), F.log((past(F.col("n3")) + 1) / (seen + 1)),
                F.coalesce(F.lag(had).over(by_day), F.lit(0))]
    return days.select("id_house", "day", (had == 1).alias("had_incident"), F.lag("day").over(by_day).isNotNull().alias("has_past"),
                       *((F.round(f / STEP) * STEP).alias(name) for f, name in zip(features, FEATURES, strict=True)))


def fitted(features: np.ndarray, days: np.ndarray, with_incident: np.ndarray) -> np.ndarray:
    """Weights (constant first) for days counted by their features."""
    x = np.column_stack([np.ones(len(features)), features])
    pull = np.full(x.shape[1], RIDGE)
    pull[0] = RIDGE / 100
    weights = np.zeros(x.shape[1])
    for _ in range(NEWTON_STEPS):
        p = 1 / (1 + np.exp(-x @ weights))
        slope = x.T @ (with_incident - days * p) - pull * weights
        weights = weights + np.linalg.solve((x * (days * p * (1 - p))[:, None]).T @ x + np.diag(pull), slope)
    return weights


def risk_forecast(days: DataFrame, first: str | dt.date, last: str | dt.date) -> DataFrame:
    """``id_house``, ``day``, ``risk`` and ``had_incident`` of every building with
    readings on a day from ``first`` to ``last`` and before it."""
    first, last = parse_ts(first).date(), parse_ts(last).date()
    usable = days.filter("has_past")
    counts = (usable.filter(F.col("day") < F.lit(last)).groupBy("day", *FEATURES)
              .agg(F.count("*").alias("n"), F.count(F.when(F.col("had_incident"), 1)).alias("with")).orderBy("day", *FEATURES).collect())
    table = np.array([r[1:] for r in counts], float).reshape(-1, len(FEATURES) + 2)
    learned, day = [], first
    while day <= last:
        known = table[:sum(r.day < day for r in counts)]
        learned.append((day, *map(float, fitted(known[:, :-2], known[:, -2], known[:, -1]))))
        day += dt.timedelta(days=1)
    names = ["constant", *(f"w_{f}" for f in FEATURES)]
    weights = days.sparkSession.createDataFrame(learned, "day date, " + ", ".join(f"{n} double" for n in names))
    total = F.col("constant")
    for f in FEATURES:
        total = total + F.col(f"w_{f}") * F.col(f)
    return usable.join(F.broadcast(weights), "day").select("id_house", "day", (1 / (1 + F.exp(-total))).alias("risk"), "had_incident")
