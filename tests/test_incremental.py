"""Daily incremental detection: carried state across days, gaps and reruns."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

from pyspark.sql import functions as F

from aquaflow.operators import incidents
from aquaflow.operators.series import house_series, house_series_by_time
from tests.test_clean_table import shuffles
from tests.test_stored_runs import readings


def test_series_by_time_takes_one_shuffle(spark):
    rows = readings(spark, [(house, 10 * house + m, 5 * k, k + v, m, 1 + v)
                            for house in (1, 2) for m in (1, 2) for k in range(30) for v in (0, 3) if k % 5 == 0 or not v])
    found = house_series_by_time(rows, 4)
    assert shuffles(found) == 1
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, house_series(rows).collect()))
    # Each task has a range of time of its own.
    ends = found.groupBy(F.spark_partition_id()).agg(F.min("time_5min").alias("low"), F.max("time_5min").alias("high")).orderBy("low").collect()
    assert len(ends) == 4 and all(a.high < b.low for a, b in zip(ends, ends[1:]))
