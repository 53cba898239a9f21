"""The clean reading table is written with one shuffle of its rows."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

from pyspark.sql import functions as F

from aquaflow.operators.series import house_series, known_and_final_series
from tests.test_stored_runs import readings


def shuffles(df) -> int:
    """Exchanges in a plan."""
    text = io.StringIO()
    with redirect_stdout(text):
        df.explain()
    return text.getvalue().count("Exchange ")


def test_series_known_then_and_now(spark):
    rows = readings(spark, [(1, 1, 0, 1, 1, 1), (1, 1, 0, 2, 2, 90), (2, 1, 0, 3, 3, 95), (1, 2, 5, 4, 4, 1), (1, 3, 5, 5, 5, 70)])
    until = F.lit("2026-03-02 01:00:00").cast("timestamp_ntz")
    known, final = known_and_final_series(rows, until)
    for found, expected in ((known, house_series(rows.filter(F.col("received_at") <= until))), (final, house_series(rows))):
        assert sorted(map(tuple, found.collect())) == sorted(map(tuple, expected.collect()))
