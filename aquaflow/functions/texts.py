"""Number and time formatting for report texts."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aquaflow.session import importable_on_workers


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _shortest(x: float) -> str | None:
    if x is None or np.isnan(x):
        return None
    if np.isinf(x):
        return "inf" if x > 0 else "-inf"
    return np.format_float_positional(x, unique=True, trim="0")


@F.pandas_udf(T.StringType())
def _shortest_batch(values: pd.Series) -> pd.Series:
    return pd.Series([_shortest(v) for v in values.to_numpy(dtype="float64", na_value=np.nan)],
                     dtype=object)


def shortest_decimal(x: Column | str) -> Column:
    """Shortest positional decimal that reads back as the same double.

    Always has a point and at least one digit after it ('0.0', '0.125');
    never scientific notation.  Runs on Arrow batches.
    """
    importable_on_workers(SparkSession.active())
    return _shortest_batch(_col(x))


def short_time(ts: Column | str) -> Column:
    """Day, month and time as 'dd/MM HH:mm'."""
    return F.date_format(_col(ts), "dd/MM HH:mm")


def iso_time(ts: Column | str) -> Column:
    """ISO text 'yyyy-MM-ddTHH:mm:ss'."""
    return F.date_format(_col(ts), "yyyy-MM-dd'T'HH:mm:ss")


def percent_4(ratio: Column | str) -> Column:
    """Ratio times 100, rounded half away from zero, right-aligned in four
    characters, then '%'.  Wider numbers are kept whole."""
    digits = F.round(_col(ratio) * 100).cast("bigint").cast("string")
    return F.concat(F.when(F.length(digits) < 4, F.lpad(digits, 4, " ")).otherwise(digits), F.lit("%"))


@F.pandas_udf(T.StringType())
def _two_decimals_batch(values: pd.Series) -> pd.Series:
    arr = values.to_numpy(dtype="float64", na_value=np.nan)
    return pd.Series([None if np.isnan(v) else f"{v:.2f}" for v in arr], dtype=object)


def two_decimals(x: Column | str) -> Column:
    """Number with exactly two decimals, correctly rounded from the binary
    value (ties to even), no grouping; null stays null.  Runs on Arrow
    batches."""
    importable_on_workers(SparkSession.active())
    return _two_decimals_batch(_col(x))


def one_decimal(value: Column) -> Column:
    """A number with one decimal after a point; a dash where there is none."""
    return F.when(value.isNull(), F.lit("—")).otherwise(F.format_string("%.1f", value))


def day_text(day: Column | str, missing: str = "Не указана") -> Column:
    """A date as dd.MM.yyyy, or a text for a missing one."""
    return F.coalesce(F.date_format(_col(day), "dd.MM.yyyy"), F.lit(missing))
