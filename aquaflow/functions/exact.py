"""Exact sums and threshold tests for readings.

Readings are doubles, and a sum of doubles depends on the order it is taken
in, which varies with partitioning.  Near a threshold (a deviation ratio of
exactly 0.1 is common with readings in litres) that can flip a flag between
runs.  Readings are therefore summed as whole numbers of 1e-9 m³ (far below
meter resolution) in 64-bit integers, which is exact, order-independent and
stays in generated code; ratio tests are done by cross-multiplication
instead of division.  Integer sums are exact up to about 9.2e9 m³.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Units per m³ of the exact representation.
UNITS = 1_000_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact(c: Column | str) -> Column:
    """The reading as a whole number of 1e-9 m³ (bigint); NaN counts as null."""
    return F.rint(F.nanvl(_col(c).cast("double"), F.lit(None).cast("double")) * F.lit(float(UNITS))).cast("bigint")


def exact_sum(c: Column | str) -> Column:
    """Order-independent sum of readings (nulls skipped), in exact units."""
    return F.sum(exact(c))


def as_double(c: Column) -> Column:
    """An exact value back in m³, the nearest double."""
    return c.cast("double") / F.lit(float(UNITS))


def exact_lit(value: float) -> Column:
    """A threshold in exact units."""
    return F.lit(int(Fraction(str(value)) * UNITS)).cast("bigint")


def share_exceeds(part: Column, whole: Column, limit: float) -> Column:
    """``part / whole > limit`` decided exactly in integers, ``whole > 0``."""
    frac = Fraction(str(limit))
    return part * F.lit(frac.denominator) > whole * F.lit(frac.numerator)


def share_exceeds_or_equals(part: Column, whole: Column, limit: float) -> Column:
    """``part / whole >= limit`` decided exactly in integers, ``whole > 0``."""
    frac = Fraction(str(limit))
    return part * F.lit(frac.denominator) >= whole * F.lit(frac.numerator)
