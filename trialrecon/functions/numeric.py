"""Numeric expressions for progress figures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(c: Column, digits: int = 0) -> Column:
    """Scale by ``10**digits``, round half to even on the binary value, scale back.

    This is rounding as array libraries do it (12.25 gives 12.2 at one digit,
    0.575 gives 0.57 at two), not decimal rounding of the printed value.
    """
    scale = float(10**digits)
    if digits == 0:
        return F.rint(c)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def progress_percent(mean_hours: Column, target_hours: Column) -> Column:
    """Mean hours over target hours as a whole percent, uncapped; null for a zero or null target."""
    return F.rint(F.try_divide(mean_hours, target_hours) * F.lit(100.0))


def nan_to_null(c: Column) -> Column:
    """Treat NaN as missing, as spreadsheets do; Spark's max/avg would otherwise propagate it."""
    return F.nanvl(c, F.lit(None).cast("double"))
