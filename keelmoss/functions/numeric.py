"""Numeric helpers for missing values, clamping, rounding and order-independent sums."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null. Spark sorts NaN above every number and propagates it through sums."""
    return F.nanvl(value, F.lit(None))


def is_finite(value: Column) -> Column:
    """Check that a value is finite. Never true for null, NaN or infinity."""
    return F.abs(value) < math.inf


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to [low, high]. Null and NaN return null, whereas ``least`` alone would return a bound."""
    clamped = F.greatest(F.lit(low), F.least(F.lit(high), value))
    return F.when(nan_to_null(value).isNotNull(), clamped)


def floor_to(value: Column, step: int) -> Column:
    """Round down to a multiple of ``step``."""
    return (F.floor(value / step) * step).cast("int")


def round_scaled(value: Column, digits: int) -> Column:
    """Scale by a power of ten, round half to even and scale back: 2.675 rounds to 2.68."""
    scale = 10.0**digits
    return F.rint(value * scale) / scale


def round_exact(value: Column, digits: int) -> Column:
    """Round the exact binary value half to even: 2.675 is stored slightly low and rounds to 2.67.

    Scaling can turn a near-tie into an exact tie. The multiplication's rounding error breaks such ties;
    it is recovered by scaling the value's high and low bits separately, which is exact.
    """
    scale = 10.0**digits
    scaled = value * scale
    high_bits = value.cast("float").cast("double")
    rounding_error = (high_bits * scale - scaled) + (value - high_bits) * scale
    tie_breaker = F.when(
        F.abs(scaled - F.rint(scaled)) == 0.5, F.signum(rounding_error) / 4
    ).otherwise(0.0)
    return F.rint(scaled + tie_breaker) / scale


def exact_sum(value: Column, digits: int) -> Column:
    """Sum values with at most ``digits`` decimal places, independently of row order.

    Values are scaled to integers before summing to avoid accumulating floating-point error.
    """
    scale = 10.0**digits
    return F.sum(F.rint(value * scale)) / scale


def exact_mean(value: Column, digits: int) -> Column:
    """Return the mean using the same scaling as :func:`exact_sum`, or null if there are no values."""
    scale = 10.0**digits
    return F.avg(F.rint(value * scale)) / scale


def correlation(x: Column, y: Column) -> Column:
    """Return the Pearson correlation of two non-null columns, or null if either is constant."""
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(
        both_vary, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    )
