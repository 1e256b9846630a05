"""Spread measures and the labels derived from them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from farelane.functions.money import in_units


def coefficient_of_variation(stddev: Column, mean: Column) -> Column:
    """stddev / mean; NULL when either is NULL or the mean is 0."""
    return F.try_divide(stddev, F.when(mean != 0, mean))


def volatility_level(index: Column, high: float = 0.4, medium: float = 0.2) -> Column:
    """'HIGH' above ``high``, 'MEDIUM' above ``medium``, else 'LOW' (NULL too)."""
    return F.when(index > high, "HIGH").when(index > medium, "MEDIUM").otherwise("LOW")


def exact_stddev_samp(c: Column | str, scale: int = 0) -> Column:
    """Sample standard deviation, exact for values with at most ``scale`` decimals.

    Computed from exact integer moments: with x in whole units of
    10**-scale, n * sum(x^2) - sum(x)^2 is summed in decimal(38, 0) and only
    then converted to double, so the result does not depend on how rows are
    partitioned or merged (``stddev_samp`` accumulates in floating point and
    can differ in the last bits between runs). NULL for fewer than two
    values. If any value is not a whole number of units (or not finite),
    the ordinary ``stddev_samp`` of the group is returned instead.
    """
    c = F.col(c) if isinstance(c, str) else c
    unit = 10**scale
    ok = in_units(c, scale)
    x = F.when(ok, F.round(c * unit).cast("decimal(20,0)"))
    n = F.count(x).cast("decimal(20,0)")
    s1 = F.sum(x)
    s2 = F.sum((x * x).cast("decimal(38,0)"))
    numerator = (n * s2 - s1 * s1).cast("double")
    denominator = (n * (n - F.lit(1))).cast("double")
    deviation = F.sqrt(F.greatest(numerator / denominator, F.lit(0.0))) / F.lit(float(unit))
    exact = F.when(n > 1, deviation)
    return F.when(F.count_if(c.isNotNull() & ~ok) == 0, exact).otherwise(F.stddev_samp(c))
