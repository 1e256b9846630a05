"""Exact sums of amounts kept with two decimals.

Floating-point sums depend on the order in which partial sums meet, so a
re-run after an executor loss, or the same job on another cluster, can
differ in the last bits. Amounts in the trip feed normally carry two
decimals, so such values are summed as whole hundredths in a 64-bit
integer: partial aggregation stays in primitive longs inside whole-stage
code generation, and the result is the same however the rows are
partitioned. Any other value (more decimals, NaN, infinity, |x| >= 1e13)
is summed separately as a double and added back, so the result is always
a correct sum and exact whenever the data keeps the two-decimal format.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_LIMIT = 1e13  # |x| * 100 stays far below 2**63 and exact in a double


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def in_units(c: Column, scale: int = 2) -> Column:
    """True where ``c`` is finite, below 1e13 and exactly a multiple of 10**-scale.

    A double holding a two-decimal amount comes back unchanged from
    rounding it to whole hundredths, so the test is exact for such values.
    """
    unit = float(10**scale)
    return (F.abs(c) < F.lit(_LIMIT)) & (F.rint(c * unit) / F.lit(unit) == c)


def exact_sum(c: Column | str, scale: int = 2) -> Column:
    """Sum of a double column, exact for values with at most ``scale`` decimals.

    NULL when every value is NULL, like ``sum``. The result is a double.
    """
    c = _col(c)
    unit = 10**scale
    in_range = in_units(c, scale)
    units = F.sum(F.when(in_range, F.rint(c * unit).cast("long")))
    rest = F.sum(F.when(~in_range, c))
    base = units.cast("double") / F.lit(float(unit))
    return F.when(rest.isNull(), base).otherwise(F.coalesce(base, F.lit(0.0)) + rest)


def exact_avg(c: Column | str, scale: int = 2) -> Column:
    """Mean of the non-NULL values, from the exact sum; NULL if there are none."""
    c = _col(c)
    n = F.count(c)
    return F.when(n > 0, exact_sum(c, scale) / n.cast("double"))
