"""Trip rows, or a cube that pre-aggregates them, behind one interface.

Most marts group trips by some of (pickup date, hour, pickup zone, airport
class) and take counts, sums and means. Building each from the trip table
costs one full scan per mart. :func:`trip_cube` instead aggregates the
trips once to one row per (date, hour, zone, airport class), keeping every
measure as an exact integer sum of hundredths plus a count, so any coarser
grouping re-aggregates it without losing a cent. The cube is bounded by
calendar x zones, not by trips.

:class:`TripSource` lets a mart be written once: it exposes the same keys
and measures over silver trips (for a single mart: one scan, partial
aggregation on the mart's own keys) and over the cube (for many marts at
once, after the cube is checkpointed).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.functions import calendar
from farelane.functions.money import exact_sum, in_units
from farelane.schema import AIRPORT_FEE, DISTANCE, DURATION, PICKUP, PICKUP_ZONE, TIP, TOTAL

# Measures the cube keeps, by silver column.
CUBE_MEASURES = (TOTAL, DURATION, DISTANCE, TIP)


def _slug(column: str) -> str:
    return {TOTAL: "total", DURATION: "duration", DISTANCE: "distance", TIP: "tip"}[column]


def trip_cube(silver: DataFrame) -> DataFrame:
    """One row per (TRIP_DATE, TRIP_HOUR, PICKUP_TAXI_ZONE_ID, IS_AIRPORT).

    Per measure m: ``_u_m`` (sum of hundredths, long), ``_r_m`` (sum of the
    values that are not whole hundredths, double) and ``_n_m`` (non-NULL count);
    ``_trips`` counts rows.
    """
    aggs = [F.count(F.lit(1)).alias("_trips")]
    for m in CUBE_MEASURES:
        c = F.col(m)
        ok = in_units(c)
        s = _slug(m)
        aggs += [
            F.sum(F.when(ok, F.rint(c * 100).cast("long"))).alias(f"_u_{s}"),
            F.sum(F.when(~ok, c)).alias(f"_r_{s}"),
            F.count(c).alias(f"_n_{s}"),
        ]
    return silver.groupBy(
        calendar.trip_date(PICKUP).alias("TRIP_DATE"),
        calendar.hour_of(PICKUP).alias("TRIP_HOUR"),
        F.col(PICKUP_ZONE),
        F.coalesce(F.col(AIRPORT_FEE) > 0, F.lit(False)).alias("IS_AIRPORT"),
    ).agg(*aggs)


def _combine(units: Column, rest: Column) -> Column:
    base = units.cast("double") / F.lit(100.0)
    return F.when(rest.isNull(), base).otherwise(F.coalesce(base, F.lit(0.0)) + rest)


@dataclass(frozen=True)
class TripSource:
    """Keys and measures of trips, over silver rows or over the trip cube."""

    df: DataFrame
    rolled: bool = False

    @staticmethod
    def of(trips: DataFrame | TripSource) -> TripSource:
        return trips if isinstance(trips, TripSource) else TripSource(trips, False)

    @staticmethod
    def cube(silver: DataFrame) -> TripSource:
        return TripSource(trip_cube(silver), True)

    # Keys ---------------------------------------------------------------
    def date(self) -> Column:
        return F.col("TRIP_DATE") if self.rolled else calendar.trip_date(PICKUP)

    def hour(self) -> Column:
        return F.col("TRIP_HOUR") if self.rolled else calendar.hour_of(PICKUP)

    def day_name(self) -> Column:
        return calendar.day_name(self.date() if self.rolled else F.col(PICKUP))

    def dow(self) -> Column:
        return calendar.day_of_week(self.date() if self.rolled else F.col(PICKUP))

    def week(self) -> Column:
        return calendar.week_start(self.date() if self.rolled else F.col(PICKUP))

    def zone(self) -> Column:
        return F.col(PICKUP_ZONE)

    def airport(self) -> Column:
        """True for a trip with an airport fee > 0."""
        if self.rolled:
            return F.col("IS_AIRPORT")
        return F.coalesce(F.col(AIRPORT_FEE) > 0, F.lit(False))

    # Measures (aggregate expressions) -----------------------------------
    def trips(self, where: Column | None = None) -> Column:
        if self.rolled:
            n = F.col("_trips")
            summed = F.sum(n if where is None else F.when(where, n))
            return F.coalesce(summed, F.lit(0)).cast("long")
        return F.count(F.lit(1)) if where is None else F.count_if(where)

    def total(self, column: str, where: Column | None = None) -> Column:
        """Exact sum of a two-decimal measure; NULL when no value is present."""
        if not self.rolled:
            c = F.col(column)
            return exact_sum(c if where is None else F.when(where, c))
        s = _slug(column)

        def part(name: str) -> Column:
            c = F.col(f"_{name}_{s}")
            return F.sum(c if where is None else F.when(where, c))

        return _combine(part("u"), part("r"))

    def present(self, column: str) -> Column:
        """Number of non-NULL values of a measure."""
        if not self.rolled:
            return F.count(column)
        return F.coalesce(F.sum(f"_n_{_slug(column)}"), F.lit(0)).cast("long")

    def mean(self, column: str) -> Column:
        """Mean of the non-NULL values, from the exact sum."""
        n = self.present(column)
        return F.when(n > 0, self.total(column) / n.cast("double"))
