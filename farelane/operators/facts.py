"""Fact marts: trips and revenue per day, hour, zone and weekday slot.

All calendar keys come from the wall-clock pickup time. Every mart is one
``groupBy().agg()`` whose partial aggregation runs before the shuffle, so a
hot key (one zone holding a large share of the rows) is collapsed map-side
and the shuffle carries at most one row per key and input partition.
Money, distance and duration are summed exactly (see
:mod:`farelane.functions.money`). Marts accept silver trips or a
:class:`~farelane.operators.cube.TripSource` over the trip cube, which
the gold job builds once for many marts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.functions import day_name, day_of_week, exact_avg, exact_sum, hour_of, is_weekend_name, trip_date
from farelane.operators.cleaning import SILVER_TRIPS_SQL
from farelane.operators.cube import TripSource
from farelane.schema import (
    DISTANCE,
    DROPOFF_ZONE,
    DURATION,
    FARE,
    PICKUP,
    PICKUP_ZONE,
    TIP,
    TOTAL,
)
from farelane.sqlref import dow, xavg, xsum


def trip_fact_daily(trips: DataFrame | TripSource) -> DataFrame:
    """Trips, revenue, mean charge and mean duration per pickup date.

    ``AVERAGE_FARE_USD`` is the mean of the *total* charge, not of the base
    fare; the name is kept for users of the existing reports. A NULL pickup
    forms its own group with ``IS_WEEKEND`` 0.
    """
    src = TripSource.of(trips)
    return (
        src.df.groupBy(src.date().alias("TRIP_DATE"))
        .agg(
            src.trips().alias("TOTAL_TRIPS"),
            src.total(TOTAL).alias("TOTAL_REVENUE_USD"),
            src.mean(TOTAL).alias("AVERAGE_FARE_USD"),
            src.mean(DURATION).alias("AVERAGE_DURATION_MINUTES"),
        )
        .withColumn("DAY_OF_WEEK", day_name("TRIP_DATE"))
        .select(
            "TRIP_DATE",
            "DAY_OF_WEEK",
            is_weekend_name("DAY_OF_WEEK").alias("IS_WEEKEND"),
            "TOTAL_TRIPS",
            "TOTAL_REVENUE_USD",
            "AVERAGE_FARE_USD",
            "AVERAGE_DURATION_MINUTES",
        )
    )


def trip_fact_hourly(trips: DataFrame | TripSource) -> DataFrame:
    """Trips, revenue and means per pickup date and hour, with the airport share.

    ``AIRPORT_TRIP_RATIO`` is the share of rows whose airport fee is > 0;
    missing fees were filled with 0 by cleaning, so they count as city trips.
    """
    src = TripSource.of(trips)
    return (
        src.df.groupBy(
            src.date().alias("TRIP_DATE"),
            src.hour().alias("TRIP_HOUR"),
        )
        .agg(
            src.trips().alias("TOTAL_TRIPS"),
            src.total(TOTAL).alias("TOTAL_REVENUE_USD"),
            src.mean(TOTAL).alias("AVERAGE_FARE_USD"),
            src.mean(DISTANCE).alias("AVERAGE_DISTANCE_MILES"),
            src.mean(DURATION).alias("AVERAGE_DURATION_MINUTES"),
            src.mean(TIP).alias("AVERAGE_TIP_USD"),
            src.trips(where=src.airport()).alias("_airport_trips"),
        )
        .withColumn("DAY_OF_WEEK", day_name("TRIP_DATE"))
        .select(
            "TRIP_DATE",
            "TRIP_HOUR",
            "DAY_OF_WEEK",
            is_weekend_name("DAY_OF_WEEK").alias("IS_WEEKEND"),
            "TOTAL_TRIPS",
            "TOTAL_REVENUE_USD",
            "AVERAGE_FARE_USD",
            "AVERAGE_DISTANCE_MILES",
            "AVERAGE_DURATION_MINUTES",
            "AVERAGE_TIP_USD",
            (F.col("_airport_trips") / F.col("TOTAL_TRIPS")).alias("AIRPORT_TRIP_RATIO"),
        )
    )


def zone_demand_hourly(trips: DataFrame | TripSource) -> DataFrame:
    """Trips, revenue and mean duration per pickup date, hour and pickup zone.

    Zone ids are kept as recorded, including the unknown (264), outside
    (265) and ids missing from any lookup; a NULL zone is its own group.
    """
    src = TripSource.of(trips)
    return src.df.groupBy(
        src.date().alias("TRIP_DATE"), src.hour().alias("TRIP_HOUR"), src.zone().alias(PICKUP_ZONE)
    ).agg(
        src.trips().alias("TOTAL_TRIPS"),
        src.total(TOTAL).alias("TOTAL_REVENUE_USD"),
        src.mean(DURATION).alias("AVERAGE_DURATION_MINUTES"),
    )


def fleet_supply_demand(trips: DataFrame | TripSource) -> DataFrame:
    """Trip count and revenue per (pickup hour, weekday 1 = Sunday), dates pooled.

    The name is historical: there is no supply measure, only demand.
    """
    src = TripSource.of(trips)
    return src.df.groupBy(src.hour().alias("HOUR"), src.dow().alias("DAY_OF_WEEK")).agg(
        src.trips().alias("TRIP_DEMAND"),
        src.total(TOTAL).alias("TOTAL_REV"),
    )


# Fixed uplifts of the shift-start scenarios: (first hour, last hour, factor).
SHIFT_AT_3PM = (15, 18, 1.15)
SHIFT_AT_6PM = (18, 21, 1.25)


def shift_change_uplift(trips: DataFrame | TripSource) -> DataFrame:
    """Trips and mean revenue per pickup hour with fixed shift-start uplifts.

    ``SHIFT_AT_3PM_GAIN`` is trips x 1.15 in hours 15-18 and
    ``SHIFT_AT_6PM_GAIN`` trips x 1.25 in hours 18-21, plain trips elsewhere;
    hour 18 gets both. ``AVERGE_REV`` keeps its historical spelling. This is
    a deterministic what-if over the trip table, not a simulation.
    """

    def gain(first: int, last: int, factor: float):
        n = F.col("TRIPS").cast("double")
        return F.when(F.col("HOUR").between(first, last), n * factor).otherwise(n)

    src = TripSource.of(trips)
    return (
        src.df.groupBy(src.hour().alias("HOUR"))
        .agg(src.trips().alias("TRIPS"), src.mean(TOTAL).alias("AVERGE_REV"))
        .select(
            "HOUR",
            "TRIPS",
            "AVERGE_REV",
            gain(*SHIFT_AT_3PM).alias("SHIFT_AT_3PM_GAIN"),
            gain(*SHIFT_AT_6PM).alias("SHIFT_AT_6PM_GAIN"),
        )
    )


def tip_profile(silver: DataFrame, accuracy: int = 20000) -> DataFrame:
    """Mean and upper-quartile tip-to-fare ratio per pickup zone, hour and weekday.

    Only trips with a positive base fare count. The ratio is a fraction over
    any payment method. ``HIGH_TIP_ZONE`` is a number (the approximate 75th
    percentile of the ratios), not a flag; ``percentile_approx`` keeps a
    bounded sketch per group, so a hot zone never gathers its rows in one
    place, and with the default accuracy it is exact for groups below 10,000
    rows. There are more groups than Spark keeps in its hash map for such
    sketches; ``spark.sql.objectHashAggregate.sortBased.fallbackThreshold``
    raises that limit where tasks have the memory.
    """
    ratios = silver.where(F.col(FARE) > 0).select(
        PICKUP_ZONE,
        hour_of(PICKUP).alias("HOUR"),
        day_of_week(PICKUP).alias("DOW"),
        (F.col(TIP) / F.col(FARE)).alias("_ratio"),
    )
    return ratios.groupBy(PICKUP_ZONE, "HOUR", "DOW").agg(
        F.avg("_ratio").alias("AVG_TIP_PCT"),
        F.percentile_approx("_ratio", 0.75, accuracy).alias("HIGH_TIP_ZONE"),
    )



# Payment method codes of the meter feed and their names.
PAYMENT_METHODS = {
    0: "unreconciled",
    1: "card",
    2: "cash",
    3: "no charge",
    4: "dispute",
    5: "unknown",
}


def payment_method_name(code: Column) -> Column:
    """Name of a payment method code; NULL for codes outside the list."""
    names = F.create_map(*[F.lit(x) for pair in PAYMENT_METHODS.items() for x in pair])
    return F.element_at(names, code.cast("int"))


def payment_mix_daily(silver: DataFrame) -> DataFrame:
    """Trips, revenue and tips per pickup date and payment method.

    Tips are recorded for card payments only, so TIPPED_TRIP_SHARE (trips
    with a tip > 0 over trips) shows how much of the tip picture each day's
    payment mix can reveal.
    """
    code = F.col("PAYMENT_METHOD_CODE")
    keyed = silver.select(
        trip_date(PICKUP).alias("TRIP_DATE"), "PAYMENT_METHOD_CODE", TOTAL, TIP
    )
    return (
        keyed.groupBy("TRIP_DATE", "PAYMENT_METHOD_CODE")
        .agg(
            F.count(F.lit(1)).alias("TOTAL_TRIPS"),
            exact_sum(TOTAL).alias("TOTAL_REVENUE_USD"),
            exact_sum(TIP).alias("TOTAL_TIP_USD"),
            F.count_if(F.col(TIP) > 0).alias("_tipped"),
        )
        .select(
            "TRIP_DATE",
            "PAYMENT_METHOD_CODE",
            payment_method_name(code).alias("PAYMENT_METHOD"),
            "TOTAL_TRIPS",
            "TOTAL_REVENUE_USD",
            "TOTAL_TIP_USD",
            (F.col("_tipped") / F.col("TOTAL_TRIPS")).alias("TIPPED_TRIP_SHARE"),
        )
    )


def zone_flow_matrix(silver: DataFrame) -> DataFrame:
    """Trips and means per (pickup zone, drop-off zone) pair, all dates pooled.

    The origin-destination matrix behind routing and pricing questions. A
    busy pair is collapsed by partial aggregation before the shuffle.
    """
    return silver.groupBy(PICKUP_ZONE, DROPOFF_ZONE).agg(
        F.count(F.lit(1)).alias("TRIPS"),
        exact_avg(DURATION).alias("AVERAGE_DURATION_MINUTES"),
        exact_avg(DISTANCE).alias("AVERAGE_DISTANCE_MILES"),
        exact_avg(TOTAL).alias("AVERAGE_TOTAL_USD"),
    )


# Payment code the meter feed uses for disputed trips.
DISPUTE_CODE = 4


def refund_dispute_daily(silver: DataFrame, by_zone: bool = False) -> DataFrame:
    """Refunds, disputes and zero fares per pickup date, as a revenue-quality check.

    REFUND_TRIPS have a negative total charge and REFUNDED_USD is their
    total, as a positive amount; DISPUTE_TRIPS have payment code 4;
    ZERO_FARE_TRIPS have a base fare of exactly 0. With ``by_zone`` the
    counts are kept per pickup zone as well, to find where disputes cluster.
    """
    refund = F.col(TOTAL) < 0
    keys = [PICKUP_ZONE, "TRIP_DATE"] if by_zone else ["TRIP_DATE"]
    return (
        silver.select(
            PICKUP_ZONE, trip_date(PICKUP).alias("TRIP_DATE"), TOTAL, FARE, "PAYMENT_METHOD_CODE"
        )
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("TOTAL_TRIPS"),
            F.count_if(refund).alias("REFUND_TRIPS"),
            F.coalesce(-exact_sum(F.when(refund, F.col(TOTAL))), F.lit(0.0)).alias("REFUNDED_USD"),
            F.count_if(F.col("PAYMENT_METHOD_CODE") == DISPUTE_CODE).alias("DISPUTE_TRIPS"),
            F.count_if(F.col(FARE) == 0).alias("ZERO_FARE_TRIPS"),
        )
    )


def zone_refund_dispute_daily(silver: DataFrame) -> DataFrame:
    """Refunds, disputes and zero fares per pickup zone and pickup date."""
    return refund_dispute_daily(silver, by_zone=True)


# Reference SQL (DuckDB) of each mart over the raw ``trip_records`` view.
_SILVER = f"WITH silver AS ({SILVER_TRIPS_SQL})"
_DATE = "CAST(METER_ENGAGED_AT AS DATE)"
_HOUR = "hour(METER_ENGAGED_AT)::INT"
_DAY = "strftime(METER_ENGAGED_AT, '%a')"

TRIP_FACT_DAILY_SQL = f"""{_SILVER}
SELECT {_DATE} AS TRIP_DATE, {_DAY} AS DAY_OF_WEEK,
  coalesce({_DAY} IN ('Sat', 'Sun'), false)::INT AS IS_WEEKEND,
  count(*) AS TOTAL_TRIPS,
  {xsum("TOTAL_CHARGE_AMOUNT_USD")} AS TOTAL_REVENUE_USD,
  {xavg("TOTAL_CHARGE_AMOUNT_USD")} AS AVERAGE_FARE_USD,
  {xavg("TRIP_DURATION_IN_MINUTES")} AS AVERAGE_DURATION_MINUTES
FROM silver GROUP BY 1, 2
"""

TRIP_FACT_HOURLY_SQL = f"""{_SILVER}
SELECT {_DATE} AS TRIP_DATE, {_HOUR} AS TRIP_HOUR, {_DAY} AS DAY_OF_WEEK,
  coalesce({_DAY} IN ('Sat', 'Sun'), false)::INT AS IS_WEEKEND,
  count(*) AS TOTAL_TRIPS,
  {xsum("TOTAL_CHARGE_AMOUNT_USD")} AS TOTAL_REVENUE_USD,
  {xavg("TOTAL_CHARGE_AMOUNT_USD")} AS AVERAGE_FARE_USD,
  {xavg("TRIP_DISTANCE_MILES")} AS AVERAGE_DISTANCE_MILES,
  {xavg("TRIP_DURATION_IN_MINUTES")} AS AVERAGE_DURATION_MINUTES,
  {xavg("TIP_AMOUNT_USD")} AS AVERAGE_TIP_USD,
  count(*) FILTER (WHERE AIRPORT_PICKUP_FEE_AMOUNT_USD > 0) / count(*) AS AIRPORT_TRIP_RATIO
FROM silver GROUP BY 1, 2, 3
"""

ZONE_DEMAND_HOURLY_SQL = f"""{_SILVER}
SELECT {_DATE} AS TRIP_DATE, {_HOUR} AS TRIP_HOUR, PICKUP_TAXI_ZONE_ID,
  count(*) AS TOTAL_TRIPS,
  {xsum("TOTAL_CHARGE_AMOUNT_USD")} AS TOTAL_REVENUE_USD,
  {xavg("TRIP_DURATION_IN_MINUTES")} AS AVERAGE_DURATION_MINUTES
FROM silver GROUP BY 1, 2, 3
"""

FLEET_SUPPLY_DEMAND_SQL = f"""{_SILVER}
SELECT {_HOUR} AS HOUR, {dow("METER_ENGAGED_AT")} AS DAY_OF_WEEK,
  count(*) AS TRIP_DEMAND, {xsum("TOTAL_CHARGE_AMOUNT_USD")} AS TOTAL_REV
FROM silver GROUP BY 1, 2
"""

SHIFT_CHANGE_UPLIFT_SQL = f"""{_SILVER}
SELECT HOUR, TRIPS, AVERGE_REV,
  CASE WHEN HOUR BETWEEN 15 AND 18 THEN TRIPS::DOUBLE * 1.15 ELSE TRIPS::DOUBLE END
    AS SHIFT_AT_3PM_GAIN,
  CASE WHEN HOUR BETWEEN 18 AND 21 THEN TRIPS::DOUBLE * 1.25 ELSE TRIPS::DOUBLE END
    AS SHIFT_AT_6PM_GAIN
FROM (SELECT {_HOUR} AS HOUR, count(*) AS TRIPS,
        {xavg("TOTAL_CHARGE_AMOUNT_USD")} AS AVERGE_REV
      FROM silver GROUP BY 1)
"""

TIP_PROFILE_SQL = f"""{_SILVER}
SELECT PICKUP_TAXI_ZONE_ID, {_HOUR} AS HOUR, {dow("METER_ENGAGED_AT")} AS DOW,
  avg(TIP_AMOUNT_USD / BASE_FARE_AMOUNT_USD) AS AVG_TIP_PCT,
  quantile_disc(TIP_AMOUNT_USD / BASE_FARE_AMOUNT_USD, 0.75) AS HIGH_TIP_ZONE
FROM silver WHERE BASE_FARE_AMOUNT_USD > 0 GROUP BY 1, 2, 3
"""

PAYMENT_MIX_DAILY_SQL = f"""{_SILVER}
SELECT {_DATE} AS TRIP_DATE, PAYMENT_METHOD_CODE,
  CASE PAYMENT_METHOD_CODE WHEN 0 THEN 'unreconciled' WHEN 1 THEN 'card' WHEN 2 THEN 'cash'
    WHEN 3 THEN 'no charge' WHEN 4 THEN 'dispute' WHEN 5 THEN 'unknown' END AS PAYMENT_METHOD,
  count(*) AS TOTAL_TRIPS,
  {xsum("TOTAL_CHARGE_AMOUNT_USD")} AS TOTAL_REVENUE_USD,
  {xsum("TIP_AMOUNT_USD")} AS TOTAL_TIP_USD,
  count(*) FILTER (WHERE TIP_AMOUNT_USD > 0) / count(*) AS TIPPED_TRIP_SHARE
FROM silver GROUP BY 1, 2
"""

ZONE_FLOW_MATRIX_SQL = f"""{_SILVER}
SELECT PICKUP_TAXI_ZONE_ID, DROP_OFF_TAXI_ZONE_ID, count(*) AS TRIPS,
  {xavg("TRIP_DURATION_IN_MINUTES")} AS AVERAGE_DURATION_MINUTES,
  {xavg("TRIP_DISTANCE_MILES")} AS AVERAGE_DISTANCE_MILES,
  {xavg("TOTAL_CHARGE_AMOUNT_USD")} AS AVERAGE_TOTAL_USD
FROM silver GROUP BY 1, 2
"""

REFUND_DISPUTE_DAILY_SQL = f"""{_SILVER}
SELECT {_DATE} AS TRIP_DATE, count(*) AS TOTAL_TRIPS,
  count(*) FILTER (WHERE TOTAL_CHARGE_AMOUNT_USD < 0) AS REFUND_TRIPS,
  coalesce(-{xsum("CASE WHEN TOTAL_CHARGE_AMOUNT_USD < 0 THEN TOTAL_CHARGE_AMOUNT_USD END")}, 0.0)
    AS REFUNDED_USD,
  count(*) FILTER (WHERE PAYMENT_METHOD_CODE = 4) AS DISPUTE_TRIPS,
  count(*) FILTER (WHERE BASE_FARE_AMOUNT_USD = 0) AS ZERO_FARE_TRIPS
FROM silver GROUP BY 1
"""

ZONE_REFUND_DISPUTE_DAILY_SQL = f"""{_SILVER}
SELECT PICKUP_TAXI_ZONE_ID, {_DATE} AS TRIP_DATE, count(*) AS TOTAL_TRIPS,
  count(*) FILTER (WHERE TOTAL_CHARGE_AMOUNT_USD < 0) AS REFUND_TRIPS,
  coalesce(-{xsum("CASE WHEN TOTAL_CHARGE_AMOUNT_USD < 0 THEN TOTAL_CHARGE_AMOUNT_USD END")}, 0.0)
    AS REFUNDED_USD,
  count(*) FILTER (WHERE PAYMENT_METHOD_CODE = 4) AS DISPUTE_TRIPS,
  count(*) FILTER (WHERE BASE_FARE_AMOUNT_USD = 0) AS ZERO_FARE_TRIPS
FROM silver GROUP BY 1, 2
"""
