"""Advice for drivers: airport runs, where to wait, and idle time after drop-off."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelane.functions import day_of_week, epoch_micros, hour_of
from farelane.operators.cleaning import SILVER_TRIPS_SQL
from farelane.operators.cube import TripSource
from farelane.schema import (
    DROPOFF,
    DROPOFF_ZONE,
    DURATION,
    PICKUP,
    PICKUP_ZONE,
    TIP,
    TOTAL,
)
from farelane.sqlref import dow, xavg, xsum

# Advantage ratios at which airport runs are pushed or discouraged.
FORCE_AIRPORT_AT = 1.30
AVOID_AIRPORT_AT = 0.90


def _per_hour(revenue: Column, minutes: Column) -> Column:
    """revenue / minutes x 60; NULL when minutes are NULL or 0."""
    return F.try_divide(revenue, F.when(minutes != 0, minutes)) * F.lit(60.0)


def airport_revenue_per_hour(trips: DataFrame | TripSource) -> DataFrame:
    """Airport versus city revenue per driving hour, by pickup hour and weekday.

    An airport trip has an airport fee > 0, every other trip is a city trip.
    Per class: revenue / summed non-NULL minutes x 60. Only slots with an
    airport trip are returned. One grouped aggregate with conditional sums
    covers both classes.
    """
    src = TripSource.of(trips)
    a = src.airport()
    c = ~a
    slots = src.df.groupBy(src.hour().alias("HOUR"), src.dow().alias("DAY_OF_WEEK")).agg(
        src.trips(where=a).alias("_air_trips"),
        src.total(TOTAL, where=a).alias("_air_rev"),
        src.total(DURATION, where=a).alias("_air_min"),
        src.total(TOTAL, where=c).alias("_city_rev"),
        src.total(DURATION, where=c).alias("_city_min"),
    )
    airport = _per_hour(F.col("_air_rev"), F.col("_air_min"))
    city = _per_hour(F.col("_city_rev"), F.col("_city_min"))
    rated = slots.where(F.col("_air_trips") > 0).select(
        "HOUR",
        "DAY_OF_WEEK",
        airport.alias("AIRPORT_REVENUE_USD_PER_HOUR"),
        city.alias("CITY_REVENUE_USD_PER_HOUR"),
    )
    ratio = F.try_divide(
        F.col("AIRPORT_REVENUE_USD_PER_HOUR"),
        F.when(F.col("CITY_REVENUE_USD_PER_HOUR") != 0, F.col("CITY_REVENUE_USD_PER_HOUR")),
    )
    rated = rated.withColumn("AIRPORT_ADVANTAGE_RATIO", ratio)
    r = F.col("AIRPORT_ADVANTAGE_RATIO")
    advice = (
        F.when(r >= FORCE_AIRPORT_AT, "FORCE_AIRPORT")
        .when(r <= AVOID_AIRPORT_AT, "AVOID_AIRPORT")
        .otherwise("NEUTRAL")
    )
    return rated.withColumn("RECOMMENDATION", advice)


# Minimum trips in a (zone, hour) cell before its earnings are trusted, and
# the next-hour change that triggers waiting or moving.
MIN_TRIPS_FOR_ESTIMATE = 30
WAIT_IF_NEXT_ABOVE = 1.10
MOVE_IF_NEXT_BELOW = 0.90


def driver_cheat_sheet(
    trips: DataFrame | TripSource, min_trips: int = MIN_TRIPS_FOR_ESTIMATE
) -> DataFrame:
    """Zones ranked within each pickup hour by expected earnings, with advice.

    ZONE_EARNING_SCORE = trips x (mean revenue + mean tip); it becomes
    EXPECTED_EARNINGS_PER_HOUR_USD when the cell has at least ``min_trips``
    trips. Zones are ranked within the hour (percent rank, NULLs first and
    counted), and compared with the same zone's next observed hour (no wrap
    from 23 to 0). Windows run over the aggregated cells only: at most one
    row per (zone, hour).
    """
    src = TripSource.of(trips)
    cells = src.df.groupBy(
        src.zone().alias(PICKUP_ZONE), src.hour().alias("PICKUP_HOUR_OF_DAY")
    ).agg(
        src.trips().alias("TRIP_REQUEST_COUNT"),
        src.mean(TOTAL).alias("AVERAGE_TRIP_REVENUE_USD"),
        src.mean(TIP).alias("AVERAGE_TIP_USD"),
    )
    score = F.col("TRIP_REQUEST_COUNT") * (
        F.col("AVERAGE_TRIP_REVENUE_USD") + F.col("AVERAGE_TIP_USD")
    )
    cells = cells.withColumn("ZONE_EARNING_SCORE", score).withColumn(
        "EXPECTED_EARNINGS_PER_HOUR_USD",
        F.when(F.col("TRIP_REQUEST_COUNT") >= min_trips, F.col("ZONE_EARNING_SCORE")),
    )
    expected = F.col("EXPECTED_EARNINGS_PER_HOUR_USD")
    by_hour = Window.partitionBy("PICKUP_HOUR_OF_DAY").orderBy(expected.asc_nulls_first())
    by_zone = Window.partitionBy(PICKUP_ZONE).orderBy(F.col("PICKUP_HOUR_OF_DAY").asc_nulls_first())
    ranked = cells.withColumns(
        {
            "ZONE_EARNING_PERCENTILE": F.percent_rank().over(by_hour),
            "NEXT_HOUR_EXPECTED_EARNINGS": F.lead(expected).over(by_zone),
        }
    )
    nxt = F.col("NEXT_HOUR_EXPECTED_EARNINGS")
    advice = (
        F.when(nxt > expected * WAIT_IF_NEXT_ABOVE, "WAIT_15_MIN")
        .when(nxt < expected * MOVE_IF_NEXT_BELOW, "MOVE_NOW")
        .otherwise("NEUTRAL")
    )
    return ranked.select(
        PICKUP_ZONE,
        "PICKUP_HOUR_OF_DAY",
        "TRIP_REQUEST_COUNT",
        "AVERAGE_TRIP_REVENUE_USD",
        "AVERAGE_TIP_USD",
        "ZONE_EARNING_SCORE",
        "EXPECTED_EARNINGS_PER_HOUR_USD",
        "ZONE_EARNING_PERCENTILE",
        (F.col("ZONE_EARNING_PERCENTILE") * 100).alias("ZONE_SCORE_0_100"),
        "NEXT_HOUR_EXPECTED_EARNINGS",
        advice.alias("TIME_ACTION_RECOMMENDATION"),
    )


# Idle gaps longer than this are not a pickup wait.
MAX_IDLE_MINUTES = 30
FAST_PICKUP_MINUTES = 5


_MAX_SLICE_SECONDS = 1800


def next_pickup_gaps(silver: DataFrame, slice_seconds: int = 600) -> DataFrame:
    """Idle seconds from each drop-off to the next pickup among trips ending alike.

    Trips are grouped by (drop-off zone, drop-off hour, drop-off weekday) and
    ordered by pickup, drop-off, then pickup zone; each trip's gap is the
    next trip's pickup minus its own drop-off, in whole epoch seconds.

    Returns DROP_OFF_TAXI_ZONE_ID, PICKUP_TAXI_ZONE_ID (of the current trip),
    HOUR, DOW, _gap_s and _n, the number of trips having that gap (NULL gap:
    no successor). Three steps keep every task small:

    * Copies: trips equal in every ordering field are collapsed first, with
      a count, by a partially aggregated ``groupBy`` (so even a trip stored a
      huge number of times costs one row per map task). Of ``k`` copies,
      ``k - 1`` are followed by a copy, a gap of pickup minus drop-off.
    * Slices: a busy group can hold a large share of all trips, so each group
      is cut into slices of ``slice_seconds`` of pickup time and the window
      runs per (group, slice).
    * Boundaries: only the last trip of a slice lacks a successor there; it
      is the first trip of the group's next non-empty slice. A window over the
      slices' first pickups finds it, and it joins the slice as a closing row
      behind all trips, so that one pass over the trips gives every gap.
    """
    if not 0 < slice_seconds <= _MAX_SLICE_SECONDS:
        raise ValueError(f"slice_seconds must be in 1..{_MAX_SLICE_SECONDS}")
    group = [DROPOFF_ZONE, "HOUR", "DOW"]
    copies = silver.groupBy(
        F.col(DROPOFF_ZONE),
        hour_of(DROPOFF).alias("HOUR"),
        day_of_week(DROPOFF).alias("DOW"),
        F.col(PICKUP).alias("_p"),
        F.col(DROPOFF).alias("_d"),
        F.col(PICKUP_ZONE),
    ).agg(F.count(F.lit(1)).alias("_copies"))
    slice_us = slice_seconds * 1_000_000
    p_us = epoch_micros("_p")
    slice_id = F.floor(p_us / F.lit(slice_us))
    trips = copies.select(
        *group,
        PICKUP_ZONE,
        "_copies",
        F.unix_timestamp("_p").alias("_p_s"),
        F.unix_timestamp("_d").alias("_d_s"),
        "_p",
        "_d",
        F.floor(epoch_micros("_p") / F.lit(slice_us)).alias("_slice"),
    )
    # The filter is always true. It keeps all columns of the grouping above in
    # use, so that both branches read the same ones and share it.
    firsts = trips.where(F.col("_copies") > 0).groupBy(*group, "_slice").agg(F.min("_p_s").alias("_first_p_s"))
    across = Window.partitionBy(*group).orderBy(F.col("_slice").asc_nulls_first())
    closing = firsts.select(*group, "_slice", F.lead("_first_p_s").over(across).alias("_p_s"), F.lit(True).alias("_closing"))
    rows = trips.withColumn("_closing", F.lit(False)).unionByName(closing, allowMissingColumns=True)
    order = ["_closing", *(F.col(c).asc_nulls_first() for c in ("_p", "_d", PICKUP_ZONE))]
    in_slice = Window.partitionBy(*group, "_slice").orderBy(*order)
    with_next = rows.withColumns({"_next_p_s": F.lead("_p_s").over(in_slice), "_last": F.lead("_closing").over(in_slice)})
    twin = F.struct(
        (F.col("_p_s") - F.col("_d_s")).alias("_gap_s"), (F.col("_copies") - 1).alias("_n")
    )
    following = F.struct(
        (F.col("_next_p_s") - F.col("_d_s")).alias("_gap_s"), F.lit(1).cast("long").alias("_n")
    )
    gaps = F.array(
        F.when(F.col("_copies") > 1, twin),
        F.when(F.col("_next_p_s").isNotNull() | F.col("_last"), following),
    )
    return with_next.where(~F.col("_closing")).select(*group, PICKUP_ZONE, F.inline(gaps)).where(F.col("_n").isNotNull())


def next_pickup_recommendation(silver: DataFrame, slice_seconds: int = 600) -> DataFrame:
    """Idle minutes between a drop-off and the next pickup, per zone pair and slot.

    Gaps outside [0, 30] minutes, or without a successor, are dropped.
    AVG_IDLE_MIN is the mean gap, OBS the number of gaps, FAST_PICKUP_MIN
    the 25th percentile (the ceil(0.25 x OBS)-th smallest gap) and
    PICKUP_PROB_5MIN a 0/1 flag: 1 when that percentile is at most 5
    minutes. The successor need not start in the drop-off zone.

    Kept gaps are whole seconds in 0..1800, so the percentile is exact: gaps
    are counted per (group, gap) in a partially aggregated histogram of at
    most 1801 rows per group, and a window over each group's histogram
    finds the rank. No group's gaps are ever gathered in one place.
    """
    keys = [DROPOFF_ZONE, PICKUP_ZONE, "HOUR", "DOW"]
    histogram = (
        next_pickup_gaps(silver, slice_seconds)
        .where(F.col("_gap_s").between(0, MAX_IDLE_MINUTES * 60))
        .groupBy(*keys, "_gap_s")
        .agg(F.sum("_n").alias("_n"))
    )
    w = Window.partitionBy(*keys).orderBy("_gap_s")
    ranked = histogram.withColumns(
        {
            "_below_or_at": F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, 0)),
            "_total": F.sum("_n").over(Window.partitionBy(*keys)),
        }
    )
    rank = F.ceil(F.col("_total") * F.lit(0.25))
    out = ranked.groupBy(*keys).agg(
        (F.sum(F.col("_gap_s") * F.col("_n")) / F.sum("_n") / F.lit(60.0)).alias("AVG_IDLE_MIN"),
        (F.min(F.when(F.col("_below_or_at") >= rank, F.col("_gap_s"))) / F.lit(60.0)).alias(
            "FAST_PICKUP_MIN"
        ),
        F.sum("_n").cast("long").alias("OBS"),
    )
    return out.withColumn(
        "PICKUP_PROB_5MIN", (F.col("FAST_PICKUP_MIN") <= FAST_PICKUP_MINUTES).cast("int")
    )


# Reference SQL (DuckDB) over the raw ``trip_records`` view.
_SILVER = f"WITH silver AS ({SILVER_TRIPS_SQL})"
_AIR = "AIRPORT_PICKUP_FEE_AMOUNT_USD > 0"

AIRPORT_REVENUE_PER_HOUR_SQL = f"""{_SILVER},
slots AS (
  SELECT hour(METER_ENGAGED_AT)::INT AS HOUR, {dow("METER_ENGAGED_AT")} AS DAY_OF_WEEK,
    count(*) FILTER (WHERE {_AIR}) AS air_trips,
    {xsum(f"CASE WHEN {_AIR} THEN TOTAL_CHARGE_AMOUNT_USD END")} AS air_rev,
    {xsum(f"CASE WHEN {_AIR} THEN TRIP_DURATION_IN_MINUTES END")} AS air_min,
    {xsum(f"CASE WHEN NOT ({_AIR}) THEN TOTAL_CHARGE_AMOUNT_USD END")} AS city_rev,
    {xsum(f"CASE WHEN NOT ({_AIR}) THEN TRIP_DURATION_IN_MINUTES END")} AS city_min
  FROM silver GROUP BY 1, 2),
rated AS (
  SELECT HOUR, DAY_OF_WEEK,
    air_rev / nullif(air_min, 0) * 60.0 AS AIRPORT_REVENUE_USD_PER_HOUR,
    city_rev / nullif(city_min, 0) * 60.0 AS CITY_REVENUE_USD_PER_HOUR
  FROM slots WHERE air_trips > 0)
SELECT *, AIRPORT_REVENUE_USD_PER_HOUR / nullif(CITY_REVENUE_USD_PER_HOUR, 0)
    AS AIRPORT_ADVANTAGE_RATIO,
  CASE WHEN AIRPORT_REVENUE_USD_PER_HOUR / nullif(CITY_REVENUE_USD_PER_HOUR, 0) >= 1.30
         THEN 'FORCE_AIRPORT'
       WHEN AIRPORT_REVENUE_USD_PER_HOUR / nullif(CITY_REVENUE_USD_PER_HOUR, 0) <= 0.90
         THEN 'AVOID_AIRPORT'
       ELSE 'NEUTRAL' END AS RECOMMENDATION
FROM rated
"""

DRIVER_CHEAT_SHEET_SQL = f"""{_SILVER},
cells AS (
  SELECT PICKUP_TAXI_ZONE_ID, hour(METER_ENGAGED_AT)::INT AS PICKUP_HOUR_OF_DAY,
    count(*) AS TRIP_REQUEST_COUNT,
    {xavg("TOTAL_CHARGE_AMOUNT_USD")} AS AVERAGE_TRIP_REVENUE_USD,
    {xavg("TIP_AMOUNT_USD")} AS AVERAGE_TIP_USD
  FROM silver GROUP BY 1, 2),
scored AS (
  SELECT *, TRIP_REQUEST_COUNT * (AVERAGE_TRIP_REVENUE_USD + AVERAGE_TIP_USD) AS ZONE_EARNING_SCORE
  FROM cells),
expected AS (
  SELECT *, CASE WHEN TRIP_REQUEST_COUNT >= 30 THEN ZONE_EARNING_SCORE END
    AS EXPECTED_EARNINGS_PER_HOUR_USD
  FROM scored),
ranked AS (
  SELECT *,
    percent_rank() OVER (PARTITION BY PICKUP_HOUR_OF_DAY
      ORDER BY EXPECTED_EARNINGS_PER_HOUR_USD NULLS FIRST) AS ZONE_EARNING_PERCENTILE,
    lead(EXPECTED_EARNINGS_PER_HOUR_USD) OVER (PARTITION BY PICKUP_TAXI_ZONE_ID
      ORDER BY PICKUP_HOUR_OF_DAY NULLS FIRST) AS NEXT_HOUR_EXPECTED_EARNINGS
  FROM expected)
SELECT PICKUP_TAXI_ZONE_ID, PICKUP_HOUR_OF_DAY, TRIP_REQUEST_COUNT, AVERAGE_TRIP_REVENUE_USD,
  AVERAGE_TIP_USD, ZONE_EARNING_SCORE, EXPECTED_EARNINGS_PER_HOUR_USD, ZONE_EARNING_PERCENTILE,
  ZONE_EARNING_PERCENTILE * 100 AS ZONE_SCORE_0_100, NEXT_HOUR_EXPECTED_EARNINGS,
  CASE WHEN NEXT_HOUR_EXPECTED_EARNINGS > EXPECTED_EARNINGS_PER_HOUR_USD * 1.10 THEN 'WAIT_15_MIN'
       WHEN NEXT_HOUR_EXPECTED_EARNINGS < EXPECTED_EARNINGS_PER_HOUR_USD * 0.90 THEN 'MOVE_NOW'
       ELSE 'NEUTRAL' END AS TIME_ACTION_RECOMMENDATION
FROM ranked
"""

NEXT_PICKUP_RECOMMENDATION_SQL = f"""{_SILVER},
ordered AS (
  SELECT DROP_OFF_TAXI_ZONE_ID, PICKUP_TAXI_ZONE_ID,
    hour(METER_DISENGAGED_AT)::INT AS HOUR, {dow("METER_DISENGAGED_AT")} AS DOW,
    epoch_us(METER_DISENGAGED_AT) // 1000000 AS d_s,
    lead(epoch_us(METER_ENGAGED_AT) // 1000000) OVER (
      PARTITION BY DROP_OFF_TAXI_ZONE_ID, hour(METER_DISENGAGED_AT), dayofweek(METER_DISENGAGED_AT)
      ORDER BY METER_ENGAGED_AT NULLS FIRST, METER_DISENGAGED_AT NULLS FIRST,
               PICKUP_TAXI_ZONE_ID NULLS FIRST) AS next_p_s
  FROM silver),
gaps AS (SELECT *, next_p_s - d_s AS gap FROM ordered WHERE next_p_s - d_s BETWEEN 0 AND 1800)
SELECT DROP_OFF_TAXI_ZONE_ID, PICKUP_TAXI_ZONE_ID, HOUR, DOW,
  sum(gap) / count(*) / 60.0 AS AVG_IDLE_MIN,
  quantile_disc(gap, 0.25) / 60.0 AS FAST_PICKUP_MIN,
  count(*) AS OBS,
  (quantile_disc(gap, 0.25) / 60.0 <= 5)::INT AS PICKUP_PROB_5MIN
FROM gaps GROUP BY 1, 2, 3, 4
"""
