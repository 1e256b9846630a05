"""Demand and revenue volatility, and weekly revenue anomalies.

The per-day, per-hour and per-week series are small (one row per observed
calendar unit), and are built by partially aggregated ``groupBy`` over the
trips; only the tiny series is windowed. Series without a partition key
(the whole-fleet weekly band) run their window in one task by design: its
input has one row per observed week. Per-zone variants partition the
window by zone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelane.functions import coefficient_of_variation, exact_avg, volatility_level
from farelane.functions.stats import exact_stddev_samp
from farelane.operators.cleaning import SILVER_TRIPS_SQL
from farelane.operators.cube import TripSource
from farelane.schema import PICKUP_ZONE, TOTAL
from farelane.sqlref import level, xavg, xsum


def _spread(
    values: DataFrame, value: str, keys: Sequence[str], names: Sequence[str], money: bool
) -> DataFrame:
    """Mean, sample deviation, coefficient of variation and level of a series.

    Counts and two-decimal money are whole units, so mean and deviation are
    computed exactly and do not vary between runs.
    """
    mean = exact_avg(value) if money else F.avg(value)
    spread = exact_stddev_samp(value, scale=2 if money else 0)
    out = values.groupBy(*keys).agg(mean.alias(names[0]), spread.alias(names[1]))
    index = coefficient_of_variation(F.col(names[1]), F.col(names[0]))
    return out.withColumn(names[2], index).withColumn("VOLATILITY_LEVEL", volatility_level(F.col(names[2])))


_DEMAND = ("AVERAGE_TRIPS", "TRIP_DEMAND_VARIABILITY", "DEMAND_VOLATILITY_INDEX")
_REVENUE = ("AVERAGE_REVENUE_USD", "REVENUE_VARIABILITY", "REVENUE_VOLATILITY_INDEX")


def demand_volatility_daily(trips: DataFrame | TripSource) -> DataFrame:
    """Mean, sample deviation, coefficient of variation and level of daily trip counts."""
    src = TripSource.of(trips)
    daily = src.df.groupBy(src.date().alias("_d")).agg(src.trips().alias("_n"))
    return _spread(daily, "_n", [], _DEMAND, money=False)


def demand_volatility_hourly(trips: DataFrame | TripSource) -> DataFrame:
    """Per pickup hour of day: the daily-count spread over dates where that hour has trips."""
    src = TripSource.of(trips)
    counts = src.df.groupBy(src.date().alias("_d"), src.hour().alias("TRIP_HOUR")).agg(
        src.trips().alias("_n")
    )
    return _spread(counts, "_n", ["TRIP_HOUR"], _DEMAND, money=False)


def zone_demand_volatility_daily(trips: DataFrame | TripSource) -> DataFrame:
    """Per pickup zone: the daily-count spread over dates where the zone has trips."""
    src = TripSource.of(trips)
    counts = src.df.groupBy(src.zone().alias(PICKUP_ZONE), src.date().alias("_d")).agg(
        src.trips().alias("_n")
    )
    return _spread(counts, "_n", [PICKUP_ZONE], _DEMAND, money=False)


def revenue_volatility_daily(trips: DataFrame | TripSource) -> DataFrame:
    """Mean, sample deviation, coefficient of variation and level of daily revenue."""
    src = TripSource.of(trips)
    daily = src.df.groupBy(src.date().alias("_d")).agg(src.total(TOTAL).alias("_r"))
    return _spread(daily, "_r", [], _REVENUE, money=True)


def deviation_level(score: Column) -> Column:
    """'EXTREME' above 3, 'HIGH' above 2, 'MEDIUM' above 1, else 'NORMAL'."""
    return (
        F.when(score > 3, "EXTREME")
        .when(score > 2, "HIGH")
        .when(score > 1, "MEDIUM")
        .otherwise("NORMAL")
    )


def trailing_band(
    series: DataFrame,
    value: str,
    order: str,
    partition: Sequence[str] = (),
    weeks: int = 8,
    sigmas: float = 2.0,
) -> DataFrame:
    """Flag rows outside mean +/- sigmas x deviation of the preceding ``weeks`` rows.

    Rows, not calendar weeks: a gap in the series does not widen the band.
    The band is NULL with fewer than two preceding rows, and so is the flag.
    With zero spread any value other than the mean is an anomaly, while the
    score stays 0.
    """
    w = Window.partitionBy(*partition).orderBy(order) if partition else Window.orderBy(order)
    frame = w.rowsBetween(-weeks, -1)
    mean = F.avg(value).over(frame)
    spread = F.stddev_samp(value).over(frame)
    banded = series.withColumns(
        {
            "BASELINE_WEEKLY_REVENUE_MEAN_USD": mean,
            "BASELINE_WEEKLY_REVENUE_SPREAD_USD": spread,
        }
    )
    m = F.col("BASELINE_WEEKLY_REVENUE_MEAN_USD")
    s = F.col("BASELINE_WEEKLY_REVENUE_SPREAD_USD")
    low, high = m - F.lit(sigmas) * s, m + F.lit(sigmas) * s
    score = F.when(s.isNull() | (s == 0), F.lit(0.0)).otherwise(F.abs(F.col(value) - m) / s)
    v = F.col(value)
    return banded.withColumns(
        {
            "EXPECTED_WEEKLY_REVENUE_LOW_USD": low,
            "EXPECTED_WEEKLY_REVENUE_HIGH_USD": high,
            "WEEKLY_REVENUE_DEVIATION_SCORE": score,
            "IS_WEEKLY_REVENUE_ANOMALY": (v < low) | (v > high),
        }
    ).withColumn("DEVIATION_LEVEL", deviation_level(F.col("WEEKLY_REVENUE_DEVIATION_SCORE")))


_WEEKLY_COLUMNS = [
    "WEEK_START_DATE",
    "REVENUE_USD",
    "BASELINE_WEEKLY_REVENUE_MEAN_USD",
    "BASELINE_WEEKLY_REVENUE_SPREAD_USD",
    "EXPECTED_WEEKLY_REVENUE_LOW_USD",
    "EXPECTED_WEEKLY_REVENUE_HIGH_USD",
    "WEEKLY_REVENUE_DEVIATION_SCORE",
    "IS_WEEKLY_REVENUE_ANOMALY",
    "DEVIATION_LEVEL",
]


def revenue_volatility_weekly(
    trips: DataFrame | TripSource, weeks: int = 8, sigmas: float = 2.0
) -> DataFrame:
    """Weekly revenue (Monday-start weeks) flagged against a trailing 8-week, 2-sigma band."""
    src = TripSource.of(trips)
    weekly = src.df.groupBy(src.week().alias("WEEK_START_DATE")).agg(
        src.total(TOTAL).alias("REVENUE_USD")
    )
    banded = trailing_band(weekly, "REVENUE_USD", "WEEK_START_DATE", (), weeks, sigmas)
    return banded.select(*_WEEKLY_COLUMNS).orderBy("WEEK_START_DATE")


def zone_revenue_volatility_weekly(
    trips: DataFrame | TripSource, weeks: int = 8, sigmas: float = 2.0
) -> DataFrame:
    """The weekly revenue band computed separately for each pickup zone."""
    src = TripSource.of(trips)
    weekly = src.df.groupBy(
        src.zone().alias(PICKUP_ZONE), src.week().alias("WEEK_START_DATE")
    ).agg(src.total(TOTAL).alias("REVENUE_USD"))
    banded = trailing_band(weekly, "REVENUE_USD", "WEEK_START_DATE", (PICKUP_ZONE,), weeks, sigmas)
    return banded.select(PICKUP_ZONE, *_WEEKLY_COLUMNS)


# Reference SQL (DuckDB) over the raw ``trip_records`` view.
_SILVER = f"WITH silver AS ({SILVER_TRIPS_SQL})"
_DATE = "CAST(METER_ENGAGED_AT AS DATE)"


def _spread_sql(value: str, names: Sequence[str], keys: str = "") -> str:
    mean = xavg(value) if names is _REVENUE else f"avg({value})"
    sel = f"{keys}, " if keys else ""
    return f"""SELECT {sel}{mean} AS {names[0]}, stddev_samp({value}) AS {names[1]},
  stddev_samp({value}) / nullif({mean}, 0) AS {names[2]},
  {level(f"(stddev_samp({value}) / nullif({mean}, 0))")} AS VOLATILITY_LEVEL"""


DEMAND_VOLATILITY_DAILY_SQL = f"""{_SILVER}
{_spread_sql("n", _DEMAND)}
FROM (SELECT {_DATE} AS d, count(*) AS n FROM silver GROUP BY 1)
"""

DEMAND_VOLATILITY_HOURLY_SQL = f"""{_SILVER}
{_spread_sql("n", _DEMAND, "TRIP_HOUR")}
FROM (SELECT {_DATE} AS d, hour(METER_ENGAGED_AT)::INT AS TRIP_HOUR, count(*) AS n
      FROM silver GROUP BY 1, 2)
GROUP BY TRIP_HOUR
"""

ZONE_DEMAND_VOLATILITY_DAILY_SQL = f"""{_SILVER}
{_spread_sql("n", _DEMAND, "PICKUP_TAXI_ZONE_ID")}
FROM (SELECT PICKUP_TAXI_ZONE_ID, {_DATE} AS d, count(*) AS n FROM silver GROUP BY 1, 2)
GROUP BY PICKUP_TAXI_ZONE_ID
"""

REVENUE_VOLATILITY_DAILY_SQL = f"""{_SILVER}
{_spread_sql("r", _REVENUE)}
FROM (SELECT {_DATE} AS d, {xsum("TOTAL_CHARGE_AMOUNT_USD")} AS r FROM silver GROUP BY 1)
"""


def _weekly_sql(zone: bool) -> str:
    part = "PARTITION BY PICKUP_TAXI_ZONE_ID " if zone else ""
    key = "PICKUP_TAXI_ZONE_ID, " if zone else ""
    frame = f"OVER ({part}ORDER BY WEEK_START_DATE NULLS FIRST ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING)"
    return f"""{_SILVER},
weekly AS (
  SELECT {key}CAST(date_trunc('week', METER_ENGAGED_AT) AS DATE) AS WEEK_START_DATE,
    {xsum("TOTAL_CHARGE_AMOUNT_USD")} AS REVENUE_USD
  FROM silver GROUP BY ALL),
banded AS (
  SELECT *, avg(REVENUE_USD) {frame} AS m, stddev_samp(REVENUE_USD) {frame} AS s FROM weekly),
scored AS (
  SELECT *, m - 2 * s AS lo, m + 2 * s AS hi,
    CASE WHEN s IS NULL OR s = 0 THEN 0.0 ELSE abs(REVENUE_USD - m) / s END AS score
  FROM banded)
SELECT {key}WEEK_START_DATE, REVENUE_USD, m AS BASELINE_WEEKLY_REVENUE_MEAN_USD,
  s AS BASELINE_WEEKLY_REVENUE_SPREAD_USD, lo AS EXPECTED_WEEKLY_REVENUE_LOW_USD,
  hi AS EXPECTED_WEEKLY_REVENUE_HIGH_USD, score AS WEEKLY_REVENUE_DEVIATION_SCORE,
  (REVENUE_USD < lo) OR (REVENUE_USD > hi) AS IS_WEEKLY_REVENUE_ANOMALY,
  CASE WHEN score > 3 THEN 'EXTREME' WHEN score > 2 THEN 'HIGH' WHEN score > 1 THEN 'MEDIUM'
    ELSE 'NORMAL' END AS DEVIATION_LEVEL
FROM scored
"""


REVENUE_VOLATILITY_WEEKLY_SQL = _weekly_sql(zone=False)
ZONE_REVENUE_VOLATILITY_WEEKLY_SQL = _weekly_sql(zone=True)
