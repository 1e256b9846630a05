"""Daily revenue features for the next-day revenue-drop model.

The trips are first reduced to one row per observed pickup date (per zone
for the zone variant) by a partially aggregated ``groupBy``; lags, trailing
windows and the volatility threshold then run over that small series.
Lags and frames count rows (observed dates), not calendar days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelane.functions import day_of_week, is_weekend_day
from farelane.operators.cleaning import SILVER_TRIPS_SQL
from farelane.operators.cube import TripSource
from farelane.schema import PICKUP_ZONE, TOTAL
from farelane.sqlref import dow, xsum

FEATURE_COLUMNS = [
    "TRIP_DATE",
    "DAILY_REVENUE_USD",
    "TRIP_COUNT",
    "DAY_OF_WEEK",
    "IS_WEEKEND",
    "REV_LAG_1",
    "REV_LAG_7",
    "DELTA_1",
    "DELTA_PCT_1",
    "ROLLING_MEAN_7",
    "ROLLING_STD_7",
    "REVENUE_DROP_10P",
    "BELOW_ROLLING_MEAN",
    "HIGH_VOLATILITY",
]

# A drop of more than this share from the day before counts as a drop.
DROP_SHARE = -0.10
TRAILING_DAYS = 7
VOLATILITY_QUANTILE = 0.75


def revenue_features(
    daily: DataFrame,
    partition: Sequence[str] = (),
    threshold: float | None = None,
    accuracy: int = 10000,
) -> DataFrame:
    """Lags, trailing statistics and signals over a daily revenue series.

    ``daily`` holds TRIP_DATE, DAILY_REVENUE_USD and TRIP_COUNT (plus the
    ``partition`` columns). HIGH_VOLATILITY compares ROLLING_STD_7 with
    ``threshold`` or, by default, with the 75th percentile of all non-NULL
    ROLLING_STD_7 of the series, taken before the first rows are dropped
    (so the default looks ahead; pass a threshold to avoid that). Finally
    rows without a 7th lag are dropped and NULL numbers become 0.
    """
    order = F.col("TRIP_DATE").asc_nulls_first()
    w = Window.partitionBy(*partition).orderBy(order) if partition else Window.orderBy(order)
    trailing = w.rowsBetween(-TRAILING_DAYS, -1)
    whole = Window.partitionBy(*partition) if partition else Window.partitionBy()
    rev = F.col("DAILY_REVENUE_USD")
    out = daily.withColumns(
        {
            "DAY_OF_WEEK": day_of_week("TRIP_DATE"),
            "REV_LAG_1": F.lag(rev, 1).over(w),
            "REV_LAG_7": F.lag(rev, TRAILING_DAYS).over(w),
            "ROLLING_MEAN_7": F.avg(rev).over(trailing),
            "ROLLING_STD_7": F.stddev_samp(rev).over(trailing),
        }
    )
    lag1 = F.col("REV_LAG_1")
    out = out.withColumns(
        {
            "IS_WEEKEND": is_weekend_day("DAY_OF_WEEK"),
            "DELTA_1": rev - lag1,
            "DELTA_PCT_1": F.coalesce(
                F.try_divide(rev - lag1, F.when(lag1 != 0, lag1)), F.lit(0.0)
            ),
        }
    )
    if threshold is None:
        limit = F.percentile_approx("ROLLING_STD_7", VOLATILITY_QUANTILE, accuracy).over(whole)
    else:
        limit = F.lit(float(threshold))
    out = out.withColumns(
        {
            "REVENUE_DROP_10P": (F.col("DELTA_PCT_1") < DROP_SHARE).cast("int"),
            "BELOW_ROLLING_MEAN": (rev < F.col("ROLLING_MEAN_7")).cast("int"),
            "HIGH_VOLATILITY": (F.col("ROLLING_STD_7") > limit).cast("int"),
        }
    )
    numeric = [c for c in FEATURE_COLUMNS if c != "TRIP_DATE"]
    return (
        out.where(F.col("REV_LAG_7").isNotNull())
        .withColumns({c: F.coalesce(F.col(c), F.lit(0)) for c in numeric})
        .select(*partition, *FEATURE_COLUMNS)
    )


def daily_revenue(trips: DataFrame | TripSource, by_zone: bool = False) -> DataFrame:
    """Revenue and trips per wall-clock pickup date (and pickup zone)."""
    src = TripSource.of(trips)
    keys = [src.zone().alias(PICKUP_ZONE)] if by_zone else []
    return src.df.groupBy(*keys, src.date().alias("TRIP_DATE")).agg(
        src.total(TOTAL).alias("DAILY_REVENUE_USD"),
        src.trips().alias("TRIP_COUNT"),
    )


def daily_ml_features(trips: DataFrame | TripSource, threshold: float | None = None) -> DataFrame:
    """The daily feature table of the whole fleet, ordered by date."""
    return revenue_features(daily_revenue(trips), (), threshold).orderBy("TRIP_DATE")


def zone_daily_ml_features(trips: DataFrame | TripSource) -> DataFrame:
    """The daily feature table computed separately within each pickup zone."""
    return revenue_features(daily_revenue(trips, by_zone=True), [PICKUP_ZONE])


def _features_sql(zone: bool) -> str:
    part = "PARTITION BY PICKUP_TAXI_ZONE_ID " if zone else ""
    key = "PICKUP_TAXI_ZONE_ID, " if zone else ""
    w = f"({part}ORDER BY TRIP_DATE NULLS FIRST)"
    frame = f"({part}ORDER BY TRIP_DATE NULLS FIRST ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)"
    return f"""WITH silver AS ({SILVER_TRIPS_SQL}),
daily AS (
  SELECT {key}CAST(METER_ENGAGED_AT AS DATE) AS TRIP_DATE,
    {xsum("TOTAL_CHARGE_AMOUNT_USD")} AS DAILY_REVENUE_USD, count(*) AS TRIP_COUNT
  FROM silver GROUP BY ALL),
lagged AS (
  SELECT *, {dow("TRIP_DATE")} AS DAY_OF_WEEK,
    lag(DAILY_REVENUE_USD, 1) OVER {w} AS REV_LAG_1,
    lag(DAILY_REVENUE_USD, 7) OVER {w} AS REV_LAG_7,
    avg(DAILY_REVENUE_USD) OVER {frame} AS ROLLING_MEAN_7,
    stddev_samp(DAILY_REVENUE_USD) OVER {frame} AS ROLLING_STD_7
  FROM daily),
signals AS (
  SELECT *, coalesce(DAY_OF_WEEK IN (1, 7), false)::INT AS IS_WEEKEND,
    DAILY_REVENUE_USD - REV_LAG_1 AS DELTA_1,
    coalesce((DAILY_REVENUE_USD - REV_LAG_1) / nullif(REV_LAG_1, 0), 0.0) AS DELTA_PCT_1,
    quantile_disc(ROLLING_STD_7, 0.75) OVER ({part.strip()}) AS t
  FROM lagged)
SELECT {key}TRIP_DATE, DAILY_REVENUE_USD, TRIP_COUNT, DAY_OF_WEEK, IS_WEEKEND,
  coalesce(REV_LAG_1, 0) AS REV_LAG_1, REV_LAG_7, coalesce(DELTA_1, 0) AS DELTA_1, DELTA_PCT_1,
  coalesce(ROLLING_MEAN_7, 0) AS ROLLING_MEAN_7, coalesce(ROLLING_STD_7, 0) AS ROLLING_STD_7,
  (DELTA_PCT_1 < -0.10)::INT AS REVENUE_DROP_10P,
  coalesce((DAILY_REVENUE_USD < ROLLING_MEAN_7)::INT, 0) AS BELOW_ROLLING_MEAN,
  coalesce((ROLLING_STD_7 > t)::INT, 0) AS HIGH_VOLATILITY
FROM signals WHERE REV_LAG_7 IS NOT NULL
"""


# Reference SQL (DuckDB) over the raw ``trip_records`` view.
DAILY_ML_FEATURES_SQL = _features_sql(zone=False)
ZONE_DAILY_ML_FEATURES_SQL = _features_sql(zone=True)

REVENUE_DROP_LABEL_SQL = f"""WITH f AS ({DAILY_ML_FEATURES_SQL})
SELECT * FROM (
  SELECT *, (lead(DAILY_REVENUE_USD) OVER (ORDER BY TRIP_DATE) < 0.9 * ROLLING_MEAN_7)::INT AS TARGET
  FROM f)
WHERE TARGET IS NOT NULL
"""
