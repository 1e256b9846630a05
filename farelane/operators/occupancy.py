"""How many trips are under way at once, hour by hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelane.functions.calendar import epoch_micros

HOUR_MICROS = 3_600_000_000


def trips_in_progress_hourly(raw: DataFrame, pickup: str = "tpep_pickup_datetime", dropoff: str = "tpep_dropoff_datetime") -> DataFrame:
    """Peak and mean number of trips in progress per hour in which a trip begins.

    A trip counts from its pickup up to, but not including, its drop-off;
    trips without a later drop-off are left out. Each trip is a +1 and a -1
    on the time line, so a trip of any length costs two rows. Changes are
    summed per instant before they are sorted: the running count inside an
    hour is a window over that hour alone, and only one row per hour goes
    through the running total that carries trips on into later hours.
    """
    begin, end = epoch_micros(pickup), epoch_micros(dropoff)
    changes = F.array(
        F.struct(begin.alias("_at"), F.lit(1).alias("_change"), F.lit(1).alias("_begun")),
        F.struct(end.alias("_at"), F.lit(-1).alias("_change"), F.lit(0).alias("_begun")),
    )
    instants = (
        raw.where(F.col(dropoff) > F.col(pickup))
        .select(F.inline(changes))
        .groupBy("_at")
        .agg(F.sum("_change").alias("_change"), F.sum("_begun").alias("_begun"))
        .withColumn("_hour", F.expr(f"(_at - pmod(_at, {HOUR_MICROS})) div {HOUR_MICROS}"))
        .withColumn("_offset", F.col("_at") - F.col("_hour") * HOUR_MICROS)
    )
    in_hour = Window.partitionBy("_hour").orderBy("_at")
    hours = (
        instants.withColumn("_running", F.sum("_change").over(in_hour))
        .groupBy("_hour")
        .agg(
            F.sum("_change").alias("_change"),
            F.sum("_begun").alias("_begun"),
            F.max("_running").alias("_highest"),
            F.min("_offset").alias("_first"),
            F.sum(F.col("_change") * (HOUR_MICROS - F.col("_offset"))).alias("_micros"),
        )
    )
    earlier = Window.orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = F.coalesce(F.sum("_change").over(earlier), F.lit(0))
    # Trips carried in count at the hour's start unless something changes at that very instant.
    highest = F.when(F.col("_first") > 0, F.greatest("_highest", F.lit(0))).otherwise(F.col("_highest"))
    return (
        hours.withColumn("_carried", carried)
        .where(F.col("_begun") > 0)
        .select(
            F.date_from_unix_date(F.floor(F.col("_hour") / 24).cast("int")).alias("TRIP_DATE"),
            F.pmod("_hour", F.lit(24)).cast("int").alias("TRIP_HOUR"),
            (F.col("_carried") + highest).alias("PEAK_TRIPS_IN_PROGRESS"),
            (F.col("_carried") + F.col("_micros") / F.lit(float(HOUR_MICROS))).alias("MEAN_TRIPS_IN_PROGRESS"),
        )
    )


# Reference SQL (DuckDB) over the raw ``trip_records`` view: every hour is compared with every trip.
# The number in progress can only rise when a trip begins, so the peak is at the hour's start or at a pickup.
TRIPS_IN_PROGRESS_HOURLY_SQL = """
WITH trips AS (
  SELECT tpep_pickup_datetime AS b, tpep_dropoff_datetime AS e FROM trip_records
  WHERE tpep_dropoff_datetime > tpep_pickup_datetime),
hours AS (SELECT DISTINCT date_trunc('hour', b) AS h FROM trips),
moments AS (SELECT h, h AS t FROM hours UNION SELECT date_trunc('hour', b), b FROM trips),
peaks AS (
  SELECT h, max(n) AS peak FROM (
    SELECT m.h, m.t, count(*) AS n FROM moments m JOIN trips ON b <= m.t AND e > m.t GROUP BY 1, 2)
  GROUP BY 1),
means AS (
  SELECT h, sum(epoch_us(least(e, h + INTERVAL 1 HOUR)) - epoch_us(greatest(b, h))) / 3.6e9 AS mean
  FROM hours JOIN trips ON b < h + INTERVAL 1 HOUR AND e > h GROUP BY 1)
SELECT h::DATE AS TRIP_DATE, hour(h)::INTEGER AS TRIP_HOUR, peak AS PEAK_TRIPS_IN_PROGRESS,
  mean::DOUBLE AS MEAN_TRIPS_IN_PROGRESS
FROM peaks JOIN means USING (h)
"""
