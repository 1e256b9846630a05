"""Idle taxis: how long until the next trip starts where one ended, and how many a zone needs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelane.functions import day_of_week, epoch_micros, hour_of, trip_date
from farelane.schema import DROPOFF_ZONE

MINUTE = 60_000_000  # microseconds
LONGEST_WAIT = 30 * MINUTE
SOON = 5 * MINUTE

_ENDED = "tpep_dropoff_datetime > tpep_pickup_datetime"


def zone_pickup_wait(raw: DataFrame) -> DataFrame:
    """Time from a drop-off to the next pickup in its zone, by zone, hour and weekday of the drop-off.

    Drop-offs and pickups of a zone are put on one time line, cut into slices
    as long as the longest wait that counts, so that a busy zone is shared
    between tasks. The next pickup stands in a drop-off's own slice or is the
    first of the slice after it. Events at the same instant are summed first.
    """
    keys = {"_zone": F.col("DOLocationID"), "_at": epoch_micros("tpep_dropoff_datetime")}
    drops = raw.where(_ENDED).withColumns(keys).groupBy("_zone", "_at").agg(F.count("*").alias("_drops"))
    picks = raw.select(F.col("PULocationID").alias("_zone"), epoch_micros("tpep_pickup_datetime").alias("_at")).distinct()
    events = drops.withColumn("_pick", F.lit(None).cast("long")).unionByName(picks.select("_zone", "_at", F.lit(0).cast("long").alias("_drops"), F.col("_at").alias("_pick")))
    events = events.withColumn("_slice", F.floor(F.col("_at") / F.lit(LONGEST_WAIT)))
    firsts = events.where("_pick IS NOT NULL").groupBy("_zone", "_slice").agg(F.min("_pick").alias("_first"))
    firsts = firsts.select(F.col("_zone").alias("_next_zone"), (F.col("_slice") - 1).alias("_next_slice"), "_first")
    later = Window.partitionBy("_zone", "_slice").orderBy(F.desc("_at")).rangeBetween(Window.unboundedPreceding, 0)
    waits = events.withColumn("_pick", F.min("_pick").over(later)).where("_drops > 0")
    waits = waits.join(firsts, waits["_zone"].eqNullSafe(firsts["_next_zone"]) & (F.col("_slice") == F.col("_next_slice")), "left")
    wait = F.coalesce("_pick", "_first") - F.col("_at")
    at = F.timestamp_add("MICROSECOND", F.col("_at"), F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"))
    waits = waits.select(F.col("_zone").alias(DROPOFF_ZONE), hour_of(at).alias("HOUR"), day_of_week(at).alias("DOW"), "_drops", F.when(wait <= LONGEST_WAIT, wait).alias("_wait"))
    n, timed = F.col("_drops"), F.col("_wait").isNotNull()
    return (
        waits.groupBy(DROPOFF_ZONE, "HOUR", "DOW")
        .agg(
            F.sum(n).alias("DROP_OFFS"),
            F.coalesce(F.sum(F.when(timed, n)), F.lit(0)).alias("OBS"),
            F.sum(F.col("_wait") * n).alias("_total"),
            F.coalesce(F.sum(F.when(F.col("_wait") <= SOON, n)), F.lit(0)).alias("_soon"),
        )
        .select(
            DROPOFF_ZONE,
            "HOUR",
            "DOW",
            "DROP_OFFS",
            "OBS",
            (F.col("_total") / F.when(F.col("OBS") > 0, F.col("OBS")) / F.lit(float(MINUTE))).alias("AVG_IDLE_MIN"),
            (F.col("_soon") / F.col("DROP_OFFS")).alias("PICKUP_SHARE_5MIN"),
        )
    )


def zone_taxi_balance_daily(raw: DataFrame) -> DataFrame:
    """Taxis that must stand ready in a zone at midnight, and those left there at the end of the day.

    Arrivals and departures are summed per instant first, so the running
    balance of a zone and date has at most one row per instant.
    """
    sides = F.array(
        F.struct(F.col("PULocationID").alias("TAXI_ZONE_ID"), F.col("tpep_pickup_datetime").alias("_at"), F.lit(1).alias("_out")),
        F.struct(F.col("DOLocationID").alias("TAXI_ZONE_ID"), F.col("tpep_dropoff_datetime").alias("_at"), F.lit(0).alias("_out")),
    )
    events = raw.where(_ENDED).select(F.inline(sides)).groupBy("TAXI_ZONE_ID", "_at").agg(F.sum("_out").alias("_out"), F.count("*").alias("_all"))
    events = events.withColumn("TRIP_DATE", trip_date("_at"))
    so_far = Window.partitionBy("TRIP_DATE", "TAXI_ZONE_ID").orderBy("_at").rowsBetween(Window.unboundedPreceding, 0)
    short = events.withColumn("_short", F.sum(2 * F.col("_out") - F.col("_all")).over(so_far))
    needed = F.greatest(F.max("_short"), F.lit(0))
    days = short.groupBy("TRIP_DATE", "TAXI_ZONE_ID").agg(F.sum("_out").alias("PICKUPS"), F.sum(F.col("_all") - F.col("_out")).alias("DROP_OFFS"), needed.alias("TAXIS_NEEDED_AT_START"))
    return days.withColumn("TAXIS_LEFT_AT_END", F.col("TAXIS_NEEDED_AT_START") + F.col("DROP_OFFS") - F.col("PICKUPS"))


# Reference SQL (DuckDB) over the raw ``trip_records`` view.
ZONE_PICKUP_WAIT_SQL = """WITH drops AS (
  SELECT DOLocationID AS zone, tpep_dropoff_datetime AS moment FROM trip_records
  WHERE tpep_dropoff_datetime > tpep_pickup_datetime),
picks AS (SELECT DISTINCT PULocationID AS zone, tpep_pickup_datetime AS moment FROM trip_records),
waits AS (
  SELECT d.zone, d.moment, epoch_us(p.moment) - epoch_us(d.moment) AS wait
  FROM drops d ASOF LEFT JOIN picks p ON d.zone = p.zone AND d.moment <= p.moment)
SELECT zone AS DROP_OFF_TAXI_ZONE_ID, hour(moment)::INTEGER AS HOUR, (dayofweek(moment) + 1)::INTEGER AS DOW,
  count(*) AS DROP_OFFS, count(*) FILTER (WHERE wait <= 1800000000) AS OBS,
  avg(wait) FILTER (WHERE wait <= 1800000000) / 6e7 AS AVG_IDLE_MIN,
  count(*) FILTER (WHERE wait <= 300000000) / count(*) AS PICKUP_SHARE_5MIN
FROM waits GROUP BY ALL
"""

ZONE_TAXI_BALANCE_DAILY_SQL = """WITH trips AS (
  SELECT * FROM trip_records WHERE tpep_dropoff_datetime > tpep_pickup_datetime),
events AS (
  SELECT PULocationID AS zone, tpep_pickup_datetime AS moment, 1 AS gone FROM trips
  UNION ALL SELECT DOLocationID, tpep_dropoff_datetime, -1 FROM trips),
balance AS (
  SELECT *, sum(gone) OVER (PARTITION BY zone, moment::DATE ORDER BY moment, gone ROWS UNBOUNDED PRECEDING) AS short FROM events)
SELECT moment::DATE AS TRIP_DATE, zone AS TAXI_ZONE_ID, count(*) FILTER (WHERE gone = 1) AS PICKUPS,
  count(*) FILTER (WHERE gone = -1) AS DROP_OFFS, greatest(max(short), 0)::BIGINT AS TAXIS_NEEDED_AT_START,
  (greatest(max(short), 0) - sum(gone))::BIGINT AS TAXIS_LEFT_AT_END
FROM balance GROUP BY ALL
"""
