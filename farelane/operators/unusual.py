"""Hours in which a zone's demand leaves its usual range."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelane.functions.calendar import epoch_micros
from farelane.schema import PICKUP_ZONE

DAY, WEEK = 24, 168
#: Earlier days or weeks that an hour is compared with.
COMPARED = 8


def hour_number(ts: Column | str) -> Column:
    """Whole hours since 1970-01-01 00:00, wall clock."""
    micros = epoch_micros(ts)
    return F.floor(micros / F.lit(3_600_000_000)).cast("long")


def hour_start(hours: Column) -> Column:
    """The wall-clock time at which a numbered hour begins."""
    return F.timestamp_add("HOUR", hours, F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"))


def unusual_hours(demand: DataFrame, period: int) -> DataFrame:
    """Hours whose trips lie outside mean ± 2 sample standard deviations of COMPARED earlier ones.

    ``demand`` has PICKUP_TAXI_ZONE_ID, HOUR_NUMBER and TRIPS; hours without a
    row count as 0. An hour is compared with those 1 to COMPARED periods
    before it and is usual if all of them are 0. Returns those columns, the
    DIRECTION ('HIGH' or 'LOW') and EXPECTED (the sum of the hours compared
    with, COMPARED times their mean). The test is done in whole numbers, so it
    is exact. Only hours near one with trips can be unusual, so no calendar of
    all zones and hours is built.
    """
    hours = F.sequence("HOUR_NUMBER", F.col("HOUR_NUMBER") + COMPARED * period, F.lit(period).cast("long"))
    near = demand.where("TRIPS > 0").select(PICKUP_ZONE, F.explode(hours).alias("HOUR_NUMBER"), F.lit(0).cast("long").alias("TRIPS"))
    filled = demand.select(*near.columns).unionByName(near).groupBy(PICKUP_ZONE, "HOUR_NUMBER").agg(F.sum("TRIPS").alias("TRIPS"))
    slot = F.pmod("HOUR_NUMBER", F.lit(period))
    turns = filled.withColumns({"_slot": slot, "_turn": ((F.col("HOUR_NUMBER") - slot) / period).cast("long")})
    before = Window.partitionBy(PICKUP_ZONE, "_slot").orderBy("_turn").rangeBetween(-COMPARED, -1)
    compared = turns.withColumns({"EXPECTED": F.sum("TRIPS").over(before), "_squares": F.sum(F.col("TRIPS") * F.col("TRIPS")).over(before)})
    apart = COMPARED * F.col("TRIPS") - F.col("EXPECTED")
    spread = COMPARED * F.col("_squares") - F.col("EXPECTED") * F.col("EXPECTED")
    outside = (F.col("EXPECTED") > 0) & ((COMPARED - 1) * apart * apart > 4 * COMPARED * spread)
    direction = F.when(apart > 0, "HIGH").otherwise("LOW").alias("DIRECTION")
    return compared.where(outside).select(PICKUP_ZONE, "HOUR_NUMBER", "TRIPS", direction, "EXPECTED")


def zone_unusual_demand_runs(raw: DataFrame) -> DataFrame:
    """Runs of consecutive hours in which a zone had unusually many or few pickups.

    Hours are compared with the same hour and weekday of the eight weeks
    before. Hours in which no zone has a pickup (a gap in the data) end a run.
    """
    hour = hour_number("tpep_pickup_datetime")
    demand = raw.where("tpep_pickup_datetime IS NOT NULL").groupBy(F.col("PULocationID").alias(PICKUP_ZONE), hour.alias("HOUR_NUMBER")).agg(F.count("*").alias("TRIPS"))
    found = unusual_hours(demand, WEEK).join(demand.select("HOUR_NUMBER").distinct(), "HOUR_NUMBER", "left_semi")
    in_turn = Window.partitionBy(PICKUP_ZONE, "DIRECTION").orderBy("HOUR_NUMBER")
    runs = found.withColumn("_run", F.col("HOUR_NUMBER") - F.row_number().over(in_turn))
    farthest = F.struct(F.abs(COMPARED * F.col("TRIPS") - F.col("EXPECTED")), -F.col("HOUR_NUMBER"))
    return (
        runs.groupBy(PICKUP_ZONE, "DIRECTION", "_run")
        .agg(
            F.min("HOUR_NUMBER").alias("_first"),
            F.max("HOUR_NUMBER").alias("_last"),
            F.sum("TRIPS").alias("TRIPS"),
            (F.sum("EXPECTED") / F.lit(float(COMPARED))).alias("EXPECTED_TRIPS"),
            F.max_by("HOUR_NUMBER", farthest).alias("_peak"),
        )
        .select(
            PICKUP_ZONE,
            hour_start(F.col("_first")).alias("STARTS_AT"),
            hour_start(F.col("_last") + 1).alias("ENDS_AT"),
            "DIRECTION",
            "TRIPS",
            "EXPECTED_TRIPS",
            hour_start(F.col("_peak")).alias("PEAK_AT"),
        )
    )


# Reference SQL (DuckDB): every zone and hour of the calendar, compared with a self-join.
ZONE_UNUSUAL_DEMAND_RUNS_SQL = """WITH demand AS (
  SELECT PULocationID AS zone, date_trunc('hour', tpep_pickup_datetime) AS moment, count(*) AS n
  FROM trip_records GROUP BY ALL),
grid AS (
  SELECT zone, moment, coalesce(n, 0) AS n
  FROM (SELECT DISTINCT zone FROM demand) CROSS JOIN (SELECT DISTINCT moment FROM demand) LEFT JOIN demand USING (zone, moment)),
weeks AS (
  SELECT g.zone, g.moment, g.n, sum(d.n) AS s, sum(d.n * d.n) AS q
  FROM grid g JOIN demand d ON d.zone = g.zone AND d.moment BETWEEN g.moment - INTERVAL 56 DAY AND g.moment - INTERVAL 7 DAY
    AND dayofweek(d.moment) = dayofweek(g.moment) AND hour(d.moment) = hour(g.moment)
  GROUP BY ALL),
unusual AS (
  SELECT *, CASE WHEN n > s / 8 THEN 'HIGH' ELSE 'LOW' END AS direction
  FROM weeks WHERE 7 * (8 * n - s) * (8 * n - s) > 32 * (8 * q - s * s)),
runs AS (
  SELECT *, moment - to_hours(row_number() OVER (PARTITION BY zone, direction ORDER BY moment)) AS run FROM unusual)
SELECT zone AS PICKUP_TAXI_ZONE_ID, min(moment)::TIMESTAMP AS STARTS_AT, (max(moment) + INTERVAL 1 HOUR)::TIMESTAMP AS ENDS_AT,
  direction AS DIRECTION, sum(n)::BIGINT AS TRIPS, sum(s)::DOUBLE / 8 AS EXPECTED_TRIPS,
  arg_min(moment, (-abs(8 * n - s), moment))::TIMESTAMP AS PEAK_AT
FROM runs GROUP BY zone, direction, run
"""
