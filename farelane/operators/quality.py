"""Checks of the raw and silver rows that cleaning does not repair."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.functions.money import exact_sum
from farelane.operators.cleaning import SILVER_TRIPS_SQL
from farelane.schema import DISTANCE, DURATION, FARE, SILVER_COLUMNS

#: The parts that a trip's total charge should add up to, as the raw records name them.
CHARGE_PARTS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "Airport_fee",
    "cbd_congestion_fee",
)
#: Copies of one repeated trip that one task writes at most.
COPIES_PER_TASK = 100_000
#: Tasks that compare whole rows, for each partition of the input.
TASKS_PER_PARTITION = 16


def identical_rows(df: DataFrame, count: str) -> DataFrame:
    """Each distinct row once, with the number of its copies as ``count``.

    Nearly all trips differ, so counting them before the shuffle would hold
    every row of an input partition in memory and save nothing. Rows are
    shuffled first, into partitions that grow in number with the input and so
    stay small. Of a row's copies only one is held.
    """
    cols = [F.col(f"`{c}`") for c in df.columns]
    tasks = TASKS_PER_PARTITION * df.rdd.getNumPartitions()
    return df.repartition(tasks, *cols).groupBy(*cols).agg(F.count(F.lit(1)).alias(count))


def duplicate_trip_rows(df: DataFrame) -> DataFrame:
    """Distinct rows occurring at least twice, with OCCURRENCES.

    Rows are equal when every column is equal, NULL matching NULL.
    """
    return identical_rows(df, "OCCURRENCES").where(F.col("OCCURRENCES") > 1)


def silver_anomaly_summary(silver: DataFrame) -> DataFrame:
    """One row counting suspicious silver trips that cleaning keeps.

    ROWS, NONPOSITIVE_FARE_ROWS (fare <= 0), ZERO_DISTANCE_ROWS,
    NEGATIVE_DURATION_ROWS, NULL_DURATION_ROWS and REPEATED_ROWS (rows minus
    distinct rows). Identical rows share every flag, so all counts come from
    one grouping of identical rows followed by a global sum.
    """
    grouped = identical_rows(silver, "_n")

    def weighted(cond):
        return F.sum(F.when(cond, F.col("_n")).otherwise(F.lit(0)))

    out = grouped.agg(
        F.sum("_n").alias("ROWS"),
        weighted(F.col(FARE) <= 0).alias("NONPOSITIVE_FARE_ROWS"),
        weighted(F.col(DISTANCE) == 0).alias("ZERO_DISTANCE_ROWS"),
        weighted(F.col(DURATION) < 0).alias("NEGATIVE_DURATION_ROWS"),
        weighted(F.col(DURATION).isNull()).alias("NULL_DURATION_ROWS"),
        F.count(F.lit(1)).alias("_distinct"),
    )
    return out.select(
        F.coalesce(F.col("ROWS"), F.lit(0)).cast("long").alias("ROWS"),
        F.coalesce("NONPOSITIVE_FARE_ROWS", F.lit(0)).cast("long").alias("NONPOSITIVE_FARE_ROWS"),
        F.coalesce("ZERO_DISTANCE_ROWS", F.lit(0)).cast("long").alias("ZERO_DISTANCE_ROWS"),
        F.coalesce("NEGATIVE_DURATION_ROWS", F.lit(0)).cast("long").alias("NEGATIVE_DURATION_ROWS"),
        F.coalesce("NULL_DURATION_ROWS", F.lit(0)).cast("long").alias("NULL_DURATION_ROWS"),
        (F.coalesce(F.col("ROWS"), F.lit(0)) - F.col("_distinct")).cast("long").alias("REPEATED_ROWS"),
    )


def zone_reference_check(
    raw: DataFrame,
    zones: DataFrame,
    pickup: str = "PULocationID",
    dropoff: str = "DOLocationID",
) -> DataFrame:
    """Per zone id used by a trip: trips by role and whether the lookup knows it.

    LOCATION_ID, PICKUP_TRIPS, DROP_OFF_TRIPS, IN_LOOKUP and HAS_ZONE_NAME
    (a lookup row with that id has a non-NULL Zone). Each trip contributes
    two (id, role) pairs that are counted in one partially aggregated
    grouping; the per-id table is then joined to the lookup, both small.
    """
    roles = F.array(
        F.struct(F.col(pickup).alias("LOCATION_ID"), F.lit(1).alias("_p"), F.lit(0).alias("_d")),
        F.struct(F.col(dropoff).alias("LOCATION_ID"), F.lit(0).alias("_p"), F.lit(1).alias("_d")),
    )
    used = (
        raw.select(F.inline(roles))
        .where(F.col("LOCATION_ID").isNotNull())
        .groupBy("LOCATION_ID")
        .agg(F.sum("_p").cast("long").alias("PICKUP_TRIPS"), F.sum("_d").cast("long").alias("DROP_OFF_TRIPS"))
    )
    known = zones.groupBy(F.col("LocationID").alias("_id")).agg(
        F.max(F.col("Zone").isNotNull()).alias("_named")
    )
    return used.join(known, used["LOCATION_ID"] == known["_id"], "left").select(
        "LOCATION_ID",
        "PICKUP_TRIPS",
        "DROP_OFF_TRIPS",
        F.col("_id").isNotNull().alias("IN_LOOKUP"),
        F.coalesce(F.col("_named"), F.lit(False)).alias("HAS_ZONE_NAME"),
    )


def charge_reconciliation_daily(raw: DataFrame) -> DataFrame:
    """Per provider and pickup date, trips whose total differs from the sum of its parts.

    TRIPS, MISMATCHED_TRIPS, EXCESS_USD (totals above their parts) and
    SHORTFALL_USD (below them). A missing part counts 0 and gaps are whole
    cents. A gap that is no finite number is a mismatch without an amount.
    """
    parts = sum((F.coalesce(F.col(f"`{c}`"), F.lit(0.0)) for c in CHARGE_PARTS), F.lit(0.0))
    gap = F.col("total_amount") - parts
    cents = F.rint(gap * 100) / 100
    trips = raw.select(
        F.col("VendorID").alias("PROVIDER_VENDOR_ID"),
        F.to_date("tpep_pickup_datetime").alias("TRIP_DATE"),
        F.when(F.abs(gap) < 1e13, cents).otherwise(gap).alias("_gap"),
    )
    gap, finite = F.col("_gap"), F.abs("_gap") < float("inf")
    return trips.groupBy("PROVIDER_VENDOR_ID", "TRIP_DATE").agg(
        F.count(F.lit(1)).alias("TRIPS"),
        F.count(F.when(gap != 0, 1)).alias("MISMATCHED_TRIPS"),
        F.coalesce(exact_sum(F.when(finite & (gap > 0), gap)), F.lit(0.0)).alias("EXCESS_USD"),
        F.coalesce(exact_sum(F.when(finite & (gap < 0), -gap)), F.lit(0.0)).alias("SHORTFALL_USD"),
    )


def distinct_trips_with_faults(silver: DataFrame) -> DataFrame:
    """Each distinct silver row once, with FAULTS (a list, empty if none) and COPIES."""
    checks = {
        "NONPOSITIVE_FARE": F.col(FARE) <= 0,
        "ZERO_DISTANCE": F.col(DISTANCE) == 0,
        "NEGATIVE_DURATION": F.col(DURATION) < 0,
        "NULL_DURATION": F.col(DURATION).isNull(),
    }
    faults = F.array_compact(F.array(*[F.when(found, F.lit(name)) for name, found in checks.items()]))
    distinct = identical_rows(silver.select(*SILVER_COLUMNS), "COPIES")
    return distinct.select(*SILVER_COLUMNS, faults.alias("FAULTS"), "COPIES")


def accepted_trips(distinct: DataFrame) -> DataFrame:
    """Rows without a fault, from :func:`distinct_trips_with_faults`."""
    return distinct.where(F.size("FAULTS") == 0).drop("COPIES")


def quarantined_trips(distinct: DataFrame) -> DataFrame:
    """Rows with faults; of a repeated row, all copies but one are REPEATED.

    Copies are dealt out in blocks, so a row repeated very often is written
    by many tasks.
    """
    faulty = distinct.where(F.size("FAULTS") > 0).drop("COPIES")
    rest = F.col("COPIES") - 1 - F.col("_block") * COPIES_PER_TASK
    copies = (
        distinct.where(F.col("COPIES") > 1)
        .withColumn("_block", F.explode(F.expr(f"sequence(0, (COPIES - 2) div {COPIES_PER_TASK})")))
        .withColumn("_copies", F.least(rest, F.lit(COPIES_PER_TASK)).cast("int"))
        .repartition("_block", *SILVER_COLUMNS)
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
        .select(*SILVER_COLUMNS, F.array_append("FAULTS", F.lit("REPEATED")).alias("FAULTS"))
    )
    return faulty.unionByName(copies)


# Reference SQL (DuckDB) over the raw ``trip_records`` and ``taxi_zones`` views.
DUPLICATE_TRIP_ROWS_SQL = """
SELECT *, count(*) AS OCCURRENCES FROM trip_records GROUP BY ALL HAVING count(*) > 1
"""

SILVER_ANOMALY_SUMMARY_SQL = f"""WITH silver AS ({SILVER_TRIPS_SQL})
SELECT count(*) AS ROWS,
  count(*) FILTER (WHERE BASE_FARE_AMOUNT_USD <= 0) AS NONPOSITIVE_FARE_ROWS,
  count(*) FILTER (WHERE TRIP_DISTANCE_MILES = 0) AS ZERO_DISTANCE_ROWS,
  count(*) FILTER (WHERE TRIP_DURATION_IN_MINUTES < 0) AS NEGATIVE_DURATION_ROWS,
  count(*) FILTER (WHERE TRIP_DURATION_IN_MINUTES IS NULL) AS NULL_DURATION_ROWS,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM silver)) AS REPEATED_ROWS
FROM silver
"""

ZONE_REFERENCE_CHECK_SQL = """
WITH used AS (
  SELECT LOCATION_ID, sum(p)::BIGINT AS PICKUP_TRIPS, sum(d)::BIGINT AS DROP_OFF_TRIPS FROM (
    SELECT PULocationID AS LOCATION_ID, 1 AS p, 0 AS d FROM trip_records
    UNION ALL
    SELECT DOLocationID, 0, 1 FROM trip_records)
  WHERE LOCATION_ID IS NOT NULL GROUP BY 1),
known AS (SELECT LocationID, bool_or(Zone IS NOT NULL) AS named FROM taxi_zones GROUP BY 1)
SELECT LOCATION_ID, PICKUP_TRIPS, DROP_OFF_TRIPS, known.LocationID IS NOT NULL AS IN_LOOKUP,
  coalesce(known.named, false) AS HAS_ZONE_NAME
FROM used LEFT JOIN known ON used.LOCATION_ID = known.LocationID
"""

CHARGE_RECONCILIATION_DAILY_SQL = f"""
WITH gaps AS (
  SELECT VendorID, tpep_pickup_datetime::DATE AS d,
    round((total_amount - ({" + ".join(f"coalesce({c}, 0)" for c in CHARGE_PARTS)})) * 100) AS cents
  FROM trip_records)
SELECT VendorID AS PROVIDER_VENDOR_ID, d AS TRIP_DATE, count(*) AS TRIPS,
  count(*) FILTER (WHERE cents <> 0) AS MISMATCHED_TRIPS,
  coalesce(sum(cents) FILTER (WHERE cents > 0 AND isfinite(cents)), 0) / 100 AS EXCESS_USD,
  coalesce(-sum(cents) FILTER (WHERE cents < 0 AND isfinite(cents)), 0) / 100 AS SHORTFALL_USD
FROM gaps GROUP BY ALL
"""

TRIP_QUALITY_GATE_SQL = f"""WITH silver AS ({SILVER_TRIPS_SQL}),
numbered AS (SELECT *, row_number() OVER (PARTITION BY {", ".join(SILVER_COLUMNS)}) AS copy FROM silver)
SELECT {", ".join(SILVER_COLUMNS)}, list_filter([
  CASE WHEN BASE_FARE_AMOUNT_USD <= 0 THEN 'NONPOSITIVE_FARE' END,
  CASE WHEN TRIP_DISTANCE_MILES = 0 THEN 'ZERO_DISTANCE' END,
  CASE WHEN TRIP_DURATION_IN_MINUTES < 0 THEN 'NEGATIVE_DURATION' END,
  CASE WHEN TRIP_DURATION_IN_MINUTES IS NULL THEN 'NULL_DURATION' END,
  CASE WHEN copy > 1 THEN 'REPEATED' END], lambda fault: fault IS NOT NULL) AS FAULTS
FROM numbered
"""
