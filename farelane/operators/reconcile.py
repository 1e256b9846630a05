"""Match trips received over the live feed with the publisher's later records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelane.schema import CANONICAL_NAMES, RAW_COLUMNS

#: Columns that stay the same when a record is corrected.
IDENTIFYING = ["VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID"]


def reconciled_trips(feed: DataFrame, published: DataFrame) -> DataFrame:
    """One row per pair of a feed message and a published record, and per leftover of either side.

    Messages (each id once) and records that are equal in every trip column
    match one to one, lowest ids first. What is left pairs as corrected where
    vendor, times and zones are equal: messages by id with records by total
    amount. STATUS is MATCHED, CORRECTED, FEED_ONLY or PUBLISHED_ONLY. Both
    steps number the rows of each side within a group and bring equal numbers
    together, so nothing is joined and no pair is lost or doubled.
    """
    messages = feed.dropDuplicates(["message_id"]).select("message_id", *RAW_COLUMNS)
    sides = messages.unionByName(published.select(F.lit(None).cast("long").alias("message_id"), *RAW_COLUMNS))
    sides = sides.withColumn("_fed", F.col("message_id").isNotNull())
    alike = Window.partitionBy(*RAW_COLUMNS)
    numbered = sides.withColumns(
        {
            "_number": F.row_number().over(Window.partitionBy(*RAW_COLUMNS, "_fed").orderBy("message_id")),
            "_pairs": F.least(F.count_if("_fed").over(alike), F.count_if(~F.col("_fed")).over(alike)),
        }
    )
    exact = F.col("_number") <= F.col("_pairs")
    total = F.col("total_amount")
    columns = [*[F.col(c).alias(CANONICAL_NAMES[c]) for c in IDENTIFYING]]
    matched = numbered.where(exact & F.col("_fed")).select(F.lit("MATCHED").alias("STATUS"), "message_id", *columns, total.alias("FEED_TOTAL_USD"), total.alias("PUBLISHED_TOTAL_USD"))

    order = Window.partitionBy(*IDENTIFYING, "_fed").orderBy("message_id", total.asc_nulls_last())
    rest = numbered.where(~exact).select("message_id", "_fed", *IDENTIFYING, "total_amount", F.row_number().over(order).alias("_number"))
    paired = rest.groupBy(*IDENTIFYING, "_number").agg(
        F.max("message_id").alias("message_id"),
        F.max("_fed").alias("_in_feed"),
        F.max(~F.col("_fed")).alias("_in_published"),
        F.max(F.when(F.col("_fed"), total)).alias("FEED_TOTAL_USD"),
        F.max(F.when(~F.col("_fed"), total)).alias("PUBLISHED_TOTAL_USD"),
    )
    status = F.when(F.col("_in_feed") & F.col("_in_published"), "CORRECTED").when(F.col("_in_feed"), "FEED_ONLY").otherwise("PUBLISHED_ONLY")
    return matched.unionByName(paired.select(status.alias("STATUS"), "message_id", *columns, "FEED_TOTAL_USD", "PUBLISHED_TOTAL_USD"))


# Reference SQL (DuckDB) over the raw ``trip_feed`` and ``trip_feed_published`` views.
_ALL, _SOME = ", ".join(f'"{c}"' for c in RAW_COLUMNS), ", ".join(f'"{c}"' for c in IDENTIFYING)
_NAMED = ", ".join(f'"{c}" AS {CANONICAL_NAMES[c]}' for c in IDENTIFYING)


def _equal(columns: list[str]) -> str:
    return " AND ".join(f'f."{c}" IS NOT DISTINCT FROM p."{c}"' for c in columns)


FEED_RECONCILIATION_SQL = f"""WITH f AS (
  SELECT *, row_number() OVER (PARTITION BY {_ALL} ORDER BY message_id) AS n
  FROM (SELECT DISTINCT message_id, {_ALL} FROM trip_feed)),
p AS (SELECT {_ALL}, row_number() OVER (PARTITION BY {_ALL}) AS n FROM trip_feed_published),
f2 AS (
  SELECT f.* EXCLUDE (n), row_number() OVER (PARTITION BY {_SOME} ORDER BY message_id) AS n
  FROM f ANTI JOIN p ON f.n = p.n AND {_equal(RAW_COLUMNS)}),
p2 AS (
  SELECT p.* EXCLUDE (n), row_number() OVER (PARTITION BY {_SOME} ORDER BY total_amount) AS n
  FROM p ANTI JOIN f ON f.n = p.n AND {_equal(RAW_COLUMNS)}),
rest AS (
  SELECT CASE WHEN p.n IS NULL THEN 'FEED_ONLY' WHEN f.n IS NULL THEN 'PUBLISHED_ONLY' ELSE 'CORRECTED' END AS STATUS,
    message_id, {", ".join(f'CASE WHEN f.n IS NULL THEN p."{c}" ELSE f."{c}" END AS "{c}"' for c in IDENTIFYING)},
    f.total_amount AS FEED_TOTAL_USD, p.total_amount AS PUBLISHED_TOTAL_USD
  FROM f2 f FULL JOIN p2 p ON f.n = p.n AND {_equal(IDENTIFYING)})
SELECT 'MATCHED' AS STATUS, message_id, {_NAMED}, total_amount AS FEED_TOTAL_USD, total_amount AS PUBLISHED_TOTAL_USD
FROM f SEMI JOIN p ON f.n = p.n AND {_equal(RAW_COLUMNS)}
UNION ALL SELECT STATUS, message_id, {_NAMED}, FEED_TOTAL_USD, PUBLISHED_TOTAL_USD FROM rest
"""
