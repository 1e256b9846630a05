"""Keep the stored silver layer and the gold marts current without rebuilding them.

The silver layer starts as one part, written from raw trips. Feed trips are
added as further parts that carry their message ids, so a message that comes
again is recognised however the feed is cut into portions. When the publisher
has released a month, its records take the place of that month's feed trips.

Each layer notes the silver parts it was built from. What came or went since
then tells which pickup dates and which mart groups have to be computed again;
everything else stays as stored. A run that stops between two steps leaves
layers that are each consistent, and the next run goes on from there.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelane.functions import day_of_week, hour_of, trip_date
from farelane.operators import cleaning, facts, recommend
from farelane.operators.cube import TripSource
from farelane.plans import jobs
from farelane.schema import DROPOFF, DROPOFF_ZONE, PICKUP, PICKUP_ZONE, SILVER_COLUMNS, SILVER_SCHEMA
from farelane.sources.layers import (
    MAIN,
    Version,
    commit,
    current_version,
    new_version,
    read_table,
    write_part,
    write_tables,
)

#: Silver columns of trips that did not come from the raw table: the feed message, or the closed month.
ORIGIN_SCHEMA = T.StructType([*SILVER_SCHEMA, T.StructField("message_id", T.LongType()), T.StructField("CLOSED_MONTH", T.DateType())])

#: Marts whose rows depend on their own pickup date alone.
DATED_MARTS: dict[str, Callable[[TripSource], DataFrame]] = {
    "trip_fact_daily": facts.trip_fact_daily,
    "trip_fact_hourly": facts.trip_fact_hourly,
    "zone_demand_hourly": facts.zone_demand_hourly,
}
#: Marts that need trip rows, with the zone and the time whose hour and weekday make their groups.
GROUPED_MARTS: dict[str, tuple[Callable[[DataFrame], DataFrame], str, str]] = {
    "tip_profile": (facts.tip_profile, PICKUP_ZONE, PICKUP),
    "next_pickup_recommendation": (recommend.next_pickup_recommendation, DROPOFF_ZONE, DROPOFF),
}


def _month(ts: str) -> Column:
    return F.trunc(F.to_date(ts), "month")


def _originated(spark: SparkSession, silver_root: str) -> DataFrame:
    return read_table(spark, current_version(spark, silver_root).tables[MAIN], ORIGIN_SCHEMA)


def add_feed_trips(spark: SparkSession, feed: DataFrame, silver_root: str) -> None:
    """Clean feed messages that silver doesn't have yet and add each to it as one trip.

    Messages of a month whose published records silver has are left out, as
    are rows without a message id, which could not be recognised again.
    """
    silver = _originated(spark, silver_root)
    known = silver.where("message_id IS NOT NULL").select("message_id")
    new = feed.where("message_id IS NOT NULL").dropDuplicates(["message_id"]).join(known, "message_id", "left_anti")
    trips = cleaning.clean_trips(cleaning.canonical_rename(new)).select(*SILVER_COLUMNS, "message_id")
    closed = [row[0] for row in silver.select("CLOSED_MONTH").where("CLOSED_MONTH IS NOT NULL").distinct().collect()]
    trips = trips.where(~jobs.on_dates(_month(PICKUP), closed) | F.col(PICKUP).isNull())
    write_part(trips.withColumn("CLOSED_MONTH", F.lit(None).cast("date")), silver_root, current_version(spark, silver_root).tables[MAIN].parts)


def replace_closed_months(spark: SparkSession, published: DataFrame, silver_root: str) -> None:
    """Put published records in the place of the feed trips of their pickup months.

    The part written from raw trips stays. All later parts become one, which
    also keeps their number low.
    """
    months = [row[0] for row in published.select(_month("tpep_pickup_datetime")).distinct().collect()]
    if not months:
        return
    parts = current_version(spark, silver_root).tables[MAIN].parts
    records = cleaning.silver_from_raw(published).select(*SILVER_COLUMNS, F.lit(None).cast("long").alias("message_id"), _month(PICKUP).alias("CLOSED_MONTH"))
    if len(parts) > 1:
        added = spark.read.schema(ORIGIN_SCHEMA).parquet(*parts[:-1])
        records = added.where(~jobs.on_dates(_month(PICKUP), months)).unionByName(records)
    write_part(records, silver_root, parts[-1:])


def _alike(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    """Equal keys, NULL being equal to NULL."""
    return reduce(and_, [left[k].eqNullSafe(right[k]) for k in keys])


def refresh_gold(spark: SparkSession, silver_root: str, gold_root: str, parallelism: int = 4) -> Version:
    """Bring all gold marts up to date with silver.

    Marts by date are computed again for the dates of trips that came or went,
    tip and next-pickup marts for the groups of such trips, and the small
    marts over all dates from the trip cube. If silver was rebuilt since, so
    is gold; if nothing changed, nothing is written.
    """
    silver, gold = current_version(spark, silver_root).tables[MAIN], current_version(spark, gold_root)
    changed = jobs.changed_parts(silver.parts, gold.sources)
    if changed is None:
        return jobs.gold_job(spark, silver_root, gold_root, parallelism=parallelism).version
    if not changed:
        return gold
    trips = read_table(spark, silver, SILVER_SCHEMA)
    moved = spark.read.schema(SILVER_SCHEMA).parquet(*changed)
    dates = jobs.pickup_dates(moved)
    cube = jobs.trip_cube_layer(spark, silver, gold_root)
    marts = jobs.gold_marts(trips, cube)

    def stored(name: str) -> DataFrame:
        return read_table(spark, gold.tables[name], jobs.mart_schema(marts[name]))

    for name, build in DATED_MARTS.items():
        fresh = build(TripSource(cube.df.where(jobs.on_dates(F.col("TRIP_DATE"), dates)), rolled=True))
        marts[name] = fresh.unionByName(stored(name).where(~jobs.on_dates(F.col("TRIP_DATE"), dates)))
    keys = ["_zone", "_hour", "_dow"]
    for name, (build, zone, time) in GROUPED_MARTS.items():
        group = {"_zone": F.col(zone), "_hour": hour_of(time), "_dow": day_of_week(time)}
        touched = moved.withColumns(group).select(*keys).distinct()
        own, old = trips.withColumns(group), stored(name).withColumns({"_zone": F.col(zone), "_hour": F.col("HOUR"), "_dow": F.col("DOW")})
        fresh = build(own.join(touched, _alike(own, touched, keys), "left_semi").drop(*keys))
        marts[name] = fresh.unionByName(old.join(touched, _alike(old, touched, keys), "left_anti").drop(*keys))
    version = new_version(gold_root)
    specs = {name: jobs.mart_spec(df, jobs.MART_FORMATS[name]) for name, df in marts.items()}
    return commit(spark, gold_root, version, write_tables(gold_root, version, specs, parallelism), sources=silver.parts)


def _totals(spark: SparkSession, gold: Version, changes: DataFrame) -> DataFrame:
    """Per date of ``changes``, its columns and the date's trips and revenue in the daily facts."""
    written = gold.tables["trip_fact_daily"]
    schema = jobs.mart_schema(facts.trip_fact_daily(spark.createDataFrame([], SILVER_SCHEMA)))
    daily = read_table(spark, written, schema).select(F.col("TRIP_DATE").alias("_date"), "TOTAL_TRIPS", "TOTAL_REVENUE_USD")
    joined = changes.join(daily, changes["TRIP_DATE"].eqNullSafe(daily["_date"]), "left").drop("_date")
    return joined.withColumns(
        {
            "TOTAL_REVENUE_USD": F.when(F.col("TOTAL_TRIPS").isNull(), 0.0).otherwise(F.col("TOTAL_REVENUE_USD")),
            "TOTAL_TRIPS": F.coalesce("TOTAL_TRIPS", F.lit(0)),
        }
    ).select(*changes.columns, "TOTAL_TRIPS", "TOTAL_REVENUE_USD")


def incremental_refresh_job(spark: SparkSession, feed: DataFrame, silver_root: str, gold_root: str) -> DataFrame:
    """Add newly arrived feed trips to silver and bring the gold marts up to date.

    Returns, per pickup date with feed trips in silver: FEED_TRIPS, and the
    date's TOTAL_TRIPS and TOTAL_REVENUE_USD with all trips.
    """
    add_feed_trips(spark, feed, silver_root)
    gold = refresh_gold(spark, silver_root, gold_root)
    fed = _originated(spark, silver_root).where("message_id IS NOT NULL")
    return _totals(spark, gold, fed.groupBy(trip_date(PICKUP).alias("TRIP_DATE")).agg(F.count("*").alias("FEED_TRIPS")))


def month_close_job(spark: SparkSession, published: DataFrame, silver_root: str, gold_root: str) -> DataFrame:
    """Replace the feed trips of published months by the published records, in silver and in the gold marts.

    Returns, per pickup date that changed since the marts were last brought up
    to date: REMOVED_TRIPS (feed trips), ADDED_TRIPS (published records), and
    the date's TOTAL_TRIPS and TOTAL_REVENUE_USD now.
    """
    before = set(current_version(spark, gold_root).sources)
    replace_closed_months(spark, published, silver_root)
    after = set(current_version(spark, silver_root).tables[MAIN].parts)

    def rows(parts: set[str], kind: str) -> DataFrame:
        found = spark.read.schema(ORIGIN_SCHEMA).parquet(*sorted(parts)) if parts else spark.createDataFrame([], ORIGIN_SCHEMA)
        return found.where(F.col(kind).isNotNull())

    kept = rows(after - before, "message_id").select("message_id")
    removed = rows(before - after, "message_id").join(kept, "message_id", "left_anti")
    sides = [removed.select(PICKUP, F.lit(1).alias("gone")), rows(after - before, "CLOSED_MONTH").select(PICKUP, F.lit(0).alias("gone"))]
    changes = sides[0].unionByName(sides[1]).groupBy(trip_date(PICKUP).alias("TRIP_DATE"))
    changes = changes.agg(F.count_if(F.col("gone") == 1).alias("REMOVED_TRIPS"), F.count_if(F.col("gone") == 0).alias("ADDED_TRIPS"))
    return _totals(spark, refresh_gold(spark, silver_root, gold_root), changes)
