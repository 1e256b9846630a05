"""Marts labelled with the taxi-zone lookup.

The lookup has one row per zone, so it is tiny next to the trips. It is
first reduced to one row per id (deterministically, should an id ever
repeat) so a join can never multiply mart rows, and trips are aggregated
before they meet it: the join sees one row per mart key, never one per
trip. Spark broadcasts the lookup when its measured size is under the
broadcast threshold and falls back to a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.functions import exact_sum
from farelane.operators.cleaning import SILVER_TRIPS_SQL
from farelane.operators.cube import TripSource
from farelane.operators.facts import ZONE_DEMAND_HOURLY_SQL, zone_demand_hourly
from farelane.schema import PICKUP_ZONE, TOTAL
from farelane.sqlref import xsum


def zone_names(zones: DataFrame) -> DataFrame:
    """One row per LocationID: _zone_id, BOROUGH, ZONE_NAME, SERVICE_ZONE."""
    first = F.min(F.struct("Borough", "Zone", "service_zone"))
    return (
        zones.where(F.col("LocationID").isNotNull())
        .groupBy(F.col("LocationID").alias("_zone_id"))
        .agg(first.alias("_z"))
        .select(
            "_zone_id",
            F.col("_z.Borough").alias("BOROUGH"),
            F.col("_z.Zone").alias("ZONE_NAME"),
            F.col("_z.service_zone").alias("SERVICE_ZONE"),
        )
    )


def zone_demand_hourly_named(trips: DataFrame | TripSource, zones: DataFrame) -> DataFrame:
    """Hourly zone demand with borough, zone name and service zone of the pickup zone.

    Names are copied as stored; a zone id absent from the lookup, or NULL,
    gets NULL names. Row count equals that of the unlabelled mart.
    """
    demand = zone_demand_hourly(trips)
    names = zone_names(zones)
    return demand.join(names, demand[PICKUP_ZONE] == names["_zone_id"], "left").drop("_zone_id")


def borough_trip_fact_daily(trips: DataFrame | TripSource, zones: DataFrame) -> DataFrame:
    """Trips and revenue per pickup date and pickup borough.

    Trips are first summed per (date, pickup zone), then labelled and summed
    again per borough; exact money sums make the two steps equal to a single
    sum over the trips.
    """
    src = TripSource.of(trips)
    per_zone = src.df.groupBy(src.date().alias("TRIP_DATE"), src.zone().alias(PICKUP_ZONE)).agg(
        src.trips().alias("_trips"), src.total(TOTAL).alias("_revenue")
    )
    names = zone_names(zones).select("_zone_id", "BOROUGH")
    labelled = per_zone.join(names, per_zone[PICKUP_ZONE] == names["_zone_id"], "left")
    return labelled.groupBy("TRIP_DATE", "BOROUGH").agg(
        F.sum("_trips").cast("long").alias("TOTAL_TRIPS"),
        exact_sum("_revenue").alias("TOTAL_REVENUE_USD"),
    )


#: Levels of the area report, each within the one before, with the columns that make its groups.
AREA_LEVELS = {"TOTAL": 0, "SERVICE_ZONE": 1, "BOROUGH": 2, "ZONE": 3, "DATE": 4}


def area_revenue_totals(raw: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and revenue of all trips, per service zone, borough, pickup zone and date, with a LEVEL for each row.

    Trips are summed per zone and date before they are labelled. All levels
    come from one pass over these sums; LEVEL tells a subtotal from a group
    whose service zone or borough is NULL. Without trips there are no rows.
    """
    columns = ["SERVICE_ZONE", "BOROUGH", PICKUP_ZONE, "TRIP_DATE"]
    sums = raw.groupBy(F.col("PULocationID").alias(PICKUP_ZONE), F.to_date("tpep_pickup_datetime").alias("TRIP_DATE")).agg(
        F.count("*").alias("_trips"), exact_sum("total_amount").alias("_revenue")
    )
    names = zone_names(zones).drop("ZONE_NAME")
    labelled = sums.join(names, sums[PICKUP_ZONE] == names["_zone_id"], "left").drop("_zone_id")
    sets = [[F.col(c) for c in columns[:depth]] for depth in AREA_LEVELS.values()]
    totals = labelled.groupingSets(sets, *columns).agg(
        F.grouping_id().alias("_grouped"), F.coalesce(F.sum("_trips"), F.lit(0)).alias("TOTAL_TRIPS"), F.round(exact_sum("_revenue"), 2).alias("TOTAL_REVENUE_USD")
    )
    level = F.coalesce(*[F.when(F.col("_grouped") == (1 << len(columns) - depth) - 1, name) for name, depth in AREA_LEVELS.items()])
    return totals.select(level.alias("LEVEL"), *columns, "TOTAL_TRIPS", "TOTAL_REVENUE_USD")


# Reference SQL (DuckDB) over the raw ``trip_records`` and ``taxi_zones`` views.
AREA_REVENUE_TOTALS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{level}' AS LEVEL, {", ".join(f"{c if i < depth else 'NULL'}::{kind} AS {name}" for i, (c, name, kind) in enumerate([("service_zone", "SERVICE_ZONE", "VARCHAR"), ("Borough", "BOROUGH", "VARCHAR"), ("PULocationID", "PICKUP_TAXI_ZONE_ID", "INTEGER"), ("tpep_pickup_datetime::DATE", "TRIP_DATE", "DATE")]))},
  count(*) AS TOTAL_TRIPS, round({xsum("total_amount")}, 2) AS TOTAL_REVENUE_USD
FROM trip_records LEFT JOIN taxi_zones ON PULocationID = LocationID {"GROUP BY 2, 3, 4, 5" if depth else ""}"""
    for level, depth in AREA_LEVELS.items()
)

ZONE_DEMAND_HOURLY_NAMED_SQL = f"""WITH demand AS ({ZONE_DEMAND_HOURLY_SQL})
SELECT demand.*, z.Borough AS BOROUGH, z.Zone AS ZONE_NAME, z.service_zone AS SERVICE_ZONE
FROM demand LEFT JOIN taxi_zones z ON demand.PICKUP_TAXI_ZONE_ID = z.LocationID
"""

BOROUGH_TRIP_FACT_DAILY_SQL = f"""WITH silver AS ({SILVER_TRIPS_SQL})
SELECT CAST(METER_ENGAGED_AT AS DATE) AS TRIP_DATE, z.Borough AS BOROUGH,
  count(*) AS TOTAL_TRIPS, {xsum("TOTAL_CHARGE_AMOUNT_USD")} AS TOTAL_REVENUE_USD
FROM silver LEFT JOIN taxi_zones z ON silver.PICKUP_TAXI_ZONE_ID = z.LocationID
GROUP BY 1, 2
"""
