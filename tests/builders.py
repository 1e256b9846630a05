"""Small trip tables built inside the tests (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from farelane.operators.cleaning import clean_trips
from farelane.schema import BRONZE_SCHEMA

DEFAULTS = {
    "PROVIDER_VENDOR_ID": 1,
    "PASSENGER_COUNT": 1,
    "TRIP_DISTANCE_MILES": 1.0,
    "FARE_RATE_CODE": 1,
    "STORED_BEFORE_TRANSMISSION_FLAG": "N",
    "PICKUP_TAXI_ZONE_ID": 1,
    "DROP_OFF_TAXI_ZONE_ID": 2,
    "PAYMENT_METHOD_CODE": 1,
    "BASE_FARE_AMOUNT_USD": 10.0,
    "EXTRA_CHARGES_AMOUNT_USD": 0.0,
    "MTA_TAX_AMOUNT_USD": 0.5,
    "TIP_AMOUNT_USD": 0.0,
    "TOLLS_AMOUNT_USD": 0.0,
    "IMPROVEMENT_SURCHARGE_AMOUNT_USD": 1.0,
    "TOTAL_CHARGE_AMOUNT_USD": 11.5,
    "STATE_CONGESTION_SURCHARGE_AMOUNT_USD": 0.0,
    "AIRPORT_PICKUP_FEE_AMOUNT_USD": 0.0,
    "MTA_CBD_CONGESTION_FEE_AMOUNT_USD": 0.0,
}


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def bronze(spark: SparkSession, trips: list[dict]) -> DataFrame:
    """Bronze rows: each dict names the fields that differ from the defaults."""
    rows = []
    for t in trips:
        full = dict(DEFAULTS)
        full.update(t)
        if "minutes" in full:
            full["METER_DISENGAGED_AT"] = full["METER_ENGAGED_AT"] + dt.timedelta(
                minutes=full.pop("minutes")
            )
        rows.append(tuple(full.get(f.name) for f in BRONZE_SCHEMA.fields))
    return spark.createDataFrame(rows, BRONZE_SCHEMA)


def silver(spark: SparkSession, trips: list[dict]) -> DataFrame:
    return clean_trips(bronze(spark, trips))
