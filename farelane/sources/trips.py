"""Readers of the raw trip tables.

Every reader declares its schema instead of trusting Parquet footers, so a
file written with a drifting schema fails at read time or is cast by the
reader, never silently reinterpreted downstream. Column pruning and filter
push-down still reach the scan: callers select and filter lazily.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelane.schema import FEED_SCHEMA, LEGACY_TRIP_SCHEMA, RAW_TRIP_SCHEMA, TAXI_ZONE_SCHEMA


def _table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_trip_records(spark: SparkSession, path: str) -> DataFrame:
    """Raw trips in the current schema version, columns as stored."""
    return spark.read.schema(RAW_TRIP_SCHEMA).parquet(path)


def read_legacy_trip_records(spark: SparkSession, path: str) -> DataFrame:
    """Raw trips in the previous schema version, columns as stored."""
    return spark.read.schema(LEGACY_TRIP_SCHEMA).parquet(path)


def read_trip_feed(spark: SparkSession, path: str) -> DataFrame:
    """The live trip feed read as a table (messages in arrival order)."""
    return spark.read.schema(FEED_SCHEMA).parquet(path)


def read_taxi_zones(spark: SparkSession, path: str) -> DataFrame:
    """The zone lookup: LocationID, Borough, Zone, service_zone."""
    return spark.read.schema(TAXI_ZONE_SCHEMA).parquet(path)


def trip_records_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """``trip_records`` of a data folder."""
    return read_trip_records(spark, _table_path(data_dir, "trip_records"))


def legacy_trip_records_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """``trip_records_legacy`` of a data folder."""
    return read_legacy_trip_records(spark, _table_path(data_dir, "trip_records_legacy"))


def trip_feed_path(data_dir: str) -> str:
    """Location of the feed within a data folder."""
    return _table_path(data_dir, "trip_feed")


def trip_feed_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """``trip_feed`` of a data folder, read as a table."""
    return read_trip_feed(spark, trip_feed_path(data_dir))


def published_trips_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """``trip_feed_published`` of a data folder: the publisher's later records of feed trips."""
    return read_trip_records(spark, _table_path(data_dir, "trip_feed_published"))


def taxi_zones_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """``taxi_zones`` of a data folder."""
    return read_taxi_zones(spark, _table_path(data_dir, "taxi_zones"))
