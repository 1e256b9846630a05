"""Jobs that store an analysis of the trips and return it, read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.operators import distribution, forecast, reconcile
from farelane.sources.layers import MAIN, TableSpec, commit, new_version, read_layer, read_table, write_layer, write_tables


def feed_reconciliation_job(spark: SparkSession, feed: DataFrame, published: DataFrame, root: str) -> DataFrame:
    """Match feed messages with published records; leftovers of both sides go to the table ``leftovers``.

    Both tables are committed together, so a rerun replaces them at once.
    """
    version = new_version(root)
    pairs = write_tables(root, version, {MAIN: TableSpec(reconcile.reconciled_trips(feed, published))})
    rows = read_table(spark, pairs[MAIN])
    leftovers = rows.where(F.col("STATUS").isin("FEED_ONLY", "PUBLISHED_ONLY"))
    commit(spark, root, version, pairs | write_tables(root, version, {"leftovers": TableSpec(leftovers)}))
    return rows


def trip_distribution_mart_job(spark: SparkSession, raw: DataFrame, zones: DataFrame, root: str) -> DataFrame:
    """Store a summary per pickup date and zone, then answer per week and borough from the summaries alone."""
    write_layer(distribution.trip_summaries(raw), root, partition_by=("TRIP_DATE",), cluster_partitions=True)
    return distribution.weekly_distribution(read_layer(spark, root, distribution.SUMMARY_SCHEMA), zones)


def zone_demand_forecast_job(spark: SparkSession, raw: DataFrame, root: str) -> DataFrame:
    """Fit on the earlier dates, forecast the later ones and the coming day; the squared errors go to the table ``errors``."""
    version = new_version(root)
    main = write_tables(root, version, {MAIN: TableSpec(forecast.zone_demand_forecast(forecast.demand_features(raw)))})
    rows = read_table(spark, main[MAIN])
    commit(spark, root, version, main | write_tables(root, version, {"errors": TableSpec(forecast.forecast_errors(rows))}))
    return rows.drop("MEAN_TRIPS", "WEEK_EARLIER_TRIPS")
