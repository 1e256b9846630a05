"""Small summaries per date and zone that combine into distinct routes and charge quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelane.functions import trip_date, week_start
from farelane.operators.zones import zone_names
from farelane.schema import PICKUP_ZONE

#: Sizes of the sketches: distinct counts are off by 0.8 % (one standard error), quantiles by 0.4 % of the rows.
ROUTES_LOG_SIZE = 14
CHARGES_SIZE = 800

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField(PICKUP_ZONE, T.IntegerType()),
        T.StructField("TRIPS", T.LongType()),
        T.StructField("CHARGES", T.LongType()),
        T.StructField("ROUTES_SKETCH", T.BinaryType()),
        T.StructField("CHARGES_SKETCH", T.BinaryType()),
        T.StructField("TRIP_DATE", T.DateType()),
    ]
)


def trip_summaries(raw: DataFrame) -> DataFrame:
    """One summary per pickup zone and date, of bounded size however many trips it covers.

    CHARGES counts the amounts that are not NaN; only they enter the quantiles.
    """
    route = F.concat_ws(">", F.coalesce(F.col("PULocationID").cast("string"), F.lit("-")), F.coalesce(F.col("DOLocationID").cast("string"), F.lit("-")))
    charge = F.when(~F.isnan("total_amount"), F.col("total_amount"))
    summaries = raw.groupBy(F.col("PULocationID").alias(PICKUP_ZONE), trip_date("tpep_pickup_datetime").alias("TRIP_DATE")).agg(
        F.count("*").alias("TRIPS"),
        F.count(charge).alias("CHARGES"),
        F.hll_sketch_agg(route, ROUTES_LOG_SIZE).alias("ROUTES_SKETCH"),
        F.kll_sketch_agg_double(charge, CHARGES_SIZE).alias("CHARGES_SKETCH"),
    )
    return summaries.select(*SUMMARY_SCHEMA.fieldNames())


def weekly_distribution(summaries: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips, distinct routes, median and 95th percentile of charges per week and pickup borough."""
    names = zone_names(zones).select("_zone_id", "BOROUGH")
    labelled = summaries.join(names, summaries[PICKUP_ZONE] == names["_zone_id"], "left")
    merged = labelled.groupBy(week_start("TRIP_DATE").alias("WEEK_START_DATE"), "BOROUGH").agg(
        F.sum("TRIPS").alias("TRIPS"),
        F.sum("CHARGES").alias("_charges"),
        F.hll_sketch_estimate(F.hll_union_agg("ROUTES_SKETCH")).alias("ROUTES"),
        F.kll_merge_agg_double(F.when(F.col("CHARGES") > 0, F.col("CHARGES_SKETCH")), CHARGES_SIZE).alias("_sketch"),
    )

    def quantile(share: float):
        return F.when(F.col("_charges") > 0, F.kll_sketch_get_quantile_double("_sketch", F.lit(share)))

    return merged.select("WEEK_START_DATE", "BOROUGH", "TRIPS", "ROUTES", quantile(0.5).alias("MEDIAN_CHARGE_USD"), quantile(0.95).alias("P95_CHARGE_USD"))
