"""Forecast the pickups of every zone and hour one day ahead.

A linear regression weighs a zone's usual demand (its means over the training
dates, scaled by how busy the fleet was in the week before) and its latest
demand (the same hour one to four weeks earlier and over the last seven days).
Every feature of a date is made from earlier dates and the training dates
alone. The table has one row for each zone, hour and date, whatever the number
of trips.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelane.schema import PICKUP_ZONE
from farelane.session import checkpoint_dir

FEATURES = ["USUAL_HOUR", "USUAL_SLOT", "WEEK_EARLIER_TRIPS", "FOUR_WEEKS", "SEVEN_DAYS"]


def demand_features(raw: DataFrame) -> DataFrame:
    """Trips and model features per date, hour and zone, for all dates with pickups and the day after the last.

    The first 80 % of the dates are for training (TRAINING); zones without a
    pickup on these are left out. A training date's own trips don't count in
    the means it is given.
    """
    checkpoint_dir(raw.sparkSession)
    day = F.unix_date(F.to_date("tpep_pickup_datetime"))
    demand = raw.where("tpep_pickup_datetime IS NOT NULL").groupBy(F.col("PULocationID").alias(PICKUP_ZONE), day.alias("day"), F.hour("tpep_pickup_datetime").alias("TRIP_HOUR"))
    demand = demand.agg(F.count("*").alias("n")).checkpoint(eager=True)
    totals = {r.day: r.n for r in demand.groupBy("day").agg(F.sum("n").alias("n")).collect()}  # one for each date
    days = sorted(totals)
    training = days[: len(days) * 4 // 5]
    coming = days[-1] + 1 if days else 0
    usual = sum(totals[d] for d in training) / max(len(training), 1)
    busy = [(d, sum(totals.get(d - k, 0) for k in range(1, 8)) / (7 * usual) if usual else 0.0, d in set(training)) for d in [*days, coming]]
    calendar = raw.sparkSession.createDataFrame(busy, "day int, busy double, TRAINING boolean")

    zones = demand.where(F.col("day") <= (training[-1] if training else -(2**31))).select(PICKUP_ZONE).distinct()
    grid = zones.withColumn("day", F.explode(F.lit([*days, coming]).cast("array<int>"))).withColumn("TRIP_HOUR", F.explode(F.sequence(F.lit(0), F.lit(23))))
    grid = grid.withColumn("n", F.when(F.col("day") < coming, 0).cast("long")).unionByName(demand.join(zones, demand[PICKUP_ZONE].eqNullSafe(zones[PICKUP_ZONE]), "left_semi"))
    grid = grid.groupBy(PICKUP_ZONE, "day", "TRIP_HOUR").agg(F.sum("n").alias("ACTUAL_TRIPS")).join(calendar, "day")

    hour = Window.partitionBy(PICKUP_ZONE, "TRIP_HOUR")
    slot = Window.partitionBy(PICKUP_ZONE, "TRIP_HOUR", F.pmod("day", F.lit(7)))
    own = F.when(F.col("TRAINING"), F.col("ACTUAL_TRIPS"))

    def mean(over):
        """Mean over the training dates other than the row's own."""
        others = F.count(own).over(over) - F.col("TRAINING").cast("int")
        return F.coalesce((F.sum(own).over(over) - F.coalesce(own, F.lit(0))) / F.when(others > 0, others), F.lit(0.0))

    def before(first: int, last: int):
        return F.coalesce(F.sum("ACTUAL_TRIPS").over(hour.orderBy("day").rangeBetween(-first, -last)), F.lit(0)).cast("double")

    return grid.select(
        F.date_from_unix_date("day").alias("TRIP_DATE"),
        "TRIP_HOUR",
        PICKUP_ZONE,
        "ACTUAL_TRIPS",
        "TRAINING",
        (mean(hour) * F.col("busy")).alias("USUAL_HOUR"),
        (mean(slot) * F.col("busy")).alias("USUAL_SLOT"),
        before(7, 7).alias("WEEK_EARLIER_TRIPS"),
        (sum((before(7 * k, 7 * k) for k in range(2, 5)), before(7, 7)) / 4).alias("FOUR_WEEKS"),
        (before(7, 1) / 7).alias("SEVEN_DAYS"),
        mean(hour).alias("MEAN_TRIPS"),
    ).checkpoint(eager=True)


def zone_demand_forecast(features: DataFrame) -> DataFrame:
    """FORECAST_TRIPS of every date that is not for training, with two simple forecasts beside it.

    MEAN_TRIPS is the mean of the zone and hour over the training dates,
    WEEK_EARLIER_TRIPS its pickups seven days before.
    """
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(features)
    training, rest = vectors.where("TRAINING"), vectors.where("NOT TRAINING")
    columns = ["TRIP_DATE", "TRIP_HOUR", PICKUP_ZONE, "ACTUAL_TRIPS"]
    if training.isEmpty():
        return rest.select(*columns, F.lit(0.0).alias("FORECAST_TRIPS"), "MEAN_TRIPS", "WEEK_EARLIER_TRIPS").limit(0)
    model = LinearRegression(labelCol="ACTUAL_TRIPS", predictionCol="forecast").fit(training)
    return model.transform(rest).select(*columns, F.greatest("forecast", F.lit(0.0)).alias("FORECAST_TRIPS"), "MEAN_TRIPS", "WEEK_EARLIER_TRIPS")


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """Squared error of the forecast and of both simple ones, summed over the hours that have passed."""

    def error(column: str):
        return F.sum((F.col("ACTUAL_TRIPS") - F.col(column)) ** 2)

    return forecast.agg(error("FORECAST_TRIPS").alias("FORECAST_ERROR"), error("MEAN_TRIPS").alias("MEAN_ERROR"), error("WEEK_EARLIER_TRIPS").alias("WEEK_EARLIER_ERROR"))
