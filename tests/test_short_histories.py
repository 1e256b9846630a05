"""Jobs over a few days of trips, rebuilt marts, and feeds whose clock steps back."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from farelane.operators import facts, features, model
from farelane.plans import jobs
from farelane.schema import FEED_SCHEMA
from farelane.sources import layers
from farelane.streaming import feed


@pytest.fixture(scope="module")
def five_days(spark, sf0001, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("short") / "trips.parquet")
    trips = spark.read.parquet(f"{sf0001}/trip_records.parquet")
    trips.where("tpep_pickup_datetime between '2025-03-03' and '2025-03-08'").write.parquet(path)
    return path


def test_all_jobs_run_and_forecast_nothing(spark, five_days, scratch):
    rows = {r.LAYER: r.ROW_COUNT for r in jobs.full_refresh_job(spark, five_days, scratch).collect()}
    assert rows["daily_ml_features"] == 0
    assert rows["trip_fact_daily"] in (5, 6)
    run = jobs.ml_job(spark, f"{scratch}/gold", table="daily_ml_features")
    assert run.report.count() == 0
    stored = layers.read_layer(spark, f"{scratch}/silver", jobs.silver_schema())
    assert model.next_day_drop_forecast(features.daily_ml_features(stored)).count() == 0

    # One mart built again leaves the others readable, also when this machine's clock is behind.
    before = layers.current_version(spark, f"{scratch}/gold")
    jobs.gold_job(spark, f"{scratch}/silver", f"{scratch}/gold", ["trip_fact_daily"])
    after = layers.current_version(spark, f"{scratch}/gold")
    assert set(after.tables) == set(before.tables) and after.name != before.name
    assert after.tables["tip_profile"] == before.tables["tip_profile"]
    assert after.tables["trip_fact_daily"].path != before.tables["trip_fact_daily"].path
    assert jobs.ml_job(spark, f"{scratch}/gold", table="daily_ml_features").report.count() == 0


def test_a_run_is_current_whatever_its_clock_says(spark, scratch, monkeypatch):
    layers.write_layer(spark.range(3), scratch)
    monkeypatch.setattr(layers.time, "time_ns", lambda: 1)
    layers.write_layer(spark.range(4), scratch)
    assert layers.read_layer(spark, scratch).count() == 4


def test_no_message_is_lost_when_arrival_times_step_back(spark, sf0001, scratch):
    stored = spark.read.schema(FEED_SCHEMA).parquet(f"{sf0001}/trip_feed.parquet")
    for part, days in enumerate([400, 0, -900, 30]):
        moved = stored.where(F.col("message_id") % 4 == part).withColumn("received_at", F.col("received_at") + dt.timedelta(days=days))
        moved.coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        if part == 1:  # the second run goes on from the first one's checkpoint
            feed.feed_bronze_stream(spark, feed.FeedSource(f"{scratch}/landing", max_files_per_trigger=1), f"{scratch}/table", f"{scratch}/progress")
    got = feed.feed_bronze_stream(spark, feed.FeedSource(f"{scratch}/landing", max_files_per_trigger=1), f"{scratch}/table", f"{scratch}/progress")
    assert got.count() == stored.select("message_id").distinct().count()


def test_snapshot_leaves_out_the_newest_batch(spark, scratch):
    schema = spark.createDataFrame([], "k long, v long").schema
    table, snapshot = f"{scratch}/updates", f"{scratch}/snapshot"

    def add(batch: int, *rows: tuple[int, int]) -> None:
        spark.createDataFrame(rows, schema).write.mode("append").parquet(f"{table}/batch_id={batch}")

    add(0, (1, 10), (2, 20))
    add(1, (1, 11))
    feed.snapshot_updates(spark, table, schema, ["k"], snapshot)
    add(1, (2, 21))  # a file of the same batch that appears late
    assert {r.k: r.v for r in feed.read_latest(spark, table, schema, ["k"], snapshot).collect()} == {1: 11, 2: 21}


@pytest.mark.parametrize("n", [1000, 6001, 7777, 9999])
def test_tip_percentile_is_exact_below_ten_thousand_rows(spark, n):
    trips = spark.range(n).select(
        F.lit(1).alias("PICKUP_TAXI_ZONE_ID"),
        F.expr("timestamp_ntz'2025-03-03 10:00:00'").alias("METER_ENGAGED_AT"),
        F.lit(1.0).alias("BASE_FARE_AMOUNT_USD"),
        (F.col("id") * 7919 % n).cast("double").alias("TIP_AMOUNT_USD"),
    ).repartition(7)
    assert facts.tip_profile(trips).first().HIGH_TIP_ZONE == -(-n * 3 // 4) - 1
