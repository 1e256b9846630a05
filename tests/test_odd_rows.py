"""Every dataset over a small folder of odd rows (all rows made up for the test)."""

from __future__ import annotations

import datetime as dt
import inspect
import math
import os
import shutil

import pytest
from pyspark.sql import functions as F

from farelane.plans import datasets
from farelane.schema import FEED_SCHEMA, LEGACY_TRIP_SCHEMA, RAW_TRIP_SCHEMA

# Datasets that fit a model need more days than this folder holds.
NEEDS_MANY_DAYS = {
    "ml_job",
    "full_refresh_job",
    "revenue_drop_model",
    "model_auc",
    "drop_probability",
    "prediction_report",
    "next_day_drop_forecast",
    "walk_forward_backtest",
}


def _raw_row(pickup, minutes=10.0, zone=88, dropoff_zone=1, total=20.0, **extra):
    row = {f.name: None for f in RAW_TRIP_SCHEMA.fields}
    row.update(
        VendorID=1,
        tpep_pickup_datetime=pickup,
        tpep_dropoff_datetime=None if pickup is None or minutes is None else pickup + dt.timedelta(minutes=minutes),
        passenger_count=1,
        trip_distance=2.5,
        RatecodeID=1,
        store_and_fwd_flag="N",
        PULocationID=zone,
        DOLocationID=dropoff_zone,
        payment_type=1,
        fare_amount=15.0,
        extra=0.0,
        mta_tax=0.5,
        tip_amount=2.0,
        tolls_amount=0.0,
        improvement_surcharge=1.0,
        total_amount=total,
        congestion_surcharge=2.5,
        Airport_fee=0.0,
        cbd_congestion_fee=0.75,
    )
    row.update(extra)
    return tuple(row[f.name] for f in RAW_TRIP_SCHEMA.fields)


@pytest.fixture(scope="module")
def odd_dir(spark, sf0001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("odd-trips"))
    base = dt.datetime(2025, 1, 6, 8, 0, 0)
    rows = []
    for day in range(12):
        for k in range(6):
            rows.append(_raw_row(base + dt.timedelta(days=day, minutes=7 * k), total=10.0 + day + k))
    rows += [
        _raw_row(None),  # no pickup time
        _raw_row(base, minutes=None),  # no drop-off time
        _raw_row(base, zone=None, dropoff_zone=None),  # no zones
        _raw_row(base, total=float("nan"), fare_amount=float("nan")),  # amounts not a number
        _raw_row(base, total=3e15),  # absurd amount
        _raw_row(base, minutes=-30.0, total=-20.0, fare_amount=-15.0, payment_type=4),  # refund
        _raw_row(dt.datetime(1969, 12, 31, 23, 59, 59)),  # meter clock before 1970
        _raw_row(base, passenger_count=None, RatecodeID=None, store_and_fwd_flag=None,
                 congestion_surcharge=None, Airport_fee=None, payment_type=0),  # unreconciled
        _raw_row(base, store_and_fwd_flag=" N", RatecodeID=99, passenger_count=9),
        _raw_row(base, PULocationID=999),  # zone missing from the lookup
    ]
    rows += [rows[0]] * 3  # repeated rows
    spark.createDataFrame(rows, RAW_TRIP_SCHEMA).coalesce(2).write.parquet(os.path.join(folder, "trip_records.parquet"))

    legacy = [tuple(
        {"airport_fee": 0.0, "passenger_count": 2.0, "RatecodeID": 1.0}.get(f.name, v)
        for f, v in zip(LEGACY_TRIP_SCHEMA.fields, r[:19])
    ) for r in rows[:5]]
    spark.createDataFrame(legacy, LEGACY_TRIP_SCHEMA).write.parquet(os.path.join(folder, "trip_records_legacy.parquet"))

    feed = []
    for i, r in enumerate(rows[:20]):
        pickup = r[1] or base
        feed.append((1000 + i, pickup + dt.timedelta(hours=1 if i % 5 else 40), *r))
    feed.append(feed[3])  # a redelivered message
    feed.append((2000, base + dt.timedelta(days=3), *_raw_row(base, minutes=None)))
    spark.createDataFrame(feed, FEED_SCHEMA).write.parquet(os.path.join(folder, "trip_feed.parquet"))
    # Some of the feed's trips, as the publisher releases them later.
    spark.createDataFrame([r[2:] for r in feed[:12]], RAW_TRIP_SCHEMA).write.parquet(os.path.join(folder, "trip_feed_published.parquet"))

    zones = os.path.join(sf0001, "taxi_zones.parquet")
    if os.path.isdir(zones):
        shutil.copytree(zones, os.path.join(folder, "taxi_zones.parquet"))
    else:
        shutil.copy(zones, os.path.join(folder, "taxi_zones.parquet"))
    return folder


def _dataset_functions():
    for name, fn in inspect.getmembers(datasets, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != datasets.__name__ or name in NEEDS_MANY_DAYS:
            continue
        yield name, fn


@pytest.mark.parametrize("name, fn", list(_dataset_functions()), ids=[n for n, _ in _dataset_functions()])
def test_dataset_runs_on_odd_rows(spark, odd_dir, name, fn):
    rows = fn(spark, odd_dir).collect()
    assert isinstance(rows, list)


def test_counts_add_up_on_odd_rows(spark, odd_dir):
    n = datasets.trip_scan(spark, odd_dir).count()
    for build, col in (
        (datasets.trip_fact_daily, "TOTAL_TRIPS"),
        (datasets.trip_fact_hourly, "TOTAL_TRIPS"),
        (datasets.zone_demand_hourly, "TOTAL_TRIPS"),
        (datasets.fleet_supply_demand, "TRIP_DEMAND"),
        (datasets.driver_cheat_sheet, "TRIP_REQUEST_COUNT"),
        (datasets.borough_trip_fact_daily, "TOTAL_TRIPS"),
    ):
        assert build(spark, odd_dir).agg(F.sum(col)).first()[0] == n, build.__name__
    assert datasets.row_count(spark, odd_dir).first()[0] == n
    assert datasets.clean_trips(spark, odd_dir).count() == n


def test_nan_and_huge_amounts_are_not_lost(spark, odd_dir):
    day = dt.date(2025, 1, 6)
    row = datasets.trip_fact_daily(spark, odd_dir).where(F.col("TRIP_DATE") == F.lit(day)).first()
    assert math.isnan(row.TOTAL_REVENUE_USD)
    summary = datasets.silver_anomaly_summary(spark, odd_dir).first()
    assert summary.REPEATED_ROWS == 3 and summary.NULL_DURATION_ROWS == 2


def test_feed_counts_each_message_once(spark, odd_dir):
    bronze = datasets.feed_bronze_stream(spark, odd_dir)
    assert bronze.count() == bronze.select("message_id").distinct().count() == 21
    late = {r.message_id for r in datasets.feed_late_trips(spark, odd_dir).collect()}
    assert 2000 in late and 1000 in late
