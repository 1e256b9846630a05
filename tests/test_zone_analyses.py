"""Waits, balances, unusual demand, alerts, area totals, reconciliation, summaries and forecasts."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from farelane.operators import distribution, idle, reconcile, unusual, zones
from farelane.plans import analyses, datasets
from farelane.schema import FEED_SCHEMA, RAW_TRIP_SCHEMA, TAXI_ZONE_SCHEMA
from farelane.sources.layers import current_version, read_layer
from farelane.streaming import feed
from tests.builders import ts
from tests.compare import assert_same_rows

COMPARED = {
    "zone_pickup_wait": idle.ZONE_PICKUP_WAIT_SQL,
    "zone_taxi_balance_daily": idle.ZONE_TAXI_BALANCE_DAILY_SQL,
    "zone_unusual_demand_runs": unusual.ZONE_UNUSUAL_DEMAND_RUNS_SQL,
    "feed_zone_demand_alert_stream": feed.FEED_ZONE_DEMAND_ALERT_STREAM_SQL,
    "area_revenue_totals": zones.AREA_REVENUE_TOTALS_SQL,
    "feed_reconciliation_job": reconcile.FEED_RECONCILIATION_SQL,
}


@pytest.mark.parametrize("name", COMPARED)
def test_datasets_match_their_reference_sql(spark, sf001, name):
    assert assert_same_rows(getattr(datasets, name)(spark, sf001), COMPARED[name], sf001) > 0


def raw(spark, trips, schema=RAW_TRIP_SCHEMA):
    """Trips made up for a test from the columns that matter."""
    return spark.createDataFrame([tuple(t.get(f.name) for f in schema.fields) for t in trips], schema)


def trip(pickup: str | dt.datetime, minutes: int = 10, zone: int | None = 1, to: int | None = 2, total: float = 10.0, **more) -> dict:
    at = ts(pickup) if isinstance(pickup, str) else pickup
    return {"VendorID": 1, "tpep_pickup_datetime": at, "tpep_dropoff_datetime": at + dt.timedelta(minutes=minutes), "PULocationID": zone, "DOLocationID": to, "total_amount": total, **more}


def test_taxis_needed_follow_the_order_of_events(spark):
    trips = [trip("2025-03-03 08:00"), trip("2025-03-03 09:00"), trip("2025-03-03 09:10"), trip("2025-03-03 08:20", 10, 3, 1), trip("2025-03-03 23:55", 10, 4, 1)]
    got = {(r.TRIP_DATE.day, r.TAXI_ZONE_ID): r[2:] for r in idle.zone_taxi_balance_daily(raw(spark, trips)).collect()}
    assert got[3, 1] == (3, 1, 2, 0) and got[4, 1] == (0, 1, 0, 1) and got[3, 2] == (0, 3, 0, 3)


def test_a_wait_ends_with_the_next_pickup_in_the_zone(spark):
    # Drop-offs in zone 2 at 08:10 (twice) and 08:59; pickups there at 08:10 exactly, 09:20 and 10:00
    trips = [trip("2025-03-03 08:00"), trip("2025-03-03 08:00"), trip("2025-03-03 08:49"), trip("2025-03-03 08:10", zone=2, to=9), trip("2025-03-03 09:20", zone=2, to=9), trip("2025-03-03 10:00", 10, 2, None)]
    got = {(r.DROP_OFF_TAXI_ZONE_ID, r.HOUR): tuple(r)[3:] for r in idle.zone_pickup_wait(raw(spark, trips)).collect()}
    assert got[2, 8] == (3, 3, 7.0, 2 / 3) and got[9, 8] == (1, 0, None, 0.0) and got[None, 10] == (1, 0, None, 0.0)


def test_runs_stop_at_gaps_and_pass_midnight(spark):
    monday, trips = ts("2025-01-06 00:00"), []
    last = monday + dt.timedelta(weeks=8)
    for week in range(9):
        for hour in range(20, 28):
            at = monday + dt.timedelta(weeks=week, hours=hour)
            busy = week == 8 and hour in (22, 23, 24, 26)
            trips += [trip(at, to=None)] * (2 + week % 2 + (6 + hour if busy else 0))
            trips += [trip(at, zone=5)] * (week == 8 or hour != 25)
    got = {(r.STARTS_AT, r.ENDS_AT, r.DIRECTION, r.TRIPS, r.PEAK_AT) for r in unusual.zone_unusual_demand_runs(raw(spark, trips)).collect() if r.PICKUP_TAXI_ZONE_ID == 1 and r.STARTS_AT >= last}

    def hour(n: int) -> dt.datetime:
        return last + dt.timedelta(hours=n)

    assert got == {(hour(22), hour(25), "HIGH", 30 + 31 + 32, hour(24)), (hour(26), hour(27), "HIGH", 34, hour(26))}


def test_alerts_do_not_depend_on_order_batches_or_restarts(spark, sf001, scratch):
    messages = spark.read.schema(FEED_SCHEMA).parquet(f"{sf001}/trip_feed.parquet")
    expected = Counter(map(tuple, feed.demand_alerts(feed.punctual_demand(feed.distinct_messages(messages))).collect()))
    messages.repartition(3).write.parquet(f"{scratch}/in")
    source = feed.FeedSource(f"{scratch}/in", max_files_per_trigger=1)
    first = feed.feed_zone_demand_alert_stream(spark, source, f"{scratch}/out", f"{scratch}/state")
    assert Counter(map(tuple, first.collect())) == expected
    messages.limit(500).write.mode("append").parquet(f"{scratch}/in")  # redelivered after a restart
    again = feed.feed_zone_demand_alert_stream(spark, source, f"{scratch}/out", f"{scratch}/state")
    assert Counter(map(tuple, again.collect())) == expected and sum(expected.values()) > 0


def test_area_levels_add_up_and_keep_null_groups_apart(spark):
    trips = raw(spark, [trip("2025-03-03 08:00", zone=z, total=t) for z, t in [(1, 1.1), (1, 2.2), (2, 4.0), (3, 8.0), (99, 16.0), (None, 32.0)]])
    lookup = spark.createDataFrame([(1, "A", "a", "Core"), (2, None, "b", "Core"), (3, None, None, None)], TAXI_ZONE_SCHEMA)
    got = zones.area_revenue_totals(trips, lookup).collect()
    for level in zones.AREA_LEVELS:
        rows = [r for r in got if r.LEVEL == level]
        assert sum(r.TOTAL_TRIPS for r in rows) == 6 and math.isclose(sum(r.TOTAL_REVENUE_USD for r in rows), 63.3)
    assert {(r.SERVICE_ZONE, r.BOROUGH): r.TOTAL_TRIPS for r in got if r.LEVEL == "BOROUGH"} == {("Core", "A"): 2, ("Core", None): 1, (None, None): 3}
    assert zones.area_revenue_totals(raw(spark, []), lookup).count() == 0


def test_each_published_copy_matches_one_message_at_most(spark, scratch):
    nan, at = float("nan"), "2025-03-03 08:00"
    fed = [trip(at, total=nan)] * 3 + [trip(at, total=5.0)] * 2 + [trip(at, zone=None)]
    messages = raw(spark, [t | {"message_id": i, "received_at": ts(at)} for i, t in enumerate(fed)] * 2, FEED_SCHEMA)
    published = raw(spark, [trip(at, total=nan)] * 2 + [trip(at, total=6.0)] * 2 + [trip(at, total=4.0), trip(at, total=nan, extra=1.0), trip(at, zone=None), trip(at, zone=7)])
    got = analyses.feed_reconciliation_job(spark, messages, published, scratch).collect()
    pairs = {(r.STATUS, r.message_id, str(r.PUBLISHED_TOTAL_USD)) for r in got}
    matched = {("MATCHED", 0, "nan"), ("MATCHED", 1, "nan"), ("MATCHED", 5, "10.0")}
    corrected = {("CORRECTED", 2, "4.0"), ("CORRECTED", 3, "6.0"), ("CORRECTED", 4, "6.0")}
    assert len(got) == 8 and pairs == matched | corrected | {("PUBLISHED_ONLY", None, "nan"), ("PUBLISHED_ONLY", None, "10.0")}
    analyses.feed_reconciliation_job(spark, messages, published, scratch)
    assert read_layer(spark, scratch, table="leftovers").count() == 2


def test_summaries_stay_within_their_limits(spark, sf001):
    trips = spark.read.schema(RAW_TRIP_SCHEMA).parquet(f"{sf001}/trip_records.parquet")
    lookup = {r.LocationID: r.Borough for r in spark.read.parquet(f"{sf001}/taxi_zones.parquet").collect()}
    groups = defaultdict(list)
    for r in trips.select("PULocationID", "DOLocationID", F.to_date("tpep_pickup_datetime").alias("d"), "total_amount").collect():
        groups[r.d - dt.timedelta(days=r.d.weekday()), lookup.get(r.PULocationID)].append(r)
    got = {(r.WEEK_START_DATE, r.BOROUGH): r for r in datasets.trip_distribution_mart_job(spark, sf001).collect()}
    assert set(got) == set(groups)
    for key, rows in groups.items():
        r, charges = got[key], sorted(x.total_amount for x in rows)
        routes = len({(x.PULocationID, x.DOLocationID) for x in rows})
        assert r.TRIPS == len(rows) and abs(r.ROUTES - routes) <= max(1, 0.05 * routes)
        for value, share in ((r.MEDIAN_CHARGE_USD, 0.5), (r.P95_CHARGE_USD, 0.95)):
            place, room = math.ceil(share * len(charges)), max(1, 0.01 * len(charges))
            places = [i for i, c in enumerate(charges, 1) if c == value]
            assert places and places[0] - room <= place <= places[-1] + room


def test_summaries_of_days_without_valid_charges(spark):
    summaries = distribution.trip_summaries(raw(spark, [trip("2025-03-03 08:00", total=float("nan"))]))
    got = distribution.weekly_distribution(summaries, spark.createDataFrame([], TAXI_ZONE_SCHEMA)).collect()
    assert [tuple(r) for r in got] == [(dt.date(2025, 3, 3), None, 1, 1, None, None)]


def test_forecasts_beat_both_simple_ones(spark, sf001, scratch):
    trips = spark.read.schema(RAW_TRIP_SCHEMA).parquet(f"{sf001}/trip_records.parquet")
    rows = analyses.zone_demand_forecast_job(spark, trips, scratch)
    errors = read_layer(spark, scratch, table="errors").first()
    assert errors.FORECAST_ERROR <= 1.05 * min(errors.MEAN_ERROR, errors.WEEK_EARLIER_ERROR)
    dates = sorted(r[0] for r in trips.select(F.to_date("tpep_pickup_datetime")).distinct().collect())
    tested = dates[int(0.8 * len(dates)) :]
    assert {r[0] for r in rows.select("TRIP_DATE").distinct().collect()} == {*tested, dates[-1] + dt.timedelta(days=1)}
    known = trips.where(F.to_date("tpep_pickup_datetime") < F.lit(tested[0])).select("PULocationID").distinct().count()
    assert rows.count() == known * 24 * (len(tested) + 1) == rows.select("TRIP_DATE", "TRIP_HOUR", "PICKUP_TAXI_ZONE_ID").distinct().count()
    assert rows.where("FORECAST_TRIPS < 0 or isnan(FORECAST_TRIPS) or FORECAST_TRIPS is null").count() == 0
    assert rows.where("ACTUAL_TRIPS is null").select("TRIP_DATE").distinct().count() == 1


def test_a_forecast_does_not_see_its_own_or_later_dates(spark, scratch):
    rng = random.Random(3)
    start = ts("2025-01-06 00:00")
    trips = [trip(start + dt.timedelta(days=d, hours=rng.choice([8, 9, 17])), zone=rng.choice([1, 2])) for d in range(40) for _ in range(20)]
    changed = [t | {"tpep_pickup_datetime": t["tpep_pickup_datetime"].replace(hour=3)} if t["tpep_pickup_datetime"] >= start + dt.timedelta(days=36) else t for t in trips]

    def forecasts(rows, name):
        found = analyses.zone_demand_forecast_job(spark, raw(spark, rows), f"{scratch}/{name}")
        return {tuple(r)[:3]: round(r.FORECAST_TRIPS, 6) for r in found.collect() if r.TRIP_DATE <= (start + dt.timedelta(days=36)).date()}

    assert forecasts(trips, "a") == forecasts(changed, "b")
    assert analyses.zone_demand_forecast_job(spark, raw(spark, []), f"{scratch}/none").count() == 0
    assert current_version(spark, f"{scratch}/none").tables["errors"].rows == 1
