"""Occupancy, charge checks and the quality gate on small tables (all trips made up for the tests)."""

from __future__ import annotations

import datetime as dt

from farelane.operators import occupancy, quality
from tests.builders import silver, ts

DAY = dt.date(2024, 1, 6)


def test_trips_in_progress(spark):
    trips = [
        ("2024-01-06 10:30", "2024-01-06 12:15"),  # into two later hours
        ("2024-01-06 10:45", "2024-01-06 11:00"),  # ends as the hour does
        ("2024-01-06 12:15", "2024-01-06 12:45"),  # begins as the first one ends
        ("2024-01-06 12:50", "2024-01-06 12:50"),  # no time at all
        ("2024-01-06 12:50", "2024-01-06 12:40"),
        ("1969-12-31 23:30", "1970-01-01 00:30"),
    ]
    raw = spark.createDataFrame([(ts(a), ts(b)) for a, b in trips] + [(ts("2024-01-06 12:00"), None)], "b timestamp_ntz, e timestamp_ntz")
    found = {(r[0], r[1]): (r[2], r[3]) for r in occupancy.trips_in_progress_hourly(raw, "b", "e").collect()}
    assert found == {(DAY, 10): (2, 0.75), (DAY, 12): (1, 0.75), (dt.date(1969, 12, 31), 23): (1, 0.5)}


def test_charge_gaps(spark):
    nan = float("nan")
    totals = [(10.3, 10.1, 0.2), (12.0, 10.0, None), (5.0, 7.5, 0.0), (nan, 1.0, 0.0), (-3.0, -3.0, 0.0)]
    columns = [c for c in quality.CHARGE_PARTS if c not in ("fare_amount", "extra")]
    rows = [(1, ts("2024-01-06 10:00"), *t, *[None] * len(columns)) for t in totals]
    schema = "VendorID int, tpep_pickup_datetime timestamp_ntz, total_amount double, fare_amount double, extra double"
    raw = spark.createDataFrame(rows, ", ".join([schema, *(f"{c} double" for c in columns)]))
    assert [tuple(r) for r in quality.charge_reconciliation_daily(raw).collect()] == [(1, DAY, 5, 3, 2.0, 2.5)]


def test_quality_gate_splits_copies(spark, monkeypatch):
    monkeypatch.setattr(quality, "COPIES_PER_TASK", 3)
    start = {"METER_ENGAGED_AT": ts("2024-01-06 10:00")}
    trips = silver(spark, [start | {"minutes": 5}] * 8 + [start | {"BASE_FARE_AMOUNT_USD": 0.0, "TRIP_DISTANCE_MILES": 0.0}] * 2 + [start | {"minutes": -5}])
    distinct = quality.distinct_trips_with_faults(trips)
    assert [r.FAULTS for r in quality.accepted_trips(distinct).collect()] == [[]]
    both = ["NONPOSITIVE_FARE", "ZERO_DISTANCE", "NULL_DURATION"]
    assert sorted(r.FAULTS for r in quality.quarantined_trips(distinct).collect()) == sorted([["REPEATED"]] * 7 + [both, [*both, "REPEATED"], ["NEGATIVE_DURATION"]])
