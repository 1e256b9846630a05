"""Cleaning rules and profiles on hand-built rows."""

from __future__ import annotations

import json
import math

from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelane.operators import cleaning, profiling
from farelane.sources.trips import trip_records_in
from tests.builders import bronze, ts


def test_rename_is_exact_and_keeps_order(spark):
    df = spark.createDataFrame([(1, 2.0, "a")], "VendorID int, airport_fee double, x string")
    assert cleaning.canonical_rename(df).columns == ["PROVIDER_VENDOR_ID", "airport_fee", "x"]


def test_rename_subset(spark):
    df = spark.createDataFrame([(1, 2)], "VendorID int, PULocationID int")
    out = cleaning.canonical_rename(df, only=["VendorID"])
    assert out.columns == ["PROVIDER_VENDOR_ID", "PULocationID"]


def test_rate_code(spark):
    codes = [None, 0, 1, 6, 7, 99]
    df = bronze(spark, [{"FARE_RATE_CODE": c} for c in codes])
    got = [r[0] for r in cleaning.clean_rate_code(df).select("FARE_RATE_CODE").collect()]
    assert got == [99, 99, 1, 6, 99, 99]
    assert "IS_FARE_RATE_CODE_MISSING" not in cleaning.clean_rate_code(df).columns


def test_passenger_count(spark):
    df = bronze(spark, [{"PASSENGER_COUNT": v} for v in (None, 0, 2)])
    out = cleaning.impute_passenger_count(df)
    assert out.columns[-1] == "IS_PASSENGER_COUNT_MISSING"
    got = [tuple(r) for r in out.select("PASSENGER_COUNT", "IS_PASSENGER_COUNT_MISSING").collect()]
    assert got == [(0, 1), (0, 0), (2, 0)]


def test_store_flag_passes_values_byte_for_byte(spark):
    df = bronze(spark, [{"STORED_BEFORE_TRANSMISSION_FLAG": v} for v in (None, "Y", "", " N", "y")])
    out = cleaning.impute_store_flag(df).select(
        "STORED_BEFORE_TRANSMISSION_FLAG", "IS_STORED_BEFORE_TRANSMISSION_FLAG_MISSING"
    )
    assert [tuple(r) for r in out.collect()] == [("N", 1), ("Y", 0), ("", 0), (" N", 0), ("y", 0)]


def test_surcharge_and_airport_fee(spark):
    values = [None, -2.5, float("nan")]
    for rule, col in (
        (cleaning.impute_congestion_surcharge, "STATE_CONGESTION_SURCHARGE_AMOUNT_USD"),
        (cleaning.impute_airport_fee, "AIRPORT_PICKUP_FEE_AMOUNT_USD"),
    ):
        out = rule(bronze(spark, [{col: v} for v in values])).select(col, f"IS_{col}_MISSING").collect()
        assert (out[0][0], out[0][1]) == (0.0, 1)
        assert (out[1][0], out[1][1]) == (-2.5, 0)
        assert math.isnan(out[2][0]) and out[2][1] == 0


def test_duration(spark):
    start = ts("2025-01-06 10:00:00")
    rows = [
        {"METER_ENGAGED_AT": start, "METER_DISENGAGED_AT": ts("2025-01-06 10:01:40")},
        {"METER_ENGAGED_AT": start, "METER_DISENGAGED_AT": start},
        {"METER_ENGAGED_AT": start, "METER_DISENGAGED_AT": ts("2025-01-06 09:58:00")},
        {"METER_ENGAGED_AT": start, "METER_DISENGAGED_AT": None},
    ]
    got = [r[0] for r in cleaning.trip_duration(bronze(spark, rows)).select("TRIP_DURATION_IN_MINUTES").collect()]
    assert got == [1.67, 0.0, -2.0, None]


def test_duration_is_wall_clock_across_a_clock_change(spark):
    rows = [{"METER_ENGAGED_AT": ts("2025-03-09 01:50:00"), "METER_DISENGAGED_AT": ts("2025-03-09 03:10:00")}]
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = cleaning.trip_duration(bronze(spark, rows)).select("TRIP_DURATION_IN_MINUTES").first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == 80.0


def test_clean_trips_keeps_rows_and_flags(spark, sf0001):
    raw = trip_records_in(spark, sf0001)
    silver = cleaning.silver_from_raw(raw)
    assert silver.count() == raw.count()
    assert silver.columns[-5:] == [
        "IS_PASSENGER_COUNT_MISSING",
        "IS_STORED_BEFORE_TRANSMISSION_FLAG_MISSING",
        "IS_STATE_CONGESTION_SURCHARGE_AMOUNT_USD_MISSING",
        "IS_AIRPORT_PICKUP_FEE_AMOUNT_USD_MISSING",
        "TRIP_DURATION_IN_MINUTES",
    ]
    missing = raw.agg(F.count_if(F.col("passenger_count").isNull())).first()[0]
    assert silver.agg(F.sum("IS_PASSENGER_COUNT_MISSING")).first()[0] == missing
    nulls = silver.agg(
        *[F.count_if(F.col(c).isNull()) for c in ("FARE_RATE_CODE", "PASSENGER_COUNT", "STORED_BEFORE_TRANSMISSION_FLAG")]
    ).first()
    assert tuple(nulls) == (0, 0, 0)


def test_frequency_table(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,)], "v bigint")
    got = [tuple(r) for r in profiling.frequency_table(df, "v").collect()]
    assert got == [(1, 2, 50.0), (None, 1, 25.0), (2, 1, 25.0)]


def test_percent_half_up_at_boundaries(spark):
    df = spark.createDataFrame([(1, 800), (29, 200), (1, 3)], "c long, t long")
    got = [r[0] for r in df.select(profiling.percent_half_up(F.col("c"), F.col("t"))).collect()]
    assert got == [0.13, 14.5, 33.33]


def test_missing_value_profile(spark):
    df = spark.createDataFrame([("Y",), (None,), ("",), ("  ",), ("\t",)], "s string")
    row = profiling.missing_value_profile(df).first()
    assert tuple(row) == ("s", 1, 2, 20.0, 40.0)


def test_missing_value_profile_empty_input(spark):
    df = spark.createDataFrame([], "s string, n double")
    rows = profiling.missing_value_profile(df).collect()
    assert [(r.NULL_COUNT, r.NULL_PERCENTAGE) for r in rows] == [(0, None), (0, None)]


def test_json_sample_round_trips_and_repeats(spark, sf0001):
    bronze_rows = cleaning.canonical_rename(trip_records_in(spark, sf0001))
    first = [r[0] for r in profiling.json_row_sample(bronze_rows, 3).collect()]
    again = [r[0] for r in profiling.json_row_sample(bronze_rows, 3).collect()]
    assert first == again and len(first) == 3
    schema = bronze_rows.schema
    decoded = spark.createDataFrame([(j,) for j in first], "j string").select(
        F.from_json("j", schema).alias("r")
    ).select("r.*")
    assert decoded.exceptAll(bronze_rows).count() == 0
    keys = list(json.loads(first[0]))
    assert keys == [c for c in bronze_rows.columns if c in keys]


def test_column_frequency_report_texts(spark):
    df = cleaning.clean_trips(
        bronze(spark, [{"METER_ENGAGED_AT": ts("2025-01-06 10:00:00"), "minutes": 12.5}])
    )
    report = {(r.COLUMN_NAME, r.VALUE): r["count"] for r in profiling.column_frequency_report(df).collect()}
    assert report[("TRIP_DURATION_IN_MINUTES", "12.50")] == 1
    assert report[("FARE_RATE_CODE", "1")] == 1


def test_legacy_conversion_is_exact(spark):
    from farelane.operators.legacy import conform_legacy
    from farelane.schema import LEGACY_TRIP_SCHEMA

    row = {f.name: None for f in LEGACY_TRIP_SCHEMA.fields}
    row.update(VendorID=2, passenger_count=3.0, RatecodeID=1.0, PULocationID=7, airport_fee=1.75)
    ok = spark.createDataFrame([tuple(row[f.name] for f in LEGACY_TRIP_SCHEMA.fields)], LEGACY_TRIP_SCHEMA)
    out = conform_legacy(ok).first()
    assert (out.VendorID, out.passenger_count, out.Airport_fee, out.cbd_congestion_fee) == (2, 3, 1.75, None)
    assert isinstance(conform_legacy(ok).schema["VendorID"].dataType, T.IntegerType)
    row.update(passenger_count=2.5)
    bad = spark.createDataFrame([tuple(row[f.name] for f in LEGACY_TRIP_SCHEMA.fields)], LEGACY_TRIP_SCHEMA)
    try:
        conform_legacy(bad).collect()
    except Exception as err:
        assert "cannot convert exactly" in str(err)
    else:
        raise AssertionError("a fractional passenger count must fail")


def test_percent_half_up_is_exact_for_huge_counts(spark):
    # 2**53 + 1 rows in total cannot be held exactly by a double.
    total = 2**53 + 1
    df = spark.createDataFrame([(total // 8, total)], "c long, t long")
    got = df.select(profiling.percent_half_up(F.col("c"), F.col("t"))).first()[0]
    assert got == 12.5


def test_json_sample_keeps_microseconds(spark):
    row = bronze(spark, [{"METER_ENGAGED_AT": ts("2025-01-06 10:00:00.123456"), "minutes": 1}])
    text = profiling.json_row_sample(row, 1).first()[0]
    assert '"METER_ENGAGED_AT":"2025-01-06T10:00:00.123456"' in text
    decoded = spark.createDataFrame([(text,)], "j string").select(F.from_json("j", row.schema).alias("r"))
    assert decoded.select("r.*").exceptAll(row).count() == 0
