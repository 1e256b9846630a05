"""Marts on small hand-computed tables (all trips made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from farelane.operators import facts, features, recommend, volatility
from farelane.operators.cube import TripSource
from tests.builders import silver, ts

SAT = "2024-01-06"


@pytest.fixture(scope="module")
def saturday(spark):
    # Three trips on Saturday 2024-01-06.
    return silver(
        spark,
        [
            {"METER_ENGAGED_AT": ts(f"{SAT} 15:05:00"), "minutes": 10, "PICKUP_TAXI_ZONE_ID": 1,
             "TOTAL_CHARGE_AMOUNT_USD": 10.0, "BASE_FARE_AMOUNT_USD": 8.0, "TIP_AMOUNT_USD": 1.0,
             "TRIP_DISTANCE_MILES": 1.0, "AIRPORT_PICKUP_FEE_AMOUNT_USD": 0.0},
            {"METER_ENGAGED_AT": ts(f"{SAT} 15:40:00"), "minutes": 30, "PICKUP_TAXI_ZONE_ID": 2,
             "TOTAL_CHARGE_AMOUNT_USD": 50.0, "BASE_FARE_AMOUNT_USD": 40.0, "TIP_AMOUNT_USD": 10.0,
             "TRIP_DISTANCE_MILES": 9.0, "AIRPORT_PICKUP_FEE_AMOUNT_USD": 1.75},
            {"METER_ENGAGED_AT": ts(f"{SAT} 18:00:00"), "minutes": 20, "PICKUP_TAXI_ZONE_ID": 1,
             "TOTAL_CHARGE_AMOUNT_USD": 30.0, "BASE_FARE_AMOUNT_USD": 0.0, "TIP_AMOUNT_USD": 0.0,
             "TRIP_DISTANCE_MILES": 5.0, "AIRPORT_PICKUP_FEE_AMOUNT_USD": 0.0},
        ],
    )


def rows(df, order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_trip_fact_daily(saturday):
    assert rows(facts.trip_fact_daily(saturday), ["TRIP_DATE"]) == [
        (dt.date(2024, 1, 6), "Sat", 1, 3, 90.0, 30.0, 20.0)
    ]


def test_trip_fact_hourly(saturday):
    got = [r[4:] for r in rows(facts.trip_fact_hourly(saturday), ["TRIP_HOUR"])]
    assert got == [(2, 60.0, 30.0, 5.0, 20.0, 5.5, 0.5), (1, 30.0, 30.0, 5.0, 20.0, 0.0, 0.0)]


def test_zone_demand_hourly(saturday):
    assert [r[3] for r in facts.zone_demand_hourly(saturday).collect()] == [1, 1, 1]


def test_fleet_and_shift(saturday):
    assert rows(facts.fleet_supply_demand(saturday), ["HOUR"]) == [(15, 7, 2, 60.0), (18, 7, 1, 30.0)]
    got = rows(facts.shift_change_uplift(saturday), ["HOUR"])
    assert [(h, n, a) for h, n, a, _, _ in got] == [(15, 2, 30.0), (18, 1, 30.0)]
    assert got[0][3] == pytest.approx(2.3) and got[0][4] == 2.0
    assert got[1][3] == pytest.approx(1.15) and got[1][4] == 1.25


def test_tip_profile(saturday):
    assert rows(facts.tip_profile(saturday), ["PICKUP_TAXI_ZONE_ID"]) == [
        (1, 15, 7, 0.125, 0.125),
        (2, 15, 7, 0.25, 0.25),
    ]


def test_airport_revenue_per_hour(saturday):
    got = rows(recommend.airport_revenue_per_hour(saturday), ["HOUR"])
    assert len(got) == 1
    hour, dow, air, city, ratio, advice = got[0]
    assert (hour, dow, air, city, advice) == (15, 7, 100.0, 60.0, "FORCE_AIRPORT")
    assert ratio == pytest.approx(1.6667, abs=1e-4)


def _daily_series(spark, values, start="2025-01-06"):
    """One trip per day with the given totals, on consecutive days."""
    base = dt.datetime.fromisoformat(f"{start} 10:00:00")
    return silver(
        spark,
        [{"METER_ENGAGED_AT": base + dt.timedelta(days=i), "minutes": 10, "TOTAL_CHARGE_AMOUNT_USD": float(v)}
         for i, v in enumerate(values)],
    )


def _trips_per_day(spark, counts):
    base = dt.datetime.fromisoformat("2025-01-06 10:00:00")
    trips = []
    for i, n in enumerate(counts):
        trips += [{"METER_ENGAGED_AT": base + dt.timedelta(days=i), "minutes": 5}] * n
    return silver(spark, trips)


@pytest.mark.parametrize(
    "counts, index, level",
    [([7, 10, 13], 0.3, "MEDIUM"), ([5, 10, 15], 0.5, "HIGH"), ([5], None, "LOW")],
)
def test_demand_volatility(spark, counts, index, level):
    row = volatility.demand_volatility_daily(_trips_per_day(spark, counts)).first()
    assert row.VOLATILITY_LEVEL == level
    assert (row.DEMAND_VOLATILITY_INDEX is None) if index is None else row.DEMAND_VOLATILITY_INDEX == pytest.approx(index)


def test_revenue_volatility(spark):
    row = volatility.revenue_volatility_daily(_daily_series(spark, [100, 110, 90])).first()
    assert row.REVENUE_VOLATILITY_INDEX == pytest.approx(0.1) and row.VOLATILITY_LEVEL == "LOW"


def _weekly(spark, values):
    base = dt.datetime.fromisoformat("2025-01-06 10:00:00")
    return silver(
        spark,
        [{"METER_ENGAGED_AT": base + dt.timedelta(weeks=i), "minutes": 10, "TOTAL_CHARGE_AMOUNT_USD": float(v)}
         for i, v in enumerate(values)],
    )


def test_weekly_band(spark):
    out = volatility.revenue_volatility_weekly(_weekly(spark, [100, 110, 90, 120, 200])).collect()
    scores = [r.WEEKLY_REVENUE_DEVIATION_SCORE for r in out]
    assert scores == pytest.approx([0, 0, 2.1213, 2.0, 7.3587], abs=1e-4)
    assert [r.IS_WEEKLY_REVENUE_ANOMALY for r in out] == [None, None, True, False, True]
    assert [r.DEVIATION_LEVEL for r in out] == ["NORMAL", "NORMAL", "HIGH", "MEDIUM", "EXTREME"]


def test_weekly_band_zero_spread(spark):
    third = volatility.revenue_volatility_weekly(_weekly(spark, [100, 100, 150])).collect()[2]
    assert (third.WEEKLY_REVENUE_DEVIATION_SCORE, third.DEVIATION_LEVEL, third.IS_WEEKLY_REVENUE_ANOMALY) == (
        0.0, "NORMAL", True,
    )


@pytest.mark.parametrize("airport_total, advice", [(78.0, "FORCE_AIRPORT"), (54.0, "AVOID_AIRPORT"), (60.0, "NEUTRAL")])
def test_airport_advice(spark, airport_total, advice):
    t = ts("2025-01-06 09:00:00")
    df = silver(spark, [
        {"METER_ENGAGED_AT": t, "minutes": 60, "TOTAL_CHARGE_AMOUNT_USD": 60.0},
        {"METER_ENGAGED_AT": t, "minutes": 60, "TOTAL_CHARGE_AMOUNT_USD": airport_total,
         "AIRPORT_PICKUP_FEE_AMOUNT_USD": 1.75},
    ])
    assert recommend.airport_revenue_per_hour(df).first().RECOMMENDATION == advice


def test_airport_without_city_trips(spark):
    df = silver(spark, [{"METER_ENGAGED_AT": ts("2025-01-06 09:00:00"), "minutes": 60,
                          "TOTAL_CHARGE_AMOUNT_USD": 60.0, "AIRPORT_PICKUP_FEE_AMOUNT_USD": 1.75}])
    row = recommend.airport_revenue_per_hour(df).first()
    assert (row.AIRPORT_ADVANTAGE_RATIO, row.RECOMMENDATION) == (None, "NEUTRAL")


def test_cheat_sheet_ranking(spark):
    t = ts("2025-01-06 08:10:00")
    trips = (
        [{"METER_ENGAGED_AT": t, "minutes": 5, "PICKUP_TAXI_ZONE_ID": 1, "TOTAL_CHARGE_AMOUNT_USD": 10.0}] * 30
        + [{"METER_ENGAGED_AT": t, "minutes": 5, "PICKUP_TAXI_ZONE_ID": 2, "TOTAL_CHARGE_AMOUNT_USD": 100.0}] * 29
        + [{"METER_ENGAGED_AT": t, "minutes": 5, "PICKUP_TAXI_ZONE_ID": 3, "TOTAL_CHARGE_AMOUNT_USD": 20.0}] * 30
    )
    got = rows(recommend.driver_cheat_sheet(silver(spark, trips)), ["PICKUP_TAXI_ZONE_ID"])
    assert [(r[6], r[7]) for r in got] == [(300.0, 0.5), (None, 0.0), (600.0, 1.0)]


def test_cheat_sheet_next_hour(spark):
    trips = []
    for hour, total in ((8, 10.0), (10, 12.0), (11, 8.0)):
        trips += [{"METER_ENGAGED_AT": ts(f"2025-01-06 {hour:02d}:10:00"), "minutes": 5,
                   "TOTAL_CHARGE_AMOUNT_USD": total}] * 30
    got = rows(recommend.driver_cheat_sheet(silver(spark, trips)), ["PICKUP_HOUR_OF_DAY"])
    assert [r[10] for r in got] == ["WAIT_15_MIN", "MOVE_NOW", "NEUTRAL"]


def _monday_into_zone_9(spark):
    def trip(zone, start, end):
        return {"PICKUP_TAXI_ZONE_ID": zone, "DROP_OFF_TAXI_ZONE_ID": 9,
                "METER_ENGAGED_AT": ts(f"2025-01-06 {start}:00"), "METER_DISENGAGED_AT": ts(f"2025-01-06 {end}:00")}

    return silver(spark, [trip(1, "10:00", "10:05"), trip(1, "10:09", "10:20"),
                          trip(2, "10:15", "10:25"), trip(2, "10:55", "10:59")])


@pytest.mark.parametrize("slice_seconds", [60, 600, 1800])
def test_next_pickup(spark, slice_seconds):
    out = recommend.next_pickup_recommendation(_monday_into_zone_9(spark), slice_seconds=slice_seconds)
    assert rows(out, ["PICKUP_TAXI_ZONE_ID"]) == [
        (9, 1, 10, 2, 4.0, 4.0, 1, 1),
        (9, 2, 10, 2, 30.0, 30.0, 1, 0),
    ]


def test_next_pickup_tied_pickups(spark):
    def trip(start, end):
        return {"PICKUP_TAXI_ZONE_ID": 1, "DROP_OFF_TAXI_ZONE_ID": 9,
                "METER_ENGAGED_AT": ts(f"2025-01-06 {start}:00"), "METER_DISENGAGED_AT": ts(f"2025-01-06 {end}:00")}

    df = silver(spark, [trip("10:00", "10:05"), trip("10:00", "10:08"), trip("10:10", "10:20")])
    gaps = recommend.next_pickup_gaps(df).where(F.col("_gap_s").between(0, 1800))
    assert [(r._gap_s, r._n) for r in gaps.collect()] == [(120, 1)]


def _gaps_by_one_window(trips):
    """Brute force: one window over each whole (drop-off zone, hour, weekday) group."""
    from pyspark.sql import Window

    group = ["DROP_OFF_TAXI_ZONE_ID", "HOUR", "DOW"]
    keyed = trips.select(
        "DROP_OFF_TAXI_ZONE_ID",
        "PICKUP_TAXI_ZONE_ID",
        F.hour("METER_DISENGAGED_AT").alias("HOUR"),
        F.dayofweek("METER_DISENGAGED_AT").alias("DOW"),
        "METER_ENGAGED_AT",
        "METER_DISENGAGED_AT",
    )
    w = Window.partitionBy(*group).orderBy(
        F.col("METER_ENGAGED_AT").asc_nulls_first(),
        F.col("METER_DISENGAGED_AT").asc_nulls_first(),
        F.col("PICKUP_TAXI_ZONE_ID").asc_nulls_first(),
    )
    nxt = F.lead(F.unix_timestamp("METER_ENGAGED_AT")).over(w)
    return keyed.select(
        *group, "PICKUP_TAXI_ZONE_ID", (nxt - F.unix_timestamp("METER_DISENGAGED_AT")).alias("_gap_s")
    ).groupBy(*group, "PICKUP_TAXI_ZONE_ID", "_gap_s").agg(F.count(F.lit(1)).alias("_n"))


@pytest.mark.parametrize("slice_seconds", [1, 300, 1800])
def test_next_pickup_slices_match_one_window(spark, sf001, slice_seconds):
    from farelane.operators.cleaning import silver_from_raw
    from farelane.sources.trips import trip_records_in

    trips = silver_from_raw(trip_records_in(spark, sf001))
    keys = ["DROP_OFF_TAXI_ZONE_ID", "HOUR", "DOW", "PICKUP_TAXI_ZONE_ID", "_gap_s"]
    sliced = (
        recommend.next_pickup_gaps(trips, slice_seconds=slice_seconds)
        .where("_gap_s IS NOT NULL")
        .groupBy(*keys)
        .agg(F.sum("_n").alias("_n"))
    )
    whole = _gaps_by_one_window(trips).where("_gap_s IS NOT NULL")
    assert sliced.count() > 0
    assert sliced.exceptAll(whole).count() == 0 and whole.exceptAll(sliced).count() == 0


def test_daily_features(spark):
    table = features.daily_ml_features(_daily_series(spark, [100] * 7 + [80, 120, 60, 100]))
    got = table.collect()
    assert [r.TRIP_DATE.day for r in got] == [13, 14, 15, 16]
    assert [r.DELTA_PCT_1 for r in got] == pytest.approx([-0.2, 0.5, -0.5, 0.6667], abs=1e-4)
    assert [r.ROLLING_MEAN_7 for r in got] == pytest.approx([100, 97.1429, 100, 94.2857], abs=1e-4)
    assert [r.ROLLING_STD_7 for r in got] == pytest.approx([0, 7.5593, 11.5470, 19.0238], abs=1e-4)
    assert [r.REVENUE_DROP_10P for r in got] == [1, 0, 1, 0]
    assert [r.BELOW_ROLLING_MEAN for r in got] == [1, 0, 1, 0]
    assert [r.HIGH_VOLATILITY for r in got] == [0, 0, 1, 1]


def test_daily_features_ignore_calendar_gaps(spark):
    base = dt.datetime.fromisoformat("2025-01-06 10:00:00")
    values = [100] * 7 + [80, 120, 60, 100]
    gappy = silver(spark, [{"METER_ENGAGED_AT": base + dt.timedelta(days=3 * i), "minutes": 5,
                            "TOTAL_CHARGE_AMOUNT_USD": float(v)} for i, v in enumerate(values)])
    dense = features.daily_ml_features(_daily_series(spark, values)).drop("TRIP_DATE", "DAY_OF_WEEK", "IS_WEEKEND")
    sparse = features.daily_ml_features(gappy).drop("TRIP_DATE", "DAY_OF_WEEK", "IS_WEEKEND")
    assert dense.exceptAll(sparse).count() == 0


def test_daily_features_short_series_is_empty(spark):
    assert features.daily_ml_features(_daily_series(spark, [100, 90])).count() == 0


def test_zero_revenue_day_gives_zero_delta_pct(spark):
    table = features.daily_ml_features(_daily_series(spark, [100] * 7 + [0, 50]))
    assert table.collect()[-1].DELTA_PCT_1 == 0.0


def test_trip_counts_reconcile(spark, sf001):
    from farelane.operators.cleaning import silver_from_raw
    from farelane.sources.trips import trip_records_in

    trips = silver_from_raw(trip_records_in(spark, sf001))
    n = trips.count()
    assert facts.trip_fact_daily(trips).agg(F.sum("TOTAL_TRIPS")).first()[0] == n
    assert facts.trip_fact_hourly(trips).agg(F.sum("TOTAL_TRIPS")).first()[0] == n
    assert facts.zone_demand_hourly(trips).agg(F.sum("TOTAL_TRIPS")).first()[0] == n
    assert facts.fleet_supply_demand(trips).agg(F.sum("TRIP_DEMAND")).first()[0] == n
    assert facts.shift_change_uplift(trips).agg(F.sum("TRIPS")).first()[0] == n
    assert recommend.driver_cheat_sheet(trips).agg(F.sum("TRIP_REQUEST_COUNT")).first()[0] == n


def test_marts_do_not_change_under_repartition(spark, sf001):
    from farelane.operators.cleaning import silver_from_raw
    from farelane.sources.trips import trip_records_in

    trips = silver_from_raw(trip_records_in(spark, sf001))
    shuffled = trips.repartition(13)
    for mart in (facts.trip_fact_hourly, volatility.revenue_volatility_daily, features.daily_ml_features):
        a, b = mart(trips), mart(shuffled)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_trip_source_over_cube_equals_rows(spark, saturday):
    cube = TripSource.cube(saturday)
    assert rows(facts.trip_fact_hourly(cube), ["TRIP_HOUR"]) == rows(facts.trip_fact_hourly(saturday), ["TRIP_HOUR"])


def test_refunds_disputes_and_payment_mix(spark):
    t = ts("2025-01-06 09:00:00")
    df = silver(spark, [
        {"METER_ENGAGED_AT": t, "minutes": 5, "TOTAL_CHARGE_AMOUNT_USD": -12.5, "PAYMENT_METHOD_CODE": 4},
        {"METER_ENGAGED_AT": t, "minutes": 5, "TOTAL_CHARGE_AMOUNT_USD": 20.0, "BASE_FARE_AMOUNT_USD": 0.0,
         "PAYMENT_METHOD_CODE": 2},
        {"METER_ENGAGED_AT": t, "minutes": 5, "TOTAL_CHARGE_AMOUNT_USD": 30.0, "TIP_AMOUNT_USD": 5.0,
         "PAYMENT_METHOD_CODE": 1},
        {"METER_ENGAGED_AT": t, "minutes": 5, "TOTAL_CHARGE_AMOUNT_USD": 10.0, "PAYMENT_METHOD_CODE": 9},
    ])
    row = facts.refund_dispute_daily(df).first()
    assert (row.TOTAL_TRIPS, row.REFUND_TRIPS, row.REFUNDED_USD, row.DISPUTE_TRIPS, row.ZERO_FARE_TRIPS) == (
        4, 1, 12.5, 1, 1,
    )
    mix = {r.PAYMENT_METHOD_CODE: r for r in facts.payment_mix_daily(df).collect()}
    assert mix[1].PAYMENT_METHOD == "card" and mix[1].TIPPED_TRIP_SHARE == 1.0 and mix[1].TOTAL_TIP_USD == 5.0
    assert mix[4].PAYMENT_METHOD == "dispute" and mix[4].TOTAL_REVENUE_USD == -12.5
    assert mix[9].PAYMENT_METHOD is None


def test_zone_flow_matrix(spark):
    t = ts("2025-01-06 09:00:00")
    df = silver(spark, [
        {"METER_ENGAGED_AT": t, "minutes": 10, "PICKUP_TAXI_ZONE_ID": 1, "DROP_OFF_TAXI_ZONE_ID": 2},
        {"METER_ENGAGED_AT": t, "minutes": 20, "PICKUP_TAXI_ZONE_ID": 1, "DROP_OFF_TAXI_ZONE_ID": 2},
        {"METER_ENGAGED_AT": t, "minutes": 5, "PICKUP_TAXI_ZONE_ID": 2, "DROP_OFF_TAXI_ZONE_ID": 1},
    ])
    got = rows(facts.zone_flow_matrix(df), ["PICKUP_TAXI_ZONE_ID"])
    assert [(r[0], r[1], r[2], r[3]) for r in got] == [(1, 2, 2, 15.0), (2, 1, 1, 5.0)]


def test_next_pickup_copies_are_counted_without_expanding(spark):
    def trip(start, end):
        return {"PICKUP_TAXI_ZONE_ID": 1, "DROP_OFF_TAXI_ZONE_ID": 9,
                "METER_ENGAGED_AT": ts(f"2025-01-06 {start}:00"), "METER_DISENGAGED_AT": ts(f"2025-01-06 {end}:00")}

    # One trip stored 50 times, then a later trip: 49 twin gaps of -5 min and one gap of 3 min.
    df = silver(spark, [trip("10:00", "10:05")] * 50 + [trip("10:08", "10:20")])
    gaps = {(r._gap_s, r._n) for r in recommend.next_pickup_gaps(df).where("_gap_s IS NOT NULL").collect()}
    assert gaps == {(-300, 49), (180, 1)}
    row = recommend.next_pickup_recommendation(df).first()
    assert (row.OBS, row.AVG_IDLE_MIN, row.FAST_PICKUP_MIN, row.PICKUP_PROB_5MIN) == (1, 3.0, 3.0, 1)
