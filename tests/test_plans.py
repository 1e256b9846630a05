"""Physical plans: push-down, pruning, single scans and no Python evaluation."""

from __future__ import annotations

import pytest

from farelane.operators import cleaning, facts, features, profiling, recommend, volatility
from farelane.sources.trips import trip_records_in


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def silver(spark, sf0001):
    return cleaning.silver_from_raw(trip_records_in(spark, sf0001))


def test_tip_profile_pushes_the_fare_filter(silver):
    plan = plan_of(facts.tip_profile(silver))
    assert "PushedFilters: [IsNotNull(fare_amount), GreaterThan(fare_amount,0.0)]" in plan


def test_daily_facts_read_only_needed_columns(silver):
    plan = plan_of(facts.trip_fact_daily(silver))
    assert "ReadSchema: struct<tpep_pickup_datetime:timestamp_ntz,tpep_dropoff_datetime:timestamp_ntz,total_amount:double>" in plan


def test_missing_value_profile_scans_once(spark, sf0001):
    bronze = cleaning.canonical_rename(trip_records_in(spark, sf0001))
    assert plan_of(profiling.missing_value_profile(bronze)).count("FileScan parquet") == 1


def test_column_report_scans_twice_at_most(silver):
    # One scan for the counts, one for the total in the scalar subquery.
    assert plan_of(profiling.column_frequency_report(silver)).count("FileScan parquet") <= 2


@pytest.mark.parametrize(
    "mart",
    [
        facts.trip_fact_hourly,
        facts.tip_profile,
        volatility.revenue_volatility_weekly,
        recommend.driver_cheat_sheet,
        recommend.next_pickup_recommendation,
        features.daily_ml_features,
    ],
)
def test_no_python_evaluation(silver, mart):
    plan = plan_of(mart(silver))
    assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_next_pickup_window_is_sliced(silver):
    plan = plan_of(recommend.next_pickup_recommendation(silver))
    assert "_slice" in plan


def test_next_pickup_reads_trips_once(silver):
    mart = recommend.next_pickup_recommendation(silver)
    mart.collect()
    final = plan_of(mart).split("Initial Plan")[0]
    assert final.count("FileScan parquet") == 1 and "ReusedExchange" in final
