"""Profiles, checks, volatility, advice and features agree with their reference SQL."""

from __future__ import annotations

import pytest

from farelane.operators import features, occupancy, profiling, quality, recommend, volatility, zones
from farelane.plans import datasets
from farelane.streaming import feed
from tests.compare import assert_same_rows

CASES = [
    (datasets.frequency_table, profiling.FREQUENCY_TABLE_PASSENGER_COUNT_SQL),
    (datasets.missing_value_profile, profiling.MISSING_VALUE_PROFILE_SQL),
    (datasets.column_frequency_report, profiling.COLUMN_FREQUENCY_REPORT_SQL),
    (datasets.duplicate_trip_rows, quality.DUPLICATE_TRIP_ROWS_SQL),
    (datasets.silver_anomaly_summary, quality.SILVER_ANOMALY_SUMMARY_SQL),
    (datasets.zone_reference_check, quality.ZONE_REFERENCE_CHECK_SQL),
    (datasets.charge_reconciliation_daily, quality.CHARGE_RECONCILIATION_DAILY_SQL),
    (datasets.trip_quality_gate_job, quality.TRIP_QUALITY_GATE_SQL),
    (datasets.trips_in_progress_hourly, occupancy.TRIPS_IN_PROGRESS_HOURLY_SQL),
    (datasets.feed_arrival_hourly_stream, feed.FEED_ARRIVAL_HOURLY_STREAM_SQL),
    (datasets.zone_demand_hourly_named, zones.ZONE_DEMAND_HOURLY_NAMED_SQL),
    (datasets.borough_trip_fact_daily, zones.BOROUGH_TRIP_FACT_DAILY_SQL),
    (datasets.demand_volatility_daily, volatility.DEMAND_VOLATILITY_DAILY_SQL),
    (datasets.demand_volatility_hourly, volatility.DEMAND_VOLATILITY_HOURLY_SQL),
    (datasets.zone_demand_volatility_daily, volatility.ZONE_DEMAND_VOLATILITY_DAILY_SQL),
    (datasets.revenue_volatility_daily, volatility.REVENUE_VOLATILITY_DAILY_SQL),
    (datasets.revenue_volatility_weekly, volatility.REVENUE_VOLATILITY_WEEKLY_SQL),
    (datasets.zone_revenue_volatility_weekly, volatility.ZONE_REVENUE_VOLATILITY_WEEKLY_SQL),
    (datasets.airport_revenue_per_hour, recommend.AIRPORT_REVENUE_PER_HOUR_SQL),
    (datasets.driver_cheat_sheet, recommend.DRIVER_CHEAT_SHEET_SQL),
    (datasets.next_pickup_recommendation, recommend.NEXT_PICKUP_RECOMMENDATION_SQL),
    (datasets.daily_ml_features, features.DAILY_ML_FEATURES_SQL),
    (datasets.zone_daily_ml_features, features.ZONE_DAILY_ML_FEATURES_SQL),
]


@pytest.mark.parametrize("build, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, build, sql):
    assert assert_same_rows(build(spark, sf001), sql, sf001) > 0
