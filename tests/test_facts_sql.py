"""The fact marts agree with their reference SQL on the test tables."""

from __future__ import annotations

import pytest

from farelane.operators import cleaning, facts
from farelane.plans import datasets
from tests.compare import assert_same_rows

CASES = [
    (datasets.clean_trips, cleaning.SILVER_TRIPS_SQL),
    (datasets.trip_fact_daily, facts.TRIP_FACT_DAILY_SQL),
    (datasets.raw_to_trip_fact_daily, facts.TRIP_FACT_DAILY_SQL),
    (datasets.trip_fact_hourly, facts.TRIP_FACT_HOURLY_SQL),
    (datasets.zone_demand_hourly, facts.ZONE_DEMAND_HOURLY_SQL),
    (datasets.fleet_supply_demand, facts.FLEET_SUPPLY_DEMAND_SQL),
    (datasets.shift_change_uplift, facts.SHIFT_CHANGE_UPLIFT_SQL),
    (datasets.tip_profile, facts.TIP_PROFILE_SQL),
    (datasets.payment_mix_daily, facts.PAYMENT_MIX_DAILY_SQL),
    (datasets.zone_flow_matrix, facts.ZONE_FLOW_MATRIX_SQL),
    (datasets.refund_dispute_daily, facts.REFUND_DISPUTE_DAILY_SQL),
    (datasets.zone_refund_dispute_daily, facts.ZONE_REFUND_DISPUTE_DAILY_SQL),
]


@pytest.mark.parametrize("build, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, build, sql):
    assert assert_same_rows(build(spark, sf001), sql, sf001) > 0
