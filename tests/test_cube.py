"""Marts built from the trip cube equal the same marts built from trip rows."""

from __future__ import annotations

import pytest

from farelane.operators import facts, features, recommend, volatility, zones
from farelane.operators.cleaning import silver_from_raw
from farelane.operators.cube import TripSource
from farelane.sources.trips import taxi_zones_in, trip_records_in

MARTS = [
    facts.trip_fact_daily,
    facts.trip_fact_hourly,
    facts.zone_demand_hourly,
    facts.fleet_supply_demand,
    facts.shift_change_uplift,
    volatility.demand_volatility_daily,
    volatility.demand_volatility_hourly,
    volatility.zone_demand_volatility_daily,
    volatility.revenue_volatility_daily,
    volatility.revenue_volatility_weekly,
    volatility.zone_revenue_volatility_weekly,
    recommend.airport_revenue_per_hour,
    recommend.driver_cheat_sheet,
    features.daily_ml_features,
    features.zone_daily_ml_features,
]


@pytest.fixture(scope="module")
def sources(spark, sf001):
    silver = silver_from_raw(trip_records_in(spark, sf001))
    cube = TripSource(TripSource.cube(silver).df.checkpoint(), True)
    return silver, cube


def _same(a, b):
    assert a.columns == b.columns
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0


@pytest.mark.parametrize("mart", MARTS, ids=[m.__name__ for m in MARTS])
def test_cube_gives_identical_rows(sources, mart):
    silver, cube = sources
    _same(mart(silver), mart(cube))


def test_cube_borough_and_named(spark, sf001, sources):
    silver, cube = sources
    lookup = taxi_zones_in(spark, sf001)
    _same(zones.borough_trip_fact_daily(silver, lookup), zones.borough_trip_fact_daily(cube, lookup))
    _same(zones.zone_demand_hourly_named(silver, lookup), zones.zone_demand_hourly_named(cube, lookup))
