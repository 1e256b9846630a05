"""Reference SQL (DuckDB) of the named datasets built from other SQL.

Datasets that write and read back a layer return the same rows as the
query they store, so their SQL is that query's; these texts compose it.
"""

from __future__ import annotations

from farelane.operators import cleaning, facts, features, recommend, volatility
from farelane.operators.model import FEATURES

DAILY_FEATURES_WRITE_SQL = (
    f"SELECT * EXCLUDE (TRIP_DATE), TRIP_DATE FROM ({features.DAILY_ML_FEATURES_SQL})"
)

MART_CSV_EXPORT_SQL = f"SELECT * EXCLUDE (TRIP_DATE), TRIP_DATE FROM ({facts.TRIP_FACT_DAILY_SQL})"

TRIP_FACT_DAILY_ALL_GENERATIONS_SQL = facts.TRIP_FACT_DAILY_SQL.replace(
    "FROM trip_records",
    "FROM (SELECT * FROM trip_records UNION ALL BY NAME SELECT * FROM trip_records_legacy)",
)

# SQL of each gold mart, in the order the gold job writes them.
GOLD_MART_SQL = {
    "trip_fact_daily": facts.TRIP_FACT_DAILY_SQL,
    "trip_fact_hourly": facts.TRIP_FACT_HOURLY_SQL,
    "zone_demand_hourly": facts.ZONE_DEMAND_HOURLY_SQL,
    "fleet_supply_demand": facts.FLEET_SUPPLY_DEMAND_SQL,
    "shift_change_uplift": facts.SHIFT_CHANGE_UPLIFT_SQL,
    "tip_profile": facts.TIP_PROFILE_SQL,
    "demand_volatility_daily": volatility.DEMAND_VOLATILITY_DAILY_SQL,
    "demand_volatility_hourly": volatility.DEMAND_VOLATILITY_HOURLY_SQL,
    "revenue_volatility_daily": volatility.REVENUE_VOLATILITY_DAILY_SQL,
    "revenue_volatility_weekly": volatility.REVENUE_VOLATILITY_WEEKLY_SQL,
    "airport_revenue_per_hour": recommend.AIRPORT_REVENUE_PER_HOUR_SQL,
    "driver_cheat_sheet": recommend.DRIVER_CHEAT_SHEET_SQL,
    "next_pickup_recommendation": recommend.NEXT_PICKUP_RECOMMENDATION_SQL,
    "daily_ml_features": features.DAILY_ML_FEATURES_SQL,
}

GOLD_JOB_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS MART, (SELECT count(*) FROM ({sql})) AS ROW_COUNT"
    for name, sql in GOLD_MART_SQL.items()
)

FULL_REFRESH_JOB_SQL = (
    "SELECT 'bronze' AS LAYER, (SELECT count(*) FROM trip_records) AS ROW_COUNT\nUNION ALL\n"
    "SELECT 'silver', (SELECT count(*) FROM trip_records)\nUNION ALL\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{name}', (SELECT count(*) FROM ({sql}))" for name, sql in GOLD_MART_SQL.items()
    )
)

FEATURE_VECTORS_SQL = f"""SELECT TRIP_DATE, TARGET,
  [{", ".join(f"{c}::DOUBLE" for c in FEATURES)}] AS features
FROM ({features.REVENUE_DROP_LABEL_SQL})
"""

CHRONOLOGICAL_SPLIT_SQL = f"""SELECT TRIP_DATE,
  CASE WHEN row_number() OVER (ORDER BY TRIP_DATE) <= floor(0.8 * count(*) OVER ()) THEN 'train'
       ELSE 'test' END AS SPLIT
FROM ({features.REVENUE_DROP_LABEL_SQL})
"""

CLASS_WEIGHTS_SQL = f"""SELECT TRIP_DATE, TARGET,
  CASE WHEN TARGET = 1 THEN 5.0 ELSE 1.0 END::DOUBLE AS class_weight
FROM ({features.REVENUE_DROP_LABEL_SQL})
"""

BRONZE_SQL = cleaning.BRONZE_TRIPS_SQL
SILVER_SQL = cleaning.SILVER_TRIPS_SQL
