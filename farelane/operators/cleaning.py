"""Bronze naming and the silver cleaning rules.

A rule is a ``DataFrame -> DataFrame`` function. Rules never drop a row:
refunds, zero distances, odd times and repeated rows all reach the marts.
Each imputing rule appends a 0/1 ``IS_..._MISSING`` flag computed from the
input value before it fills the gap, so cleaning an already clean table
resets the flags to 0; silver is therefore always built from bronze.

All rules are projections. Catalyst collapses a chain of them into one
``Project`` over the scan, so cleaning costs no extra pass.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.schema import CANONICAL_NAMES, DROPOFF, DURATION, PICKUP

Rule = Callable[[DataFrame], DataFrame]

# Fare rate codes that are valid as recorded; anything else is unknown (99).
VALID_RATE_CODES = (1, 2, 3, 4, 5, 6)
UNKNOWN_RATE_CODE = 99


def canonical_rename(
    df: DataFrame,
    mapping: Mapping[str, str] | None = None,
    only: Iterable[str] | None = None,
) -> DataFrame:
    """Rename raw columns to canonical names by exact, case-sensitive match.

    ``mapping`` defaults to the standard dictionary; ``only`` restricts it to
    some raw names. Columns whose name is not in the mapping (for example a
    lower-case ``airport_fee``) keep their name, mapping entries absent from
    the input are skipped, and column order is kept.
    """
    mapping = dict(CANONICAL_NAMES if mapping is None else mapping)
    if only is not None:
        keep = set(only)
        mapping = {k: v for k, v in mapping.items() if k in keep}
    # Spark resolves names case-insensitively by default, so build the
    # projection from the exact stored names instead of withColumnsRenamed.
    return df.select(
        *[F.col(f"`{name}`").alias(mapping.get(name, name)) for name in df.columns]
    )


def clean_rate_code(df: DataFrame, column: str = "FARE_RATE_CODE") -> DataFrame:
    """A rate code that is NULL or not in 1..6 becomes 99. No flag is added."""
    c = F.col(column)
    fixed = F.when(c.isin(*VALID_RATE_CODES), c).otherwise(F.lit(UNKNOWN_RATE_CODE))
    return df.withColumn(column, fixed.cast("bigint"))


def flag_and_fill(df: DataFrame, column: str, fill, flag: str | None = None) -> DataFrame:
    """Append ``IS_<column>_MISSING`` (1 where NULL) and fill NULLs with ``fill``.

    Non-NULL values pass through unchanged, including blanks, NaN and
    negative amounts.
    """
    flag = flag or f"IS_{column}_MISSING"
    c = F.col(column)
    dtype = df.schema[column].dataType
    return df.withColumns(
        {
            column: F.coalesce(c, F.lit(fill).cast(dtype)),
            flag: c.isNull().cast("int"),
        }
    )


def impute_passenger_count(df: DataFrame) -> DataFrame:
    """Flag missing passenger counts and fill them with 0."""
    return flag_and_fill(df, "PASSENGER_COUNT", 0)


def impute_store_flag(df: DataFrame) -> DataFrame:
    """Flag missing store-and-forward flags and fill them with 'N'."""
    return flag_and_fill(df, "STORED_BEFORE_TRANSMISSION_FLAG", "N")


def impute_congestion_surcharge(df: DataFrame) -> DataFrame:
    """Flag missing state congestion surcharges and fill them with 0.0."""
    return flag_and_fill(df, "STATE_CONGESTION_SURCHARGE_AMOUNT_USD", 0.0)


def impute_airport_fee(df: DataFrame) -> DataFrame:
    """Flag missing airport pickup fees and fill them with 0.0."""
    return flag_and_fill(df, "AIRPORT_PICKUP_FEE_AMOUNT_USD", 0.0)


def duration_minutes(start: Column | str, end: Column | str) -> Column:
    """(whole epoch seconds of end - of start) / 60, rounded half up to 2 decimals.

    On ``timestamp_ntz`` the epoch seconds are wall-clock seconds, so a
    clock change never adds or removes an hour. NULL if either end is NULL;
    negative when the end precedes the start.
    """
    secs = F.unix_timestamp(end) - F.unix_timestamp(start)
    return F.round(secs / F.lit(60.0), 2)


def trip_duration(df: DataFrame) -> DataFrame:
    """Append TRIP_DURATION_IN_MINUTES from meter-on and meter-off times."""
    return df.withColumn(DURATION, duration_minutes(PICKUP, DROPOFF))


# The standard silver rules, in the order they apply.
STANDARD_RULES: tuple[Rule, ...] = (
    clean_rate_code,
    impute_passenger_count,
    impute_store_flag,
    impute_congestion_surcharge,
    impute_airport_fee,
    trip_duration,
)


def clean_trips(df: DataFrame, rules: Iterable[Rule] = STANDARD_RULES) -> DataFrame:
    """Apply table rules in order; the standard list turns 20 columns into 25."""
    for rule in rules:
        df = df.transform(rule)
    return df


def bronze_from_raw(raw: DataFrame) -> DataFrame:
    """The bronze rows: raw trips under canonical names."""
    return canonical_rename(raw)


def silver_from_raw(raw: DataFrame) -> DataFrame:
    """The silver rows: raw trips renamed, then cleaned."""
    return clean_trips(canonical_rename(raw))


# Reference SQL (DuckDB) of the silver rows over the raw ``trip_records``.
# Used by tests and by the SQL of every mart over silver trips.
SILVER_TRIPS_SQL = """
SELECT
  VendorID AS PROVIDER_VENDOR_ID,
  tpep_pickup_datetime AS METER_ENGAGED_AT,
  tpep_dropoff_datetime AS METER_DISENGAGED_AT,
  coalesce(passenger_count, 0) AS PASSENGER_COUNT,
  trip_distance AS TRIP_DISTANCE_MILES,
  CASE WHEN RatecodeID IN (1, 2, 3, 4, 5, 6) THEN RatecodeID ELSE 99 END::BIGINT AS FARE_RATE_CODE,
  coalesce(store_and_fwd_flag, 'N') AS STORED_BEFORE_TRANSMISSION_FLAG,
  PULocationID AS PICKUP_TAXI_ZONE_ID,
  DOLocationID AS DROP_OFF_TAXI_ZONE_ID,
  payment_type AS PAYMENT_METHOD_CODE,
  fare_amount AS BASE_FARE_AMOUNT_USD,
  extra AS EXTRA_CHARGES_AMOUNT_USD,
  mta_tax AS MTA_TAX_AMOUNT_USD,
  tip_amount AS TIP_AMOUNT_USD,
  tolls_amount AS TOLLS_AMOUNT_USD,
  improvement_surcharge AS IMPROVEMENT_SURCHARGE_AMOUNT_USD,
  total_amount AS TOTAL_CHARGE_AMOUNT_USD,
  coalesce(congestion_surcharge, 0.0) AS STATE_CONGESTION_SURCHARGE_AMOUNT_USD,
  coalesce(Airport_fee, 0.0) AS AIRPORT_PICKUP_FEE_AMOUNT_USD,
  cbd_congestion_fee AS MTA_CBD_CONGESTION_FEE_AMOUNT_USD,
  (passenger_count IS NULL)::INT AS IS_PASSENGER_COUNT_MISSING,
  (store_and_fwd_flag IS NULL)::INT AS IS_STORED_BEFORE_TRANSMISSION_FLAG_MISSING,
  (congestion_surcharge IS NULL)::INT AS IS_STATE_CONGESTION_SURCHARGE_AMOUNT_USD_MISSING,
  (Airport_fee IS NULL)::INT AS IS_AIRPORT_PICKUP_FEE_AMOUNT_USD_MISSING,
  round((epoch_us(tpep_dropoff_datetime) // 1000000 - epoch_us(tpep_pickup_datetime) // 1000000) / 60.0, 2)
    AS TRIP_DURATION_IN_MINUTES
FROM trip_records
"""

_RENAMED = ",\n  ".join(f'"{raw}" AS {canon}' for raw, canon in CANONICAL_NAMES.items())

# Reference SQL (DuckDB) of the bronze rows and of each rule over them.
BRONZE_TRIPS_SQL = f"SELECT\n  {_RENAMED}\nFROM trip_records\n"


def _one_rule(replace: dict[str, str], added: str | None = None) -> str:
    cols = []
    for raw, canon in CANONICAL_NAMES.items():
        cols.append(replace.get(canon, f'"{raw}"') + f" AS {canon}")
    if added:
        cols.append(added)
    return "SELECT\n  " + ",\n  ".join(cols) + "\nFROM trip_records\n"


CLEAN_RATE_CODE_SQL = _one_rule(
    {"FARE_RATE_CODE": "CASE WHEN RatecodeID IN (1, 2, 3, 4, 5, 6) THEN RatecodeID ELSE 99 END::BIGINT"}
)
IMPUTE_PASSENGER_COUNT_SQL = _one_rule(
    {"PASSENGER_COUNT": "coalesce(passenger_count, 0)"},
    "(passenger_count IS NULL)::INT AS IS_PASSENGER_COUNT_MISSING",
)
IMPUTE_STORE_FLAG_SQL = _one_rule(
    {"STORED_BEFORE_TRANSMISSION_FLAG": "coalesce(store_and_fwd_flag, 'N')"},
    "(store_and_fwd_flag IS NULL)::INT AS IS_STORED_BEFORE_TRANSMISSION_FLAG_MISSING",
)
IMPUTE_CONGESTION_SURCHARGE_SQL = _one_rule(
    {"STATE_CONGESTION_SURCHARGE_AMOUNT_USD": "coalesce(congestion_surcharge, 0.0)"},
    "(congestion_surcharge IS NULL)::INT AS IS_STATE_CONGESTION_SURCHARGE_AMOUNT_USD_MISSING",
)
IMPUTE_AIRPORT_FEE_SQL = _one_rule(
    {"AIRPORT_PICKUP_FEE_AMOUNT_USD": "coalesce(Airport_fee, 0.0)"},
    "(Airport_fee IS NULL)::INT AS IS_AIRPORT_PICKUP_FEE_AMOUNT_USD_MISSING",
)
TRIP_DURATION_SQL = _one_rule(
    {},
    "round((epoch_us(tpep_dropoff_datetime) // 1000000 - epoch_us(tpep_pickup_datetime) // 1000000)"
    " / 60.0, 2) AS TRIP_DURATION_IN_MINUTES",
)
