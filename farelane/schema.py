"""Column dictionary and declared schemas of the trip layers."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw column name -> canonical column name, in the order the publisher
# stores the columns. Matching is exact and case-sensitive.
CANONICAL_NAMES: dict[str, str] = {
    "VendorID": "PROVIDER_VENDOR_ID",
    "tpep_pickup_datetime": "METER_ENGAGED_AT",
    "tpep_dropoff_datetime": "METER_DISENGAGED_AT",
    "passenger_count": "PASSENGER_COUNT",
    "trip_distance": "TRIP_DISTANCE_MILES",
    "RatecodeID": "FARE_RATE_CODE",
    "store_and_fwd_flag": "STORED_BEFORE_TRANSMISSION_FLAG",
    "PULocationID": "PICKUP_TAXI_ZONE_ID",
    "DOLocationID": "DROP_OFF_TAXI_ZONE_ID",
    "payment_type": "PAYMENT_METHOD_CODE",
    "fare_amount": "BASE_FARE_AMOUNT_USD",
    "extra": "EXTRA_CHARGES_AMOUNT_USD",
    "mta_tax": "MTA_TAX_AMOUNT_USD",
    "tip_amount": "TIP_AMOUNT_USD",
    "tolls_amount": "TOLLS_AMOUNT_USD",
    "improvement_surcharge": "IMPROVEMENT_SURCHARGE_AMOUNT_USD",
    "total_amount": "TOTAL_CHARGE_AMOUNT_USD",
    "congestion_surcharge": "STATE_CONGESTION_SURCHARGE_AMOUNT_USD",
    "Airport_fee": "AIRPORT_PICKUP_FEE_AMOUNT_USD",
    "cbd_congestion_fee": "MTA_CBD_CONGESTION_FEE_AMOUNT_USD",
}

RAW_COLUMNS = list(CANONICAL_NAMES)
BRONZE_COLUMNS = list(CANONICAL_NAMES.values())

_TS = T.TimestampNTZType()
_MONEY = [
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "Airport_fee",
    "cbd_congestion_fee",
]

_RAW_TYPES: dict[str, T.DataType] = {
    "VendorID": T.IntegerType(),
    "tpep_pickup_datetime": _TS,
    "tpep_dropoff_datetime": _TS,
    "passenger_count": T.LongType(),
    "trip_distance": T.DoubleType(),
    "RatecodeID": T.LongType(),
    "store_and_fwd_flag": T.StringType(),
    "PULocationID": T.IntegerType(),
    "DOLocationID": T.IntegerType(),
    "payment_type": T.LongType(),
    **{name: T.DoubleType() for name in _MONEY},
}

# Current schema version of the raw feed, as stored.
RAW_TRIP_SCHEMA = T.StructType([T.StructField(n, _RAW_TYPES[n], True) for n in RAW_COLUMNS])

# Previous schema version: wider integer ids, whole-number doubles for the
# passenger count and rate code, a lower-case airport fee and no
# central-district fee.
LEGACY_TRIP_SCHEMA = T.StructType(
    [
        T.StructField("VendorID", T.LongType(), True),
        T.StructField("tpep_pickup_datetime", _TS, True),
        T.StructField("tpep_dropoff_datetime", _TS, True),
        T.StructField("passenger_count", T.DoubleType(), True),
        T.StructField("trip_distance", T.DoubleType(), True),
        T.StructField("RatecodeID", T.DoubleType(), True),
        T.StructField("store_and_fwd_flag", T.StringType(), True),
        T.StructField("PULocationID", T.LongType(), True),
        T.StructField("DOLocationID", T.LongType(), True),
        T.StructField("payment_type", T.LongType(), True),
        *[
            T.StructField("airport_fee" if n == "Airport_fee" else n, T.DoubleType(), True)
            for n in _MONEY
            if n != "cbd_congestion_fee"
        ],
    ]
)

# Trip messages of the live feed: a message key, the arrival time, the trip.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.LongType(), True),
        T.StructField("received_at", _TS, True),
        *RAW_TRIP_SCHEMA.fields,
    ]
)

TAXI_ZONE_SCHEMA = T.StructType(
    [
        T.StructField("LocationID", T.IntegerType(), True),
        T.StructField("Borough", T.StringType(), True),
        T.StructField("Zone", T.StringType(), True),
        T.StructField("service_zone", T.StringType(), True),
    ]
)

BRONZE_SCHEMA = T.StructType(
    [T.StructField(CANONICAL_NAMES[f.name], f.dataType, True) for f in RAW_TRIP_SCHEMA.fields]
)

# Columns the silver cleaning rules append, in order.
SILVER_ADDED_COLUMNS = [
    "IS_PASSENGER_COUNT_MISSING",
    "IS_STORED_BEFORE_TRANSMISSION_FLAG_MISSING",
    "IS_STATE_CONGESTION_SURCHARGE_AMOUNT_USD_MISSING",
    "IS_AIRPORT_PICKUP_FEE_AMOUNT_USD_MISSING",
    "TRIP_DURATION_IN_MINUTES",
]
SILVER_COLUMNS = BRONZE_COLUMNS + SILVER_ADDED_COLUMNS

SILVER_SCHEMA = T.StructType(
    BRONZE_SCHEMA.fields
    + [T.StructField(c, T.IntegerType(), True) for c in SILVER_ADDED_COLUMNS[:-1]]
    + [T.StructField(SILVER_ADDED_COLUMNS[-1], T.DoubleType(), True)]
)

# Short names for the silver columns the marts use.
PICKUP = "METER_ENGAGED_AT"
DROPOFF = "METER_DISENGAGED_AT"
PICKUP_ZONE = "PICKUP_TAXI_ZONE_ID"
DROPOFF_ZONE = "DROP_OFF_TAXI_ZONE_ID"
TOTAL = "TOTAL_CHARGE_AMOUNT_USD"
FARE = "BASE_FARE_AMOUNT_USD"
TIP = "TIP_AMOUNT_USD"
DISTANCE = "TRIP_DISTANCE_MILES"
AIRPORT_FEE = "AIRPORT_PICKUP_FEE_AMOUNT_USD"
DURATION = "TRIP_DURATION_IN_MINUTES"
