"""The column dictionary."""

from farelane.schema import CANONICAL_NAMES, RAW_TRIP_SCHEMA, SILVER_COLUMNS


def test_known_pairs():
    assert CANONICAL_NAMES["VendorID"] == "PROVIDER_VENDOR_ID"
    assert CANONICAL_NAMES["tpep_pickup_datetime"] == "METER_ENGAGED_AT"
    assert CANONICAL_NAMES["tpep_dropoff_datetime"] == "METER_DISENGAGED_AT"
    assert CANONICAL_NAMES["RatecodeID"] == "FARE_RATE_CODE"
    assert CANONICAL_NAMES["payment_type"] == "PAYMENT_METHOD_CODE"
    assert CANONICAL_NAMES["PULocationID"] == "PICKUP_TAXI_ZONE_ID"
    assert CANONICAL_NAMES["DOLocationID"] == "DROP_OFF_TAXI_ZONE_ID"


def test_money_columns_end_in_usd():
    for raw in ("fare_amount", "mta_tax", "total_amount"):
        assert CANONICAL_NAMES[raw].endswith("_USD")


def test_names_are_unique():
    assert len(set(CANONICAL_NAMES)) == len(CANONICAL_NAMES) == 20
    assert len(set(CANONICAL_NAMES.values())) == 20


def test_schema_order_matches_dictionary():
    assert RAW_TRIP_SCHEMA.fieldNames() == list(CANONICAL_NAMES)
    assert len(SILVER_COLUMNS) == 25
