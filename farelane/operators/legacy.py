"""Bring the previous schema version of raw trips to the current one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelane.operators.cleaning import canonical_rename
from farelane.schema import CANONICAL_NAMES, RAW_TRIP_SCHEMA

_INT_RANGE = (-(2**31), 2**31 - 1)
_LONG_RANGE = (-(2**63), 2**63 - 1)


def _exact_int(c: Column, name: str, target: T.DataType) -> Column:
    """Cast to ``target`` only if the value is whole and in range; otherwise fail the job."""
    lo, hi = _INT_RANGE if isinstance(target, T.IntegerType) else _LONG_RANGE
    ok = c.isNull() | ((c == F.floor(c)) & (c >= F.lit(lo)) & (c <= F.lit(hi)))
    message = F.concat(F.lit(f"{name}: cannot convert exactly: "), c.cast("string"))
    return F.when(ok, c.cast(target)).otherwise(F.raise_error(message).cast(target))


def conform_legacy(legacy: DataFrame) -> DataFrame:
    """Legacy raw rows under the current raw names, order and types.

    The lower-case ``airport_fee`` becomes ``Airport_fee``; the missing
    central-district fee is NULL. Whole-number doubles and wide integer ids
    are converted exactly; a fraction or an out-of-range value fails the job
    instead of being rounded or wrapped.
    """
    present = set(legacy.columns)
    cols = []
    for field in RAW_TRIP_SCHEMA.fields:
        name, target = field.name, field.dataType
        source = "airport_fee" if name == "Airport_fee" and name not in present else name
        if source not in present:
            cols.append(F.lit(None).cast(target).alias(name))
            continue
        c = F.col(f"`{source}`")
        src_type = legacy.schema[source].dataType
        if src_type == target:
            cols.append(c.alias(name))
        elif isinstance(target, (T.IntegerType, T.LongType)):
            cols.append(_exact_int(c, source, target).alias(name))
        else:
            cols.append(c.cast(target).alias(name))
    return legacy.select(*cols)


def unified_bronze(current: DataFrame, legacy: DataFrame) -> DataFrame:
    """Both schema versions as one bronze table, with SOURCE_SCHEMA 'current' or 'legacy'."""
    now = canonical_rename(current).withColumn("SOURCE_SCHEMA", F.lit("current"))
    old = canonical_rename(conform_legacy(legacy)).withColumn("SOURCE_SCHEMA", F.lit("legacy"))
    return now.unionByName(old)


def _legacy_select(source: str, tag: str, legacy_names: bool) -> str:
    cols = []
    for raw, canon in CANONICAL_NAMES.items():
        target = RAW_TRIP_SCHEMA[raw].dataType
        name = "airport_fee" if (legacy_names and raw == "Airport_fee") else raw
        if legacy_names and raw == "cbd_congestion_fee":
            expr = "NULL::DOUBLE"
        elif isinstance(target, T.IntegerType):
            expr = f'"{name}"::INT'
        elif isinstance(target, T.LongType):
            expr = f'"{name}"::BIGINT'
        else:
            expr = f'"{name}"'
        cols.append(f"{expr} AS {canon}")
    return "SELECT " + ", ".join(cols) + f", '{tag}' AS SOURCE_SCHEMA FROM {source}"


# Reference SQL (DuckDB) of the two-generation bronze rows.
LEGACY_BRONZE_SQL = (
    _legacy_select("trip_records", "current", False)
    + "\nUNION ALL\n"
    + _legacy_select("trip_records_legacy", "legacy", True)
)
