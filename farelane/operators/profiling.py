"""Data-quality profiles of a trip layer, returned as DataFrames.

Each profile is computed in as few passes as Spark allows: a missing-value
profile is one aggregate over all columns, and the multi-column frequency
report explodes each row into (column, value) pairs and counts them in one
grouped aggregate whose partial step collapses repeats before the shuffle.
Shares of all rows divide by a scalar subquery, so no join and no
single-partition window is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelane.operators.cleaning import SILVER_TRIPS_SQL
from farelane.schema import CANONICAL_NAMES, DURATION


def row_count(df: DataFrame) -> DataFrame:
    """One row: ROW_COUNT, every stored row counted, repeats and NULLs included."""
    return df.select(F.count(F.lit(1)).alias("ROW_COUNT"))


def percent_half_up(count: Column, total: Column) -> Column:
    """count x 100 / total rounded half up to 2 decimals, in exact integer steps.

    NULL when ``total`` is 0 or NULL. The rounding is done on exact decimal
    integers (floor((2 x count x 10000 + total) / (2 x total))), so it stays
    exact for any row count and avoids the double rounding of
    ``round(double, 2)`` at .xx5 boundaries.
    """
    dec = "decimal(38,0)"
    scaled = count.cast(dec) * F.lit(20000).cast(dec) + total.cast(dec)
    hundredths = F.floor(scaled / (F.lit(2).cast(dec) * total.cast(dec)))
    return F.when(total > 0, hundredths.cast("double") / F.lit(100.0))


def _total_rows(df: DataFrame) -> Column:
    return df.select(F.count(F.lit(1))).scalar()


def frequency_table(df: DataFrame, column: str) -> DataFrame:
    """One row per distinct value of ``column`` (NULL is a value).

    Columns: the value under its own name and type, ``count`` and
    ``PERCENTAGE`` of all rows (half up, 2 decimals). Sorted by count
    descending, then value ascending with NULL first.
    """
    counts = df.groupBy(F.col(column)).agg(F.count(F.lit(1)).alias("count"))
    return (
        counts.withColumn("_total", _total_rows(df))
        .select(column, "count", percent_half_up(F.col("count"), F.col("_total")).alias("PERCENTAGE"))
        .orderBy(F.col("count").desc(), F.col(column).asc_nulls_first())
    )


def _is_blank(c: Column) -> Column:
    """Non-NULL value whose text, trimmed of U+0020 only, is empty."""
    return F.trim(c.cast("string"), F.lit(" ")) == F.lit("")


def missing_value_profile(df: DataFrame) -> DataFrame:
    """Per column: NULL_COUNT, EMPTY_STRING_COUNT and their shares of all rows.

    Blank means: not NULL and empty once leading and trailing spaces are
    removed (tabs and no-break spaces stay). NaN is neither. One aggregate
    pass covers every column; percentages are NULL for an empty input.
    Sorted by NULL_COUNT, then EMPTY_STRING_COUNT, both descending, then name.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        aggs.append(F.count_if(c.isNull()).alias(f"_n{i}"))
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.count_if(_is_blank(c)).alias(f"_e{i}"))
        else:
            # Text of a number, date or timestamp is never empty.
            aggs.append(F.lit(0).cast("long").alias(f"_e{i}"))
    one_row = df.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("COLUMN_NAME"),
                F.col(f"_n{i}").alias("NULL_COUNT"),
                F.col(f"_e{i}").alias("EMPTY_STRING_COUNT"),
            )
            for i, f in enumerate(fields)
        ]
    )
    rows = F.col("_rows")
    return (
        one_row.select(rows, F.inline(entries))
        .select(
            "COLUMN_NAME",
            "NULL_COUNT",
            "EMPTY_STRING_COUNT",
            percent_half_up(F.col("NULL_COUNT"), rows).alias("NULL_PERCENTAGE"),
            percent_half_up(F.col("EMPTY_STRING_COUNT"), rows).alias("EMPTY_PERCENTAGE"),
        )
        .orderBy(
            F.col("NULL_COUNT").desc(),
            F.col("EMPTY_STRING_COUNT").desc(),
            F.col("COLUMN_NAME").asc(),
        )
    )


# Silver columns the cleaning job profiles, in report order.
SILVER_PROFILED_COLUMNS = (
    "FARE_RATE_CODE",
    "PASSENGER_COUNT",
    "STORED_BEFORE_TRANSMISSION_FLAG",
    "IS_STORED_BEFORE_TRANSMISSION_FLAG_MISSING",
    "IS_STATE_CONGESTION_SURCHARGE_AMOUNT_USD_MISSING",
    "IS_AIRPORT_PICKUP_FEE_AMOUNT_USD_MISSING",
    DURATION,
)


def value_text(df: DataFrame, column: str) -> Column:
    """A column's value as text: integers plain, doubles with two decimals."""
    c = F.col(column)
    dtype = df.schema[column].dataType
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.when(c.isNotNull(), F.format_string("%.2f", c))
    return c.cast("string")


def column_frequency_report(
    df: DataFrame, columns: Sequence[str] = SILVER_PROFILED_COLUMNS
) -> DataFrame:
    """Frequency tables of several columns as one table, in one pass.

    One row per (COLUMN_NAME, VALUE), VALUE as text (NULL for NULL), with
    ``count`` and ``PERCENTAGE`` of all rows; per column the counts sum to
    the row count.
    """
    pairs = F.array(
        *[
            F.struct(F.lit(c).alias("COLUMN_NAME"), value_text(df, c).alias("VALUE"))
            for c in columns
        ]
    )
    counts = (
        df.select(F.inline(pairs))
        .groupBy("COLUMN_NAME", "VALUE")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    order = F.array_position(F.array(*[F.lit(c) for c in columns]), F.col("COLUMN_NAME"))
    return (
        counts.withColumn("_total", _total_rows(df))
        .select(
            "COLUMN_NAME",
            "VALUE",
            "count",
            percent_half_up(F.col("count"), F.col("_total")).alias("PERCENTAGE"),
        )
        .orderBy(order, F.col("count").desc(), F.col("VALUE").asc_nulls_first())
    )


# ISO-8601 local date-time with microseconds, so sampled rows decode exactly.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def json_row_sample(df: DataFrame, n: int = 1) -> DataFrame:
    """Up to ``n`` rows as JSON text: those with the smallest hashes.

    The choice depends on the rows alone, not on how they are stored or
    partitioned; each task passes on ``n`` rows at most. NULL fields are
    omitted; timestamps are ISO-8601 local date-times.
    """
    cols = [F.col(f"`{c}`") for c in df.columns]
    options = {"timestampNTZFormat": JSON_TIMESTAMP_FORMAT, "timestampFormat": JSON_TIMESTAMP_FORMAT}
    return df.orderBy(F.xxhash64(*cols)).limit(n).select(F.to_json(F.struct(*cols), options).alias("JSON"))


# Reference SQL (DuckDB) over the raw ``trip_records`` view.
FREQUENCY_TABLE_PASSENGER_COUNT_SQL = """
SELECT passenger_count AS PASSENGER_COUNT, count(*) AS count,
  ((count(*) * 20000 + t.n) // (2 * t.n)) / 100.0 AS PERCENTAGE
FROM trip_records, (SELECT count(*) AS n FROM trip_records) t
GROUP BY passenger_count, t.n
"""

MISSING_VALUE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{canon}' AS COLUMN_NAME,
  count(*) FILTER (WHERE "{raw}" IS NULL) AS NULL_COUNT,
  count(*) FILTER (WHERE trim(CAST("{raw}" AS VARCHAR), ' ') = '') AS EMPTY_STRING_COUNT,
  CASE WHEN count(*) > 0 THEN ((count(*) FILTER (WHERE "{raw}" IS NULL) * 20000 + count(*))
    // (2 * count(*))) / 100.0 END AS NULL_PERCENTAGE,
  CASE WHEN count(*) > 0 THEN ((count(*) FILTER (WHERE trim(CAST("{raw}" AS VARCHAR), ' ') = '')
    * 20000 + count(*)) // (2 * count(*))) / 100.0 END AS EMPTY_PERCENTAGE
FROM trip_records"""
    for raw, canon in CANONICAL_NAMES.items()
)


def _frequency_branch(column: str, text: str) -> str:
    return f"""SELECT '{column}' AS COLUMN_NAME, {text} AS VALUE, count(*) AS count,
  ((count(*) * 20000 + (SELECT count(*) FROM silver)) // (2 * (SELECT count(*) FROM silver)))
    / 100.0 AS PERCENTAGE
FROM silver GROUP BY 2"""


COLUMN_FREQUENCY_REPORT_SQL = f"WITH silver AS ({SILVER_TRIPS_SQL})\n" + "\nUNION ALL\n".join(
    _frequency_branch(
        c,
        f"printf('%.2f', {c})" if c == DURATION else f"CAST({c} AS VARCHAR)",
    )
    for c in SILVER_PROFILED_COLUMNS
)
