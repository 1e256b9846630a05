"""End-to-end jobs: raw to bronze to silver to gold, and the model job.

Each job reads what the previous one committed and writes new layer
versions (see :mod:`farelane.sources.layers`), so a rerun replaces every
layer and a rerun after a failure at any step ends in the same visible
state as one clean run. Jobs return lazy DataFrames over what they wrote.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelane.functions import trip_date

from farelane.operators import (
    cleaning,
    facts,
    features,
    legacy,
    model,
    profiling,
    quality,
    recommend,
    volatility,
)
from farelane.operators.cube import TripSource, trip_cube
from farelane.schema import BRONZE_SCHEMA, PICKUP, SILVER_SCHEMA
from farelane.session import checkpoint_dir
from farelane.sources.layers import (
    MAIN,
    TableSpec,
    Version,
    Written,
    commit,
    current_version,
    new_version,
    read_layer,
    read_table,
    write_layer,
    write_tables,
)
from farelane.sources.trips import read_legacy_trip_records, read_trip_records


@dataclass
class LayerRun:
    """What a layer job committed, the written rows, and their profiles."""

    version: Version
    layer: DataFrame
    profiles: dict[str, DataFrame] = field(default_factory=dict)

    @property
    def rows(self) -> int:
        return self.version.tables[MAIN].rows


def _row_count_frame(spark: SparkSession, rows: int) -> DataFrame:
    return spark.createDataFrame([(rows,)], "ROW_COUNT bigint")


def _profiled_layer(
    spark: SparkSession,
    rows: DataFrame,
    root: str,
    schema: T.StructType,
    profile: Callable[[DataFrame, int], dict[str, DataFrame]],
    compression: str | None = "snappy",
    parallelism: int = 4,
) -> LayerRun:
    """Write a layer, profile the written files, store the profiles beside it, commit.

    The profiles go to ``_profiles/<name>`` inside the same version folder
    and are committed with the layer, so readers see a layer and its
    profiles from the same run. Each profile reads only the columns it
    needs from the written files; the row count is observed during the
    write itself.
    """
    version = new_version(root)
    main = write_tables(root, version, {MAIN: TableSpec(rows, compression=compression)})[MAIN]
    written_rows = spark.read.schema(schema).parquet(main.path)
    specs = {
        f"_profiles/{name}": TableSpec(df)
        for name, df in profile(written_rows, main.rows).items()
    }
    profiles = write_tables(root, version, specs, parallelism)
    committed = commit(spark, root, version, {MAIN: main, **profiles})
    stored = {
        name.removeprefix("_profiles/"): read_table(spark, w) for name, w in profiles.items()
    }
    return LayerRun(committed, read_table(spark, main, schema), stored)


def bronze_job(
    spark: SparkSession, raw_path: str, bronze_root: str, parallelism: int = 4
) -> LayerRun:
    """Raw trips -> canonical names -> bronze layer, profiled.

    Profiles: row_count, frequency tables of PASSENGER_COUNT and
    TRIP_DISTANCE_MILES, the missing-value profile of every column and a
    one-row JSON sample.
    """

    def profile(layer: DataFrame, rows: int) -> dict[str, DataFrame]:
        return {
            "row_count": _row_count_frame(spark, rows),
            "passenger_count_frequency": profiling.frequency_table(layer, "PASSENGER_COUNT"),
            "trip_distance_frequency": profiling.frequency_table(layer, "TRIP_DISTANCE_MILES"),
            "missing_value_profile": profiling.missing_value_profile(layer),
            "json_row_sample": profiling.json_row_sample(layer, 1),
        }

    bronze = cleaning.canonical_rename(read_trip_records(spark, raw_path))
    return _profiled_layer(spark, bronze, bronze_root, BRONZE_SCHEMA, profile, parallelism=parallelism)


def legacy_bronze_job(
    spark: SparkSession, raw_path: str, legacy_path: str, bronze_root: str
) -> LayerRun:
    """Both schema versions of raw trips -> one bronze layer with SOURCE_SCHEMA."""
    rows = legacy.unified_bronze(
        read_trip_records(spark, raw_path), read_legacy_trip_records(spark, legacy_path)
    )
    schema = T.StructType(BRONZE_SCHEMA.fields + [T.StructField("SOURCE_SCHEMA", T.StringType())])

    def profile(layer: DataFrame, n: int) -> dict[str, DataFrame]:
        return {"row_count": _row_count_frame(spark, n)}

    return _profiled_layer(spark, rows, bronze_root, schema, profile)


def silver_schema() -> T.StructType:
    """Declared schema of the silver layer: 20 canonical columns, 4 flags, duration."""
    return SILVER_SCHEMA


def silver_job(spark: SparkSession, bronze_root: str, silver_root: str) -> LayerRun:
    """Bronze layer -> the six cleaning rules -> Snappy Parquet silver layer, profiled.

    Profiles: row_count and the frequency report of the seven cleaned columns.
    """

    def profile(layer: DataFrame, rows: int) -> dict[str, DataFrame]:
        return {
            "row_count": _row_count_frame(spark, rows),
            "column_frequency_report": profiling.column_frequency_report(layer),
        }

    bronze = read_layer(spark, bronze_root, BRONZE_SCHEMA).select(*BRONZE_SCHEMA.fieldNames())
    silver = cleaning.clean_trips(bronze)
    return _profiled_layer(spark, silver, silver_root, silver_schema(), profile, "snappy")


def trip_quality_gate_job(spark: SparkSession, silver_root: str, gate_root: str) -> dict[str, DataFrame]:
    """Split the silver layer into the tables ``accepted`` and ``quarantine``; returns both.

    They are committed together, so a rerun replaces both at once. Identical
    rows are brought together once, in a table ``_distinct`` beside them.
    """
    distinct = quality.distinct_trips_with_faults(read_layer(spark, silver_root, silver_schema()))
    version = new_version(gate_root)
    counted = write_tables(gate_root, version, {"_distinct": TableSpec(distinct)})["_distinct"]
    rows = read_table(spark, counted, distinct.schema)
    tables = {"accepted": quality.accepted_trips(rows), "quarantine": quality.quarantined_trips(rows)}
    written = write_tables(gate_root, version, {name: TableSpec(df) for name, df in tables.items()})
    commit(spark, gate_root, version, written)
    return {name: read_table(spark, written[name], df.schema) for name, df in tables.items()}


# Output format of each gold mart: fact and volatility marts are header CSV,
# advice marts and the daily features are Parquet.
MART_FORMATS = {
    "trip_fact_daily": "csv",
    "trip_fact_hourly": "csv",
    "zone_demand_hourly": "csv",
    "fleet_supply_demand": "parquet",
    "shift_change_uplift": "parquet",
    "tip_profile": "parquet",
    "demand_volatility_daily": "csv",
    "demand_volatility_hourly": "csv",
    "revenue_volatility_daily": "csv",
    "revenue_volatility_weekly": "csv",
    "airport_revenue_per_hour": "parquet",
    "driver_cheat_sheet": "parquet",
    "next_pickup_recommendation": "parquet",
    "daily_ml_features": "parquet",
}


def gold_marts(silver: DataFrame, cube: TripSource) -> dict[str, DataFrame]:
    """The fourteen marts: two from trip rows, which take longest and so are written first, and twelve from the trip cube."""
    return {
        "next_pickup_recommendation": recommend.next_pickup_recommendation(silver),
        "tip_profile": facts.tip_profile(silver),
        "trip_fact_daily": facts.trip_fact_daily(cube),
        "trip_fact_hourly": facts.trip_fact_hourly(cube),
        "zone_demand_hourly": facts.zone_demand_hourly(cube),
        "fleet_supply_demand": facts.fleet_supply_demand(cube),
        "shift_change_uplift": facts.shift_change_uplift(cube),
        "demand_volatility_daily": volatility.demand_volatility_daily(cube),
        "demand_volatility_hourly": volatility.demand_volatility_hourly(cube),
        "revenue_volatility_daily": volatility.revenue_volatility_daily(cube),
        "revenue_volatility_weekly": volatility.revenue_volatility_weekly(cube),
        "airport_revenue_per_hour": recommend.airport_revenue_per_hour(cube),
        "driver_cheat_sheet": recommend.driver_cheat_sheet(cube),
        "daily_ml_features": features.daily_ml_features(cube),
    }


def mart_spec(df: DataFrame, fmt: str) -> TableSpec:
    """How a mart is stored: partitioned by TRIP_DATE when it has that column.

    Rows are first clustered by date so each date folder gets one file; a
    mart has few rows per date, so no task receives a large share.
    """
    part = ("TRIP_DATE",) if "TRIP_DATE" in df.columns else ()
    return TableSpec(df, fmt, part, cluster_partitions=bool(part))


def write_mart(df: DataFrame, root: str, fmt: str) -> Written:
    """Write one mart as its own layer (see :func:`mart_spec`)."""
    spec = mart_spec(df, fmt)
    return write_layer(df, root, fmt, spec.partition_by, cluster_partitions=spec.cluster_partitions)


def mart_schema(mart: DataFrame) -> T.StructType:
    """The stored schema of a mart: TRIP_DATE, if present, moves last."""
    schema = mart.schema
    if "TRIP_DATE" in schema.fieldNames():
        fields = [f for f in schema.fields if f.name != "TRIP_DATE"] + [schema["TRIP_DATE"]]
        schema = T.StructType(fields)
    return schema


def read_mart(spark: SparkSession, root: str, mart: DataFrame, table: str = MAIN) -> DataFrame:
    """A written mart read back, with ``mart``'s types (TRIP_DATE last if partitioned)."""
    return read_layer(spark, root, mart_schema(mart), table)


@dataclass
class GoldRun:
    version: Version
    marts: dict[str, DataFrame]

    def summary(self, spark: SparkSession) -> DataFrame:
        rows = [(name, self.version.tables[name].rows) for name in self.marts]
        return spark.createDataFrame(rows, "MART string, ROW_COUNT bigint")

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """A mart of this run read back from its folder."""
        return read_table(spark, self.version.tables[name], mart_schema(self.marts[name]))


def pickup_dates(trips: DataFrame) -> list[date | None]:
    """The pickup dates of some trips."""
    return [row[0] for row in trips.select(trip_date(PICKUP)).distinct().collect()]  # one for each calendar date


def on_dates(column: Column, dates: list[date | None]) -> Column:
    """Whether a date is among these; NULL is found too."""
    found = F.coalesce(column.isin([d for d in dates if d is not None]), F.lit(False))
    return found | column.isNull() if None in dates else found


def changed_parts(parts: Sequence[str], sources: Sequence[str]) -> list[str] | None:
    """Parts that came or went since something was built from ``sources``; None if it has to be built anew."""
    return sorted(set(parts) ^ set(sources)) if set(parts) & set(sources) else None


def trip_cube_layer(spark: SparkSession, silver: Written, gold_root: str) -> TripSource:
    """The trip cube of the silver layer, stored under the gold marts and brought up to date.

    Only the pickup dates of trips that came or went since it was last
    written are counted again. Being stored, it also cuts the lineage: a lost
    executor never forces another scan of silver.
    """
    root = f"{gold_root}/_trip_cube"
    trips = read_table(spark, silver, silver_schema())
    schema = trip_cube(trips).schema
    try:
        old = current_version(spark, root)
    except FileNotFoundError:
        old = None
    changed = changed_parts(silver.parts, old.sources) if old else None
    if changed is None:
        write_layer(trip_cube(trips), root, sources=silver.parts)
    elif changed:
        dates = pickup_dates(spark.read.schema(silver_schema()).parquet(*changed))
        kept = read_table(spark, old.tables[MAIN], schema).where(~on_dates(F.col("TRIP_DATE"), dates))
        write_layer(kept.unionByName(trip_cube(trips.where(on_dates(trip_date(PICKUP), dates)))), root, sources=silver.parts)
    return TripSource(read_layer(spark, root, schema), rolled=True)


def gold_job(
    spark: SparkSession,
    silver_root: str,
    gold_root: str,
    marts: list[str] | None = None,
    parallelism: int = 4,
) -> GoldRun:
    """Silver layer -> the gold marts, each in its own folder of one gold version.

    Twelve marts are built from the trip cube, a layer of its own beside the
    marts that is brought up to date first (see :func:`trip_cube_layer`); the
    two that need trip rows (tip percentiles and idle gaps) scan silver once
    each. Mart writes are independent jobs,
    submitted ``parallelism`` at a time, and the whole set is committed
    together. If only some ``marts`` are named, the others stay as the
    previous version has them.
    """
    trips = current_version(spark, silver_root).tables[MAIN]
    silver = read_table(spark, trips, silver_schema())
    built = gold_marts(silver, trip_cube_layer(spark, trips, gold_root))
    names = marts or list(built)
    version = new_version(gold_root)
    specs = {n: mart_spec(built[n], MART_FORMATS[n]) for n in names}
    written = write_tables(gold_root, version, specs, parallelism)
    committed = commit(spark, gold_root, version, {n: written[n] for n in names}, keep_others=marts is not None, sources=trips.parts)
    return GoldRun(committed, {n: built[n] for n in names})


@dataclass
class ModelRun:
    report: DataFrame
    auc: DataFrame
    scored: DataFrame


def ml_job(
    spark: SparkSession, features_root: str, table: str = MAIN, seed: int = model.SEED
) -> ModelRun:
    """Stored daily features -> labels -> random 80/20 split -> weighted GBT -> report.

    ``features_root`` is a layer holding the daily features as ``table``
    (the main table, or ``daily_ml_features`` of a gold layer). They are
    read with their declared schema (TRIP_DATE from the folder names), so a
    history too short for any feature gives an empty report. The
    labelled table is checkpointed once: the split, the fit and the scoring
    all reuse it.
    """
    no_trips = spark.createDataFrame([], silver_schema())
    stored = read_layer(spark, features_root, mart_schema(features.daily_ml_features(no_trips)), table)
    checkpoint_dir(spark)
    labelled = model.revenue_drop_label(stored).checkpoint(eager=True)
    train, test = model.train_test_split(labelled, seed=seed)
    scored = model.revenue_drop_model(train, test, seed).checkpoint(eager=True)
    report = model.prediction_report(model.drop_probability(scored))
    return ModelRun(report, model.model_auc(scored), scored)


def full_refresh_job(spark: SparkSession, raw_path: str, root: str) -> DataFrame:
    """bronze, silver, gold and model jobs in order, each reading the previous output.

    Returns LAYER and ROW_COUNT for every layer written.
    """
    bronze = bronze_job(spark, raw_path, f"{root}/bronze")
    silver = silver_job(spark, f"{root}/bronze", f"{root}/silver")
    gold = gold_job(spark, f"{root}/silver", f"{root}/gold")
    ml_job(spark, f"{root}/gold", table="daily_ml_features")
    rows = [("bronze", bronze.rows), ("silver", silver.rows)]
    rows += [(name, gold.version.tables[name].rows) for name in gold.marts]
    return spark.createDataFrame(rows, "LAYER string, ROW_COUNT bigint")
