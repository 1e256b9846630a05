"""Versioned layer writes: replacement, partial runs, formats."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from farelane.operators import cleaning, facts
from farelane.plans import jobs
from farelane.schema import BRONZE_SCHEMA
from farelane.sources.layers import read_layer, write_layer
from farelane.sources.trips import trip_records_in


def test_rerun_replaces_a_larger_layer(spark, sf0001, scratch):
    root = os.path.join(scratch, "bronze")
    bronze = cleaning.canonical_rename(trip_records_in(spark, sf0001))
    first = write_layer(bronze, root)
    smaller = bronze.limit(10)
    second = write_layer(smaller, root)
    back = read_layer(spark, root, BRONZE_SCHEMA)
    assert first.rows == bronze.count() and second.rows == 10
    assert back.count() == 10
    assert back.exceptAll(bronze).count() == 0


def test_round_trip_keeps_values_and_types(spark, sf0001, scratch):
    root = os.path.join(scratch, "bronze")
    bronze = cleaning.canonical_rename(trip_records_in(spark, sf0001))
    write_layer(bronze, root)
    back = read_layer(spark, root, BRONZE_SCHEMA)
    assert back.schema == bronze.schema
    assert back.exceptAll(bronze).count() == 0 and bronze.exceptAll(back).count() == 0
    files = glob.glob(os.path.join(root, "v*", "*.parquet"))
    assert files and all(".snappy." in os.path.basename(f) for f in files)


def test_uncommitted_version_is_invisible(spark, scratch):
    root = os.path.join(scratch, "layer")
    good = spark.range(5)
    write_layer(good, root)
    # A run that stopped before its commit leaves a version folder behind.
    spark.range(100).write.parquet(os.path.join(root, "v99999999999999999999-partial"))
    assert read_layer(spark, root).count() == 5


def test_partitioned_csv_export(spark, sf0001, scratch):
    root = os.path.join(scratch, "csv")
    mart = facts.trip_fact_daily(cleaning.silver_from_raw(trip_records_in(spark, sf0001)))
    jobs.write_mart(mart, root, "csv")
    back = jobs.read_mart(spark, root, mart)
    assert back.columns[-1] == "TRIP_DATE"
    assert back.exceptAll(mart.select(*back.columns)).count() == 0
    assert mart.select(*back.columns).exceptAll(back).count() == 0
    for path in glob.glob(os.path.join(root, "v*", "TRIP_DATE=*", "*.csv")):
        with open(path) as handle:
            assert handle.readline().startswith("DAY_OF_WEEK,IS_WEEKEND,TOTAL_TRIPS")


def test_partitioned_features_round_trip(spark, sf0001, scratch):
    from farelane.operators.features import daily_ml_features

    root = os.path.join(scratch, "features")
    table = daily_ml_features(cleaning.silver_from_raw(trip_records_in(spark, sf0001)))
    jobs.write_mart(table, root, "parquet")
    back = read_layer(spark, root)
    assert back.columns == [c for c in table.columns if c != "TRIP_DATE"] + ["TRIP_DATE"]
    assert dict(back.dtypes)["TRIP_DATE"] == "date"
    assert back.exceptAll(table.select(*back.columns)).count() == 0


def test_bronze_and_silver_jobs(spark, sf0001, scratch):
    raw = os.path.join(sf0001, "trip_records.parquet")
    bronze = jobs.bronze_job(spark, raw, os.path.join(scratch, "bronze"))
    n = trip_records_in(spark, sf0001).count()
    assert bronze.rows == n == bronze.layer.count()
    assert bronze.profiles["row_count"].first()[0] == n
    assert bronze.profiles["passenger_count_frequency"].agg(F.sum("count")).first()[0] == n
    assert bronze.profiles["json_row_sample"].count() == 1
    silver = jobs.silver_job(spark, os.path.join(scratch, "bronze"), os.path.join(scratch, "silver"))
    assert silver.rows == n
    assert len(silver.layer.columns) == 25
    again = jobs.silver_job(spark, os.path.join(scratch, "bronze"), os.path.join(scratch, "silver"))
    assert again.layer.exceptAll(silver.layer).count() == 0


def test_gold_job_commits_all_marts_together(spark, sf0001, scratch):
    raw = os.path.join(sf0001, "trip_records.parquet")
    jobs.bronze_job(spark, raw, os.path.join(scratch, "bronze"))
    jobs.silver_job(spark, os.path.join(scratch, "bronze"), os.path.join(scratch, "silver"))
    gold_root = os.path.join(scratch, "gold")
    first = jobs.gold_job(spark, os.path.join(scratch, "silver"), gold_root)
    assert set(first.version.tables) == set(jobs.MART_FORMATS)
    for name in ("trip_fact_daily", "revenue_volatility_weekly", "driver_cheat_sheet", "daily_ml_features"):
        stored = first.read(spark, name)
        built = first.marts[name].select(*stored.columns)
        assert stored.exceptAll(built).count() == 0 and built.exceptAll(stored).count() == 0
        assert stored.count() == first.version.tables[name].rows
    again = jobs.gold_job(spark, os.path.join(scratch, "silver"), gold_root, marts=["trip_fact_daily"])
    current = jobs.read_mart(spark, gold_root, first.marts["trip_fact_daily"], "trip_fact_daily")
    assert again.version.name != first.version.name
    assert current.count() == again.version.tables["trip_fact_daily"].rows


def test_rerun_after_a_failed_gold_run_matches_a_clean_run(spark, sf0001, scratch):
    raw = os.path.join(sf0001, "trip_records.parquet")
    lake = os.path.join(scratch, "lake")
    jobs.bronze_job(spark, raw, f"{lake}/bronze")
    jobs.silver_job(spark, f"{lake}/bronze", f"{lake}/silver")
    clean = jobs.gold_job(spark, f"{lake}/silver", f"{lake}/gold", marts=["trip_fact_daily", "tip_profile"])
    # A later run that died after writing one mart and before committing.
    spark.range(3).write.parquet(os.path.join(lake, "gold", "v99999999999999999999-dead", "tip_profile"))
    rerun = jobs.gold_job(spark, f"{lake}/silver", f"{lake}/gold", marts=["trip_fact_daily", "tip_profile"])
    for name in ("trip_fact_daily", "tip_profile"):
        now = jobs.read_mart(spark, f"{lake}/gold", rerun.marts[name], name)
        before = clean.read(spark, name)
        assert now.exceptAll(before).count() == 0 and before.exceptAll(now).count() == 0


def test_reading_a_layer_never_written(spark, scratch):
    import pytest

    with pytest.raises(FileNotFoundError):
        read_layer(spark, os.path.join(scratch, "nothing"))


def test_date_folders_have_one_file_each_written_by_several_tasks(spark, scratch):
    days = spark.range(400).selectExpr("date_add(date'2025-01-01', int(id % 40)) AS TRIP_DATE", "id")
    write_layer(days, scratch, "parquet", ("TRIP_DATE",), cluster_partitions=True)
    files = glob.glob(f"{scratch}/v*/TRIP_DATE=*/part-*")
    assert len(files) == 40 and len({os.path.dirname(f) for f in files}) == 40
    assert len({os.path.basename(f).split("-")[1] for f in files}) > 1
