"""Silver and gold kept current: any order and cut of the feed, repeats, stops, closed months."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from farelane.operators import cleaning
from farelane.plans import jobs, refresh
from farelane.schema import RAW_COLUMNS, SILVER_COLUMNS, SILVER_SCHEMA
from farelane.sources.layers import current_version, read_layer, read_table, write_layer
from farelane.sources.trips import published_trips_in, trip_feed_in, trip_records_in


@pytest.fixture(scope="module")
def tables(spark, data_root, tmp_path_factory):
    """Raw trips, feed and published records of a few weeks, with layers built from the raw trips."""
    root = str(tmp_path_factory.mktemp("refresh"))
    folder = f"{data_root}/sf0.001"
    raw = trip_records_in(spark, folder).where("tpep_pickup_datetime < '2025-03-20'")
    feed = trip_feed_in(spark, folder).where("tpep_pickup_datetime < '2025-03-20'")
    published = published_trips_in(spark, folder).where("tpep_pickup_datetime < '2025-03-01'")
    for name, table in {"raw": raw, "feed": feed, "published": published}.items():
        table.coalesce(2).write.parquet(f"{root}/{name}")
    return tuple(spark.read.schema(t.schema).parquet(f"{root}/{name}") for name, t in {"raw": raw, "feed": feed, "published": published}.items())


def start(spark, raw, root) -> tuple[str, str]:
    write_layer(cleaning.silver_from_raw(raw), f"{root}/silver")
    jobs.gold_job(spark, f"{root}/silver", f"{root}/gold")
    return f"{root}/silver", f"{root}/gold"


def same(a, b) -> None:
    def rows(df):
        return Counter(tuple(f"{v:.9g}" if isinstance(v, float) else str(v) for v in r) for r in df.collect())

    assert rows(a) == rows(b)


def check_layers(spark, roots, trips) -> None:
    """Silver has exactly these trips, and every mart is what a build from them gives."""
    silver, gold = roots
    same(read_layer(spark, silver, SILVER_SCHEMA), trips)
    version = current_version(spark, gold)
    source = spark.createDataFrame(trips.toArrow(), SILVER_SCHEMA)
    for name, mart in jobs.gold_marts(source, jobs.TripSource.cube(source)).items():
        stored = read_table(spark, version.tables[name], jobs.mart_schema(mart))
        same(stored, mart.select(*stored.columns))


def feed_trips(feed):
    return cleaning.clean_trips(cleaning.canonical_rename(feed.dropDuplicates(["message_id"]))).select(*SILVER_COLUMNS)


def test_portions_in_any_order_repeats_and_stops_end_alike(spark, tables, scratch):
    raw, feed, _ = tables
    roots = start(spark, raw, scratch)
    everything = cleaning.silver_from_raw(raw).unionByName(feed_trips(feed))
    late, early = feed.where("message_id % 3 = 0"), feed.where("message_id % 3 <> 0 or message_id % 2 = 0")
    refresh.incremental_refresh_job(spark, late, *roots)
    refresh.add_feed_trips(spark, early, roots[0])  # a run that stopped before the marts
    report = refresh.incremental_refresh_job(spark, early, *roots)
    check_layers(spark, roots, everything)
    version = current_version(spark, roots[1]).name
    again = refresh.incremental_refresh_job(spark, feed, *roots)
    assert current_version(spark, roots[1]).name == version
    same(report, again)
    counts = everything.groupBy(F.to_date("METER_ENGAGED_AT")).count().collect()
    fed = Counter(r[0] for r in feed.dropDuplicates(["message_id"]).select(F.to_date("tpep_pickup_datetime")).collect())
    totals = dict(tuple(r) for r in counts)
    assert {r.TRIP_DATE: (r.FEED_TRIPS, r.TOTAL_TRIPS) for r in report.collect()} == {d: (n, totals[d]) for d, n in fed.items()}


def test_dates_without_new_trips_stay_as_stored(spark, tables, scratch):
    raw, feed, _ = tables
    roots = start(spark, raw, scratch)
    day = feed.select(F.to_date("tpep_pickup_datetime").alias("d")).groupBy("d").count().orderBy(F.desc("count"), "d").first().d
    one = feed.where(F.to_date("tpep_pickup_datetime") == F.lit(day))
    assert [r.TRIP_DATE for r in refresh.incremental_refresh_job(spark, one, *roots).collect()] == [day]
    check_layers(spark, roots, cleaning.silver_from_raw(raw).unionByName(feed_trips(one)))


def test_closed_months_have_the_published_records(spark, tables, scratch):
    raw, feed, published = tables
    roots = start(spark, raw, scratch)
    february = published.where("month(tpep_pickup_datetime) = 2")
    rest = published.exceptAll(february)
    refresh.incremental_refresh_job(spark, feed.where("message_id % 2 = 0"), *roots)
    report = {r.TRIP_DATE: r for r in refresh.month_close_job(spark, february, *roots).collect()}
    removed = feed.where("message_id % 2 = 0 and month(tpep_pickup_datetime) = 2 and year(tpep_pickup_datetime) = 2025").select("message_id").distinct().count()
    assert sum(r.REMOVED_TRIPS for r in report.values()) == removed
    assert sum(r.ADDED_TRIPS for r in report.values()) == february.count()
    refresh.replace_closed_months(spark, rest, roots[0])  # a run that stopped before the marts
    refresh.month_close_job(spark, rest, *roots)
    refresh.incremental_refresh_job(spark, feed, *roots)  # half of it arrives after its month was closed
    months = [r[0] for r in published.select(F.trunc(F.to_date("tpep_pickup_datetime"), "month")).distinct().collect()]
    open_feed = feed.where(~F.trunc(F.to_date("tpep_pickup_datetime"), "month").isin(months))
    expected = cleaning.silver_from_raw(raw).unionByName(feed_trips(open_feed)).unionByName(cleaning.silver_from_raw(published.select(*RAW_COLUMNS)))
    check_layers(spark, roots, expected)


def test_a_date_without_trips_left_is_reported_with_zeros(spark, tables, scratch):
    raw, feed, published = tables
    roots = start(spark, raw.where("tpep_pickup_datetime >= '2025-03-01'"), scratch)
    refresh.incremental_refresh_job(spark, feed.where("month(tpep_pickup_datetime) = 2"), *roots)
    dates = published.where("month(tpep_pickup_datetime) = 2").select(F.to_date("tpep_pickup_datetime"))
    day = dates.first()[0]
    one = published.where(F.to_date("tpep_pickup_datetime") == F.lit(day))
    report = {r.TRIP_DATE: (r.ADDED_TRIPS, r.TOTAL_TRIPS, r.TOTAL_REVENUE_USD) for r in refresh.month_close_job(spark, one, *roots).collect()}
    assert report.pop(day)[:2] == (one.count(), one.count())
    assert len(report) > 5 and set(report.values()) == {(0, 0, 0.0)}
