"""Feed streams: each message once, and restarts neither lose nor double rows."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from farelane.operators import cleaning, facts
from farelane.streaming import batch, feed


def _land(folder: str, parts: range, chunks: list) -> None:
    """Write some arrival-ordered chunks of the feed as files in a landing folder."""
    for i in parts:
        pq.write_table(chunks[i], os.path.join(folder, f"part-{i:03d}.parquet"))


@pytest.fixture()
def feed_chunks(sf0001):
    table = pq.read_table(os.path.join(sf0001, "trip_feed.parquet"))
    size = (table.num_rows + 5) // 6
    chunks = [table.slice(i * size, size) for i in range(6)]
    # A redelivered copy that arrives in a later file than its original.
    chunks[3] = pa.concat_tables([chunks[3], chunks[2].slice(0, 1)])
    return chunks


def _distinct_feed(spark, sf0001):
    from farelane.sources.trips import trip_feed_in

    return trip_feed_in(spark, sf0001).dropDuplicates(["message_id"])


def test_bronze_stream_restart(spark, sf0001, scratch, feed_chunks):
    chunks = feed_chunks
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    source = feed.FeedSource(landing, max_files_per_trigger=1)
    out, ckpt = os.path.join(scratch, "bronze"), os.path.join(scratch, "ckpt")
    _land(landing, range(0, 3), chunks)
    first = feed.feed_bronze_stream(spark, source, out, ckpt).count()
    _land(landing, range(3, 6), chunks)
    result = feed.feed_bronze_stream(spark, source, out, ckpt)
    expected = cleaning.canonical_rename(_distinct_feed(spark, sf0001))
    assert 0 < first < result.count()
    assert result.count() == expected.count()
    assert result.exceptAll(expected).count() == 0 and expected.exceptAll(result).count() == 0


def test_daily_facts_stream_restart(spark, sf0001, scratch, feed_chunks):
    chunks = feed_chunks
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    source = feed.FeedSource(landing, max_files_per_trigger=2)
    out, ckpt = os.path.join(scratch, "daily"), os.path.join(scratch, "ckpt")
    _land(landing, range(0, 4), chunks)
    feed.feed_trip_fact_daily_stream(spark, source, out, ckpt)
    _land(landing, range(4, 6), chunks)
    result = feed.feed_trip_fact_daily_stream(spark, source, out, ckpt)
    silver = cleaning.clean_trips(cleaning.canonical_rename(_distinct_feed(spark, sf0001)))
    expected = facts.trip_fact_daily(silver)
    assert result.exceptAll(expected).count() == 0 and expected.exceptAll(result).count() == 0


def test_late_trips_and_reports(spark, sf001):
    from farelane.sources.trips import trip_feed_in

    stored = trip_feed_in(spark, sf001)
    dupes = batch.feed_duplicate_messages(stored)
    extra = dupes.agg(F.sum(F.col("DELIVERIES") - 1)).first()[0]
    assert stored.count() - stored.select("message_id").distinct().count() == extra
    profile = batch.feed_delivery_lag_profile(stored)
    assert profile.agg(F.sum("MESSAGES")).first()[0] == stored.select("message_id").distinct().count()
    late = feed.late_trips(cleaning.canonical_rename(stored.dropDuplicates(["message_id"])))
    assert late.count() == profile.agg(F.sum("LATE_MESSAGES")).first()[0]
    assert late.agg(F.min("LATENESS_MINUTES")).first()[0] > 24 * 60


def test_silver_late_and_zone_streams_restart(spark, sf0001, scratch, feed_chunks):
    chunks = feed_chunks
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    source = feed.FeedSource(landing, max_files_per_trigger=2)
    distinct = _distinct_feed(spark, sf0001)
    runs = {
        "silver": (feed.feed_silver_stream, cleaning.clean_trips(cleaning.canonical_rename(distinct))),
        "late": (feed.feed_late_trips, feed.late_trips(cleaning.canonical_rename(distinct))),
        "zone": (
            feed.feed_zone_demand_hourly_stream,
            facts.zone_demand_hourly(cleaning.clean_trips(cleaning.canonical_rename(distinct))),
        ),
    }
    _land(landing, range(0, 3), chunks)
    for name, (run, _) in runs.items():
        run(spark, source, os.path.join(scratch, name), os.path.join(scratch, f"{name}-ckpt"))
    _land(landing, range(3, 6), chunks)
    for name, (run, expected) in runs.items():
        result = run(spark, source, os.path.join(scratch, name), os.path.join(scratch, f"{name}-ckpt"))
        assert result.exceptAll(expected).count() == 0, name
        assert expected.exceptAll(result).count() == 0, name


def test_legacy_bronze_keeps_every_row(spark, sf0001, scratch):
    from farelane.plans import jobs
    from farelane.sources.trips import legacy_trip_records_in, trip_records_in

    run = jobs.legacy_bronze_job(
        spark,
        os.path.join(sf0001, "trip_records.parquet"),
        os.path.join(sf0001, "trip_records_legacy.parquet"),
        os.path.join(scratch, "bronze"),
    )
    current = trip_records_in(spark, sf0001).count()
    legacy = legacy_trip_records_in(spark, sf0001).count()
    counts = {r.SOURCE_SCHEMA: r["count"] for r in run.layer.groupBy("SOURCE_SCHEMA").count().collect()}
    assert counts == {"current": current, "legacy": legacy}
    assert run.layer.where("SOURCE_SCHEMA = 'legacy'").agg(
        F.count("MTA_CBD_CONGESTION_FEE_AMOUNT_USD")
    ).first()[0] == 0


def test_streams_over_an_empty_landing_folder(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    source = feed.FeedSource(landing)
    bronze = feed.feed_bronze_stream(spark, source, os.path.join(scratch, "b"), os.path.join(scratch, "bc"))
    daily = feed.feed_trip_fact_daily_stream(spark, source, os.path.join(scratch, "d"), os.path.join(scratch, "dc"))
    assert bronze.count() == 0 and daily.count() == 0
    assert daily.columns[0] == "TRIP_DATE" and bronze.columns[:2] == ["message_id", "received_at"]


def test_long_running_stream_then_catch_up(spark, sf0001, scratch, feed_chunks):
    chunks = feed_chunks
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    source = feed.FeedSource(landing, max_files_per_trigger=2)
    table, ckpt = os.path.join(scratch, "daily"), os.path.join(scratch, "ckpt")
    _land(landing, range(0, 3), chunks)
    query = feed.start_feed_stream(spark, "trip_fact_daily", source, table, ckpt, every="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    _land(landing, range(3, 6), chunks)
    result = feed.feed_trip_fact_daily_stream(spark, source, table, ckpt)
    silver = cleaning.clean_trips(cleaning.canonical_rename(_distinct_feed(spark, sf0001)))
    expected = facts.trip_fact_daily(silver)
    assert result.exceptAll(expected).count() == 0 and expected.exceptAll(result).count() == 0
    with pytest.raises(ValueError):
        feed.start_feed_stream(spark, "nothing", source, table, ckpt)


def test_snapshot_keeps_reads_to_recent_batches(spark, sf0001, scratch, feed_chunks):
    chunks = feed_chunks
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    source = feed.FeedSource(landing, max_files_per_trigger=1)
    table, ckpt, snap = (os.path.join(scratch, n) for n in ("daily", "ckpt", "snap"))
    _land(landing, range(0, 3), chunks)
    first = feed.feed_trip_fact_daily_stream(spark, source, table, ckpt)
    keys = ["TRIP_DATE"]
    settled = spark.read.parquet(table).where("batch_id < 2").select(*keys).distinct().count()
    assert feed.snapshot_updates(spark, table, first.schema, keys, snap) == settled
    _land(landing, range(3, 6), chunks)
    full = feed.feed_trip_fact_daily_stream(spark, source, table, ckpt)
    via_snapshot = feed.read_latest(spark, table, full.schema, keys, snap).drop(feed.BATCH)
    assert via_snapshot.exceptAll(full).count() == 0 and full.exceptAll(via_snapshot).count() == 0
    plan = feed.read_latest(spark, table, full.schema, keys, snap)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(batch_id" in plan
