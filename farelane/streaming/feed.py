"""Structured Streaming jobs over the live trip feed.

The feed delivers trip messages in arrival order; a redelivered message
repeats the whole row, ``received_at`` included. Every job here:

* reads the feed folder as a file stream with the declared feed schema;
* drops redelivered messages by ``message_id``, however late they come and
  whatever their arrival time says;
* keeps its progress (offsets, de-duplication and aggregation state) in a
  checkpoint folder, so stopping and restarting loses and doubles nothing.

Row-level tables (bronze, silver, late-trip quarantine) use the exactly-once
Parquet file sink. Aggregated tables are kept up to date in update mode:
each micro-batch appends the new values of the keys it changed, tagged with
its batch id, and readers take the latest value per key. A batch retried
after a failure writes the same values again under the same id, so the
result stays exact. Trips that arrive days late still update their own
pickup date or hour: aggregation state is keyed by pickup time and is
bounded by calendar x zones, not by trips.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from farelane.operators import cleaning, facts
from farelane.operators.cleaning import SILVER_TRIPS_SQL
from farelane.operators.unusual import COMPARED, DAY, hour_number, hour_start, unusual_hours
from farelane.schema import (
    CANONICAL_NAMES,
    DROPOFF,
    FEED_SCHEMA,
    PICKUP,
    PICKUP_ZONE,
    SILVER_COLUMNS,
)
from farelane.sources.layers import read_layer, write_layer

LATE_AFTER_SECONDS = 86400


def read_feed_stream(
    spark: SparkSession,
    feed_dir: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Feed files landing in ``feed_dir`` as a stream with the declared feed schema.

    ``file_glob`` keeps only matching file names (for a folder shared with
    other tables); files are taken in arrival order, at most
    ``max_files_per_trigger`` per micro-batch.
    """
    reader = spark.readStream.schema(FEED_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(feed_dir)


def distinct_messages(feed: DataFrame) -> DataFrame:
    """Each message once: redelivered copies are dropped by message_id.

    Arrival times may jump back by any span (files land out of order, clocks
    are wrong), so no message is ever too late and no id is forgotten. The
    state holds the ids alone; keep it in the RocksDB state store.
    """
    return feed.dropDuplicates(["message_id"])


def canonical_messages(feed: DataFrame) -> DataFrame:
    """message_id, received_at, then the 20 trip columns under canonical names."""
    return cleaning.canonical_rename(feed)


def clean_messages(feed: DataFrame) -> DataFrame:
    """message_id, received_at, then the 25 silver columns of each message's trip."""
    return cleaning.clean_trips(canonical_messages(feed))


def delivery_lag_seconds(received: str = "received_at") -> F.Column:
    """Seconds from drop-off (pickup when drop-off is NULL) to arrival, wall clock."""
    end = F.coalesce(F.col(DROPOFF), F.col(PICKUP))
    return F.timestamp_diff("MICROSECOND", end, F.col(received)) / F.lit(1e6)


def late_trips(messages: DataFrame, late_after: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Messages that arrived more than ``late_after`` seconds after drop-off.

    ``messages`` are canonical messages; the store flag is shown as stored.
    """
    lag = delivery_lag_seconds()
    return messages.where(lag > late_after).select(
        "message_id",
        "received_at",
        PICKUP,
        DROPOFF,
        PICKUP_ZONE,
        "STORED_BEFORE_TRANSMISSION_FLAG",
        (lag / F.lit(60.0)).alias("LATENESS_MINUTES"),
    )


def arrivals_hourly(messages: DataFrame, late_after: int = LATE_AFTER_SECONDS) -> DataFrame:
    """MESSAGES and LATE_MESSAGES per wall-clock date and hour of arrival, from canonical messages."""
    late = F.when(delivery_lag_seconds() > late_after, 1)
    return messages.groupBy(F.to_date("received_at").alias("RECEIVED_DATE"), F.hour("received_at").alias("RECEIVED_HOUR")).agg(
        F.count(F.lit(1)).alias("MESSAGES"), F.count(late).alias("LATE_MESSAGES")
    )


def _start(writer, checkpoint: str, every: str | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if every is None:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(processingTime=every).start()


def _run(writer, checkpoint: str) -> None:
    query = _start(writer, checkpoint, None)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _rows_writer(rows: DataFrame, table: str):
    return rows.writeStream.format("parquet").outputMode("append").option("path", table)


BATCH = "batch_id"


def _updates_writer(aggregate: DataFrame, table: str):
    def append_batch(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn(BATCH, F.lit(batch_id).cast("long"))
        tagged.write.mode("append").partitionBy(BATCH).parquet(table)

    return aggregate.writeStream.outputMode("update").foreachBatch(append_batch)


def stream_rows_to_table(rows: DataFrame, table: str, checkpoint: str) -> None:
    """Process everything available into an append-only Parquet table, exactly once."""
    _run(_rows_writer(rows, table), checkpoint)


def stream_updates_to_table(aggregate: DataFrame, table: str, checkpoint: str) -> None:
    """Process everything available, appending each batch's changed keys to ``table``."""
    _run(_updates_writer(aggregate, table), checkpoint)


def _read_table(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """A stream's output table; empty when no batch has written to it yet."""
    try:
        return spark.read.schema(schema).parquet(table)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_latest(
    spark: SparkSession,
    table: str,
    schema: T.StructType,
    keys: Sequence[str],
    snapshot_root: str | None = None,
    before: int | None = None,
) -> DataFrame:
    """The latest value of every key of an update table, in batches below ``before`` if given.

    The table holds one folder per micro-batch. With a ``snapshot_root``
    written by :func:`snapshot_updates`, only the batches after the snapshot
    are read (the others are pruned by folder), so reads stay cheap however
    long the stream has run.
    """
    values = [f.name for f in schema.fields if f.name not in keys]
    stored = T.StructType(schema.fields + [T.StructField(BATCH, T.LongType())])
    log = _read_table(spark, table, stored)
    if snapshot_root is not None:
        try:
            snapshot = read_layer(spark, snapshot_root, stored)
        except FileNotFoundError:
            snapshot = None
        if snapshot is not None:
            upto = snapshot.agg(F.max(BATCH)).first()[0]
            recent = log if upto is None else log.where(F.col(BATCH) > F.lit(upto))
            log = snapshot.unionByName(recent)
    if before is not None:
        log = log.where(F.col(BATCH) < before)
    latest = log.groupBy(*keys).agg(
        F.max_by(F.struct(*values, BATCH), F.col(BATCH)).alias("_v")
    )
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values], F.col(f"_v.{BATCH}").alias(BATCH))


def snapshot_updates(
    spark: SparkSession,
    table: str,
    schema: T.StructType,
    keys: Sequence[str],
    snapshot_root: str,
) -> int:
    """Write the latest value of every key as a new version of ``snapshot_root``.

    Safe while the stream runs: the newest batch may still be gaining files,
    so it is left out, and reads go on taking it from the table. Nothing is deleted; old batches are simply no longer read.
    Returns the number of keys.
    """
    stored = T.StructType(schema.fields + [T.StructField(BATCH, T.LongType())])
    newest = _read_table(spark, table, stored).agg(F.max(BATCH)).first()[0]
    latest = read_latest(spark, table, schema, keys, snapshot_root, before=newest)
    return write_layer(latest, snapshot_root).rows


def _current_values(
    spark: SparkSession, table: str, schema: T.StructType, keys: Sequence[str]
) -> DataFrame:
    return read_latest(spark, table, schema, keys).drop(BATCH)


@dataclass(frozen=True)
class FeedSource:
    """Where feed files land: a folder, an optional file-name glob, batch size."""

    folder: str
    file_glob: str | None = None
    max_files_per_trigger: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        return read_feed_stream(spark, self.folder, self.file_glob, self.max_files_per_trigger)


def _run_rows(
    spark: SparkSession,
    source: FeedSource,
    table: str,
    checkpoint: str,
    shape: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    feed = distinct_messages(source.read(spark))
    rows = shape(feed)
    stream_rows_to_table(rows, table, checkpoint)
    return _read_table(spark, table, rows.schema)


def feed_bronze_stream(
    spark: SparkSession,
    source: FeedSource,
    table: str,
    checkpoint: str,
) -> DataFrame:
    """Ingest the feed into a bronze table, each message once; returns the table."""
    return _run_rows(spark, source, table, checkpoint, canonical_messages)


def feed_silver_stream(
    spark: SparkSession,
    source: FeedSource,
    table: str,
    checkpoint: str,
) -> DataFrame:
    """Clean the feed into a silver table keyed by message; returns the table."""
    return _run_rows(spark, source, table, checkpoint, clean_messages)


def feed_late_trips(
    spark: SparkSession,
    source: FeedSource,
    table: str,
    checkpoint: str,
) -> DataFrame:
    """Quarantine messages that arrived over a day after drop-off; returns the quarantine."""
    return _run_rows(
        spark, source, table, checkpoint, lambda feed: late_trips(canonical_messages(feed))
    )


# Aggregated tables by name, each made from the distinct messages of the feed.
_AGGREGATES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "trip_fact_daily": lambda feed: facts.trip_fact_daily(clean_messages(feed).select(*SILVER_COLUMNS)),
    "zone_demand_hourly": lambda feed: facts.zone_demand_hourly(clean_messages(feed).select(*SILVER_COLUMNS)),
    "arrivals_hourly": lambda feed: arrivals_hourly(canonical_messages(feed)),
}


def _run_aggregate(
    spark: SparkSession,
    source: FeedSource,
    table: str,
    checkpoint: str,
    kind: str,
    keys: Sequence[str],
) -> DataFrame:
    aggregate = _AGGREGATES[kind](distinct_messages(source.read(spark)))
    stream_updates_to_table(aggregate, table, checkpoint)
    return _current_values(spark, table, aggregate.schema, keys)


def feed_trip_fact_daily_stream(
    spark: SparkSession,
    source: FeedSource,
    table: str,
    checkpoint: str,
) -> DataFrame:
    """Daily trip facts kept up to date from the feed; returns the current table."""
    return _run_aggregate(spark, source, table, checkpoint, "trip_fact_daily", ["TRIP_DATE"])


def feed_zone_demand_hourly_stream(
    spark: SparkSession,
    source: FeedSource,
    table: str,
    checkpoint: str,
) -> DataFrame:
    """Hourly pickup-zone demand kept up to date from the feed; returns the current table."""
    return _run_aggregate(
        spark, source, table, checkpoint, "zone_demand_hourly", ["TRIP_DATE", "TRIP_HOUR", PICKUP_ZONE]
    )


def feed_arrival_hourly_stream(
    spark: SparkSession,
    source: FeedSource,
    table: str,
    checkpoint: str,
) -> DataFrame:
    """Messages per arrival hour kept up to date from the feed; returns the current table."""
    return _run_aggregate(spark, source, table, checkpoint, "arrivals_hourly", ["RECEIVED_DATE", "RECEIVED_HOUR"])


# Demand alerts ------------------------------------------------------------

#: Messages count towards an hour's demand for so long after its end; then the hour is closed.
CLOSED_AFTER_HOURS = 1
DEMAND_SCHEMA = T.StructType(
    [T.StructField(PICKUP_ZONE, T.IntegerType()), T.StructField("HOUR_NUMBER", T.LongType()), T.StructField("TRIPS", T.LongType()), T.StructField("LATEST_HOUR", T.LongType())]
)


def punctual_demand(messages: DataFrame) -> DataFrame:
    """Per zone and pickup hour: messages that came before the hour was closed, and the latest hour in which any came."""
    hour, received = hour_number("tpep_pickup_datetime"), hour_number("received_at")
    punctual = received <= hour + CLOSED_AFTER_HOURS
    return messages.groupBy(F.col("PULocationID").alias(PICKUP_ZONE), hour.alias("HOUR_NUMBER")).agg(
        F.count(F.when(punctual, 1)).alias("TRIPS"), F.max(received).alias("LATEST_HOUR")
    )


def demand_alerts(demand: DataFrame) -> DataFrame:
    """Alerts of all closed hours whose demand leaves the range of the same hour on the eight days before."""
    latest = demand.agg(F.max("LATEST_HOUR")).first()[0]
    found = unusual_hours(demand, DAY).where(F.col("HOUR_NUMBER") < F.lit(latest if latest is not None else 0) - CLOSED_AFTER_HOURS)
    at = hour_start(F.col("HOUR_NUMBER"))
    return found.select(
        PICKUP_ZONE, F.to_date(at).alias("TRIP_DATE"), F.hour(at).alias("TRIP_HOUR"), "TRIPS", (F.col("EXPECTED") / F.lit(float(COMPARED))).alias("EXPECTED_TRIPS"), F.col("DIRECTION").alias("ALERT")
    )


def _alerts_writer(demand: DataFrame, root: str):
    table = f"{root}/demand"

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn(BATCH, F.lit(batch_id).cast("long")).write.mode("append").partitionBy(BATCH).parquet(table)
        current = read_latest(batch.sparkSession, table, DEMAND_SCHEMA, [PICKUP_ZONE, "HOUR_NUMBER"])
        write_layer(demand_alerts(current), f"{root}/alerts")

    return demand.writeStream.outputMode("update").foreachBatch(publish)


def start_demand_alerts(spark: SparkSession, source: FeedSource, root: str, checkpoint: str, every: str | None = "1 minute") -> StreamingQuery:
    """Publish demand alerts from the feed with every micro-batch, as the layer ``<root>/alerts``.

    Each batch replaces the alerts as a whole: messages can arrive out of
    order and change the demand of hours already judged, and a batch that is
    run again after a stop writes the same alerts. Without ``every`` the query
    ends when it has read what is there.
    """
    return _start(_alerts_writer(punctual_demand(distinct_messages(source.read(spark))), root), checkpoint, every)


def feed_zone_demand_alert_stream(spark: SparkSession, source: FeedSource, root: str, checkpoint: str) -> DataFrame:
    """Read all of the feed that is there and return the current demand alerts."""
    query = start_demand_alerts(spark, source, root, checkpoint, None)
    query.awaitTermination()
    try:
        return read_layer(spark, f"{root}/alerts")
    except FileNotFoundError:  # the feed has no file yet
        return demand_alerts(spark.createDataFrame([], DEMAND_SCHEMA))


# Long-running variants: each returns the running query; it keeps the same
# table and checkpoint as the catch-up functions above, so the two can take
# turns on one table. Read aggregated tables with read_latest, and take a
# snapshot_updates now and then so reads only scan recent batches.

_ROW_SHAPES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "bronze": canonical_messages,
    "silver": clean_messages,
    "late_trips": lambda feed: late_trips(canonical_messages(feed)),
}


def start_feed_stream(
    spark: SparkSession,
    kind: str,
    source: FeedSource,
    table: str,
    checkpoint: str,
    every: str = "1 minute",
) -> StreamingQuery:
    """Start a feed job that keeps running, one micro-batch every ``every``.

    ``kind`` is ``bronze``, ``silver`` or ``late_trips`` (row tables) or
    ``trip_fact_daily``, ``zone_demand_hourly`` or ``arrivals_hourly``
    (update tables).
    """
    feed = distinct_messages(source.read(spark))
    if kind in _ROW_SHAPES:
        return _start(_rows_writer(_ROW_SHAPES[kind](feed), table), checkpoint, every)
    if kind in _AGGREGATES:
        return _start(_updates_writer(_AGGREGATES[kind](feed), table), checkpoint, every)
    raise ValueError(f"unknown feed job: {kind}")


# Reference SQL (DuckDB) over the ``trip_feed`` view: each message once.
_DISTINCT_FEED = "(SELECT DISTINCT * FROM trip_feed)"
_CANONICAL = ",\n  ".join(
    f'"{raw}" AS {canon}' for raw, canon in CANONICAL_NAMES.items()
)

FEED_BRONZE_STREAM_SQL = f"""
SELECT message_id, received_at,
  {_CANONICAL}
FROM {_DISTINCT_FEED}
"""

FEED_SILVER_STREAM_SQL = SILVER_TRIPS_SQL.replace(
    "SELECT\n", "SELECT\n  message_id, received_at,\n", 1
).replace("FROM trip_records", f"FROM {_DISTINCT_FEED}")

FEED_LATE_TRIPS_SQL = f"""
SELECT message_id, received_at, tpep_pickup_datetime AS METER_ENGAGED_AT,
  tpep_dropoff_datetime AS METER_DISENGAGED_AT, PULocationID AS PICKUP_TAXI_ZONE_ID,
  store_and_fwd_flag AS STORED_BEFORE_TRANSMISSION_FLAG,
  (epoch_us(received_at) - epoch_us(coalesce(tpep_dropoff_datetime, tpep_pickup_datetime)))
    / 1e6 / 60.0 AS LATENESS_MINUTES
FROM {_DISTINCT_FEED}
WHERE (epoch_us(received_at) - epoch_us(coalesce(tpep_dropoff_datetime, tpep_pickup_datetime)))
    / 1e6 > 86400
"""

FEED_TRIP_FACT_DAILY_STREAM_SQL = facts.TRIP_FACT_DAILY_SQL.replace(
    "FROM trip_records", f"FROM {_DISTINCT_FEED}"
)
FEED_ZONE_DEMAND_HOURLY_STREAM_SQL = facts.ZONE_DEMAND_HOURLY_SQL.replace(
    "FROM trip_records", f"FROM {_DISTINCT_FEED}"
)

FEED_ARRIVAL_HOURLY_STREAM_SQL = f"""
SELECT received_at::DATE AS RECEIVED_DATE, hour(received_at)::INTEGER AS RECEIVED_HOUR, count(*) AS MESSAGES,
  count(*) FILTER (WHERE received_at - coalesce(tpep_dropoff_datetime, tpep_pickup_datetime)
    > INTERVAL {LATE_AFTER_SECONDS} SECOND) AS LATE_MESSAGES
FROM {_DISTINCT_FEED} GROUP BY ALL
"""

FEED_ZONE_DEMAND_ALERT_STREAM_SQL = f"""WITH messages AS (
  SELECT PULocationID AS zone, date_trunc('hour', tpep_pickup_datetime) AS moment, received_at FROM {_DISTINCT_FEED}),
demand AS (SELECT zone, moment, count(*) AS n FROM messages WHERE received_at < moment + INTERVAL 2 HOUR GROUP BY ALL),
closed AS (
  SELECT zone, unnest(generate_series((SELECT min(moment) FROM demand), (SELECT max(received_at) - INTERVAL 2 HOUR FROM messages), INTERVAL 1 HOUR)) AS moment
  FROM (SELECT DISTINCT zone FROM demand)),
days AS (
  SELECT c.zone, c.moment, sum(d.n) AS s, sum(d.n * d.n) AS q
  FROM closed c JOIN demand d ON c.zone = d.zone AND hour(c.moment) = hour(d.moment) AND d.moment BETWEEN c.moment - INTERVAL 8 DAY AND c.moment - INTERVAL 1 DAY
  GROUP BY ALL),
judged AS (SELECT days.*, coalesce(n, 0) AS n FROM days LEFT JOIN demand USING (zone, moment))
SELECT zone AS PICKUP_TAXI_ZONE_ID, moment::DATE AS TRIP_DATE, hour(moment)::INTEGER AS TRIP_HOUR, n::BIGINT AS TRIPS,
  s::DOUBLE / 8 AS EXPECTED_TRIPS, CASE WHEN 8 * n > s THEN 'HIGH' ELSE 'LOW' END AS ALERT
FROM judged WHERE 7 * (8 * n - s) * (8 * n - s) > 32 * (8 * q - s * s)
"""
