"""Named datasets: each function builds one result from a data folder.

A data folder holds the trip tables as ``<name>.parquet``:
``trip_records``, ``trip_records_legacy``, ``trip_feed`` and
``taxi_zones``. Every function takes ``(spark, data_dir)``, reads the whole
tables it needs and returns a lazy DataFrame (jobs and streams run their
writes first and return what they wrote, read back).
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from farelane.operators import (
    cleaning,
    facts,
    features,
    idle,
    legacy,
    model,
    occupancy,
    profiling,
    quality,
    recommend,
    unusual,
    volatility,
    zones,
)
from farelane.plans import analyses, jobs, refresh
from farelane.schema import BRONZE_SCHEMA
from farelane.session import checkpoint_dir, new_run_dir
from farelane.sources.layers import read_layer, write_layer
from farelane.sources.trips import (
    legacy_trip_records_in,
    published_trips_in,
    taxi_zones_in,
    trip_feed_in,
    trip_records_in,
)
from farelane.streaming import batch as feed_batch
from farelane.streaming import feed


def _silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.silver_from_raw(trip_records_in(spark, data_dir))


def _bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.bronze_from_raw(trip_records_in(spark, data_dir))


def _raw_path(data_dir: str, name: str = "trip_records") -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _materialize(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Checkpoint a small derived table to the shared checkpoint folder."""
    checkpoint_dir(spark)
    return df.checkpoint(eager=True)


# Scans and cleaning rules -------------------------------------------------


def trip_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips with the declared raw schema."""
    return trip_records_in(spark, data_dir)


def canonical_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips under canonical column names (the bronze rows)."""
    return _bronze(spark, data_dir)


def clean_rate_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze trips with invalid or missing rate codes set to 99."""
    return cleaning.clean_rate_code(_bronze(spark, data_dir))


def impute_passenger_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze trips with missing passenger counts flagged and set to 0."""
    return cleaning.impute_passenger_count(_bronze(spark, data_dir))


def impute_store_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze trips with missing store-and-forward flags flagged and set to 'N'."""
    return cleaning.impute_store_flag(_bronze(spark, data_dir))


def impute_congestion_surcharge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze trips with missing congestion surcharges flagged and set to 0."""
    return cleaning.impute_congestion_surcharge(_bronze(spark, data_dir))


def impute_airport_fee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze trips with missing airport fees flagged and set to 0."""
    return cleaning.impute_airport_fee(_bronze(spark, data_dir))


def trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze trips with their duration in minutes."""
    return cleaning.trip_duration(_bronze(spark, data_dir))


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The silver rows: all six cleaning rules over bronze."""
    return _silver(spark, data_dir)


# Fact marts ---------------------------------------------------------------


def trip_fact_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, revenue and means per pickup date."""
    return facts.trip_fact_daily(_silver(spark, data_dir))


def raw_to_trip_fact_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips read, renamed, cleaned and aggregated per pickup date in one run."""
    raw = trip_records_in(spark, data_dir)
    return raw.transform(cleaning.canonical_rename).transform(cleaning.clean_trips).transform(
        facts.trip_fact_daily
    )


def trip_fact_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, revenue and means per pickup date and hour."""
    return facts.trip_fact_hourly(_silver(spark, data_dir))


def zone_demand_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, revenue and mean duration per pickup date, hour and zone."""
    return facts.zone_demand_hourly(_silver(spark, data_dir))


def fleet_supply_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip demand and revenue per pickup hour and weekday."""
    return facts.fleet_supply_demand(_silver(spark, data_dir))


def shift_change_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per pickup hour with the 3 pm and 6 pm shift uplifts."""
    return facts.shift_change_uplift(_silver(spark, data_dir))


def tip_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and upper-quartile tip ratio per zone, hour and weekday."""
    return facts.tip_profile(_silver(spark, data_dir))


def payment_mix_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, revenue and tips per pickup date and payment method."""
    return facts.payment_mix_daily(_silver(spark, data_dir))


def zone_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and means per (pickup zone, drop-off zone) pair."""
    return facts.zone_flow_matrix(_silver(spark, data_dir))


def refund_dispute_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refunds, disputes and zero fares per pickup date."""
    return facts.refund_dispute_daily(_silver(spark, data_dir))


def zone_refund_dispute_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refunds, disputes and zero fares per pickup zone and date."""
    return facts.zone_refund_dispute_daily(_silver(spark, data_dir))


def zone_demand_hourly_named(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly zone demand labelled with borough, zone and service zone."""
    return zones.zone_demand_hourly_named(_silver(spark, data_dir), taxi_zones_in(spark, data_dir))


def borough_trip_fact_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and revenue per pickup date and pickup borough."""
    return zones.borough_trip_fact_daily(_silver(spark, data_dir), taxi_zones_in(spark, data_dir))


# Profiles and checks ------------------------------------------------------


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the raw trip table."""
    return profiling.row_count(trip_records_in(spark, data_dir))


def frequency_table(spark: SparkSession, data_dir: str, column: str = "PASSENGER_COUNT") -> DataFrame:
    """Frequency of each bronze value of one column (passenger count by default)."""
    return profiling.frequency_table(_bronze(spark, data_dir), column)


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL and blank counts of every bronze column."""
    return profiling.missing_value_profile(_bronze(spark, data_dir))


def column_frequency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency tables of the seven profiled silver columns, as one table."""
    return profiling.column_frequency_report(_silver(spark, data_dir))


def json_row_sample(spark: SparkSession, data_dir: str, n: int = 1) -> DataFrame:
    """A repeatable sample of ``n`` bronze rows as JSON text."""
    return profiling.json_row_sample(_bronze(spark, data_dir), n)


def duplicate_trip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows stored more than once, with their number of copies."""
    return quality.duplicate_trip_rows(trip_records_in(spark, data_dir))


def silver_anomaly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of suspicious silver rows that cleaning keeps."""
    return quality.silver_anomaly_summary(_silver(spark, data_dir))


def zone_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per zone id and role, checked against the zone lookup."""
    return quality.zone_reference_check(trip_records_in(spark, data_dir), taxi_zones_in(spark, data_dir))


# Volatility ---------------------------------------------------------------


def demand_volatility_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread and volatility level of daily trip counts."""
    return volatility.demand_volatility_daily(_silver(spark, data_dir))


def demand_volatility_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup hour, spread and volatility level of trip counts across dates."""
    return volatility.demand_volatility_hourly(_silver(spark, data_dir))


def revenue_volatility_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread and volatility level of daily revenue."""
    return volatility.revenue_volatility_daily(_silver(spark, data_dir))


def revenue_volatility_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly revenue flagged against a trailing eight-week two-sigma band."""
    return volatility.revenue_volatility_weekly(_silver(spark, data_dir))


def zone_revenue_volatility_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly revenue band per pickup zone."""
    return volatility.zone_revenue_volatility_weekly(_silver(spark, data_dir))


def zone_demand_volatility_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup zone, spread and volatility level of daily trip counts."""
    return volatility.zone_demand_volatility_daily(_silver(spark, data_dir))


def trips_in_progress_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour, the peak and mean number of trips under way at once."""
    return occupancy.trips_in_progress_hourly(trip_records_in(spark, data_dir))


def charge_reconciliation_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per provider and date, trips whose total charge differs from the sum of its parts."""
    return quality.charge_reconciliation_daily(trip_records_in(spark, data_dir))


def zone_unusual_demand_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods in which a zone had unusually many or few pickups for hours on end."""
    return unusual.zone_unusual_demand_runs(trip_records_in(spark, data_dir))


def area_revenue_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and revenue with subtotals by service zone, borough, pickup zone and date."""
    return zones.area_revenue_totals(trip_records_in(spark, data_dir), taxi_zones_in(spark, data_dir))


def zone_taxi_balance_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zone and date, idle taxis needed at midnight and left at the end of the day."""
    return idle.zone_taxi_balance_daily(trip_records_in(spark, data_dir))


def trip_distribution_mart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store trip summaries per date and zone; distinct routes and usual charges per week and borough from them."""
    root = new_run_dir(spark, "trip_distribution_mart_job")
    return analyses.trip_distribution_mart_job(spark, trip_records_in(spark, data_dir), taxi_zones_in(spark, data_dir), root)


def zone_demand_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-ahead forecasts of hourly pickups per zone for the later dates and the coming day."""
    return analyses.zone_demand_forecast_job(spark, trip_records_in(spark, data_dir), new_run_dir(spark, "zone_demand_forecast_job"))


# Driver advice ------------------------------------------------------------


def airport_revenue_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airport versus city revenue per driving hour, with advice."""
    return recommend.airport_revenue_per_hour(_silver(spark, data_dir))


def driver_cheat_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zones ranked per hour by expected earnings, with wait-or-move advice."""
    return recommend.driver_cheat_sheet(_silver(spark, data_dir))


def next_pickup_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Idle minutes from a drop-off to the next pickup among trips ending alike."""
    return recommend.next_pickup_recommendation(_silver(spark, data_dir))


def zone_pickup_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time from a drop-off to the next pickup in its zone, by hour and weekday."""
    return idle.zone_pickup_wait(trip_records_in(spark, data_dir))


# Model features -----------------------------------------------------------


def daily_ml_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue features of the whole fleet."""
    return features.daily_ml_features(_silver(spark, data_dir))


def zone_daily_ml_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue features computed per pickup zone."""
    return features.zone_daily_ml_features(_silver(spark, data_dir))


def trip_fact_daily_all_generations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily trip facts over both raw schema versions together."""
    rows = legacy.unified_bronze(trip_records_in(spark, data_dir), legacy_trip_records_in(spark, data_dir))
    return facts.trip_fact_daily(cleaning.clean_trips(rows))


# Sinks and jobs -----------------------------------------------------------


def parquet_layer_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bronze rows written as a Snappy Parquet layer and read back."""
    root = new_run_dir(spark, "parquet_layer_write")
    write_layer(_bronze(spark, data_dir), root, compression="snappy")
    return read_layer(spark, root, BRONZE_SCHEMA)


def daily_features_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily features written partitioned by TRIP_DATE and read back by partition discovery."""
    table = features.daily_ml_features(_silver(spark, data_dir))
    root = new_run_dir(spark, "daily_features_write")
    jobs.write_mart(table, root, "parquet")
    return jobs.read_mart(spark, root, table)


def mart_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily trip facts exported as header CSV partitioned by TRIP_DATE, read back."""
    table = facts.trip_fact_daily(_silver(spark, data_dir))
    root = new_run_dir(spark, "mart_csv_export")
    jobs.write_mart(table, root, "csv")
    return jobs.read_mart(spark, root, table)


def bronze_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the bronze job into a fresh folder; return the written layer."""
    root = new_run_dir(spark, "bronze_job")
    return jobs.bronze_job(spark, _raw_path(data_dir), f"{root}/bronze").layer


def legacy_bronze_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the two-generation bronze job into a fresh folder; return the written layer."""
    root = new_run_dir(spark, "legacy_bronze_job")
    return jobs.legacy_bronze_job(
        spark,
        _raw_path(data_dir),
        _raw_path(data_dir, "trip_records_legacy"),
        f"{root}/bronze",
    ).layer


def silver_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run bronze then silver jobs into a fresh folder; return the silver layer."""
    root = new_run_dir(spark, "silver_job")
    jobs.bronze_job(spark, _raw_path(data_dir), f"{root}/bronze")
    return jobs.silver_job(spark, f"{root}/bronze", f"{root}/silver").layer


def trip_quality_gate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split a stored silver layer into accepted and quarantined trips; return both with their faults."""
    root = new_run_dir(spark, "trip_quality_gate_job")
    write_layer(_silver(spark, data_dir), f"{root}/silver")
    tables = jobs.trip_quality_gate_job(spark, f"{root}/silver", f"{root}/gate")
    return tables["accepted"].unionByName(tables["quarantine"])


def gold_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run bronze, silver and gold jobs; return MART and ROW_COUNT of each mart."""
    root = new_run_dir(spark, "gold_job")
    jobs.bronze_job(spark, _raw_path(data_dir), f"{root}/bronze")
    jobs.silver_job(spark, f"{root}/bronze", f"{root}/silver")
    return jobs.gold_job(spark, f"{root}/silver", f"{root}/gold").summary(spark)


def _fresh_marts(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    """Silver and gold roots of a new run, built from raw trips."""
    root = new_run_dir(spark, name)
    write_layer(_silver(spark, data_dir), f"{root}/silver")
    jobs.gold_job(spark, f"{root}/silver", f"{root}/gold")
    return f"{root}/silver", f"{root}/gold"


def incremental_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the feed to layers built from raw trips; trips and revenue of the dates it touches."""
    roots = _fresh_marts(spark, data_dir, "incremental_refresh_job")
    return refresh.incremental_refresh_job(spark, trip_feed_in(spark, data_dir), *roots)


def month_close_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the feed to layers built from raw trips, then replace it by published records month by month."""
    roots = _fresh_marts(spark, data_dir, "month_close_job")
    refresh.incremental_refresh_job(spark, trip_feed_in(spark, data_dir), *roots)
    return refresh.month_close_job(spark, published_trips_in(spark, data_dir), *roots)


def ml_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily features, then train and report the drop model on them."""
    root = new_run_dir(spark, "ml_job")
    table = features.daily_ml_features(_silver(spark, data_dir))
    jobs.write_mart(table, f"{root}/daily_ml_features", "parquet")
    return jobs.ml_job(spark, f"{root}/daily_ml_features").report


def full_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """bronze, silver, gold and model jobs in order; LAYER and ROW_COUNT of each layer."""
    return jobs.full_refresh_job(spark, _raw_path(data_dir), new_run_dir(spark, "full_refresh_job"))


# Model --------------------------------------------------------------------


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    table = features.daily_ml_features(_silver(spark, data_dir))
    return _materialize(spark, model.revenue_drop_label(table))


def revenue_drop_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily features with TARGET: does tomorrow fall below 90% of the trailing mean."""
    return model.revenue_drop_label(features.daily_ml_features(_silver(spark, data_dir)))


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """TRIP_DATE, TARGET and the eleven features of each labelled day."""
    vectors = model.feature_vectors(revenue_drop_label(spark, data_dir))
    return vectors.select("TRIP_DATE", "TARGET", vector_to_array("features").alias("features"))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random 80/20 split of the labelled days, seed 42."""
    return model.split_labels(*model.train_test_split(_labelled(spark, data_dir)))


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest 80% of labelled days for training, the latest 20% for testing."""
    return model.split_labels(*model.chronological_split(revenue_drop_label(spark, data_dir)))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training weight of every labelled day."""
    weighted = model.class_weights(revenue_drop_label(spark, data_dir))
    return weighted.select("TRIP_DATE", "TARGET", "class_weight")


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = model.train_test_split(_labelled(spark, data_dir))
    return _materialize(spark, model.revenue_drop_model(train, test))


def revenue_drop_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test days scored by the weighted boosted-tree classifier."""
    return _scored(spark, data_dir)


def model_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the ROC curve on the test days."""
    return model.model_auc(_scored(spark, data_dir))


def drop_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop probability and 0.30 alert flag of every test day."""
    return model.drop_probability(_scored(spark, data_dir))


def prediction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earliest thirty scored test days."""
    return model.prediction_report(model.drop_probability(_scored(spark, data_dir)))


def next_day_drop_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop probability for the day after the latest observed day."""
    table = _materialize(spark, features.daily_ml_features(_silver(spark, data_dir)))
    return model.next_day_drop_forecast(table)


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week-by-week scores, each from a model trained on earlier days only."""
    return model.walk_forward_backtest(_labelled(spark, data_dir))


# Live feed ----------------------------------------------------------------


#: Files of the feed that one micro-batch takes at most.
FEED_FILES = 256


def _feed_source(data_dir: str) -> feed.FeedSource:
    """The stored feed of a data folder, replayed as a stream in arrival order.

    The feed may be stored as one file or as a folder of files. The file
    stream source accepts either when it is named by a glob pattern, so the
    last letter is written as a one-letter class.
    """
    return feed.FeedSource(f"{data_dir.rstrip('/')}/trip_feed.parque[t]", max_files_per_trigger=FEED_FILES)


def _stream_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    root = new_run_dir(spark, name)
    return f"{root}/table", f"{root}/checkpoint"


def feed_bronze_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into a bronze table, each message once; return the table."""
    table, ckpt = _stream_dirs(spark, "feed_bronze_stream")
    return feed.feed_bronze_stream(spark, _feed_source(data_dir), table, ckpt)


def feed_silver_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into a cleaned silver table keyed by message; return the table."""
    table, ckpt = _stream_dirs(spark, "feed_silver_stream")
    return feed.feed_silver_stream(spark, _feed_source(data_dir), table, ckpt)


def feed_late_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and quarantine trips that arrived over a day late; return the quarantine."""
    table, ckpt = _stream_dirs(spark, "feed_late_trips")
    return feed.feed_late_trips(spark, _feed_source(data_dir), table, ckpt)


def feed_trip_fact_daily_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily trip facts kept current from the feed stream; return the table."""
    table, ckpt = _stream_dirs(spark, "feed_trip_fact_daily_stream")
    return feed.feed_trip_fact_daily_stream(spark, _feed_source(data_dir), table, ckpt)


def feed_zone_demand_hourly_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly pickup-zone demand kept current from the feed stream; return the table."""
    table, ckpt = _stream_dirs(spark, "feed_zone_demand_hourly_stream")
    return feed.feed_zone_demand_hourly_stream(spark, _feed_source(data_dir), table, ckpt)


def feed_arrival_hourly_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages and late messages per arrival hour, kept current from the feed stream; return the table."""
    table, ckpt = _stream_dirs(spark, "feed_arrival_hourly_stream")
    return feed.feed_arrival_hourly_stream(spark, _feed_source(data_dir), table, ckpt)


def feed_zone_demand_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts from the feed stream where a zone's hourly demand leaves its usual range."""
    root, ckpt = _stream_dirs(spark, "feed_zone_demand_alert_stream")
    return feed.feed_zone_demand_alert_stream(spark, _feed_source(data_dir), root, ckpt)


def feed_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed messages matched with the publisher's later records, leftovers included."""
    root = new_run_dir(spark, "feed_reconciliation_job")
    return analyses.feed_reconciliation_job(spark, trip_feed_in(spark, data_dir), published_trips_in(spark, data_dir), root)


def feed_duplicate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed messages delivered more than once."""
    return feed_batch.feed_duplicate_messages(trip_feed_in(spark, data_dir))


def feed_delivery_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival date, message count and delivery lag profile."""
    return feed_batch.feed_delivery_lag_profile(trip_feed_in(spark, data_dir))
