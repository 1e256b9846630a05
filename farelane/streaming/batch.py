"""Batch reports over the stored feed: redeliveries and delivery lag."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.operators.cleaning import canonical_rename
from farelane.streaming.feed import LATE_AFTER_SECONDS, delivery_lag_seconds


def feed_duplicate_messages(feed: DataFrame) -> DataFrame:
    """Messages delivered more than once: DELIVERIES and FIRST_RECEIVED_AT."""
    return (
        feed.groupBy("message_id")
        .agg(
            F.count(F.lit(1)).alias("DELIVERIES"),
            F.min("received_at").alias("FIRST_RECEIVED_AT"),
        )
        .where(F.col("DELIVERIES") >= 2)
    )


def feed_delivery_lag_profile(feed: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per arrival date: distinct messages, median, 99th percentile and maximum lag, late count.

    Copies of a message are identical rows, so one value per message_id
    stands for it; the percentiles are approximate with a rank error of at
    most ``1 / accuracy`` of the day's messages.
    """
    messages = canonical_rename(feed).groupBy("message_id").agg(
        F.min("received_at").alias("received_at"),
        F.min(delivery_lag_seconds()).alias("_lag"),
    )
    lag = F.col("_lag")
    return messages.groupBy(F.to_date("received_at").alias("RECEIVED_DATE")).agg(
        F.count(F.lit(1)).alias("MESSAGES"),
        F.percentile_approx(lag, 0.5, accuracy).alias("MEDIAN_LAG_SECONDS"),
        F.percentile_approx(lag, 0.99, accuracy).alias("P99_LAG_SECONDS"),
        F.max(lag).alias("MAX_LAG_SECONDS"),
        F.count_if(lag > LATE_AFTER_SECONDS).alias("LATE_MESSAGES"),
    )


# Reference SQL (DuckDB) over the ``trip_feed`` view.
FEED_DUPLICATE_MESSAGES_SQL = """
SELECT message_id, count(*) AS DELIVERIES, min(received_at) AS FIRST_RECEIVED_AT
FROM trip_feed GROUP BY message_id HAVING count(*) >= 2
"""

FEED_DELIVERY_LAG_PROFILE_SQL = """
WITH messages AS (
  SELECT message_id, min(received_at) AS received_at,
    min((epoch_us(received_at)
         - epoch_us(coalesce(tpep_dropoff_datetime, tpep_pickup_datetime))) / 1e6) AS lag
  FROM trip_feed GROUP BY message_id)
SELECT CAST(received_at AS DATE) AS RECEIVED_DATE, count(*) AS MESSAGES,
  quantile_disc(lag, 0.5) AS MEDIAN_LAG_SECONDS, quantile_disc(lag, 0.99) AS P99_LAG_SECONDS,
  max(lag) AS MAX_LAG_SECONDS, count(*) FILTER (WHERE lag > 86400) AS LATE_MESSAGES
FROM messages GROUP BY 1
"""
