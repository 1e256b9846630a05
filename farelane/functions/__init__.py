"""Reusable column expressions: calendar keys, exact sums, labels."""

from farelane.functions.calendar import (
    day_name,
    day_of_week,
    epoch_micros,
    hour_of,
    is_weekend_day,
    is_weekend_name,
    trip_date,
    week_start,
)
from farelane.functions.money import exact_avg, exact_sum
from farelane.functions.stats import coefficient_of_variation, volatility_level

__all__ = [
    "coefficient_of_variation",
    "day_name",
    "day_of_week",
    "epoch_micros",
    "exact_avg",
    "exact_sum",
    "hour_of",
    "is_weekend_day",
    "is_weekend_name",
    "trip_date",
    "volatility_level",
    "week_start",
]
