"""Exact sums and deviations, including values outside the two-decimal format."""

from __future__ import annotations

import math
import statistics

import pytest
from pyspark.sql import functions as F

from farelane.functions import exact_avg, exact_sum
from farelane.functions.stats import exact_stddev_samp


def _one(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    return df.agg(expr(F.col("x"))).first()[0]


def test_two_decimal_sums_are_exact(spark):
    values = [0.1] * 10 + [0.29, -0.29, 1e9 + 0.01]
    assert _one(spark, values, exact_sum) == 1e9 + 1.01


def test_values_with_more_decimals_are_still_summed(spark):
    assert _one(spark, [0.001, 0.002, 1.25], exact_sum) == pytest.approx(1.253, abs=1e-12)
    assert _one(spark, [0.5, 0.0005], exact_avg) == pytest.approx(0.25025, abs=1e-12)


def test_non_finite_and_null_values(spark):
    assert math.isnan(_one(spark, [1.0, float("nan")], exact_sum))
    assert _one(spark, [1.0, float("inf")], exact_sum) == float("inf")
    assert _one(spark, [None, None], exact_sum) is None
    assert _one(spark, [None, 2.5], exact_avg) == 2.5


def test_deviation_matches_the_textbook_formula(spark):
    values = [100.0, 110.0, 90.0, 120.25]
    got = _one(spark, values, lambda c: exact_stddev_samp(c, 2))
    assert got == pytest.approx(statistics.stdev(values), rel=1e-15)
    assert _one(spark, [5.0], lambda c: exact_stddev_samp(c, 0)) is None


def test_deviation_falls_back_for_other_values(spark):
    values = [1.0, 2.0, 2.0005]
    got = _one(spark, values, lambda c: exact_stddev_samp(c, 2))
    assert got == pytest.approx(statistics.stdev(values), rel=1e-12)
