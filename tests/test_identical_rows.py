"""Counts of identical rows and the memory that their tasks need."""

from __future__ import annotations

from pyspark.sql import functions as F

from farelane.operators import quality


def test_equal_rows_are_counted_together_in_small_partitions(spark):
    """NULL equals NULL, NaN equals NaN and -0.0 equals 0.0, wherever the copies lie."""
    amounts = [None, float("nan"), 0.0, -0.0, 1.5]
    few = spark.createDataFrame([(i % 3 or None, amounts[i % 5], "x" * (i % 2)) for i in range(60)], "a int, b double, c string")
    found = {(r.a, str(r.b), r.c): r.n for r in quality.identical_rows(few, "n").withColumn("b", F.col("b") + F.lit(0.0)).collect()}
    assert len(found) == 24 and sum(found.values()) == 60
    assert {n for (_, b, _), n in found.items() if b == "0.0"} == {4}

    def plan(df):
        return df._jdf.queryExecution().executedPlan().toString()

    # One shuffle, before any counting, into partitions whose number follows the input.
    for parts in (2, 6):
        text = plan(quality.identical_rows(spark.range(0, 1000, 1, parts), "n"))
        assert text.count("Exchange") == 1 and f", {parts * quality.TASKS_PER_PARTITION})" in text
        assert text.index("Exchange") > text.rindex("HashAggregate")
