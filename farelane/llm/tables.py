"""Intermediate tables in the cluster's shared folder, row numbers, connected components."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelane.session import checkpoint_dir


def bound_batches(spark: SparkSession, limit: int = 4 << 20) -> None:
    """Make the session send rows to Python in batches of about `limit` bytes, whatever the length of the texts."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(limit))


def new_folder(spark: SparkSession, name: str) -> str:
    """Path of a folder that doesn't exist yet, under the folder all executors share."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def stored(rows: DataFrame, name: str) -> DataFrame:
    """The same rows, written once to the shared folder and read from there.

    Later steps don't repeat the work and don't depend on the executors that did it.
    """
    path = new_folder(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def numbered(rows: DataFrame, group: Sequence[str], order: Sequence[str], into: str) -> DataFrame:
    """Add `into`: numbers from 0 without gaps within each group.

    Groups are split by a hash of the `order` columns and numbered split by
    split, so that one large group is shared between tasks. Which row gets
    which number is fixed by the rows alone. Group columns must not be null.
    """
    splits = max(64, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    rows = rows.withColumn("_split", F.pmod(F.xxhash64(*order), F.lit(splits)).cast("int"))
    keys = [*group, "_split"]
    earlier = Window.partitionBy(*group).orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy(*keys).count().select(*keys, F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1
    return rows.withColumn("_place", place).join(sizes, keys).withColumn(into, F.col("_place") + F.col("_before")).drop("_split", "_place", "_before")


def components(edges: DataFrame) -> DataFrame:
    """node and its component (the smallest node reachable) from undirected edges a, b.

    Every round first links each node's larger neighbours to its smallest one,
    then does the same among its smaller ones, until only stars are left.
    Nodes without an edge to another node are not in the result.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b"))
        edges = stored(small.where("a <> b").distinct(), "edges")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = state
