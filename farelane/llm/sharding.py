"""Shards along a Hilbert curve, so that each shard covers a compact block of several columns.

Each column is cut into ranges of about equal numbers of rows; the ranges are
the coordinates of a cell, and cells follow each other along the curve. Shards
are runs of rows in that order, so a reader that filters on any of the columns
can skip most files by their smallest and largest values.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelane.llm.tables import numbered, stored

BITS = 4


def hilbert_index(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Place along the Hilbert curve of points with `bits` bits a coordinate; one row a point.

    Each bit level, from the top, swaps or inverts the lower bits of the axes
    into the frame of the sub-cube it enters; the Gray code of the result,
    interleaved, is the place.
    """
    x = coordinates.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for axis in x:
            high = (axis >> level) & 1
            swap = np.where(high == 1, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(high == 1, low, swap)
            axis ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where((x[-1] >> level) & 1, (1 << level) - 1, 0)
    x ^= flip
    place = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in x:
            place = (place << 1) | ((axis >> level) & 1)
    return place


def _sortable(kind: T.DataType, column: Column) -> Column:
    """A number in the column's order; of strings, from their first seven bytes."""
    if isinstance(kind, T.NumericType | T.BooleanType):
        return column.cast("double")
    if isinstance(kind, T.DateType | T.TimestampType | T.TimestampNTZType):
        return column.cast("timestamp").cast("double")
    head = F.substring(F.encode(column.cast("string"), "UTF-8"), 1, 7)
    return F.conv(F.rpad(F.hex(head), 14, "0"), 16, 10).cast("double")


def hilbert_shards(rows: DataFrame, by: Sequence[str], order: Sequence[str], shards: int) -> DataFrame:
    """Add shard (from 0) and slot (the row's place in its shard, from 0).

    `by` names the columns that make up the curve; rows of one cell are in a
    fixed order of a hash of the `order` columns. The numbers of rows of any
    two shards differ by one at most, however many rows share a value. Nulls
    come before other values. Columns named shard or slot are replaced.
    """
    rows = stored(rows.drop("shard", "slot"), "unsharded")
    values = {f"_{i}": _sortable(rows.schema[c].dataType, F.col(f"`{c}`")) for i, c in enumerate(by)}
    steps = [i / (1 << BITS) for i in range(1, 1 << BITS)]
    cuts = rows.select([F.percentile_approx(v, steps, 10_000).alias(k) for k, v in values.items()]).first()
    bins = [sum((F.coalesce(v > F.lit(cut), F.lit(False)).cast("int") for cut in sorted(set(cuts[k] or []))), F.lit(0)) for k, v in values.items()]

    @F.pandas_udf(T.LongType())
    def curve(cells: pd.DataFrame) -> pd.Series:
        return pd.Series(hilbert_index(cells.to_numpy(), BITS))

    placed = numbered(rows.withColumn("_cell", curve(F.struct(*[b.alias(f"c{i}") for i, b in enumerate(bins)]))), ["_cell"], order, "_inside")
    sizes = {r["_cell"]: r["count"] for r in placed.groupBy("_cell").count().collect()}  # 2 ** (BITS * len(by)) cells at most
    total, before, starts = sum(sizes.values()), 0, []
    for cell in sorted(sizes):
        starts.append((cell, before))
        before += sizes[cell]
    starts = rows.sparkSession.createDataFrame(starts, "_cell long, _start long")
    place = F.col("_start") + F.col("_inside")
    few, more = total // shards, total % shards
    edge = more * (few + 1)  # the first shards have a row more
    shard = F.when(place < edge, F.floor(place / (few + 1))).otherwise(more + F.floor((place - edge) / max(few, 1)))
    slot = F.when(place < edge, place % (few + 1)).otherwise((place - edge) % max(few, 1))
    return placed.join(F.broadcast(starts), "_cell").select(*rows.columns, shard.cast("int").alias("shard"), slot.alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of `hilbert_shards` as Parquet, a folder for each shard, files in the order of the curve."""
    sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
