"""A Merkle tree over a dataset: one hash for all rows, and for each row a proof that it is part of it.

Rows are ordered by their key within each group. Bitmaps of the keys, 64 to a
word, with the number of rows before each word give every row its place
without sorting. Runs of nodes then become their hash, many levels at a time
in arrays whose slots are given by the places; the tops of all groups form
the last levels of the tree.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelane.llm.tables import stored

#: Nodes that become one.
RUN = 3
#: Levels that are built at a time, from up to RUN**LEVELS nodes.
LEVELS = 7
#: Bits of a key that one step of the count of earlier rows goes through.
STEP_BITS = 12

PATH = T.ArrayType(T.StructType([T.StructField("left", T.StringType()), T.StructField("right", T.StringType())]))
_ARROW_PATH = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))


def leaf_hash(*columns: Column) -> Column:
    """SHA-256, in hex, of values: each as its length in UTF-8 bytes, a colon and the value, or as `-` if null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def root_from(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the siblings on its path lead to."""
    return F.aggregate(path, leaf, lambda h, step: F.sha2(F.concat(step["left"], h, step["right"]), 256))


def path_hash(path: Column) -> Column:
    """SHA-256 of all siblings on a path."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def _counted(counts: DataFrame) -> DataFrame:
    """Add `before`, the sum of n over smaller words of the group, and `total`, that of the whole group.

    Words that share all but their last bits are summed first, so no window
    has more than 2**STEP_BITS rows, however many a group has.
    """
    counts = stored(counts, "words")
    so_far = (Window.unboundedPreceding, -1)
    if (counts.groupBy("group").count().agg(F.max("count")).first()[0] or 0) <= 1 << STEP_BITS:
        group = Window.partitionBy("group")
        return counts.withColumns({"before": F.coalesce(F.sum("n").over(group.orderBy("word").rowsBetween(*so_far)), F.lit(0)), "total": F.sum("n").over(group)})
    upper = counts.withColumn("upper", F.shiftright("word", STEP_BITS))
    above = _counted(upper.groupBy("group", F.col("upper").alias("word")).agg(F.sum("n").alias("n")))
    inside = F.coalesce(F.sum("n").over(Window.partitionBy("group", "upper").orderBy("word").rowsBetween(*so_far)), F.lit(0))
    upper = upper.withColumn("inside", inside).join(above.select("group", F.col("word").alias("upper"), F.col("before").alias("outside"), "total"), ["group", "upper"])
    return upper.withColumn("before", F.col("inside") + F.col("outside")).drop("upper", "inside", "outside")


def _placed(rows: DataFrame) -> DataFrame:
    """Add `place`, the number of smaller keys of the group, and `total`, the number of all its keys."""
    bit = F.expr("shiftleft(1L, cast(key & 63 as int))")
    rows = rows.withColumn("word", F.shiftright("key", 6))
    words = rows.groupBy("group", "word").agg(F.bit_or(bit).alias("bits")).withColumn("n", F.bit_count("bits").cast("long"))
    words = _counted(words).drop("n")
    smaller = F.bit_count(F.expr("bits & ~shiftleft(-1L, cast(key & 63 as int))"))
    return rows.join(words, ["group", "word"]).withColumn("place", F.col("before") + smaller).drop("word", "bits", "before")


def _join(nodes: list[str]) -> str:
    return hashlib.sha256("".join(nodes).encode()).hexdigest()


def _block(nodes: pa.Table, levels: int) -> tuple[np.ndarray, list[list[str]]]:
    """The slots of a block's nodes and its levels, from these nodes to the block's top."""
    slots = nodes["place"].to_numpy() % RUN**levels
    level = np.empty(len(slots), object)
    level[slots] = nodes["hash"].to_pylist()
    built, left = [level.tolist()], nodes["total"][0].as_py()
    while left > 1 and len(built) <= levels:
        built.append([_join(built[-1][i : i + RUN]) for i in range(0, len(built[-1]), RUN)])
        left = -(-left // RUN)
    return slots, built


def _climb(nodes: DataFrame, levels: int, groups: bool) -> DataFrame:
    """Add subroot, root and path to nodes with group, place, total and hash; with `groups`, the groups' tops are joined in their order."""
    size = RUN**levels

    def top(nodes: pa.Table) -> pa.Table:
        place, total = nodes["place"][0].as_py() // size, -(-nodes["total"][0].as_py() // size)
        return pa.Table.from_pydict({"group": nodes["group"][:1], "place": [place], "total": [total], "hash": _block(nodes, levels)[1][-1]})

    def with_paths(nodes: pa.Table, above: pa.Table) -> pa.Table:
        slots, built = _block(nodes, levels)
        steps = []
        for level in built[:-1]:
            runs = [level[i : i + RUN] for i in range(0, len(level), RUN)]
            steps.append([{"left": "".join(run[:i]), "right": "".join(run[i + 1 :])} for run in runs for i in range(len(run))])
        rest = above["path"][0].as_py()
        paths = [[step[slot // RUN**i] for i, step in enumerate(steps)] + rest for slot in slots.tolist()]
        for name in ("subroot", "root"):
            nodes = nodes.append_column(name, pa.array(above[name].to_pylist() * len(slots), pa.string()))
        return nodes.append_column("path", pa.array(paths, _ARROW_PATH))

    block = F.expr(f"place div {size}").alias("block")
    tops = stored(nodes.select("group", "place", "total", "hash").groupBy("group", block).applyInArrow(top, "group string, place long, total long, hash string"), "tops")
    if (tops.agg(F.max("total")).first()[0] or 0) > 1:
        above = _climb(tops, levels, groups)
    elif groups:
        place = F.row_number().over(Window.orderBy("group")) - 1  # a row for each group
        names = stored(tops.select(F.lit("").alias("group"), place.cast("long").alias("place"), F.count("*").over(Window.partitionBy()).alias("total"), "hash", F.col("group").alias("name")), "groups")
        above = _climb(names, levels, False).select(F.col("name").alias("group"), F.lit(0).cast("long").alias("place"), F.col("hash").alias("subroot"), "root", "path")
    else:
        above = tops.select("group", "place", F.col("hash").alias("subroot"), F.col("hash").alias("root"), F.array().cast(PATH).alias("path"))
    above = above.select("group", F.col("place").alias("block"), "subroot", "root", "path")
    schema = T.StructType([*nodes.schema, *above.schema[2:]])
    return nodes.groupBy("group", block).cogroup(above.groupBy("group", "block")).applyInArrow(with_paths, schema)


def merkle_tree(rows: DataFrame, group: str, key: str, leaf: str, levels: int = LEVELS) -> DataFrame:
    """Add the struct `proof` to rows: place, subroot, root and path.

    place numbers a group's rows from 0 by their key; subroot is the group's
    top and root that of all groups, null first, then by their UTF-8 bytes.
    path has the siblings left and right of the row's node on each level up to
    the root. A column named `proof` is replaced. Null keys come first, and
    rows that repeat a key follow each other in the order of their leaves.
    """
    columns = [F.col(f"`{c}`") for c in rows.columns if c != "proof"]
    name = F.coalesce(F.concat(F.lit("+"), F.col(f"`{group}`").cast("string")), F.lit(""))
    keys = F.coalesce(F.col(f"`{key}`").cast("long"), F.lit(-(2**63)))
    nodes = stored(rows.select(F.struct(*columns).alias("row"), name.alias("group"), keys.alias("key"), F.col(f"`{leaf}`").alias("hash")), "leaves")
    placed = stored(_placed(nodes), "places")
    nodes = placed
    if placed.count() != (placed.select("group", "total").distinct().agg(F.sum("total")).first()[0] or 0):  # keys repeat
        copy = F.row_number().over(Window.partitionBy("group", "place").orderBy("hash")) - 1
        copies = stored(placed.withColumn("copy", copy), "copies")
        most = copies.agg(F.max("copy")).first()[0] + 1
        nodes = stored(_placed(copies.withColumn("key", F.col("place") * most + F.col("copy")).drop("place", "total", "copy")), "places")
    found = _climb(nodes.drop("key"), levels, True)
    return found.select("row.*", F.struct("place", "subroot", "root", "path").alias("proof"))
