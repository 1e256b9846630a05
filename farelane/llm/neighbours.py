"""Nearest neighbours by cosine from a forest of random-projection trees.

The trees are grown on a bounded sample. A search goes down all of them with
one queue of branches, nearest first, and opens leaves until these hold a
given share of the rows; the share is measured on the sample, so that nearly
all true neighbours are met: small where vectors form groups, large where they
have no structure. Every row is then compared exactly with the queries that
opened its leaf. Leaves are dealt out in chunks of bounded size, so copies of
one vector don't meet in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelane.llm.tables import stored
from farelane.llm.vectors import matrix, width_of

TREES = 8
#: Rows that the trees are grown on, and those of them that measure the share.
SAMPLE_ROWS = 16_384
SAMPLE_QUERIES = 256
#: A leaf holds so many rows, unless that takes more than one leaf for SAMPLE_PER_LEAF sampled rows.
LEAF_ROWS = 1_024
SAMPLE_PER_LEAF = 64
#: Share of the sample's true neighbours that a search has to meet.
MET = 0.97
#: Rows and queries that are compared at once.
CHUNK_ROWS = 4_096
CHUNK_QUERIES = 16_384


def _unit(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the vectors that have a direction, and these directions."""
    most = np.abs(values).max(axis=1, initial=0.0)
    at = np.flatnonzero(most > 0)
    scaled = values[at] / most[at, None]
    return at, scaled / np.sqrt((scaled * scaled).sum(axis=1))[:, None]


@dataclass
class Forest:
    """Trees as arrays of inner nodes: a plane and its threshold, and two branches (a leaf is -1 - its number)."""

    planes: np.ndarray
    cuts: np.ndarray
    branches: list[tuple[int, int]]
    roots: list[int]
    #: Share of all rows in each leaf, over all trees.
    weights: np.ndarray
    #: Summed weight of the leaves that a search opens.
    opened: float = 0.0

    def leaves(self, unit: np.ndarray) -> np.ndarray:
        """Each vector's leaf in each tree."""
        sides = (unit @ self.planes.T >= self.cuts).astype(int) if len(self.cuts) else np.zeros((len(unit), 0), int)
        branches, rows = np.array(self.branches, int).reshape(-1, 2), np.arange(len(unit))
        out = np.empty((len(unit), len(self.roots)), int)
        for tree, root in enumerate(self.roots):
            at = np.full(len(unit), root)
            while (inner := at >= 0).any():
                at[inner] = branches[at[inner], sides[rows[inner], at[inner]]]
            out[:, tree] = -1 - at
        return out

    def search(self, unit: np.ndarray) -> Iterator[int]:
        """Leaves of all trees in the order in which a search from this vector opens them."""
        margins = (self.planes @ unit - self.cuts).tolist() if len(self.cuts) else []
        queue = [(0.0, root) for root in self.roots]
        while queue:
            far, at = heappop(queue)
            if at < 0:
                yield -1 - at
                continue
            margin, (left, right) = margins[at], self.branches[at]
            heappush(queue, (max(far, margin), left))
            heappush(queue, (max(far, -margin), right))

    def visits(self, unit: np.ndarray) -> list[int]:
        """The leaves that a search opens."""
        seen, out = 0.0, []
        for leaf in self.search(unit):
            if seen >= self.opened:
                break
            out.append(leaf)
            seen += self.weights[leaf]
        return out


def grow(sample: np.ndarray, n_rows: int, neighbours: int) -> Forest:
    """A forest for n_rows vectors from a sample of their directions."""
    rng = np.random.default_rng(0)
    smallest = max(SAMPLE_PER_LEAF, int(len(sample) * LEAF_ROWS / max(n_rows, 1)))
    planes, cuts, branches, weights = [], [], [], []

    def build(rows: np.ndarray) -> int:
        if len(rows) >= 2 * smallest:
            a, b = sample[rng.choice(rows, 2, replace=False)]
            plane = a - b
            places = sample[rows] @ plane
            cut = np.median(places)
            left = places < cut
            if min(left.sum(), (~left).sum()) * 8 >= len(rows):
                at = len(cuts)
                planes.append(plane / np.sqrt(plane @ plane))
                cuts.append(cut / np.sqrt(plane @ plane))
                branches.append((0, 0))
                branches[at] = (build(rows[left]), build(rows[~left]))
                return at
        weights.append(len(rows) / len(sample))
        return -len(weights)

    roots = [build(np.arange(len(sample))) for _ in range(TREES)] if 2 * smallest <= len(sample) else [build(np.arange(len(sample)))]
    forest = Forest(np.array(planes).reshape(-1, sample.shape[1]), np.array(cuts), branches, roots, np.array(weights))
    own = forest.leaves(sample)
    needed = []
    for query in range(0, len(sample), max(1, len(sample) // SAMPLE_QUERIES)):
        near = sample @ sample[query]
        near[query] = -2
        sought = {i: set(own[i].tolist()) for i in np.argsort(-near)[:neighbours].tolist() if i != query}
        seen = 0.0
        for leaf in forest.search(sample[query]):
            if not sought:
                break
            seen += forest.weights[leaf]
            met = [i for i, leaves in sought.items() if leaf in leaves]
            needed += [seen] * len(met)
            for i in met:
                del sought[i]
    forest.opened = float(np.quantile(needed, MET, method="higher")) - 1e-9 if needed else float(len(roots))
    return forest


def nearest(rows: DataFrame, queries: DataFrame, neighbours: int, key: str, vector: str) -> DataFrame:
    """query_id, rank (from 1), the neighbour's key as vec_id, and score: the cosine in double precision.

    Both tables have the columns `key` and `vector`. A query's own key is never its neighbour. Nearest
    come first, ties by smaller key. Vectors that are null, zero, shorter than
    the longest, or hold null or non-finite entries take no part, nor do null
    keys. Rows that repeat a key count as one neighbour.
    """
    rows, queries = (t.select(F.col(f"`{key}`").cast("long").alias("key"), F.col(f"`{vector}`").alias("vector")).where("key is not null") for t in (rows, queries))
    width = width_of(rows, "vector")

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, values = matrix(batch.column(1), width)
            some, unit = _unit(values)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(at[some])), pa.array([x.tobytes() for x in unit], pa.binary())], ["key", "unit"])

    rows = stored(rows.mapInArrow(convert, "key long, unit binary"), "directions")
    queries = stored(queries.mapInArrow(convert, "key long, unit binary"), "queries")
    n_rows, n_queries = rows.count(), queries.count()
    sample = rows.orderBy(F.xxhash64("key"), "key").limit(SAMPLE_ROWS).collect()
    result = "query_id long, vec_id long, score double"
    if not sample:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    forest = grow(np.frombuffer(b"".join(r.unit for r in sample)).reshape(-1, width), n_rows, neighbours)
    row_chunks = np.ceil(forest.weights * n_rows / CHUNK_ROWS).astype(int)
    query_chunks = -(-n_queries // CHUNK_QUERIES)

    def deal(asking: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keys = batch.column(0).to_numpy()
                unit = np.frombuffer(b"".join(batch.column(1).to_pylist())).reshape(-1, width)
                if asking:
                    opened = [forest.visits(x) for x in unit]
                    at, leaf = np.repeat(np.arange(len(keys)), [len(x) for x in opened]), np.array([y for x in opened for y in x], int)
                    copies, chunks = row_chunks, np.full(len(forest.weights), query_chunks)
                else:
                    leaf = forest.leaves(unit).ravel()
                    at = np.repeat(np.arange(len(keys)), len(forest.roots))
                    copies, chunks = np.full(len(forest.weights), query_chunks), row_chunks
                own = keys[at] % chunks[leaf]
                times = copies[leaf]
                other = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                at, leaf, own = (np.repeat(x, times) for x in (at, leaf, own))
                row, query = (other, own) if asking else (own, other)
                yield pa.RecordBatch.from_arrays([*(pa.array(x.astype(np.int32)) for x in (leaf, row, query)), *(c.take(pa.array(at)) for c in batch.columns)], ["leaf", "row_chunk", "query_chunk", "key", "unit"])

        return run

    def compare(asked: pa.Table, held: pa.Table) -> pa.Table:
        out = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        if len(asked) and len(held):
            (query_keys, q), (keys, x) = ((t["key"].to_numpy(), np.frombuffer(b"".join(t["unit"].to_pylist())).reshape(-1, width)) for t in (asked, held))
            keys, first = np.unique(keys, return_index=True)
            x = x[first]
            found = []
            for begin in range(0, len(q), 512):
                near = q[begin : begin + 512] @ x.T
                near[query_keys[begin : begin + 512, None] == keys] = -2
                last = np.partition(near, -neighbours, axis=1)[:, -neighbours] if len(keys) > neighbours else np.full(len(near), -1.5)
                a, b = np.nonzero(near >= np.maximum(last - 1e-12, -1.5)[:, None])
                score = (q[begin + a] * x[b]).sum(axis=1)  # the same for equal vectors, unlike the product above
                order = np.lexsort((keys[b], -score, a))
                a, b, score = a[order], b[order], score[order]
                kept = np.arange(len(a)) - np.searchsorted(a, a) < neighbours
                found.append((query_keys[begin + a[kept]], keys[b[kept]], score[kept]))
            out = [np.concatenate(c) for c in zip(*found, strict=True)]
        return pa.Table.from_arrays([pa.array(c) for c in out], ["query_id", "vec_id", "score"])

    dealt = "leaf int, row_chunk int, query_chunk int, key long, unit binary"
    parts = ["leaf", "row_chunk", "query_chunk"]
    asked, held = queries.mapInArrow(deal(True), dealt), rows.mapInArrow(deal(False), dealt)
    found = asked.groupBy(*parts).cogroup(held.groupBy(*parts)).applyInArrow(compare, result)
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= neighbours)
