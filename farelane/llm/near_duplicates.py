"""Groups of near-duplicate documents by the similarity of their word shingles.

Tensored banding: two small collections of band hashes are made from minhash
values, and every pair of one from each is the key of a hash table. 8 + 8
bands of two values give 64 tables for the price of 32 hash functions; lower
thresholds take more bands, so that as few links are missed. Each
document is compared with the first of each of its buckets; only where a
bucket still holds unconnected groups are the members outside its largest
group compared with the others too, so large groups of copies never meet pair
by pair, and no link is lost.
Links are confirmed on the full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelane.llm.tables import components, stored
from farelane.llm.texts import Words, mix, repeats, slices

SHINGLE_WORDS = 5
#: Percent of the joint shingles that two linked documents share at least.
MIN_PERCENT = 85
BAND_VALUES = 2
#: How likely all bands of one side may miss a pair right at the threshold.
MISSED = 4e-5
MAX_BANDS = 64
#: 64-bit words of a sketch: each bit is the parity of the shingles that fall to it.
SKETCH_WORDS = 8

_SEEDS = mix(np.arange(1, 4 * MAX_BANDS * BAND_VALUES + 1, dtype=np.uint64)) | np.uint64(1)
_SKETCH = [f"sketch_{i}" for i in range(SKETCH_WORDS)]
_LONGS = T.ArrayType(T.LongType())
_SIGNATURE = T.StructType([T.StructField("n", T.LongType()), *(T.StructField(c, T.LongType()) for c in ("set_1", "set_2", *_SKETCH)), T.StructField("left", _LONGS), T.StructField("right", _LONGS)])


def bands_for(min_percent: int) -> int:
    """Bands of either side that a threshold needs."""
    if not 0 < min_percent <= 100:
        raise ValueError(f"min_percent must be from 1 to 100, not {min_percent}")
    missed = 1 - (min_percent / 100) ** BAND_VALUES
    needed = math.ceil(math.log(MISSED) / math.log(missed)) if missed else 1
    if needed > MAX_BANDS:
        raise ValueError(f"a similarity of {min_percent} % is too low for {MAX_BANDS} bands")
    return needed


def _shingles(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of each distinct shingle; a text of fewer words is one shingle."""
    at, hashes = words.grams(SHINGLE_WORDS)
    few = np.flatnonzero((words.counts > 0) & (words.counts < SHINGLE_WORDS))
    doc = np.concatenate([words.doc[at], few])
    hashes = np.concatenate([hashes, words.words_rolling.hashes(words.first[few], words.first[few + 1])])
    once = ~repeats(doc, hashes)[0]
    doc, hashes = doc[once], hashes[once]
    order = np.argsort(doc, kind="stable")
    return doc[order], hashes[order]


def _parities(doc: np.ndarray, shingles: np.ndarray, n: int) -> np.ndarray:
    """Sketches of n texts, word by word. Two differ in no more bits than their sets differ in shingles."""
    bits, out = 64 * SKETCH_WORDS, []
    for first in range(0, n, 1024):
        last = min(n, first + 1024)
        a, b = np.searchsorted(doc, [first, last])
        at = (doc[a:b] - first) * bits + (shingles[a:b] % np.uint64(bits)).astype(np.int64)
        odd = np.bincount(at, minlength=(last - first) * bits) & 1
        out.append(np.packbits(odd.astype(bool)).view(np.int64).reshape(-1, SKETCH_WORDS))
    return np.ascontiguousarray(np.concatenate(out or [np.zeros((0, SKETCH_WORDS), np.int64)]).T)


def _signatures(words: Words, n_bands: int) -> pa.StructArray:
    doc, shingles = _shingles(words)
    n = np.bincount(doc, minlength=len(words.texts))
    full = np.flatnonzero(n)
    begins = np.searchsorted(doc, full)
    sets = np.zeros((2, len(n)), np.uint64)
    bands = np.zeros((len(n), 2 * n_bands), np.uint64)
    if len(full):
        for i in range(2):
            sets[i, full] = np.add.reduceat(mix(shingles ^ _SEEDS[i]), begins)
        for i in range(2 * n_bands * BAND_VALUES):
            least = np.minimum.reduceat((shingles ^ _SEEDS[-1 - i]) * _SEEDS[i], begins)
            bands[full, i // BAND_VALUES] = mix(bands[full, i // BAND_VALUES] + mix(least))
    sketches = _parities(doc, shingles, len(n))
    offsets = pa.array(np.arange(len(n) + 1) * n_bands, pa.int32())
    sides = [pa.ListArray.from_arrays(offsets, pa.array(np.ascontiguousarray(side).reshape(-1).view(np.int64))) for side in (bands[:, :n_bands], bands[:, n_bands:])]
    return pa.StructArray.from_arrays([pa.array(n), *(pa.array(c.view(np.int64)) for c in (*sets, *sketches)), *sides], _SIGNATURE.names)


def _signature(n_bands: int) -> Callable[..., Column]:
    @F.arrow_udf(_SIGNATURE)
    def signature(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([_signatures(Words(part, lower=True), n_bands) for part in slices(texts)] or [_signatures(Words(pa.array([], pa.large_string())), n_bands)])

    return signature


def _similar(min_percent: int) -> Callable[..., Column]:
    @F.arrow_udf(T.BooleanType())
    def similar(a: pa.Array, b: pa.Array) -> pa.Array:
        """Whether the full shingle sets of two texts overlap enough."""
        found, done = [], 0
        for left in slices(a):
            right = b.slice(done, len(left)).cast(pa.large_string()).fill_null("")
            done += len(left)
            sets = [_shingles(Words(side, lower=True)) for side in (left, right)]
            doc, hashes = (np.concatenate(x) for x in zip(*sets, strict=True))
            total = np.bincount(doc, minlength=len(left))
            shared = np.bincount(doc[repeats(doc, hashes)[0]], minlength=len(left))
            found.append((shared > 0) & (100 * shared >= min_percent * (total - shared)))
        return pa.array(np.concatenate(found) if found else [], pa.bool_())

    return similar


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_percent: int = MIN_PERCENT) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every document.

    Two documents are linked if their sets of 5-word shingles, with A-Z in
    lower case, have a similarity of min_percent or more; component_id is the smallest doc_id that links
    lead to, and that document is kept. Documents without a word, or with a
    null doc_id, are linked with nothing and kept. Rows that repeat an id and
    text are returned each, with equal results.
    """
    docs = docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    signed = stored(docs.select("doc_id", _signature(bands_for(min_percent))("text").alias("s")).select("doc_id", "s.*"), "signatures")
    same = ["set_1", "set_2", "n"]
    classes = signed.where("n > 0 and doc_id is not null").groupBy(*same).agg(F.min("doc_id").alias("node"))
    nodes = stored(signed.join(classes, same).where("doc_id = node").select("node", "n", *_SKETCH, "left", "right"), "nodes")

    keys = F.flatten(F.transform("left", lambda x, i: F.transform("right", lambda y, j: F.xxhash64(i, x, j, y))))
    keyed = nodes.select("node", F.explode(keys).alias("key"))
    shared = keyed.groupBy("key").agg(F.min("node").alias("centre"), F.max("node").alias("last")).where("centre < last").drop("last")
    members = stored(keyed.join(shared, "key"), "buckets")

    traits = nodes.select("node", "n", *_SKETCH)

    def traits_of(side: str) -> DataFrame:
        return traits.select(*[F.col(c).alias(side if c == "node" else f"{side}_{c}") for c in traits.columns])

    # Sets of a and b shingles with a similarity of p % differ in at most (a + b) * (100 - p) / (100 + p).
    differ = sum((F.bit_count(F.col(f"a_{c}").bitwiseXOR(F.col(f"b_{c}"))) for c in _SKETCH), F.lit(0))
    alike = (100 * F.least("a_n", "b_n") >= min_percent * F.greatest("a_n", "b_n")) & (differ * (100 + min_percent) <= (F.col("a_n") + F.col("b_n")) * (100 - min_percent))

    def confirmed(pairs: DataFrame) -> DataFrame:
        sides = [docs.select(F.col("doc_id").alias(side), F.col("text").alias(f"{side}_text")) for side in ("a", "b")]
        return stored(pairs.join(sides[0], "a").join(sides[1], "b").where(_similar(min_percent)("a_text", "b_text")).select("a", "b"), "links")

    stars = members.where("node <> centre").select(F.col("centre").alias("a"), F.col("node").alias("b")).distinct()
    links = confirmed(stars.join(traits_of("a"), "a").join(traits_of("b"), "b").where(alike).select("a", "b"))
    groups = components(links)

    label = F.coalesce("component", "node")
    labelled = members.join(groups, "node", "left").select("key", "node", "centre", label.alias("component"))
    sizes = labelled.groupBy("key", "component").count()
    mixed = sizes.groupBy("key").agg(F.count("*").alias("groups"), F.max_by("component", F.struct("count", "component")).alias("largest")).where("groups > 1").drop("groups")
    inner = labelled.where("node <> centre").join(mixed, "key").join(traits, "node")
    open_ = stored(inner.withColumn("large", F.col("component") == F.col("largest")), "open")
    sides = [open_.select("key", F.col("node").alias(s), *[F.col(c).alias(f"{s}_{c}") for c in ("n", *_SKETCH, "component", "large")]) for s in ("a", "b")]
    # One of two groups is not the bucket's largest, so members of that one are never compared with each other.
    unlinked = F.col("a_large") | (F.col("a") < F.col("b"))
    across = sides[0].join(sides[1].where("not b_large"), "key").where(unlinked & (F.col("a_component") != F.col("b_component")) & alike)
    more = confirmed(across.select("a", "b").distinct())
    if not more.isEmpty():
        groups = components(links.unionByName(more))

    rows = signed.select("doc_id", *same).join(classes, same, "left").join(groups, "node", "left")
    component = F.when((F.col("n") > 0) & F.col("doc_id").isNotNull(), F.coalesce("component", "node", "doc_id")).otherwise(F.col("doc_id"))
    return rows.select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))
