"""The Merkle tree against one built node by node."""

from __future__ import annotations

import random
import zlib
from hashlib import sha256

import pytest

from farelane.llm import manifest, queries
from farelane.llm.manifest import merkle_tree, path_hash, root_from
from pyspark.sql import functions as F
from tests.llm.conftest import SCHEMA


def h(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(*values) -> str:
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def climb(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top of some nodes, and each one's siblings level by level."""
    paths, at = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [nodes[i : i + 3] for i in range(0, len(nodes), 3)]
        for i, below in enumerate(at):
            run = runs[i // 3]
            for node in below:
                paths[node].append(("".join(run[: i % 3]), "".join(run[i % 3 + 1 :])))
        nodes = [h(*run) for run in runs]
        at = [sum(at[i : i + 3], []) for i in range(0, len(at), 3)]
    return nodes[0], paths


def expected_tree(rows: list[tuple]) -> dict:
    """(group, key, leaf) rows to leaf: (subroot, root, path)."""
    groups: dict = {}
    for group, key, node in rows:
        groups.setdefault(group, []).append((-(2**63) if key is None else key, node))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    tops = {g: climb([n for _, n in sorted(groups[g])]) for g in order}
    root, above = climb([tops[g][0] for g in order])
    return {n: (tops[g][0], root, path + above[i]) for i, g in enumerate(order) for (_, n), path in zip(sorted(groups[g]), tops[g][1], strict=True)}


def test_document_manifest_equals_a_tree_built_node_by_node(spark, rows, scratch):
    docs = [(i, t, lang, None if i % 5 == 0 else source, n) for i, t, lang, source, n in rows]
    spark.createDataFrame(docs, SCHEMA).repartition(4).write.parquet(f"{scratch}/documents.parquet")
    tree = expected_tree([(s, i, leaf(i, s, lang, n, t)) for i, t, lang, s, n in docs])
    found = {r.doc_id: r for r in queries.document_manifest(spark, scratch).collect()}
    assert len(found) == len(docs)
    for i, text, lang, source, n in docs:
        own, r = leaf(i, source, lang, n, text), found[i]
        subroot, root, path = tree[own]
        node = leaf(i, source, lang, n, text.replace("\n", "")) if text and zlib.crc32(str(i).encode()) % 2 == 0 else own
        same = node == own
        for left, right in path:
            node = h(left, node, right)
        assert tuple(r) == (i, own, subroot, root, h(*[x for step in path for x in step]), node, same)


@pytest.mark.parametrize(("levels", "bits"), [(1, 2), (2, 3), (7, 12)])
def test_trees_of_any_depth(spark, monkeypatch, levels, bits):
    monkeypatch.setattr(manifest, "STEP_BITS", bits)
    rng = random.Random(levels)
    keys = rng.sample(range(-900, 900), 60) + [2**62, -(2**62)]
    rows = [(rng.choice(["a", "a", "é", "", None]), k, h(str(k))) for k in keys] + [("one", 5, h("one"))]
    frame = spark.createDataFrame(rows, "word string, path long, hash string")
    found = merkle_tree(frame, "word", "path", "hash", levels).collect()
    assert {r.hash: (r.proof.subroot, r.proof.root, [tuple(s) for s in r.proof.path]) for r in found} == expected_tree(rows)


def test_repeated_and_null_keys_and_empty_tables(spark):
    schema = "place long, total string, bits string"
    assert merkle_tree(spark.createDataFrame([], schema), "total", "place", "bits").count() == 0
    rows = [("a", k, h(str(i))) for i, k in enumerate([None, None, 3, 3, 3, 4, -7])]
    frame = spark.createDataFrame([(k, g, n) for g, k, n in rows], schema)
    found = merkle_tree(frame, "total", "place", "bits")
    assert found.columns == ["place", "total", "bits", "proof"]
    assert {r.bits: (r.proof.subroot, r.proof.root, [tuple(s) for s in r.proof.path]) for r in found.collect()} == expected_tree(rows)
    one = merkle_tree(frame.limit(1), "total", "place", "bits").select("bits", "proof.*", root_from(F.col("bits"), F.col("proof.path")).alias("up"), path_hash(F.col("proof.path")).alias("sha")).first()
    assert one.bits == one.root == one.subroot == one.up and one.sha == h("")
