"""Whitening and neighbour search against numpy on all rows."""

from __future__ import annotations

import math

import numpy as np
import pytest

from farelane.llm import queries
from farelane.llm.neighbours import grow, nearest
from farelane.llm.whitening import fit_whitening, rank_one

SCHEMA = "vec_id long, embedding array<float>, label int"


def vectors(n: int, width: int, seed: int = 3) -> np.ndarray:
    rng = np.random.default_rng(seed)
    return (rng.normal(size=(n, width)) * np.linspace(1, 2, width)).astype(np.float32)


@pytest.fixture(scope="module")
def table(spark, tmp_path_factory):
    """Random vectors, a group of copies, and rows that take no part."""
    folder = str(tmp_path_factory.mktemp("vectors"))
    x = vectors(900, 12)
    x[300:420] = x[7]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)]
    odd = [None, [], [None] * 12, [math.nan] + [1.0] * 11, [math.inf] * 12, [0.5] * 11]
    rows += [(1000 + i, v, 1) for i, v in enumerate(odd)] + [(1050, [0.0] * 12, 1)]
    spark.createDataFrame(rows, SCHEMA).repartition(6).write.parquet(f"{folder}/embeddings.parquet")
    return folder, {i: np.array(v, float) for i, v, _ in rows if i < 1000 or i == 1050}


@pytest.mark.parametrize("values", [[0.0, 0, 0, 0], [1.0, 1, 1, 5], [0.0, 1e-9, 2, 1e6]])
def test_a_rank_one_update_gives_the_new_spectrum(values):
    rng = np.random.default_rng(1)
    basis = np.linalg.qr(rng.normal(size=(4, 4)))[0]
    values = np.array(values)
    for step in (rng.normal(size=4), basis[:, 1] * 3, np.zeros(4), np.full(4, 1e-12)):
        expected = basis @ np.diag(values) @ basis.T + np.outer(step, step)
        found, turned = rank_one(values, basis, step)
        scale = max(1, np.abs(expected).max())
        assert np.allclose(turned @ np.diag(found) @ turned.T, expected, atol=1e-13 * scale, rtol=0)
        assert np.allclose(turned.T @ turned, np.eye(4), atol=1e-13)


def test_whitened_embeddings_equal_a_full_decomposition(spark, table):
    folder, rows = table
    x = {i: np.floor(256 * v).astype(np.int64) for i, v in rows.items()}
    fit = np.unique(np.array(list(x.values())), axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    found = queries.whitened_embeddings(spark, folder).collect()
    assert {(r.vec_id, r.component) for r in found} == {(i, c) for i in rows for c in range(1, 5)}
    signs = {}
    for r in found:
        expected = (x[r.vec_id] - sums / n) @ directions[:, -r.component] / math.sqrt(values[-r.component])
        sign = signs.setdefault(r.component, math.copysign(1, expected * r.whitened)) if abs(expected) > 1e-3 else signs.get(r.component, 1)
        assert abs(sign * expected - r.whitened) < 1e-9 or abs(expected) <= 1e-3
        assert (r.n, r.deviation) == (n, sum((n * int(a) - int(b)) ** 2 for a, b in zip(x[r.vec_id], sums, strict=True)))
        assert math.isclose(r.explained, values[-r.component] / values.sum(), rel_tol=1e-9)
        assert r.identity_error < 1e-9


def test_whitening_of_few_rows(spark):
    def fitted(*rows):
        return fit_whitening(spark.createDataFrame([(r,) for r in rows], "found array<double>"), "found")

    assert fitted().n == 0 and fitted(None, []).n == 0
    assert fitted([1.0, 2.0], [1.0, 2.0]).components.shape == (2, 0)
    line = fitted([0.0, 0.0], [1.0, 1.0], [2.0, 2.0])
    assert line.components.shape == (2, 1) and math.isclose(line.variances[0], 256**2 * 4 / 3)


def brute_force(rows: dict[int, np.ndarray], query: int, k: int) -> list[tuple[int, float]]:
    def cosine(v):
        q = rows[query]
        return float(q @ v / math.sqrt(q @ q) / math.sqrt(v @ v))

    return sorted(((i, cosine(v)) for i, v in rows.items() if i != query and v.any()), key=lambda p: (-round(p[1], 12), p[0]))[:k]


def test_nearest_embeddings_of_a_small_table_are_exact(spark, table):
    folder, rows = table
    found = {}
    for r in sorted(queries.nearest_embeddings(spark, folder).collect(), key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(found) == {i for i in rows if i % 50 == 0 and rows[i].any()}
    for query, near in found.items():
        expected = brute_force(rows, query, 5)
        assert [i for i, _ in near] == [i for i, _ in expected]
        assert np.allclose([s for _, s in near], [s for _, s in expected], atol=1e-14)


def test_a_forest_finds_nine_neighbours_in_ten(spark):
    x = vectors(20_000, 24)
    x[:6000] = x[0]  # copies of one vector
    x[6000:9000] = x[6000] + vectors(3000, 24, 4) / 50
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>")
    asking = rows.where("vec_id % 100 = 0")
    found = {}
    for r in nearest(rows, asking, 5, "vec_id", "embedding").collect():
        found.setdefault(r.query_id, {})[r.rank] = r.vec_id
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1)[:, None]
    met = 0
    for query in range(0, len(x), 100):
        near = np.round(unit @ unit[query], 12)
        near[query] = -2
        expected = np.lexsort((np.arange(len(x)), -near))[:5]
        met += len(set(expected.tolist()) & set(found[query].values()))
        assert sorted(found[query]) == [1, 2, 3, 4, 5]
    assert met >= 0.9 * 5 * 200


def test_a_search_opens_few_leaves_where_vectors_form_groups():
    centres = vectors(64, 32) * 20
    x = (np.repeat(centres, 128, axis=0) + vectors(8192, 32, 5)).astype(float)
    x /= np.linalg.norm(x, axis=1)[:, None]
    forest = grow(x, len(x), 5)
    assert len(forest.weights) >= 32 and forest.opened < 0.5 * len(forest.roots)


def test_neighbours_of_odd_tables(spark):
    none = spark.createDataFrame([], "rank long, score array<double>")
    assert nearest(none, none, 5, "rank", "score").count() == 0
    few = spark.createDataFrame([(1, [1.0, 0.0]), (2, [1e200, 1e200]), (3, [1e-200, 1e-200]), (3, [1e-200, 1e-200]), (None, [1.0, 1.0]), (5, None)], "rank long, score array<double>")
    found = sorted((r.query_id, r["rank"], r.vec_id, round(r.score, 6)) for r in nearest(few, few, 5, "rank", "score").collect())
    half = round(math.sqrt(0.5), 6)
    assert set(found) == {(1, 1, 2, half), (1, 2, 3, half), (2, 1, 3, 1.0), (2, 2, 1, half), (3, 1, 2, 1.0), (3, 2, 1, half)}
