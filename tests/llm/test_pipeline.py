"""The corpus pipeline over made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.conftest import SCHEMA, edited, prose


def test_stages_act_on_what_the_one_before_kept(spark, scratch):
    rng = random.Random(2)
    clean, passage, item = [prose(rng, 150) for _ in range(5)], prose(rng, 80), prose(rng, 30)
    texts = [*clean, clean[0], edited(rng, clean[1], 2), f"{prose(rng, 90)} {passage}", f"{passage} {prose(rng, 90)}", f"{prose(rng, 90)} {item}", "short", "spam again and again " * 90, None]
    docs = spark.createDataFrame([(i, t, None, "s", len(t or "")) for i, t in enumerate(texts)], SCHEMA)
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    kept = docs
    for (_, stage), ids in zip(corpus_pipeline.STAGES[:4], ([*range(10)], [0, 1, 2, 3, 4, 7, 8, 9], [0, 1, 2, 3, 4, 7, 8, 9], [0, 1, 2, 3, 4, 7, 8]), strict=True):
        kept = stage(spark, kept, scratch)
        assert kept.columns == docs.columns
        assert sorted(r.doc_id for r in kept.collect()) == ids
    assert {r.doc_id: r.n_chars < len(texts[8]) - 300 for r in kept.collect()}[8]
    packed = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in packed.collect()} == {0, 1, 2, 3, 4, 7, 8}


def test_copies_with_a_similarity_over_80_percent_go(spark, scratch):
    words = [f"w{i}" for i in range(104)]
    # 100 shingles each; 90 are shared, 82 % of all
    texts = [" ".join(words), " ".join([*words[:94], *(f"v{i}" for i in range(10))])]
    docs = spark.createDataFrame([(i, t, None, "s", len(t)) for i, t in enumerate(texts)], SCHEMA)
    assert [r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, scratch).collect()] == [0]


def test_a_document_loaded_twice_stays_once(spark, scratch):
    text = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(1, text, None, "s", len(text))] * 2 + [(2, "another text", None, "s", 12)], SCHEMA)
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, scratch).collect()) == [1, 2]


def test_stages_accept_an_empty_table(spark, scratch):
    docs = spark.createDataFrame([], SCHEMA)
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, scratch).count() == 0
