"""License notices, benchmark leaks, quality rules, languages and shards."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from farelane.llm.decontamination import CHARS_PER_EDIT, Items, closest, leaked_items, plain
from farelane.llm.language import language_dictionaries, predict_language
from farelane.llm.licenses import find_notices, license_notices
from farelane.llm.repetition import quality_rules
from farelane.llm.sharding import hilbert_index, hilbert_shards, write_shards
from tests.llm.conftest import edited, prose


def test_exact_phrases_and_notices_with_errors():
    n, spans = find_notices("é Releasd under the MIT Licence. Also CC-BY, cc by!")
    assert n == 11
    assert {(s[0], s[1], s[2], s[3], s[4]) for s in spans} == {("mit", 1, 5, 2, False), ("cc-by", 7, 8, 0, True), ("cc-by", 9, 10, 0, True)}
    assert [s[0] for s in find_notices("Licensed under CC BY-NC 4.0.")[1]] == ["cc-by", "cc-by-nc"]
    assert find_notices("a permit to license nothing at all") == (7, [])


def test_license_words_equal_the_pattern(docs, rows):
    lower = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})
    got = {r.doc_id: r.f.n_words for r in docs.select("doc_id", license_notices(F.col("text")).alias("f")).collect()}
    assert got == {i: len(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(lower))) for i, t, *_ in rows}


def test_bit_parallel_distance_equals_the_table():
    rng = random.Random(3)
    for _ in range(400):
        item, text = "".join(rng.choices("ab", k=rng.randint(1, 9))), "".join(rng.choices("abc", k=rng.randint(0, 20)))
        row = [0] * (len(text) + 1)
        for i, x in enumerate(item, 1):
            new = [i]
            for j, y in enumerate(text, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
            row = new
        assert closest(item, text) == (min(row), row.index(min(row)))


def test_copies_with_all_edits_allowed_are_found():
    rng = random.Random(8)
    items = [(i, plain(prose(rng, rng.randint(9, 40)))) for i in range(30)]
    search = Items(items)
    for key, item in items:
        for _ in range(5):
            copy = list(item)
            for _ in range(len(item) // CHARS_PER_EDIT):
                at = rng.randrange(len(copy))
                copy[at : at + rng.randint(0, 1)] = rng.choice(["", "x", "q"])
            text = plain(f"{prose(rng, 20)} {''.join(copy)} {prose(rng, 20)}")
            within = closest(item, text)[0] <= len(item) // CHARS_PER_EDIT
            assert (key in search.leaks(text)) == within


def test_leaks_with_edits_are_found_and_clean_documents_left(spark, docs):
    rng = random.Random(5)
    items = [(i, prose(rng, 30)) for i in range(12)] + [(50, "too short"), (51, None)]
    leaks = [(1000 + i, f"{prose(rng, 200)} {edited(rng, t, i % 2).upper()} {prose(rng, 9)}") for i, t in items[:12]]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    more = docs.select("doc_id", "text").unionByName(spark.createDataFrame(leaks, "doc_id long, text string"))
    found = leaked_items(more, benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1000 + i, i) for i in range(12)]
    assert all(r.edits == 0 for r in found if r.item_id % 2 == 0)
    assert leaked_items(docs, benchmark.limit(0)).count() == 0


def test_quality_measures_equal_brute_force(docs, rows, no_docs):
    got = {r.doc_id: r.quality for r in quality_rules(docs).collect()}
    for key, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        seen, covered, lines, again = Counter(windows), set(), set(), 0
        for i, window in enumerate(windows):
            if seen[window] > 1:
                covered |= set(range(i, i + 8))
        for line in (text or "").split("\n"):
            if line.strip(" \t\n\r\v\f"):
                again += line in lines
                lines.add(line)
        q = got[key]
        assert (q.n_words, q.word_chars, q.n_symbols) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")))
        assert (q.n_dup_lines, q.n_repeat_words) == (again, len(covered))
        assert q.base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
        assert not (q.base_failed and q.kept)
    assert quality_rules(no_docs).count() == 0


def test_copies_count_once_in_dictionaries(spark):
    texts = [f"text number {i}" for i in range(5)]
    known = language_dictionaries(spark.createDataFrame([("aa", t) for t in texts * 60], "lang string, text string"))
    assert sorted(known["aa"].decode().split("\n")) == texts


def test_languages_of_held_out_texts(spark):
    rng = random.Random(11)
    # Made-up languages with endings of their own
    ends = {"aa": ["tion", "ing", "the", "er"], "bb": ["keit", "ung", "der", "sch"], "cc": ["eaux", "que", "les", "ment"]}
    texts = [(lang, " ".join("".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(rng.randint(30, 300)))) for lang, parts in ends.items() for _ in range(40)]
    known = language_dictionaries(spark.createDataFrame(texts[::2] + [(None, "x"), ("dd", None)], "lang string, text string"))
    assert set(known) == set(ends)
    test = spark.createDataFrame(texts[1::2] + [(None, None), (None, "12 !?")], "lang string, text string")
    got = test.select("lang", predict_language(F.col("text"), known).alias("p")).collect()
    assert all((r.p.lang, r.p.score) == ("und", 0.0) for r in got if r.lang is None)
    assert np.mean([r.lang == r.p.lang for r in got if r.lang]) >= 0.98
    assert {r.p.lang for r in test.select(predict_language(F.col("text"), {}).alias("p")).collect()} == {"und"}


def test_hilbert_curve_visits_neighbours():
    for dimensions, bits in ((2, 4), (3, 3)):
        cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dimensions), axis=-1).reshape(-1, dimensions)
        place = hilbert_index(cells, bits)
        assert sorted(place) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(place)], axis=0)).sum(axis=1) == 1).all()


def test_shards_are_even_and_gapless(spark, docs, no_docs, scratch):
    rows = docs.withColumn("shard", F.lit("clash")).unionByName(docs.limit(5).withColumn("shard", F.lit(None).cast("string")))
    sharded = hilbert_shards(rows, ["source", "lang", "n_chars"], ["doc_id"], 4)
    got = sharded.collect()
    sizes = Counter(r.shard for r in got)
    assert len(got) == rows.count() and set(sizes) == set(range(4)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r.slot for r in got if r.shard == s) == list(range(n)) for s, n in sizes.items())
    write_shards(sharded, f"{scratch}/out")
    assert spark.read.parquet(f"{scratch}/out").count() == len(got)
    assert hilbert_shards(no_docs, ["source"], ["doc_id"], 4).count() == 0
