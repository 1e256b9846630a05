"""Token ids, counts, storage and packing against the tokenizers library."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from farelane.llm.packing import pack, plan, sequences, token_pieces
from farelane.llm.tables import new_folder
from farelane.llm.token_counts import count_tokens
from farelane.llm.token_store import from_planes, read_tokens, to_planes, write_tokens
from farelane.llm.tokens import WordEncoder

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]


def path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def ids(library: Tokenizer, text: str | None) -> list[int]:
    return library.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", FILES)
def test_word_by_word_ids_equal_the_library(name, texts):
    rng, encoder = random.Random(1), WordEncoder(path(name))
    signs = [" ", " ", "\n", "a", "Be", "'s", "1", "!", ",", ".", "\t", "é", "İ", "\xa0", "<|endoftext|>", "\x1f", "　", "é"]
    odd = ["".join(rng.choices(signs, k=rng.randint(0, 12))) for _ in range(4000)] + [t or "" for t in texts]
    for text, got in zip(odd, encoder.encode(odd), strict=True):
        assert np.frombuffer(got, "<u4").tolist() == ids(encoder.library, text), repr(text)


@pytest.mark.parametrize("name", FILES)
def test_a_column_looks_each_distinct_word_up_once(name, monkeypatch):
    encoder, asked = WordEncoder(path(name)), []
    look_up = encoder._ids
    monkeypatch.setattr(encoder, "_ids", lambda words: asked.extend(words) or look_up(words))
    texts = ["left out", "one two, one two", "", "a\n\n\nb", "two one\none", "stop<|endoftext|>"] * 20
    column = pa.array(texts, pa.large_string()).slice(1)
    got = [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(column)]
    assert got == [ids(encoder.library, text) for text in texts[1:]]
    assert len(asked) == len(set(asked)) and {"two,", "one"} < set(asked)
    assert list(encoder.encode([])) == []


@pytest.mark.parametrize("name", FILES)
def test_counts_equal_the_library(docs, rows, name):
    library = Tokenizer.from_file(path(name))
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(docs, path(name)).collect()}
    assert got == {i: (len((t or "").encode()), len(ids(library, t))) for i, t, *_ in rows}


def test_counts_keep_repeated_rows_and_null_keys(spark):
    rows = spark.createDataFrame([(1, "a b"), (1, "a b"), (1, "a c d"), (None, None)], "tokens long, word string")
    got = count_tokens(rows, path(FILES[0]), "tokens", "word").collect()
    assert Counter((r.doc_id, r.n_tokens) for r in got) == {(1, 2): 2, (1, 3): 1, (None, 0): 1}


@given(st.lists(st.integers(0, 2**32 - 1), max_size=300), st.integers(1, 64))
@settings(deadline=None, max_examples=50)
def test_planes_round_trip(values, block):
    data = np.array(values, "<u4").tobytes()
    planes = to_planes(data, block)
    assert from_planes(b"".join(planes), [len(p) for p in planes]) == data


def test_store_returns_all_ids_in_order(spark, docs, rows):
    folder = new_folder(spark, "store")
    write_tokens(docs, folder, path(FILES[1]), 1)
    library, start = Tokenizer.from_file(path(FILES[1])), 0
    got = {r.doc_id: (r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in read_tokens(spark, folder).collect()}
    for key, text, *_ in sorted(rows):
        expected = [*ids(library, text), 1]
        assert got[key] == (start, expected)
        start += len(expected)


@pytest.mark.parametrize("capacity", [7, 60, 2048])
def test_plan_fills_sequences_without_overlap(capacity):
    rng = random.Random(capacity)
    counts = Counter(min(capacity, int(rng.expovariate(3 / capacity)) + 1) for _ in range(5000))
    bins, placed = defaultdict(list), Counter()
    for length, first, n, start, offset in plan(counts, capacity):
        assert first == placed[length]
        placed[length] += n
        for i in range(n):
            bins[start + i].append((offset, length))
    assert placed == counts
    for parts in bins.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= capacity
    assert len(bins) <= 1.02 * sum(k * v for k, v in counts.items()) / capacity + 2


def test_packed_sequences_hold_the_documents(docs, rows):
    library = Tokenizer.from_file(path(FILES[0]))
    packed = pack(token_pieces(docs, path(FILES[0]), 0, 512), 512)
    whole = {r.sequence_id: np.frombuffer(r.ids, "<u4").tolist() for r in sequences(packed).collect()}
    assert max(map(len, whole.values())) <= 512
    found = defaultdict(list)
    for r in sorted(packed.collect(), key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(found[r.doc_id])
        assert r.piece == 0 or r.length == 512
        found[r.doc_id] += whole[r.sequence_id][r.offset : r.offset + r.length]
    assert found == {i: [*ids(library, t), 0] for i, t, *_ in rows}


def test_empty_tables(spark, no_docs):
    assert count_tokens(no_docs, path(FILES[0])).count() == 0
    assert pack(token_pieces(no_docs, path(FILES[0]), 0, 64), 64).count() == 0
    folder = new_folder(spark, "store")
    write_tokens(no_docs, folder, path(FILES[1]), 1)
    assert read_tokens(spark, folder).count() == 0
