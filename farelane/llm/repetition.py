"""Quality rules on repetition: how much of a text lies inside repeated n-grams and lines.

Rolling hashes of several n-gram lengths and of whole lines are compared
within each text; a text is rejected when too many of its characters lie in
stretches that occurred earlier in it, when it is too short, or when its
8-word windows repeat too much.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelane.llm.texts import Words, repeats, slices

MIN_WORDS = 20
WINDOW = 8
MAX_WINDOW_PERCENT = 30
#: Largest share of a text's word characters inside n-grams seen earlier in the text, by n.
MAX_GRAM_SHARE = {5: 0.35, 8: 0.30, 12: 0.25}
MAX_LINE_SHARE = 0.30

_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_FIELDS = {
    "n_words": pa.int64(),
    "word_chars": pa.int64(),
    "n_symbols": pa.int64(),
    "n_dup_lines": pa.int64(),
    "n_repeat_words": pa.int64(),
    **{f"gram_share_{n}": pa.float64() for n in MAX_GRAM_SHARE},
    "line_share": pa.float64(),
}
_SCHEMA = T.StructType([T.StructField(k, T.LongType() if v == pa.int64() else T.DoubleType()) for k, v in _FIELDS.items()])


def _covered(starts: np.ndarray, length: int, n_words: int) -> np.ndarray:
    """Flags of the words inside runs of `length` words from `starts`."""
    steps = np.zeros(n_words + 1, np.int64)
    steps[starts] += 1
    np.subtract.at(steps, starts + length, 1)
    return np.cumsum(steps[:-1]) > 0


def _measure(words: Words) -> pa.StructArray:
    n = len(words.texts)
    points = words.solid & ((words.data & 0xC0) != 0x80)
    sums = np.concatenate([[0], np.cumsum(points)])
    chars = sums[words.ends] - sums[words.starts]
    word_chars = words.per_text(points)
    total = np.maximum(word_chars, 1)
    out = {"n_words": words.counts, "word_chars": word_chars, "n_symbols": words.per_text(_SYMBOL[words.data])}

    breaks = np.flatnonzero(words.data == 0x0A)
    begins = np.concatenate([words.offsets[:-1], breaks + 1])
    doc = np.concatenate([np.arange(n), np.searchsorted(words.offsets, breaks, side="right") - 1])
    order = np.lexsort((begins, doc))
    begins, doc = begins[order], doc[order]
    last = np.append(doc[1:] != doc[:-1], True)
    ends = np.where(last, words.offsets[doc + 1], np.append(begins[1:], 0) - 1)
    full = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, begins)
    begins, ends, doc = begins[full], ends[full], doc[full]
    again, _ = repeats(doc, words.bytes_rolling.hashes(begins, ends))
    out["n_dup_lines"] = np.bincount(doc[again], minlength=n)
    line_chars = np.bincount(doc[again], weights=(sums[ends] - sums[begins])[again], minlength=n)

    shares = {}
    for length in MAX_GRAM_SHARE:
        at, hashes = words.grams(length)
        later, some = repeats(words.doc[at], hashes)
        inside = _covered(at[later], length, len(chars))
        shares[f"gram_share_{length}"] = np.bincount(words.doc, weights=chars * inside, minlength=n) / total
        if length == WINDOW:
            out["n_repeat_words"] = np.bincount(words.doc[_covered(at[some], length, len(chars))], minlength=n)
    out |= shares | {"line_share": line_chars / total}
    return pa.StructArray.from_arrays([pa.array(out[k], kind) for k, kind in _FIELDS.items()], list(_FIELDS))


@F.arrow_udf(_SCHEMA)
def _repetition(texts: pa.Array) -> pa.Array:
    parts = [_measure(Words(part)) for part in slices(texts)]
    return pa.concat_arrays(parts) if parts else pa.array([], pa.struct(list(_FIELDS.items())))


def repetition(text: Column) -> Column:
    """Struct of word, symbol and repetition measures of a text; null counts as empty.

    n_words, word_chars (characters in words), n_symbols, n_dup_lines (lines
    equal to an earlier one), n_repeat_words (words in 8-word windows found
    more than once), gram_share_N and line_share (shares of word characters in
    N-grams and lines that occurred earlier in the text).
    """
    return _repetition(text)


def quality_rules(docs: DataFrame, text: str = "text", into: str = "quality") -> DataFrame:
    """Add the struct `into`: the measures of `repetition`, base_failed and kept.

    Every row and column stays; a column named like `into` is replaced. Empty
    and null texts fail for want of words. Repeated rows get equal results.
    """
    measured = docs.withColumn(into, repetition(F.col(f"`{text}`")))
    q = F.col(into)
    failed = (q.n_words < MIN_WORDS) | (100 * q.n_repeat_words > MAX_WINDOW_PERCENT * q.n_words)
    repeats = q.line_share > MAX_LINE_SHARE
    for n, most in MAX_GRAM_SHARE.items():
        repeats |= q[f"gram_share_{n}"] > most
    return measured.withColumn(into, q.withField("base_failed", failed).withField("kept", ~failed & ~repeats))
