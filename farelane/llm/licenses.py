"""License notices in documents, exact phrases and notices with small errors.

A notice that occurs with at most k errors holds at least one of its k + 1
parts unchanged. So exact hits of the parts give the places where a notice
may stand, and only there the regex library looks for it with up to k errors.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelane.llm.texts import slices

#: Phrases that name a license wherever their words follow each other.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
#: Short notices, in lower-case words, that are also found with errors.
NOTICES = {
    "released under the mit license": "mit",
    "licensed under the apache license version 2 0": "apache",
    "this work is licensed under the gnu general public license version 3": "gpl",
    "gnu lesser general public license": "lgpl",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under cc by sa 4 0": "cc-by-sa",
    "creative commons attribution 4 0 international license": "cc-by",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "mozilla public license version 2 0": "mpl",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "all rights reserved": "all-rights-reserved",
}
#: One error for so many characters of a notice.
CHARS_PER_ERROR = 10

_SPAN = T.StructType([T.StructField("label", T.StringType()), T.StructField("first_word", T.LongType()), T.StructField("last_word", T.LongType()), T.StructField("errors", T.LongType()), T.StructField("exact_phrase", T.BooleanType()), T.StructField("score", T.DoubleType())])
_RESULT = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("spans", T.ArrayType(_SPAN))])
_ARROW_SPAN = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("errors", pa.int64()), ("exact_phrase", pa.bool_()), ("score", pa.float64())])

#: Lower-cases A-Z and blanks every ASCII character but letters and digits.
_PLAIN = bytes(b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else b + 32 if 0x41 <= b <= 0x5A else 0x20 for b in range(256))


def parts(notice: str, errors: int) -> list[tuple[int, str]]:
    """errors + 1 parts of about equal length, each with its place."""
    cuts = [i * len(notice) // (errors + 1) for i in range(errors + 2)]
    return [(a, notice[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]


@lru_cache(maxsize=1)
def _searches() -> list[tuple]:
    out = []
    for notice, label in NOTICES.items():
        errors = len(notice) // CHARS_PER_ERROR
        pattern = regex.compile(rf"(?b)(?<!\S)(?:{regex.escape(notice, literal_spaces=True)}){{e<={errors}}}(?!\S)")
        out.append((label, len(notice), errors, [(at, part.encode()) for at, part in parts(notice, errors)], pattern))
    return out


def _windows(data: bytes, length: int, errors: int, seeds: list[tuple[int, bytes]]) -> list[list[int]]:
    """Stretches that may hold a notice, merged where they overlap."""
    found = []
    for place, seed in seeds:
        at = data.find(seed)
        while at >= 0:
            found.append((max(0, at - place - errors - 1), at - place + length + errors + 1))
            at = data.find(seed, at + 1)
    merged: list[list[int]] = []
    for begin, end in sorted(found):
        if merged and begin <= merged[-1][1]:
            merged[-1][1] = max(end, merged[-1][1])
        else:
            merged.append([begin, end])
    return merged


def find_notices(text: str) -> tuple[int, list[tuple]]:
    """The number of words, and (label, first word, last word, errors, exact phrase, score) of each find."""
    words = text.encode().translate(_PLAIN).split(b" ")
    words = [w for w in words if w]
    data, spans = b" " + b" ".join(words) + b" ", []
    for phrase, label in PHRASES.items():
        sought = f" {phrase} ".encode()
        at = data.find(sought)
        while at >= 0:
            first = data.count(b" ", 0, at)
            spans.append((label, first, first + phrase.count(" "), 0, True, 1.0))
            at = data.find(sought, at + 1)
    near = []
    for label, length, errors, seeds, pattern in _searches():
        for begin, end in _windows(data, length, errors, seeds):
            while begin and data[begin] & 0xC0 == 0x80:
                begin -= 1
            for match in pattern.finditer(data[begin:end].decode(errors="ignore")):
                at = begin + len(match.string[: match.start()].encode())
                first, wrong = data.count(b" ", 0, at) - 1 + (match[0][:1] == " "), sum(match.fuzzy_counts)
                near.append((label, first, first + match[0].strip().count(" "), wrong, False, 1 - wrong / length))
    near.sort(key=lambda s: (s[3], s[1] - s[2], s[1], s[0]))
    for i, span in enumerate(near):  # of notices that overlap, the closest stands
        if not any(span[1] <= other[2] and other[1] <= span[2] for other in near[:i]):
            spans.append(span)
    return len(words), spans


@F.arrow_udf(_RESULT)
def _scan(texts: pa.Array) -> pa.Array:
    found = [find_notices(text) for part in slices(texts) for text in part.to_pylist()]
    spans = [[dict(zip(_SPAN.names, span, strict=True)) for span in spans] for _, spans in found]
    return pa.StructArray.from_arrays([pa.array([n for n, _ in found], pa.int64()), pa.array(spans, pa.list_(_ARROW_SPAN))], ["n_words", "spans"])


def license_notices(text: Column) -> Column:
    """Struct of n_words and spans: every place of a phrase or notice in a text.

    Words are runs of digits, letters and non-ASCII characters, A-Z in lower
    case, numbered from 0. A span has its label, first and last word, number
    of errors, whether it is an exact phrase, and a score (1 without errors).
    Null texts count as empty and have no spans.
    """
    return _scan(text)
