"""Language of a text by compression: the dictionary that shortens it most names its language.

For each language a raw-content dictionary is made of a bounded sample of
labelled texts. A text is compressed with every dictionary, block by block so
that the dictionary counts in long texts too, and gets the language with the
smallest total; a narrow margin over the runner-up is rejected.
"""

from __future__ import annotations

import pyarrow as pa
import regex
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

SAMPLE_TEXTS = 48
SAMPLE_CHARS = 2_500
BLOCK_BYTES = 8 << 10
LEVEL = 1
MIN_MARGIN = 0.02
UNKNOWN = "und"

_LETTER = regex.compile(r"\p{L}")
_RESULT = T.StructType([T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("accepted", T.BooleanType())])


def language_dictionaries(labelled: DataFrame, lang: str = "lang", text: str = "text") -> dict[str, bytes]:
    """A dictionary for each language, of at most SAMPLE_TEXTS texts and SAMPLE_CHARS characters of each.

    The texts with the smallest hashes are taken, so the choice depends on the
    rows alone; copies of a text count once. Rows without a language or text are left out.
    """
    rows = labelled.select(F.col(f"`{lang}`").cast("string").alias("lang"), F.xxhash64(F.col(f"`{text}`")).alias("h"), F.substring(F.col(f"`{text}`"), 1, SAMPLE_CHARS).alias("text"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("h"))
    rows = rows.where("lang is not null and length(text) > 0")
    picked = rows.select("lang", "h").distinct().withColumn("rank", rank).where(F.col("rank") <= SAMPLE_TEXTS)
    sample = rows.join(F.broadcast(picked), ["lang", "h"]).groupBy("lang", "rank").agg(F.min("text").alias("text"))
    texts: dict[str, list[str]] = {}
    for row in sorted(sample.collect(), key=lambda r: (r.lang, r.rank)):
        texts.setdefault(row.lang, []).append(row.text)
    return {name: "\n".join(parts).encode() for name, parts in texts.items()}


def predict_language(text: Column, dictionaries: dict[str, bytes]) -> Column:
    """Struct of lang, score (0 to 1: the margin over the runner-up) and accepted (the margin is wide enough).

    Null texts and texts without a letter are `und` with score 0, as is every
    text when there is no dictionary. With one dictionary the runner-up is
    compression without any. Ties go to the first language by name.
    """
    names = sorted(dictionaries)

    @F.arrow_udf(_RESULT)
    def classify(texts: pa.Array) -> pa.Array:
        tools = []
        for name in names:
            raw = zstandard.ZstdCompressionDict(dictionaries[name], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            raw.precompute_compress(level=LEVEL)
            tools.append(zstandard.ZstdCompressor(dict_data=raw, level=LEVEL, write_content_size=False))
        if len(tools) == 1:
            tools.append(zstandard.ZstdCompressor(level=LEVEL, write_content_size=False))
        out = []
        for text in texts.to_pylist():
            if not names or text is None or not _LETTER.search(text):
                out.append((UNKNOWN, 0.0, False))
                continue
            data = text.encode()
            blocks = [data[i : i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
            sizes = [sum(len(tool.compress(block)) for block in blocks) for tool in tools]
            best = sizes.index(min(sizes[: len(names)]))
            second = min(size for i, size in enumerate(sizes) if i != best)
            margin = max(0.0, 1 - sizes[best] / second)
            out.append((names[best], margin, margin >= MIN_MARGIN))
        lang, score, accepted = zip(*out, strict=True) if out else ([], [], [])
        return pa.StructArray.from_arrays([pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(accepted, pa.bool_())], ["lang", "score", "accepted"])

    return classify(text)
