"""Token counts of documents without making their ids.

The tokenizer sees each distinct word of the corpus once. Its number of
tokens is then joined to the documents' word frequencies and summed. Frequent
words, a bounded number of them, are looked up where the documents are read;
only the rare ones are joined by a shuffle.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.llm.tables import stored
from farelane.llm.texts import slices
from farelane.llm.tokens import word_encoder

FREQUENT_WORDS = 1 << 18
#: Longer words are always joined, which bounds the size of the frequent ones.
FREQUENT_CHARS = 32


def word_tokens(texts: DataFrame, tokenizer: str) -> DataFrame:
    """word, its frequency n and its number of tokens, for every distinct word of a one-column table of texts.

    A word whose tokens depend on its neighbours has null tokens.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, seen = word_encoder(tokenizer), Counter()
        for batch in batches:
            for part in slices(batch.column(0)):
                for text in part.to_pylist():
                    seen.update(encoder.words(text) or ())
                if len(seen) > 2 * FREQUENT_WORDS:
                    yield pa.RecordBatch.from_pydict({"word": list(seen), "n": list(seen.values())})
                    seen.clear()
        yield pa.RecordBatch.from_pydict({"word": pa.array(seen, pa.string()), "n": pa.array(seen.values(), pa.int64())})

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for batch in batches:
            sizes = encoder.sizes(batch.column(0).to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sizes, pa.int64())], ["word", "n", "tokens"])

    words = texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return words.mapInArrow(measure, "word string, n long, tokens long")


def count_tokens(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, n_bytes (UTF-8) and n_tokens of every document.

    Counts equal those of the tokenizers library without added special
    tokens. Null texts count as empty; null keys stay; repeated rows are all
    returned. Texts that can't be taken apart into words are counted whole.
    """
    docs = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    words = stored(word_tokens(docs.select("text"), tokenizer), "words")
    short = words.where((F.length("word") <= FREQUENT_CHARS) & F.col("tokens").isNotNull())
    top = short.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).select("word", "tokens").toArrow()
    frequent = docs.sparkSession.sparkContext.broadcast(dict(zip(top["word"].to_pylist(), top["tokens"].to_pylist(), strict=True)))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, known = word_encoder(tokenizer), frequent.value
        for batch in batches:
            done = 0
            for part in slices(batch.column(1)):
                sums, rare, times = [], [], []
                for text in part.to_pylist():
                    parts = encoder.words(text)
                    others = Counter([w for w in parts or () if w not in known])
                    if parts is None or not all(map(encoder.alone, others)):
                        sums.append(len(encoder.whole(text)) // 4)
                        others = {}
                    else:
                        sums.append(sum([known[w] for w in parts if w in known]) - encoder.spaces)
                    rare.append(list(others))
                    times.append(list(others.values()))
                keys = batch.column(0).slice(done, len(part))
                done += len(part)
                yield pa.RecordBatch.from_arrays([keys, *(c.slice(done - len(part), len(part)) for c in batch.columns[2:]), pa.array(sums, pa.int64()), pa.array(rare, pa.list_(pa.string())), pa.array(times, pa.list_(pa.int64()))], ["doc_id", "n_bytes", "mark", "tokens", "rare", "times"])

    # Rows with equal key and text are summed together and then told apart again.
    source = docs.select("doc_id", "text", F.octet_length("text").cast("long").alias("n_bytes"), F.xxhash64("text").alias("mark"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    found = source.mapInArrow(look_up, f"doc_id {kind}, n_bytes long, mark long, tokens long, rare array<string>, times array<long>")
    parts = found.select("doc_id", "n_bytes", "mark", F.explode(F.concat(F.array(F.struct(F.lit(None).cast("string").alias("word"), F.col("tokens").alias("n"))), F.transform(F.arrays_zip("rare", "times"), lambda x: F.struct(x.rare.alias("word"), x.times.alias("n"))))).alias("part")).select("doc_id", "n_bytes", "mark", "part.*")
    tokens = F.col("n") * F.when(F.col("word").isNull(), 1).otherwise(F.col("tokens"))
    summed = parts.join(words.select("word", "tokens"), "word", "left").groupBy("doc_id", "n_bytes", "mark").agg(F.sum(tokens).alias("n"), F.count(F.when(F.col("word").isNull(), 1)).alias("rows"))
    return summed.select("doc_id", "n_bytes", F.expr("n div rows").alias("n_tokens"), F.explode(F.sequence(F.lit(1), F.col("rows").cast("int")))).drop("col")
