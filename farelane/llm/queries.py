"""The corpus operators applied to the documents of a data folder, with settings for production."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.llm.decontamination import leaked_items
from farelane.llm.language import language_dictionaries, predict_language
from farelane.llm.licenses import license_notices
from farelane.llm.manifest import leaf_hash, merkle_tree, path_hash, root_from
from farelane.llm.near_duplicates import near_duplicates
from farelane.llm.neighbours import nearest
from farelane.llm.packing import pack, token_pieces
from farelane.llm.repetition import quality_rules
from farelane.llm.sharding import hilbert_shards
from farelane.llm.tables import bound_batches, new_folder
from farelane.llm.token_counts import count_tokens
from farelane.llm.token_store import read_tokens, write_tokens
from farelane.llm.whitening import fit_whitening

SEQUENCE_TOKENS = 2048
CONTEXT_TOKENS = 1024
SHARDS = 8
NEIGHBOURS = 5
#: One vector in so many asks for its neighbours.
ASKING = 50
FOLDS = 5


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    bound_batches(spark)
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def tokenizer_file(name: str) -> str:
    """A tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, exact license phrases, and labels of all notices found, small errors included."""
    found = _documents(spark, data_dir).select("doc_id", license_notices(F.col("text")).alias("found"))
    spans = F.col("found.spans")
    base = F.filter(spans, lambda s: s.exact_phrase)

    def labels(of: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(of, lambda s: s.label))), ",")

    first = F.array_min(F.transform(base, lambda s: s.first_word))
    last = F.array_max(F.transform(base, lambda s: s.first_word))
    score = F.coalesce(F.array_max(F.transform(spans, lambda s: s.score)), F.lit(0.0))
    return found.select("doc_id", "found.n_words", F.size(base).cast("long").alias("n_base"), first.alias("first_word"), last.alias("last_word"), labels(base).alias("base_labels"), labels(spans).alias("labels"), score.alias("score"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each benchmark item found in a document, with its place and number of edits."""
    return leaked_items(_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its group of near duplicates and whether it is the one to keep."""
    return near_duplicates(_documents(spark, data_dir))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per piece of a document: the training sequence it is packed into, and where."""
    return pack_tokens(_documents(spark, data_dir))


def pack_tokens(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences of 2048 byte-level tokens; ids are returned as checksums."""
    pieces = token_pieces(docs, tokenizer_file("byte_bpe_50k.json"), 0, SEQUENCE_TOKENS)
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), SEQUENCE_TOKENS)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its shard and place along a Hilbert curve over source, language and length."""
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    rows = _documents(spark, data_dir).select("doc_id", "source", "lang", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    sharded = hilbert_shards(rows, ["source", "lang", "size"], ["doc_id", "text_crc32"], SHARDS)
    return sharded.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def repetition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, symbols and repeated stretches, and the verdict of the quality rules."""
    found = quality_rules(_documents(spark, data_dir).select("doc_id", "text")).select("doc_id", "quality.*")
    shares = [c for c in found.columns if "share" in c]
    return found.select(*[c for c in found.columns if c not in shares], *shares)


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids as compressed byte planes and describe what is read back."""
    path = new_folder(spark, "tokens")
    write_tokens(_documents(spark, data_dir), path, tokenizer_file("word_bpe_49k.json"), 1)
    return read_tokens(spark, path).select("doc_id", "start", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its predicted language; a fifth of the documents is held out from the dictionaries."""
    docs = _documents(spark, data_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0, F.lit(True))
    found = predict_language(F.col("text"), language_dictionaries(docs.where(~held_out)))
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("found")).select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its bytes, its tokens, and whether it exceeds a context of 1024 tokens."""
    counts = count_tokens(_documents(spark, data_dir), tokenizer_file("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per embedding and leading component: its whitened value, and how well the components fit."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    fitted = fit_whitening(vectors, "embedding")
    found = vectors.select("vec_id", fitted.apply(F.col("embedding")).alias("found"))
    rows = found.select("vec_id", F.col("found.deviation").alias("deviation"), F.posexplode("found.whitened").alias("at", "whitened"))
    explained = F.array(*[F.lit(float(v) / fitted.total) for v in fitted.variances]).cast("array<double>")
    return rows.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation", "whitened", F.get(explained, F.col("at")).alias("explained"), F.lit(fitted.identity_error).alias("identity_error"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest embeddings by cosine of one embedding in 50."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest(vectors, vectors.where(F.col("vec_id") % ASKING == 0), NEIGHBOURS, "vec_id", "embedding")


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its hash, the roots above it, and whether its proof holds for a copy that may have lost its line breaks."""
    docs, text = _documents(spark, data_dir), F.col("text")
    copy = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.replace(text, F.lit("\n"), F.lit(""))).otherwise(text)
    values = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaves = docs.select("doc_id", "source", leaf_hash(*values, text).alias("leaf"), leaf_hash(*values, copy).alias("copy"))
    found = merkle_tree(leaves, "source", "doc_id", "leaf")
    found = found.select("doc_id", "leaf", "proof.subroot", "proof.root", path_hash(F.col("proof.path")).alias("proof_sha256"), root_from(F.col("copy"), F.col("proof.path")).alias("folded_root"))
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))
