"""From raw documents to packed training sequences, stage by stage.

Each stage reads what the one before it wrote: documents that fail the
quality rules go, one document of each group of near duplicates stays,
passages that an earlier document has are cut out, documents with benchmark
items go, and the rest is packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.llm.decontamination import leaked_items
from farelane.llm.near_duplicates import near_duplicates
from farelane.llm.passages import repeated_passages, without_passages
from farelane.llm.queries import pack_tokens
from farelane.llm.repetition import quality_rules
from farelane.llm.tables import bound_batches, stored

#: Percent of shared shingles from which a document counts as a copy that training doesn't need.
COPY_PERCENT = 80


def keep_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    bound_batches(spark)
    return quality_rules(docs, into="_quality").where("_quality.kept").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates, and one row of those that repeat an id and text."""
    bound_batches(spark)
    kept = docs.join(near_duplicates(docs, min_percent=COPY_PERCENT).where("not kept").select("doc_id"), "doc_id", "left_anti")
    return kept.dropDuplicates(["doc_id", "text"]).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the passages that an earlier one has; n_chars follows the text."""
    bound_batches(spark)
    cut = without_passages(docs, repeated_passages(docs))
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    bound_batches(spark)
    leaks = leaked_items(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def pack_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of all documents with their places in training sequences."""
    bound_batches(spark)
    return pack_tokens(docs)


STAGES = [
    ("quality rules", keep_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder, each written to the shared folder and read again."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
