"""Token ids in compressed byte planes, with an index of chunks.

Ids lie in blocks of a fixed size. A block is turned into four planes, which
hold the lowest bytes of all its ids, then the next bytes and so on, and each
plane is compressed on its own: high bytes are nearly constant and almost
vanish. A chunk is a run of whole documents in ascending order of their key,
stored as one Parquet row with its documents, their numbers of ids and the
compressed size of each plane, so that Spark can write and read chunks in any
file system and a lost task is simply run again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelane.llm.texts import slices
from farelane.llm.tokens import word_encoder

BLOCK_IDS = 1 << 16
CHUNK_BYTES = 4 << 20
LEVEL = 3

_CHUNK = pa.schema(
    [("file", pa.int32()), ("chunk", pa.int32()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64())), ("plane_sizes", pa.list_(pa.int32())), ("planes", pa.binary())]
)
_CHUNK_SQL = "file int, chunk int, n_ids long, doc_ids array<long>, counts array<long>, plane_sizes array<int>, planes binary"


def to_planes(ids: bytes, block_ids: int = BLOCK_IDS) -> list[bytes]:
    """Four compressed planes for each block of little-endian unsigned 32-bit ids."""
    squeeze = zstandard.ZstdCompressor(level=LEVEL).compress
    table = np.frombuffer(ids, np.uint8).reshape(-1, 4)
    return [squeeze(plane.tobytes()) for at in range(0, len(table), block_ids) for plane in table[at : at + block_ids].T]


def from_planes(data: bytes, sizes: list[int]) -> bytes:
    """The ids that `to_planes` was given."""
    expand, at, planes = zstandard.ZstdDecompressor().decompress, 0, []
    for size in sizes:
        planes.append(np.frombuffer(expand(data[at : at + size]), np.uint8))
        at += size
    return b"".join(np.stack(planes[i : i + 4], axis=1).tobytes() for i in range(0, len(planes), 4))


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int, doc_id: str = "doc_id", text: str = "text") -> None:
    """Write the ids of all documents, `end_id` behind each, in ascending order of `doc_id`, to a new folder.

    Null texts count as empty; null keys come first; repeated rows are all
    written; an empty table gives a store without chunks.
    """

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end, number = word_encoder(tokenizer), end_id.to_bytes(4, "little"), 0
        for batch in batches:
            done = 0
            for part in slices(batch.column(1), CHUNK_BYTES):
                counts, ids = [], bytearray()
                for x in encoder.encode(part):
                    ids += x + end
                    counts.append(len(x) // 4 + 1)
                planes = to_planes(ids)
                row = [TaskContext.get().partitionId(), number, sum(counts), batch.column(0).slice(done, len(part)).to_pylist(), counts, [len(p) for p in planes], b"".join(planes)]
                yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, _CHUNK, strict=True)], schema=_CHUNK)
                done, number = done + len(part), number + 1
        encoder.forget()

    columns = docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    tie = F.xxhash64("text")  # spreads rows that share a key
    columns.repartitionByRange("doc_id", tie).sortWithinPartitions("doc_id", tie).mapInArrow(chunks, _CHUNK_SQL).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it) and ids (little-endian unsigned 32-bit) of a store."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = from_planes(row["planes"], row["plane_sizes"])
                ends = np.cumsum(row["counts"])
                starts = ends - row["counts"]
                parts = [ids[4 * a : 4 * b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
                yield pa.RecordBatch.from_pydict({"doc_id": pa.array(row["doc_ids"], pa.int64()), "start": starts + row["before"], "ids": pa.array(parts, pa.binary())})

    stored = spark.read.schema(_CHUNK_SQL).parquet(path)
    so_far = Window.rowsBetween(Window.unboundedPreceding, -1)
    files = stored.groupBy("file").agg(F.sum("n_ids").alias("n"))
    files = files.select("file", F.coalesce(F.sum("n").over(so_far.orderBy("file")), F.lit(0)).alias("files_before"))  # a row for each file
    index = stored.select("file", "chunk", F.coalesce(F.sum("n_ids").over(so_far.partitionBy("file").orderBy("chunk")), F.lit(0)).alias("chunks_before"))
    index = index.join(files, "file").select("file", "chunk", (F.col("files_before") + F.col("chunks_before")).alias("before"))
    return stored.join(index, ["file", "chunk"]).select("before", "doc_ids", "counts", "plane_sizes", "planes").mapInArrow(documents, "doc_id long, start long, ids binary")
