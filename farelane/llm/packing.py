"""Pack tokenised documents into training sequences of a fixed length.

The packing is planned on the number of pieces of each length, of which there
are never more than the sequence length, so the plan costs the same for any
number of documents. Pieces longer than a third of a sequence are matched
first, at most two to a sequence; shorter ones then go where they fit best.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.llm.tables import numbered, stored
from farelane.llm.texts import slices
from farelane.llm.tokens import word_encoder

#: Texts that are encoded together: the more there are, the more of their words are shared.
TEXT_BYTES = 4 << 20
_PIECES = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())])


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut each document's token ids, `end_id` last, into pieces of at most `capacity`.

    Returns doc_id, piece (from 0), start (ids before it), length and ids
    (little-endian unsigned 32-bit). All pieces of a longer document are full
    but for the first. Null texts count as empty and give the end id alone.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_encoder(tokenizer), end_id.to_bytes(4, "little")
        for batch in batches:
            done = 0
            for part in slices(batch.column(1), TEXT_BYTES):
                keys, rows = batch.column(0).slice(done, len(part)).to_pylist(), []
                done += len(part)
                for key, ids in zip(keys, encoder.encode(part), strict=True):
                    ids += end
                    total, begin = len(ids) // 4, 0
                    stop, piece = (total - 1) % capacity + 1, 0
                    while begin < total:
                        rows.append((key, piece, begin, stop - begin, ids[4 * begin : 4 * stop]))
                        begin, stop, piece = stop, stop + capacity, piece + 1
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), _PIECES, strict=True)], schema=_PIECES)
        encoder.forget()

    columns = docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    return columns.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")


def plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Where the pieces of each length go: runs (length, first piece, pieces, first sequence, offset).

    The n-th piece of a run goes to the n-th sequence from the first one.
    """
    left, used, runs, n_bins = dict(counts), dict.fromkeys(counts, 0), [], 0
    gaps: dict[int, list[tuple[int, int]]] = {}
    order: list[int] = []

    def put(length: int, bins: tuple[int, int], gap: int) -> None:
        runs.append((length, used[length], bins[1], bins[0], capacity - gap))
        used[length] += bins[1]
        left[length] -= bins[1]
        if gap > length:
            if gap - length not in gaps:
                gaps[gap - length] = []
                insort(order, gap - length)
            gaps[gap - length].append(bins)

    large = sorted(x for x in counts if 3 * x > capacity)
    while large:
        length = large[-1]
        if not left[length]:
            large.pop()
            continue
        fits = bisect_left(large, capacity - length + 1) - 1
        while fits >= 0 and not left[large[fits]] - (large[fits] == length) > 0:
            fits -= 1
        mate = large[fits] if fits >= 0 else None
        n = left[length] if mate is None else left[length] // 2 if mate == length else min(left[length], left[mate])
        bins, n_bins = (n_bins, n), n_bins + n
        put(length, bins, capacity)
        if mate is not None:
            gaps[capacity - length].remove(bins)
            put(mate, bins, capacity - length)

    for length in sorted((x for x in counts if 3 * x <= capacity), reverse=True):
        while left[length]:
            at = bisect_left(order, length)
            if at == len(order):
                n = -(-left[length] // (capacity // length))
                n_bins += n
                put(length, (n_bins - n, n), capacity)
                continue
            gap = order[at]
            if not gaps[gap]:
                del gaps[gap], order[at]
                continue
            first, n = gaps[gap].pop()
            if n > left[length]:
                gaps[gap].append((first + left[length], n - left[length]))
                n = left[length]
            put(length, (first, n), gap)
    return runs


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add sequence_id and offset to pieces with the columns doc_id, piece and length (1 to capacity).

    Other columns stay. The pieces of one sequence follow each other without a
    gap from offset 0. Repeated rows are packed each on its own; no rows give
    no sequences.
    """
    pieces = stored(pieces, "pieces")
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most `capacity` rows
    runs = pieces.sparkSession.createDataFrame(plan(counts, capacity), "length long, _first long, _n long, _bin long, offset long")
    others = [c for c in ("start", "doc_id", "piece") if c in pieces.columns]
    placed = numbered(pieces, ["length"], others, "_number")
    inside = (F.col("_number") >= F.col("_first")) & (F.col("_number") < F.col("_first") + F.col("_n"))
    # The plan has a few runs for each length up to `capacity`, whatever the number of pieces.
    joined = placed.join(F.broadcast(runs).withColumnRenamed("length", "_length"), (F.col("length") == F.col("_length")) & inside)
    return joined.select(*pieces.columns, (F.col("_bin") + F.col("_number") - F.col("_first")).alias("sequence_id"), "offset")


def sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences themselves: sequence_id and its ids as one binary, from `pack` over `token_pieces`."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.aggregate(parts, F.lit(b""), lambda ids, part: F.concat(ids, part.ids)).alias("ids"))
