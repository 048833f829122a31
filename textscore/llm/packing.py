"""Best-fit packing of documents into training sequences of a fixed length.

Pieces are range-sorted by length and ranked within it.  Rounds of best fit
then take the lengths from long to short: the pieces of one length go to the
sequences with the smallest gap that still holds them, in rank order, so that
no two pieces claim one gap; the gaps are updated and the next round begins.

Lengths and gaps are whole numbers up to the sequence length, so equal ones
form runs, and a round matches whole runs.  However large the corpus, the
state of the rounds is a few thousand runs, which the driver holds; ranking
the pieces and placing them stays with Spark.
"""

from __future__ import annotations

import bisect
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textscore.llm.arrow import CHUNK_BYTES, text_slices
from textscore.llm.subwords import chunk_encoder, with_end
from textscore.session import cut_lineage

ROWS_PER_SHARD = 200_000


def cut_pieces(documents: DataFrame, tokenizer_json: str, end_id: int, capacity: int) -> DataFrame:
    """Encode whole texts (null: empty), append `end_id`, and cut what is longer than `capacity`.

    Returns doc_id, piece, start, length and ids_crc32 of each piece.
    """

    def encode(batches):
        encoder = chunk_encoder(tokenizer_json)
        for rows in text_slices(batches, CHUNK_BYTES):
            ids, bounds = with_end(*encoder.encode_array(rows.column("text")), end_id)
            out: list[tuple] = []
            for doc_id, begin, end in zip(rows.column("doc_id").to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist()):
                for piece, at in enumerate(range(begin, end, capacity)):
                    part = ids[at : min(at + capacity, end)]
                    out.append((doc_id, piece, at - begin, len(part), zlib.crc32(part)))
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            yield pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(zip(*out), types)], names)

    rows = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return rows.mapInArrow(encode, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint")


def best_fit_runs(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Place `counts[length]` pieces of each length; returns runs (length, rank, sequence, each, offset).

    Pieces of `length` from `rank` on (up to the next run's rank) fill
    sequences from number `sequence` on, `each` pieces in every sequence,
    the first at `offset`.
    """
    runs = []
    gaps: list[int] = []  # distinct gaps, ascending
    open_runs: dict[int, list[tuple[int, int]]] = {}  # gap: runs (first sequence, sequences)
    sequences = 0

    def keep(gap: int, first: int, n: int) -> None:
        if gap and n:
            if gap not in open_runs:
                bisect.insort(gaps, gap)
                open_runs[gap] = []
            open_runs[gap].append((first, n))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect.bisect_left(gaps, length)
            if at < len(gaps):
                gap = gaps[at]
                first, n = open_runs[gap].pop()
                if not open_runs[gap]:
                    del open_runs[gap], gaps[at]
            else:
                gap, first, n = capacity, sequences, -(-left // (capacity // length))
                sequences += n
            each = min(gap // length, left)
            used = min(n, left // each)
            runs.append((length, rank, first, each, capacity - gap))
            keep(gap - each * length, first, used)
            keep(gap, first + used, n - used)
            rank, left = rank + used * each, left - used * each
    return runs


def pack_best_fit(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add sequence_id and offset to every piece; pieces of a sequence are gapless from 0.

    `length` must lie between 1 and `capacity`.  Repeated rows are packed one
    by one.  Columns besides `length` pass through (`_shard` and `_rank` are
    reserved).  An empty table stays empty.
    """
    # Written once: the numbering of rows below must not change between passes.
    rows = cut_lineage(pieces.withColumn("_row", F.monotonically_increasing_id()), "pieces")
    shards = max(1, rows.count() // ROWS_PER_SHARD)
    rows = rows.withColumn("_shard", F.pmod(F.xxhash64("_row"), F.lit(shards)))
    # At most `capacity` lengths in each shard of `ROWS_PER_SHARD` rows.
    sizes = rows.groupBy("length", "_shard").count()
    ahead = Window.partitionBy("length").orderBy("_shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "_shard", F.coalesce(F.sum("count").over(ahead), F.lit(0)).alias("_first"))
    in_shard = Window.partitionBy("length", "_shard").orderBy("_row")
    ranked = rows.withColumn("_rank", F.row_number().over(in_shard) - 1).join(starts, ["length", "_shard"])
    ranked = ranked.withColumn("_rank", F.col("_rank") + F.col("_first"))

    totals = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    if any(not 1 <= n <= capacity for n in totals):
        raise ValueError(f"piece lengths must lie between 1 and {capacity}")
    plan = np.array(sorted(best_fit_runs(totals, capacity)) or [(0, 0, 0, 1, 0)], dtype=np.int64)
    width = int(plan[:, 1].max()) + max(totals.values(), default=0) + 1
    keys = plan[:, 0] * width + plan[:, 1]

    def place(batches):
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "_rank"))
            _, first_rank, first, each, offset = plan[np.searchsorted(keys, length * width + rank, side="right") - 1].T
            nth = rank - first_rank
            added = [pa.array(first + nth // each), pa.array(offset + nth % each * length)]
            kept = [c for c in batch.schema.names if c != "_rank"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *added], [*kept, "sequence_id", "offset"])

    out = [f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema]
    return ranked.select(*pieces.columns, "_rank").mapInArrow(place, ", ".join([*out, "sequence_id bigint", "offset bigint"]))
