"""Token ids of a corpus as ORC files ordered by document id.

Spark's ORC writer run-length encodes the ids, splits each file into stripes
that tasks read in parallel, and keeps row indexes and a Bloom filter on
`doc_id`, so that a lookup of a few documents skips the other stripes.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textscore.llm.arrow import CHUNK_BYTES, text_slices
from textscore.llm.subwords import chunk_encoder, with_end
from textscore.session import cut_lineage


def write_token_store(documents: DataFrame, path: str, tokenizer_json: str, end_id: int) -> None:
    """Encode every whole text, append `end_id`, and write (doc_id, text_hash, ids) below `path`.

    A null text counts as empty and leaves only `end_id`.  Files and rows
    ascend by doc_id (nulls first); rows that share a doc_id follow the hash
    of their text.  Other columns are ignored, and an empty table gives a
    readable store without rows.
    """

    def encode(batches):
        encoder = chunk_encoder(tokenizer_json)
        for rows in text_slices(batches, CHUNK_BYTES):
            ids, bounds = with_end(*encoder.encode_array(rows.column("text")), end_id)
            ids = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids.view("<i4")))
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("text_hash"), ids], ["doc_id", "text_hash", "ids"])

    ordered = (
        documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")
        .repartitionByRange("doc_id", "text_hash")
        .sortWithinPartitions("doc_id", "text_hash")
    )
    (
        ordered.mapInArrow(encode, "doc_id bigint, text_hash bigint, ids array<int>")
        .write.option("compression", "zstd")
        .option("orc.bloom.filter.columns", "doc_id")
        .option("orc.bloom.filter.fpp", "0.01")
        .option("orc.row.index.stride", "1000")
        .orc(path)
    )


def read_token_store(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """(doc_id, ids) of the stored documents, or of `doc_ids` only: their stripes are found by the file metadata."""
    stored = spark.read.schema("doc_id bigint, text_hash bigint, ids array<int>").orc(path)
    return (stored if doc_ids is None else stored.where(F.col("doc_id").isin(doc_ids))).select("doc_id", "ids")


def token_store_index(spark: SparkSession, path: str) -> DataFrame:
    """Per stored document: doc_id, start (ids stored before it), n_tokens and the ids' ids_crc32.

    Running sums are taken per file, and each file starts where the files
    before it end, so no task sees more than one file's documents.
    """

    def measure(batches):
        for rows in batches:
            lists = rows.column("ids")
            offsets, values = lists.offsets.to_numpy(), lists.values.to_numpy().astype("<u4", copy=False)
            sums = [zlib.crc32(values[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("file"),
                    rows.column("doc_id"),
                    rows.column("text_hash"),
                    pa.array(np.diff(offsets).astype(np.int64)),
                    pa.array(sums, type=pa.int64()),
                ],
                ["file", "doc_id", "text_hash", "n_tokens", "ids_crc32"],
            )

    stored = spark.read.schema("doc_id bigint, text_hash bigint, ids array<int>").orc(path)
    measured = stored.select(F.col("_metadata.file_name").alias("file"), "doc_id", "text_hash", "ids").mapInArrow(
        measure, "file string, doc_id bigint, text_hash bigint, n_tokens bigint, ids_crc32 bigint"
    )
    measured = cut_lineage(measured, "token-index")
    # One row per file: a small table, whatever the corpus.
    files = measured.groupBy("file").agg(F.sum("n_tokens").alias("total"), F.min(F.struct("doc_id", "text_hash")).alias("first"))
    before = Window.orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("file_start"))
    in_file = Window.partitionBy("file").orderBy("doc_id", "text_hash").rowsBetween(Window.unboundedPreceding, -1)
    placed = measured.withColumn("in_file", F.coalesce(F.sum("n_tokens").over(in_file), F.lit(0)))
    return placed.join(F.broadcast(files), "file").select(
        "doc_id", (F.col("file_start") + F.col("in_file")).alias("start"), "n_tokens", "ids_crc32"
    )
