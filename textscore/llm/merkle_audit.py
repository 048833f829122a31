"""Fixity audit of WARC replicas with Merkle trees.

The records of an archive are the leaves of a tree.  Those that begin in the
same `RANGE_BYTES` bytes share a parent, and each further node hashes the
hashes of `FANOUT` neighbouring ranges.  The ranges are fixed, so a lost record
changes only its own branch.  Replicas with equal roots hold
equal archives.  Where roots differ, only the mismatching branches are
followed down to the damaged records.
"""

from __future__ import annotations

import gzip
import io

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textscore.session import cut_lineage

FANOUT = 16
RANGE_BYTES = 1 << 16


def warc_record(url, payload, record_id) -> F.Column:
    """One uncompressed WARC/1.1 resource record as bytes (a null url or payload counts as empty)."""
    body = F.coalesce(F.encode(payload, "UTF-8"), F.lit(b""))
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:"), F.coalesce(record_id.cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Target-URI: "), F.coalesce(url, F.lit("")),
        F.lit("\r\nContent-Length: "), F.length(body).cast("string"), F.lit("\r\n\r\n"),
    )
    return F.concat(F.encode(head, "UTF-8"), body, F.lit(b"\r\n\r\n"))


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """(archive, offset, record) of the WARC files below `path`, plain or gzipped.

    Offsets count uncompressed bytes.  What follows a record that cannot be
    parsed is one last record, so damaged files can be audited as well.
    """

    def parse(batches):
        for batch in batches:
            for name, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
                data = gzip.decompress(content) if content[:2] == b"\x1f\x8b" else content
                found, at = [], 0
                while at < len(data):
                    end = _record_end(data, at)
                    found.append((name.rpartition("/")[2], at, data[at:end]))
                    at = end
                columns = zip(*found) if found else ((), (), ())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.binary()))], ["archive", "offset", "record"])

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(parse, "archive string, offset bigint, record binary")


def _record_end(data: bytes, at: int) -> int:
    head = data.find(b"\r\n\r\n", at)
    if head < 0:
        return len(data)
    for line in io.BytesIO(data[at:head]):
        name, _, value = line.partition(b":")
        if name.strip().lower() == b"content-length" and value.strip().isdigit():
            return min(len(data), head + 8 + int(value))
    return len(data)


def leaf_hashes(records: DataFrame) -> DataFrame:
    """(archive, offset, length, hash) of each record; the bytes themselves are not kept.

    A null record counts as empty.
    """
    record = F.coalesce("record", F.lit(b""))
    return records.select("archive", "offset", F.length(record).cast("bigint").alias("length"), F.unhex(F.sha2(record, 256)).alias("hash"))


def _leaves(hashes: DataFrame) -> DataFrame:
    """One node per record, numbered by its offset; the leaf hash also covers the record's place.

    `copy` tells records at the same offset apart.
    """
    order = Window.partitionBy("archive", "offset").orderBy("length", "hash")
    return hashes.select(
        F.coalesce("archive", F.lit("")).alias("archive"), "offset", "length", "hash"
    ).select(
        "archive",
        F.coalesce("offset", F.lit(0)).cast("bigint").alias("node"),
        F.row_number().over(order).alias("copy"),
        F.unhex(F.sha2(F.concat(F.encode(F.concat_ws(":", "offset", "length"), "UTF-8"), "hash"), 256)).alias("hash"),
        F.col("offset").alias("first"),
        (F.col("offset") + F.col("length")).alias("end"),
    )


def _parents(level: DataFrame, width: int = FANOUT) -> DataFrame:
    """The next level: hashes of the nodes in each range of `width` numbers, in order, and the bytes that they cover."""
    children = F.sort_array(F.collect_list(F.struct("node", "copy", "hash")))
    grouped = level.groupBy("archive", F.floor(F.col("node") / width).alias("node")).agg(children.alias("c"), F.min("first").alias("first"), F.max("end").alias("end"))
    joined = F.aggregate("c.hash", F.lit(b""), lambda all_, h: F.concat(all_, h))
    return grouped.select("archive", "node", F.lit(1).alias("copy"), F.unhex(F.sha2(joined, 256)).alias("hash"), "first", "end")


def merkle_levels(hashes: DataFrame) -> list[DataFrame]:
    """All levels of every archive's tree, leaves first; the last holds one root per archive."""
    levels = [cut_lineage(_leaves(hashes), "merkle-leaves")]
    widest = (levels[0].agg(F.max("node")).first()[0] or 0) // RANGE_BYTES
    levels.append(cut_lineage(_parents(levels[0], RANGE_BYTES), "merkle-level"))
    while widest:
        levels.append(cut_lineage(_parents(levels[-1]), "merkle-level"))
        widest //= FANOUT
    return levels


def audit_replicas(primary: DataFrame, replica: DataFrame) -> DataFrame:
    """Where two sets of archives differ: one row per differing leaf range.

    Both inputs hold (archive, offset, length, hash) as from `leaf_hashes`.
    Returns archive, offset and length in the primary (null: only in the
    replica), replica_offset and replica_length (null: missing there).
    Equal replicas give no rows, as do two empty ones.  A lost record is one
    row; records that stand at another offset than in the primary differ.
    """
    ours, theirs = merkle_levels(primary), merkle_levels(replica)
    while len(ours) != len(theirs):
        shorter = min(ours, theirs, key=len)
        shorter.append(cut_lineage(_parents(shorter[-1]), "merkle-level"))
    suspects = None
    for depth in reversed(range(len(ours))):
        mine, other = ours[depth], theirs[depth]
        if suspects is not None:
            mine, other = (_below(level, suspects, FANOUT if depth else RANGE_BYTES) for level in (mine, other))
        a, b = mine.alias("a"), other.alias("b")
        same_place = (F.col("a.archive") == F.col("b.archive")) & (F.col("a.node") == F.col("b.node")) & (F.col("a.copy") == F.col("b.copy"))
        differs = a.join(b, same_place, "full").where(~F.col("a.hash").eqNullSafe(F.col("b.hash")))
        suspects = cut_lineage(
            differs.select(
                F.coalesce("a.archive", "b.archive").alias("archive"), F.coalesce("a.node", "b.node").alias("node"),
                F.col("a.first").alias("offset"), (F.col("a.end") - F.col("a.first")).alias("length"),
                F.col("b.first").alias("replica_offset"), (F.col("b.end") - F.col("b.first")).alias("replica_length"),
            ),
            "merkle-suspects",
        )
    return suspects.drop("node")


def _below(level: DataFrame, suspects: DataFrame, width: int) -> DataFrame:
    """Nodes of a level whose parent is among the mismatches."""
    parents = suspects.select("archive", F.col("node").alias("_parent"))
    return level.withColumn("_parent", F.floor(F.col("node") / width)).join(parents, ["archive", "_parent"], "left_semi").drop("_parent")
