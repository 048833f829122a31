"""Seeded shuffling into numbered mini-batches, without a global sort on one task.

Each example gets a 64-bit hash of (seed, post_id).  Ordering by that hash is
a reproducible pseudo-random permutation that depends on nothing but the seed
and the key.  Because the hash is uniform, cutting its range into equal
buckets gives evenly sized buckets whose order is the hash order, so the
global position of a row is (examples in lower buckets) + (its rank inside
its bucket).  Bucket sizes come from one small aggregate; the per-bucket
ranking is a window partitioned by bucket, and the bucket count grows with
the data so each window partition stays bounded.  The result has at most one
short batch.

Training needs another order in every epoch.  `epoch_batches` derives it from
the positions of one shuffle: a keyed permutation of the whole numbers below n
moves every position without looking at the others, so examples are ranked once
for all epochs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textscore.session import cut_lineage, scratch_path

# Target number of examples per bucket; the bucket count follows from it.
ROWS_PER_BUCKET = 1_000_000
_TWO_63 = 9.223372036854776e18
_TWO_64 = 1.8446744073709552e19


def shuffle_key(seed: int, key: str = "post_id"):
    """64-bit hash of (seed, key): the shuffled order."""
    return F.xxhash64(F.lit(int(seed)), F.col(key))


def shuffle_batches(examples: DataFrame, batch_size: int = 1, seed: int = 0, key: str = "post_id", buckets: int | None = None) -> DataFrame:
    """All columns of `examples` plus batch_id and slot; each example exactly once."""
    if batch_size < 1:
        raise ValueError("batch_size must be at least 1")
    # Written once: counting, sizing and ranking all read it.
    examples = cut_lineage(examples, "examples")
    if buckets is None:
        buckets = max(1, -(-examples.count() // ROWS_PER_BUCKET))
    placed = _with_positions(examples, buckets, seed, key)
    out = placed.withColumn("batch_id", F.floor(F.col("_pos") / batch_size).cast("bigint")).withColumn(
        "slot", (F.col("_pos") % batch_size).cast("int")
    )
    return out.drop("_b", "_pos")


def _with_positions(examples: DataFrame, buckets: int, seed: int, key: str) -> DataFrame:
    """All columns of `examples` plus each row's bucket `_b` and its position `_pos` in the shuffled order; buckets lie whole in their partitions."""
    h = shuffle_key(seed, key)
    bucket = F.least(
        F.floor((h.cast("double") + F.lit(_TWO_63)) / F.lit(_TWO_64) * F.lit(buckets)).cast("int"),
        F.lit(buckets - 1),
    )
    tagged = examples.withColumn("_h", h).withColumn("_b", bucket)
    sizes = tagged.groupBy("_b").agg(F.count(F.lit(1)).alias("_size"))
    # One row per bucket: a bounded table, ordered on one task.
    offsets = sizes.select(
        "_b", (F.sum("_size").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1))).alias("_off")
    ).fillna(0, subset=["_off"])
    within = Window.partitionBy("_b").orderBy("_h", key)
    ranked = tagged.repartition(buckets, "_b").withColumn("_r", F.row_number().over(within) - 1)
    placed = ranked.join(F.broadcast(offsets), "_b").withColumn("_pos", F.col("_off") + F.col("_r"))
    return placed.drop("_h", "_r", "_off")


# Rounds after which positions are mixed well.
PERMUTATION_ROUNDS = 32


def permuted_position(position: Column | str, n: int, seed: int, epoch: Column | int, rounds: int = PERMUTATION_ROUNDS) -> Column:
    """Where an epoch's permutation of 0 to n-1 puts a position.

    Swap-or-not (Hoang, Morris and Rogaway, 2012): each round pairs up all
    positions, and a hash of the pair decides whether its two members swap.
    Both members see the same pair, so no two positions ever meet.
    """
    key = [F.lit(int(seed)), (epoch if isinstance(epoch, Column) else F.lit(epoch)).cast("bigint")]

    def step(x: Column, i: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(*key, i), F.lit(n)) - x, F.lit(n))
        swaps = F.xxhash64(*key, i, F.greatest(x, partner)).bitwiseAND(1) == 1
        return F.when(swaps, partner).otherwise(x)

    start = (F.col(position) if isinstance(position, str) else position).cast("bigint")
    return F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), start, step)


def ranked_examples(examples: DataFrame, seed: int, key: str = "post_id", rows_per_shard: int = ROWS_PER_BUCKET) -> tuple[DataFrame, int]:
    """All columns of a stored table with a shuffled `position` from 0 and a `shard`, and the number of rows.

    Shards are random parts of about `rows_per_shard` rows.  The result is a
    table bucketed by shard: every epoch reads its shards where they lie, and
    wide examples are shuffled once, not once an epoch.
    """
    n = examples.count()
    shards = max(1, -(-n // rows_per_shard))
    ranked = _with_positions(examples, shards, seed, key).withColumnsRenamed({"_b": "shard", "_pos": "position"})
    path = scratch_path(examples.sparkSession, "ranked-examples")
    name = f"ranked_examples_{uuid.uuid4().hex[:16]}"
    ranked.write.format("parquet").bucketBy(shards, "shard").option("path", path).saveAsTable(name)
    return examples.sparkSession.table(name), n


def epoch_batches(ranked: DataFrame, n: int, epoch: Column | int, batch_size: int, seed: int) -> DataFrame:
    """`ranked_examples` in one epoch's order: batch_id and slot in place of position; each example exactly once."""
    place = ranked.withColumn("position", permuted_position("position", max(n, 1), seed, epoch))
    batch, slot = F.floor(F.col("position") / batch_size).cast("bigint"), (F.col("position") % batch_size).cast("int")
    return place.withColumn("batch_id", batch).withColumn("slot", slot).drop("position")
