"""Exact Jaccard self-join of documents on word shingles, by set size.

All sets order their shingles alike, common ones last.  Two sets that are
similar enough share some of their first shingles, so:

* small sets are filed under every pair of their first shingles (two sets
  share at least one such pair), which few other sets share by chance;
* large sets, for which pairs would be too many, are found by scanning the
  inverted list of each first shingle.

The size that separates them is where both cost the same, given how long the
inverted lists are.  Sets near the boundary are filed in both ways.

Equal sets are merged first.  A list is not expanded into all its pairs: its
sets are compared with one leader, what links to it becomes one component, and
only sets of different components that may still be similar are compared
afterwards.  A bitmap of each set rules out most pairs that don't link; every
other comparison uses the full sets.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textscore.llm.arrow import text_slices
from textscore.llm.components import connected_components
from textscore.llm.word_hashes import mix, shingle_sets
from textscore.session import cut_lineage

WIDTH = 5
# Two sets link when PERCENT of their union is shared.
PERCENT = 80
# Shingles whose order follows their frequency; the others count as rare.
COMMON_SHINGLES = 150_000
# A shingle counts as common if this many texts in one slice of `COUNTED_BYTES` hold it.
COMMON_FROM = 2
COUNTED_BYTES = 16_000_000
# Up to this many sets (16 bytes each) are sent to all tasks to find their texts; more are joined by a shuffle.
BROADCAST_SETS = 500_000


def common_shingles(documents: DataFrame) -> tuple[np.ndarray, np.ndarray, float]:
    """Sorted hashes and ranks of the commonest shingles, and the mean length of an inverted list.

    Covers all texts.  Only the order of shingles and the boundary between
    small and large sets depend on it, never which documents link.
    """

    def count(batches):
        for rows in text_slices(batches, COUNTED_BYTES):
            # Hashed in smaller slices and sorted in place, to keep the worker small.
            shingles = np.concatenate([s for part in text_slices([rows]) for s in shingle_sets(part.column("text"), WIDTH)])
            shingles.sort()
            first = np.flatnonzero(np.append(True, shingles[1:] != shingles[:-1])[: len(shingles)])
            counts = np.diff(first, append=len(shingles))
            shingles = shingles[first]
            many = counts >= COMMON_FROM
            keys = [*shingles[many].view(np.int64), None]
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.int64()), pa.array([*counts[many], counts.sum()], pa.int64()), pa.array([*np.zeros(many.sum(), int), len(shingles)], pa.int64())],
                ["shingle", "n", "distinct_shingles"],
            )

    counted = documents.select("text").mapInArrow(count, "shingle bigint, n bigint, distinct_shingles bigint")
    counted = cut_lineage(counted.groupBy("shingle").agg(F.sum("n").alias("n"), F.sum("distinct_shingles").alias("distinct_shingles")), "shingle-counts")
    total = counted.where("shingle is null").first()
    rows = counted.where("shingle is not null").orderBy(F.desc("n"), "shingle").limit(COMMON_SHINGLES).select("shingle").toPandas()
    shingles = rows["shingle"].to_numpy(dtype=np.int64).view(np.uint64)
    order = np.argsort(shingles)
    ranks = np.arange(len(rows), 0, -1, dtype=np.int64)
    return shingles[order], ranks[order], total["n"] / max(1, total["distinct_shingles"]) if total else 1.0


def _least_shared(n: int) -> int:
    """The fewest shingles that a set of n shares with any set that links to it."""
    return -(-PERCENT * n // 100)


def small_set_limit(list_length: float) -> int:
    """The largest set size for which filing pairs costs no more than scanning inverted lists."""
    n = 1
    while math.comb(n + 1 - _least_shared(n + 1) + 2, 2) <= (n + 1 - _least_shared(n + 1) + 1) * (1 + list_length):
        n += 1
    return n


def _set_id(shingles: np.ndarray) -> int:
    return int(mix(mix(shingles + np.uint64(1)).sum(keepdims=True)).view(np.int64)[0])


def _keys(ordered: np.ndarray, small: int) -> tuple[np.ndarray, np.ndarray]:
    """The keys under which a set is filed, and each key's position in the set."""
    n = len(ordered)
    keys, positions = [], []
    if 4 <= n <= small:
        first = ordered[: n - _least_shared(n) + 2]
        i, j = np.triu_indices(len(first), 1)
        keys.append(mix(first[i] * np.uint64(3) + mix(first[j])))
        positions.append(i)
    if n >= 4 and 100 * n >= PERCENT * (small + 1):
        keys.append(ordered[: n - _least_shared(n) + 1])
        positions.append(np.arange(len(keys[-1])))
    return (np.concatenate(keys), np.concatenate(positions)) if keys else (ordered[:0], np.zeros(0, int))


def _parities(shingles: np.ndarray) -> np.ndarray:
    """A bitmap with about a bit for each shingle: whether an odd number of shingles falls on it.

    Two sets differ in at least as many shingles as their bitmaps do in bits.
    Its length is a power of two; the two halves of a bitmap, combined by XOR,
    are the bitmap of half that length.
    """
    size = max(64, 1 << (len(shingles) - 1).bit_length())
    odd = np.bincount((shingles & np.uint64(size - 1)).view(np.int64), minlength=size) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.int64)


def _differing_bits(a: str, b: str) -> F.Column:
    """In how many bits two bitmaps differ; the longer one is halved first."""
    def halved(x, other):
        half = F.size(other)
        return F.when(F.size(x) == 2 * half, F.zip_with(F.slice(x, F.lit(1), half), F.slice(x, half + 1, half), lambda p, q: p.bitwiseXOR(q))).otherwise(F.col(x))

    bits = F.zip_with(halved(a, b), halved(b, a), lambda p, q: F.bit_count(p.bitwiseXOR(q)))
    return F.aggregate(bits, F.lit(0), lambda total, n: total + n)


def file_sets(documents: DataFrame) -> DataFrame:
    """Per document: doc_id, n_shingles, set_id (a hash of the set; null if empty), keys, positions and parities.

    Within a task only the first of equal sets carries keys and parities.
    """
    common, ranks, list_length = common_shingles(documents)
    small = small_set_limit(list_length)

    def file(batches):
        filed: set[int] = set()
        for rows in text_slices(batches):
            columns: list[list] = [[], [], [], [], []]
            for found in shingle_sets(rows.column("text"), WIDTH):
                set_id = _set_id(found) if len(found) else None
                keys = positions = parities = found[:0]
                if len(found) and set_id not in filed:
                    if len(filed) < 200_000:
                        filed.add(set_id)
                    parities = _parities(found)
                    if len(common):
                        at = np.minimum(np.searchsorted(common, found), len(common) - 1)
                        rank = np.where(common[at] == found, ranks[at], 0)
                        found = found[np.argsort(rank, kind="stable")]
                    keys, positions = _keys(found, small)
                for column, value in zip(columns, (len(found), set_id, keys.view(np.int64), positions.astype(np.int32), parities.view(np.int64))):
                    column.append(value)
            types = (pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int64()))
            names = ["doc_id", "n_shingles", "set_id", "keys", "positions", "parities"]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, types))], names)

    return documents.select("doc_id", "text").mapInArrow(file, "doc_id bigint, n_shingles bigint, set_id bigint, keys array<bigint>, positions array<int>, parities array<bigint>")


def _may_link(a: str, b: str) -> F.Column:
    """Whether sets that first meet at these positions can share enough, by their sizes."""
    shared = F.least(F.col(f"{a}n") - F.col(f"{a}position"), F.col(f"{b}n") - F.col(f"{b}position"))
    return (100 + PERCENT) * shared >= PERCENT * (F.col(f"{a}n") + F.col(f"{b}n"))


def link_documents(documents: DataFrame) -> DataFrame:
    """Per document: doc_id, n_shingles and component_id, the smallest doc_id reachable by links.

    Two documents link when 100 * shared >= 80 * union over their distinct
    5-word shingles.  Null and blank texts have no shingles and link with
    nothing.  Rows with a null doc_id take no part and are left out; repeated
    rows give repeated results.  Other columns are ignored.
    """
    documents = documents.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    filed = cut_lineage(file_sets(documents), "filed-sets")

    entries = filed.where(F.size("keys") > 0).select("set_id", F.col("n_shingles").cast("int").alias("n"), F.inline(F.arrays_zip("keys", "positions")))
    entries = entries.withColumnsRenamed({"keys": "key", "positions": "position"}).repartition("key")
    # The leader is the set with the fewest rarer shingles before the key: the likeliest original of a group of edited copies.
    first = F.col("position").cast("bigint") * F.lit(1 << 40) + F.shiftrightunsigned("set_id", 24)
    leaders = entries.groupBy("key").agg(
        F.min_by("set_id", first).alias("lead"), F.min_by("n", first).alias("lead_n"), F.min_by("position", first).alias("lead_position"),
        F.min("set_id").alias("_a"), F.max("set_id").alias("_b"),
    )
    leaders = leaders.where("_a <> _b").drop("_a", "_b")
    lists = cut_lineage(entries.join(leaders, "key"), "inverted-lists")

    near = lists.where((F.col("set_id") != F.col("lead")) & _may_link("", "lead_"))
    pairs = cut_lineage(near.select(F.least("set_id", "lead").alias("a"), F.greatest("set_id", "lead").alias("b")).distinct(), "leader-pairs")
    links = cut_lineage(_similar(pairs, documents, filed), "leader-links")

    # What is left: sets of one list that are in different components.
    members = connected_components(links)
    entries = lists.select("key", "set_id", "n", "position").join(members.withColumnRenamed("id", "set_id"), "set_id", "left")
    entries = cut_lineage(entries.withColumn("component", F.coalesce("component", "set_id")), "list-components")
    mixed = entries.groupBy("key").agg(F.min("component").alias("_a"), F.max("component").alias("_b")).where("_a <> _b").select("key")
    entries = entries.join(mixed, "key", "left_semi")
    x, y = (entries.select("key", *(F.col(c).alias(f"{side}_{c}") for c in ("set_id", "n", "position", "component"))) for side in "xy")
    rest = x.join(y, "key").where((F.col("x_set_id") < F.col("y_set_id")) & (F.col("x_component") != F.col("y_component")) & _may_link("x_", "y_"))
    rest = rest.select(F.col("x_set_id").alias("a"), F.col("y_set_id").alias("b")).distinct().join(pairs, ["a", "b"], "left_anti")
    links = links.unionByName(_similar(cut_lineage(rest, "other-pairs"), documents, filed))

    members = connected_components(links).withColumnRenamed("id", "set_id")
    placed = filed.select("doc_id", "n_shingles", "set_id").join(members, "set_id", "left")
    placed = placed.withColumn("component", F.coalesce("component", "set_id"))
    lowest = placed.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return placed.join(lowest, "component", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _of_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The rows of `sets` that occur in `pairs`."""
    return sets.join(pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct(), "set_id", "left_semi")


def _full_sets(chosen: DataFrame, documents: DataFrame) -> DataFrame:
    """(set_id, shingles) of the sets (set_id, doc_id) in `chosen`, computed again from their documents."""
    if chosen.count() <= BROADCAST_SETS:
        chosen = F.broadcast(chosen)

    def expand(batches):
        for rows in text_slices(batches):
            # A repeated doc_id also brings its other texts, which belong to other sets.
            sets = {i: s.view(np.int64) for i, s in zip(rows.column("set_id").to_pylist(), shingle_sets(rows.column("text"), WIDTH)) if len(s) and _set_id(s) == i}
            yield pa.RecordBatch.from_arrays([pa.array(sets, pa.int64()), pa.array(sets.values(), pa.list_(pa.int64()))], ["set_id", "shingles"])

    texts = documents.join(chosen, "doc_id").select("set_id", "text")
    return cut_lineage(texts.mapInArrow(expand, "set_id bigint, shingles array<bigint>"), "full-sets")


def _similar(pairs: DataFrame, documents: DataFrame, filed: DataFrame) -> DataFrame:
    """The pairs (a, b) that link, by their full sets."""
    known = _of_pairs(pairs, filed.where(F.size("keys") > 0).select("set_id", "doc_id", "n_shingles", "parities"))
    known = known.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"), F.first("parities").alias("bits"))
    known = cut_lineage(known, "paired-sets")
    a, b = (known.select(F.col("set_id").alias(side), F.col("n").alias(f"_{side}n"), F.col("bits").alias(f"_{side}bits")) for side in "ab")
    may_link = (100 + PERCENT) * _differing_bits("_abits", "_bbits") <= (100 - PERCENT) * (F.col("_an") + F.col("_bn"))
    pairs = cut_lineage(pairs.join(a, "a").join(b, "b").where(may_link).select("a", "b"), "likely-pairs")

    sets = _full_sets(cut_lineage(_of_pairs(pairs, known.select("set_id", "doc_id")), "likely-sets"), documents)
    a = sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("_x"))
    b = sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("_y"))
    shared = F.size(F.array_intersect("_x", "_y"))
    joined = pairs.join(a, "a").join(b, "b").select("a", "b", shared.alias("_s"), (F.size("_x") + F.size("_y") - shared).alias("_u"))
    return joined.where(100 * F.col("_s") >= PERCENT * F.col("_u")).select("a", "b")
