"""Approximate nearest neighbours by largest inner product, with an adaptive scan of dimensions.

Vectors lie in lists around centres.  A query scans the lists nearest to it.
Inside a list the vectors are rotated at random and stored by dimension, so
that the first dimensions say much about the whole distance: after each block
of dimensions a hypothesis test abandons the vectors whose partial distance is
already too large for the query's k nearest (Gao and Long, 2023).  What is left
is scored exactly on the original vectors.

Largest inner product becomes smallest distance by one more dimension, which
gives all vectors the same length (queries have 0 there).

Equal vectors are scanned once: a vector keeps the ids that can be among k
nearest, and all queries with the same vector share one scan.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textscore.llm.vectors import commonest_size, is_finite, matrix
from textscore.session import cut_lineage

# The lists' centres are fitted to a sample of this many vectors per list.
MOST_LISTS, SAMPLE_PER_LIST, FIT_STEPS = 4096, 50, 8
# Lists are probed until this share of the sample's nearest neighbours would be met.
TARGET_RECALL, RECALL_QUERIES = 0.97, 2000
# Vectors of a list, and queries, that one task handles at once.
VECTORS_PER_CELL, QUERIES_PER_CELL = 16_384, 20_000
# Dimensions seen before each test, and how sure a test is: a near vector is lost with a chance well below 1 %.
TESTS_AFTER, CERTAINTY = (8, 16, 32, 64, 128, 256, 512), 2.1

RESULT = "query_id bigint, rank int, vec_id bigint, score double"


@dataclass(frozen=True)
class ListIndex:
    """Rotation, centres of the lists (in rotated form), cells per list, and how many lists a query probes."""

    longest: float
    rotation: np.ndarray
    centres: np.ndarray
    cells: np.ndarray
    probes: int

    @property
    def size(self) -> int:
        """Components of the original vectors."""
        return len(self.rotation) - 1

    def rotate(self, vectors: np.ndarray, queries: bool = False) -> np.ndarray:
        """Vectors scaled to a length of at most 1, given their additional dimension, and rotated."""
        return _rotate(vectors, self.longest, self.rotation, queries)


def _rotate(vectors: np.ndarray, longest: float, rotation: np.ndarray, queries: bool) -> np.ndarray:
    scaled = vectors / longest
    rest = np.zeros(len(scaled)) if queries else np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))
    return (np.column_stack([scaled, rest]) @ rotation).astype(np.float32)


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances, less each point's own squared length."""
    return (centres**2).sum(axis=1) - 2 * points @ centres.T


def fit_lists(sample: np.ndarray, longest: float, vectors: int, lists: int, k: int) -> ListIndex:
    """An index for `vectors` vectors, of which `sample` is a random part."""
    random = np.random.default_rng(11)
    rotation = np.linalg.qr(random.normal(size=(sample.shape[1] + 1,) * 2))[0]
    points = _rotate(sample, longest, rotation, queries=False)
    centres = points[random.choice(len(points), min(lists, len(points)), replace=False)]

    def nearest() -> np.ndarray:
        return np.concatenate([_distances(points[i : i + 4096], centres).argmin(axis=1) for i in range(0, len(points), 4096)])

    for _ in range(FIT_STEPS):
        home = nearest()
        order = np.argsort(home, kind="stable")
        used, begins = np.unique(home[order], return_index=True)
        sums = np.add.reduceat(points[order], begins, axis=0, dtype=np.float64)
        centres = centres.copy()
        centres[used] = sums / np.diff([*begins, len(points)])[:, None]
    home = nearest()
    sizes = np.bincount(home, minlength=len(centres)) * (vectors / len(points))
    cells = np.maximum(1, np.ceil(1.2 * sizes / VECTORS_PER_CELL)).astype(np.int64)

    # As deep in the sample as the k nearest lie among all vectors.
    depth = min(len(points) - 1, max(1, round(k * len(points) / vectors)))
    probes = len(centres)
    if depth > 0:
        ranks = []
        for i in range(0, min(RECALL_QUERIES, len(points)), 256):
            some = slice(i, min(i + 256, RECALL_QUERIES, len(points)))
            asked = _rotate(sample[some], longest, rotation, queries=True)
            far = _distances(asked, points)
            far[np.arange(len(asked)), np.arange(some.start, some.stop)] = np.inf
            near = np.argpartition(far, depth - 1, axis=1)[:, :depth]
            place = np.argsort(np.argsort(_distances(asked, centres), axis=1), axis=1)
            ranks.append(np.take_along_axis(place, home[near], axis=1).ravel())
        probes = int(np.quantile(np.concatenate(ranks), TARGET_RECALL, method="higher")) + 1
    return ListIndex(longest, rotation, centres, cells, probes)


def survivors(columns: np.ndarray, query: np.ndarray, limit: float) -> np.ndarray:
    """Positions of the rotated vectors (stored by dimension) within the squared distance `limit` of a query.

    After each block of dimensions, vectors are abandoned whose partial
    distance would rarely be so large if the whole were within the limit.
    """
    size = len(columns)
    alive, partial, begin = np.arange(columns.shape[1]), 0.0, 0
    for end in [*(n for n in TESTS_AFTER if n < size), size]:
        block = columns[begin:end] if len(alive) == columns.shape[1] else columns[begin:end, alive]
        apart = block - query[begin:end, None]
        partial = partial + np.einsum("ij,ij->j", apart, apart)
        most = limit if end == size else limit * end / size * (1 + CERTAINTY / np.sqrt(end)) ** 2
        keep = partial <= most
        alive, partial, begin = alive[keep], partial[keep], end
        if not len(alive):
            break
    return alive


def nearest_vectors(table: DataFrame, is_query: Column, k: int = 20, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The k vectors with the largest inner product for each query: query_id, rank (from 1), vec_id, score.

    `is_query` marks the rows of `table` that ask; each is compared with all
    rows but itself.  Equal scores go to the smaller id.  Scores are exact, but
    a near vector can be missed: the lists to probe are chosen for a recall of
    0.97 on a sample of at most 204,800 vectors.

    Null ids and vectors that are null, zero or hold null or non-finite
    components take no part, nor do vectors of another size than most.  Rows
    that repeat an id count once, with the smallest vector.  With k or fewer
    other vectors, all are returned; an empty table gives no rows.  Other
    columns are ignored.
    """
    spark = table.sparkSession
    vector = F.col(vector_column)
    rows = table.where(F.col(id_column).isNotNull() & is_finite(vector) & F.exists(vector, lambda x: x != 0))
    rows = rows.groupBy(F.col(id_column).cast("bigint").alias("id")).agg(F.min(F.struct(vector.alias("vector"), is_query.alias("asks"))).alias("row"))
    rows = cut_lineage(rows.select("id", "row.*").withColumn("key", F.xxhash64("vector")), "search-rows")
    size, _ = commonest_size(rows, "vector")
    if not size:
        return spark.createDataFrame([], RESULT)
    rows = rows.where(F.size("vector") == size)

    # One more than k, since a query meets itself too.
    most = k + 1
    of_vector = Window.partitionBy("key").orderBy("id")
    firsts = rows.withColumn("_n", F.row_number().over(of_vector)).where(F.col("_n") <= most)
    distinct = firsts.groupBy("key").agg(F.min_by("vector", "id").alias("vector"), F.sort_array(F.collect_list("id")).alias("ids"))
    distinct = cut_lineage(distinct, "distinct-vectors")
    asking = rows.where("asks").select("id", "key")
    asked = distinct.join(asking.select("key").distinct(), "key", "left_semi").select("key", "vector")

    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    vectors, longest = distinct.agg(F.count("*"), F.max(squares)).first()
    lists = int(np.clip(round(np.sqrt(vectors) / 4), 1, MOST_LISTS))
    share = min(1.0, lists * SAMPLE_PER_LIST / vectors)
    sample = distinct.where(F.pmod(F.xxhash64("key"), F.lit(2**40)) < int(share * 2**40)).select("key", "vector").toArrow().sort_by("key")
    if not sample.num_rows:
        sample = distinct.select("key", "vector").limit(1).toArrow()
    index = spark.sparkContext.broadcast(fit_lists(matrix(sample["vector"], size), float(np.sqrt(longest)), vectors, lists, k))
    groups = -(-asked.count() // QUERIES_PER_CELL)

    placed = distinct.mapInArrow(_place(index), "key bigint, vector array<double>, ids array<bigint>, cell bigint")
    placed = placed.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(max(groups, 1) - 1))))
    part = F.pmod(F.xxhash64("key"), F.lit(max(groups, 1))).cast("int").alias("part")

    def scanned(queries: DataFrame, lists: int, keep: int, schema: str, scan) -> DataFrame:
        schema_in = "key bigint, vector array<double>, least double, cells array<bigint>"
        routed = queries.mapInArrow(_route(index, lists), schema_in).select("key", "vector", "least", F.explode("cells").alias("cell"), part)
        return placed.groupBy("cell", "part").cogroup(routed.groupBy("cell", "part")).applyInArrow(scan(index, keep), schema)

    # First a part of the nearest list alone: its k-th score is what all other vectors have to reach.
    hit = "score double, ids array<bigint>"
    first = scanned(asked.withColumn("least", F.lit(None).cast("double")), 0, most, f"key bigint, vector array<double>, least double, hits array<struct<{hit}>>", _first_scores)
    first = cut_lineage(first, "first-hits")
    hits = scanned(first.drop("hits"), index.value.probes, most, f"key bigint, {hit}", _best_scores)
    # The first hits count too: a test may have abandoned one of them since.
    hits = hits.unionByName(first.select("key", F.inline("hits"))).select("key", "score", F.explode("ids").alias("id"))

    best = hits.withColumn("_n", F.dense_rank().over(Window.partitionBy("key").orderBy(F.desc("score"), "id"))).where(F.col("_n") <= most)
    best = best.groupBy("key").agg(F.sort_array(F.collect_set(F.struct("_n", "id", "score"))).alias("best"))
    found = asking.join(best, "key").select("id", F.slice(F.filter("best", lambda b: b["id"] != F.col("id")), 1, k).alias("best"))
    return found.select(F.col("id").alias("query_id"), F.posexplode("best").alias("_at", "_b")).select(
        "query_id", (F.col("_at") + 1).cast("int").alias("rank"), F.col("_b.id").alias("vec_id"), F.col("_b.score").alias("score")
    )


def _place(index):
    """Adds the cell of every vector: its list, and one of the list's parts."""

    def place(batches):
        lists = index.value
        first_cell = np.cumsum(lists.cells) - lists.cells
        for batch in batches:
            vectors = matrix(batch["vector"], lists.size)
            home = _distances(lists.rotate(vectors), lists.centres).argmin(axis=1)
            cell = first_cell[home] + batch["key"].to_numpy() % lists.cells[home]
            doubles = batch["vector"].cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch["key"], doubles, batch["ids"], pa.array(cell)], ["key", "vector", "ids", "cell"])

    return place


def _route(index, probes: int):
    """Adds the cells that every query scans: all of its `probes` nearest lists, or with 0 one cell of the nearest."""

    def route(batches):
        lists = index.value
        first_cell = np.cumsum(lists.cells) - lists.cells
        for batch in batches:
            far = _distances(lists.rotate(matrix(batch["vector"], lists.size), queries=True), lists.centres)
            if probes:
                near = np.argsort(far, axis=1, kind="stable")[:, :probes]
                cells = [np.concatenate([np.arange(first_cell[n], first_cell[n] + lists.cells[n]) for n in row]) for row in near]
            else:
                home = far.argmin(axis=1)
                cells = (first_cell[home] + batch["key"].to_numpy() % lists.cells[home])[:, None]
            doubles = batch["vector"].cast(pa.list_(pa.float64()))
            columns = [batch["key"], doubles, batch["least"], pa.array(list(cells), pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["key", "vector", "least", "cells"])

    return route


def _scan_cell(lists: ListIndex, vectors: pa.Table, queries: pa.Table, keep: int):
    """(scores, positions) of the best `keep` vectors of a cell for every query, best first."""
    if not vectors.num_rows or not queries.num_rows:
        return
    originals, asked = matrix(vectors["vector"], lists.size), matrix(queries["vector"], lists.size)
    columns = np.ascontiguousarray(lists.rotate(originals).T)
    rotated = lists.rotate(asked, queries=True)
    least = queries["least"].to_numpy().astype(np.float64)
    limits = ((asked / lists.longest) ** 2).sum(axis=1) + 1 - 2 * least / lists.longest**2
    limits = np.where(np.isnan(limits), np.inf, limits * (1 + 1e-5) + 1e-5)
    first_ids = np.array([ids[0] for ids in vectors["ids"].to_pylist()])
    for query, turned, limit in zip(asked, rotated, limits):
        near = survivors(columns, turned, limit)
        scores = (originals[near] * query).sum(axis=1)
        best = np.lexsort((first_ids[near], -scores))[:keep]
        yield scores[best], near[best]


def _first_scores(index, keep: int):
    """Scans one cell for every query, and notes the score of the last of `keep` vectors if there are so many."""

    def scan(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        ids = vectors["ids"].to_pylist()
        # A cell can be empty: its queries go on without a bound.
        found = list(_scan_cell(index.value, vectors, queries, keep)) or [((), ())] * queries.num_rows
        least = [float(scores[-1]) if len(scores) == keep else None for scores, _ in found]
        hits = [[{"score": float(s), "ids": ids[p]} for s, p in zip(*best)] for best in found]
        hit = pa.struct([("score", pa.float64()), ("ids", pa.list_(pa.int64()))])
        return pa.table({"key": queries["key"], "vector": queries["vector"], "least": pa.array(least, pa.float64()), "hits": pa.array(hits, pa.list_(hit))})

    return scan


def _best_scores(index, keep: int):
    """Scans one cell for every query and returns its best vectors there."""

    def scan(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        found = list(_scan_cell(index.value, vectors, queries, keep))
        scores = np.concatenate([s for s, _ in found]) if found else np.zeros(0)
        places = np.concatenate([p for _, p in found]) if found else np.zeros(0, dtype=np.int64)
        keys = np.repeat(queries["key"].to_numpy()[: len(found)], [len(s) for s, _ in found])
        ids = vectors["ids"].combine_chunks().take(pa.array(places, pa.int64()))
        return pa.table({"key": pa.array(keys, pa.int64()), "score": pa.array(scores, pa.float64()), "ids": ids})

    return scan
