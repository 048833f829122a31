"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

The codebooks are fitted to all vectors in rounds.  Most entries soon move
little, so most parts keep their entry, and bounds prove it without comparing
the part with all entries.  Every bound keeps the round in which it was
measured, and the codebooks of all rounds are retained: a bound is adjusted by
the net distance between an entry's place then and now, which is tighter than
the sum of its steps (Newling and Fleuret, 2016).  Only parts whose bounds
cross are compared with all entries again.

All sums and distances are whole numbers below 2**53, so results are exact and
don't depend on how rows are dealt to tasks.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textscore.llm.vectors import commonest_size, is_finite, matrix
from textscore.session import cut_lineage

STEPS_PER_UNIT = 1024
# Larger components count as this many steps, so that sums of squares stay exact.
MOST_STEPS = 2**23
# What is known of a part: its entry, and bounds of its distance to that entry (above) and to
# every other one (below), each with the round it was measured in.
STATE = np.dtype([("entry", "u1"), ("upper_round", "u1"), ("lower_round", "u1"), ("upper", "<f8"), ("lower", "<f8")])
# Vectors compared with the codebooks at once.
CHUNK = 4096


def whole_steps(vectors: np.ndarray) -> np.ndarray:
    """Components as whole numbers of 1/1024, rounded down."""
    return np.clip(np.floor(vectors * STEPS_PER_UNIT), -MOST_STEPS, MOST_STEPS)


def squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of all points to all entries."""
    return (points**2).sum(axis=1)[:, None] - 2 * points @ entries.T + (entries**2).sum(axis=1)


class Codebooks:
    """The codebooks of all rounds so far (round x part x entry x component), and how far their entries moved."""

    def __init__(self, history: np.ndarray):
        self.history = history
        self.last = len(history) - 1
        moved = np.sqrt(((history[-1] - history) ** 2).sum(axis=-1))
        # Net displacement since every round, for rounding up to a safe bound.
        self.moved = moved * (1 + 1e-9)
        ranked = np.sort(self.moved, axis=-1)
        self.most = ranked[..., -1]
        self.second = ranked[..., -2] if ranked.shape[-1] > 1 else np.zeros_like(self.most)

    def assign(self, points: np.ndarray, part: int, state: np.ndarray | None) -> tuple[np.ndarray, int]:
        """The state of one part of all points after this round, and how many were compared with all entries."""
        entries, now = self.history[-1, part], self.last
        if state is None:
            state, open_ = np.zeros(len(points), dtype=STATE), np.arange(len(points))
        else:
            state = state.copy()
            entry = state["entry"]
            below = state["lower_round"]
            moved_most = np.where(self.moved[below, part, entry] == self.most[below, part], self.second[below, part], self.most[below, part])
            lower = state["lower"] - moved_most
            upper = state["upper"] + self.moved[state["upper_round"], part, entry]
            open_ = np.flatnonzero(upper * (1 + 1e-9) >= lower)
            # Measuring the distance to a part's own entry settles most of the rest.
            exact = np.sqrt(((points[open_] - entries[entry[open_]]) ** 2).sum(axis=1))
            state["upper"][open_], state["upper_round"][open_] = exact, now
            open_ = open_[exact * (1 + 1e-9) >= lower[open_]]
        for begin in range(0, len(open_), CHUNK):
            some = open_[begin : begin + CHUNK]
            far = squared_distances(points[some], entries)
            entry = far.argmin(axis=1)
            rows = np.arange(len(some))
            state["entry"][some] = entry
            state["upper"][some] = np.sqrt(far[rows, entry])
            far[rows, entry] = np.inf
            state["lower"][some] = np.sqrt(far.min(axis=1))
            state["upper_round"][some] = state["lower_round"][some] = now
        return state, len(open_)


def _parts(column: pa.Array, size: int, parts: int) -> np.ndarray:
    """part x vector x component, as whole steps."""
    steps = whole_steps(matrix(column, size))
    return steps.reshape(len(steps), parts, size // parts).transpose(1, 0, 2)


def _states(column: pa.Array, parts: int) -> np.ndarray | None:
    joined = b"".join(x or b"" for x in column.to_pylist())
    return np.frombuffer(joined, dtype=STATE).reshape(-1, parts) if joined else None


def _assign_all(points: np.ndarray, states: np.ndarray | None, books: Codebooks) -> np.ndarray:
    """vector x part states after a round."""
    return np.column_stack([books.assign(points[p], p, None if states is None else states[:, p])[0] for p in range(len(points))])


def compress_vectors(table: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, id_column: str = "vec_id", vector_column: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """All columns of `table` with `code` (two hex digits per part) and `code_error`, and the codebooks.

    Components become whole numbers of 1/1024, rounded down; beyond 8192 they
    count as 8192.  The codebooks (part x entry x component) start from the
    vectors with the smallest ids and are refitted `rounds` times; equally near
    entries go to the first, and unused entries stay.  `code_error` is the
    squared distance between a vector and what its code stands for.

    Rows are dropped whose vector is null, holds null or non-finite components,
    or has another size than most.  Repeated rows and null ids are kept; null
    ids start no entry.  With fewer vectors than entries, there are fewer
    entries; an empty table gives no rows.  Columns named `code` and
    `code_error` are replaced.
    """
    if not 0 < entries <= 256 or not 0 < rounds < 256:
        raise ValueError("entries must be 1 to 256, and rounds 1 to 255")
    spark = table.sparkSession
    table = table.drop("code", "code_error").where(is_finite(F.col(vector_column)))
    size, _ = commonest_size(table, vector_column)
    if size % parts:
        raise ValueError(f"vectors of {size} components can't be cut into {parts} equal parts")
    table = table.where(F.size(vector_column) == size)
    starts = table.where(F.col(id_column).isNotNull()).select(id_column, vector_column).orderBy(id_column, vector_column).limit(entries).select(vector_column).toArrow()
    if not starts.num_rows:
        starts = table.select(vector_column).orderBy(vector_column).limit(entries).toArrow()
    if not starts.num_rows:
        nothing = table.select("*", F.lit("").alias("code"), F.lit(0).cast("bigint").alias("code_error"))
        return nothing, np.zeros((parts, 0, 0), dtype=np.int64)
    history = _parts(starts[vector_column].combine_chunks(), size, parts)[None]

    # The state of every part travels with its vector from round to round.
    states = table.select(F.struct(*table.columns).alias("row"), F.col(vector_column).alias("vector"), F.lit(None).cast("binary").alias("state"))
    schema = states.schema
    for number in range(rounds):
        books = spark.sparkContext.broadcast(Codebooks(history))
        states = cut_lineage(states.mapInArrow(_next_states(books, size, parts), schema), f"code-states-{number}")
        history = np.concatenate([history, _refit(states, history[-1], size)[None]])
    books = spark.sparkContext.broadcast(Codebooks(history))
    coded = states.mapInArrow(_codes(books, size, parts), f"row {schema['row'].dataType.simpleString()}, code string, code_error bigint")
    return coded.select("row.*", "code", "code_error"), history[-1].astype(np.int64)


def _next_states(books, size: int, parts: int):
    def assign(batches):
        for batch in batches:
            if batch.num_rows:
                states = _assign_all(_parts(batch["vector"], size, parts), _states(batch["state"], parts), books.value)
                packed = pa.array([row.tobytes() for row in states], pa.binary())
                yield pa.RecordBatch.from_arrays([batch["row"], batch["vector"], packed], ["row", "vector", "state"])

    return assign


def _refit(states: DataFrame, entries: np.ndarray, size: int) -> np.ndarray:
    """Every entry as the mean of its parts, rounded down; every task sends one sum per entry at most."""
    parts, count, width = entries.shape

    def sums(batches):
        total, used = np.zeros((parts * count, width), dtype=np.int64), np.zeros(parts * count, dtype=np.int64)
        for batch in batches:
            if batch.num_rows:
                points, entry = _parts(batch["vector"], size, parts), _states(batch["state"], parts)["entry"]
                for p in range(parts):
                    places = p * count + entry[:, p].astype(np.int64)
                    np.add.at(total, places, points[p].astype(np.int64))
                    used += np.bincount(places, minlength=len(used))
        some = np.flatnonzero(used)
        columns = [pa.array(some), pa.array(used[some]), *(pa.array(c) for c in total[some].T)]
        yield pa.RecordBatch.from_arrays(columns, ["place", "n", *(f"s{i}" for i in range(width))])

    names = ["n", *(f"s{i}" for i in range(width))]
    found = states.select("vector", "state").mapInArrow(sums, "place bigint, " + ", ".join(f"{n} bigint" for n in names))
    fitted = entries.reshape(-1, width).copy()
    for row in found.groupBy("place").agg(*(F.sum(n).alias(n) for n in names)).collect():
        fitted[row["place"]] = [row[n] // row["n"] for n in names[1:]]
    return fitted.reshape(entries.shape)


def _codes(books, size: int, parts: int):
    def encode(batches):
        for batch in batches:
            if batch.num_rows:
                points = _parts(batch["vector"], size, parts)
                entry = _assign_all(points, _states(batch["state"], parts), books.value)["entry"]
                error = sum(((points[p] - books.value.history[-1, p, entry[:, p]]) ** 2).sum(axis=1) for p in range(parts))
                codes = pa.array([row.tobytes().hex() for row in entry])
                yield pa.RecordBatch.from_arrays([batch["row"], codes, pa.array(error.astype(np.int64))], ["row", "code", "code_error"])

    return encode


def codebooks_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components in decimal, by part, entry and position, joined by commas."""
    return hashlib.sha256(",".join(str(x) for x in codebooks.ravel().tolist()).encode()).hexdigest()


def with_total(table: DataFrame, group: Column, value: str, name: str) -> DataFrame:
    """Adds the sum of `value` over all rows with an equal `group` (nulls together).

    Sums are formed before they are joined, so a large group is never gathered.
    """
    tagged = table.withColumn("_group", group)
    totals = tagged.groupBy(F.col("_group").alias("_of")).agg(F.sum(value).alias(name))
    return tagged.join(totals, F.col("_group").eqNullSafe(F.col("_of"))).drop("_group", "_of")
