"""The topic head: dense projection, tanh, exact GELU, sigmoid and topic names.

score[i] = sigmoid(gelu(tanh(bias[i] + sum_j weights[i][j] * state[j])))

The 768 x 768 projection is a matrix product, done in NumPy inside an Arrow
UDF against weights broadcast once per executor (the weight table's size is
checked before it is collected).  The element-wise activations are Arrow UDFs
too: Spark runs the steps of one row after each other in the same Python
worker, on whole arrays and a slice at a time.

Only five of the head's outputs are ever named as topics, so the end-to-end
scorer projects onto those five rows alone instead of all 768.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textscore.operators.models import load_cached
from textscore.session import limit_batches

STATE_WIDTH = 768

# Labels of the head's outputs by position; a repeated label keeps its last
# position and outputs past the list are dropped.
TOPIC_LABELS = ["Technology", "Environment", "Politics", "Entertainment", "Environment", "Health & Wellness"]

# Largest weight matrix (in elements) that is collected and broadcast.
MAX_HEAD_ELEMENTS = 16 * 1024 * 1024

# States projected, and array elements activated, at once.
CHUNK_ROWS, CHUNK_VALUES = 512, 1 << 16


def column_name(label: str) -> str:
    """'Health & Wellness' -> 'health_wellness': lower case, blanks and '&' folded to one '_'."""
    out = []
    for ch in label.lower():
        if ch.isspace() or ch == "&":
            if not out or out[-1] != "_":
                out.append("_")
        else:
            out.append(ch)
    return "".join(out).strip("_")


def topic_positions(labels: list[str] = TOPIC_LABELS) -> list[tuple[str, str, int]]:
    """(label, column, position) in first-appearance order, each label at its last position."""
    last: dict[str, int] = {}
    order: list[str] = []
    for pos, label in enumerate(labels):
        if label not in last:
            order.append(label)
        last[label] = pos
    return [(label, column_name(label), last[label]) for label in order]


TOPICS = topic_positions()
TOPIC_COLUMNS = [c for _, c, _ in TOPICS]
TOPIC_NAMES = [label for label, _, _ in TOPICS]
TOPIC_OUTPUTS = [pos for _, _, pos in TOPICS]


class HeadTooLarge(ValueError):
    """The head's weight table is over the broadcast size limit."""


def load_head_matrix(head_weights: DataFrame, rows: list[int] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Weights (out x in) and bias, in out_index order, after a size check."""
    df = head_weights
    if rows is not None:
        df = df.where(F.col("out_index").isin(rows))
    n_rows, width = df.agg(F.count(F.lit(1)), F.max(F.size("weights"))).first()
    if not n_rows:
        raise ValueError("the head has no weights")
    if n_rows * (width or 0) > MAX_HEAD_ELEMENTS:
        raise HeadTooLarge(f"head of {n_rows} x {width} is too large to broadcast")
    got = {r["out_index"]: r for r in df.select("out_index", "weights", "bias").collect()}
    order = rows if rows is not None else sorted(got)
    missing = [i for i in order if i not in got]
    if missing:
        raise ValueError(f"head rows missing: {missing[:5]}")
    weights = np.array([np.asarray(got[i]["weights"], dtype=np.float64) for i in order])
    bias = np.array([float(got[i]["bias"]) for i in order], dtype=np.float64)
    return weights, bias


@dataclass(frozen=True)
class HeadSpec:
    """Broadcast head weights, loaded once per worker."""

    token: str
    broadcast: object = field(compare=False, hash=False)

    def load(self):
        return self.broadcast.value


def broadcast_head(head_weights: DataFrame, rows: list[int] | None = None) -> HeadSpec:
    """Collect (after a size check) and broadcast the head rows a scorer needs."""
    w, b = load_head_matrix(head_weights, rows)
    sc = head_weights.sparkSession.sparkContext
    return HeadSpec(token=uuid.uuid4().hex, broadcast=sc.broadcast((w, b)))


def list_array(values: pa.Array, lengths: np.ndarray, present: np.ndarray) -> pa.Array:
    """An array column from the elements of all its rows; rows that aren't `present` are null."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), values, mask=pa.array(~present))


def valid_matrix(states: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of valid states (not null, `width` finite elements) and their mask."""
    right = pc.fill_null(pc.equal(pc.list_value_length(states), width), False)
    # Null elements become NaN here and fail the finiteness test with them.
    mat = states.filter(right).flatten().to_numpy(zero_copy_only=False).reshape(-1, width).astype(np.float64)
    finite = np.isfinite(mat).all(axis=1)
    ok = right.to_numpy(zero_copy_only=False).copy()
    ok[np.flatnonzero(ok)[~finite]] = False
    return mat[finite], ok


def project_udf(spec: HeadSpec, width: int = STATE_WIDTH):
    """state ARRAY<FLOAT> -> bias + W @ state as ARRAY<DOUBLE>; invalid states give null."""

    def fn(states: pa.Array) -> pa.Array:
        w, b = load_cached(spec)
        out, valid, n = np.empty((len(states), len(b))), np.zeros(len(states), bool), 0
        for start in range(0, len(states), CHUNK_ROWS):
            mat, ok = valid_matrix(states.slice(start, CHUNK_ROWS), width)
            out[n : n + len(mat)] = mat @ w.T + b
            valid[start : start + len(ok)] = ok
            n += len(mat)
        return list_array(pa.array(out[:n].ravel()), valid * len(b), valid)

    return F.arrow_udf(fn, T.ArrayType(T.DoubleType()))


def dense_projection(states: DataFrame, head_weights: DataFrame, rows: list[int] | None = None) -> DataFrame:
    """(post_id, encoder_version, projected): the head's linear layer on every cached state."""
    spec = broadcast_head(head_weights, rows)
    limit_batches(states.sparkSession)
    return states.select("post_id", "encoder_version", project_udf(spec)(F.col("state")).alias("projected"))


# ------------------------------------------------------------ activations

# Exact GELU needs erf.  Its argument here is tanh(x)/sqrt(2), inside
# [-0.7072, 0.7072], where the Maclaurin series below (16 terms) is exact to
# double precision: erf(z) = 2/sqrt(pi) * sum_n (-1)^n z^(2n+1) / (n! (2n+1)).
_ERF_TERMS = 16
_SQRT2 = float(np.sqrt(2.0))
_TWO_OVER_SQRT_PI = float(2.0 / np.sqrt(np.pi))


def _erf_small(z: np.ndarray) -> np.ndarray:
    """erf for |z| <= 1 (Horner form of the series)."""
    z2 = z * z
    acc = np.zeros_like(z)
    fact = 1.0
    coeffs = []
    for n in range(_ERF_TERMS):
        if n > 0:
            fact *= n
        coeffs.append((-1) ** n / (fact * (2 * n + 1)))
    for c in reversed(coeffs):
        acc = acc * z2 + c
    return _TWO_OVER_SQRT_PI * z * acc


def tanh_gelu_values(x: np.ndarray) -> np.ndarray:
    """gelu(tanh(x)) with exact (erf) GELU."""
    t = np.tanh(x)
    return 0.5 * t * (1.0 + _erf_small(t / _SQRT2))


def sigmoid_values(x: np.ndarray) -> np.ndarray:
    """1 / (1 + exp(-x))."""
    return 1.0 / (1.0 + np.exp(-x))


def head_scores_np(projected: np.ndarray) -> np.ndarray:
    """sigmoid(gelu(tanh(x))), for scorers that run the whole head inside a UDF."""
    return sigmoid_values(tanh_gelu_values(projected))


def for_each_element(function):
    """A UDF applying a NumPy function to every element of an array column; nulls stay null."""

    def fn(arrays: pa.Array) -> pa.Array:
        flat = arrays.flatten()
        values = flat.to_numpy(zero_copy_only=False)
        out = np.empty(len(values))
        for start in range(0, len(values), CHUNK_VALUES):
            part = slice(start, start + CHUNK_VALUES)
            out[part] = function(values[part])
        nulls = flat.is_null().to_numpy(zero_copy_only=False) if flat.null_count else None
        lengths = pc.fill_null(pc.list_value_length(arrays), 0).to_numpy(zero_copy_only=False)
        return list_array(pa.array(out, mask=nulls), lengths, arrays.is_valid().to_numpy(zero_copy_only=False))

    return F.arrow_udf(fn, T.ArrayType(T.DoubleType()))


def tanh_gelu(projected: Column | str) -> Column:
    """gelu(tanh(x)) for every element of an array column."""
    return for_each_element(tanh_gelu_values)(projected)


def sigmoid_scores(activated: Column | str) -> Column:
    """The sigmoid of every element of an array column."""
    return for_each_element(sigmoid_values)(activated)


def label_topic_scores(scores: Column | str, positions: list[int] | None = None) -> list[Column]:
    """Five named columns from a score array; `positions` maps each topic to an index."""
    c = F.col(scores) if isinstance(scores, str) else scores
    idx = positions if positions is not None else TOPIC_OUTPUTS
    return [F.get(c, i).alias(name) for name, i in zip(TOPIC_COLUMNS, idx)]


def head_topic_scores(states: DataFrame, head_weights: DataFrame) -> DataFrame:
    """Five named topic scores per (post_id, encoder_version); invalid states give nulls.

    Projects only onto the five named output rows.
    """
    # Nondeterministic, so that a filter on the scores doesn't compute them twice.
    project = project_udf(broadcast_head(head_weights, TOPIC_OUTPUTS)).asNondeterministic()
    scored = states.select("post_id", "encoder_version", sigmoid_scores(tanh_gelu(project("state"))).alias("s"))
    return scored.select("post_id", "encoder_version", *label_topic_scores("s", list(range(len(TOPIC_COLUMNS)))))
