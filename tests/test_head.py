"""The topic head against an independent NumPy computation."""

import math

import numpy as np
from pyspark.sql import functions as F

from textscore.operators import head as H
from textscore.plans import heads as HP
from textscore.sources import read_table


def test_activation_values(spark):
    # GELU is smallest at -0.7518, reached by tanh at x = atanh(-0.7518).
    df = spark.createDataFrame([([0.0, 20.0, math.atanh(-0.7518)],)], "x array<double>")
    r = df.select(H.sigmoid_scores(H.tanh_gelu("x")).alias("s")).first().s
    assert abs(r[0] - 0.5) < 1e-12
    assert abs(r[1] - 0.698748) < 1e-6
    assert abs(r[2] - 0.457609) < 1e-6


def test_topic_positions():
    assert H.TOPIC_COLUMNS == ["technology", "environment", "politics", "entertainment", "health_wellness"]
    assert H.TOPIC_OUTPUTS == [0, 4, 2, 3, 5]


def test_label_scores(spark):
    df = spark.createDataFrame([([0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6],), (None,)], "s array<double>")
    rows = df.select(*H.label_topic_scores("s")).collect()
    assert tuple(rows[0]) == (0.0, 0.4, 0.2, 0.3, 0.5)
    assert all(v is None for v in rows[1])


def _reference(states, weights):
    w = {r.out_index: (np.asarray(r.weights, dtype=float), float(r.bias)) for r in weights}
    out = {}
    for r in states:
        s = r.state
        if s is None or len(s) != 768 or any(v is None or not math.isfinite(v) for v in s):
            out[(r.post_id, r.encoder_version)] = None
            continue
        s = np.asarray(s, dtype=float)
        vals = []
        for i in H.TOPIC_OUTPUTS:
            t = math.tanh(w[i][1] + w[i][0] @ s)
            g = 0.5 * t * (1 + math.erf(t / math.sqrt(2)))
            vals.append(1 / (1 + math.exp(-g)))
        out[(r.post_id, r.encoder_version)] = vals
    return out


def test_head_scores_match_numpy(spark, small):
    states = read_table(spark, small, "encoder_states")
    ref = _reference(states.collect(), read_table(spark, small, "head_weights").collect())
    got = HP.head_topic_scores(spark, small).collect()
    assert len(got) == len(ref)
    for r in got:
        exp = ref[(r.post_id, r.encoder_version)]
        vals = [r[c] for c in H.TOPIC_COLUMNS]
        if exp is None:
            assert all(v is None for v in vals)
        else:
            assert np.allclose(vals, exp, rtol=1e-9, atol=1e-12)
            assert all(0.4576 <= v <= 0.6988 for v in vals)


def test_staged_head_equals_end_to_end(spark, small):
    a = HP.label_topic_scores(spark, small)
    b = HP.head_topic_scores(spark, small)
    j = a.alias("a").join(b.alias("b"), ["post_id", "encoder_version"])
    diff = j.where(
        F.greatest(*[F.abs(F.col(f"a.{c}") - F.col(f"b.{c}")) for c in H.TOPIC_COLUMNS]) > 1e-12
    )
    assert diff.count() == 0 and j.count() == a.count()


def test_projection_size_check(spark):
    # A made-up head wider than the broadcast limit is refused.
    H_LIMIT = H.MAX_HEAD_ELEMENTS
    try:
        H.MAX_HEAD_ELEMENTS = 10
        df = spark.createDataFrame([(0, [0.1] * 8, 0.0), (1, [0.2] * 8, 0.0)], "out_index int, weights array<float>, bias float")
        import pytest

        with pytest.raises(H.HeadTooLarge):
            H.load_head_matrix(df)
    finally:
        H.MAX_HEAD_ELEMENTS = H_LIMIT


def test_projection_takes_little_more_memory_than_its_result():
    import tracemalloc
    from types import SimpleNamespace

    import pyarrow as pa

    rng = np.random.default_rng(1)
    head = rng.standard_normal((768, 768)), rng.standard_normal(768)
    states = pa.array(list(rng.standard_normal((8000, 768)).astype(np.float32)), pa.list_(pa.float32()))
    project = H.project_udf(H.HeadSpec("a head made up for this test", SimpleNamespace(value=head))).func
    tracemalloc.start()
    out = project(states)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(out) == 8000 and peak < 1.5 * out.nbytes


def test_activations_run_in_the_worker_of_the_projection(spark, small):
    for job in (HP.tanh_gelu, HP.sigmoid_scores, HP.label_topic_scores):
        plan = job(spark, small)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("ArrowEvalPython") == 1 and "lambda" not in plan


def test_activations_keep_nulls(spark):
    df = spark.createDataFrame([([0.0, None],), (None,), ([],)], "x array<double>")
    assert [r.s for r in df.select(H.sigmoid_scores(H.tanh_gelu("x")).alias("s")).collect()] == [[0.5, None], None, []]


def test_projection_gets_few_states_at_once(spark, small):
    import pyarrow as pa

    states = spark.range(0, 5000, 1, 1).select(F.col("id").alias("post_id"), F.lit(1).alias("encoder_version"), F.array_repeat(F.lit(0.5).cast("float"), 768).alias("state"))
    H.dense_projection(states, read_table(spark, small, "head_weights"))
    batch = F.arrow_udf(lambda s: pa.array([len(s)] * len(s), pa.int32()), "int")
    # What a worker writes for a batch, 768 doubles a state, fits a socket's 4 MB.
    assert 0 < states.select(batch("state").alias("n")).agg(F.max("n")).first()[0] * 768 * 8 < 4 << 20
