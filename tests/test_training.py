"""The topic classifier: saved models round-trip exactly; training uses no held-out label."""

import os
import tempfile

import numpy as np
from pyspark.sql import functions as F

from textscore.plans import training as TR


def test_saved_classifier_round_trips(spark):
    rng = np.random.default_rng(4)
    width = 12
    w = rng.normal(size=(TR.N_TOPICS, width + 1))
    path = tempfile.mkdtemp(prefix="clf-") + "/m"
    TR.save_topic_classifier(spark, w, width, path)
    assert np.array_equal(TR.load_topic_classifier(spark, path), w)
    # Made-up encodings: ids beyond the reserved ones, masks of different lengths.
    rows = [(i, [0, 5 + i % 7, 6, 2, 1, 1], [1, 1, 1, 1, 0, 0]) for i in range(20)]
    df = spark.createDataFrame(rows, "post_id long, input_ids array<int>, attention_mask array<int>")
    a = [r.p for r in df.orderBy("post_id").select(TR.score_udf(w, width, spark)("input_ids", "attention_mask").alias("p")).collect()]
    b = [r.p for r in df.orderBy("post_id").select(TR.score_udf(TR.load_topic_classifier(spark, path), width, spark)("input_ids", "attention_mask").alias("p")).collect()]
    assert a == b
    assert all(abs(sum(p) - 1) < 1e-12 for p in a)


def test_held_out_labels_never_reach_training(spark, small):
    import textscore.plans.training as T

    seen = []
    original = T.train_topic_classifier

    def spy(batches, width, **kw):
        seen.append(batches.where(F.pmod(F.col("post_id"), F.lit(T.HOLDOUT_MODULUS)) == 0).count())
        return original(batches, width, **kw)

    T.train_topic_classifier = spy
    try:
        out = T.fit_topic_classifier(spark, small).collect()
    finally:
        T.train_topic_classifier = original
    assert seen == [0] and len(out) == T.N_TOPICS


def test_saved_model_scores_posts_it_was_not_trained_on(spark):
    from textscore.operators.metrics import exact_auc
    from textscore.plans import posts as P

    # Large enough for at least 50 held-out examples of every topic.
    large = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    path = tempfile.mkdtemp(prefix="clf-") + "/m"
    TR.fit_and_save(spark, large, path)
    model = TR.load_topic_model(spark, path)
    scores = TR.score_posts_with_own_model(spark, large, model=model, model_name="mine")
    first = {r.post_id: r.text for r in P.dedupe_post_deliveries_job(spark, large).collect()}
    rows = scores.collect()
    assert {r.post_id for r in rows} == set(first) and len(rows) == len(first) and {r.model_name for r in rows} == {"mine"}
    assert all((r.technology is None) == (first[r.post_id] is None) for r in rows)
    normalized = {r.post_id: r.normalized for r in P.normalize_posts(spark, large).collect()}
    by_text = {}
    for r in rows:
        assert by_text.setdefault(normalized[r.post_id], tuple(r)[2:]) == tuple(r)[2:]
    labels = P.resolve_post_labels(spark, large).select("post_id", "label")
    held = scores.join(labels, "post_id").where(TR.held_out() & F.col("technology").isNotNull())
    from textscore.operators.reports import stack_topics

    long = stack_topics(held, ["label"]).withColumn("positive", F.col("label") == F.col("topic_index"))
    assert all(r.auc >= 0.8 for r in exact_auc(long, ["topic_index"], "score", "positive").collect())


def test_another_model_runs_in_the_same_job(spark, small):
    from dataclasses import dataclass

    import pytest

    @dataclass(frozen=True)
    class Lengths:
        most: float

        def load(self):
            return self

        def predict(self, texts):
            return [[min(len(t) / 1000, self.most)] * 5 for t in texts]

    from textscore.plans import posts as P

    first = {r.post_id: r.text for r in P.dedupe_post_deliveries_job(spark, small).collect()}
    normal = {r.post_id: r.normalized for r in P.normalize_posts(spark, small).collect()}
    got = {r.post_id: r.politics for r in TR.score_posts_with_own_model(spark, small, model=Lengths(1.0)).collect()}
    assert all(got[i] == (None if t is None else min(len(normal[i]) / 1000, 1.0)) for i, t in first.items() if t is None or i in normal)
    with pytest.raises(Exception, match="scores from 0 to 1"):

        @dataclass(frozen=True)
        class Wrong(Lengths):
            def predict(self, texts):
                return [[2.0] * 5 for _ in texts]

        TR.score_posts_with_own_model(spark, small, model=Wrong(1.0))


def test_trained_head_ranks_held_out_posts(spark):
    from textscore.operators.metrics import exact_auc
    from textscore.operators.reports import stack_topics
    from textscore.plans import heads as H
    from textscore.sources import read_table

    large = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    path = tempfile.mkdtemp(prefix="head-") + "/h"
    rows = TR.train_topic_head(spark, large, head_path=path)
    assert rows.where(~TR.held_out()).count() == 0
    long = stack_topics(rows, ["label"]).withColumn("positive", F.col("label") == F.col("topic_index"))
    assert all(r.auc >= 0.8 for r in exact_auc(long, ["topic_index"], "score", "positive").collect())
    head = spark.read.parquet(path)
    assert head.schema == read_table(spark, large, "head_weights").schema and head.count() == 768
    scored = H.head_topic_scores(spark, large, head_weights=head).where("politics is not null")
    assert scored.where("politics < 0.4576 or politics > 0.6988").count() == 0 < scored.count()
