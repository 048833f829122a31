"""Topic thresholds against trying every threshold, on made-up scores."""

import random
from fractions import Fraction

import pytest

from textscore.operators.head import TOPIC_COLUMNS
from textscore.operators.thresholds import assign_topics, best_thresholds
from textscore.plans import heads as H
from textscore.session import scratch_path


def best_by_trying(examples):
    pos = [s for s, p in examples if p]
    neg = [s for s, p in examples if not p]
    if not pos or not neg:
        return None
    quality = {t: Fraction(sum(s >= t - 1e-12 for s in pos), len(pos)) - Fraction(sum(s >= t - 1e-12 for s in neg), len(neg)) for t in {*pos, *neg}}
    return max(quality, key=lambda t: (quality[t], t))


@pytest.mark.parametrize("buckets", [None, 40])
def test_thresholds_equal_trying_them_all(spark, buckets):
    random_ = random.Random(6)
    groups = {}
    for g in range(12):
        # Few distinct scores, some of them closer together than a tie.
        scores = [random_.randrange(12) / 16 + random_.choice([0, 0, 4e-13, -4e-13, 8e-13]) for _ in range(random_.choice([1, 8, 300]))]
        groups[g] = [(s, random_.random() < (0.2 + s / 2 if g else 1.0)) for s in scores]
    rows = [(g, s, p) for g, examples in groups.items() for s, p in examples]
    df = spark.createDataFrame(rows, "g int, score double, positive boolean").repartition(6)
    got = {r.g: r.threshold for r in best_thresholds(df, ["g"], "score", "positive", buckets).collect()}
    expected = {g: best_by_trying(e) for g, e in groups.items()}
    assert got == {g: t for g, t in expected.items() if t is not None} and expected[0] is None


def test_topics_are_listed_in_order(spark):
    scores = spark.createDataFrame(
        [(1, 1, 0.6, 0.5, 0.6, 0.5, 0.6), (2, 1, *[0.5] * 5), (3, 1, *[None] * 5), (4, 2, *[0.9] * 5)],
        "post_id long, encoder_version int, " + ", ".join(f"{c} double" for c in TOPIC_COLUMNS),
    )
    least = spark.createDataFrame([(1, 4, 0.6 + 5e-13), (1, 0, 0.55), (1, 1, 0.51)], "encoder_version int, topic_index int, threshold double")
    got = {r.post_id: r.topics for r in assign_topics(scores, least).collect()}
    assert got == {1: ["Technology", "Health & Wellness"], 2: [], 3: None, 4: []}


def test_job_writes_its_thresholds(spark, medium):
    path = scratch_path(spark, "thresholds")
    rows = H.assign_post_topics(spark, medium, path).collect()
    scores = {(r.post_id, r.encoder_version): r for r in H.head_topic_scores(spark, medium).collect()}
    least = {(r.encoder_version, r.topic): r.threshold for r in spark.read.parquet(path).collect()}
    assert len(rows) == len(scores) and least
    names = dict(zip(["Technology", "Environment", "Politics", "Entertainment", "Health & Wellness"], TOPIC_COLUMNS))
    for r in rows:
        s = scores[r.post_id, r.encoder_version]
        expected = None if s.politics is None else [n for n, c in names.items() if s[c] >= least.get((r.encoder_version, n), 9) - 1e-12]
        assert r.topics == expected
