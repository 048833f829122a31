"""Digests of groups equal summaries of their joined texts."""

import random
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import functions as F

from textscore.operators import digest
from textscore.operators.models import GenerationConfig, LeadSummarizerSpec
from textscore.plans import posts as P
from textscore.plans import training as TR


def summary_by_hand(words, budget, most):
    parts = [words[i : i + budget][:most] for i in range(0, len(words), budget)]
    return " ".join(parts[0]) if len(parts) == 1 else summary_by_hand([w for p in parts for w in p], budget, most)


def test_groups_are_summarised_like_one_document(spark, monkeypatch):
    monkeypatch.setattr(digest, "PARTS_PER_SLICE", 3)
    random_ = random.Random(2)
    # Made-up texts: a group of hundreds, one of a single text, a null key, and texts longer than a part.
    rows = [(g, i, " ".join(f"{g}.{i}.{j}" for j in range(random_.choice([1, 2, 5, 30])))) for g, n in ((1, 400), (2, 1), (None, 40)) for i in range(n)]
    df = spark.createDataFrame(random_.sample(rows, len(rows)), "g int, i int, body string").repartition(5)
    config = GenerationConfig(min_length=1, max_length=4, max_input_words=11)
    got = digest.summarize_groups(df, ["g"], ["i"], "body", F.floor(F.col("i") / 50), config, LeadSummarizerSpec).collect()
    joined = defaultdict(list)
    for g, _, body in rows:
        joined[g] += body.split()
    assert {r.g: r.digest for r in got} == {g: summary_by_hand(w, 11, 4) for g, w in joined.items()} and len(got) == 3


def test_every_post_is_in_one_digest(spark, odd):
    @dataclass(frozen=True)
    class ByLength:
        def load(self):
            return self

        def predict(self, texts):
            return [[float(len(t) % 3 == k) for k in (0, 1, 2, 2, 1)] for t in texts]

    rows = TR.digest_topics_by_day(spark, odd, model=ByLength()).collect()
    posts = [r for r in P.dedupe_post_deliveries_job(spark, odd).collect() if r.text and r.text.split()]
    assert sum(r.n_posts for r in rows) == len(posts) and len({(r.day, r.lang, r.topic) for r in rows}) == len(rows)
    assert {r.topic for r in rows} == {"Technology", "Environment", "Politics"}
    assert all(r.digest and len(r.digest.split()) <= 40 for r in rows)
    per_day = defaultdict(int)
    for p in posts:
        per_day[p.created_at.date(), p.lang] += 1
    got = defaultdict(int)
    for r in rows:
        got[r.day, r.lang] += r.n_posts
    assert got == per_day
