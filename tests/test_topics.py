"""The stand-in encoder's batched pooling equals a per-row computation."""

import numpy as np


def test_topic_model_equals_its_stages(spark, small):
    from pyspark.sql import functions as F

    from textscore.operators.head import TOPIC_COLUMNS, head_topic_scores
    from textscore.plans import posts as P

    pooled = P.pooled_embedding(spark, small).where(F.col("state").isNotNull())
    states = pooled.select("post_id", F.lit(1).alias("encoder_version"), "state")
    staged = {
        r.post_id: [r[c] for c in TOPIC_COLUMNS]
        for r in head_topic_scores(states, P.read_table(spark, small, "head_weights")).collect()
    }
    direct = {r.post_id: [r[c] for c in TOPIC_COLUMNS] for r in P.classify_post_topics(spark, small).collect()}
    assert staged and set(staged) <= set(direct)
    for pid, vals in staged.items():
        assert np.allclose(vals, direct[pid], rtol=1e-9, atol=1e-12)
