"""The cache of encoder states: only missing states are computed, and everything else stays."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from textscore.operators.head import TOPIC_COLUMNS, head_topic_scores
from textscore.operators.reports import compare_score_sources, valid_state
from textscore.operators.results import fill_encoder_cache_job, posts_without_state
from textscore.plans import heads as H
from textscore.plans import posts as P
from textscore.session import scratch_path
from textscore.sources import read_table


def test_cache_is_filled_once(spark, odd):
    posts, states = read_table(spark, odd, "posts"), read_table(spark, odd, "encoder_states")
    tables = [read_table(spark, odd, t) for t in ("emoji_lexicon", "registry_versions")]
    path = scratch_path(spark, "cache")
    new = fill_encoder_cache_job(posts, *tables, states, path)
    made = {r.post_id: r for r in new.collect()}
    usable = {r.post_id for r in states.where(valid_state() & (F.col("encoder_version") == 1)).collect()}
    with_text = {r.post_id for r in P.dedupe_post_deliveries_job(spark, odd).collect() if r.text and r.text.split()}
    assert set(made) == with_text - usable and len(made) == new.count() > 0
    assert all(len(r.state) == 768 and np.isfinite(r.state).all() for r in made.values())
    assert len({r.computed_at for r in made.values()}) == 1
    assert abs(next(iter(made.values())).computed_at.timestamp() - dt.datetime.now().timestamp()) < 600

    cache = spark.read.parquet(path)
    assert cache.columns == states.columns
    key = F.struct("post_id", "encoder_version")
    replaced = states.join(new.select("post_id", "encoder_version"), ["post_id", "encoder_version"], "left_semi").count()
    assert cache.count() == states.count() - replaced + len(made)
    untouched = cache.join(new.select("post_id", "encoder_version"), ["post_id", "encoder_version"], "left_anti")
    assert untouched.select(key, F.hash("state", "computed_at")).exceptAll(states.select(key, F.hash("state", "computed_at"))).count() == 0
    assert fill_encoder_cache_job(posts, *tables, cache, scratch_path(spark, "cache")).count() == 0
    assert posts_without_state(posts, cache, 2).count() > 0


def test_filled_states_give_the_live_scores(spark, small):
    new = H.fill_encoder_cache(spark, small)
    cached = head_topic_scores(new, read_table(spark, small, "head_weights"))
    live = P.classify_post_topics(spark, small)
    both = compare_score_sources(live, cached).collect()
    assert len(both) == new.count() and max(r.max_abs_diff for r in both) < 1e-12
    assert all(r.topic == "Technology" for r in both)


def test_largest_difference_names_its_topic(spark):
    columns = ", ".join(f"{c} double" for c in TOPIC_COLUMNS)
    live = spark.createDataFrame([(1, 1, *[0.5] * 5), (2, 1, *[None] * 5), (3, 1, *[0.5] * 5)], f"post_id long, model_version int, {columns}")
    # Made-up cached scores: another version's are ignored, and equal differences go to the first topic.
    cached = spark.createDataFrame(
        [(1, 1, 0.5, 0.5, 0.6, 0.4, 0.5), (1, 2, *[0.9] * 5), (2, 1, *[0.5] * 5), (3, 2, *[0.5] * 5)], f"post_id long, encoder_version int, {columns}"
    )
    (row,) = compare_score_sources(live, cached).collect()
    assert (row.post_id, row.model_version, row.topic, round(row.max_abs_diff, 9), row.cached_politics) == (1, 1, "Politics", 0.1, 0.6)


def test_new_states_are_written_only_once(spark, small):
    path = scratch_path(spark, "cache")
    new = H.fill_encoder_cache(spark, small, path)
    assert new.count() > 0 and all(path in file for file in new.inputFiles())
