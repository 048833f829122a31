"""Rescoring of edited posts: only changed texts, and once each."""

import datetime as dt

from pyspark.sql import functions as F

from textscore.operators.results import edited_since_scored
from textscore.plans import posts as P
from textscore.session import scratch_path
from textscore.sources.tables import POST_EDITS, POSTS, read_table

T0 = dt.datetime(2026, 3, 1)


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def test_only_changed_texts_are_selected(spark):
    # Made-up posts and edits.
    posts = spark.createDataFrame([(i, "a", "it", t, T0, T0) for i, t in enumerate(["one", "two", "three", None, "five", "six"])], POSTS)
    edits = spark.createDataFrame(
        [
            (0, "One", at(1), at(9)), (0, "older", at(0), at(10)),  # case counts, and a late older edit doesn't
            (1, "changed", at(1), at(1)), (1, "two", at(2), at(2)),  # taken back
            (2, "b", at(1), at(1)), (2, "a", at(1), at(1)), (2, "a", at(1), at(5)),  # a tie, and a repeated notice
            (3, None, at(1), at(1)), (4, None, at(1), at(1)), (4, "x", at(1), at(1)),  # nulls
            (77, "unknown post", at(1), at(1)),
        ],
        POST_EDITS,
    )
    found = edited_since_scored(posts, edits, None)
    assert {(r.post_id, r.text) for r in found.collect()} == {(0, "One"), (2, "a"), (4, None)}
    assert edited_since_scored(posts, edits, found).count() == 0
    later = edits.union(spark.createDataFrame([(0, "one", at(20), at(20)), (1, "two ", at(20), at(20))], POST_EDITS))
    assert {(r.post_id, r.text) for r in edited_since_scored(posts, later, found).collect()} == {(0, "one"), (1, "two ")}


def test_scores_of_edited_posts_are_replaced(spark, medium):
    scores_path, output, edits = (scratch_path(spark, n) for n in ("scores", "updated", "edits"))
    old = {r.post_id: tuple(r) for r in P.classify_post_topics(spark, medium, scores_path).collect()}
    new = {r.post_id: r for r in P.rescore_edited_posts(spark, medium, scores_path, output, edits).collect()}
    updated = {r.post_id: tuple(r) for r in spark.read.parquet(output).collect()}
    assert new and set(updated) == set(old)
    for post_id, row in updated.items():
        r = new.get(post_id)
        assert row == (old[post_id] if r is None else (post_id, r.model_version, *tuple(r)[4:]))
    # What an edited text scores is what a post with that text scores.
    folder = scratch_path(spark, "edited-tables")
    texts = spark.createDataFrame([(i, r.text) for i, r in new.items()], "post_id long, text string")
    texts.select("post_id", F.lit("a").alias("account"), F.lit("it").alias("lang"), "text", F.lit(T0).alias("created_at"), F.lit(T0).alias("received_at")).write.parquet(f"{folder}/posts.parquet")
    for name in ("emoji_lexicon", "registry_versions", "head_weights"):
        read_table(spark, medium, name).write.parquet(f"{folder}/{name}.parquet")
    assert {r.post_id: tuple(r) for r in P.classify_post_topics(spark, folder).collect()} == {i: updated[i] for i in new}
    assert P.rescore_edited_posts(spark, medium, output, scratch_path(spark, "again"), edits).count() == 0
