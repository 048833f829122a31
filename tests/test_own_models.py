"""Jobs run the models they are given, and sampling draws alike everywhere."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from textscore.operators import results as RS
from textscore.plans import articles as A
from textscore.plans import posts as P
from textscore.session import scratch_path
from textscore.sources import read_table


@pytest.fixture
def first_word():
    # Defined here, so that it travels to the workers by value.
    @dataclass(frozen=True)
    class FirstWord:
        config: object

        def load(self):
            return self

        def predict(self, texts, keys=None):
            return pd.Series([t.split()[0] for t in texts], dtype=object)

    return FirstWord


def test_batch_append_and_stream_take_a_summariser(spark, small, first_word):
    articles = read_table(spark, small, "articles")
    words = {r.document: r.document.split()[0] for r in articles.where("document is not null").collect() if r.document.split()}
    scored = A.score_production_articles(spark, small, summarizer=first_word).collect()
    assert scored and all(r.generated_summary == words[r.document] for r in scored)

    results = scratch_path(spark, "results")
    read_table(spark, small, "summary_results").limit(0).write.orc(results)
    registry = read_table(spark, small, "registry_versions")
    added = RS.append_new_summaries_job(spark, articles, results, registry, fmt="orc", summarizer=first_word)
    by_id = {r.article_id: r.generated_summary for r in scored}
    assert {r.article_id: r.generated_summary for r in added.collect()} == by_id
    assert RS.append_new_summaries_job(spark, articles, results, registry, fmt="orc", summarizer=first_word).count() == 0

    streamed = A.stream_article_summaries(spark, small, summarizer=first_word)
    assert {r.generated_summary for r in streamed.collect()} <= set(words.values())


def test_topic_jobs_keep_the_first_position_of_an_encoder(spark, small):
    @dataclass(frozen=True)
    class Positions:
        def load(self):
            return self

        def encode(self, ids, mask):
            states = np.zeros((*ids.shape, 768))
            states[:, :, 0] = np.arange(ids.shape[1]) + 5
            return states

    states = P.pooled_embedding(spark, small, encoder=Positions()).where(F.col("state").isNotNull())
    assert {(r.state[0], sum(r.state)) for r in states.limit(50).collect()} == {(5.0, 5.0)}
    scores = P.classify_post_topics(spark, small, encoder=Positions()).where("health_wellness is not null")
    assert scores.select("health_wellness").distinct().count() == 1


def test_sql_function_equals_the_table_job_when_production_samples(spark, small):
    folder = scratch_path(spark, "sampling-tables")
    registry = read_table(spark, small, "registry_versions").withColumn("do_sample", F.lit(True))
    registry.write.parquet(f"{folder}/registry_versions.parquet")
    read_table(spark, small, "articles").write.parquet(f"{folder}/articles.parquet")
    scored = {r.article_id: r.generated_summary for r in A.score_production_articles(spark, folder).collect()}
    called = {r.article_id: r.generated_summary for r in A.sql_summary_function(spark, folder).collect()}
    assert scored and {k: called[k] for k in scored} == scored


def test_training_batches_follow_the_seed_alone(spark, small):
    rows = P.build_training_batches(spark, small, batch_size=7, seed=3).collect()
    encoded = {r.post_id: r for r in P.attach_labels(spark, small).where("label is not null").collect()}
    assert sorted(r.post_id for r in rows) == sorted(encoded)
    assert all((r.input_ids, r.label) == (encoded[r.post_id].input_ids, encoded[r.post_id].label) for r in rows)
    slots = {}
    for r in rows:
        slots.setdefault(r.batch_id, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sorted(map(len, slots.values()))[1:] == [7] * (len(slots) - 1)
    folder = scratch_path(spark, "spread-tables")
    for name in ("posts", "post_labels", "emoji_lexicon"):
        read_table(spark, small, name).repartition(5).write.parquet(f"{folder}/{name}.parquet")
    placed = {r.post_id: (r.batch_id, r.slot) for r in P.shuffle_batches(spark, folder, batch_size=7, seed=3).collect()}
    assert placed == {r.post_id: (r.batch_id, r.slot) for r in rows}


def test_stage_and_preview_jobs(spark, small):
    staged = A.score_by_stage(spark, small, stage=" staging ").collect()
    assert {r.model_version for r in staged} == {4} and all(len(r.generated_summary.split()) <= 30 for r in staged)
    with pytest.raises(Exception):
        A.score_by_stage(spark, small, stage="none such")
    assert A.any_n_articles(spark, small, 4).count() == 4


def test_document_jobs_keep_every_row_and_column(spark, small):
    documents = read_table(spark, small, "documents")
    given = {r.doc_id: r for r in documents.collect()}
    topics = P.classify_documents(spark, small).collect()
    assert len(topics) == len(given)
    assert all(r[c] == given[r.doc_id][c] for r in topics for c in documents.columns)
    assert all(0 <= r.health_wellness <= 1 for r in topics if r.text is not None)
    summaries = A.summarize_documents(spark, small).collect()
    assert {r.doc_id for r in summaries} == {i for i, r in given.items() if r.text and r.text.split()}
    assert all(r.generated_summary and len(r.generated_summary.split()) <= 40 for r in summaries)


def test_topic_scores_are_appended_once(spark, small):
    from textscore.plans import heads as H

    target = scratch_path(spark, "topic-scores")
    added = H.append_new_topic_scores(spark, small, target).count()
    assert added == H.head_topic_scores(spark, small).where("health_wellness is not null").count() > 0
    assert H.append_new_topic_scores(spark, small, target).count() == 0
    assert spark.read.parquet(target).count() == added
