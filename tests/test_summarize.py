"""The summariser column: lengths, determinism, seeded sampling."""

import pytest

from textscore.functions.text import word_count
from textscore.operators.models import ExtractiveSummarizer, GenerationConfig, InputTooLong, summarize_column
from textscore.plans import articles as A


def test_summary_length_bounds_and_whole_short_docs():
    cfg = GenerationConfig(min_length=5, max_length=8)
    m = ExtractiveSummarizer(cfg)
    assert m.summarize_one("one two three.") == "one two three."
    long = "Alpha beta gamma. Beta beta delta epsilon. Zeta eta theta iota kappa lambda mu nu."
    out = m.summarize_one(long)
    assert 1 <= len(out.split()) <= 8
    assert m.summarize_one(None) is None and m.summarize_one(" \t") is None


def test_truncation_off_rejects_long_input():
    m = ExtractiveSummarizer(GenerationConfig(truncation=False, max_input_words=3))
    with pytest.raises(InputTooLong):
        m.summarize_one("a b c d")


def test_sampling_needs_seed():
    with pytest.raises(ValueError):
        GenerationConfig(do_sample=True)


def test_articles_summaries(spark, small):
    out = A.summarize_articles(spark, small)
    rows = out.select("article_id", "generated_summary", word_count("generated_summary").alias("w")).collect()
    assert rows and all(r.generated_summary and 1 <= r.w <= 40 for r in rows)
    assert len({r.article_id for r in rows}) == len(rows)


def test_sampled_is_reproducible_under_repartitioning(spark, small):
    a = {r.article_id: r.generated_summary for r in A.summarize_sampled(spark, small, seed=5).collect()}
    arts = A._articles(spark, small).repartition(5)
    from textscore.operators import summarize as SM

    b = {r.article_id: r.generated_summary for r in SM.summarize_sampled(arts, 5).collect()}
    assert a == b


def test_equal_texts_get_equal_summaries(spark):
    # Made-up documents: two equal texts under different keys.
    text = "Rain fell on the town. The town was quiet. Rain and wind came back at night to the town."
    df = spark.createDataFrame([(1, text), (2, text), (3, "Short one.")], "k long, t string")
    cfg = GenerationConfig(min_length=5, max_length=12)
    out = {r.k: r.s for r in df.select("k", summarize_column("t", cfg).alias("s")).collect()}
    assert out[1] == out[2] and out[3] == "Short one."


def test_sql_function_matches_dataframe(spark, small):
    sql = {r.article_id: r.generated_summary for r in A.sql_summary_function(spark, small).collect()}
    prod = {r.article_id: r.generated_summary for r in A.score_production_articles(spark, small).collect()}
    assert all(sql[k] == v for k, v in prod.items())
    assert all(v is None for k, v in sql.items() if k not in prod)
