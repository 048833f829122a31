"""The stored corpus: the same however the feed is cut, and read without shuffling documents."""

import os
import random
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from textscore.functions.text import is_valid_text
from textscore.operators.dedupe import latest_article_versions
from textscore.operators.registry import resolve_version
from textscore.operators.results import new_summaries, run_time
from textscore.session import scratch_path
from textscore.sources import read_table
from textscore.streaming import corpus as C


def write_part(rows, folder, name):
    rows.toPandas().to_parquet(os.path.join(folder, f"{name}.parquet"), coerce_timestamps="us")


def same_rows(a, b):
    return a.count() == b.count() and a.exceptAll(b).count() == 0


def test_any_division_of_the_feed_gives_the_same_corpus(spark, odd):
    articles = read_table(spark, odd, "articles")
    expected = latest_article_versions(articles.where(is_valid_text("document")))
    feed, corpus = tempfile.mkdtemp(prefix="feed-"), scratch_path(spark, "corpus")
    parts = [articles.where(F.pmod(F.hash("article_id", "version", "ingested_at"), F.lit(3)) == i) for i in range(3)]
    for i in random.Random(1).sample(range(3), 3):
        write_part(parts[i], feed, i)
        C.refresh_corpus(spark, feed, corpus, file_glob=None, buckets=4)
    stored = C.read_corpus_table(spark, corpus)
    assert stored.columns == articles.columns and same_rows(stored, expected)
    assert same_rows(C.invalid_articles(spark, corpus), articles.where(~F.coalesce(is_valid_text("document"), F.lit(False))))
    C.refresh_corpus(spark, feed, corpus, file_glob=None, buckets=4)
    assert same_rows(C.read_corpus_table(spark, corpus), expected)


def test_a_refresh_that_stops_is_done_again(spark, small, monkeypatch):
    corpus = scratch_path(spark, "corpus")
    expected = latest_article_versions(read_table(spark, small, "articles").where(is_valid_text("document")))

    def stops(path):
        raise OSError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(C, "_table_name", stops)
        with pytest.raises(Exception, match="stopped"):
            C.refresh_corpus(spark, small, corpus)
    with pytest.raises(ValueError):
        C.read_corpus_table(spark, corpus)
    C.refresh_corpus(spark, small, corpus)
    assert same_rows(C.read_corpus_table(spark, corpus), expected)
    assert C.invalid_articles(spark, corpus).count() == read_table(spark, small, "articles").where(~F.coalesce(is_valid_text("document"), F.lit(False))).count()


def shuffled_scans(df, location):
    """Scans below `location` in the physical plan that have an exchange above them."""
    above, found = [], []
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        depth = len(re.match(r"[\s:+\-*()\d]*", line).group())
        above = [(d, text) for d, text in above if d < depth] + [(depth, line)]
        if "FileScan" in line and location in line:
            found.append(any("Exchange" in text for _, text in above))
    return found


def test_documents_are_not_shuffled_to_find_new_ones(spark, small, monkeypatch):
    corpus = scratch_path(spark, "corpus")
    C.refresh_corpus(spark, small, corpus, buckets=4)
    results, version = read_table(spark, small, "summary_results"), resolve_version(read_table(spark, small, "registry_versions"), "news_summarizer", stage="production")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        stored = new_summaries(C.read_corpus_table(spark, corpus), results, version, run_time())
        assert shuffled_scans(stored, "corpus-") == [False]
        assert shuffled_scans(new_summaries(read_table(spark, small, "articles"), results, version, run_time()), "articles") == [True]
        refreshed = C._latest(C.read_corpus_table(spark, corpus), read_table(spark, small, "articles"), 4)
        assert shuffled_scans(refreshed, "corpus-") == [False]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert stored.count() > 0


def test_a_feed_table_may_be_a_folder_of_files(spark, small):
    folder, corpus = tempfile.mkdtemp(prefix="tables-"), scratch_path(spark, "corpus")
    articles = read_table(spark, small, "articles")
    articles.repartition(3).write.parquet(f"{folder}/articles.parquet")
    C.refresh_corpus(spark, folder, corpus)
    assert same_rows(C.read_corpus_table(spark, corpus), latest_article_versions(articles.where(is_valid_text("document"))))
