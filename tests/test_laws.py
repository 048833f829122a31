"""Laws of jobs without exact reference SQL, checked against exact values from the tables."""

import math
from collections import defaultdict

from pyspark.sql import functions as F

from textscore.functions.text import word_count
from textscore.operators.head import TOPIC_COLUMNS
from textscore.plans import articles as A
from textscore.plans import posts as P


def test_length_quantiles_within_rank_bound(spark, medium):
    cur = A._current(spark, medium).select("source", word_count("document").alias("w")).collect()
    groups = defaultdict(list)
    for r in cur:
        groups[r.source].append(r.w)
    got = {r.source: r for r in A.approx_article_length_quantiles(spark, medium).collect()}
    assert set(got) == set(groups)
    for src, lengths in groups.items():
        n = len(lengths)
        assert got[src].n == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = got[src][col]
            assert v in lengths
            smaller = sum(1 for x in lengths if x < v)
            no_larger = sum(1 for x in lengths if x <= v)
            assert smaller <= q * n + 0.01 * n and no_larger >= q * n - 0.01 * n


def test_daily_active_accounts_within_five_percent(spark, medium):
    posts = P._posts(spark, medium)
    exact = {
        r.day: (r.n, r.a)
        for r in posts.groupBy(F.to_date("created_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("account").alias("a"))
        .collect()
    }
    for r in P.approx_daily_active_accounts(spark, medium).collect():
        n, a = exact[r.day]
        assert r.n_rows == n and 1 <= r.active_accounts <= n
        assert abs(r.active_accounts - a) <= 0.05 * a


def test_distinct_tokens_within_five_percent(spark, medium):
    tokens = P._tokens(spark, medium)
    exact = {
        r.lang: (r.p, r.d)
        for r in tokens.select("post_id", "lang", F.explode_outer("tokens").alias("t"))
        .groupBy("lang")
        .agg(F.count_distinct("post_id").alias("p"), F.count_distinct("t").alias("d"))
        .collect()
    }
    for r in P.approx_distinct_tokens_by_lang(spark, medium).collect():
        p, d = exact[r.lang]
        assert r.n_posts == p and abs(r.distinct_tokens - d) <= 0.05 * d


def test_topic_scores_bounds_and_equal_texts(spark, small):
    scores = P.classify_post_topics(spark, small)
    first = P.dedupe_post_deliveries_job(spark, small)
    assert scores.count() == first.count() == scores.select("post_id").distinct().count()
    joined = scores.join(P.normalize_posts(spark, small).dropDuplicates(["post_id"]), "post_id")
    rows = joined.collect()
    by_text = {}
    for r in rows:
        vals = tuple(r[c] for c in TOPIC_COLUMNS)
        if vals[0] is None:
            continue
        assert all(0.4576 <= v <= 0.6988 for v in vals)
        if r.normalized in by_text:
            assert all(math.isclose(a, b, rel_tol=1e-12) for a, b in zip(by_text[r.normalized], vals))
        by_text[r.normalized] = vals
    assert scores.where(F.col("model_version") != 1).count() == 0


def test_staging_comparison_lengths(spark, medium):
    rows = A.staging_comparison(spark, medium).select(
        word_count("production_summary").alias("p"), word_count("staging_summary").alias("s"), "identical"
    ).collect()
    assert rows and all(1 <= r.p <= 50 and 1 <= r.s <= 30 for r in rows)


def test_split_log_parameters(spark, small):
    import tempfile

    log = tempfile.mkdtemp(prefix="log-") + "/predictions"
    rows = A.summarize_split_and_log(spark, small, log_path=log, seed=3).collect()
    runs = spark.read.parquet(log + "_runs").collect()
    assert [r.run_id for r in runs] == [rows[0].run_id] and runs[0].params["do_sample"] == "true"
    assert spark.read.parquet(log).select("run_id").distinct().count() == 1
    assert len(rows) == 10 and len({r.run_id for r in rows}) == 1
    assert all(r.prompt == "" and 1 <= len(r.output.split()) <= 40 for r in rows)
    assert rows[0].params == {
        "hf_model_name": "seq2seq-compact", "min_length": "20", "max_length": "40", "truncation": "true", "do_sample": "true"
    }
    again = {r.article_id: r.output for r in A.summarize_split_and_log(spark, small, seed=3).collect()}
    assert again == {r.article_id: r.output for r in rows}


def test_log_predictions_parameters(spark, small):
    rows = A.log_predictions(spark, small).collect()
    assert rows and all(r.params["max_length"] == "50" and r.params["do_sample"] == "false" for r in rows)


def test_days_are_utc_in_any_session_time_zone(spark, small):
    utc = sorted(map(tuple, P.late_arrival_report(spark, small).collect()))
    daily = sorted(map(tuple, P.approx_daily_active_accounts(spark, small).collect()))
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert sorted(map(tuple, P.late_arrival_report(spark, small).collect())) == utc
        assert sorted(map(tuple, P.approx_daily_active_accounts(spark, small).collect())) == daily
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
