"""Plan shape: models run once per row, filters reach the scan, text rules stay in the JVM."""

from textscore.plans import articles as A
from textscore.plans import posts as P


def _physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_summariser_runs_once_and_filters_reach_scan(spark, small):
    plan = _physical(A.summarize_articles(spark, small))
    assert plan.count("ArrowEvalPython") == 1
    assert "PushedFilters: [IsNotNull(version), EqualTo(version,1.2.0)" in plan


def test_filter_after_scoring_does_not_rerun_model(spark, small):
    scored = A.summarize_articles(spark, small)
    plan = _physical(scored.where(scored["generated_summary"].contains("the")))
    assert plan.count("ArrowEvalPython") == 1


def test_normalisation_plan_has_no_python(spark, small):
    plan = _physical(P.normalize_posts(spark, small))
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, small):
    plan = _physical(A.truncation_exposure(spark, small))
    assert "ReadSchema: struct<article_id:bigint,version:string,source:string,document:string>" in plan


def test_spread_scan_only_spreads_small_scans(spark):
    from textscore.operators.summarize import spread_scan

    many = spark.range(100).repartition(8)
    assert spread_scan(many, partitions=4) is many
    one = spark.range(100).coalesce(1)
    spread = spread_scan(one, partitions=4)
    assert spread.rdd.getNumPartitions() == 4
    assert sorted(r.id for r in spread.collect()) == list(range(100))
