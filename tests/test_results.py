"""Result-table jobs: appends are idempotent, snapshots are new tables."""

import os
import tempfile

from pyspark.sql import functions as F

from textscore.operators import results as RS
from textscore.operators.registry import NoSuchModelVersion, resolve_version
from textscore.sources import read_table


def _copy_results(spark, root):
    path = tempfile.mkdtemp(prefix="results-") + "/t"
    read_table(spark, root, "summary_results").write.parquet(path)
    return path


def test_append_is_idempotent(spark, small):
    arts, reg = read_table(spark, small, "articles"), read_table(spark, small, "registry_versions")
    target = _copy_results(spark, small)
    before = spark.read.parquet(target).count()
    first = RS.append_new_summaries_job(spark, arts, target, reg)
    n1 = first.count()
    assert n1 > 0 and spark.read.parquet(target).count() == before + n1
    assert first.where(F.col("generated_summary").isNull()).count() == 0
    second = RS.append_new_summaries_job(spark, arts, target, reg)
    assert second.count() == 0
    assert spark.read.parquet(target).count() == before + n1


def test_rescore_selects_only_older_results(spark, small):
    arts, reg = read_table(spark, small, "articles"), read_table(spark, small, "registry_versions")
    target = _copy_results(spark, small)
    rows = RS.rescore_after_promotion_job(spark, arts, target, reg).collect()
    assert all(r.previous_version != 3 and r.model_version == 3 for r in rows)
    assert RS.rescore_after_promotion_job(spark, arts, target, reg).count() == 0


def test_upsert_snapshot_one_row_per_key(spark, small):
    arts, reg = read_table(spark, small, "articles"), read_table(spark, small, "registry_versions")
    res = read_table(spark, small, "summary_results")
    out = tempfile.mkdtemp(prefix="snap-") + "/s"
    snap = RS.upsert_rescored_summaries_job(spark, arts, res, reg, out)
    assert snap.count() == snap.select("article_id", "model_version").distinct().count()
    old_keys = res.select("article_id", "model_version").distinct()
    assert old_keys.join(snap, ["article_id", "model_version"], "left_anti").count() == 0


def test_stage_resolution(spark, small):
    reg = read_table(spark, small, "registry_versions")
    assert resolve_version(reg, "news_summarizer", stage="Production").version == 3
    assert resolve_version(reg, "news_summarizer", stage=" staging ").version == 4
    assert resolve_version(reg, "news_summarizer", version=4).version == 4
    import pytest

    with pytest.raises(NoSuchModelVersion):
        resolve_version(reg, "news_summarizer", stage="canary")


def test_signature_check(spark):
    import pytest
    from pyspark.sql import types as T

    from textscore.sources.tables import SchemaMismatch, require_schema, schema_violations

    df = spark.createDataFrame([(1, 2)], "doc_id long, text int")
    sig = T.StructType([T.StructField("text", T.StringType()), T.StructField("lang", T.StringType())])
    assert schema_violations(df, sig) == ["column text is int, expected string", "missing column lang"]
    with pytest.raises(SchemaMismatch):
        require_schema(df, sig)


def test_partitioned_corpus_split_is_pruned(spark, small):
    from textscore.sources.tables import corpus_split_scan, read_corpus, write_corpus

    path = tempfile.mkdtemp(prefix="corpus-") + "/c"
    arts = read_table(spark, small, "articles")
    write_corpus(arts, path)
    scanned = corpus_split_scan(read_corpus(spark, path), "1.2.0", "train")
    plan = scanned._jdf.queryExecution().executedPlan().toString()
    import re

    partition_filters = re.findall(r"PartitionFilters: \[([^\]]*)\]", plan)[0]
    assert "= 1.2.0" in partition_filters and "= train" in partition_filters
    assert "PushedFilters: []" in plan
    flat = corpus_split_scan(arts, "1.2.0", "train")
    key = ["article_id", "ingested_at"]
    assert sorted(map(tuple, scanned.select(*key).collect())) == sorted(map(tuple, flat.select(*key).collect()))
    assert scanned.columns == arts.columns


def test_upsert_selection_rules(spark, small):
    import datetime as dt

    from textscore.operators.registry import resolve_version

    reg = read_table(spark, small, "registry_versions")
    v = resolve_version(reg, "news_summarizer", stage="production").version
    t0 = dt.datetime(2026, 1, 1)
    doc = "The council met today. The budget passed after a long debate in the council. Rain is expected."
    # Made-up articles: 1 scored and fresh, 2 re-ingested after scoring, 3 scored with a null summary,
    # 4 never scored, 5 only scored by an older version, 6 has a blank current document.
    arts = [
        (i, "1.2.0", "train", "s", t0, t0 + dt.timedelta(days=d), text, "ref")
        for i, d, text in [(1, 0, doc), (2, 5, doc), (3, 0, doc), (4, 0, doc), (5, 0, doc), (6, 0, "  ")]
    ]
    articles = spark.createDataFrame(arts, read_table(spark, small, "articles").schema)
    res = [
        (1, v, "old one", t0 + dt.timedelta(days=1)),
        (1, v, "older one", t0),
        (2, v, "old two", t0 + dt.timedelta(days=1)),
        (3, v, None, t0 + dt.timedelta(days=1)),
        (3, v, "stale three", t0),
        (5, v - 1, "previous five", t0 + dt.timedelta(days=1)),
        (6, v, None, t0 + dt.timedelta(days=1)),
    ]
    results = spark.createDataFrame(res, read_table(spark, small, "summary_results").schema)
    when = dt.datetime(2027, 1, 1)
    snap = {(r.article_id, r.model_version): r for r in RS.upsert_snapshot(articles, results, resolve_version(reg, "news_summarizer", version=v), when).collect()}
    assert set(snap) == {(1, v), (2, v), (3, v), (4, v), (5, v), (5, v - 1), (6, v)}
    assert snap[(1, v)].generated_summary == "old one"
    rescored = {k[0] for k, r in snap.items() if r.scored_at == when}
    assert rescored == {2, 3, 4, 5}
    assert snap[(6, v)].generated_summary is None and snap[(5, v - 1)].generated_summary == "previous five"
    assert all(snap[(i, v)].generated_summary for i in (2, 3, 4, 5))


def test_table_scan_formats_give_the_same_scores(spark, small):
    from textscore.operators.summarize import summarize_table
    from textscore.sources.tables import DOCUMENTS, table_scan

    docs = read_table(spark, small, "documents")
    base = {r.doc_id: r.generated_summary for r in summarize_table(docs, "doc_id", "text").collect()}
    for fmt in ("orc", "json"):
        path = tempfile.mkdtemp(prefix=f"docs-{fmt}-") + "/d"
        docs.write.format(fmt).save(path)
        other = table_scan(spark, path, fmt=fmt, schema=DOCUMENTS)
        got = {r.doc_id: r.generated_summary for r in summarize_table(other, "doc_id", "text", scan_input=True).collect()}
        assert got == base


def test_stage_matching_on_made_up_registry(spark):
    import datetime as dt

    from textscore.operators.registry import resolve_model_versions

    t = dt.datetime(2026, 1, 1)
    # Made-up registry rows with inconsistent stage spellings.
    rows = [
        ("m", 1, " Production\t", "r1", "b", 1, 10, True, False, t),
        ("m", 2, "PRODUCTION", "r2", "b", 2, 20, True, False, t),
        ("m", 3, "None", "r3", "b", 3, 30, True, False, t),
        ("m", 4, None, "r4", "b", 4, 40, True, False, t),
        ("m", 5, " staging", "r5", "b", None, 50, False, True, t),
        ("n", 1, "archived", "r6", "b", 1, 10, True, False, t),
    ]
    reg = spark.createDataFrame(rows, read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "registry_versions").schema)
    got = {(r.model_name, r.requested_stage): (r.version, r.max_length, r.min_length) for r in resolve_model_versions(reg).collect()}
    assert got == {("m", "Production"): (2, 20, 2), ("m", "Staging"): (5, 50, None)}


def test_run_time_is_right_in_any_time_zone(spark, monkeypatch):
    import time

    monkeypatch.setenv("TZ", "America/Los_Angeles")
    time.tzset()
    try:
        now = RS.run_time()
        row = spark.createDataFrame([(now,)], "t timestamp").select(F.unix_micros("t").alias("stored"), F.unix_micros(F.lit(now)).alias("literal")).first()
    finally:
        monkeypatch.undo()
        time.tzset()
    assert abs(row.stored / 1e6 - time.time()) < 60 and row.literal == row.stored


def test_moved_table_survives_a_broken_copy(spark, small):
    import pytest
    from collections import Counter

    from textscore.session import path_exists, scratch_path

    res, arts, reg = (read_table(spark, small, t) for t in ("summary_results", "articles", "registry_versions"))
    target = scratch_path(spark, "moved")
    with pytest.raises(Exception):
        RS.move_summary_table_job(spark, res, arts, reg, target, "no-such-format")
    # A run that stops while copying: one task fails after others have written rows.
    last = res.agg(F.max("article_id")).first()[0]
    stops = F.when(F.col("article_id") == last, F.raise_error(F.lit("stopped")).cast("string")).otherwise(F.col("generated_summary"))
    broken = res.orderBy("article_id").withColumn("generated_summary", stops)
    with pytest.raises(Exception):
        RS.move_summary_table_job(spark, broken, arts, reg, target, "orc")
    assert not path_exists(spark, target)
    moved = RS.move_summary_table_job(spark, res, arts, reg, target, "orc")
    assert moved.schema == res.schema
    new = RS.new_summaries(arts, res, resolve_version(reg, "news_summarizer", stage="production"), RS.run_time())
    rows, given = Counter(map(tuple, moved.collect())), Counter(map(tuple, res.collect()))
    added = rows - given
    assert not given - rows and sorted(r[0] for r in added.elements()) == sorted(r.article_id for r in new.collect())
    again = RS.move_summary_table_job(spark, res, arts, reg, target, "orc")
    assert again.count() == sum(rows.values())
    snapshot = RS.upsert_rescored_summaries_job(spark, arts, again, reg, scratch_path(spark, "snapshot"), "orc")
    assert snapshot.count() == again.select("article_id", "model_version").distinct().count()
