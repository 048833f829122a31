"""Result tables: scoring jobs that write, append, upsert and log.

Parquet has no transactions, so the jobs follow two rules:

* new rows are first written to a staging folder (below the shared
  checkpoint folder) and only then appended to the target.  The rows a job
  reports are read back from its staging folder, so the report never
  changes when the target grows, and an interrupted append can be redone
  from the staged rows;
* a merge writes a complete new snapshot to a new location and never
  overwrites its input in place.

Jobs assume one writer per target table.  "Already done" is always decided by
an anti join on the target's key, so running a job twice appends nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textscore.functions.text import is_valid_text
from textscore.operators.dedupe import ARTICLE_COLUMNS, current_articles, dedupe_post_deliveries
from textscore.operators.head import TOPIC_COLUMNS, head_topic_scores
from textscore.operators.models import ExtractiveSummarizerSpec, GenerationConfig, summarize_column
from textscore.operators.registry import SUMMARIZER, TOPIC_SCORER, ModelVersion, resolve_version
from textscore.operators.reports import valid_state
from textscore.operators.summarize import config_for, summarize_table
from textscore.operators.lexicon import emoji_names
from textscore.operators.topics import TopicModelSpec, encode_posts, score_texts
from textscore.session import cut_lineage, path_exists, rename_folder, scratch_path
from textscore.sources.tables import ARTICLES, SUMMARY_RESULTS, read_if_written, require_schema

RESULT_COLUMNS = ["article_id", "model_version", "generated_summary", "scored_at"]


def run_time() -> dt.datetime:
    """The run's timestamp, shared by every row it writes.

    It carries its time zone, so that the driver's own one doesn't matter.
    """
    return dt.datetime.now(dt.timezone.utc)


def stage(df: DataFrame, fmt: str = "parquet") -> DataFrame:
    """Materialise `df` in a new staging folder and read it back."""
    spark = df.sparkSession
    path = scratch_path(spark, "stage")
    df.write.format(fmt).mode("overwrite").save(path)
    return spark.read.format(fmt).load(path)


def stage_then_append(df: DataFrame, target: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> DataFrame:
    """Write `df` to a staging folder, append it to `target`, return the staged rows."""
    staged = stage(df, fmt)
    writer = staged.write.format(fmt).mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(target)
    return staged


# ------------------------------------------------------------- batch scoring


def score_production_articles_job(
    spark: SparkSession,
    input_path: str,
    registry: DataFrame,
    output_path: str,
    quarantine_path: str,
    fmt: str = "parquet",
    version_label: str = "1.2.0",
    summarizer=ExtractiveSummarizerSpec,
) -> DataFrame:
    """Score every current article with the production summariser and write the table.

    Resolves the production version first (fails before reading or writing
    anything if the stage is empty), quarantines rows with null or blank
    documents, and writes one row per article_id with model_version and
    generated_summary.
    """
    version = resolve_version(registry, SUMMARIZER, stage="production")
    articles = spark.read.format(fmt).schema(ARTICLES).load(input_path)
    # Invalid documents are found row by row; no grouping (and no shuffle) is needed for them.
    current_rows = articles.where(F.col("version") == version_label)
    invalid = current_rows.where(~F.coalesce(is_valid_text("document"), F.lit(False)))
    reason = F.when(F.col("document").isNull(), F.lit("null_document")).otherwise(F.lit("blank_document"))
    invalid.withColumn("reason", reason).write.format(fmt).mode("overwrite").save(quarantine_path)
    current = current_articles(articles, version_label)
    scored = summarize_table(current, "article_id", "document", config_for(version), summarizer=summarizer)
    out = scored.select(*ARTICLE_COLUMNS, F.lit(version.version).alias("model_version"), "generated_summary")
    out.write.format(fmt).mode("overwrite").save(output_path)
    return spark.read.format(fmt).load(output_path)


def read_results(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """A summary result table in any format; those that don't store types are read with the declared ones."""
    reader = spark.read.format(fmt)
    return (reader.schema(SUMMARY_RESULTS) if fmt in ("csv", "json", "xml") else reader).load(path)


def summarize_with_own_model_job(articles: DataFrame, summarizer, model_name: str, config: GenerationConfig, output_path: str, fmt: str = "parquet") -> DataFrame:
    """Summarise every current article with a caller's model and write the scored table: all article columns, model_name, generated_summary."""
    scored = summarize_table(current_articles(articles), "article_id", "document", config, summarizer=summarizer)
    out = scored.select(*ARTICLE_COLUMNS, F.lit(model_name).alias("model_name"), "generated_summary")
    out.write.format(fmt).mode("errorifexists").save(output_path)
    return articles.sparkSession.read.format(fmt).load(output_path)


def move_summary_table_job(spark: SparkSession, results: DataFrame, articles: DataFrame, registry: DataFrame, target: str, fmt: str, summarizer=ExtractiveSummarizerSpec) -> DataFrame:
    """Copy the summary result table to `target` in format `fmt`, once, and append missing summaries there.

    The copy gets its name only when it is complete.  If a run stops halfway,
    the next one starts a new copy, and never takes the broken one for the
    table.  A format that can't hold the table fails before anything is scored.
    Later updates work on the target too: `upsert_rescored_summaries_job` takes
    the same format.
    """
    trial = scratch_path(spark, "format-trial")
    results.limit(1).write.format(fmt).save(trial)
    require_schema(read_results(spark, trial, fmt), SUMMARY_RESULTS)
    if not path_exists(spark, target):
        copy = f"{target.rstrip('/')}-incomplete-{uuid.uuid4().hex[:12]}"
        results.write.format(fmt).save(copy)
        rename_folder(spark, copy, target)
    append_new_summaries_job(spark, articles, target, registry, fmt, summarizer)
    return read_results(spark, target, fmt)


def new_summaries(articles: DataFrame, results: DataFrame, version: ModelVersion, scored_at: dt.datetime, summarizer=ExtractiveSummarizerSpec) -> DataFrame:
    """Current articles lacking a usable result under `version`, scored now."""
    done = results.where((F.col("model_version") == version.version) & F.col("generated_summary").isNotNull()).select("article_id")
    todo = current_articles(articles).select("article_id", "document").join(done, "article_id", "left_anti")
    scored = summarize_table(todo, "article_id", "document", config_for(version), summarizer=summarizer)
    return scored.select(
        "article_id",
        F.lit(version.version).alias("model_version"),
        "generated_summary",
        F.lit(scored_at).cast("timestamp").alias("scored_at"),
    )


def append_new_summaries_job(spark: SparkSession, articles: DataFrame, results_path: str, registry: DataFrame, fmt: str = "parquet", summarizer=ExtractiveSummarizerSpec) -> DataFrame:
    """Append summaries for current articles without a usable production result."""
    version = resolve_version(registry, SUMMARIZER, stage="production")
    results = read_results(spark, results_path, fmt)
    rows = new_summaries(articles, results, version, run_time(), summarizer)
    return stage_then_append(rows, results_path, fmt)


def rescore_candidates(articles: DataFrame, results: DataFrame, version: int) -> DataFrame:
    """(article_id, previous_version) for articles scored only by other versions."""
    usable = results.where(F.col("generated_summary").isNotNull())
    per_article = usable.groupBy("article_id").agg(
        F.max(F.when(F.col("model_version") != version, F.col("model_version"))).alias("previous_version"),
        F.count_if(F.col("model_version") == version).alias("_current"),
    )
    selected = per_article.where(F.col("previous_version").isNotNull() & (F.col("_current") == 0))
    current = current_articles(articles).select("article_id", "document")
    return current.join(selected.select("article_id", "previous_version"), "article_id")


def rescore_after_promotion_job(spark: SparkSession, articles: DataFrame, results_path: str, registry: DataFrame, fmt: str = "parquet", summarizer=ExtractiveSummarizerSpec) -> DataFrame:
    """Rescore articles whose only results come from older versions; append them."""
    version = resolve_version(registry, SUMMARIZER, stage="production")
    results = spark.read.format(fmt).load(results_path)
    cand = rescore_candidates(articles, results, version.version)
    scored = summarize_table(cand, "article_id", "document", config_for(version), summarizer=summarizer)
    rows = scored.select(
        "article_id",
        "previous_version",
        F.lit(version.version).alias("model_version"),
        "generated_summary",
        F.lit(run_time()).cast("timestamp").alias("scored_at"),
    )
    staged = stage(rows, fmt)
    staged.select(*RESULT_COLUMNS).write.format(fmt).mode("append").save(results_path)
    return staged.select("article_id", "previous_version", "model_version", "generated_summary")


def kept_results(results: DataFrame) -> DataFrame:
    """Per (article_id, model_version): latest scored_at, then a non-null summary, then the smallest.

    A `min` over (-scored_at, summary is null, summary) expresses that order,
    so repeated result rows are combined map-side instead of being ranked in
    one window task per key.
    """
    order = F.struct(
        (-F.unix_micros("scored_at")).alias("a"),
        F.col("generated_summary").isNull().alias("b"),
        F.col("generated_summary").alias("c"),
        F.col("scored_at").alias("d"),
    )
    kept = results.groupBy("article_id", "model_version").agg(F.min(order).alias("_k"))
    return kept.select(
        "article_id", "model_version", F.col("_k.c").alias("generated_summary"), F.col("_k.d").alias("scored_at")
    )


def upsert_snapshot(articles: DataFrame, results: DataFrame, version: ModelVersion, scored_at: dt.datetime, summarizer=ExtractiveSummarizerSpec) -> DataFrame:
    """New result snapshot: stale or missing production results rescored, the rest unchanged."""
    kept = kept_results(results)
    prod = kept.where(F.col("model_version") == version.version).select(
        "article_id", F.col("generated_summary").alias("_old"), F.col("scored_at").alias("_old_at")
    )
    latest_ingest = articles.groupBy("article_id").agg(F.max("ingested_at").alias("_ingested"))
    current = current_articles(articles).select("article_id", "document").join(latest_ingest, "article_id")
    joined = current.join(prod, "article_id", "left")
    stale = F.col("_old_at").isNull() | F.col("_old").isNull() | (F.col("_ingested") > F.col("_old_at"))
    # Written once: it is scored, and its old results are dropped.
    todo = cut_lineage(joined.where(stale).select("article_id", "document"), "stale-articles")
    rescored = summarize_table(todo, "article_id", "document", config_for(version), summarizer=summarizer).select(
        "article_id",
        F.lit(version.version).alias("model_version"),
        "generated_summary",
        F.lit(scored_at).cast("timestamp").alias("scored_at"),
    )
    replaced = todo.select("article_id", F.lit(version.version).alias("model_version"))
    untouched = kept.join(replaced, ["article_id", "model_version"], "left_anti").select(*RESULT_COLUMNS)
    return untouched.unionByName(rescored)


def upsert_rescored_summaries_job(spark: SparkSession, articles: DataFrame, results: DataFrame, registry: DataFrame, output_path: str, fmt: str = "parquet", summarizer=ExtractiveSummarizerSpec) -> DataFrame:
    """Write the merged snapshot to `output_path`, a new location."""
    version = resolve_version(registry, SUMMARIZER, stage="production")
    snapshot = upsert_snapshot(articles, results, version, run_time(), summarizer)
    snapshot.write.format(fmt).mode("errorifexists").save(output_path)
    return spark.read.format(fmt).load(output_path)


# ----------------------------------------------------------- prediction log


def params_map(config: GenerationConfig):
    """The five generation parameters as a MAP<STRING,STRING> literal."""
    params = config.as_params()
    return F.create_map(*[x for k in params for x in (F.lit(k), F.lit(params[k]))])


def prediction_log_rows(results: DataFrame, articles: DataFrame, version: ModelVersion, run_id: str) -> DataFrame:
    """Prediction log rows for one version from the result table."""
    pairs = (
        results.where((F.col("model_version") == version.version) & F.col("generated_summary").isNotNull())
        .select("article_id", F.col("generated_summary").alias("output"))
        .distinct()
    )
    docs = current_articles(articles, valid_only=False).select("article_id", F.col("document").alias("input"))
    cfg = config_for(version)
    return pairs.join(docs, "article_id").select(
        F.lit(run_id).alias("run_id"), "article_id", "input", "output", F.lit("").alias("prompt"), params_map(cfg).alias("params")
    )


def record_run(spark: SparkSession, log_path: str, run_id: str, config: GenerationConfig) -> None:
    """Append the run's parameters, once per run, to the run table next to the prediction log."""
    row = [(run_id, config.as_params(), run_time())]
    schema = "run_id string, params map<string,string>, started_at timestamp"
    spark.createDataFrame(row, schema).write.mode("append").parquet(f"{log_path.rstrip('/')}_runs")


def log_predictions_job(results: DataFrame, articles: DataFrame, registry: DataFrame, log_path: str, model_version: int = 3) -> DataFrame:
    """Append the prediction log of one summariser version, recording the run's parameters."""
    version = resolve_version(registry, SUMMARIZER, version=model_version)
    run_id = uuid.uuid4().hex
    record_run(results.sparkSession, log_path, run_id, config_for(version))
    rows = prediction_log_rows(results, articles, version, run_id)
    return stage_then_append(rows, log_path, partition_by=["run_id"])


def first_n(articles: DataFrame, version: str = "1.2.0", split: str = "train", n: int = 10, valid_only: bool = False) -> DataFrame:
    """The n smallest article_ids of one split (a bounded top-n, not a full sort)."""
    rows = current_articles(articles.where(F.col("split") == split), version, valid_only=valid_only)
    return rows.orderBy("article_id").limit(n)


def summarize_split_and_log_job(
    articles: DataFrame,
    registry: DataFrame,
    log_path: str,
    seed: int,
    version: str = "1.2.0",
    split: str = "train",
    n: int = 10,
    model_name: str = SUMMARIZER,
    summarizer=ExtractiveSummarizerSpec,
) -> DataFrame:
    """Development run: summarise the first n valid articles of a split and log them."""
    # The base model of the newest registered version of this model.
    base = (
        registry.where(F.col("model_name") == model_name)
        .orderBy(F.col("version").desc())
        .select("base_model")
        .limit(1)
        .collect()
    )
    cfg = GenerationConfig(
        base_model=base[0]["base_model"] if base else "unknown",
        min_length=20,
        max_length=40,
        truncation=True,
        do_sample=True,
        seed=int(seed),
    )
    sample = first_n(articles, version, split, n, valid_only=True).select("article_id", "document")
    run_id = uuid.uuid4().hex
    record_run(articles.sparkSession, log_path, run_id, cfg)
    rows = sample.select(
        F.lit(run_id).alias("run_id"),
        "article_id",
        F.col("document").alias("input"),
        summarize_column("document", cfg, "article_id", summarizer).alias("output"),
        F.lit("").alias("prompt"),
        params_map(cfg).alias("params"),
    )
    return stage_then_append(rows, log_path, partition_by=["run_id"])


# --------------------------------------------------------------- topic scores


def posts_without_state(posts: DataFrame, states: DataFrame, encoder_version: int) -> DataFrame:
    """(post_id, text) of the distinct posts with text that lack a usable state under one encoder version."""
    usable = states.where((F.col("encoder_version") == encoder_version) & valid_state()).select("post_id")
    first = dedupe_post_deliveries(posts).where(is_valid_text("text")).select("post_id", "text")
    return first.join(usable, "post_id", "left_anti")


def fill_encoder_cache_job(posts: DataFrame, lexicon: DataFrame, registry: DataFrame, states: DataFrame, output_path: str, tokenizer=None, encoder=None) -> DataFrame:
    """Encode the posts that lack a usable state, and write the completed cache to `output_path`, a new location.

    Only missing states are computed.  A new state replaces an unusable one of
    the same post and version; all other rows are taken over as they are.
    Returns the new rows, read from the new cache: states take far more room
    than their texts, so they are written only once.
    """
    spark, time = posts.sparkSession, F.lit(run_time()).cast("timestamp")
    version = resolve_version(registry, TOPIC_SCORER, stage="production").version
    todo = cut_lineage(posts_without_state(posts, states, version), "posts-to-encode")
    new = encode_posts(todo, lexicon, tokenizer, encoder).select("post_id", F.lit(version).alias("encoder_version"), "state", time.alias("computed_at"))
    replaced = todo.select("post_id", F.lit(version).alias("encoder_version"))
    kept = states.join(replaced, ["post_id", "encoder_version"], "left_anti")
    kept.select(new.columns).unionByName(new).write.mode("errorifexists").parquet(output_path)
    return spark.read.parquet(output_path).where((F.col("encoder_version") == version) & (F.col("computed_at") == time))


def append_new_topic_scores_job(spark: SparkSession, states: DataFrame, head_weights: DataFrame, target_path: str) -> DataFrame:
    """Append head scores for valid cached states whose key the target lacks."""
    existing = read_if_written(spark, target_path)
    todo = states.where(valid_state())
    if existing is not None:
        todo = todo.join(existing.select("post_id", "encoder_version"), ["post_id", "encoder_version"], "left_anti")
    scores = head_topic_scores(todo, head_weights).select("post_id", "encoder_version", *TOPIC_COLUMNS)
    return stage_then_append(scores, target_path)


def latest_edits(edits: DataFrame) -> DataFrame:
    """(post_id, edited_at, text): each post's newest text; of equally new ones the smallest, nulls first."""
    order = F.struct((-F.unix_micros("edited_at")).alias("age"), "text", "edited_at")
    return edits.groupBy("post_id").agg(F.min(order).alias("_e")).select("post_id", "_e.edited_at", "_e.text")


def edited_since_scored(posts: DataFrame, edits: DataFrame, scored_edits: DataFrame | None) -> DataFrame:
    """The latest edits of known posts whose text isn't the one scored last: that of an earlier run, else the first delivery's."""
    first = dedupe_post_deliveries(posts).select("post_id", F.col("text").alias("_last"))
    if scored_edits is not None:
        again = latest_edits(scored_edits).select("post_id", F.struct("text").alias("_again"))
        last = F.when(F.col("_again").isNotNull(), F.col("_again.text")).otherwise(F.col("_last"))
        first = first.join(again, "post_id", "left").select("post_id", last.alias("_last"))
    changed = latest_edits(edits).join(first, "post_id").where(~F.col("text").eqNullSafe(F.col("_last")))
    return changed.select("post_id", "edited_at", "text")


def rescore_edited_posts_job(posts: DataFrame, edits: DataFrame, scores: DataFrame, lexicon: DataFrame, registry: DataFrame, model: TopicModelSpec, output_path: str, edits_path: str) -> DataFrame:
    """Score edited posts again; write the scores table with their new rows to `output_path`, a new location.

    The texts scored are added to `edits_path`, so that the next run knows them.
    They are added last: a run that stops before is done again in full.
    """
    spark = posts.sparkSession
    version = resolve_version(registry, TOPIC_SCORER, stage="production").version
    todo = edited_since_scored(posts, edits, read_if_written(spark, edits_path))
    new = score_texts(todo, "text", model, emoji_names(lexicon)).withColumn("model_version", F.lit(version))
    new = stage(new.select("post_id", "edited_at", "text", "model_version", *TOPIC_COLUMNS))
    kept = scores.join(new.select("post_id"), "post_id", "left_anti")
    kept.select(scores.columns).unionByName(new.select(scores.columns)).write.mode("errorifexists").parquet(output_path)
    new.select("post_id", "edited_at", "text").write.mode("append").parquet(edits_path)
    return new
