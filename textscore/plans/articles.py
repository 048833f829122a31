"""Jobs over the news corpus, the summariser registry and the summary results.

Jobs that summarise take `summarizer`, which turns a `GenerationConfig` into the
spec of the model to run (see `textscore.operators.models`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textscore.operators import dedupe as D
from textscore.operators import reports as R
from textscore.operators import results as RS
from textscore.operators import sketches as K
from textscore.operators import summarize as SM
from textscore.operators.metrics import unigram_overlap, unsupported_words, word_order_overlap
from textscore.operators.models import ExtractiveSummarizerSpec, GenerationConfig, LeadSummarizerSpec, model_udf
from textscore.operators.registry import SUMMARIZER, resolve_model_versions, resolve_version
from textscore.functions.text import word_count
from textscore.functions.time import utc_day
from textscore.session import scratch_path
from textscore.sources import corpus_split_scan as _split_scan
from textscore.sources import read_table, table_path
from textscore.streaming.corpus import read_corpus_table, refresh_corpus
from textscore import streaming as S

SAMPLE_SEED = 11
SQL_FUNCTION_NAME = "summarize"


def _articles(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "articles")


def _registry(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "registry_versions")


def _results(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "summary_results")


# ------------------------------------------------------------- scans


def corpus_split_scan(spark: SparkSession, root: str, version: str = "1.2.0", split: str = "train") -> DataFrame:
    """One split of one corpus version, every row and column unchanged (a training or evaluation source)."""
    return _split_scan(_articles(spark, root), version, split)


def first_n_articles(spark: SparkSession, root: str, version: str = "1.2.0", split: str = "train", n: int = 10) -> DataFrame:
    """The n smallest article_ids of one split of one version: a development sample."""
    return RS.first_n(_articles(spark, root), version, split, n).select("article_id", "document")


def any_n_articles(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Any n rows, to preview a table; which rows is deliberately left open."""
    return _articles(spark, root).limit(n)


def latest_article_versions(spark: SparkSession, root: str) -> DataFrame:
    """Each article once, from its newest corpus version: the current corpus snapshot."""
    return D.latest_article_versions(_articles(spark, root))


def quarantine_invalid_articles(spark: SparkSession, root: str, clean_path: str | None = None, quarantine_path: str | None = None) -> DataFrame:
    """Write clean rows and quarantined rows (with reasons) as two tables; return the quarantined."""
    clean, quarantined = D.quarantine_articles(_articles(spark, root))
    clean_path = clean_path or scratch_path(spark, "articles-clean")
    quarantine_path = quarantine_path or scratch_path(spark, "articles-quarantine")
    clean.write.mode("overwrite").parquet(clean_path)
    quarantined.write.mode("overwrite").parquet(quarantine_path)
    return spark.read.parquet(quarantine_path)


def refresh_article_corpus(spark: SparkSession, root: str, corpus: str | None = None) -> DataFrame:
    """Ingest job: fold newly arrived articles into a stored corpus that holds each article once, and return it."""
    corpus = corpus or scratch_path(spark, "article-corpus")
    refresh_corpus(spark, root, corpus)
    return read_corpus_table(spark, corpus)


def resolve_model_version(spark: SparkSession, root: str) -> DataFrame:
    """Highest registered version and its saved settings per model and requested stage."""
    return resolve_model_versions(_registry(spark, root))


# ------------------------------------------------------------ summaries


def summarize_articles(spark: SparkSession, root: str, summarizer=ExtractiveSummarizerSpec) -> DataFrame:
    """Summaries of every current article at fixed lengths, long inputs truncated."""
    return SM.summarize_articles(_articles(spark, root), summarizer=summarizer)


def summarize_sampled(spark: SparkSession, root: str, seed: int = SAMPLE_SEED, summarizer=ExtractiveSummarizerSpec) -> DataFrame:
    """Summaries with sampling on, reproducible from the seed and the article_id alone."""
    return SM.summarize_sampled(_articles(spark, root), seed, summarizer=summarizer)


def score_by_stage(spark: SparkSession, root: str, stage: str | None = "Staging", version: int | None = None, summarizer=ExtractiveSummarizerSpec) -> DataFrame:
    """Summaries of current articles with the version a stage names (or a pinned one) and its settings."""
    return SM.score_by_stage(_articles(spark, root), _registry(spark, root), stage=stage, version=version, seed=SAMPLE_SEED, summarizer=summarizer)


def staging_comparison(spark: SparkSession, root: str, summarizer=ExtractiveSummarizerSpec) -> DataFrame:
    """Production and staging summaries of the validation split side by side, before a promotion."""
    return SM.staging_comparison(_articles(spark, root), _registry(spark, root), seed=SAMPLE_SEED, summarizer=summarizer)


def summarize_documents(spark: SparkSession, root: str, summarizer=ExtractiveSummarizerSpec) -> DataFrame:
    """Every document of the shared document table with a generated summary appended."""
    docs = read_table(spark, root, "documents")
    return SM.summarize_table(docs, "doc_id", "text", scan_input=True, summarizer=summarizer)


def register_summary_function(spark: SparkSession, registry: DataFrame, name: str = SQL_FUNCTION_NAME, summarizer=ExtractiveSummarizerSpec):
    """Register the production summariser as a SQL function `name(string) -> string`.

    Null or blank input gives null; the version and its settings are resolved
    once, at registration.
    """
    version = resolve_version(registry, SUMMARIZER, stage="production")
    udf = model_udf(summarizer(SM.config_for(version)), T.StringType(), 1)
    spark.udf.register(name, udf)
    return version


def sql_summary_function(spark: SparkSession, root: str, summarizer=ExtractiveSummarizerSpec) -> DataFrame:
    """Summaries of current articles through the summariser registered as a SQL function."""
    register_summary_function(spark, _registry(spark, root), summarizer=summarizer)
    D.current_articles(_articles(spark, root), valid_only=False).createOrReplaceTempView("current_articles")
    return spark.sql(f"SELECT article_id, {SQL_FUNCTION_NAME}(document) AS generated_summary FROM current_articles")


# ---------------------------------------------------- result-table jobs


def score_production_articles(spark: SparkSession, root: str, output_path: str | None = None, quarantine_path: str | None = None, summarizer=ExtractiveSummarizerSpec) -> DataFrame:
    """Batch job: score current articles with the production summariser and write the scored table."""
    out = output_path or scratch_path(spark, "scored-articles")
    quarantine = quarantine_path or scratch_path(spark, "scored-articles-quarantine")
    return RS.score_production_articles_job(spark, table_path(root, "articles"), _registry(spark, root), out, quarantine, summarizer=summarizer)


def upsert_rescored_summaries(spark: SparkSession, root: str, output_path: str | None = None, summarizer=ExtractiveSummarizerSpec) -> DataFrame:
    """Merge job: rescore missing or stale production results and write a new result snapshot."""
    out = output_path or scratch_path(spark, "summary-snapshot")
    return RS.upsert_rescored_summaries_job(spark, _articles(spark, root), _results(spark, root), _registry(spark, root), out, summarizer=summarizer)


def log_predictions(spark: SparkSession, root: str, log_path: str | None = None, model_version: int = 3) -> DataFrame:
    """Append a prediction log (input, output, empty prompt, parameters) for one summariser version."""
    log = log_path or scratch_path(spark, "prediction-log")
    return RS.log_predictions_job(_results(spark, root), _articles(spark, root), _registry(spark, root), log, model_version)


def summarize_split_and_log(spark: SparkSession, root: str, log_path: str | None = None, seed: int = SAMPLE_SEED, summarizer=ExtractiveSummarizerSpec) -> DataFrame:
    """Development run: summarise the first articles of a split and log them with the run parameters."""
    log = log_path or scratch_path(spark, "prediction-log")
    return RS.summarize_split_and_log_job(_articles(spark, root), _registry(spark, root), log, seed, summarizer=summarizer)


def summarize_with_own_model(spark: SparkSession, root: str, summarizer=LeadSummarizerSpec, model_name: str = "lead", config: GenerationConfig = SM.DEFAULT_CONFIG, output_path: str | None = None) -> DataFrame:
    """Summarise current articles with a model of your own (here a baseline: their first words) and write the scored table."""
    return RS.summarize_with_own_model_job(_articles(spark, root), summarizer, model_name, config, output_path or scratch_path(spark, "own-summaries"))


def summarize_long_articles(spark: SparkSession, root: str, summarizer=ExtractiveSummarizerSpec) -> DataFrame:
    """Summaries of current articles in full: long ones part by part, then their summaries again."""
    return SM.summarize_in_parts(_current(spark, root), ["article_id"], "document", summarizer=summarizer)


def move_summary_table(spark: SparkSession, root: str, target: str | None = None, fmt: str = "orc", summarizer=ExtractiveSummarizerSpec) -> DataFrame:
    """Move the summary results to a table in another format, and append missing summaries there."""
    target = target or scratch_path(spark, f"summary-results-{fmt}")
    return RS.move_summary_table_job(spark, _results(spark, root), _articles(spark, root), _registry(spark, root), target, fmt, summarizer)


# ------------------------------------------------------------- reports


def _current(spark: SparkSession, root: str) -> DataFrame:
    return D.current_articles(_articles(spark, root))


def article_length_profile(spark: SparkSession, root: str) -> DataFrame:
    """Exact document length profile per source: counts, extremes, lower median, share of short documents."""
    return R.article_length_profile(_current(spark, root))


def truncation_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Per source, how many current articles exceed the summariser's 512-word input budget."""
    return R.truncation_exposure(_current(spark, root))


def approx_article_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """One-pass estimates of the median, 90th and 99th percentile document length per source."""
    lengths = _current(spark, root).select("source", word_count("document").alias("n_words"))
    return K.approx_quantiles(lengths, "source", "n_words", [0.5, 0.9, 0.99])


def summary_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per source, how many current articles already have a usable production summary."""
    version = resolve_version(_registry(spark, root), SUMMARIZER, stage="production")
    return R.summary_coverage(_current(spark, root), _results(spark, root), version.version)


def summary_length_violations(spark: SparkSession, root: str) -> DataFrame:
    """Stored summaries checked against their version's saved length settings, per version."""
    return R.summary_length_violations(_results(spark, root), _registry(spark, root), SUMMARIZER)


def summary_length_profile(spark: SparkSession, root: str) -> DataFrame:
    """Generated summary lengths per summariser version, and how many were cut at max_length."""
    return R.summary_length_profile(_results(spark, root), _registry(spark, root), SUMMARIZER)


def check_scoring_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Rows breaking the models' input rules (null, blank, repeated), per feed and rule."""
    return R.check_scoring_inputs(_articles(spark, root), read_table(spark, root, "posts"))


def _kept_summaries(spark: SparkSession, root: str) -> DataFrame:
    return RS.kept_results(_results(spark, root).where(F.col("generated_summary").isNotNull()))


def _overlap_pairs(spark: SparkSession, root: str, overlap=unigram_overlap) -> DataFrame:
    generated = _kept_summaries(spark, root)
    refs = D.current_articles(_articles(spark, root), valid_only=False).where(F.col("summary").isNotNull())
    pairs = generated.select("article_id", "model_version", "generated_summary", "scored_at").join(
        refs.select("article_id", "summary"), "article_id"
    )
    return overlap(pairs, "generated_summary", "summary")


def evaluate_summary_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Unigram precision, recall and F1 of stored summaries against the reference summaries."""
    return _overlap_pairs(spark, root).select("article_id", "model_version", "precision", "recall", "f1")


def evaluate_summary_word_order(spark: SparkSession, root: str) -> DataFrame:
    """Stored summaries against the reference summaries by their longest common word sequence."""
    return _overlap_pairs(spark, root, word_order_overlap).select("article_id", "model_version", "lcs", "precision", "recall", "f1")


def find_unsupported_summary_words(spark: SparkSession, root: str) -> DataFrame:
    """Words of stored summaries that their articles never use, to catch invented names and numbers."""
    pairs = _kept_summaries(spark, root).join(_current(spark, root).select("article_id", "document"), "article_id")
    checked = unsupported_words(pairs, "generated_summary", "document")
    return checked.select("article_id", "model_version", "n_tokens", "unsupported", "unsupported_share")


def summary_quality_by_week(spark: SparkSession, root: str) -> DataFrame:
    """Mean overlap with the reference summaries per scoring week (UTC, weeks start on Monday) and version."""
    pairs = _overlap_pairs(spark, root)
    day = utc_day("scored_at")
    week = F.date_sub(day, ((F.dayofweek(day) + 5) % 7).cast("int"))
    return pairs.groupBy(week.alias("week"), "model_version").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.avg("precision").alias("mean_precision"),
        F.avg("recall").alias("mean_recall"),
        F.avg("f1").alias("mean_f1"),
    )


def source_summary_quality(spark: SparkSession, root: str) -> DataFrame:
    """Mean summary overlap per news source and summariser version, to find weak outlets."""
    pairs = _overlap_pairs(spark, root)
    sources = D.latest_article_versions(_articles(spark, root)).select("article_id", R.trimmed("source").alias("source"))
    joined = pairs.join(sources, "article_id")
    return joined.groupBy("source", "model_version").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.avg("precision").alias("mean_precision"),
        F.avg("recall").alias("mean_recall"),
        F.avg("f1").alias("mean_f1"),
    )


# --------------------------------------------------------------- stream


def stream_article_summaries(spark: SparkSession, root: str, sink: str | None = None, checkpoint: str | None = None, summarizer=ExtractiveSummarizerSpec) -> DataFrame:
    """Streaming job: summarise articles as they arrive, once per article version, restartable."""
    sink = sink or scratch_path(spark, "article-summaries-stream")
    checkpoint = checkpoint or scratch_path(spark, "article-summaries-ckpt")
    S.stream_article_summaries(spark, root, sink, checkpoint, _registry(spark, root), summarizer=summarizer).awaitTermination()
    return S.read_result(spark, sink)

