"""Summarising tables of documents.

The input is filtered (valid documents, one row per key) *before* the model
column is added.  Input that comes out of a deduplication is already spread
over the shuffle partitions; a raw scan is repartitioned only when it has
fewer splits than the cluster has task slots (a small file with one large row
group would otherwise leave all model work to one task), so a large scan is
never shuffled just to be scored.  The model is a nondeterministic UDF, so
Catalyst neither duplicates nor reorders it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textscore.functions.joins import join_with_nulls
from textscore.functions.text import WS, is_valid_text, word_count
from textscore.operators.dedupe import current_articles
from textscore.operators.models import ExtractiveSummarizerSpec, GenerationConfig, summarize_column
from textscore.operators.registry import SUMMARIZER, ModelVersion, resolve_version
from textscore.session import cut_lineage

# Fixed settings of the plain summarisation run.
DEFAULT_CONFIG = GenerationConfig(min_length=20, max_length=40, truncation=True, do_sample=False)


def spread_scan(df: DataFrame, key: str | None = None, partitions: int | None = None) -> DataFrame:
    """Repartition a raw scan (no shuffle in its plan) that has fewer splits than task slots.

    Counting the splits of a scan only lists files; it runs no job.
    """
    target = partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target, key) if key else df.repartition(target)


def config_for(version: ModelVersion, seed: int | None = None) -> GenerationConfig:
    """Generation settings saved with a registered summariser version."""
    return GenerationConfig(
        base_model=version.base_model,
        min_length=version.min_length if version.min_length is not None else 0,
        max_length=version.max_length,
        truncation=version.truncation,
        do_sample=version.do_sample,
        seed=(seed if seed is not None else 0) if version.do_sample else None,
    )


def summarize_table(
    df: DataFrame,
    key: str,
    text: str,
    config: GenerationConfig = DEFAULT_CONFIG,
    out: str = "generated_summary",
    scan_input: bool = False,
    sample_key: str | None = None,
    summarizer=ExtractiveSummarizerSpec,
) -> DataFrame:
    """Keep all input columns of rows with valid text and append a summary.

    Sampling draws from the seed and `sample_key`, or the text without one.
    `summarizer` turns a generation config into the spec of the model to run.
    Set `scan_input` when `df` is a plain table scan, to spread small scans.
    """
    valid = df.where(is_valid_text(text))
    if scan_input:
        valid = spread_scan(valid, key)
    return valid.withColumn(out, summarize_column(text, config, sample_key, summarizer))


def summarize_articles(articles: DataFrame, config: GenerationConfig = DEFAULT_CONFIG, summarizer=ExtractiveSummarizerSpec) -> DataFrame:
    """(article_id, generated_summary) for every current article with a valid document."""
    current = current_articles(articles).select("article_id", "document")
    return summarize_table(current, "article_id", "document", config, sample_key="article_id", summarizer=summarizer).select("article_id", "generated_summary")


def word_runs(text: Column, n: int) -> Column:
    """The text cut after every n words, each run from its first word to its last; up to n words stay as they are."""
    run = f"[^{WS}]++(?:[{WS}]++[^{WS}]++){{0,{n - 1}}}+"
    return F.when(word_count(text) <= n, F.array(text)).otherwise(F.regexp_extract_all(text, F.lit(run), F.lit(0)))


def summarize_in_parts(df: DataFrame, keys: list[str], text: str, config: GenerationConfig = DEFAULT_CONFIG, summarizer=ExtractiveSummarizerSpec) -> DataFrame:
    """(keys, n_words, n_parts, part_summaries, generated_summary): summaries that leave nothing of a long text out.

    A text over the model's input budget is summarised part by part.  Its
    summaries, joined in order, are treated as a text again, until one is left.
    Parts are spread over tasks as rows; only their summaries are shuffled, and
    each round handles only the texts that still have several.  `keys` must be
    unique, and texts valid.
    """

    def one_round(texts: DataFrame, more: list[str]) -> DataFrame:
        parts = texts.select(*keys, *more, F.posexplode(word_runs(F.col("_text"), config.max_input_words)).alias("_at", "_part"))
        parts = parts.withColumn("_summary", summarize_column("_part", config, summarizer=summarizer))
        joined = parts.groupBy(*keys, *more).agg(F.sort_array(F.collect_list(F.struct("_at", "_summary"))).alias("_s"))
        return cut_lineage(joined.select(*keys, *more, F.col("_s._summary").alias("_summaries")), "part-summaries")

    first = latest = one_round(df.select(*keys, word_count(text).alias("n_words"), F.col(text).alias("_text")), ["n_words"])
    several, finished, before = F.size("_summaries") > 1, [], None
    while True:
        finished.append(latest.where(~several).select(*keys, F.get("_summaries", F.lit(0)).alias("generated_summary")))
        left = latest.where(several).agg(F.sum(word_count(F.array_join("_summaries", " ")))).first()[0]
        if not left:
            break
        if before is not None and left >= before:
            raise ValueError("summaries don't get shorter than their texts: the summariser ignores max_length")
        before = left
        latest = one_round(latest.where(several).select(*keys, F.array_join("_summaries", " ").alias("_text")), [])
    parts = first.select(*keys, "n_words", F.size("_summaries").alias("n_parts"), F.col("_summaries").alias("part_summaries"))
    single = parts.where("n_parts = 1").withColumn("generated_summary", F.get("part_summaries", F.lit(0)))
    if len(finished) == 1:
        return single
    later = reduce(DataFrame.unionByName, finished[1:])
    return single.unionByName(join_with_nulls(parts.where("n_parts > 1"), later, keys))


def summarize_sampled(articles: DataFrame, seed: int, base: GenerationConfig = DEFAULT_CONFIG, summarizer=ExtractiveSummarizerSpec) -> DataFrame:
    """As `summarize_articles` with sampling on; randomness from (seed, article_id) only."""
    if seed is None:
        raise ValueError("a seed is required")
    cfg = GenerationConfig(
        base_model=base.base_model,
        min_length=base.min_length,
        max_length=base.max_length,
        truncation=base.truncation,
        do_sample=True,
        seed=int(seed),
    )
    return summarize_articles(articles, cfg, summarizer)


def score_by_stage(
    articles: DataFrame,
    registry: DataFrame,
    stage: str | None = None,
    version: int | None = None,
    seed: int = 0,
    model_name: str = SUMMARIZER,
    summarizer=ExtractiveSummarizerSpec,
) -> DataFrame:
    """Score current articles with a version chosen by stage or pinned number.

    The version is resolved once, before any scoring; no match raises.
    """
    resolved = resolve_version(registry, model_name, stage=stage, version=version)
    cfg = config_for(resolved, seed)
    current = current_articles(articles).select("article_id", "document")
    scored = summarize_table(current, "article_id", "document", cfg, summarizer=summarizer)
    return scored.select("article_id", F.lit(resolved.version).alias("model_version"), "generated_summary")


def staging_comparison(articles: DataFrame, registry: DataFrame, split: str = "validation", seed: int = 0, summarizer=ExtractiveSummarizerSpec) -> DataFrame:
    """Production and staging summaries of one split side by side."""
    prod = resolve_version(registry, SUMMARIZER, stage="production")
    stag = resolve_version(registry, SUMMARIZER, stage="staging")
    current = current_articles(articles.where(F.col("split") == split)).select("article_id", "document")
    both = current.select(
        "article_id",
        summarize_column("document", config_for(prod, seed), summarizer=summarizer).alias("production_summary"),
        summarize_column("document", config_for(stag, seed), summarizer=summarizer).alias("staging_summary"),
    )

    def squeeze(c):
        return F.trim(F.regexp_replace(F.col(c), f"[{WS}]+", " "))

    return both.withColumn("identical", squeeze("production_summary") == squeeze("staging_summary"))
