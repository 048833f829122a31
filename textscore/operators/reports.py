"""Monitoring reports over the feeds, the scores and the result tables.

All reports are grouped aggregations with map-side partial aggregation.  The
hot values named by the data (one bot account, one outlet) are grouping keys
only after partial aggregation, so each task sends one partial row per key.
Top-k lists use `row_number() <= k`, which Spark plans with a per-task group
limit before the shuffle, so only k candidates per task and group move.
"""

from __future__ import annotations

import unicodedata

import pandas as pd

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textscore.functions.text import WS, is_blank, is_valid_text, post_tokens, fold_punctuation, word_count
from textscore.operators.head import STATE_WIDTH, TOPIC_COLUMNS, TOPIC_NAMES
from textscore.functions.time import utc_day
from textscore.session import cut_lineage

SHORT_WORDS = 20
INPUT_BUDGET_WORDS = 512
# Scores that differ by no more than this count as equal.
SCORE_TIE = 1e-12


# ------------------------------------------------------------- articles


def with_word_count(articles: DataFrame) -> DataFrame:
    """Adds n_words, the document's word count."""
    return articles.withColumn("n_words", word_count("document"))


def article_length_profile(current: DataFrame) -> DataFrame:
    """Per source: n, min, lower median, max and share under SHORT_WORDS words.

    The lower median is read from the per-(source, length) histogram: lengths
    are integers, so each source's histogram has at most (longest document)
    rows however many articles it holds.
    """
    lengths = with_word_count(current)
    hist = lengths.groupBy("source", "n_words").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy("source").orderBy("n_words").rowsBetween(Window.unboundedPreceding, 0)
    cum = hist.withColumn("cum", F.sum("c").over(w)).withColumn("n", F.sum("c").over(Window.partitionBy("source")))
    target = F.ceil(F.col("n") / 2)
    return cum.groupBy("source").agg(
        F.first("n").alias("n"),
        F.min("n_words").alias("min_words"),
        F.min(F.when(F.col("cum") >= target, F.col("n_words"))).alias("median_words"),
        F.max("n_words").alias("max_words"),
        (F.sum(F.when(F.col("n_words") < SHORT_WORDS, F.col("c")).otherwise(0)) / F.first("n")).alias("share_short"),
    ).select(
        "source",
        F.col("n").cast("bigint"),
        F.col("min_words").cast("bigint"),
        F.col("median_words").cast("bigint"),
        F.col("max_words").cast("bigint"),
        F.col("share_short").cast("double"),
    )


def truncation_exposure(current: DataFrame, budget: int = INPUT_BUDGET_WORDS) -> DataFrame:
    """Per source: articles, those over the input budget, and their share."""
    agg = with_word_count(current).groupBy("source").agg(
        F.count(F.lit(1)).alias("n_articles"), F.count_if(F.col("n_words") > budget).alias("n_truncated")
    )
    return agg.withColumn("share", (F.col("n_truncated") / F.col("n_articles")).cast("double"))


def summary_coverage(current: DataFrame, results: DataFrame, version: int) -> DataFrame:
    """Per source: current articles and those with a usable result under `version`."""
    done = (
        results.where((F.col("model_version") == version) & F.col("generated_summary").isNotNull())
        .select("article_id")
        .distinct()
        .withColumn("_done", F.lit(True))
    )
    joined = current.select("article_id", "source").join(done, "article_id", "left")
    agg = joined.groupBy("source").agg(
        F.count(F.lit(1)).alias("n_articles"), F.count_if(F.col("_done").isNotNull()).alias("n_scored")
    )
    return agg.withColumn("share", (F.col("n_scored") / F.col("n_articles")).cast("double"))


def summary_length_violations(results: DataFrame, registry: DataFrame, model_name: str) -> DataFrame:
    """Per model_version: rows, null summaries, too short and too long."""
    settings = registry.where(F.col("model_name") == model_name).select(
        F.col("version").alias("model_version"), "min_length", "max_length"
    ).dropDuplicates(["model_version"])
    # The registry holds a handful of rows per model; Spark broadcasts it by size.
    joined = results.join(settings, "model_version", "left").withColumn("_w", word_count("generated_summary"))
    present = F.col("generated_summary").isNotNull()
    return joined.groupBy("model_version").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(~present).alias("null_summary"),
        F.count_if(present & F.col("min_length").isNotNull() & (F.col("_w") < F.col("min_length"))).alias("too_short"),
        F.count_if(present & F.col("max_length").isNotNull() & (F.col("_w") > F.col("max_length"))).alias("too_long"),
    )


def _input_rules(df: DataFrame, name: str, text: str, copy_key: list[str] | None) -> DataFrame:
    """Ten-rule counts for one table.

    Null and blank texts are counted in one global aggregate (partial per
    task, no shuffle of rows).  Repeated rows are rows minus distinct rows:
    where the table promises that rows equal in `copy_key` are copies, only
    the key columns are grouped, so large texts never move; otherwise every
    column is grouped (copies combined map-side).
    """
    counts = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(text).isNull()).alias("null_text"),
        F.count_if(F.coalesce(is_blank(text), F.lit(False))).alias("blank_text"),
    )
    group = copy_key or df.columns
    repeats = df.groupBy(*group).agg(F.count(F.lit(1)).alias("_k")).agg(
        F.coalesce(F.sum(F.col("_k") - 1), F.lit(0)).alias("repeated_row")
    )
    counts = counts.withColumn("valid", F.col("rows") - F.col("null_text") - F.col("blank_text"))

    def as_rules(df_: DataFrame, rules: list[str]) -> DataFrame:
        pairs = [F.struct(F.lit(r).alias("rule"), F.col(r).cast("bigint").alias("n_rows")) for r in rules]
        return df_.select(F.lit(name).alias("table_name"), F.explode(F.array(*pairs)).alias("r")).select(
            "table_name", "r.rule", "r.n_rows"
        )

    return as_rules(counts, ["rows", "null_text", "blank_text", "valid"]).unionByName(as_rules(repeats, ["repeated_row"]))


def check_scoring_inputs(articles: DataFrame, posts: DataFrame) -> DataFrame:
    """Rows breaking each input rule, per table: exactly ten rows.

    Article rows equal in (article_id, version) are copies of each other, so
    article copies are counted on that key alone.
    """
    return _input_rules(articles, "articles", "document", ["article_id", "version"]).unionByName(
        _input_rules(posts, "posts", "text", None)
    )


# ------------------------------------------------------- encoder states


def valid_state(state: str = "state"):
    """True for a non-null state of the head's width with only finite elements."""
    c = F.col(state)
    return c.isNotNull() & (F.size(c) == STATE_WIDTH) & F.forall(c, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))


def check_encoder_states(states: DataFrame) -> DataFrame:
    """Per encoder_version: rows, null, wrong-length, non-finite and valid states."""
    c = F.col("state")
    finite = F.forall(c, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    return states.groupBy("encoder_version").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(c.isNull()).alias("null_state"),
        F.count_if(c.isNotNull() & (F.size(c) != STATE_WIDTH)).alias("wrong_length"),
        F.count_if(c.isNotNull() & (F.size(c) == STATE_WIDTH) & ~finite).alias("non_finite"),
        F.count_if(c.isNotNull() & (F.size(c) == STATE_WIDTH) & finite).alias("valid"),
    )


# --------------------------------------------------------- topic scores


def stack_topics(scores: DataFrame, keys: list[str]) -> DataFrame:
    """Long form: keys, topic_index, topic (column name) and score."""
    items = [
        F.struct(F.lit(i).alias("topic_index"), F.lit(col).alias("topic"), F.lit(name).alias("topic_name"), F.col(col).cast("double").alias("score"))
        for i, (col, name) in enumerate(zip(TOPIC_COLUMNS, TOPIC_NAMES))
    ]
    return scores.select(*keys, F.explode(F.array(*items)).alias("t")).select(*keys, "t.*")


def scored_rows(scores: DataFrame) -> DataFrame:
    """Rows of a topic score table that have scores."""
    return scores.where(F.col(TOPIC_COLUMNS[0]).isNotNull())


def topic_score_profile(scores: DataFrame) -> DataFrame:
    """Per encoder version and topic: count, mean, max and share of scores above 0.5."""
    long = stack_topics(scored_rows(scores), ["post_id", "encoder_version"])
    return long.groupBy("encoder_version", "topic").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("score").alias("mean_score"),
        F.max("score").alias("max_score"),
        (F.count_if(F.col("score") > 0.5) / F.count(F.lit(1))).cast("double").alias("share_above_half"),
    )


def top_posts_per_topic(scores: DataFrame, k: int = 10) -> DataFrame:
    """The k highest-scoring posts per encoder version and topic.

    Posts whose scores differ by at most SCORE_TIE from the next one are tied
    and go by post_id.  Of equal scores only the k smallest post_ids can be
    listed, so a text that very many posts share is cut down before any
    ranking, and then everything below the k-th score is.
    """
    group = ["encoder_version", "topic"]
    long = stack_topics(scored_rows(scores), ["post_id", "encoder_version"])
    of_score = Window.partitionBy(*group, "score").orderBy("post_id")
    long = cut_lineage(long.withColumn("_n", F.row_number().over(of_score)).where(F.col("_n") <= k), "topic-scores")
    down = Window.partitionBy(*group).orderBy(F.col("score").desc(), F.col("post_id").asc())
    last = long.withColumn("_n", F.row_number().over(down)).where(F.col("_n") <= k).groupBy(*group).agg(F.min("score").alias("_last"))
    near = long.join(last, group).where(F.col("score") >= F.col("_last") - SCORE_TIE)
    apart = F.coalesce(F.lag("score").over(down) - F.col("score") > SCORE_TIE, F.lit(False))
    tied = near.withColumn("_apart", apart.cast("int")).withColumn("_tie", F.sum("_apart").over(down))
    place = F.row_number().over(Window.partitionBy(*group).orderBy("_tie", "post_id"))
    ranked = tied.withColumn("rank_no", place).where(F.col("rank_no") <= k)
    return ranked.select("encoder_version", "topic", F.col("rank_no").cast("int"), "post_id", "score")


def compare_encoder_versions(scores: DataFrame, base: int = 1, candidate: int = 2) -> DataFrame:
    """Per post scored by both versions: largest absolute score change and its topic."""
    ok = scored_rows(scores)
    a = ok.where(F.col("encoder_version") == base).select("post_id", *[F.col(c).alias(f"a_{c}") for c in TOPIC_COLUMNS])
    b = ok.where(F.col("encoder_version") == candidate).select("post_id", *[F.col(c).alias(f"b_{c}") for c in TOPIC_COLUMNS])
    return with_largest_difference(a.join(b, "post_id"), "a", "b").select("post_id", "max_abs_diff", "topic")


def with_largest_difference(scores: DataFrame, one: str, other: str) -> DataFrame:
    """Adds max_abs_diff between two sets of score columns (`one`_technology and so on), and the first topic that reaches it."""
    diffs = F.array(*[F.abs(F.col(f"{other}_{c}") - F.col(f"{one}_{c}")) for c in TOPIC_COLUMNS])
    staged = scores.withColumn("_d", diffs).withColumn("max_abs_diff", F.array_max("_d"))
    names = F.array(*[F.lit(n) for n in TOPIC_NAMES])
    first_hit = F.array_position(F.transform("_d", lambda x: x >= F.col("max_abs_diff") - F.lit(SCORE_TIE)), F.lit(True))
    return staged.withColumn("topic", F.element_at(names, first_hit.cast("int"))).drop("_d")


def compare_score_sources(live: DataFrame, cached: DataFrame) -> DataFrame:
    """Per post with scores from both: live_ and cached_ scores, the largest difference and its topic.

    `live` has a model_version; only cached scores of that encoder version count.
    """
    a = scored_rows(live).select("post_id", "model_version", *[F.col(c).alias(f"live_{c}") for c in TOPIC_COLUMNS])
    b = scored_rows(cached).select("post_id", F.col("encoder_version").alias("model_version"), *[F.col(c).alias(f"cached_{c}") for c in TOPIC_COLUMNS])
    return with_largest_difference(a.join(b, ["post_id", "model_version"]), "live", "cached")


def topic_means_by(scores: DataFrame, posts_first: DataFrame, group: list) -> DataFrame:
    """Scored posts joined to their first delivery, with counts and mean scores per group."""
    ok = scored_rows(scores).join(posts_first, "post_id")
    return ok.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n_posts"), *[F.avg(c).alias(c) for c in TOPIC_COLUMNS]
    )


def account_topic_profile(scores: DataFrame, posts_first: DataFrame) -> DataFrame:
    """Mean topic scores per account and encoder version."""
    return topic_means_by(scores, posts_first.select("post_id", "account"), ["account", "encoder_version"])


def daily_topic_trends(scores: DataFrame, posts_first: DataFrame) -> DataFrame:
    """Mean topic scores per UTC creation day, language and encoder version."""
    first = posts_first.select("post_id", utc_day("created_at").alias("day"), "lang")
    return topic_means_by(scores, first, ["day", "lang", "encoder_version"])


# ---------------------------------------------------------------- posts


def late_arrival_report(posts: DataFrame) -> DataFrame:
    """Per arrival day: rows, first deliveries, repeats, late rows and the largest delay."""
    delay_us = F.unix_micros("received_at") - F.unix_micros("created_at")
    per_day = posts.groupBy(utc_day("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(delay_us > 3600 * 1_000_000).alias("late_1h"),
        F.count_if(delay_us > 86400 * 1_000_000).alias("late_1d"),
        F.floor(F.max(delay_us) / 1_000_000).cast("bigint").alias("max_delay_s"),
    )
    firsts = (
        posts.groupBy("post_id")
        .agg(F.min("received_at").alias("first_at"))
        .groupBy(utc_day("first_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("n_first"))
    )
    out = per_day.join(firsts, "day", "left").fillna(0, subset=["n_first"])
    return out.select(
        "day", "n_rows", "n_first", (F.col("n_rows") - F.col("n_first")).alias("n_repeat"), "late_1h", "late_1d", "max_delay_s"
    )


def unmapped_symbols(posts_first: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Single-code-point symbol tokens (categories So, Sk) that the lexicon does not name.

    Counting runs in the JVM over every token; the Unicode category is then
    looked up in Python for the distinct candidate symbols only (bounded by
    the number of code points), because the JVM's regex tables lag behind
    current Unicode and miss newer emoji.
    """
    toks = posts_first.select("post_id", F.explode(post_tokens(fold_punctuation("text"))).alias("symbol"))
    # Per post first, where the posts already lie together; only one row per symbol meets the lexicon.
    per_post = toks.where(F.length("symbol") == 1).groupBy("post_id", "symbol").count()
    agg = per_post.groupBy("symbol").agg(F.sum("count").alias("n"), F.count(F.lit(1)).alias("n_posts"))
    info = agg.join(lexicon.select("symbol").distinct(), "symbol", "left_anti").withColumn("_u", _symbol_info("symbol"))
    return info.where(F.col("_u.is_symbol")).select("symbol", F.col("_u.code_point").alias("code_point"), "n", "n_posts")


@F.pandas_udf(
    T.StructType([T.StructField("is_symbol", T.BooleanType()), T.StructField("code_point", T.StringType())])
)
def _symbol_info(symbols: pd.Series) -> pd.DataFrame:
    cats = symbols.map(lambda s: unicodedata.category(s) in ("So", "Sk"))
    points = symbols.map(lambda s: f"U+{ord(s):04X}")
    return pd.DataFrame({"is_symbol": cats, "code_point": points})


def trimmed(col: str):
    """The column with surrounding white space removed."""
    return F.regexp_replace(F.col(col), f"^[{WS}]+|[{WS}]+$", "")


def topic_label_balance(labels: DataFrame, posts_first: DataFrame) -> DataFrame:
    """Per language and topic label: resolved labels and their share of the language's labelled posts."""
    joined = labels.select("post_id", "label").join(posts_first.select("post_id", "lang"), "post_id")
    counts = joined.groupBy("lang", "label").agg(F.count(F.lit(1)).alias("n_posts"))
    per_lang = Window.partitionBy("lang")
    return counts.select(
        "lang",
        F.col("label").alias("topic_index"),
        F.element_at(F.array(*[F.lit(n) for n in TOPIC_NAMES]), F.col("label") + 1).alias("topic"),
        "n_posts",
        (F.col("n_posts") / F.sum("n_posts").over(per_lang)).cast("double").alias("share"),
    )


def summary_length_profile(results: DataFrame, registry: DataFrame, model_name: str) -> DataFrame:
    """Per model_version: word counts of non-null summaries and how many sit exactly at max_length."""
    settings = registry.where(F.col("model_name") == model_name).select(
        F.col("version").alias("model_version"), "max_length"
    ).dropDuplicates(["model_version"])
    words_ = results.where(F.col("generated_summary").isNotNull()).select(
        "model_version", word_count("generated_summary").alias("w")
    )
    joined = words_.join(settings, "model_version", "left")
    return joined.groupBy("model_version").agg(
        F.count(F.lit(1)).alias("n_summaries"),
        F.min("w").alias("min_words"),
        F.avg("w").cast("double").alias("mean_words"),
        F.max("w").alias("max_words"),
        F.count_if(F.col("w") == F.col("max_length")).alias("n_at_max_length"),
    )


def encoder_state_coverage(states: DataFrame, posts_first: DataFrame) -> DataFrame:
    """Per encoder version: posts with text, those with a usable cached state, and the share.

    Head reports only see cached posts, so this says how much of the feed they describe.
    """
    with_text = posts_first.where(is_valid_text("text")).select("post_id")
    n_posts = with_text.agg(F.count(F.lit(1))).scalar()
    cached = states.where(valid_state()).select("post_id", "encoder_version").distinct()
    covered = cached.join(with_text, "post_id")
    agg = covered.groupBy("encoder_version").agg(F.count(F.lit(1)).alias("n_cached"))
    versions = states.select("encoder_version").distinct()
    out = versions.join(agg, "encoder_version", "left").fillna(0, subset=["n_cached"])
    return out.select(
        "encoder_version",
        n_posts.alias("n_posts"),
        F.col("n_cached").cast("bigint").alias("n_cached"),
        (F.col("n_cached") / F.greatest(n_posts, F.lit(1))).cast("double").alias("share"),
    )
