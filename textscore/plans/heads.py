"""Jobs over cached encoder states and the topic head."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textscore.operators import head as H
from textscore.operators import labels as L
from textscore.operators import reports as R
from textscore.operators.dedupe import dedupe_post_deliveries
from textscore.operators.metrics import exact_auc
from textscore.operators.results import append_new_topic_scores_job, fill_encoder_cache_job
from textscore.operators.topics import classify_post_topics
from textscore.operators.thresholds import assign_topics, topic_thresholds
from textscore.session import cut_lineage, scratch_path
from textscore.sources import read_table


def _states(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "encoder_states")


def _weights(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "head_weights")


def dense_projection(spark: SparkSession, root: str) -> DataFrame:
    """The head's 768 x 768 linear layer applied to every cached encoder state."""
    return H.dense_projection(_states(spark, root), _weights(spark, root))


def tanh_gelu(spark: SparkSession, root: str) -> DataFrame:
    """tanh and then exact GELU applied to every projected head output."""
    p = dense_projection(spark, root)
    return p.select("post_id", "encoder_version", H.tanh_gelu("projected").alias("activated"))


def sigmoid_scores(spark: SparkSession, root: str) -> DataFrame:
    """An independent sigmoid over every activated head output."""
    a = tanh_gelu(spark, root)
    return a.select("post_id", "encoder_version", H.sigmoid_scores("activated").alias("scores"))


def label_topic_scores(spark: SparkSession, root: str) -> DataFrame:
    """Head scores named by topic position, computed stage by stage."""
    s = sigmoid_scores(spark, root)
    return s.select("post_id", "encoder_version", *H.label_topic_scores("scores"))


def head_topic_scores(spark: SparkSession, root: str, head_weights: DataFrame | None = None) -> DataFrame:
    """Five named topic scores per cached encoder state, end to end, with the folder's head or another one."""
    return H.head_topic_scores(_states(spark, root), head_weights or _weights(spark, root))


def check_encoder_states(spark: SparkSession, root: str, output_path: str | None = None) -> DataFrame:
    """Count input-rule violations per encoder version, write them, and fail when nothing is valid."""
    counts = R.check_encoder_states(_states(spark, root))
    path = output_path or scratch_path(spark, "encoder-state-checks")
    counts.write.mode("overwrite").parquet(path)
    written = spark.read.parquet(path)
    bad = written.where(F.col("valid") == 0).select("encoder_version").collect()
    if bad or written.limit(1).count() == 0:
        raise ValueError(f"no valid encoder states for versions {[r[0] for r in bad]}")
    return written


def topic_score_profile(spark: SparkSession, root: str) -> DataFrame:
    """Distribution of head topic scores per encoder version, for monitoring promotions."""
    return R.topic_score_profile(head_topic_scores(spark, root))


def top_posts_per_topic(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ten highest-scoring posts per topic and encoder version."""
    return R.top_posts_per_topic(head_topic_scores(spark, root), k)


def compare_encoder_versions(spark: SparkSession, root: str) -> DataFrame:
    """Largest topic score change between encoder versions 1 and 2 per post scored by both."""
    return R.compare_encoder_versions(head_topic_scores(spark, root))


def _first_posts(spark: SparkSession, root: str) -> DataFrame:
    return dedupe_post_deliveries(read_table(spark, root, "posts"))


def encoder_state_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Share of posts with text that have a usable cached encoder state, per encoder version."""
    return R.encoder_state_coverage(_states(spark, root), _first_posts(spark, root))


def account_topic_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean topic scores per account and encoder version."""
    return R.account_topic_profile(head_topic_scores(spark, root), _first_posts(spark, root))


def daily_topic_trends(spark: SparkSession, root: str) -> DataFrame:
    """Mean topic scores per creation day, language and encoder version."""
    return R.daily_topic_trends(head_topic_scores(spark, root), _first_posts(spark, root))


def evaluate_head_on_labels(spark: SparkSession, root: str) -> DataFrame:
    """ROC area of each topic score against resolved labels, per encoder version."""
    scores = R.scored_rows(head_topic_scores(spark, root))
    labels = L.resolve_post_labels(read_table(spark, root, "post_labels")).select("post_id", "label")
    examples = scores.join(labels, "post_id")
    long = R.stack_topics(examples, ["post_id", "encoder_version", "label"])
    long = long.withColumn("positive", F.col("label") == F.col("topic_index"))
    auc = exact_auc(long, ["encoder_version", "topic_index"], "score", "positive")
    named = auc.withColumn(
        "topic", F.element_at(F.array(*[F.lit(n) for n in H.TOPIC_NAMES]), F.col("topic_index") + 1)
    )
    return named.select(
        "encoder_version", F.col("topic_index").cast("int"), "topic", "n_examples", "n_positive", "auc"
    )


def append_new_topic_scores(spark: SparkSession, root: str, target_path: str | None = None) -> DataFrame:
    """Append head scores for cached states not yet in the target (a new table if none given)."""
    target = target_path or scratch_path(spark, "topic-scores")
    return append_new_topic_scores_job(spark, _states(spark, root), _weights(spark, root), target)


def fill_encoder_cache(spark: SparkSession, root: str, output_path: str | None = None, tokenizer=None, encoder=None) -> DataFrame:
    """Encode posts that lack a usable cached state, write the completed cache, and return the new states."""
    return fill_encoder_cache_job(
        read_table(spark, root, "posts"),
        read_table(spark, root, "emoji_lexicon"),
        read_table(spark, root, "registry_versions"),
        _states(spark, root),
        output_path or scratch_path(spark, "encoder-states"),
        tokenizer,
        encoder,
    )


def topic_scores_by_source_model(spark: SparkSession, root: str, tokenizer=None, encoder=None) -> DataFrame:
    """Scores from the live encoder beside those from cached states, per post, to catch drift of the cache."""
    live = classify_post_topics(
        read_table(spark, root, "posts"), read_table(spark, root, "emoji_lexicon"), read_table(spark, root, "registry_versions"), _weights(spark, root), tokenizer, encoder
    )
    return R.compare_score_sources(live, head_topic_scores(spark, root))


def assign_post_topics(spark: SparkSession, root: str, thresholds_path: str | None = None) -> DataFrame:
    """Learn a score threshold per encoder version and topic from labelled posts, write them, and assign topics to all scored posts."""
    scores = cut_lineage(head_topic_scores(spark, root), "head-scores")
    path = thresholds_path or scratch_path(spark, "topic-thresholds")
    topic_thresholds(scores, L.resolve_post_labels(read_table(spark, root, "post_labels"))).write.mode("errorifexists").parquet(path)
    return assign_topics(scores, spark.read.parquet(path))
