"""Evaluation metrics computed as distributed aggregations.

`exact_auc` computes the ROC area (Mann-Whitney statistic, ties counting one
half) exactly, per group, without ranking a whole group on one task:
scores are first collapsed to distinct values with positive and negative
counts (map-side) and written once, then cut into buckets at approximate quantiles of each
group.  Bucketing is monotone in the score, so equal scores share a bucket,
and the number of negatives below a score is (negatives in lower buckets) +
(negatives below it inside its bucket).  Only the bucket-level table, of
size groups x buckets, is ever ordered as a whole.

`unigram_overlap` scores a generated text against a reference by clipped
unigram counts (precision, recall, F1), with Spark array functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textscore.session import cut_lineage

# Target number of distinct scores per bucket; the bucket count follows from it.
SCORES_PER_BUCKET = 100_000
# Up to this many values the tables of bucket bounds and offsets are broadcast; larger ones are joined by a shuffle.
BROADCAST_VALUES = 1_000_000


def with_bucket_bounds(per_score: DataFrame, group_cols: list[str], score: str, buckets: int | None = None):
    """Adds `_bounds`, which cut each group's scores into buckets of a bounded size, for `bucket_of`.

    Also returns how to mark tables with a row per group and bucket for a join: broadcast if they are small.
    """
    groups, scores = per_score.agg(F.count_distinct(F.struct(*group_cols)), F.count(F.lit(1))).first()
    buckets = buckets or 2 + scores // SCORES_PER_BUCKET
    small = F.broadcast if groups * buckets <= BROADCAST_VALUES else lambda df: df
    fractions = [i / buckets for i in range(1, buckets)]
    bounds = per_score.groupBy(*group_cols).agg(F.percentile_approx(score, fractions, 10000).alias("_bounds"))
    return per_score.join(small(bounds), group_cols), small


def bucket_of(score: Column) -> Column:
    """The number of a score's bucket, from 0; it never falls as scores rise."""
    return F.size(F.filter("_bounds", lambda b: b < score))


def exact_auc(df: DataFrame, group_cols: list[str], score: str, positive: str, buckets: int | None = None) -> DataFrame:
    """Per group: n_examples, n_positive and auc (null when one class is absent)."""
    pos = F.col(positive).cast("boolean")
    per_score = df.groupBy(*group_cols, score).agg(
        F.count_if(pos).alias("_p"), F.count_if(~pos).alias("_n")
    )
    per_score = cut_lineage(per_score, "score-counts")
    bounded, small = with_bucket_bounds(per_score, group_cols, score, buckets)
    tagged = bounded.withColumn("_b", bucket_of(F.col(score))).drop("_bounds")
    bucket_neg = tagged.groupBy(*group_cols, "_b").agg(F.sum("_n").alias("_bn"))
    below_bucket = bucket_neg.select(
        *group_cols,
        "_b",
        F.coalesce(
            F.sum("_bn").over(Window.partitionBy(*group_cols).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_off"),
    )
    in_bucket = Window.partitionBy(*group_cols, "_b").orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    ranked = tagged.join(small(below_bucket), [*group_cols, "_b"]).withColumn(
        "_below", F.col("_off") + F.coalesce(F.sum("_n").over(in_bucket), F.lit(0))
    )
    contrib = F.col("_p") * (F.col("_below") + F.lit(0.5) * F.col("_n"))
    agg = ranked.groupBy(*group_cols).agg(
        F.sum(F.col("_p") + F.col("_n")).alias("n_examples"),
        F.sum("_p").alias("n_positive"),
        F.sum(contrib).alias("_u"),
    )
    n_neg = F.col("n_examples") - F.col("n_positive")
    auc = F.when((F.col("n_positive") > 0) & (n_neg > 0), F.col("_u") / (F.col("n_positive") * n_neg))
    return agg.select(
        *group_cols,
        F.col("n_examples").cast("bigint").alias("n_examples"),
        F.col("n_positive").cast("bigint").alias("n_positive"),
        auc.cast("double").alias("auc"),
    )


def overlap_tokens(text: Column | str) -> Column:
    """Maximal runs of Unicode letters and digits, lower-cased."""
    c = F.col(text) if isinstance(text, str) else text
    return F.transform(F.regexp_extract_all(c, F.lit(r"[\p{L}\p{N}]+"), F.lit(0)), F.lower)


def clipped_overlap(generated: Column, reference: Column) -> Column:
    """Sum over distinct tokens of min(count in generated, count in reference)."""

    def count_in(arr: Column, t: Column) -> Column:
        return F.size(F.filter(arr, lambda x: x == t))

    return F.aggregate(
        F.array_distinct(generated),
        F.lit(0).cast("bigint"),
        lambda acc, t: acc + F.least(count_in(generated, t), count_in(reference, t)).cast("bigint"),
    )


def longest_common_subsequence(one: Column, other: Column) -> Column:
    """The most tokens that two lists share in the same order, with or without others in between.

    For every length found so far, only the earliest place in `other` where a
    common subsequence of that length can end matters (Hunt and Szymanski,
    1977).  Each token of `one` moves these places forward in one pass.
    """
    none = F.lit(2**31 - 1)

    def take(ends: Column, token: Column) -> Column:
        places = F.filter(F.transform(other, lambda t, i: F.when(t == token, i)), lambda i: i.isNotNull())
        return F.filter(F.transform(F.concat(ends, F.array(none)), lambda end, k: _earlier(ends, places, end, k)), lambda end: end < none)

    def _earlier(ends: Column, places: Column, end: Column, k: Column) -> Column:
        before = F.when(k > 0, F.get(ends, k - 1)).otherwise(F.lit(-1))
        return F.least(end, F.array_min(F.filter(places, lambda p: p > before)))

    return F.size(F.aggregate(one, F.array().cast("array<int>"), take)).cast("bigint")


def word_order_overlap(df: DataFrame, generated: str, reference: str) -> DataFrame:
    """Adds lcs, precision, recall and f1: as `unigram_overlap`, counting only tokens that keep their order."""
    return _overlap(df, generated, reference, longest_common_subsequence, "lcs")


def unigram_overlap(df: DataFrame, generated: str, reference: str) -> DataFrame:
    """Adds precision, recall and f1 of `generated` against `reference`."""
    return _overlap(df, generated, reference, clipped_overlap, "_o").drop("_o")


def _overlap(df: DataFrame, generated: str, reference: str, common, name: str) -> DataFrame:
    staged = df.withColumn("_g", overlap_tokens(generated)).withColumn("_r", overlap_tokens(reference))
    staged = staged.withColumn(name, common(F.col("_g"), F.col("_r")))
    precision = F.when(F.size("_g") > 0, F.col(name) / F.size("_g")).otherwise(F.lit(0.0))
    recall = F.when(F.size("_r") > 0, F.col(name) / F.size("_r")).otherwise(F.lit(0.0))
    out = staged.withColumn("precision", precision.cast("double")).withColumn("recall", recall.cast("double"))
    f1 = F.when(
        (F.col("precision") + F.col("recall")) > 0,
        F.lit(2.0) * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")),
    ).otherwise(F.lit(0.0))
    return out.withColumn("f1", f1).drop("_g", "_r")


def unsupported_words(df: DataFrame, generated: str, document: str) -> DataFrame:
    """Adds n_tokens, unsupported and unsupported_share: tokens of `generated` that `document` never uses."""
    staged = df.withColumn("_g", overlap_tokens(generated)).withColumn("n_tokens", F.size("_g").cast("bigint"))
    staged = staged.withColumn("unsupported", F.array_except("_g", overlap_tokens(document)))
    missing = F.size(F.filter("_g", lambda t: F.array_contains("unsupported", t)))
    share = F.when(F.col("n_tokens") > 0, missing / F.col("n_tokens")).otherwise(0.0)
    return staged.withColumn("unsupported_share", share.cast("double")).drop("_g")
