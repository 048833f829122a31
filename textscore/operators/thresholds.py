"""Turning topic scores into topics: thresholds learnt from labelled posts.

Every score of an example is a possible threshold.  Its quality is the share it
selects among the examples of the topic, less the share it selects among the
others; both are compared exactly, as whole numbers over a common denominator.

The counts above every score are formed as in `exact_auc`: scores are collapsed
to distinct values and cut into buckets, so no task ever orders a whole group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textscore.operators.head import TOPIC_COLUMNS, TOPIC_NAMES
from textscore.operators.metrics import bucket_of, with_bucket_bounds
from textscore.operators.reports import SCORE_TIE, scored_rows, stack_topics
from textscore.session import cut_lineage


def best_thresholds(df: DataFrame, group_cols: list[str], score: str, positive: str, buckets: int | None = None) -> DataFrame:
    """(group, threshold): the score that separates positive from other examples best, per group.

    A threshold t selects scores of at least t - SCORE_TIE.  Of equally good
    ones the highest wins.  A group without positive or without other examples
    has no threshold and gives no row.
    """
    pos = F.col(positive).cast("boolean")
    per_score = df.groupBy(*group_cols, F.col(score).alias("_t")).agg(F.count_if(pos).alias("_p"), F.count_if(~pos).alias("_n"))
    per_score = cut_lineage(per_score, "score-counts")
    bounded, small = with_bucket_bounds(per_score, group_cols, "_t", buckets)
    own, reach = bucket_of(F.col("_t")), bucket_of(F.col("_t") + 2 * SCORE_TIE)
    # A score that lies just below a bucket is shown there too, since thresholds in that bucket may select it.
    shown = bounded.withColumn("_own", own).withColumn("_b", F.explode(F.sequence(own, reach))).drop("_bounds")
    sizes = shown.where("_b = _own").groupBy(*group_cols, "_b").agg(F.sum("_p").alias("_bp"), F.sum("_n").alias("_bn"))
    higher = Window.partitionBy(*group_cols).orderBy(F.desc("_b")).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group_cols)
    offsets = sizes.select(
        *group_cols,
        "_b",
        *[F.coalesce(F.sum(c).over(higher), F.lit(0)).alias(f"{c}_above") for c in ("_bp", "_bn")],
        *[F.sum(c).over(whole).alias(f"{c}_all") for c in ("_bp", "_bn")],
    )
    window = f"(PARTITION BY {', '.join(group_cols)}, _b ORDER BY _t RANGE BETWEEN {SCORE_TIE}D PRECEDING AND UNBOUNDED FOLLOWING)"
    selected = shown.join(small(offsets), [*group_cols, "_b"]).select(
        "*", F.expr(f"sum(_p) OVER {window} + _bp_above").alias("_sp"), F.expr(f"sum(_n) OVER {window} + _bn_above").alias("_sn")
    )

    def whole_number(column: str) -> Column:
        return F.col(column).cast("decimal(19,0)")

    quality = whole_number("_sp") * whole_number("_bn_all") - whole_number("_sn") * whole_number("_bp_all")
    candidates = selected.where("_b = _own AND _bp_all > 0 AND _bn_all > 0")
    return candidates.groupBy(*group_cols).agg(F.max(F.struct(quality, "_t"))["_t"].alias("threshold"))


def topic_thresholds(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """(encoder_version, topic_index, topic, threshold) from scored posts and their resolved labels."""
    examples = scored_rows(scores).join(labels.select("post_id", "label"), "post_id")
    long = stack_topics(examples, ["encoder_version", "label"]).withColumn("positive", F.col("label") == F.col("topic_index"))
    best = best_thresholds(long, ["encoder_version", "topic_index"], "score", "positive")
    return best.select("encoder_version", "topic_index", F.get(F.array(*map(F.lit, TOPIC_NAMES)), "topic_index").alias("topic"), "threshold")


def assign_topics(scores: DataFrame, thresholds: DataFrame) -> DataFrame:
    """(post_id, encoder_version, topics): the topics whose threshold each post reaches, in topic order.

    No topics give an empty list, null scores a null one.
    """
    per_version = thresholds.groupBy("encoder_version").agg(F.map_from_entries(F.collect_list(F.struct("topic_index", "threshold"))).alias("_least"))
    reached = [
        F.when(F.col(c) >= F.try_element_at("_least", F.lit(i)) - SCORE_TIE, F.lit(name)) for i, (c, name) in enumerate(zip(TOPIC_COLUMNS, TOPIC_NAMES))
    ]
    topics = F.when(F.col(TOPIC_COLUMNS[0]).isNotNull(), F.filter(F.array(*reached), lambda t: t.isNotNull()))
    return scores.join(per_version, "encoder_version", "left").select("post_id", "encoder_version", topics.alias("topics"))
