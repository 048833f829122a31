"""Human topic labels: resolution, pairing with encodings, annotator agreement.

Every grouping here is by post (a handful of annotations each) or by
annotator with map-side partial aggregation, so no group grows with the data
and no pairs of annotations are ever materialised: agreement is counted from
per-post label counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

N_TOPICS = 5


def usable_labels(labels: DataFrame) -> DataFrame:
    """Annotations whose label is a topic index 0 to 4."""
    return labels.where(F.col("label").between(0, N_TOPICS - 1))


def _latest_label():
    """Latest labelled_at wins, ties going to the smallest label."""
    return F.max_by(F.col("label"), F.struct(F.col("labelled_at"), -F.col("label")))


def resolve_post_labels(labels: DataFrame) -> DataFrame:
    """(post_id, label, annotators): one label per post from its usable annotations."""
    return usable_labels(labels).groupBy("post_id").agg(
        _latest_label().alias("label"),
        F.count_distinct("annotator").alias("annotators"),
    )


def attach_labels(encoded: DataFrame, resolved: DataFrame | None) -> DataFrame:
    """Pair each encoded post with its resolved label (null when none; 0 with no label table)."""
    cols = ["post_id", "input_ids", "attention_mask"]
    if resolved is None:
        return encoded.select(*cols, F.lit(0).alias("label"))
    lab = resolved.select("post_id", "label")
    return encoded.select(*cols).join(lab, "post_id", "left").select(*cols, "label")


def label_agreement(labels: DataFrame) -> DataFrame:
    """Per annotator: posts labelled, posts shared, label pairs compared and agreements."""
    per_annotator = usable_labels(labels).groupBy("post_id", "annotator").agg(_latest_label().alias("label"))
    on_post = Window.partitionBy("post_id")
    same_label = Window.partitionBy("post_id", "label")
    counted = per_annotator.select(
        "annotator",
        F.count(F.lit(1)).over(on_post).alias("c_post"),
        F.count(F.lit(1)).over(same_label).alias("c_label"),
    )
    agg = counted.groupBy("annotator").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.count_if(F.col("c_post") > 1).alias("n_shared"),
        F.sum(F.col("c_post") - 1).alias("n_pairs"),
        F.sum(F.col("c_label") - 1).alias("n_agree"),
    )
    return agg.withColumn(
        "agreement", F.when(F.col("n_pairs") > 0, F.col("n_agree") / F.col("n_pairs")).cast("double")
    )
