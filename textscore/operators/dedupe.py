"""Cleaning the feeds: first deliveries, current corpus snapshots, quarantine.

All of these group by a key that is close to unique (a post, an article),
so no group is hot even when one account or outlet is.  Where a group only
needs its first row, a `min` over a struct (ordering fields first) is used:
Spark combines it map-side, so repeated deliveries are collapsed before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textscore.functions.text import is_blank, is_valid_text
from textscore.session import cut_lineage

CURRENT_VERSION = "1.2.0"

POST_COLUMNS = ["post_id", "account", "lang", "text", "created_at", "received_at"]
ARTICLE_COLUMNS = ["article_id", "version", "split", "source", "published_at", "ingested_at", "document", "summary"]

# Which delivery of a post counts as the first one.
FIRST_DELIVERY_ORDER = ["received_at", "text", "account", "lang"]


def dedupe_post_deliveries(posts: DataFrame) -> DataFrame:
    """One row per post_id: its earliest delivery, unchanged.

    Ties on received_at go to the smallest text, then account, then lang, in
    code-point order with nulls first (Spark's ascending struct order).
    """
    ordered = F.struct(*FIRST_DELIVERY_ORDER, "created_at").alias("first")
    first = posts.groupBy("post_id").agg(F.min(ordered).alias("first"))
    return first.select("post_id", "first.account", "first.lang", "first.text", "first.created_at", "first.received_at")


def version_key(version_col: str = "version"):
    """Dotted version as an array of integers, so '1.10.0' sorts after '1.2.0'."""
    return F.transform(F.split(F.col(version_col), r"\."), lambda part: part.cast("int"))


def latest_article_versions(articles: DataFrame) -> DataFrame:
    """Each article once, from its highest corpus version; all columns unchanged."""
    rest = [c for c in ARTICLE_COLUMNS if c != "article_id"]
    best = articles.groupBy("article_id").agg(F.max(F.struct(version_key().alias("vkey"), *rest)).alias("best"))
    return best.select("article_id", *[F.col(f"best.{c}").alias(c) for c in rest])


def current_articles(articles: DataFrame, version: str = CURRENT_VERSION, valid_only: bool = True) -> DataFrame:
    """Distinct rows of one corpus version, by default only those with a valid document.

    Rows equal in (article_id, version) are copies, so keeping one per key is
    the same as keeping distinct rows, without hashing whole documents.
    """
    rows = articles.where(F.col("version") == version)
    if valid_only:
        rows = rows.where(is_valid_text("document"))
    return rows.dropDuplicates(["article_id", "version"])


def quarantine_articles(articles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the article feed into (clean, quarantined-with-reason).

    Reasons, first that applies: null_document, blank_document, duplicate_row.
    Of n identical rows with a valid document one is clean and n-1 are
    quarantined.  Identical rows are grouped over all columns (nulls equal),
    collapsing copies map-side before the shuffle.
    """
    counted = articles.groupBy(*ARTICLE_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    reason = (
        F.when(F.col("document").isNull(), F.lit("null_document"))
        .when(is_blank("document"), F.lit("blank_document"))
    )
    # Written once, since both outputs read it.
    tagged = cut_lineage(counted.withColumn("_bad", reason), "tagged-articles")
    clean = tagged.where(F.col("_bad").isNull()).select(*ARTICLE_COLUMNS)
    bad = tagged.where(F.col("_bad").isNotNull()).select(
        *ARTICLE_COLUMNS, F.col("_bad").alias("reason"), F.col("_n").alias("_copies")
    )
    dup = tagged.where(F.col("_bad").isNull() & (F.col("_n") > 1)).select(
        *ARTICLE_COLUMNS, F.lit("duplicate_row").alias("reason"), (F.col("_n") - 1).alias("_copies")
    )
    quarantined = bad.unionByName(dup).withColumn("_i", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    return clean, quarantined.drop("_copies", "_i")


def quarantine_posts(posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the post feed into (clean, quarantined-with-reason).

    Each post's first row is its earliest delivery (ties as in
    `dedupe_post_deliveries`).  Reasons, first that applies: null_text,
    blank_text, duplicate_delivery (not the post's first row).  At most one
    clean row per post.

    Identical deliveries are collapsed by a grouping over all columns (combined
    map-side), and each post's first row is a `min` over an ordering struct,
    so even a post delivered millions of times never lands whole in one task;
    copies are re-expanded only when the output rows are written.
    """
    order = F.struct(*FIRST_DELIVERY_ORDER, "created_at")
    counted = posts.groupBy(*POST_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    first = counted.groupBy("post_id").agg(F.min(order).alias("_first"))
    tagged = counted.join(first, "post_id").withColumn("_is_first", order.eqNullSafe(F.col("_first")))
    reason = (
        F.when(F.col("text").isNull(), F.lit("null_text"))
        .when(is_blank("text"), F.lit("blank_text"))
        .when(~F.col("_is_first"), F.lit("duplicate_delivery"))
    )
    # Written once, since both outputs read it.
    tagged = cut_lineage(tagged.withColumn("reason", reason).drop("_first", "_is_first"), "tagged-posts")
    clean = tagged.where(F.col("reason").isNull()).select(*POST_COLUMNS)
    bad = tagged.where(F.col("reason").isNotNull()).select(*POST_COLUMNS, "reason", F.col("_n").alias("_copies"))
    extra = tagged.where(F.col("reason").isNull() & (F.col("_n") > 1)).select(
        *POST_COLUMNS, F.lit("duplicate_delivery").alias("reason"), (F.col("_n") - 1).alias("_copies")
    )
    quarantined = bad.unionByName(extra).withColumn("_i", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    return clean, quarantined.drop("_copies", "_i")
