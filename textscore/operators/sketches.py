"""One-pass approximate summaries: heavy hitters, distinct counts, quantiles.

Heavy hitters use Spark's DataSketches frequent-items aggregate
(`approx_top_k`), which merges map-side; its error is a share of all
occurrences that shrinks with the number of tracked items.

Distinct counts use Spark's DataSketches HLL aggregate (`hll_sketch_agg`):
it keeps an exact list of hashed coupons while a group is small and switches
to an HLL array only when it grows, so small groups (where 5% is less than
one) are counted exactly and large ones with about 0.8% relative error at
lgK = 14; sketches merge map-side.  Quantiles use Spark's Greenwald-Khanna
sketch (`percentile_approx`), also merged map-side.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textscore.functions.time import utc_day


# The frequent-items sketch errs by at most this many Nths when it tracks N items.
SKETCH_ERROR = 3.5


def approx_top_tokens(tokens: DataFrame, k: int = 100, error: float = 0.001) -> DataFrame:
    """Up to k (token, est_n) with est_n within error * N of the true count."""
    tracked = max(k, math.ceil(SKETCH_ERROR / error))
    exploded = tokens.select(F.explode("tokens").alias("token")).where(F.col("token").isNotNull())
    top = exploded.agg(F.expr(f"approx_top_k(token, {int(k)}, {tracked})").alias("top"))
    return top.select(F.inline("top")).select(F.col("item").alias("token"), F.col("count").alias("est_n"))


# log2 of the HLL bucket count; relative standard error about 1.04 / sqrt(2 ** LG_K).
LG_K = 14


def approx_distinct(col: str, lg_k: int = LG_K):
    """One-pass distinct count: exact for small groups, HLL for large ones."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))


def approx_distinct_tokens_by_lang(tokens: DataFrame, lg_k: int = LG_K) -> DataFrame:
    """(lang, n_posts, distinct_tokens) from (post_id, lang, tokens) with one row per post."""
    exploded = tokens.select("lang", F.posexplode_outer("tokens").alias("pos", "token"))
    return exploded.groupBy("lang").agg(
        F.count_if(F.col("pos").isNull() | (F.col("pos") == 0)).alias("n_posts"),
        approx_distinct("token", lg_k).alias("distinct_tokens"),
    )


def approx_daily_active_accounts(posts: DataFrame, lg_k: int = LG_K) -> DataFrame:
    """(day, n_rows, active_accounts) per UTC creation day."""
    day = utc_day("created_at")
    agg = posts.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"), approx_distinct("account", lg_k).alias("_est")
    )
    return agg.select("day", "n_rows", F.least(F.greatest(F.col("_est"), F.lit(1)), F.col("n_rows")).alias("active_accounts"))


def approx_quantiles(df: DataFrame, group: str, value: str, quantiles: list[float], accuracy: int = 10000) -> DataFrame:
    """(group, n, p<q>...) with rank error at most 1/accuracy of the group size."""
    pct = F.percentile_approx(value, quantiles, accuracy)
    agg = df.groupBy(group).agg(F.count(F.lit(1)).alias("n"), pct.alias("_q"))
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    return agg.select(group, "n", *[F.col("_q")[i].cast("bigint").alias(n) for i, n in enumerate(names)])
