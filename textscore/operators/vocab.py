"""Token statistics and the word-vocabulary encoding.

Tokens are those of normalised post text split on single spaces.  Counting
is a plain `explode` + `groupBy`, which Spark combines map-side (partial
aggregation), so a hot token or a hot language only ever costs one partial
row per task before the shuffle.  The vocabulary is the top-k of that count
(`orderBy(...).limit(k)` plans as a per-task top-k merged on one task, never a
full sort), bounded by k; it is then inlined as a constant table so encoding
every post needs no join and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textscore.functions.lookup import look_up, lookup_table
from textscore.functions.text import normalize_text, normalized_tokens
from textscore.operators.dedupe import dedupe_post_deliveries
from textscore.operators.lexicon import emoji_names
from textscore.session import cut_lineage

# Reserved vocabulary entries and their ids: start, padding, end, unknown.
RESERVED = [("<s>", 0), ("<pad>", 1), ("</s>", 2), ("<unk>", 3)]
START_ID, PAD_ID, END_ID, UNK_ID = 0, 1, 2, 3
VOCABULARY_SIZE = 1000
SEQUENCE_LENGTH = 64


def normalized_posts(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """(post_id, lang, normalized) for the first delivery of every post."""
    first = dedupe_post_deliveries(posts)
    return first.select("post_id", "lang", normalize_text("text", emoji_names(lexicon)).alias("normalized"))


def post_token_arrays(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """(post_id, lang, tokens) for the first delivery of every post with non-null text.

    The null test is on the raw text (normalised text is null exactly when it
    is): a filter on the normalised column would be pushed below the
    projection and run the normaliser twice.
    """
    first = dedupe_post_deliveries(posts).where(F.col("text").isNotNull())
    norm = normalize_text("text", emoji_names(lexicon))
    return first.select("post_id", "lang", normalized_tokens(norm).alias("tokens"))


def token_frequencies(tokens: DataFrame) -> DataFrame:
    """(lang, token, n, n_posts) from (post_id, lang, tokens), one row per post.

    A post's tokens are sorted, so that each one's first occurrence is known
    within the row, and a task only holds the counts of its distinct tokens.
    """
    ordered = tokens.select("lang", F.array_sort("tokens").alias("_t"))
    marked = F.transform("_t", lambda t, i: F.struct(t.alias("token"), ((i == 0) | ~t.eqNullSafe(F.get("_t", i - 1))).alias("first")))
    each = ordered.select("lang", F.inline(marked))
    return each.groupBy("lang", "token").agg(F.count(F.lit(1)).alias("n"), F.count_if("first").alias("n_posts"))


def build_vocabulary(tokens: DataFrame, size: int = VOCABULARY_SIZE) -> DataFrame:
    """The reserved ids, then the `size` commonest tokens (ties by token) numbered from 4."""
    spark = tokens.sparkSession
    reserved = [t for t, _ in RESERVED]
    counts = (
        tokens.select(F.explode("tokens").alias("token"))
        .where(~F.col("token").isin(reserved))
        .groupBy("token")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    top = counts.orderBy(F.col("n").desc(), F.col("token").asc()).limit(size)
    ranked = top.select(
        "token",
        (F.row_number().over(_single_order()) + F.lit(len(RESERVED) - 1)).cast("int").alias("id"),
        "n",
    )
    head = spark.createDataFrame([(t, i, None) for t, i in RESERVED], "token string, id int, n bigint")
    return head.unionByName(ranked)


def _single_order():
    # The input is already cut to `size` rows, so one ordered window is bounded.
    from pyspark.sql import Window

    return Window.orderBy(F.col("n").desc(), F.col("token").asc())


def vocabulary_ids(vocabulary: DataFrame, max_entries: int = VOCABULARY_SIZE + len(RESERVED)) -> dict[str, int]:
    """Token ids on the driver (the vocabulary's size is bounded by construction)."""
    rows = vocabulary.select("token", "id").limit(max_entries + 1).collect()
    if len(rows) > max_entries:
        raise ValueError(f"vocabulary has more than {max_entries} entries")
    return {r["token"]: int(r["id"]) for r in rows}


def vocabulary_map(vocabulary: DataFrame) -> Column:
    """The vocabulary as a constant table of token ids."""
    return lookup_table(vocabulary_ids(vocabulary), "int")


def token_ids(tokens: Column | str, vocab: Column) -> Column:
    """Each token's vocabulary id, unknown tokens taking the unknown id."""
    c = F.col(tokens) if isinstance(tokens, str) else tokens
    return F.transform(c, lambda t: F.coalesce(look_up(vocab, t), F.lit(UNK_ID)))


def truncate_ids(ids: Column | str, length: int = SEQUENCE_LENGTH) -> Column:
    """Start id, the first length-2 ids, end id; truncation on the right."""
    c = F.col(ids) if isinstance(ids, str) else ids
    body = F.slice(c, 1, length - 2)
    return F.concat(F.array(F.lit(START_ID)), body, F.array(F.lit(END_ID)))


def pad_ids(ids: Column | str, length: int = SEQUENCE_LENGTH) -> Column:
    """Pad on the right with the pad id up to `length`."""
    c = F.col(ids) if isinstance(ids, str) else ids
    return F.concat(c, F.array_repeat(F.lit(PAD_ID), F.lit(length) - F.size(c)))


def attention_mask(ids: Column | str, length: int = SEQUENCE_LENGTH) -> Column:
    """1 on the real positions, 0 on padding."""
    c = F.col(ids) if isinstance(ids, str) else ids
    return F.concat(F.array_repeat(F.lit(1), F.size(c)), F.array_repeat(F.lit(0), F.lit(length) - F.size(c)))


def encode_with_vocabulary(tokens: DataFrame, vocab: Column, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """(post_id, input_ids, attention_mask, n_tokens) from (post_id, tokens)."""
    ids = truncate_ids(token_ids("tokens", vocab), length)
    staged = tokens.select("post_id", ids.alias("_ids"), F.size("tokens").alias("n_tokens"))
    return staged.select(
        "post_id",
        F.when(F.col("_ids").isNotNull(), pad_ids("_ids", length)).alias("input_ids"),
        F.when(F.col("_ids").isNotNull(), attention_mask("_ids", length)).alias("attention_mask"),
        F.when(F.col("_ids").isNotNull(), F.col("n_tokens")).cast("int").alias("n_tokens"),
    )


def all_post_tokens(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """(post_id, tokens) for every distinct post; null text gives null tokens."""
    first = dedupe_post_deliveries(posts)
    norm = normalize_text("text", emoji_names(lexicon))
    return first.select("post_id", F.when(F.col("text").isNotNull(), normalized_tokens(norm)).alias("tokens"))


def vocabulary_encode(posts: DataFrame, lexicon: DataFrame, size: int = VOCABULARY_SIZE) -> DataFrame:
    """Build the vocabulary from the posts, then encode every post to 64 ids and a mask.

    The normalised tokens feed two passes (counting, then encoding), so they
    are computed once and checkpointed instead of deduplicating and
    normalising the feed twice.
    """
    tokens = cut_lineage(all_post_tokens(posts, lexicon), "post-tokens")
    vocab = vocabulary_map(build_vocabulary(tokens.where(F.col("tokens").isNotNull()), size))
    return encode_with_vocabulary(tokens, vocab)
