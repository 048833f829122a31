"""Jobs over the social-post feed: normalisation steps, encodings, labels, reports.

Each function takes a Spark session and the folder holding the tables (one
Parquet file per table) and returns the job's result as a DataFrame.  Jobs that encode or
score take `tokenizer` and `encoder` specs (see `textscore.operators.topics`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textscore.functions import text as X
from textscore.operators import batches as B
from textscore.operators import labels as L
from textscore.operators import reports as R
from textscore.operators import sketches as K
from textscore.operators import topics as TP
from textscore.operators import vocab as V
from textscore.operators.dedupe import dedupe_post_deliveries, quarantine_posts
from textscore.operators.lexicon import emoji_names
from textscore.operators.results import rescore_edited_posts_job
from textscore.operators.summarize import spread_scan
from textscore.session import cut_lineage, scratch_path
from textscore.sources import read_table
from textscore import streaming as S

DEFAULT_SEED = 17
BATCH_SIZE = 32


def _posts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "posts")


def _scanned_posts(spark: SparkSession, root: str) -> DataFrame:
    """Posts for row-by-row jobs: a scan with too few splits is spread over the task slots."""
    return spread_scan(_posts(spark, root))


# ----------------------------------------------------- normalisation steps


def fold_punctuation(spark: SparkSession, root: str) -> DataFrame:
    """Post text with U+2019 and U+2026 folded to ASCII."""
    return _scanned_posts(spark, root).select("post_id", X.fold_punctuation("text").alias("folded"))


def post_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Post text split into words, handles, URLs, e-mails, emoticons, numbers and symbols."""
    return _scanned_posts(spark, root).select("post_id", X.post_tokens("text").alias("tokens"))


def mask_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Post tokens with every mention replaced by @USER."""
    return _scanned_posts(spark, root).select("post_id", X.mask_mentions(X.post_tokens("text")).alias("tokens"))


def mask_urls(spark: SparkSession, root: str) -> DataFrame:
    """Post tokens with every web-address-like token replaced by HTTPURL."""
    return _scanned_posts(spark, root).select("post_id", X.mask_urls(X.post_tokens("text")).alias("tokens"))


def demojize_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Post tokens with single-code-point emoji replaced by their lexicon names."""
    names = emoji_names(read_table(spark, root, "emoji_lexicon"))
    return _scanned_posts(spark, root).select("post_id", X.demojize_tokens(X.post_tokens("text"), names).alias("tokens"))


def split_negations(spark: SparkSession, root: str) -> DataFrame:
    """Space-joined post tokens with negation clitics detached."""
    return _scanned_posts(spark, root).select("post_id", X.split_negations(X.joined_tokens("text")).alias("rewritten"))


def split_clitics(spark: SparkSession, root: str) -> DataFrame:
    """Space-joined post tokens with 'm, 're, 's, 'll, 'd and 've detached."""
    return _scanned_posts(spark, root).select("post_id", X.split_clitics(X.joined_tokens("text")).alias("rewritten"))


def join_meridiem(spark: SparkSession, root: str) -> DataFrame:
    """Space-joined post tokens with split a.m. and p.m. rejoined."""
    return _scanned_posts(spark, root).select("post_id", X.join_meridiem(X.joined_tokens("text")).alias("rewritten"))


def squeeze_whitespace(spark: SparkSession, root: str) -> DataFrame:
    """Post text with white space runs collapsed and ends trimmed."""
    return _scanned_posts(spark, root).select("post_id", X.squeeze_whitespace("text").alias("squeezed"))


def normalize_posts(spark: SparkSession, root: str) -> DataFrame:
    """Post text fully normalised for the social-media encoder."""
    names = emoji_names(read_table(spark, root, "emoji_lexicon"))
    return _scanned_posts(spark, root).select("post_id", X.normalize_text("text", names).alias("normalized"))


def select_text_input(spark: SparkSession, root: str, key: str = "post_id", column: str | None = None) -> DataFrame:
    """The text a model scores: the named column, else the first column after the key."""
    posts = _posts(spark, root)
    if column is None:
        rest = [c for c in posts.columns if c != key]
        if not rest:
            raise ValueError("no column besides the key")
        column = rest[0]
    elif column not in posts.columns:
        raise ValueError(f"no column {column!r}")
    return posts.select(key, F.col(column).cast("string").alias("input_text"))


def select_post_text(spark: SparkSession, root: str) -> DataFrame:
    """The text of every post as a model's input, unchanged."""
    return select_text_input(spark, root, column="text")


# -------------------------------------------------------------- cleaning


def dedupe_post_deliveries_job(spark: SparkSession, root: str) -> DataFrame:
    """Each post once: its first delivery."""
    return dedupe_post_deliveries(_posts(spark, root))


def quarantine_invalid_posts(spark: SparkSession, root: str, clean_path: str | None = None, quarantine_path: str | None = None) -> DataFrame:
    """Write clean rows and quarantined rows (with reasons) as two tables; return the quarantined."""
    clean, quarantined = quarantine_posts(_posts(spark, root))
    clean_path = clean_path or scratch_path(spark, "posts-clean")
    quarantine_path = quarantine_path or scratch_path(spark, "posts-quarantine")
    clean.write.mode("overwrite").parquet(clean_path)
    quarantined.write.mode("overwrite").parquet(quarantine_path)
    return spark.read.parquet(quarantine_path)


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Per arrival day: rows, first deliveries, repeats and late arrivals, to size stream state."""
    return R.late_arrival_report(_posts(spark, root))


def unmapped_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Single-symbol tokens the emoji lexicon does not name, to keep the lexicon complete."""
    first = dedupe_post_deliveries(_posts(spark, root))
    return R.unmapped_symbols(first, read_table(spark, root, "emoji_lexicon"))


# ------------------------------------------------------ tokens, vocabulary


def _tokens(spark: SparkSession, root: str) -> DataFrame:
    return V.post_token_arrays(_posts(spark, root), read_table(spark, root, "emoji_lexicon"))


def token_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Normalised token counts per language."""
    return V.token_frequencies(_tokens(spark, root))


def build_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """The word vocabulary: reserved ids, then the 1,000 commonest normalised tokens."""
    return V.build_vocabulary(_tokens(spark, root))


def vocabulary_encode(spark: SparkSession, root: str) -> DataFrame:
    """Every post encoded to 64 vocabulary ids with an attention mask."""
    return V.vocabulary_encode(_posts(spark, root), read_table(spark, root, "emoji_lexicon"))


def _vocab_ids(spark: SparkSession, root: str) -> DataFrame:
    posts, lex = _posts(spark, root), read_table(spark, root, "emoji_lexicon")
    tokens = cut_lineage(V.all_post_tokens(posts, lex), "post-tokens")
    vocab = V.vocabulary_map(V.build_vocabulary(tokens.where(F.col("tokens").isNotNull())))
    return tokens.select("post_id", V.truncate_ids(V.token_ids("tokens", vocab)).alias("ids"))


def truncate_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Every post's vocabulary ids cut to the 64-id budget with start and end ids."""
    return _vocab_ids(spark, root)


def pad_and_mask(spark: SparkSession, root: str) -> DataFrame:
    """Truncated ids padded to 64 with the matching attention mask."""
    ids = _vocab_ids(spark, root)
    present = F.col("ids").isNotNull()
    return ids.select(
        "post_id",
        F.when(present, V.pad_ids("ids")).alias("input_ids"),
        F.when(present, V.attention_mask("ids")).alias("attention_mask"),
    )


def encode_subwords(spark: SparkSession, root: str, tokenizer=None) -> DataFrame:
    """Normalised posts encoded to 64 ids of the pretrained subword tokenizer."""
    return TP.encode_subwords(_posts(spark, root), read_table(spark, root, "emoji_lexicon"), tokenizer)


def pooled_embedding(spark: SparkSession, root: str, encoder=None) -> DataFrame:
    """The encoder's pooled 768-wide state for every encoded post."""
    return TP.pooled_embedding(encode_subwords(spark, root), encoder)


def approx_top_tokens(spark: SparkSession, root: str) -> DataFrame:
    """The most frequent normalised tokens, estimated in one pass."""
    return K.approx_top_tokens(_tokens(spark, root).select("tokens"))


def approx_distinct_tokens_by_lang(spark: SparkSession, root: str) -> DataFrame:
    """Distinct normalised tokens per language, estimated in one pass."""
    return K.approx_distinct_tokens_by_lang(_tokens(spark, root))


def approx_daily_active_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct posting accounts per day, estimated in one pass."""
    return K.approx_daily_active_accounts(_posts(spark, root))


# ----------------------------------------------------------------- labels


def resolve_post_labels(spark: SparkSession, root: str) -> DataFrame:
    """One topic label per post from its usable annotations."""
    return L.resolve_post_labels(read_table(spark, root, "post_labels"))


def attach_labels(spark: SparkSession, root: str) -> DataFrame:
    """Encoded posts paired with their resolved labels."""
    encoded = vocabulary_encode(spark, root)
    return L.attach_labels(encoded, resolve_post_labels(spark, root))


def _labelled_posts(spark: SparkSession, root: str) -> DataFrame:
    """(post_id, label) of the feed's posts that have a resolved label."""
    labels = resolve_post_labels(spark, root).select("post_id", "label")
    return labels.join(_posts(spark, root).select("post_id"), "post_id", "left_semi")


def shuffle_batches(spark: SparkSession, root: str, batch_size: int = BATCH_SIZE, seed: int = DEFAULT_SEED) -> DataFrame:
    """Labelled posts placed in seeded, shuffled mini-batches."""
    return B.shuffle_batches(_labelled_posts(spark, root), batch_size, seed).select("post_id", "batch_id", "slot")


def build_training_batches(spark: SparkSession, root: str, batch_size: int = BATCH_SIZE, seed: int = DEFAULT_SEED, output_path: str | None = None) -> DataFrame:
    """Labelled, encoded and shuffled mini-batches, written as a table."""
    placed = B.shuffle_batches(_labelled_posts(spark, root), batch_size, seed)
    encoded = vocabulary_encode(spark, root).select("post_id", "input_ids", "attention_mask")
    out = encoded.join(placed, "post_id").select(*encoded.columns, "label", "batch_id", "slot")
    path = output_path or scratch_path(spark, "training-batches")
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def topic_label_balance(spark: SparkSession, root: str) -> DataFrame:
    """Class balance of the resolved topic labels per language, to plan training sets."""
    first = dedupe_post_deliveries(_posts(spark, root))
    return R.topic_label_balance(L.resolve_post_labels(read_table(spark, root, "post_labels")), first)


def label_agreement(spark: SparkSession, root: str) -> DataFrame:
    """How often each annotator agrees with others on the same posts."""
    return L.label_agreement(read_table(spark, root, "post_labels"))


# ---------------------------------------------------------------- scoring


def classify_post_topics(spark: SparkSession, root: str, output_path: str | None = None, tokenizer=None, encoder=None, head_weights: DataFrame | None = None) -> DataFrame:
    """Score every distinct post with the production topic model; write the scores table."""
    scores = TP.classify_post_topics(
        _posts(spark, root),
        read_table(spark, root, "emoji_lexicon"),
        read_table(spark, root, "registry_versions"),
        head_weights or read_table(spark, root, "head_weights"),
        tokenizer=tokenizer,
        encoder=encoder,
    )
    path = output_path or scratch_path(spark, "post-topics")
    scores.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def rescore_edited_posts(spark: SparkSession, root: str, scores_path: str | None = None, output_path: str | None = None, edits_path: str | None = None, tokenizer=None, encoder=None) -> DataFrame:
    """Rescore posts that were edited since they were scored, and write the updated scores table.

    `scores_path` is a table of `classify_post_topics` (made first if there is
    none), `output_path` the place of the updated one, and `edits_path` a table
    of the texts that earlier runs scored, to which this run adds its own.
    """
    head = read_table(spark, root, "head_weights")
    scores = spark.read.parquet(scores_path) if scores_path else classify_post_topics(spark, root, None, tokenizer, encoder)
    return rescore_edited_posts_job(
        _posts(spark, root),
        read_table(spark, root, "post_edits"),
        scores,
        read_table(spark, root, "emoji_lexicon"),
        read_table(spark, root, "registry_versions"),
        TP.topic_model(head, tokenizer, encoder),
        output_path or scratch_path(spark, "post-topics"),
        edits_path or scratch_path(spark, "scored-edits"),
    )


def classify_documents(spark: SparkSession, root: str, output_path: str | None = None, tokenizer=None, encoder=None) -> DataFrame:
    """Score the text column of the shared document table, keeping every input column."""
    docs = read_table(spark, root, "documents")
    scored = TP.classify_table(
        docs,
        "text",
        read_table(spark, root, "emoji_lexicon"),
        read_table(spark, root, "registry_versions"),
        read_table(spark, root, "head_weights"),
        tokenizer=tokenizer,
        encoder=encoder,
    )
    path = output_path or scratch_path(spark, "document-topics")
    scored.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- streams


def stream_dedupe_posts(spark: SparkSession, root: str, sink: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Streaming job: pass each post on once, re-sends included, restartable."""
    sink = sink or scratch_path(spark, "posts-deduped")
    checkpoint = checkpoint or scratch_path(spark, "posts-deduped-ckpt")
    S.stream_dedupe_posts(spark, root, sink, checkpoint).awaitTermination()
    return S.read_result(spark, sink)


def stream_post_topics(spark: SparkSession, root: str, sink: str | None = None, checkpoint: str | None = None, tokenizer=None, encoder=None) -> DataFrame:
    """Streaming job: score each post once with the production topic model, restartable."""
    sink = sink or scratch_path(spark, "post-topics-stream")
    checkpoint = checkpoint or scratch_path(spark, "post-topics-ckpt")
    S.stream_post_topics(
        spark,
        root,
        sink,
        checkpoint,
        read_table(spark, root, "emoji_lexicon"),
        read_table(spark, root, "registry_versions"),
        read_table(spark, root, "head_weights"),
        tokenizer=tokenizer,
        encoder=encoder,
    ).awaitTermination()
    return S.read_result(spark, sink)
