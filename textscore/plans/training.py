"""Training a five-topic classifier on shuffled mini-batches of encoded posts.

The model is multinomial logistic regression over the bag of vocabulary ids
of a post (the encoded ids under its attention mask, start/end/pad ids
excluded).  Training is distributed by iterative parameter mixing
(McDonald et al., 2010): the mini-batches of `shuffle_batches` are dealt to
shards by batch_id; in every round each shard runs mini-batch SGD over its
batches, in batch order, starting from the current averaged model (broadcast),
and the shards' models are averaged with a Spark aggregation over
(parameter index, value) rows.  Only the averaged model, whose size is fixed
by the vocabulary and the topic count, ever reaches the driver.  The number
of shards grows with the number of examples, so every shard's group stays
bounded.

Posts whose post_id is divisible by 5 are held out: their labels never enter
training.  Held-out posts are scored by an Arrow UDF against the broadcast
model and evaluated per topic by exact ROC area.

A saved model holds its vocabulary, so it scores texts it has never seen:
`load_topic_model` gives the form that `score_posts_with_own_model` takes.

`train_topic_head` trains the production scorer's head in the same way, on the
encoder's states, with another order of the examples in every epoch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textscore.functions.joins import join_with_nulls
from textscore.functions.lookup import lookup_table
from textscore.functions.text import is_valid_text
from textscore.functions.time import utc_day
from textscore.operators import batches as B
from textscore.operators import labels as L
from textscore.operators import vocab as V
from textscore.operators.dedupe import dedupe_post_deliveries
from textscore.operators.digest import summarize_groups
from textscore.operators.head import STATE_WIDTH, TOPIC_COLUMNS, TOPIC_NAMES, TOPIC_OUTPUTS, head_topic_scores
from textscore.operators.metrics import exact_auc
from textscore.operators.models import ExtractiveSummarizerSpec
from textscore.operators.registry import TOPIC_SCORER, resolve_version
from textscore.operators.topics import encode_posts, score_posts_with_model
from textscore.session import cut_lineage, scratch_path
from textscore.sources import read_table
from textscore.sources.tables import HEAD_WEIGHTS

N_TOPICS = len(TOPIC_NAMES)
HOLDOUT_MODULUS = 5
ROWS_PER_SHARD = 50_000
ROUNDS = 8
LEARNING_RATE = 0.5
L2 = 1e-4
BATCH_SIZE = 32
SEED = 23
# Training of the head on encoder states, which are wider and denser.
HEAD_EPOCHS, HEAD_RATE, STATES_PER_SHARD = 6, 0.1, 20_000
# The head's activation rises with its input from here on.
RISES_FROM = -0.9


def _features(ids: np.ndarray, mask: np.ndarray, width: int) -> np.ndarray:
    """Bag of real token ids (specials excluded), scaled by 1/sqrt(count)."""
    x = np.zeros((len(ids), width))
    real = (mask == 1) & (ids >= len(V.RESERVED))
    rows, cols = np.nonzero(real)
    np.add.at(x, (rows, ids[rows, cols]), 1.0)
    norm = np.sqrt(np.maximum(real.sum(axis=1), 1))[:, None]
    return x / norm


def _softmax(z: np.ndarray) -> np.ndarray:
    z = z - z.max(axis=1, keepdims=True)
    e = np.exp(z)
    return e / e.sum(axis=1, keepdims=True)


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(z, -50, 50)))


def _encoded_features(width: int):
    return lambda batch: _features(np.vstack(batch["input_ids"].to_numpy()), np.vstack(batch["attention_mask"].to_numpy()), width)


def _state_features(batch: pd.DataFrame) -> np.ndarray:
    return np.vstack(batch["state"].to_numpy()).astype(np.float64)


def _train_shard(features, likelihood, model_bc, lr: float, l2: float, batch_size: int):
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        w = model_bc.value.copy()  # (N_TOPICS, width + 1), last column is the bias
        pdf = pdf.sort_values(["batch_id", "slot"])
        for start in range(0, len(pdf), batch_size):
            batch = pdf.iloc[start : start + batch_size]
            x = np.hstack([features(batch), np.ones((len(batch), 1))])
            y = np.zeros((len(batch), N_TOPICS))
            y[np.arange(len(batch)), batch["label"].to_numpy()] = 1.0
            p = likelihood(x @ w.T)
            grad = (p - y).T @ x / len(batch) + l2 * w
            w -= lr * grad
        flat = w.ravel()
        return pd.DataFrame({"k": np.arange(flat.size, dtype=np.int64), "v": flat})

    return fit


def mixed_model(dealt: DataFrame, w: np.ndarray, features, likelihood, lr: float, l2: float, batch_size: int = BATCH_SIZE) -> np.ndarray:
    """One round: every shard trains on its rows from `w`, in order and `batch_size` at a time, and the shards' models are averaged."""
    bc = dealt.sparkSession.sparkContext.broadcast(w)
    parts = dealt.groupBy("shard").applyInPandas(_train_shard(features, likelihood, bc, lr, l2, batch_size), "k long, v double")
    flat = np.zeros(w.size)
    for r in parts.groupBy("k").agg(F.avg("v").alias("v")).collect():
        flat[r["k"]] = r["v"]
    bc.unpersist()
    return flat.reshape(w.shape)


def train_topic_classifier(batches: DataFrame, width: int, rounds: int = ROUNDS, lr: float = LEARNING_RATE, l2: float = L2) -> np.ndarray:
    """Averaged softmax-regression weights (N_TOPICS x width+1) from a batches table."""
    n = batches.count()
    shards = max(1, -(-n // ROWS_PER_SHARD))
    dealt = batches.withColumn("shard", F.pmod(F.col("batch_id"), F.lit(shards)))
    w = np.zeros((N_TOPICS, width + 1))
    for _ in range(rounds):
        w = mixed_model(dealt, w, _encoded_features(width), _softmax, lr, l2)
    return w


def score_udf(w: np.ndarray, width: int, spark: SparkSession):
    """(input_ids, attention_mask) -> per-topic probabilities, with the model broadcast once."""
    bc = spark.sparkContext.broadcast(w)

    def fn(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        model = bc.value
        for ids_s, mask_s in batches:
            ids = np.vstack(ids_s.to_numpy())
            mask = np.vstack(mask_s.to_numpy())
            x = np.hstack([_features(ids, mask, width), np.ones((len(ids), 1))])
            p = _softmax(x @ model.T)
            yield pd.Series(list(p))

    return F.pandas_udf(fn, "array<double>")


def save_topic_classifier(spark: SparkSession, w: np.ndarray, width: int, path: str, vocabulary: dict[str, int] | None = None) -> None:
    """Write the fitted weights and the vocabulary they belong to, one row per topic in topic order, as a table."""
    rows = [(k, TOPIC_NAMES[k], [float(v) for v in w[k, :width]], float(w[k, width]), vocabulary) for k in range(N_TOPICS)]
    schema = "topic_index int, topic string, weights array<double>, bias double, vocabulary map<string,int>"
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(path)


def load_topic_classifier(spark: SparkSession, path: str) -> np.ndarray:
    """The weights written by `save_topic_classifier` (one row per topic; a bounded table)."""
    rows = spark.read.parquet(path).orderBy("topic_index").collect()
    if [r["topic_index"] for r in rows] != list(range(N_TOPICS)):
        raise ValueError("a saved topic classifier needs exactly one row per topic, in topic order")
    return np.array([[*r["weights"], r["bias"]] for r in rows], dtype=np.float64)


@dataclass(frozen=True)
class FittedTopicModel:
    """A fitted classifier for normalised texts: its vocabulary and weights, small enough to travel to every worker."""

    vocabulary: tuple[tuple[str, int], ...]
    weights: tuple[tuple[float, ...], ...]

    def load(self):
        return _LoadedTopicModel(dict(self.vocabulary), np.array(self.weights))


class _LoadedTopicModel:
    def __init__(self, vocabulary: dict[str, int], weights: np.ndarray):
        self.ids = {token: i for token, i in vocabulary.items() if i >= len(V.RESERVED)}
        self.rows, self.bias = np.ascontiguousarray(weights[:, :-1].T), weights[:, -1]

    def predict(self, texts: pd.Series) -> np.ndarray:
        """Texts x topics, from the words that an encoded text has room for."""
        room = V.SEQUENCE_LENGTH - 2
        known = [[self.ids[t] for t in [t for t in text.split(" ") if t][:room] if t in self.ids] for text in texts]
        # Added up text by text, so that a score doesn't depend on the texts around it.
        z = np.array([self.rows[ids].sum(axis=0) / np.sqrt(max(len(ids), 1)) for ids in known]).reshape(-1, len(self.bias))
        return _softmax(z + self.bias)


def load_topic_model(spark: SparkSession, path: str) -> FittedTopicModel:
    """The model that `fit_topic_classifier` saved at `path`, ready to score texts."""
    weights = load_topic_classifier(spark, path)
    vocabulary = spark.read.parquet(path).select("vocabulary").first()[0]
    if not vocabulary:
        raise ValueError(f"the model at {path} was saved without its vocabulary")
    return FittedTopicModel(tuple(sorted(vocabulary.items())), tuple(map(tuple, weights.tolist())))


def score_posts_with_own_model(spark: SparkSession, root: str, model=None, model_name: str = "fitted", output_path: str | None = None) -> DataFrame:
    """Score every post with a topic model of your own, and write the scores table.

    `model` is a spec whose `load()` returns an object with `predict(texts)`:
    five scores from 0 to 1 for each normalised text, in topic order.  Without
    one, `fit_topic_classifier` first fits and saves a model from the same tables.
    """
    scored = score_posts_with_model(read_table(spark, root, "posts"), read_table(spark, root, "emoji_lexicon"), model or _fitted_model(spark, root))
    path = output_path or scratch_path(spark, "own-topic-scores")
    scored.select("post_id", F.lit(model_name).alias("model_name"), *TOPIC_COLUMNS).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def _fitted_model(spark: SparkSession, root: str) -> FittedTopicModel:
    path = scratch_path(spark, "topic-classifier")
    fit_and_save(spark, root, path)
    return load_topic_model(spark, path)


def digest_topics_by_day(spark: SparkSession, root: str, model=None, output_path: str | None = None, summarizer=ExtractiveSummarizerSpec) -> DataFrame:
    """One short digest per day, language and topic of what its posts say, written as a table.

    Topics come from `model`, as in `score_posts_with_own_model`; a post belongs
    to the topic with its highest score.  Every post with text counts.
    """
    lexicon = read_table(spark, root, "emoji_lexicon")
    posts = dedupe_post_deliveries(read_table(spark, root, "posts")).where(is_valid_text("text"))
    scored = score_posts_with_model(posts, lexicon, model or _fitted_model(spark, root))
    scores = F.array(*TOPIC_COLUMNS)
    topic = F.element_at(F.array(*map(F.lit, TOPIC_NAMES)), F.array_position(scores, F.array_max(scores)).cast("int"))
    rows = posts.join(scored.select("post_id", topic.alias("topic")), "post_id")
    rows = cut_lineage(rows.select(utc_day("created_at").alias("day"), "lang", "topic", "created_at", "post_id", "text"), "posts-by-topic")
    keys = ["day", "lang", "topic"]
    minute = F.floor(F.unix_micros("created_at") / 60_000_000)
    digests = summarize_groups(rows, keys, ["created_at", "post_id"], "text", minute, summarizer=summarizer)
    counts = rows.groupBy(*keys).agg(F.count("*").alias("n_posts"))
    path = output_path or scratch_path(spark, "topic-digests")
    join_with_nulls(counts, digests, keys).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def fit_and_save(spark: SparkSession, root: str, model_path: str) -> tuple[DataFrame, np.ndarray]:
    """Fit the classifier and save it with its vocabulary; returns all labelled examples and the weights."""
    posts, lex = read_table(spark, root, "posts"), read_table(spark, root, "emoji_lexicon")
    tokens = cut_lineage(V.all_post_tokens(posts, lex), "post-tokens")
    vocabulary = V.vocabulary_ids(V.build_vocabulary(tokens.where(F.col("tokens").isNotNull())))
    encoded = V.encode_with_vocabulary(tokens, lookup_table(vocabulary, "int"))
    resolved = L.resolve_post_labels(read_table(spark, root, "post_labels"))
    labelled = L.attach_labels(encoded, resolved).where(F.col("label").isNotNull())
    # A post with null text has no encoding and cannot be an example.
    examples = labelled.where(F.col("input_ids").isNotNull())
    width = V.VOCABULARY_SIZE + len(V.RESERVED)

    train_path = scratch_path(spark, "classifier-batches")
    B.shuffle_batches(examples.where(~held_out()), BATCH_SIZE, SEED).write.mode("overwrite").parquet(train_path)
    w = train_topic_classifier(spark.read.parquet(train_path), width)
    save_topic_classifier(spark, w, width, model_path, vocabulary)
    return examples, w


def held_out():
    """Whether a post is kept out of training."""
    return F.pmod(F.col("post_id"), F.lit(HOLDOUT_MODULUS)) == 0


def fit_topic_classifier(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Train on the non-held-out labelled posts; report held-out counts and ROC area per topic."""
    examples, w = fit_and_save(spark, root, model_path or scratch_path(spark, "topic-classifier"))
    held, width = held_out(), w.shape[1] - 1
    test = examples.where(held)
    scored = test.select("label", score_udf(w, width, spark)(F.col("input_ids"), F.col("attention_mask")).alias("p"))
    long = scored.select(
        "label", F.posexplode("p").alias("topic_index", "score")
    ).withColumn("positive", F.col("label") == F.col("topic_index"))
    auc = exact_auc(long, ["topic_index"], "score", "positive")
    counts = examples.groupBy(F.col("label").alias("topic_index")).agg(
        F.count_if(~held).alias("n_train"), F.count_if(held).alias("n_test")
    )
    topics = spark.createDataFrame([(k, TOPIC_NAMES[k]) for k in range(N_TOPICS)], "topic_index int, topic string")
    out = topics.join(counts, "topic_index", "left").join(auc.select("topic_index", "auc"), "topic_index", "left")
    return out.select(
        F.col("topic_index").cast("int"),
        "topic",
        F.coalesce("n_train", F.lit(0)).cast("bigint").alias("n_train"),
        F.coalesce("n_test", F.lit(0)).cast("bigint").alias("n_test"),
        "auc",
    )


def fit_topic_head(examples: DataFrame, epochs: int = HEAD_EPOCHS, batch_size: int = BATCH_SIZE, seed: int = SEED) -> DataFrame:
    """A new topic head, as a table of the form of head_weights, from (post_id, state, label) examples.

    `examples` is a stored table: it is read several times.  Every epoch takes
    each example once, in a new order within its shard.  The weights are then
    scaled so that no example's input to the activation falls below the range
    in which scores rise with it.  Outputs that name no topic are zero.
    """
    ranked, n = B.ranked_examples(examples, seed, rows_per_shard=STATES_PER_SHARD)
    if not n:
        raise ValueError("there are no examples to train the head on")
    w = np.zeros((N_TOPICS, STATE_WIDTH + 1))
    for epoch in range(epochs):
        dealt = B.epoch_batches(ranked, n, epoch, batch_size, seed)
        w = mixed_model(dealt, w, _state_features, _sigmoid, HEAD_RATE / (1 + 0.3 * epoch), L2, batch_size)

    bc = examples.sparkSession.sparkContext.broadcast(w)

    @F.pandas_udf("double")
    def lowest(states: pd.Series) -> pd.Series:
        return pd.Series((np.vstack(states.to_numpy()) @ bc.value[:, :-1].T + bc.value[:, -1]).min(axis=1))

    low = ranked.agg(F.min(lowest("state"))).first()[0]
    w = w * min(1.0, RISES_FROM / min(low, RISES_FROM))
    head = np.zeros((STATE_WIDTH, STATE_WIDTH + 1))
    head[TOPIC_OUTPUTS] = w
    rows = [(i, row[:-1], row[-1]) for i, row in enumerate(head.tolist())]
    return examples.sparkSession.createDataFrame(rows, HEAD_WEIGHTS)


def train_topic_head(spark: SparkSession, root: str, head_path: str | None = None, epochs: int = HEAD_EPOCHS, batch_size: int = BATCH_SIZE, seed: int = SEED, tokenizer=None, encoder=None) -> DataFrame:
    """Train the topic head on labelled posts, write it, and score the held-out posts with it.

    Scoring jobs take the written table as their `head_weights`.
    """
    version = resolve_version(read_table(spark, root, "registry_versions"), TOPIC_SCORER, stage="production").version
    labels = L.resolve_post_labels(read_table(spark, root, "post_labels")).select("post_id", "label")
    texts = dedupe_post_deliveries(read_table(spark, root, "posts")).where(is_valid_text("text")).select("post_id", "text")
    states = encode_posts(texts.join(labels, "post_id", "left_semi"), read_table(spark, root, "emoji_lexicon"), tokenizer, encoder)
    examples = cut_lineage(states.join(labels, "post_id"), "head-examples")
    path = head_path or scratch_path(spark, "topic-head")
    fit_topic_head(examples.where(~held_out()), epochs, batch_size, seed).write.mode("errorifexists").parquet(path)
    held = examples.where(held_out())
    scores = head_topic_scores(held.withColumn("encoder_version", F.lit(version)), spark.read.parquet(path))
    return held.select("post_id", "label").join(scores, "post_id").select("post_id", "label", *TOPIC_COLUMNS)
