"""Score texts with a recurrent language model and with plain word frequencies.

Word counts cover all training texts.  The recurrent model predicts the
commonest words; every other word is one event of the model times its share
among the other words, so both scores are log10 probabilities over the same
words.  Training is split over the tasks: each trains a copy of the model on
its own texts, and the copies are averaged after every round.
"""

from __future__ import annotations

import math
import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textscore.llm.arrow import text_slices
from textscore.llm.gated_model import GatedModel
from textscore.llm.word_hashes import mix, word_hashes
from textscore.session import cut_lineage

VOCABULARY = 4_000
# Counts of this many words are sent to every task; the counts of rarer words are joined.
SHIPPED_COUNTS = 150_000
# Every round trains on another part of the training texts; together they cover all.
ROUNDS = 3
END = int(mix(np.array([0x656E64], np.uint64)).view(np.int64)[0])


def _token_lists(texts: pa.Array) -> list[np.ndarray]:
    """Hashes of each text's words and the end mark."""
    words, bounds = word_hashes(texts)
    ended = np.insert(words.view(np.int64), bounds[1:], END)
    return np.split(ended, (bounds[1:] + np.arange(1, len(bounds)))[:-1])


def count_tokens(documents: DataFrame) -> DataFrame:
    """(token, n) over all texts; a token is a word's hash or the end mark."""

    def count(batches):
        for rows in text_slices(batches):
            tokens, counts = np.unique(np.concatenate(_token_lists(rows.column("text"))), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(tokens), pa.array(counts)], ["token", "n"])

    return documents.select("text").mapInArrow(count, "token bigint, n bigint").groupBy("token").agg(F.sum("n").alias("n"))


def _lookup(sorted_keys: np.ndarray, values: np.ndarray, keys: np.ndarray, missing: int) -> np.ndarray:
    if not len(sorted_keys):
        return np.full(len(keys), missing)
    at = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return np.where(sorted_keys[at] == keys, values[at], missing)


def _average(batches):
    total, words = None, 0
    for batch in batches:
        for n, data in zip(batch.column("n").to_pylist(), batch.column("weights").to_pylist()):
            weights = pickle.loads(data)
            total = {k: n * v + (total[k] if total else 0) for k, v in weights.items()}
            words += n
    if words:
        data = pickle.dumps({k: (v / words).astype(np.float32) for k, v in total.items()})
        yield pa.RecordBatch.from_arrays([pa.array([words], pa.int64()), pa.array([data], pa.binary())], ["n", "weights"])


def train_model(documents: DataFrame, vocabulary: np.ndarray, counts: np.ndarray, others: float) -> GatedModel:
    """Train on all texts, each read once: a document's round is chosen by the hash of its id."""
    model = GatedModel(counts, others)
    order = np.argsort(vocabulary)
    keys, numbers = vocabulary[order], order
    for part in range(ROUNDS):
        chosen = documents.where(F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(ROUNDS)) == part).select("text")

        def train(batches):
            local = model
            words = 0
            for rows in text_slices(batches):
                words += local.train([_lookup(keys, numbers, t, len(keys)) for t in _token_lists(rows.column("text"))])
            if words:
                yield pa.RecordBatch.from_arrays([pa.array([words], pa.int64()), pa.array([pickle.dumps(local.weights)], pa.binary())], ["n", "weights"])

        trained = chosen.mapInArrow(train, "n bigint, weights binary")
        # Averaged in two steps, so that the driver gets about the square root of the number of copies.
        groups = max(1, math.isqrt(documents.rdd.getNumPartitions()))
        averaged = trained.repartition(groups).mapInArrow(_average, "n bigint, weights binary").collect()
        batch = pa.RecordBatch.from_pylist([r.asDict() for r in averaged], pa.schema([("n", pa.int64()), ("weights", pa.binary())]))
        for result in _average([batch]):
            model.weights = pickle.loads(result.column("weights")[0].as_py())
    return model


def score_texts(documents: DataFrame, held_out: F.Column) -> DataFrame:
    """Score every whole text with models that never saw the held-out rows.

    Returns doc_id, held_out, n_tokens (words and one end), n_known (tokens
    seen in training), train_tokens, base_score (word frequencies) and score
    (recurrent model), both log10.  A null text counts as empty: one end.
    Repeated rows are scored one by one.  Without any training text all words
    are equally unknown and both scores agree.
    """
    rows = documents.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "text")
    training = rows.where(~F.col("held_out"))
    counted = cut_lineage(count_tokens(training), "token-counts")
    n_all, n_types = counted.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    shipped = counted.orderBy(F.desc("n"), "token").limit(SHIPPED_COUNTS).toPandas()
    tokens, counts = (shipped[c].to_numpy(dtype=np.int64) for c in ("token", "n"))
    head = min(VOCABULARY, len(tokens))
    others = int(n_all - counts[:head].sum())
    model = train_model(training, tokens[:head], counts[:head], others)

    order = np.argsort(tokens)
    keys, places = tokens[order], order
    every = math.log10(n_all + 0.5 * (n_types + 1))
    beyond = math.log10(others + 0.5 * (n_types - head + 1))
    logs = np.append(np.log10(counts + 0.5), 0.0)

    def score(batches):
        for batch in text_slices(batches, 24_000_000):
            found = _token_lists(batch.column("text"))
            texts = [_lookup(keys, places, t, len(keys)) for t in found]
            sizes = np.array([len(t) for t in texts])
            frequent = np.array([logs[t].sum() for t in texts])
            outside = np.array([logs[t[t >= head]].sum() - beyond * (t >= head).sum() for t in texts])
            recurrent = model.score([np.minimum(t, head) for t in texts]) / math.log(10)
            rare = [f[t == len(keys)] for f, t in zip(found, texts)]
            columns = [pa.array(sizes, pa.int64()), pa.array(frequent - every * sizes), pa.array(recurrent + outside), pa.array(rare, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("held_out"), *columns], ["doc_id", "held_out", "n_tokens", "base", "recurrent", "rare"])

    scored = rows.mapInArrow(score, "doc_id bigint, held_out boolean, n_tokens bigint, base double, recurrent double, rare array<bigint>")
    scored = cut_lineage(scored.withColumn("row", F.monotonically_increasing_id()), "text-scores")
    # The rarer words' counts: both scores lack their logarithms so far.
    rare = scored.select("row", F.explode("rare").alias("token")).join(counted, "token", "left").groupBy("row")
    n = F.coalesce("n", F.lit(0))
    rare = rare.agg(F.sum(F.log10(n + 0.5)).alias("logs"), F.sum((n == 0).cast("int")).alias("unknown"))
    logs_ = F.coalesce("logs", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_tokens") - F.coalesce("unknown", F.lit(0))).alias("n_known"), F.lit(int(n_all)).cast("bigint").alias("train_tokens"),
        (F.col("base") + logs_).alias("base_score"), (F.col("recurrent") + logs_).alias("score"),
    )
