"""Document fingerprints by consistent weighted sampling.

The terms of a text are its words, weighted by how often they occur.  For each
sample a term draws r and c from Gamma(2, 1) and b from [0, 1), all fixed by
the term's hash.  With t = floor(ln(weight) / r + b) it bids

    ln(a) = ln(c) - r * (t - b + 1)

and the lowest bid (term, t) is the sample.  Two texts agree on a sample with
a chance equal to the generalised Jaccard similarity of their weights.

Everything is Spark SQL expressions; no Python runs on the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textscore.session import cut_lineage

SAMPLES = 32


def _uniform(bits: str, shift: int) -> str:
    """A number in (0, 1) from 21 bits of a hash."""
    return f"(((shiftrightunsigned({bits}, {shift}) & 2097151L) + 0.5D) / 2097152D)"


def _bid(sample: int, log_weight: str) -> F.Column:
    """The bid of column `term`: its size in the upper 32 bits, what identifies (term, t) in the lower."""
    one, two = f"xxhash64(term, {2 * sample})", f"xxhash64(term, {2 * sample + 1})"
    r = f"(-ln({_uniform(one, 0)} * {_uniform(one, 21)}))"
    log_c = f"ln(-ln({_uniform(two, 0)} * {_uniform(two, 21)}))"
    b = _uniform(one, 42)
    t = f"floor({log_weight} / {r} + {b})"
    size = f"cast(({log_c} - {r} * ({t} - {b} + 1) + 64) * 16777216 as bigint)"
    return F.expr(f"shiftleft({size}, 32) | (xxhash64(term, {t}) & 4294967295L)")


def term_weights(texts: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """One row per text and `term` (a word's hash) with how often it occurs in each of the text `columns`.

    Rows that share the keys are counted together.  Texts that are already
    partitioned by the keys are not shuffled again.
    """
    def coded_words(i: int, column: str) -> F.Column:
        # Runs of white space leave empty words, which are dropped below.
        words = F.split(F.coalesce(column, F.lit("")), r"[\x20\x09-\x0D]")
        return F.transform(words, lambda w: F.when(w != "", F.shiftleft(F.xxhash64(w), 2).bitwiseOR(F.lit(i))))

    parts = [coded_words(i, c) for i, c in enumerate(columns)]
    coded = texts.select(*keys, F.explode(F.concat(*parts)).alias("_t")).where("_t is not null")
    column = F.col("_t").bitwiseAND(F.lit(3))
    counts = [F.sum((column == i).cast("int")).alias(f"{c}_weight") for i, c in enumerate(columns)]
    return coded.groupBy(*keys, F.shiftrightunsigned("_t", 2).alias("term")).agg(*counts)


def sample_terms(weights: DataFrame, keys: list[str], columns: list[str], samples: int = SAMPLES) -> DataFrame:
    """The lowest bids of each text column: keys and one array column `<column>_samples` each (null without terms)."""
    logs = [F.when(F.col(f"{c}_weight") > 0, F.ln(f"{c}_weight")).alias(f"_log_{c}") for c in columns]
    bids = [F.min(_bid(i, f"_log_{c}")).alias(f"_{c}_{i}") for c in columns for i in range(samples)]
    lowest = weights.select(*keys, "term", *logs).groupBy(*keys).agg(*bids)
    arrays = (F.array(*(F.col(f"_{c}_{i}") for i in range(samples))) for c in columns)
    return lowest.select(*keys, *(F.when(F.get(a, F.lit(0)).isNotNull(), a).alias(f"{c}_samples") for a, c in zip(arrays, columns)))


def fingerprint_text(samples: str) -> F.Column:
    """A fingerprint as text: eight hex digits per sample; empty for a text without words."""
    digits = F.transform(F.col(samples), lambda s: F.lower(F.lpad(F.hex(s.bitwiseAND(F.lit(4294967295))), 8, "0")))
    return F.coalesce(F.array_join(digits, ""), F.lit(""))


def likeness(a: str, b: str) -> F.Column:
    """The share of equal samples; texts without words are like each other only."""
    equal = F.aggregate(F.zip_with(a, b, lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, e: n + e)
    return F.when(F.col(a).isNull() | F.col(b).isNull(), (F.col(a).isNull() & F.col(b).isNull()).cast("double")).otherwise(equal / F.size(a))


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """(doc_id, fingerprint, samples) of every whole text; rows that share doc_id and text give one row."""
    keys = ["doc_id", "text_hash"]
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").repartition(*keys).dropDuplicates(keys)
    sampled = sample_terms(term_weights(texts, keys, ["text"]), keys, ["text"])
    named = texts.select(*keys).join(sampled, keys, "left")
    return named.select("doc_id", fingerprint_text("text_samples").alias("fingerprint"), F.col("text_samples").alias("samples"))


def _followers(documents: DataFrame) -> DataFrame:
    """Distinct documents with their successor by doc_id, the last one's being the first.

    Holds doc_id, text_hash, copies, n_chars, next_id and next_hash.  Each
    task orders one range of ids; the ranges' first documents, one row each,
    close the gaps between them.
    """
    listed = documents.groupBy("doc_id", "text_hash").agg(F.count("*").alias("copies"), F.max(F.length("text")).cast("bigint").alias("n_chars"))
    listed = cut_lineage(listed.repartitionByRange("doc_id", "text_hash").withColumn("range", F.spark_partition_id()), "document-order")
    firsts = listed.groupBy("range").agg(F.min(F.struct("doc_id", "text_hash")).alias("first"))
    ranges = Window.orderBy("range")
    after = F.coalesce(F.lead("first").over(ranges), F.first("first").over(ranges))
    firsts = firsts.select("range", after.alias("after"))
    following = F.lead(F.struct("doc_id", "text_hash")).over(Window.partitionBy("range").orderBy("doc_id", "text_hash"))
    linked = listed.withColumn("_next", following).join(F.broadcast(firsts), "range")
    linked = linked.withColumn("_next", F.coalesce("_next", "after"))
    return linked.select("doc_id", "text_hash", "copies", "n_chars", F.col("_next.doc_id").alias("next_id"), F.col("_next.text_hash").alias("next_hash"))


def compare_with_edits(documents: DataFrame) -> DataFrame:
    """Fingerprint every whole text and an edited copy, and compare them.

    In the edited copy the next document's first characters (by doc_id; after
    the last comes the first) replace the last quarter.  Returns doc_id,
    n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited and
    near_next (the likeness to the next document).  A null text counts as
    empty.  Rows that share doc_id and text give one row; of different texts
    under one doc_id the hash decides the order.  Rows with a null doc_id are
    left out.
    """
    keys = ["doc_id", "text_hash"]
    texts = documents.where(F.col("doc_id").isNotNull()).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    order = cut_lineage(_followers(texts), "document-followers")
    # A repeated row would count its words once more.
    texts = texts.repartition(*keys).dropDuplicates(keys)
    # The next document sends only the characters that replace the end.
    quarter = F.floor(F.col("n_chars") / 4).cast("int")
    asked = order.select(F.col("next_id").alias("doc_id"), F.col("next_hash").alias("text_hash"), F.col("doc_id").alias("to_id"), F.col("text_hash").alias("to_hash"), quarter.alias("quarter"))
    sent = texts.join(asked, keys).select(F.col("to_id").alias("doc_id"), F.col("to_hash").alias("text_hash"), F.substring("text", F.lit(1), F.col("quarter")).alias("tail"))
    kept = F.substring("text", F.lit(1), (F.col("n_chars") - quarter).cast("int"))
    edited = texts.join(order.select(*keys, "n_chars"), keys).join(sent, keys).select(*keys, "text", F.concat(kept, "tail").alias("edited"))

    sampled = sample_terms(term_weights(edited, keys, ["text", "edited"]), keys, ["text", "edited"])
    hashed = edited.groupBy(*keys).agg(F.max(F.sha2("edited", 256)).alias("edited_sha256"))
    prints = cut_lineage(hashed.join(sampled, keys, "left"), "fingerprints")
    following = prints.select(F.col("doc_id").alias("next_id"), F.col("text_hash").alias("next_hash"), F.col("text_samples").alias("next_samples"))
    return order.join(prints, keys).join(following, ["next_id", "next_hash"]).select(
        "doc_id", "n_chars", "edited_sha256",
        fingerprint_text("text_samples").alias("fingerprint"), fingerprint_text("edited_samples").alias("edited_fingerprint"),
        likeness("text_samples", "edited_samples").alias("near_edited"), likeness("text_samples", "next_samples").alias("near_next"),
    )
