"""Find benchmark items in documents with spaced seeds.

A mask lays over neighbouring words and ignores some of them.  Windows of a
document and of an item that agree on the other words share a hash, also when
an ignored word was replaced.  Such hits only propose places; there the item's
words are compared with the document's.  Items too short for that are looked up
as whole phrases.

Everything is Spark SQL expressions; no Python runs on the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 1: compared, 0: ignored.  Together they hit every place where 70 % of at least eight words are equal.
MASKS = ("1111", "11011", "110101", "11000011")
SPAN = 8
# Shorter items must occur word for word.
LEAST_WORDS = 8
LEAST_EQUAL = 0.7
# A quoted part counts as well: this many neighbouring words, of which so many are equal.
RUN, RUN_EQUAL = 13, 11
# Words that may be inserted or left out, in balance, before a place counts as another one.
SHIFT = 3
# Above this many seeds the items are joined by a shuffle instead of a broadcast (about 100 bytes each).
BROADCAST_SEEDS = 1_000_000


def _words(text) -> F.Column:
    """Lower-case runs of letters and digits."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def _word_hashes(text) -> F.Column:
    return F.transform(_words(text), lambda w: F.xxhash64(w))


def _seeds(rows: DataFrame, position: str, masks: Sequence[str] = MASKS) -> DataFrame:
    """One row per mask and place in the word hashes `words`: its 0-based `position` and `seed` (null past the end).

    A row carries the word hashes of its window only, never its document's array.
    """
    kept = [c for c in rows.columns if c != "words"]
    n = F.size("words")
    shifted = [F.slice("words", i + 1, n).alias(f"_w{i}") for i in range(SPAN)]
    places = F.slice(F.sequence(F.lit(0), n), F.lit(1), n).alias(position)
    spread = rows.select(*kept, F.inline(F.arrays_zip(places, *shifted)))
    hashes = []
    for m, mask in enumerate(masks):
        seed = F.xxhash64(F.lit(m), *(F.col(f"_w{i}") for i, bit in enumerate(mask) if bit == "1"))
        hashes.append(F.when(F.col(f"_w{len(mask) - 1}").isNotNull(), seed))
    return spread.select(*kept, position, F.explode(F.array(*hashes)).alias("seed")).where("seed is not null")


def _equal_in_order() -> F.Column:
    """How many of the item's `words` stand in the `window` in order, each at most `SHIFT` words off its place."""
    shifts = range(2 * SHIFT + 1)

    def read(best, i):
        # best[d]: equal words so far that end at most d - SHIFT words off.
        word = F.get("words", i)
        matched = (F.greatest(F.lit(0), *(F.get(best, F.lit(e)) for e in range(d + 1))) + F.coalesce((F.get("window", i + d) == word).cast("int"), F.lit(0)) for d in shifts)
        return F.array(*(F.greatest(m, F.get(best, F.lit(d + 1))) if d < 2 * SHIFT else m for d, m in enumerate(matched)))

    return F.array_max(F.aggregate(F.sequence(F.lit(0), F.size("words") - 1), F.array(*(F.lit(0) for _ in shifts)), read))


def _equal_in_a_run() -> F.Column:
    """The most equal words among `RUN` neighbours of the item, all exactly in place."""

    def read(state, i):
        equal = F.coalesce((F.get("window", i + SHIFT) == F.get("words", i)).cast("int"), F.lit(0))
        last = F.shiftleft(state["last"], 1).bitwiseOR(equal).bitwiseAND(F.lit(2**RUN - 1))
        return F.struct(last.alias("last"), F.greatest(state["most"], F.bit_count(state["last"])).alias("most"))

    start = F.struct(F.lit(0).alias("last"), F.lit(0).alias("most"))
    return F.aggregate(F.sequence(F.lit(0), F.size("words") - 1), start, read, lambda s: F.greatest(s["most"], F.bit_count(s["last"])))


def _find_phrases(documents: DataFrame, items: DataFrame) -> DataFrame | None:
    """(doc_id, item_id, n_words, n_equal) for short items that stand in a document word for word; None without items."""
    lengths = sorted(n for (n,) in items.select(F.size("words")).distinct().collect())
    if not lengths:
        return None
    # An item's seed is that of a mask as long as the item, so that only whole phrases meet.
    seeds = (F.when(F.size("words") == n, F.xxhash64(F.lit(m), *(F.get("words", F.lit(i)) for i in range(n)))) for m, n in enumerate(lengths))
    phrases = items.select("item_id", F.size("words").alias("n_words"), F.coalesce(*seeds).alias("seed"))
    if phrases.count() <= BROADCAST_SEEDS:
        phrases = F.broadcast(phrases)
    hits = _seeds(documents.select("doc_id", _word_hashes(F.col("text")).alias("words")), "at", ["1" * n for n in lengths])
    return hits.join(phrases, "seed").select("doc_id", "item_id", "n_words", F.col("n_words").alias("n_equal"))


def find_benchmark_items(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, n_words, n_equal) for every document that holds a benchmark item or a longer part of one.

    An item is held where at least 70 % of its words stand in order, also with
    a few words inserted or left out, or where 11 of 13 neighbouring words
    stand in place.  An item of fewer than eight words must stand there as a
    whole, word for word.  Case and punctuation do not matter; n_equal counts
    the equal words at the best place.  Null texts and texts without words
    match nothing, and an empty table gives no rows.  Repeated rows of one
    doc_id or item_id give one row.  Other columns are ignored.
    """
    items = benchmark.select("item_id", _word_hashes(F.col("text")).alias("words")).distinct()
    phrases = _find_phrases(documents, items.where(F.size("words").between(1, LEAST_WORDS - 1)))
    items = items.where(F.size("words") >= LEAST_WORDS)
    items = items.withColumn("_item", F.xxhash64("item_id", "words"))
    seeds = _seeds(items.select("_item", F.size("words").alias("n_words"), "words"), "item_at").distinct()
    if seeds.count() <= BROADCAST_SEEDS:
        seeds, items = F.broadcast(seeds), F.broadcast(items)
    texts = documents.select(F.xxhash64("doc_id", "text").alias("_row"), "doc_id", "text")
    hits = _seeds(texts.select("_row", _word_hashes(F.col("text")).alias("words")), "at").join(seeds, "seed")
    places = hits.select("_row", F.struct("_item", "n_words", (F.col("at") - F.col("item_at")).alias("place")).alias("_place")).groupBy("_row").agg(F.collect_set("_place").alias("_places"))

    def window(words, p):
        around = F.sequence(p["place"] - SHIFT, p["place"] + p["n_words"] + (SHIFT - 1))
        return F.struct(p["_item"].alias("_item"), F.transform(around, lambda i: F.get(words, i)).alias("window"))

    # The array of one element has the words split and hashed once, not once for every place.
    windows = F.flatten(F.transform(F.array(_word_hashes(F.col("text"))), lambda words: F.transform("_places", lambda p: window(words, p))))
    found = texts.join(places, "_row").select("doc_id", F.inline(windows)).join(items, "_item")
    compared = found.select("doc_id", "item_id", F.size("words").alias("n_words"), _equal_in_order().alias("n_equal"), _equal_in_a_run().alias("_run"))
    held = compared.where((F.col("n_equal") >= LEAST_EQUAL * F.col("n_words")) | (F.col("_run") >= RUN_EQUAL))
    held = held.select("doc_id", "item_id", "n_words", "n_equal")
    held = held.unionByName(phrases) if phrases else held
    return held.groupBy("doc_id", "item_id").agg(F.max("n_words").alias("n_words"), F.max("n_equal").alias("n_equal"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns; rows with a null doc_id stay."""
    held = find_benchmark_items(documents, benchmark).select("doc_id").distinct()
    return documents.join(held, "doc_id", "left_anti").select(documents.columns)
