"""How text filters interact: what each removes, alone and after others, in every order.

Each document is judged once by all filters, as a mask of those it fails.
Everything the audit reports follows from how many documents have each mask.

Four filters need only the document.  The fifth, repeated texts, needs all
documents: they are dealt by ranges of their first characters, and each range
enters its full texts into a radix trie, whose terminals hold the smallest id.
The prefixes that separate the ranges are as long as it takes to split the
corpus evenly.  Before that, every task enters its own texts into tries, so
that of a text with any number of copies only a few travel.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import permutations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textscore.llm.arrow import text_slices

FILTERS = "ABCDE"
REPEATED = 1 << FILTERS.index("E")
LEAST_WORDS = 200
UPPER_CASE = bytes(range(ord("A"), ord("Z") + 1))
SYMBOLS = b"#$%&*|"

# Text that one trie holds at once, and texts that are sampled to find the ranges.
TRIE_BYTES = 16_000_000
SAMPLED_TEXTS, SAMPLED_BYTES = 20_000, 2_000

JUDGED = "doc_id bigint, part string, mask int, copies bigint"


class TextTrie:
    """A compressed trie of byte strings; each terminal holds the smallest id entered with its text."""

    __slots__ = ("label", "children", "least")

    def __init__(self, label: bytes = b""):
        self.label, self.children, self.least = label, {}, None

    def insert(self, text: bytes, doc_id: int | None) -> "TextTrie":
        """Enter a text and return its terminal.  A null id counts as larger than all others."""
        node, at = self, 0
        while at < len(text):
            child = node.children.get(text[at])
            if child is None:
                child = node.children[text[at]] = TextTrie(text[at:])
            elif not text.startswith(child.label, at):
                child = node._split(child, text, at)
            node, at = child, at + len(child.label)
        if doc_id is not None and (node.least is None or doc_id < node.least):
            node.least = doc_id
        return node

    def _split(self, child: "TextTrie", text: bytes, at: int) -> "TextTrie":
        """Put a node between this one and `child`, where `text` leaves the child's label."""
        same, differs = 1, len(child.label)
        while differs - same > 1:
            middle = (same + differs) // 2
            if text.startswith(child.label[:middle], at):
                same = middle
            else:
                differs = middle
        between = TextTrie(child.label[:same])
        child.label = child.label[same:]
        between.children[child.label[0]] = child
        self.children[text[at]] = between
        return between


def failed_filters(text: bytes, n_chars: int) -> int:
    """Mask of the filters A to D that a text fails."""
    words = text.split()
    few = len(words) < LEAST_WORDS
    repetitive = 100 * len(set(words)) < 50 * len(words)
    shouting = 100 * (len(text) - len(text.translate(None, UPPER_CASE))) > 3 * n_chars
    symbols = len(text.translate(None, SYMBOLS)) < len(text)
    return few | repetitive << 1 | shouting << 2 | symbols << 3


def separating_prefixes(texts: list[bytes], ranges: int) -> list[bytes]:
    """The shortest prefixes that cut sorted sample texts into about `ranges` equal runs."""
    texts = sorted(texts)
    cuts = []
    for i in range(1, ranges):
        at = i * len(texts) // ranges
        low, high = (texts[at - 1], texts[at]) if at else (b"", b"")
        if low < high:
            differs = next((n for n, (a, b) in enumerate(zip(low, high)) if a != b), len(low))
            cuts.append(high[: differs + 1])
    return sorted(set(cuts))


def judge_documents(documents: DataFrame, part_column: str = "lang") -> DataFrame:
    """doc_id, part, mask of the failed filters (bit 0 for A to bit 4 for E) and copies, for every document.

    A null text is empty, a null part the empty string.  A text is repeated if
    a smaller doc_id has the same one; rows that repeat a doc_id and its text
    become one row with their number as `copies`.  A null doc_id counts as
    larger than all others.  An empty table gives no rows; other columns are
    ignored.
    """
    rows = documents.select("doc_id", F.coalesce(F.col(part_column).cast("string"), F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    n_rows, n_bytes = rows.agg(F.count("*"), F.sum(F.octet_length("text").cast("bigint"))).first()
    ranges = 1 + (n_bytes or 0) // TRIE_BYTES
    share = min(1.0, SAMPLED_TEXTS / max(n_rows, 1))
    sampled = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(2**40)) < int(share * 2**40)) if ranges > 1 else rows.limit(0)
    sample = sampled.select(F.substring(F.encode("text", "utf-8"), 1, SAMPLED_BYTES).alias("text")).distinct().toArrow()["text"].to_pylist()
    cuts = separating_prefixes(sample, ranges)

    judged = rows.mapInArrow(_judge(cuts), JUDGED + ", text binary, range int")
    dealt = judged.repartitionById(len(cuts) + 1, F.col("range"))
    return dealt.mapInArrow(_find_repeated, JUDGED)


def _judge(cuts: list[bytes]):
    """Judges documents by themselves; a text found again in the same slice doesn't travel."""

    def judge(batches):
        for batch in text_slices(batches, TRIE_BYTES):
            texts = batch["text"].cast(pa.binary()).to_pylist()
            masks = [failed_filters(t, n) for t, n in zip(texts, pc.utf8_length(batch["text"]).to_pylist())]
            for rows, text in _merged(zip(batch["doc_id"].to_pylist(), batch["part"].to_pylist(), masks, [1] * len(texts), texts)):
                # Rows that are known to be repeated only pass through, so any range will do.
                ranges = [(r[0] or 0) % (len(cuts) + 1) if t is None else bisect_right(cuts, t) for r, t in zip(rows, text)]
                yield _batch(rows, {"text": pa.array(text, pa.binary()), "range": pa.array(ranges, pa.int32())})

    return judge


def _find_repeated(batches):
    """Marks repeated texts of a range of texts."""

    def rows():
        for batch in batches:
            yield from zip(*(batch[c].to_pylist() for c in ("doc_id", "part", "mask", "copies", "text")))

    for found, _ in _merged(rows()):
        yield _batch(found, {})


def _merged(rows, most: int = 50_000):
    """Enter all texts into a trie, then give (doc_id, part, mask, copies) rows and their texts, in lists of `most`.

    Texts are None for repeated rows: nothing else has to be found out about them.
    """
    trie, firsts, others = TextTrie(), {}, []
    for doc_id, part, mask, copies, text in rows:
        if text is None:
            others.append((doc_id, part, mask, copies, None))
            continue
        terminal = trie.insert(text, doc_id)
        key = (id(terminal), doc_id, part)
        if key in firsts:
            firsts[key][3] += copies
        else:
            firsts[key] = [doc_id, part, mask, copies, terminal, text]
    done, texts = [], []
    for doc_id, part, mask, copies, terminal, *text in [*others, *firsts.values()]:
        repeated = terminal is not None and terminal.least is not None and (doc_id is None or terminal.least < doc_id)
        done.append((doc_id, part, mask | REPEATED if repeated else mask, copies))
        texts.append(None if repeated or terminal is None else text[0])
        if len(done) == most:
            yield done, texts
            done, texts = [], []
    if done:
        yield done, texts


def _batch(rows: list[tuple], more: dict) -> pa.RecordBatch:
    doc_id, part, mask, copies = zip(*rows)
    columns = {"doc_id": pa.array(doc_id, pa.int64()), "part": pa.array(part, pa.string()), "mask": pa.array(mask, pa.int32()), "copies": pa.array(copies, pa.int64())}
    return pa.RecordBatch.from_pydict(columns | more)


def audit_filters(judged: DataFrame, labels: DataFrame) -> DataFrame:
    """What every filter removes in every order: one row per part, order of the filters and step.

    `judged` comes from `judge_documents`; `labels` has doc_id, quality and
    toxic (1 for good and toxic documents).  A document with several labels is
    good or toxic if one of them says so.  Counts of documents after a step:
    kept, removed by it, redundant (fail it, but were removed before),
    unique_fails (fail only this filter), good_lost and toxic_lost (removed, and
    good or toxic), and shapley: what the filter removes in all orders together.
    """
    flags = labels.where("doc_id is not null").groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    joined = judged.join(flags, "doc_id", "left")
    masks = joined.groupBy("part", "mask").agg(
        F.sum("copies").alias("n"),
        F.sum(F.when(F.col("good"), F.col("copies")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("toxic"), F.col("copies")).otherwise(0)).alias("toxic"),
    )
    steps = []
    for order in permutations(FILTERS):
        before = 0
        for step, name in enumerate(order, 1):
            bit = 1 << FILTERS.index(name)
            steps.append(F.struct(F.lit("".join(order)).alias("filter_order"), F.lit(step).alias("step"), F.lit(bit).alias("bit"), F.lit(before).alias("before")))
            before |= bit
    # 600 steps meet at most 32 masks per part.
    every = masks.withColumn("_s", F.explode(F.array(*steps))).select("part", "mask", "n", "good", "toxic", "_s.*")
    fails = F.col("mask").bitwiseAND(F.col("bit")) != 0
    gone = F.col("mask").bitwiseAND(F.col("before")) != 0

    def total(condition, column="n"):
        return F.sum(F.when(condition, F.col(column)).otherwise(0)).cast("bigint")

    counts = every.groupBy("part", "filter_order", "step", "bit").agg(
        total(~fails & ~gone).alias("kept"),
        total(fails & ~gone).alias("removed"),
        total(fails & gone).alias("redundant"),
        total(F.col("mask") == F.col("bit")).alias("unique_fails"),
        total(fails & ~gone, "good").alias("good_lost"),
        total(fails & ~gone, "toxic").alias("toxic_lost"),
    )
    return counts.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "bit"))).drop("bit")
