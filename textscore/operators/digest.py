"""One summary of many short texts, however many there are.

The texts of a group, joined in order, form one document that may be far too
large for a task.  So it is never put together: every text's place in it
follows from how many words lie before it, which partial sums tell.  The texts
are then gathered into parts of the model's input budget, the parts are
summarised side by side, and their summaries are treated in the same way until
one is left.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textscore.functions.joins import join_with_nulls
from textscore.functions.text import word_count, words
from textscore.operators.models import ExtractiveSummarizerSpec, GenerationConfig, summarize_column
from textscore.operators.summarize import DEFAULT_CONFIG
from textscore.session import cut_lineage

# Summaries that one task orders at once in later rounds.
PARTS_PER_SLICE = 10_000


def _parts(rows: DataFrame, keys: list[str], budget: int) -> DataFrame:
    """(keys, _part, _text) from rows of (keys, _slice, _order, _text): the joined texts, cut after every `budget` words."""
    counted = rows.withColumn("_n", word_count("_text"))
    earlier = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = counted.groupBy(*keys, "_slice").agg(F.sum("_n").alias("_sum"))
    slices = slices.select(*keys, "_slice", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    placed = join_with_nulls(counted, slices, [*keys, "_slice"])
    inside = Window.partitionBy(*keys, "_slice").orderBy("_order").rowsBetween(Window.unboundedPreceding, 0)
    start = F.col("_before") + F.sum("_n").over(inside) - F.col("_n")
    placed = placed.withColumn("_start", start)
    first, last = F.floor(F.col("_start") / budget), F.floor((F.col("_start") + F.col("_n") - 1) / budget)
    pieces = placed.select("*", F.explode(F.sequence(first, last)).alias("_part"), (first == last).alias("_whole"))
    begin = F.greatest(F.col("_part") * budget - F.col("_start"), F.lit(0))
    end = F.least((F.col("_part") + 1) * budget - F.col("_start"), F.col("_n"))
    cut = F.array_join(F.slice(words("_text"), (begin + 1).cast("int"), (end - begin).cast("int")), " ")
    piece = F.struct("_start", F.when(F.col("_whole"), F.col("_text")).otherwise(cut).alias("text"))
    gathered = pieces.groupBy(*keys, "_part").agg(F.sort_array(F.collect_list(piece)).alias("_pieces"))
    return gathered.select(*keys, "_part", F.array_join("_pieces.text", " ").alias("_text"))


def summarize_groups(rows: DataFrame, keys: list[str], order: list[str], text: str, slice_by: Column, config: GenerationConfig = DEFAULT_CONFIG, summarizer=ExtractiveSummarizerSpec) -> DataFrame:
    """(keys, digest): one summary per group of all its texts, joined by single spaces in `order`.

    `order` must be unique in a group, and texts valid.  `slice_by` cuts groups
    into runs that one task can order; it must never fall along `order`.  A text
    that lies across two parts is cut between words.
    """
    left = rows.select(*keys, slice_by.alias("_slice"), F.struct(*order).alias("_order"), F.col(text).alias("_text"))
    done, before = [], None
    while True:
        parts = _parts(left, keys, config.max_input_words)
        parts = parts.withColumn("_text", summarize_column("_text", config, summarizer=summarizer))
        parts = cut_lineage(parts, "digest-parts")
        counts = parts.groupBy(*keys).agg(F.count("*").alias("_parts"), F.min("_text").alias("digest"))
        done.append(counts.where("_parts = 1").select(*keys, "digest"))
        left = join_with_nulls(parts, counts.where("_parts > 1").select(*keys), keys, "left_semi")
        n_words = left.agg(F.sum(word_count("_text"))).first()[0]
        if not n_words:
            return reduce(DataFrame.unionByName, done)
        if before is not None and n_words >= before:
            raise ValueError("summaries don't get shorter than their texts: the summariser ignores max_length")
        before = n_words
        left = left.select(*keys, F.floor(F.col("_part") / PARTS_PER_SLICE).alias("_slice"), F.struct("_part").alias("_order"), "_text")
