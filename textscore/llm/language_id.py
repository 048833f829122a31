"""Language identification by known words, backing off to character n-grams.

A known word is scored by its log frequency in each language.  An unseen word
is scored by its character n-grams: the longest order of which the model knows
any n-gram decides, and shorter orders are tried only when none is known.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textscore.llm.arrow import text_chunks

ORDERS = (5, 4, 3, 2, 1)
UNDETERMINED = "und"
MEMO_WORDS = 150_000
_WORDS = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class LanguageModel:
    """Log frequencies per language; `terms` maps a word or (" " + n-gram) to a row of `log_freq`."""

    languages: tuple[str, ...]
    terms: dict[str, int]
    log_freq: np.ndarray


def _count_terms(batches):
    for rows, texts in text_chunks(batches):
        counts: Counter = Counter()
        for lang, text in zip(rows.column("lang").to_pylist(), texts):
            for word, n in Counter(_WORDS.findall(text.lower())).items():
                counts[lang, 0, word] += n
                marked = f"<{word}>"
                for order in ORDERS:
                    for i in range(len(marked) - order + 1):
                        counts[lang, order, marked[i : i + order]] += n
        langs, orders, terms = zip(*counts) if counts else ((), (), ())
        arrays = [pa.array(langs, pa.string()), pa.array(orders, pa.int32()), pa.array(terms, pa.string()), pa.array(counts.values(), pa.int64())]
        yield pa.RecordBatch.from_arrays(arrays, ["lang", "order", "term", "n"])


def train_language_model(labelled: DataFrame, max_documents: int = 8_000, terms_per_order: int = 10_000) -> LanguageModel:
    """Fit on the whole texts of about `max_documents` of the rows with a text and a lang.

    The sample is drawn by the hash of the text, so it does not depend on
    partitioning.  The commonest `terms_per_order` words, and as many n-grams
    of each order, are kept per language, which bounds the model.
    """
    usable = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("text", "lang")
    share = max_documents / max(1, labelled.where(F.col("lang").isNotNull()).count())
    if share < 1:
        usable = usable.where(F.xxhash64("text") < int(share * 2**64) - 2**63)
    counts = usable.mapInArrow(_count_terms, "lang string, order int, term string, n bigint")
    counts = counts.groupBy("lang", "order", "term").agg(F.sum("n").alias("n"))
    common = Window.partitionBy("lang", "order").orderBy(F.desc("n"), "term")
    rows = counts.withColumn("_r", F.row_number().over(common)).where(F.col("_r") <= terms_per_order).collect()
    languages = tuple(sorted({r["lang"] for r in rows}))
    terms: dict[str, int] = {}
    for r in sorted(rows, key=lambda r: (r["order"], r["term"])):
        terms.setdefault(r["term"] if r["order"] == 0 else " " + r["term"], len(terms))
    seen = np.zeros((len(terms), len(languages)))
    totals = np.ones((len(ORDERS) + 1, len(languages)))
    order_of = np.zeros(len(terms), dtype=int)
    for r in rows:
        row, column = terms[r["term"] if r["order"] == 0 else " " + r["term"]], languages.index(r["lang"])
        seen[row, column] = r["n"]
        order_of[row] = r["order"]
        totals[r["order"], column] += r["n"]
    log_freq = np.log(seen + 0.5) - np.log(totals)[order_of]
    return LanguageModel(languages, terms, log_freq)


class _Scorer:
    """Scores of words within one task: rows of `table`, remembered by word."""

    def __init__(self, model: LanguageModel):
        self.model, self.rows, self.table = model, {}, np.zeros((0, len(model.languages)))

    def learn(self, words: set[str]) -> None:
        if len(self.rows) > MEMO_WORDS:
            self.rows, self.table = {}, self.table[:0]
        new = sorted(words - self.rows.keys())
        self.rows.update(zip(new, range(len(self.rows), len(self.rows) + len(new))))
        if new:
            self.table = np.concatenate([self.table, np.array([self._score(w) for w in new])])

    def _score(self, word: str) -> np.ndarray:
        terms, log_freq = self.model.terms, self.model.log_freq
        if word in terms:
            return log_freq[terms[word]]
        marked = f"<{word}>"
        for order in ORDERS:
            grams = (" " + marked[i : i + order] for i in range(len(marked) - order + 1))
            if known := [terms[g] for g in grams if g in terms]:
                return log_freq[known].mean(axis=0)
        return np.zeros(log_freq.shape[1])


def identify_languages(documents: DataFrame, model: LanguageModel, lang_column: str = "lang_pred", score_column: str = "lang_score") -> DataFrame:
    """Add the predicted language of each whole text and its posterior probability.

    A null text, one without letters, and any text when the model knows no
    language give `und` with score 0.  Of equally likely languages the first
    by name wins.  All columns pass through; the added ones replace columns
    of the same name.  The only input of a prediction is the text.
    """
    kept = [c for c in documents.columns if c not in (lang_column, score_column)]

    def identify(batches):
        scorer = _Scorer(model)
        for rows, texts in text_chunks(batches):
            words = [_WORDS.findall(t.lower()) if model.languages else [] for t in texts]
            scorer.learn({w for ws in words for w in ws})
            langs, scores = [], []
            for found in words:
                # Numerals such as ½ pass for words, but aren't letters.
                if not any(c.isalpha() for word in found for c in word):
                    langs.append(UNDETERMINED)
                    scores.append(0.0)
                    continue
                total = scorer.table[np.fromiter(map(scorer.rows.__getitem__, found), dtype=np.int64, count=len(found))].sum(axis=0)
                best = int(total.argmax())
                langs.append(model.languages[best])
                scores.append(float(1 / np.exp(total - total[best]).sum()))
            yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in kept), pa.array(langs, pa.string()), pa.array(scores, pa.float64())], [*kept, lang_column, score_column])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in documents.select(*kept).schema]
    return documents.select(*kept).mapInArrow(identify, ", ".join([*fields, f"`{lang_column}` string", f"`{score_column}` double"]))
