"""Models as column functions: load once per worker, predict per Arrow batch.

A model is described by a small picklable *spec* (a frozen dataclass) with a
`load()` method returning an object with `predict(...)`.  `model_udf` wraps a
spec in an iterator pandas UDF: the model is loaded once per Python worker
(and reused across tasks while the worker lives), each Arrow batch is split
into bounded chunks, and the UDF is marked nondeterministic so that Catalyst
evaluates it exactly once per row (a filter or limit over a deterministic UDF
can otherwise plan the model twice).  Filter rows *before* scoring.

Real models plug in through the same interface.  The specs shipped here are
deterministic stand-ins that make the jobs testable without weights:

* `ExtractiveSummarizerSpec`: a frequency-based extractive summariser
  (after Luhn, 1958) that honours the saved generation settings
  (min/max length in words, input truncation, seeded sampling).
"""

from __future__ import annotations

import re
from collections import Counter, OrderedDict
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Loaded models kept per Python worker; the least recently used one is
# dropped beyond this many, so a long-lived worker serving many jobs does not
# keep every model it ever loaded.
MAX_LOADED_MODELS = 4
_LOADED: OrderedDict = OrderedDict()


def load_cached(spec):
    """The loaded model for `spec`, loaded at most once per Python worker while it stays in use."""
    model = _LOADED.get(spec)
    if model is None:
        model = spec.load()
        _LOADED[spec] = model
        while len(_LOADED) > MAX_LOADED_MODELS:
            _LOADED.popitem(last=False)
    else:
        _LOADED.move_to_end(spec)
    return model


def _chunks(frame_len: int, size: int):
    for start in range(0, frame_len, size):
        yield start, min(frame_len, start + size)


def model_udf(spec, return_type: T.DataType, n_args: int, chunk_rows: int = 2048):
    """An iterator pandas UDF applying `spec`'s model to `n_args` input columns."""

    def run(batches: Iterator) -> Iterator[pd.Series | pd.DataFrame]:
        model = load_cached(spec)
        for batch in batches:
            cols = batch if isinstance(batch, tuple) else (batch,)
            n = len(cols[0])
            parts = [model.predict(*[c.iloc[a:b].reset_index(drop=True) for c in cols]) for a, b in _chunks(n, chunk_rows)]
            if not parts:
                yield model.predict(*cols)
                continue
            yield pd.concat(parts, ignore_index=True)

    if n_args == 1:

        def fn(it: Iterator[pd.Series]) -> Iterator[pd.Series]:
            return run(it)

    else:

        def fn(it: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
            return run(it)

    return F.pandas_udf(fn, return_type).asNondeterministic()


# ---------------------------------------------------------------- summariser

_SENTENCE_END = re.compile(r"[.!?][\"'”’)\]]*$")
_CONTENT = re.compile(r"\w+", re.UNICODE)


@dataclass(frozen=True)
class GenerationConfig:
    """Generation settings saved with a summariser version."""

    base_model: str = "seq2seq-compact"
    min_length: int = 20
    max_length: int = 40
    truncation: bool = True
    do_sample: bool = False
    seed: int | None = None
    max_input_words: int = 512

    def __post_init__(self):
        if self.do_sample and self.seed is None:
            raise ValueError("sampling needs a seed, so that predictions can be regenerated")
        if self.max_length < 1:
            raise ValueError("max_length must be positive")

    def as_params(self) -> dict[str, str]:
        """The five logged run parameters, as strings."""
        return {
            "hf_model_name": self.base_model,
            "min_length": str(self.min_length),
            "max_length": str(self.max_length),
            "truncation": "true" if self.truncation else "false",
            "do_sample": "true" if self.do_sample else "false",
        }


class InputTooLong(ValueError):
    """A document is over the input budget while truncation is off."""


class ExtractiveSummarizer:
    """Pick the sentences whose words are most frequent in the document.

    Words are maximal runs of non-white-space characters.  The input is cut
    to `max_input_words` when truncation is on (and rejected when it is off).
    Sentences are ranked by the mean in-document frequency of their content
    words, ties going to the earlier sentence; with sampling on, each
    sentence's score is scaled by a factor in [0.5, 1.5) drawn from a hash of
    (seed, key or else text, sentence position), so a seed reproduces its output exactly.
    Sentences are taken in rank order until `min_length` words are reached,
    put back in document order and cut to `max_length` words.
    """

    def __init__(self, config: GenerationConfig):
        self.config = config

    def summarize_one(self, text, key=None):
        if text is None or (isinstance(text, float) and pd.isna(text)):
            return None
        words = text.split()
        if not words:
            return None
        cfg = self.config
        if len(words) > cfg.max_input_words:
            if not cfg.truncation:
                raise InputTooLong(f"document has {len(words)} words, over the {cfg.max_input_words} budget")
            words = words[: cfg.max_input_words]
        sentences: list[list[str]] = []
        current: list[str] = []
        for w in words:
            current.append(w)
            if _SENTENCE_END.search(w):
                sentences.append(current)
                current = []
        if current:
            sentences.append(current)
        key = text if key is None else key
        freq = Counter(t.lower() for w in words for t in _CONTENT.findall(w))
        scores = []
        for pos, sent in enumerate(sentences):
            content = [t.lower() for w in sent for t in _CONTENT.findall(w)]
            score = sum(freq[t] for t in content) / len(content) if content else 0.0
            if cfg.do_sample:
                h = xxhash.xxh64_intdigest(f"{cfg.seed}:{key}:{pos}")
                score *= 0.5 + h / 2.0**64
            scores.append((-score, pos))
        chosen: list[int] = []
        total = 0
        target = cfg.min_length if cfg.min_length else 1
        for _, pos in sorted(scores):
            chosen.append(pos)
            total += len(sentences[pos])
            if total >= target:
                break
        picked = [w for pos in sorted(chosen) for w in sentences[pos]]
        return " ".join(picked[: cfg.max_length])

    def predict(self, texts: pd.Series, keys: pd.Series | None = None) -> pd.Series:
        if keys is None:
            return pd.Series([self.summarize_one(t) for t in texts], dtype=object)
        return pd.Series([self.summarize_one(t, k) for t, k in zip(texts, keys)], dtype=object)


@dataclass(frozen=True)
class LeadSummarizerSpec:
    """The usual baseline for news: a document's first `max_length` words."""
    config: GenerationConfig

    def load(self):
        return self

    def predict(self, texts: pd.Series, keys: pd.Series | None = None) -> pd.Series:
        """One summary per text; null for null."""
        return pd.Series([None if t is None else " ".join(t.split()[: self.config.max_length]) for t in texts], dtype=object)


@dataclass(frozen=True)
class ExtractiveSummarizerSpec:
    """Picklable spec of the extractive summariser under one generation config."""
    config: GenerationConfig

    def load(self) -> ExtractiveSummarizer:
        return ExtractiveSummarizer(self.config)


def summarize_column(text: Column | str, config: GenerationConfig, key: Column | str | None = None, summarizer=ExtractiveSummarizerSpec) -> Column:
    """Summary of `text` under `config`; sampling draws from the seed and `key`, or the text without a key.

    `summarizer` turns a generation config into the spec of the model to run;
    it defaults to the extractive stand-in.
    """
    spec = summarizer(config)
    text_col = F.col(text) if isinstance(text, str) else text
    if config.do_sample and key is not None:
        key_col = F.col(key) if isinstance(key, str) else key
        return model_udf(spec, T.StringType(), 2)(text_col, key_col.cast("string"))
    return model_udf(spec, T.StringType(), 1)(text_col)
