"""Token counts under a unigram piece vocabulary.

The likeliest split of a word is found by dynamic programming: the best score
of each prefix follows from shorter prefixes.  Words that begin alike share
these prefixes, so new words are walked in sorted order, which is a
depth-first walk of their trie: only the current branch is kept, each shared
prefix is scored once, and the token count at each word's end is stored.
"""

from __future__ import annotations

import functools
import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textscore.llm.arrow import text_chunks

WORD_START = "▁"
MEMO_WORDS = 300_000
# A character outside the vocabulary scores this much below the rarest piece.
UNKNOWN_PENALTY = 10.0


def piece_log_probs(model_path: str) -> dict[str, float]:
    """Log-probabilities of the pieces of a SentencePiece file, by Zipf's law over their ranks.

    A file of merges orders its pieces by frequency but holds no
    probabilities; 1/rank, normalised, stands in for them.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    usable = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    usable.sort(key=lambda i: (-model.get_score(i), i))
    total = math.log(sum(1 / r for r in range(1, len(usable) + 1)))
    return {model.id_to_piece(i): -math.log(r) - total for r, i in enumerate(usable, 1)}


class TrieCounter:
    """Token counts of words, remembered for up to `MEMO_WORDS` words."""

    def __init__(self, log_probs: dict[str, float]):
        self._log_probs = log_probs
        self._longest = max(map(len, log_probs), default=1)
        self._unknown = min(log_probs.values(), default=0.0) - UNKNOWN_PENALTY
        self.counts: dict[str, int] = {}

    def learn(self, words: set[str]) -> None:
        """Store the token count of every word; of equally likely splits the one with fewest tokens counts."""
        if len(self.counts) > MEMO_WORDS:
            self.counts.clear()
        pieces, longest, unknown = self._log_probs.get, self._longest, self._unknown
        branch, scores, tokens = "", [0.0], [0]
        for plain in sorted(words - self.counts.keys()):
            word = WORD_START + plain
            at, most = 0, min(len(word), len(branch))
            while at < most and word[at] == branch[at]:
                at += 1
            del scores[at + 1 :], tokens[at + 1 :]
            for end in range(at + 1, len(word) + 1):
                best, fewest = scores[end - 1] + unknown, tokens[end - 1] + 1
                for begin in range(max(0, end - longest), end):
                    p = pieces(word[begin:end])
                    if p is not None:
                        score = scores[begin] + p
                        if score > best or (score == best and tokens[begin] < fewest):
                            best, fewest = score, tokens[begin] + 1
                scores.append(best)
                tokens.append(fewest)
            self.counts[plain] = tokens[-1]
            branch = word


@functools.lru_cache(maxsize=1)
def _counter(pieces: tuple[str, ...], log_probs: tuple[float, ...]) -> TrieCounter:
    return TrieCounter(dict(zip(pieces, log_probs)))


def count_pieces(documents: DataFrame, log_probs: dict[str, float]) -> DataFrame:
    """Per row: doc_id, n_words and n_tokens of the whole text, each word with a leading word-start mark.

    Words are separated by white space.  A null or blank text has 0 of both;
    a character that no piece covers is one token.  Repeated rows are counted
    one by one, in one pass without a shuffle.
    """
    pieces, values = tuple(log_probs), tuple(log_probs.values())

    def count(batches):
        counter = _counter(pieces, values)
        for rows, texts in text_chunks(batches):
            words = [t.split() for t in texts]
            counter.learn({w for ws in words for w in ws})
            known = counter.counts.__getitem__
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(map(len, words), pa.int64()), pa.array([sum(map(known, ws)) for ws in words], pa.int64())],
                ["doc_id", "n_words", "n_tokens"],
            )

    rows = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return rows.mapInArrow(count, "doc_id bigint, n_words bigint, n_tokens bigint")
