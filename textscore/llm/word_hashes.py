"""64-bit hashes of the words of many texts at once, with numpy.

Words are runs of bytes other than space and the control characters 0x09 to
0x0D; A-Z count as a-z.  Two of N different words share a hash with a chance
of about N * N / 2**65.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_random = np.random.default_rng(20240229)
_BYTE_VALUES = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE_VALUES[ord("A") : ord("Z") + 1] = _BYTE_VALUES[ord("a") : ord("z") + 1]
_BYTE_VALUES[_SPACE] = 0
_BASE = 0x9E3779B97F4A7C15
_BLOCK = 1 << 20


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_UP, _DOWN = _powers(_BASE, _BLOCK), _powers(pow(_BASE, -1, 2**64), _BLOCK)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the position of each text's first word (with one more at the end).

    A null text has no words.  Working memory follows the longest word or
    1 MB, besides a few bytes per byte of text.
    """
    hashes, firsts, _, _ = hashed_words(texts)
    return hashes, firsts


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """As `word_hashes`, and the bytes of all texts with the places where words start."""
    texts = texts.cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    if not len(data):
        return np.zeros(0, dtype=np.uint64), np.zeros(len(texts) + 1, dtype=np.int64), data, np.zeros(0, dtype=np.int64)
    word = ~_SPACE[data]
    begins = word.copy()
    begins[1:] &= ~word[:-1]
    edges = bounds[:-1][bounds[:-1] < len(data)]
    begins[edges] = word[edges]
    starts = np.flatnonzero(begins)
    hashes = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        # As many words as fit in a block, but at least one.
        last = max(at + 1, int(np.searchsorted(starts, starts[at] + _BLOCK - 1, side="right")) - 1) if starts[-1] - starts[at] >= _BLOCK else len(starts)
        end = int(starts[last]) if last < len(starts) else len(data)
        values, begin = _BYTE_VALUES[data[starts[at] : end]], starts[at:last] - starts[at]
        if len(values) <= _BLOCK:
            up, down = _UP, _DOWN
        else:
            up, down = _powers(_BASE, len(values)), _powers(pow(_BASE, -1, 2**64), len(values))
        hashes[at:last] = np.add.reduceat(values * up[: len(values)], begin) * down[begin]
        at = last
    return mix(hashes), np.searchsorted(starts, bounds), data, starts


_WEIGHTS = _random.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array, width: int = 5) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's runs of `width` words.

    A text with fewer words has its whole sequence as its only run; one
    without words has none.
    """
    words, bounds = word_hashes(texts)
    n = max(0, len(words) - width + 1)
    runs = np.zeros(n, dtype=np.uint64)
    for i in range(width):
        runs += words[i : i + n] * _WEIGHTS[i]
    runs = mix(runs)
    sets = []
    for begin, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if end - begin >= width:
            sets.append(np.unique(runs[begin : end - width + 1]))
        elif end > begin:
            short = words[begin:end] * _WEIGHTS[: end - begin]
            sets.append(mix(short.sum(keepdims=True) + np.uint64(end - begin)))
        else:
            sets.append(runs[:0])
    return sets
