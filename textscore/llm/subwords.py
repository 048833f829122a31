"""Fast whole-text encoding with a word-bounded subword tokenizer.

A tokenizer that drops white space and marks word ends (`</w>`) encodes each
space-separated chunk on its own.  `ChunkEncoder` therefore asks the tokenizer
only for chunks that it has not met yet, which equals encoding the whole text.
Chunks are told apart by 64-bit hashes, computed and looked up for whole slices
of text at once; the remembered ids lie in one array, from which those of all
chunks are gathered.  Case doesn't matter to the hashes, nor to the tokenizer.
"""

from __future__ import annotations

import functools
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from textscore.llm.word_hashes import hashed_words

# A word of Latin letters, perhaps between marks: always one pre-token, and one
# for the marks on either side.  Apostrophes and bars are left out:
# they may belong to an ending ('s) or to a special token (<|endoftext|>).
_MARKS = r"([!-&(-/:-@\[-`{}~]*)"
_WORD = re.compile(f"{_MARKS}([A-Za-zÀ-ÖØ-öø-ɏ]+){_MARKS}")
# Special tokens begin like this.  They do depend on case, so their texts are encoded as a whole.
_SPECIAL = "<|"
_WORDS_PER_CALL = 2000
# When a memo is full it starts afresh: common chunks come back at once, rare ones seldom do.
# A chunk takes about 30 bytes; words, which chunks with different marks share, take more.
MEMO_ENTRIES, MEMO_WORDS = 1_000_000, 100_000


class ChunkEncoder:
    """Encodes texts to 32-bit ids; remembers up to about `MEMO_ENTRIES` chunks."""

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("RAYON_NUM_THREADS", "1")
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._merge = self._tokenizer.model.tokenize
        vocab = self._tokenizer.get_vocab()
        self._ends = np.zeros(max(vocab.values()) + 1, dtype=bool)
        self._ends[[i for piece, i in vocab.items() if piece.endswith("</w>")]] = True
        if not self._ends.any():
            raise ValueError("the tokenizer does not mark word ends with </w>")
        self._tokenizer_lowers()
        self._forget()

    def _tokenizer_lowers(self) -> None:
        if self.encode_whole("Ab, cD") != self.encode_whole("aB, Cd"):
            raise ValueError("the tokenizer tells upper from lower case")

    def _forget(self) -> None:
        self._forget_words()
        # Sorted hashes of the known chunks, and where the ids of each lie in `_ids`.
        self._hashes = np.zeros(0, dtype=np.uint64)
        self._starts = self._sizes = np.zeros(0, dtype=np.int32)
        self._ids = np.zeros(0, dtype="<u4")

    def _forget_words(self) -> None:
        self._words: dict[str, bytes] = {}
        self._marks: dict[str, bytes] = {"": b""}

    def encode_whole(self, text: str) -> bytes:
        (encoded,) = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoded.ids, dtype="<u4").tobytes()

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """The ids of each text."""
        ids, bounds = self.encode_array(pa.array(texts, pa.string()))
        return [ids[a:b].tobytes() for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]

    def encode_array(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's ids begin (with one more at the end); null is empty."""
        hashes, firsts, data, starts = hashed_words(texts)
        if len(self._hashes) > MEMO_ENTRIES:
            self._forget()
        # Each distinct chunk is looked up once; they are numbered as they first appear.
        encoded = pa.array(hashes).dictionary_encode()
        distinct, chunk = encoded.dictionary.to_numpy(), encoded.indices.to_numpy()
        # Sorted, because neighbouring searches then read the same memory.
        order = np.argsort(distinct)
        new = order[~self._known(distinct[order])]
        if len(new):
            example = np.flatnonzero(np.diff(np.maximum.accumulate(chunk), prepend=-1))[new]
            first, after, text = starts[example].tolist(), np.append(starts[1:], len(data))[example].tolist(), data.tobytes()
            self._remember(distinct[new], [text[a:b].split(None, 1)[0].decode() for a, b in zip(first, after)])
        place = np.empty(len(distinct), dtype=np.int64)
        place[order] = np.searchsorted(self._hashes, distinct[order])
        begin, size = self._starts[place][chunk], self._sizes[place][chunk]
        stop = np.cumsum(size, dtype=np.int32)
        shift = np.repeat(begin - stop + size, size)
        shift += np.arange(len(shift), dtype=np.int32)
        ids, bounds = self._ids[shift], np.append(0, stop)[firsts]
        special = np.flatnonzero(pc.fill_null(pc.match_substring(texts, _SPECIAL), False))
        return self._with_whole(texts, ids, bounds, special) if len(special) else (ids, bounds)

    def _with_whole(self, texts: pa.Array, ids: np.ndarray, bounds: np.ndarray, special: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        parts = [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
        for i in special.tolist():
            parts[i] = np.frombuffer(self.encode_whole(texts[i].as_py()), dtype="<u4")
        return np.concatenate(parts), np.cumsum([0, *map(len, parts)])

    def _known(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self._hashes):
            return np.zeros(len(hashes), dtype=bool)
        return self._hashes[np.minimum(np.searchsorted(self._hashes, hashes), len(self._hashes) - 1)] == hashes

    def _remember(self, hashes: np.ndarray, chunks: list[str]) -> None:
        """Encode new chunks, given in the order of their hashes."""
        learnt = self._learn(chunks)
        encoded = [learnt[c] for c in chunks]
        sizes = np.array([len(e) // 4 for e in encoded], dtype=np.int32)
        starts = len(self._ids) + np.cumsum(sizes, dtype=np.int32) - sizes
        self._ids = np.concatenate([self._ids, np.frombuffer(b"".join(encoded), dtype="<u4")])
        place = np.searchsorted(self._hashes, hashes)
        self._hashes = np.insert(self._hashes, place, hashes)
        self._starts = np.insert(self._starts, place, starts)
        self._sizes = np.insert(self._sizes, place, sizes)

    def _learn(self, chunks: list[str]) -> dict[str, bytes]:
        if len(self._words) > MEMO_WORDS:
            self._forget_words()
        known, later = {}, []
        for chunk in chunks:
            if chunk.isascii() and chunk.isalpha():
                known[chunk] = self._ascii_word(chunk.lower())
            elif not (found := _WORD.fullmatch(chunk)):
                known[chunk] = self.encode_whole(chunk)
            elif chunk.isascii():
                before, word, after = found.groups()
                known[chunk] = self._mark(before) + self._ascii_word(word.lower()) + self._mark(after)
            else:
                later.append((chunk, *found.groups()))
        self._learn_words(list({word for _, _, word, _ in later} - self._words.keys()))
        for chunk, before, word, after in later:
            known[chunk] = self._mark(before) + self._words[word] + self._mark(after)
        return known

    def _ascii_word(self, word: str) -> bytes:
        # Lower-case ASCII words pass the tokenizer's text rules unchanged, so its merges can be asked directly.
        ids = self._words.get(word)
        if ids is None:
            ids = self._words[word] = b"".join([t.id.to_bytes(4, "little") for t in self._merge(word)])
        return ids

    def _mark(self, mark: str) -> bytes:
        if mark not in self._marks:
            self._marks[mark] = self.encode_whole(mark)
        return self._marks[mark]

    def _learn_words(self, words: list[str]) -> None:
        for i in range(0, len(words), _WORDS_PER_CALL):
            part = words[i : i + _WORDS_PER_CALL]
            ids = np.frombuffer(self.encode_whole(" ".join(part)), dtype="<u4")
            ends = np.flatnonzero(self._ends[ids]) + 1
            if len(ends) != len(part):
                self._words.update((w, self.encode_whole(w)) for w in part)
                continue
            data, begin = ids.tobytes(), 0
            for word, end in zip(part, (ends * 4).tolist()):
                self._words[word] = data[begin:end]
                begin = end


def with_end(ids: np.ndarray, bounds: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The result of `encode_array` with one more id after each text."""
    return np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))


@functools.lru_cache(maxsize=1)
def chunk_encoder(tokenizer_json: str) -> ChunkEncoder:
    """The encoder of this worker process, kept between tasks."""
    return ChunkEncoder(tokenizer_json)


def read_tokenizer(path: str) -> str:
    """The tokenizer file's text, which Spark then ships to the tasks."""
    with open(path, encoding="utf-8") as f:
        return f.read()
