"""A small gated recurrent language model in numpy.

The output softmax is factored: first the word's class, then the word within
its class.  The last class stands for all words outside the vocabulary.  With
untrained weights the model equals word frequencies.  Training back-propagates
through windows of `WINDOW` words and carries the state from window to window;
scoring carries it through whole texts.
"""

from __future__ import annotations

import numpy as np

WIDTH, CLASSES, WINDOW, LANES = 32, 48, 32, 256
RATE, CLIP = 0.02, 1.0
# Weights updated, states compared with all classes, and texts scored at once: few enough to stay in the processor's cache.
BLOCK, ROWS, SCORED = 1 << 14, 1024, 512
# Exponentials of numbers up to this one can be summed and multiplied in single precision.
SAFE = 40
# Rows of a word seen more often are summed by themselves.
OFTEN = 12


class GatedModel:
    """`counts` are the training counts of the vocabulary, most frequent first; `others` those of all other words."""

    def __init__(self, counts: np.ndarray, others: float):
        rng = np.random.default_rng(7)
        n = len(counts)
        # Classes hold equal shares of the square roots of the counts: common words get small classes.
        share = np.cumsum(np.sqrt(counts)) / max(1.0, np.sqrt(counts).sum())
        cut = np.minimum((share * CLASSES).astype(int), CLASSES - 1)
        used, self.class_of = np.unique(cut, return_inverse=True)
        self.class_of = np.append(self.class_of, len(used)).astype(np.int16)
        self.first = np.searchsorted(self.class_of, np.arange(len(used) + 2))
        totals = np.append(np.bincount(self.class_of[:n], counts, len(used)), others) + 0.5
        f = np.float32
        self.weights = {
            "x": (rng.standard_normal((n + 1, 3 * WIDTH)) * 0.1).astype(f),
            "h": (rng.standard_normal((WIDTH, 3 * WIDTH)) / np.sqrt(WIDTH)).astype(f),
            "class": np.zeros((len(totals), WIDTH), f),
            "class_bias": np.log(totals / totals.sum()).astype(f),
            "word": np.zeros((n, WIDTH), f),
            "word_bias": np.log(counts + 0.5).astype(f),
        }

    def step(self, h: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, tuple]:
        """The state after reading one word in every row, and what the way back needs."""
        g, weight = self.weights["x"].take(words, axis=0), self.weights["h"]
        gates, a = h @ weight[:, : 2 * WIDTH], h @ weight[:, 2 * WIDTH :]
        gates += g[:, : 2 * WIDTH]
        # The sigmoid, by way of tanh.
        gates *= 0.5
        np.tanh(gates, out=gates)
        gates *= 0.5
        gates += 0.5
        z, r = gates[:, :WIDTH], gates[:, WIDTH:]
        new = r * a
        new += g[:, 2 * WIDTH :]
        np.tanh(new, out=new)
        after = h - new
        after *= z
        after += new
        return after, (h, z, r, new, a)

    def log_probs(self, h: np.ndarray, words: np.ndarray, grads: dict | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """Natural log-probability of each word after its state; with `grads`, also the mean loss's slope by state."""
        w, classes = self.weights, self.class_of[words]
        # Sorted by class, so that each class works on neighbouring rows.
        order = np.argsort(classes, kind="stable")
        h, words, classes = h.take(order, axis=0), words[order], classes[order]
        out, back = np.zeros(len(h)), None if grads is None else np.zeros_like(h)

        def predict(name, choices):
            weight, bias = w[name], w[f"{name}_bias"]
            across = np.ascontiguousarray(weight.T)
            # States lie between -1 and 1, which bounds the scores.
            safe = (np.abs(across).sum(axis=0) + np.abs(bias)).max(initial=0) < SAFE
            for rows, part, target in choices:
                some = h[rows]
                scores = some @ across[:, part]
                scores += bias[part]
                if not safe:
                    scores -= scores.max(axis=1, keepdims=True)
                at = np.arange(len(some)), target
                picked = scores[at]
                np.exp(scores, out=scores)
                total = scores @ np.ones(scores.shape[1], scores.dtype)
                out[rows] += picked - np.log(total)
                if grads is not None:
                    # The narrow factors are divided by the totals, not the scores.
                    scores[at] -= total
                    share = 1 / (total * len(h))
                    grads[name][part] += scores.T @ (some * share[:, None])
                    grads[f"{name}_bias"][part] += share @ scores
                    back[rows] += (scores @ weight[part]) * share[:, None]

        blocks = (slice(i, i + ROWS) for i in range(0, len(h), ROWS))
        predict("class", ((rows, slice(0, len(w["class"])), classes[rows]) for rows in blocks))
        edges, first = np.searchsorted(classes, np.arange(len(self.first), dtype=classes.dtype)).tolist(), self.first.tolist()
        groups = ((slice(*edges[c : c + 2]), slice(*first[c : c + 2])) for c in range(len(first) - 2) if edges[c] < edges[c + 1])
        predict("word", ((rows, part, words[rows] - part.start) for rows, part in groups))
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        return out[place], None if grads is None else back.take(place, axis=0)

    def train(self, texts: list[np.ndarray]) -> int:
        """One pass over whole texts (arrays of word numbers); returns the number of words read."""
        words = np.concatenate(texts) if texts else np.zeros(0, int)
        begins = np.zeros(len(words), bool)
        begins[np.cumsum([0, *map(len, texts)])[:-1]] = True
        read = len(words)
        lanes = max(1, min(LANES, read // WINDOW))
        length = -(-read // lanes)
        # The last rows are filled up with -1, which is neither predicted nor learnt from.
        fill = lanes * length - read
        words = np.pad(words, (0, fill), constant_values=-1).reshape(lanes, length)
        begins = np.pad(begins, (0, fill)).reshape(lanes, length)
        h = np.zeros((lanes, WIDTH), np.float32)
        # All weights in one row, and their slopes in another.
        weights = np.concatenate([v.ravel() for v in self.weights.values()])
        self.weights = self._named(weights)
        slopes, mean, square = (np.zeros_like(weights) for _ in range(3))
        grads = self._named(slopes)
        # Kept from window to window, as new memory costs time.
        room = np.empty((6, WINDOW, lanes, WIDTH), h.dtype)
        for n, at in enumerate(range(0, length, WINDOW), 1):
            slopes[:] = 0
            h, _ = self._window(h, words[:, at : at + WINDOW], begins[:, at : at + WINDOW], grads, room)
            # Adam, with sums in place of means.
            scale = 0.1 / np.sqrt(1 - 0.99**n)
            rate, least = float(0.1 * RATE / (1 - 0.9**n) / scale), float(1e-6 / scale)
            for i in range(0, len(weights), BLOCK):
                w, g, m, s = (v[i : i + BLOCK] for v in (weights, slopes, mean, square))
                if g @ g > CLIP * CLIP:
                    np.clip(g, -CLIP, CLIP, out=g)
                m *= 0.9
                m += g
                g *= g
                s *= 0.99
                s += g
                np.sqrt(s, out=g)
                g += least
                np.divide(m, g, out=g)
                g *= rate
                w -= g
        return read

    def _named(self, row: np.ndarray) -> dict[str, np.ndarray]:
        """Views of one long row in the shapes of the weights."""
        ends = np.cumsum([v.size for v in self.weights.values()])[:-1]
        return {k: part.reshape(v.shape) for (k, v), part in zip(self.weights.items(), np.split(row, ends))}

    def _window(self, h, words, begins, grads=None, room=None):
        """Read a window; returns the last state and the slopes of the mean loss, added to `grads` if given."""
        grads = grads or {k: np.zeros_like(v) for k, v in self.weights.items()}
        room = np.empty((6, WINDOW, *h.shape), h.dtype) if room is None else room
        words, goes_on = words.T, (~begins.T[:, :, None]).astype(h.dtype)
        real = words.ravel() >= 0
        words = np.maximum(words, 0)
        # How far a change of the state comes from each gate, the candidate's recurrent part and the candidate.
        before, keep, by_z, by_r, by_a, by_new = room[:, : len(words)]
        for t in range(len(words)):
            h, (before[t], keep[t], r, new, a) = self.step(h * goes_on[t], words[t])
            change = 1 - keep[t]
            np.subtract(before[t], new, out=by_z[t])
            by_z[t] *= keep[t]
            by_z[t] *= change
            new *= new
            np.subtract(1, new, out=by_new[t])
            by_new[t] *= change
            np.multiply(by_new[t], r, out=by_a[t])
            np.multiply(by_a[t], a, out=by_r[t])
            by_r[t] *= 1 - r
        states, words = before.reshape(-1, WIDTH), words.ravel()
        slopes = np.zeros_like(before)
        slopes.reshape(-1, WIDTH)[real] = self.log_probs(states[real], words[real], grads)[1]
        dh, weight = np.zeros_like(h), np.ascontiguousarray(self.weights["h"].T)
        back = np.empty((len(words), 3 * WIDTH), h.dtype)
        for t in reversed(range(len(before))):
            rows = back[t * len(h) : (t + 1) * len(h)]
            for i, by in enumerate((by_z, by_r, by_a)):
                np.multiply(by[t], dh, out=rows[:, i * WIDTH : (i + 1) * WIDTH])
            by_new[t] *= dh
            dh *= keep[t]
            dh += rows @ weight
            dh += slopes[t]
            dh *= goes_on[t]
            grads["h"] += before[t].T @ rows
            # A word's own weights reach the candidate past the reset gate.
            rows[:, 2 * WIDTH :] = by_new[t]
        self._sum_by_word(words, back, grads["x"])
        return h, grads

    def _sum_by_word(self, words, rows, sums):
        """Write the sum of each word's rows to its place in `sums`."""
        # Short integers sort faster.
        order = np.argsort(words.astype(np.uint16) if len(self.class_of) <= 1 << 16 else words, kind="stable")
        first = np.flatnonzero(np.diff(words[order], prepend=-1))
        count = np.diff(first, append=len(words))
        often = count > OFTEN
        for begin, n in zip(first[often].tolist(), count[often].tolist()):
            sums[words[order[begin]]] = rows.take(order[begin : begin + n], axis=0).sum(axis=0)
        # Of all other words the first rows, then the second ones, and so on.
        for i in range(OFTEN):
            some = order[first[~often & (count > i)] + i]
            sums[words[some]] += rows.take(some, axis=0)

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        """Natural log-probability of each whole text (at least one word each)."""
        result = np.empty(len(texts))
        # Texts of similar length go together.
        order = np.argsort([-len(t) for t in texts], kind="stable")
        for at in range(0, len(order), SCORED):
            some = order[at : at + SCORED]
            result[some] = self._score_sorted([texts[i] for i in some])
        return result

    def _score_sorted(self, texts: list[np.ndarray]) -> np.ndarray:
        sizes = np.array([len(t) for t in texts])
        total, h = np.zeros(len(texts)), np.zeros((len(texts), WIDTH), np.float32)
        states, read, rows, held = [], [], [], 0
        for at in range(0, int(sizes[0]), WINDOW):
            n = int((sizes > at).sum())
            words = np.full((WINDOW, n), -1)
            for row, text in enumerate(texts[:n]):
                part = text[at : at + WINDOW]
                words[: len(part), row] = part
            # Texts are sorted by length, so those that go on come first.
            for some, m in zip(words[: sizes[0] - at], (words >= 0).sum(axis=1).tolist()):
                states.append(h[:m])
                read.append(some[:m])
                rows.append(np.arange(m))
                h, _ = self.step(h[:m], some[:m])
                held += m
            if held >= WINDOW * SCORED // 2 or at + WINDOW >= sizes[0]:
                found, _ = self.log_probs(np.concatenate(states), np.concatenate(read))
                total += np.bincount(np.concatenate(rows), found, len(total))
                states, read, rows, held = [], [], [], 0
        return total
