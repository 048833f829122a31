"""Vector search, vector codes and the filter audit against plain computations on made-up rows."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from textscore.llm import code_compression, filter_audit, vector_search
from textscore.llm.code_compression import compress_vectors, with_total
from textscore.llm.filter_audit import TextTrie, audit_filters, judge_documents
from textscore.llm.vector_search import nearest_vectors

VECTORS = "vec_id bigint, embedding array<float>, label int, code string, rank int"
NAN, INF = float("nan"), float("inf")


def made_up_vectors(n: int, copies: int = 60, seed: int = 3) -> list[tuple]:
    """Clustered vectors of different lengths, a third of them copies of one, and unusable ones."""
    random_ = np.random.default_rng(seed)
    centres = random_.normal(size=(6, 16))
    points = (centres[random_.integers(0, 6, n)] + random_.normal(size=(n, 16)) * 0.4).astype(np.float32)
    points[random_.choice(n, copies, replace=False)] = points[0]
    rows = [(i, p.tolist(), i % 3 if i % 7 else None) for i, p in enumerate(points)]
    bad = [None, [], [0.5], [NAN] * 16, [INF] * 16, [None] * 16]
    rows += [(n + i, v, 1) for i, v in enumerate(bad)]
    return [(*r, "old", 0) for r in rows]


def usable(rows, zero: bool):
    return [r for r in rows if r[1] and len(r[1]) == 16 and None not in r[1] and np.isfinite(r[1]).all() and (zero or any(r[1]))]


def test_search_finds_the_nearest_vectors(spark, monkeypatch):
    # Small cells, so that lists and queries are cut into several.
    monkeypatch.setattr(vector_search, "VECTORS_PER_CELL", 40)
    monkeypatch.setattr(vector_search, "QUERIES_PER_CELL", 30)
    rows = made_up_vectors(900, copies=300) + [(2000, [0.0] * 16, 1, "", 0), (None, [1.0] * 16, 1, "", 0)]
    rows += rows[:5]
    table = spark.createDataFrame(rows, VECTORS)
    found = {}
    for r in nearest_vectors(table, F.col("vec_id") % 10 == 0, k=5).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(found[r.query_id])
    vectors = {r[0]: np.array(r[1]) for r in usable(rows, zero=False) if r[0] is not None}
    assert set(found) == {i for i in vectors if i % 10 == 0}
    met = 0
    for query, got in found.items():
        scores = {i: (v * vectors[query]).sum() for i, v in vectors.items() if i != query}
        expected = sorted(scores, key=lambda i: (-scores[i], i))[:5]
        assert len(got) == 5 and [s for _, s in got] == [scores[i] for i, _ in got]
        assert got == sorted(got, key=lambda g: (-g[1], g[0]))
        met += len(set(expected) & {i for i, _ in got})
    assert met >= 0.9 * 5 * len(found)


def test_search_of_few_vectors_is_complete(spark):
    rows = [(1, [1.0, 0.0], 0, "", 0), (2, [0.0, 3.0], 0, "", 0), (3, [1.0, 1.0], 0, "", 0)]
    got = nearest_vectors(spark.createDataFrame(rows, VECTORS), F.lit(True)).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id, r.score) for r in got] == [(1, 3, 1.0), (1, 2, 0.0), (2, 3, 3.0), (2, 1, 0.0), (3, 2, 3.0), (3, 1, 1.0)]
    assert nearest_vectors(spark.createDataFrame(rows[:1], VECTORS), F.lit(True)).count() == 0
    nothing = nearest_vectors(spark.createDataFrame([], VECTORS), F.lit(True))
    assert nothing.columns == ["query_id", "rank", "vec_id", "score"] and nothing.count() == 0


def test_early_abandoning_keeps_near_vectors():
    random_ = np.random.default_rng(1)
    columns = random_.normal(size=(80, 5000)).astype(np.float32)
    query = random_.normal(size=80).astype(np.float32)
    distances = ((columns - query[:, None]) ** 2).sum(axis=0)
    limit = np.sort(distances)[50]
    near = vector_search.survivors(columns, query, limit)
    assert set(near) <= set(np.flatnonzero(distances <= limit * 1.0001)) and len(near) >= 49
    assert len(vector_search.survivors(columns, query, np.inf)) == 5000


def codes_by_brute_force(rows, parts, entries, rounds):
    """Plain k-means on whole numbers, comparing every part with every entry."""
    rows = sorted(usable(rows, zero=True), key=lambda r: r[0])
    points = np.floor(np.array([r[1] for r in rows], dtype=np.float64) * 1024).astype(np.int64).reshape(len(rows), parts, -1)
    books = points[:entries].transpose(1, 0, 2).copy()

    def assign():
        far = ((points[:, :, None, :] - books[None]) ** 2).sum(axis=-1)
        return far.argmin(axis=-1), far.min(axis=-1).sum(axis=-1)

    for _ in range(rounds):
        entry, _ = assign()
        for p, e in itertools.product(range(parts), range(books.shape[1])):
            mine = points[entry[:, p] == e, p]
            if len(mine):
                books[p, e] = mine.sum(axis=0) // len(mine)
    entry, error = assign()
    return {r[0]: ("".join(f"{x:02x}" for x in e), int(d)) for r, e, d in zip(rows, entry, error)}, books


@pytest.mark.parametrize("n, entries", [(700, 32), (20, 256)])
def test_codes_equal_plain_clustering(spark, n, entries):
    rows = made_up_vectors(n, copies=n // 3)
    coded, books = compress_vectors(spark.createDataFrame(rows, VECTORS).repartition(5), entries=entries)
    expected, expected_books = codes_by_brute_force(rows, 4, entries, 4)
    assert coded.columns == ["vec_id", "embedding", "label", "rank", "code", "code_error"]
    assert {r.vec_id: (r.code, r.code_error) for r in coded.collect()} == expected
    assert np.array_equal(books, expected_books)
    totals = {}
    for r in usable(rows, zero=True):
        totals[r[2]] = totals.get(r[2], 0) + expected[r[0]][1]
    assert {(r.label, r.total) for r in with_total(coded, F.col("label"), "code_error", "total").collect()} == set(totals.items())


def test_bounds_save_comparisons():
    random_ = np.random.default_rng(2)
    points = np.floor(random_.normal(size=(3000, 4)) * 1000)
    history = np.stack([points[:50] + step for step in ([0.0], [3.0], [1.0])])[:, None]
    state, compared = code_compression.Codebooks(history[:1]).assign(points, 0, None)
    assert compared == 3000
    for last in (2, 3):
        books = code_compression.Codebooks(history[:last])
        state, compared = books.assign(points, 0, state)
        assert compared < 600
        assert np.array_equal(state["entry"], code_compression.squared_distances(points, history[last - 1, 0]).argmin(axis=1))


def test_codes_of_empty_and_unfit_tables(spark):
    coded, books = compress_vectors(spark.createDataFrame([(1, None, 1, "", 0)], VECTORS))
    assert coded.count() == 0 and books.size == 0 and "code_error" in coded.columns
    with pytest.raises(ValueError):
        compress_vectors(spark.createDataFrame([(1, [1.0] * 6, 1, "", 0)], VECTORS))


def test_trie_holds_the_smallest_id_of_every_text():
    random_ = random.Random(4)
    texts = ["".join(random_.choices("ab", k=random_.randrange(7))).encode() for _ in range(600)] + [b"x" * 9000, b"x" * 9000 + b"y"]
    trie, terminals, least = TextTrie(), [], {}
    for i in random_.sample(range(len(texts)), len(texts)):
        terminals.append((texts[i], trie.insert(texts[i], i)))
        least[texts[i]] = min(i, least.get(texts[i], i))
    assert all(node.least == least[text] for text, node in terminals)
    assert trie.insert(b"ab", None).least == least[b"ab"]


DOCUMENTS = "doc_id bigint, text string, lang string, mask int"
LABELS = "doc_id bigint, quality int, toxic int"


def made_up_documents(seed: int = 8):
    """Texts that fail different filters, many of them copies, with shared beginnings."""
    random_ = random.Random(seed)
    words = [f"word{i}" for i in range(600)] + ["ÜBER", "Ärger", " ", "CAPS", "#tag", "a|b"]
    texts = [None, "", " \t", "ONE", "ONE"]
    for _ in range(60):
        texts.append("shared beginning " * random_.choice([0, 1, 40]) + random_.choice([" ", "\n", "\x0b"]).join(random_.choices(words[: random_.choice([20, 606])], k=random_.choice([5, 199, 260]))))
    texts += random_.choices(texts, k=80) + [texts[9]] * 70 + ["long " * 100_000]
    random_.shuffle(texts)
    return [(i, t, random_.choice(["de", "en", None, ""]), 7) for i, t in enumerate(texts)]


def mask_by_definition(rows):
    first, masks = {}, {}
    for i, text, *_ in sorted(rows, key=lambda r: r[0]):
        text = text or ""
        words = [w for w in "".join(" " if c in " \t\n\x0b\x0c\r" else c for c in text).split(" ") if w]
        fails = [
            len(words) < 200,
            100 * len(set(words)) < 50 * len(words),
            100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text),
            any(c in "#$%&*|" for c in text),
            first.setdefault(text, i) < i,
        ]
        masks[i] = sum(f << n for n, f in enumerate(fails))
    return masks


def test_audit_equals_filtering_in_every_order(spark, monkeypatch):
    # Small tries, so that there are several per task and several ranges.
    monkeypatch.setattr(filter_audit, "TRIE_BYTES", 20_000)
    rows = made_up_documents()
    judged = judge_documents(spark.createDataFrame(rows, DOCUMENTS).repartition(4))
    masks = mask_by_definition(rows)
    assert {r.doc_id: r["mask"] for r in judged.collect()} == masks
    labels = [(i, i % 2, int(i % 5 == 0)) for i in range(0, len(rows), 3)] + [(0, None, 0), (None, 1, 1)]
    got = {(r.part, r.filter_order, r.step): r for r in audit_filters(judged, spark.createDataFrame(labels, LABELS)).collect()}
    assert len(got) == 3 * 120 * 5
    removed_by = {}
    for part in ("de", "en", ""):
        ids = [r[0] for r in rows if (r[2] or "") == part]
        for order in itertools.permutations("ABCDE"):
            left = set(ids)
            for step, name in enumerate(order, 1):
                bit = 1 << "ABCDE".index(name)
                fails = {i for i in ids if masks[i] & bit}
                gone = left & fails
                r = got[part, "".join(order), step]
                good = {i for i in gone if i % 3 == 0 and i % 2 == 1}
                toxic = {i for i in gone if i % 3 == 0 and i % 5 == 0}
                expected = (len(left - fails), len(gone), len(fails - left), sum(masks[i] == bit for i in ids), len(good), len(toxic))
                assert (r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost) == expected
                left -= fails
                removed_by[part, name] = removed_by.get((part, name), 0) + len(gone)
    assert all(r.shapley == removed_by[part, order[step - 1]] for (part, order, step), r in got.items())


def test_repeated_rows_and_null_ids_are_counted(spark):
    rows = [(5, "same", "de", 0), (5, "same", "de", 0), (None, "same", "de", 0), (None, "alone", "de", 0), (6, "same", "de", 0)]
    judged = judge_documents(spark.createDataFrame(rows, DOCUMENTS).coalesce(1)).collect()
    got = sorted((r.doc_id or 0, r["mask"] >> 4, r.copies) for r in judged)
    assert got == [(0, 0, 1), (0, 1, 1), (5, 0, 2), (6, 1, 1)]
    empty = judge_documents(spark.createDataFrame([], DOCUMENTS))
    assert empty.count() == 0 and audit_filters(empty, spark.createDataFrame([], LABELS)).count() == 0
