"""Joins, fingerprints, leaks, likelihoods and audits against plain computations on made-up rows."""

import gzip
import hashlib
import os
import random
import string
import tempfile
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from textscore.llm import benchmark_overlap, jaccard_join, jobs, merkle_audit, text_likelihood, weighted_fingerprints, word_hashes
from textscore.llm.gated_model import GatedModel

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
SCHEMA = "doc_id bigint, text string, n_chars int"


def made_up_texts(seed: int = 5) -> list[str | None]:
    """Random words in groups of edited copies, with a passage that most of them share."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    passage = rng.choices(words, k=20)
    texts: list = [None, "", " \n", "one", "ONE", "a b c d e f", "a b c d e f g"]
    for _ in range(6):
        base = rng.choices(words, k=rng.choice([9, 40, 200])) + passage
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    return texts + [texts[-1]] * 5


def components_by_brute_force(texts):
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(len(w) - 4)} if len(w) > 4 else {tuple(w)} if w else set())
    parent = list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    return {i: (len(s), root(i)) for i, s in enumerate(sets)}


def test_join_finds_every_link(spark):
    texts = made_up_texts()
    rows = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.link_documents(rows).collect()}
    assert got == components_by_brute_force(texts)
    assert jaccard_join.link_documents(rows.limit(0)).count() == 0


def test_bitmaps_never_rule_out_a_link(spark):
    rng = np.random.default_rng(3)
    rows = []
    for n in (1, 2, 63, 64, 65, 130, 1000, 1025, 5000):
        for other in (n, n + n // 5):
            for changed in (0, n // 20, n // 9, n):
                pool = rng.integers(0, 2**64, n + changed + other, dtype=np.uint64)
                a, b = pool[:n], pool[changed : changed + other]
                bits = [jaccard_join._parities(s).tolist() for s in (a, b)]
                rows.append((*bits, len(set(a.tolist()) ^ set(b.tolist())), changed == n > 1))
    found = spark.createDataFrame(rows, "a array<bigint>, b array<bigint>, differing int, apart boolean").withColumn("bits", jaccard_join._differing_bits("a", "b")).collect()
    assert all(r.bits <= r.differing and r.bits % 2 == r.differing % 2 for r in found)
    # Sets without common shingles are told apart.
    assert all(9 * r.bits > r.differing for r in found if r.apart)


def test_shingles_of_one_short_text():
    for n in range(8):
        (found,) = word_hashes.shingle_sets(pa.array([" ".join("abcdefgh"[:n])]))
        assert len(found) == (max(1, n - 4) if n else 0)


def test_one_document_of_each_group_stays(spark):
    rows = spark.createDataFrame([(1, "a b c d e f", 0), (2, "a b c d e f", 0), (3, "x", 0), (3, "x", 0), (None, "a b c d e f", 0), (4, None, 0)], SCHEMA)
    kept = jobs.keep_one_of_each_group(spark, rows, "")
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 3, 4] and kept.columns == rows.columns


def test_fingerprints_follow_weighted_similarity(spark):
    texts = [t or "" for t in made_up_texts(8)]
    rows = {r.doc_id: r for r in weighted_fingerprints.compare_with_edits(spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], SCHEMA)).collect()}
    errors = []
    for i, text in enumerate(texts):
        after, n = texts[(i + 1) % len(texts)], len(text) // 4
        edited = text[: len(text) - n] + after[:n]
        assert rows[i].n_chars == len(text) and rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        a, b = Counter(text.split()), Counter(edited.split())
        if a and b:
            errors.append(rows[i].near_edited - (a & b).total() / (a | b).total())
    assert abs(np.mean(errors)) < 0.05 and np.sqrt(np.mean(np.square(errors))) < 0.09
    same = [r.fingerprint for i, r in rows.items() if texts[i] == texts[-1]]
    assert len(same) >= 6 and len(set(same)) == 1
    assert rows[0].fingerprint == ""


def test_repeated_rows_do_not_change_fingerprints(spark):
    text = made_up_texts()[-1]
    rows = spark.createDataFrame([(1, text, 0)] * 2 + [(2, text, 0)] + [(3, "a b c", 0)] * 3, SCHEMA)
    for found in (weighted_fingerprints.compare_with_edits(rows), weighted_fingerprints.fingerprint_documents(rows)):
        prints = {r.doc_id: r.fingerprint for r in found.collect()}
        assert found.count() == 3 and prints[1] == prints[2] != prints[3]


def test_leaks_with_replaced_words_are_found(spark):
    rng = random.Random(2)
    words = [f"q{i}" for i in range(2000)]
    items = [rng.choices(words, k=n) for n in (14, 30, 60)] + [["too", "short"]]
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(9, None)], "item_id bigint, text string")
    texts = {}
    for i, item in enumerate(items[:3]):
        changed = [w if k % 12 != 6 else "other" for k, w in enumerate(item)]
        texts[i] = " ".join(rng.choices(words, k=50) + changed + rng.choices(words, k=50)).upper()
        texts[10 + i] = " ".join(item) + "."
        texts[20 + i] = " ".join(rng.choices(words, k=80) + item[:6])  # a short shared phrase is no leak
    texts |= {30: None, 31: "", 32: "too short"}
    rows = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], SCHEMA)
    assert {(r.doc_id, r.item_id) for r in benchmark_overlap.find_benchmark_items(rows, bench).collect()} == {(i + k, i) for i in range(3) for k in (0, 10)} | {(32, 3)}
    kept = benchmark_overlap.drop_contaminated(rows, bench)
    assert {r.doc_id for r in kept.collect()} == {20, 21, 22, 30, 31}
    assert "Python" not in kept._jdf.queryExecution().toString() and "Arrow" not in kept._jdf.queryExecution().toString()


def test_short_items_are_found_as_whole_phrases(spark):
    rng = random.Random(6)
    items = [rng.choices("abcdef", k=n) for n in (1, 2, 2, 3, 4, 5, 6, 7)] + [["never"], []]
    texts = [rng.choices("abcdefgh", k=rng.choice([0, 1, 3, 7, 60, 900])) for _ in range(80)]
    want = {(d, i, len(t)) for d, text in enumerate(texts) for i, t in enumerate(items) if t and f" {' '.join(t)} " in f" {' '.join(text)} "}
    assert {n for _, _, n in want} >= {1, 2, 3, 4}
    bench = spark.createDataFrame([(i, " ".join(t).upper()) for i, t in enumerate(items)] * 2, "item_id bigint, text string")
    rows = spark.createDataFrame([(d, ", ".join(t), 0) for d, t in enumerate(texts)] * 2, SCHEMA)
    got = benchmark_overlap.find_benchmark_items(rows, bench)
    assert sorted((r.doc_id, r.item_id, r.n_equal) for r in got.collect()) == sorted(want)
    assert benchmark_overlap.find_benchmark_items(rows, bench.limit(0)).count() == 0
    assert benchmark_overlap.find_benchmark_items(rows.limit(0), bench).count() == 0


def test_leaks_with_many_replaced_words_are_found(spark):
    rng = random.Random(4)
    items = {n: [f"i{n}x{k}" for k in range(n)] for n in (8, 10, 13, 20, 50)}
    bench = spark.createDataFrame([(n, " ".join(t)) for n, t in items.items()], "item_id bigint, text string")
    rows, want = [], set()
    for n, item in items.items():
        for replaced in [3 * n // 10] * 20 + [3 * n // 10 + 1] * (n < 13):
            gone = set(rng.sample(range(n), replaced))
            if 10 * (n - replaced) >= 7 * n:
                want.add((len(rows), n, n - replaced))
            rows.append((len(rows), " ".join(["before"] * 9 + ["other" if k in gone else w for k, w in enumerate(item)] + ["after"] * 9), 0))
    got = benchmark_overlap.find_benchmark_items(spark.createDataFrame(rows, SCHEMA), bench)
    assert {(r.doc_id, r.item_id, r.n_equal) for r in got.collect()} == want


def test_quoted_parts_and_shifted_copies_are_leaks(spark):
    item = [f"i{k}" for k in range(60)]
    short = [f"s{k}" for k in range(12)]
    bench = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(short))], "item_id bigint, text string")
    around = ["other"] * 20
    texts = [
        around + item[:30] + around, item[45:] + around, around + item[:30] + ["more"] + item[30:], item[:29] + item[30:],
        short[:6] + ["more"] + short[6:], around + short[:5] + short[6:], around + item[20:30] + around, short[:6] + around + short[6:],
    ]
    rows = spark.createDataFrame([(i, " ".join(t), 0) for i, t in enumerate(texts)], SCHEMA)
    got = {(r.doc_id, r.item_id, r.n_equal) for r in benchmark_overlap.find_benchmark_items(rows, bench).collect()}
    assert got == {(0, 1, 30), (1, 1, 15), (2, 1, 60), (3, 1, 59), (4, 2, 12), (5, 2, 11)}


def test_model_probabilities_sum_to_one_and_gradients_are_right():
    rng = np.random.default_rng(1)
    model = GatedModel(np.array([50, 30, 9, 5, 2]), 12)
    for k, v in model.weights.items():
        model.weights[k] = v.astype(float) + rng.normal(0, 0.1, v.shape)
    h = rng.normal(size=(1, 32)).repeat(6, axis=0)
    assert np.exp(model.log_probs(h, np.arange(6))[0]).sum() == pytest.approx(1)
    words = rng.integers(0, 6, (3, 8))
    begins = np.zeros((3, 8), bool)
    begins[:, 0] = begins[1, 4] = True

    def loss():
        texts = [words[0], words[1, :4], words[1, 4:], words[2]]
        return -model.score(texts).sum() / words.size

    _, grads = model._window(np.zeros((3, 32)), words, begins)
    for name in ("x", "h", "class", "word"):
        at = np.unravel_index(np.abs(grads[name]).argmax(), grads[name].shape)
        kept = model.weights[name][at]
        model.weights[name][at] = kept + 1e-3
        up = loss()
        model.weights[name][at] = kept - 1e-3
        slope = (up - loss()) / 2e-3
        model.weights[name][at] = kept
        assert slope == pytest.approx(grads[name][at], rel=0.02)


def test_the_last_words_of_a_slice_train_the_model():
    texts = [np.zeros(70, int), np.array([1, 2])]
    model, without = (GatedModel(np.array([50, 30, 9]), 12) for _ in range(2))
    assert model.train(texts) == 72 and without.train(texts[:1]) == 70
    # Word 2 is the very last; where it is read, its score must rise.
    assert model.score([np.array([1, 2])]) > without.score([np.array([1, 2])])


def test_scoring_takes_no_more_memory_for_more_texts():
    model = GatedModel(np.arange(2000, 0, -1), 12)
    texts = [np.arange(i, i + 40) % 2001 for i in range(8000)]
    tracemalloc.start()
    scores = model.score(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 30_000_000
    assert scores[[5, 7000]] == pytest.approx([model.score([texts[i]])[0] for i in (5, 7000)], rel=1e-5)


def test_model_probabilities_with_large_weights():
    model = GatedModel(np.array([50, 30, 9, 5, 2]), 12)
    for name in ("class", "word"):
        model.weights[name] += np.float32(200) * np.arange(len(model.weights[name]), dtype=np.float32)[:, None]
    found = model.log_probs(np.ones((6, 32), np.float32), np.arange(6))[0]
    assert np.isfinite(found).all() and np.exp(found).sum() == pytest.approx(1)


def test_scores_beat_word_frequencies_on_held_out_texts(spark, medium):
    documents = spark.read.parquet(f"{medium}/documents.parquet")
    rows = text_likelihood.score_texts(documents, F.col("doc_id") % 5 == 1).collect()
    held = [r for r in rows if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    training = Counter()
    texts = {r.doc_id: r.text for r in documents.collect()}
    for i, t in texts.items():
        if i % 5 != 1:
            training.update((t or "").translate(LOWER).split() + [None])
    n, v = training.total(), len(training)
    for r in rows[:40]:
        tokens = (texts[r.doc_id] or "").translate(LOWER).split() + [None]
        assert r.base_score == pytest.approx(sum(np.log10((training[w] + 0.5) / (n + 0.5 * (v + 1))) for w in tokens))
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(w in training for w in tokens), n)


def test_every_document_trains_the_model(spark):
    words, counts = np.arange(3), np.array([3, 2, 1])
    start = GatedModel(counts, 5).weights
    for i in range(8):
        model = text_likelihood.train_model(spark.createDataFrame([(i, "a b c d", 0)], SCHEMA), words, counts, 5)
        assert any((model.weights[k] != v).any() for k, v in start.items()), i


def test_scores_without_training_texts(spark):
    rows = text_likelihood.score_texts(spark.createDataFrame([(1, "a b", 0), (2, None, 0)], SCHEMA), F.lit(True)).collect()
    assert [(r.n_tokens, r.n_known, r.train_tokens) for r in rows] == [(3, 0, 0), (1, 0, 0)]
    assert all(r.score == pytest.approx(r.base_score) for r in rows)


def test_audit_finds_the_damaged_records_of_warc_files(spark):
    def record(i):
        body = f"page {i} ".encode() * (i % 5)
        return b"WARC/1.1\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n" % (len(body), body)

    folders = [tempfile.mkdtemp(), tempfile.mkdtemp()]
    records = [record(i) for i in range(700)]
    damaged = [r.replace(b"page", b"pagf") if i in (333, 334, 698) else r for i, r in enumerate(records)]
    for folder, content in zip(folders, (records, damaged)):
        with open(os.path.join(folder, "a.warc"), "wb") as f:
            f.write(b"".join(content))
        with gzip.open(os.path.join(folder, "b.warc.gz"), "wb") as f:
            f.write(b"".join(records[:5]))
    ours, theirs = (merkle_audit.leaf_hashes(merkle_audit.read_warc(spark, f)) for f in folders)
    assert ours.count() == 705
    found = merkle_audit.audit_replicas(ours, theirs).collect()
    starts = np.cumsum([0, *map(len, records)])
    assert {(r.archive, r.offset, r.length) for r in found} == {("a.warc", starts[i], len(records[i])) for i in (333, 334, 698)}
    assert merkle_audit.audit_replicas(ours, ours).count() == 0
    lost = merkle_audit.audit_replicas(ours, theirs.where("archive = 'a.warc'")).where("archive = 'b.warc.gz'").collect()
    assert len(lost) == 5 and all(r.replica_offset is None for r in lost)


def test_a_lost_record_changes_only_its_own_branch(spark):
    records = spark.range(3000).select(F.lit("a").alias("archive"), (F.col("id") * 700).alias("offset"), F.encode(F.col("id").cast("string"), "UTF-8").alias("record"))
    hashes = merkle_audit.leaf_hashes(records)
    found = merkle_audit.audit_replicas(hashes, hashes.where("offset != 3500")).collect()
    assert [(r.offset, r.replica_offset) for r in found] == [(3500, None)]
