"""Metrics and sketches against brute-force computations on small inputs."""

import random
from collections import Counter


from textscore.operators.metrics import exact_auc, unigram_overlap
from textscore.operators.sketches import approx_top_tokens
from textscore.operators import labels as L


def brute_auc(rows):
    pos = [s for s, y in rows if y]
    neg = [s for s, y in rows if not y]
    if not pos or not neg:
        return None
    total = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return total / (len(pos) * len(neg))


def test_exact_auc_with_ties(spark):
    rnd = random.Random(5)
    rows = []
    for g in range(3):
        for _ in range(400):
            rows.append((g, round(rnd.random(), 2), rnd.random() < 0.3 + 0.1 * g))
    rows.append((3, 0.5, True))  # a group with one class only
    df = spark.createDataFrame(rows, "g int, s double, y boolean")
    got = {r.g: r for r in exact_auc(df, ["g"], "s", "y", buckets=7).collect()}
    for g in range(4):
        sub = [(s, y) for gg, s, y in rows if gg == g]
        exp = brute_auc(sub)
        assert got[g].n_examples == len(sub)
        assert got[g].n_positive == sum(1 for _, y in sub if y)
        if exp is None:
            assert got[g].auc is None
        else:
            assert abs(got[g].auc - exp) < 1e-12


def test_unigram_overlap(spark):
    df = spark.createDataFrame(
        [(1, "The cat, the CAT sat.", "the cat sat on the mat"), (2, "", "x"), (3, "!!", "")], "k int, g string, r string"
    )
    out = {r.k: r for r in unigram_overlap(df, "g", "r").collect()}
    # generated tokens: the cat the cat sat (5); reference: the cat sat on the mat (6); overlap 2+1+1 = 4
    assert abs(out[1].precision - 4 / 5) < 1e-12 and abs(out[1].recall - 4 / 6) < 1e-12
    assert abs(out[1].f1 - 2 * (4 / 5) * (4 / 6) / (4 / 5 + 4 / 6)) < 1e-12
    assert out[2].precision == 0.0 and out[2].recall == 0.0 and out[2].f1 == 0.0
    assert out[3].f1 == 0.0


def test_top_tokens_error_bound(spark):
    rnd = random.Random(3)
    vocab = [f"w{i}" for i in range(5000)]
    weights = [1.0 / (i + 1) for i in range(5000)]
    rows = [(i, rnd.choices(vocab, weights, k=30)) for i in range(3000)]
    df = spark.createDataFrame(rows, "post_id long, tokens array<string>").repartition(6)
    est = {r.token: r.est_n for r in approx_top_tokens(df.select("tokens"), k=100, error=0.001).collect()}
    true = Counter(t for _, ts in rows for t in ts)
    n = sum(true.values())
    assert len(est) <= 100
    for tok, e in est.items():
        assert true[tok] > 0 and abs(true[tok] - e) <= 0.001 * n
    c100 = sorted(true.values(), reverse=True)[99]
    for tok, c in true.items():
        if c > c100 + 0.002 * n:
            assert tok in est


def test_label_resolution_and_agreement(spark):
    import datetime as dt

    t0 = dt.datetime(2026, 12, 20)
    later = t0 + dt.timedelta(days=1)
    # Made-up annotations: repeats, a conflict, a relabel and an unusable label.
    rows = [
        (1, "a", 2, t0), (1, "a", 2, t0), (1, "b", 3, t0), (1, "a", 4, later),
        (2, "a", 1, t0), (2, "b", 1, t0), (2, "c", 0, t0), (2, "c", None, later),
        (3, "b", 9, t0), (4, "c", 3, t0), (4, "c", 1, t0),
    ]
    df = spark.createDataFrame(rows, "post_id long, annotator string, label int, labelled_at timestamp")
    res = {r.post_id: (r.label, r.annotators) for r in L.resolve_post_labels(df).collect()}
    assert res == {1: (4, 2), 2: (0, 3), 4: (1, 1)}
    agr = {r.annotator: r for r in L.label_agreement(df).collect()}
    # post 1: a=4, b=3 -> no agreement; post 2: a=1, b=1, c=0; post 4: c alone
    assert (agr["a"].n_posts, agr["a"].n_shared, agr["a"].n_pairs, agr["a"].n_agree) == (2, 2, 3, 1)
    assert (agr["c"].n_posts, agr["c"].n_shared, agr["c"].n_pairs, agr["c"].n_agree) == (2, 1, 2, 0)
    assert sum(r.n_agree for r in agr.values()) % 2 == 0
