"""Summaries of whole texts, of a caller's model, and what they are checked for."""

import random

import pytest
from pyspark.sql import functions as F

from textscore.operators.metrics import longest_common_subsequence, unigram_overlap, unsupported_words, word_order_overlap
from textscore.operators.models import GenerationConfig, LeadSummarizerSpec
from textscore.operators.summarize import summarize_in_parts, word_runs
from textscore.plans import articles as A
from textscore.sources import read_table


def test_a_text_can_need_three_rounds(spark):
    config = GenerationConfig(max_length=3, min_length=1, max_input_words=5)
    texts = {1: "a b c", 2: " a\tb\n\nc d  e f g ", 3: " ".join(f"w{i}" for i in range(23))}
    df = spark.createDataFrame(list(texts.items()), "k int, body string")
    got = {r.k: r for r in summarize_in_parts(df, ["k"], "body", config, LeadSummarizerSpec).collect()}

    # 23 words: 5 parts, then 15 words in 3 parts, then 9 in 2, then 6 in 2, then 4 in one.
    def by_hand(words):
        summaries = [" ".join(words[i : i + 5][:3]) for i in range(0, len(words), 5)]
        return summaries, summaries[0] if len(summaries) == 1 else by_hand(" ".join(summaries).split())[1]

    for k, text in texts.items():
        parts, last = by_hand(text.split())
        assert (got[k].n_words, got[k].n_parts, got[k].part_summaries, got[k].generated_summary) == (len(text.split()), len(parts), parts, last)
    cut = spark.createDataFrame([(" a\tb\n\nc d  e f g ",), (" a b ",)], "t string").select(word_runs(F.col("t"), 3).alias("r")).collect()
    assert [r.r for r in cut] == [["a\tb\n\nc", "d  e f", "g"], [" a b "]]


def test_a_model_that_never_shortens_fails(spark):
    class Echo(LeadSummarizerSpec):
        def predict(self, texts, keys=None):
            return texts

    df = spark.createDataFrame([(1, "a b c d e f g h")], "k int, body string")
    with pytest.raises(ValueError, match="shorter"):
        summarize_in_parts(df, ["k"], "body", GenerationConfig(max_length=3, max_input_words=4), _by_value(Echo))


def _by_value(spec):
    # Workers can't import this file, so the class travels with the function.
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    return spec


def test_long_articles_lose_nothing(spark, medium):
    rows = A.summarize_long_articles(spark, medium).collect()
    plain = {r.article_id: r.generated_summary for r in A.summarize_articles(spark, medium).collect()}
    assert {r.article_id for r in rows} == set(plain) and len(rows) == len(plain)
    for r in rows:
        assert r.n_parts == -(-r.n_words // 512) == len(r.part_summaries)
        assert all(s and len(s.split()) <= 40 for s in [*r.part_summaries, r.generated_summary])
        assert r.n_parts > 1 or [plain[r.article_id]] == r.part_summaries == [r.generated_summary]
    assert max(r.n_parts for r in rows) > 5


def test_own_model_keeps_all_columns(spark, odd):
    rows = A.summarize_with_own_model(spark, odd).collect()
    given = {tuple(r) for r in read_table(spark, odd, "articles").where("version = '1.2.0'").collect() if r.document and r.document.split()}
    assert {tuple(r)[:8] for r in rows} == given and len(rows) == len(given)
    assert all(r.generated_summary == " ".join(r.document.split()[:40]) and r.model_name == "lead" for r in rows)


def lcs_by_table(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        new = [0]
        for j, y in enumerate(b):
            new.append(row[j] + 1 if x == y else max(new[j], row[j + 1]))
        row = new
    return row[-1]


def test_common_subsequence_equals_dynamic_programming(spark):
    random_ = random.Random(9)
    pairs = [([], []), (["a"], []), ([], ["a"])] + [
        (random_.choices("abcde"[: random_.randint(1, 5)], k=random_.randrange(30)), random_.choices("abcdef", k=random_.randrange(60))) for _ in range(150)
    ]
    df = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "i int, a array<string>, b array<string>")
    got = {r.i: r.n for r in df.select("i", longest_common_subsequence(F.col("a"), F.col("b")).alias("n")).collect()}
    assert got == {i: lcs_by_table(a, b) for i, (a, b) in enumerate(pairs)}


def test_word_order_counts_less_than_words(spark):
    rows = [("The cat, sat!", "the CAT sat"), ("sat cat the", "the cat sat"), ("", "the cat"), ("dog", "cat"), ("…", "?")]
    df = spark.createDataFrame(rows, "g string, r string")
    order = word_order_overlap(df, "g", "r").collect()
    words = unigram_overlap(df, "g", "r").collect()
    assert [r.lcs for r in order] == [3, 1, 0, 0, 0] and order[0].f1 == 1.0
    assert round(order[1].f1, 9) == round(1 / 3, 9) and words[1].f1 == 1.0
    assert all(o[c] <= w[c] for o, w in zip(order, words) for c in ("precision", "recall", "f1"))


def test_unsupported_words_come_in_order(spark):
    rows = [("Paris beat Rome, and Paris won 3 to 2", "Rome lost to a team, and won nothing"), ("rome", "ROME!"), ("!", "x")]
    got = unsupported_words(spark.createDataFrame(rows, "g string, d string"), "g", "d").collect()
    assert [(r.n_tokens, r.unsupported) for r in got] == [(9, ["paris", "beat", "3", "2"]), (1, []), (0, [])]
    assert [round(r.unsupported_share, 9) for r in got] == [round(5 / 9, 9), 0.0, 0.0]


def test_quality_jobs_cover_the_same_pairs(spark, odd):
    words = {(r.article_id, r.model_version): r for r in A.evaluate_summary_overlap(spark, odd).collect()}
    order = {(r.article_id, r.model_version): r for r in A.evaluate_summary_word_order(spark, odd).collect()}
    assert set(words) == set(order) and all(order[k].f1 <= words[k].f1 + 1e-12 for k in words)
    checked = A.find_unsupported_summary_words(spark, odd)
    assert checked.count() == checked.select("article_id", "model_version").distinct().count() > 0
