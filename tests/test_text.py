"""Normalisation rules on hand-made inputs, and laws on the post table."""

import pytest
from pyspark.sql import functions as F

from textscore.functions import text as X
from textscore.functions.lookup import lookup_table
from textscore.plans import posts as P

EMOJI = {"😕": ":confused_face:", "😢": ":crying_face:", "☀": ":black_sun_with_rays:"}

REWRITES = [
    ("we cannot go", "we can not go"),
    ("I don't know", "I do n't know"),
    ("I don't", "I don't"),
    ("I don 't know", "I do n't know"),
    ("can't and ain't stay", "can't and ain't stay"),
    ("Can't go", "Ca n't go"),
    ("I'm sure you're right it's late", "I 'm sure you 're right it 's late"),
    ("we'll see he'd say they've left", "we 'll see he 'd say they 've left"),
    ("at 5 p . m . or 6 p . m today", "at 5  p.m. or 6 p.m today"),
    ("at 8 a . m . or 9 a . m sharp", "at 8 a.m. or 9 a.m sharp"),
]

NORMALIZED = [
    ("@sam thanks! #spark", "@USER thanks ! #spark"),
    ("see https://example.com/a?b=1… via @news 😢", "see HTTPURL via @USER :crying_face:"),
    ("WWW.example.org runs httpd @ home", "HTTPURL runs HTTPURL @USER home"),
    ("write to sam@example.com :)", "write to sam@example.com :)"),
    ("I’m sure it’s fine…", "I 'm sure it 's fine ..."),
    ("Can't go, we cannot pay, I don't", "Ca n't go , we can not pay , I don't"),
    ("open 9:30 a.m. to 5 p.m. daily", "open 9:30 a.m. to 5 p.m. daily"),
    ("PERCHÉ l'attesa è così lunga 😕😕", "PERCHÉ l'attesa è così lunga :confused_face: :confused_face:"),
    ("we'll say they've won, you're sure he'd won", "we 'll say they 've won , you 're sure he 'd won"),
    ("can't ring at 7 a.m or 6 p.m ain't that odd", "can't ring at 7 a.m or 6 p.m ain't that odd"),
    (None, None),
    ("", ""),
    (" \t \n", ""),
    ("☀️ ok", ":black_sun_with_rays: ️ ok"),
]


def test_rewrite_rules_in_order(spark):
    df = spark.createDataFrame([(i, s) for i, (s, _) in enumerate(REWRITES)], "i int, s string")
    out = df.select("i", X.join_meridiem(X.split_clitics(X.split_negations("s"))).alias("r")).orderBy("i").collect()
    assert [r.r for r in out] == [e for _, e in REWRITES]


def test_normalize_vectors(spark):
    df = spark.createDataFrame([(i, s) for i, (s, _) in enumerate(NORMALIZED)], "i int, s string")
    out = df.select("i", X.normalize_text("s", lookup_table(EMOJI)).alias("n")).orderBy("i").collect()
    assert [r.n for r in out] == [e for _, e in NORMALIZED]


def test_normalize_is_jvm_only(spark):
    df = spark.createDataFrame([("a b",)], "s string").select(X.normalize_text("s", lookup_table(EMOJI)))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_token_and_fold_laws(spark, small):
    posts = P._posts(spark, small)
    ws = f"[{X.WS}]"
    checked = posts.select(
        "text",
        X.fold_punctuation("text").alias("f"),
        F.array_join(X.post_tokens("text"), "").alias("joined"),
        F.regexp_replace("text", ws, "").alias("stripped"),
        X.squeeze_whitespace("text").alias("sq"),
    ).where(F.col("text").isNotNull())
    bad = checked.where(
        F.col("f").contains("’")
        | F.col("f").contains("…")
        | (X.fold_punctuation("f") != F.col("f"))
        | (F.col("joined") != F.col("stripped"))
        | (X.squeeze_whitespace("sq") != F.col("sq"))
        | F.col("sq").contains("  ")
        | F.col("sq").startswith(" ")
        | F.col("sq").endswith(" ")
    )
    assert bad.count() == 0


def test_mask_and_demojize_edge_tokens(spark):
    # Made-up tokens covering the prefix rules and multi-code-point symbols.
    df = spark.createDataFrame([(["@", "xhttp", "HTTPS://x", "☀️", "😢", "🇮🇹", "a@b.c"],)], "t array<string>")
    r = df.select(
        X.mask_mentions("t").alias("m"), X.mask_urls("t").alias("u"), X.demojize_tokens("t", lookup_table(EMOJI)).alias("d")
    ).first()
    assert r.m[0] == "@USER" and r.m[6] == "a@b.c"
    assert r.u[1] == "xhttp" and r.u[2] == "HTTPURL"
    assert r.d[3] == "☀️" and r.d[4] == ":crying_face:" and r.d[5] == "🇮🇹"


@pytest.mark.parametrize("text,count", [("a  b c", 3), ("", 0), ("one", 1), (" x\n", 1)])
def test_word_count(spark, text, count):
    assert spark.createDataFrame([(text,)], "s string").select(X.word_count("s")).first()[0] == count


def test_large_lexicon_stays_in_the_jvm(spark):
    from textscore.operators.lexicon import emoji_names

    # Made-up names for 20,000 code points besides the real ones.
    names = {chr(0x4E00 + i): f":sign_{i}:" for i in range(20_000)} | EMOJI
    lexicon = spark.createDataFrame(list(names.items()), "symbol string, name string")
    table = emoji_names(lexicon)
    df = spark.createDataFrame([(i, s) for i, (s, _) in enumerate(NORMALIZED)], "i int, s string")
    out = df.select("i", X.normalize_text("s", table).alias("n")).orderBy("i")
    assert [r.n for r in out.collect()] == [e for _, e in NORMALIZED]
    assert "Python" not in out._jdf.queryExecution().executedPlan().toString()
    signs = spark.createDataFrame([(list(names),)], "t array<string>").select(X.demojize_tokens("t", table)).first()[0]
    assert signs == [names[t] if len(t) == 1 else t for t in names]


def test_no_break_space_is_white_space(spark):
    df = spark.createDataFrame([("a b  c",)], "s string")
    assert df.select(X.normalize_text("s", lookup_table(EMOJI))).first()[0] == "a b c"


def test_long_unbroken_runs_stay_one_token(spark):
    n = 200_000
    runs = [",".join(["7"] * n), "-".join(["ab"] * n), "a@b" + ".co" * n, "l'" * n + "x"]
    rows = spark.createDataFrame([(i, r) for i, r in enumerate(runs)], "id int, text string")
    from textscore.functions.text import post_tokens

    got = rows.select("id", post_tokens("text").alias("tokens")).collect()
    assert {r.id: r.tokens for r in got} == {i: [r] for i, r in enumerate(runs)}
