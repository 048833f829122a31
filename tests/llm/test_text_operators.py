"""Encoding, packing, counting, languages and URL rules on small made-up rows."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from textscore.llm import jobs, language_id, packing, piece_counts, token_store, url_rules
from textscore.llm.subwords import ChunkEncoder, read_tokenizer
from textscore.session import scratch_path

ODD_TEXTS = ["", None, " ", "It's 42, ÉTÉ. don't\x1cstop", "a" * 5000, "the cat. " * 3000, "naïve é 日本語 ½ <|endoftext|> x", "same", "same"]
SCHEMA = "doc_id bigint, text string, length int"


@pytest.fixture(scope="module")
def tokenizer_json():
    return read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


@pytest.fixture(scope="module")
def whole(tokenizer_json):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(i, t, 7) for i, t in enumerate(ODD_TEXTS)], SCHEMA)


def test_chunks_encode_as_whole_texts(tokenizer_json, whole):
    got = ChunkEncoder(tokenizer_json).encode_all([t or "" for t in ODD_TEXTS])
    assert [np.frombuffer(x, "<u4").tolist() for x in got] == [whole(t) for t in ODD_TEXTS]


def test_token_store_round_trip(spark, documents, tokenizer_json, whole):
    path = scratch_path(spark, "store")
    token_store.write_token_store(documents, path, tokenizer_json, end_id=2)
    stored = {r.doc_id: r.ids for r in token_store.read_token_store(spark, path).collect()}
    assert stored == {i: [*whole(t), 2] for i, t in enumerate(ODD_TEXTS)}
    at = 0
    for r in token_store.token_store_index(spark, path).orderBy("doc_id").collect():
        ids = stored[r.doc_id]
        assert (r.start, r.n_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        at += len(ids)
    lookup = token_store.read_token_store(spark, path, [3])
    assert [r.ids for r in lookup.collect()] == [stored[3]]
    assert "EqualTo(doc_id,3)" in lookup._jdf.queryExecution().toString().replace(" ", "")


def test_packing_is_gapless_and_tight(spark, documents, tokenizer_json, whole):
    packed = packing.pack_best_fit(packing.cut_pieces(documents, tokenizer_json, 1, 64), 64).collect()
    assert sum(r.length for r in packed) == sum(len(whole(t)) + 1 for t in ODD_TEXTS)
    assert all(r.length == 64 for r in packed if r.start + 64 <= len(whole(ODD_TEXTS[r.doc_id])) + 1)
    sequences = {}
    for r in packed:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        ends = [0] + [o + n for o, n in sorted(places)]
        assert [o for o, _ in sorted(places)] == ends[:-1] and ends[-1] <= 64
    assert len(sequences) == -(-sum(r.length for r in packed) // 64)


def test_runs_equal_one_by_one_best_fit():
    rng = random.Random(3)
    for _ in range(30):
        lengths = [rng.randint(1, 50) for _ in range(rng.randint(0, 200))]
        counts = {n: lengths.count(n) for n in set(lengths)}
        runs = packing.best_fit_runs(counts, 50)
        gaps = []
        for n in sorted(lengths, reverse=True):
            fit = min((g for g in gaps if g >= n), default=None)
            gaps.append((50 if fit is None else fit) - n)
            if fit is not None:
                gaps.remove(fit)
        used = {s for i, (n, rank, first, each, _) in enumerate(runs) for s in range(first, first + -(-((runs[i + 1][1] if i + 1 < len(runs) and runs[i + 1][0] == n else counts[n]) - rank) // each))}
        assert len(used) == len(gaps)


def test_piece_counts_match_the_unigram_model(spark):
    from tokenizers import Tokenizer
    from tokenizers.models import Unigram

    log_probs = {"▁": -3.0, "▁th": -2.5, "the": -2.2, "a": -4.0, "t": -4.1, "h": -4.2, "e": -4.3, "▁the": -2.0, "se": -3.1, "s": -4.4}
    model = Tokenizer(Unigram([("<unk>", 0.0), *log_probs.items()], unk_id=0))
    texts = ["the these  that's", None, "", "aaa\ttheses", "hest" * 300, "the these  that's"]
    rows = piece_counts.count_pieces(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), log_probs).collect()
    words = [(t or "").replace("'", "").split() for t in texts]
    for r in rows:
        apostrophes = (texts[r.doc_id] or "").count("'")
        if not apostrophes:
            assert r.n_tokens == sum(len(model.encode("▁" + w).ids) for w in words[r.doc_id])
        assert r.n_words == len((texts[r.doc_id] or "").split())
    assert {r.n_tokens for r in rows if r.doc_id in (0, 5)} == {next(r.n_tokens for r in rows if r.doc_id == 0)}


def test_languages_of_held_out_texts(spark, small):
    documents = spark.read.parquet(f"{small}/documents.parquet").withColumn("held", F.col("doc_id") % 3 == 0)
    model = language_id.train_language_model(documents.where("not held"))
    found = language_id.identify_languages(documents.where("held"), model)
    right = found.where("lang is not null").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.95


def test_language_of_odd_texts(spark, documents):
    labelled = spark.createDataFrame([("the cat and the dog", "en"), ("el gato y el perro", "es"), (None, "fr"), ("x", None)], "text string, lang string")
    model = language_id.train_language_model(labelled)
    rows = spark.createDataFrame([("the",), ("gatos",), (None,), ("12 !",), ("",)], "text string")
    assert [r.lang_pred for r in language_id.identify_languages(rows, model).collect()] == ["en", "es", "und", "und", "und"]
    empty = language_id.train_language_model(labelled.limit(0))
    assert {r.lang_pred for r in language_id.identify_languages(rows, empty).collect()} == {"und"}


def test_documents_stay_when_no_language_is_labelled(spark):
    rows = spark.createDataFrame([(1, "the cat", None), (2, "été", None), (3, "12 !", None), (4, None, None)], "doc_id bigint, text string, lang string")
    kept = jobs.keep_known_languages(spark, rows, "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2] and kept.columns == rows.columns


def test_a_tiny_share_of_the_labelled_texts_is_still_a_sample(spark):
    labelled = spark.range(12_000_000).select(F.concat(F.lit("the cat "), "id").alias("text"), F.lit("en").alias("lang"))
    assert language_id.train_language_model(labelled, max_documents=10).languages == ("en",)


def test_url_rules(spark):
    rules = [
        url_rules.site_rule("allow", "com"), url_rules.site_rule("block", "example.com", "/en/"),
        url_rules.site_rule("allow", "www.example.com", "/en/"), url_rules.word_rule("block", "casino"),
    ]
    cases = {
        "http://a.Example.com/en/x": ("a.example.com", "/en/x", "example.com/en/", "block"),
        "https://www.example.com/en/?q": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://notexample.com/en/x": ("notexample.com", "/en/x", "com/", "allow"),
        "http://example.com": ("example.com", "", None, "allow"),
        "http://example.com#/en/": ("example.com", "", None, "allow"),
        "http://best-casino.net/": ("best-casino.net", "/", "casino", "block"),
        "example.com/en/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = spark.createDataFrame([(u, "old") for u in cases], "url string, verdict string")
    got = {r.url: (r.host, r.path, r.rule, r.verdict) for r in url_rules.filter_urls(rows, rules).collect()}
    assert got == cases
    assert url_rules.filter_urls(rows.limit(0), rules).count() == 0


def test_encoding_equals_the_tokenizer_on_mixed_texts():
    """Special tokens, upper case, odd white space and a memo that overflows."""
    import random

    import pyarrow as pa

    from textscore.llm import subwords

    tokenizer_json = read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    encoder = subwords.ChunkEncoder(tokenizer_json)
    random_ = random.Random(3)
    pieces = ["Hello", "hello", "(world)", "l'été", "don't", "<|endoftext|>", "<|ENDOFTEXT|>", "x y", " ", "ÜBER", "über", "1,5", "a\x1cb", "日本", "…", "ﬁ", "é", "</w>"]
    texts = [None, "", " \t"] + [random_.choice([" ", "\n", "\x0b ", "  "]).join(random_.choices(pieces, k=random_.randrange(1, 9))) for _ in range(300)]
    for i in range(0, len(texts), 50):
        part = pa.array(texts[i : i + 50], pa.string())
        if i % 100:
            encoder._forget()
        ids, bounds = encoder.encode_array(part)
        assert [ids[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])] == [encoder.encode_whole(t or "") for t in texts[i : i + 50]]


def test_texts_without_letters_have_no_language(spark):
    from textscore.llm.language_id import identify_languages, train_language_model

    rows = [(i, t, l) for i, (t, l) in enumerate([("the cat sat", "en"), ("die Katze saß", "de")] * 5)]
    model = train_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    texts = spark.createDataFrame([(0, "½ ² ③ Ⅷ"), (1, "½ cat"), (2, "12 !"), (3, None)], "doc_id long, text string")
    got = {r.doc_id: r.lang_pred for r in identify_languages(texts, model).collect()}
    assert got == {0: "und", 1: "en", 2: "und", 3: "und"}
