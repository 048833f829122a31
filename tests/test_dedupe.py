"""First deliveries and quarantine reasons on made-up rows with ties, copies and nulls."""

import datetime as dt
from collections import Counter

from textscore.operators.dedupe import dedupe_post_deliveries, latest_article_versions, quarantine_posts

SCHEMA = "post_id long, account string, lang string, text string, created_at timestamp, received_at timestamp"
T0 = dt.datetime(2026, 5, 1, 12, 0)
LATER = T0 + dt.timedelta(hours=3)

# Made-up deliveries: post 1 arrives three times identically and once later;
# post 2's earliest rows tie on time and differ in text (null sorts first);
# post 3 is a single blank post; post 4's only earlier delivery has null text.
ROWS = [
    (1, "a", "en", "hello", T0, T0),
    (1, "a", "en", "hello", T0, T0),
    (1, "a", "en", "hello", T0, T0),
    (1, "a", "en", "hello", T0, LATER),
    (2, "b", "it", "zeta", T0, T0),
    (2, "b", "it", None, T0, T0),
    (2, "b", "it", "alpha", T0, T0),
    (3, "c", None, "  ", T0, T0),
    (4, "d", "es", None, T0, T0),
    (4, "d", "es", "late text", T0, LATER),
]


def test_first_delivery_ties(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    first = {r.post_id: r for r in dedupe_post_deliveries(df).collect()}
    assert first[1].received_at == T0
    assert first[2].text is None
    assert first[4].text is None and first[4].received_at == T0
    assert len(first) == 4


def test_quarantine_reasons(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    clean, quarantined = quarantine_posts(df)
    clean_rows = clean.collect()
    q = Counter((r.post_id, r.text, r.received_at, r.reason) for r in quarantined.collect())
    assert sorted((r.post_id, r.text) for r in clean_rows) == [(1, "hello")]
    assert q[(1, "hello", T0, "duplicate_delivery")] == 2
    assert q[(1, "hello", LATER, "duplicate_delivery")] == 1
    assert q[(2, None, T0, "null_text")] == 1
    assert q[(2, "alpha", T0, "duplicate_delivery")] == 1 and q[(2, "zeta", T0, "duplicate_delivery")] == 1
    assert q[(3, "  ", T0, "blank_text")] == 1
    assert q[(4, None, T0, "null_text")] == 1 and q[(4, "late text", LATER, "duplicate_delivery")] == 1
    assert len(clean_rows) + sum(q.values()) == len(ROWS)


def test_latest_version_compares_numerically(spark):
    schema = "article_id long, version string, split string, source string, published_at timestamp, ingested_at timestamp, document string, summary string"
    rows = [(1, "1.2.0", "train", "s", None, T0, "old", None), (1, "1.10.0", "train", "s", None, T0, "new", None),
            (2, "1.2.0", "test", None, None, T0, None, "x"), (2, "1.2.0", "test", None, None, T0, None, "x")]
    out = {r.article_id: r for r in latest_article_versions(spark.createDataFrame(rows, schema)).collect()}
    assert out[1].version == "1.10.0" and out[1].document == "new"
    assert out[2].document is None and len(out) == 2
