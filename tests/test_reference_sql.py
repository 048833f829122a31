"""Each job with reference SQL returns exactly what DuckDB computes from that SQL."""

import glob
import math
import os

import duckdb
import pandas as pd
import pytest

from textscore.plans import articles as A
from textscore.plans import heads as H
from textscore.plans import posts as P
from textscore.plans import reference_sql as R

CASES = {
    "fold_punctuation": (P.fold_punctuation, R.FOLD_PUNCTUATION_SQL),
    "post_tokens": (P.post_tokens, R.POST_TOKENS_SQL),
    "mask_mentions": (P.mask_mentions, R.MASK_MENTIONS_SQL),
    "mask_urls": (P.mask_urls, R.MASK_URLS_SQL),
    "demojize_tokens": (P.demojize_tokens, R.DEMOJIZE_TOKENS_SQL),
    "split_negations": (P.split_negations, R.SPLIT_NEGATIONS_SQL),
    "split_clitics": (P.split_clitics, R.SPLIT_CLITICS_SQL),
    "join_meridiem": (P.join_meridiem, R.JOIN_MERIDIEM_SQL),
    "squeeze_whitespace": (P.squeeze_whitespace, R.SQUEEZE_WHITESPACE_SQL),
    "normalize_posts": (P.normalize_posts, R.NORMALIZE_POSTS_SQL),
    "dedupe_post_deliveries": (P.dedupe_post_deliveries_job, R.DEDUPE_POST_DELIVERIES_SQL),
    "latest_article_versions": (A.latest_article_versions, R.LATEST_ARTICLE_VERSIONS_SQL),
    "corpus_split_scan": (A.corpus_split_scan, R.CORPUS_SPLIT_SCAN_SQL),
    "first_n_articles": (A.first_n_articles, R.FIRST_N_ARTICLES_SQL),
    "select_text_input": (P.select_post_text, R.SELECT_TEXT_INPUT_SQL),
    "resolve_model_version": (A.resolve_model_version, R.RESOLVE_MODEL_VERSION_SQL),
    "resolve_post_labels": (P.resolve_post_labels, R.RESOLVE_POST_LABELS_SQL),
    "label_agreement": (P.label_agreement, R.LABEL_AGREEMENT_SQL),
    "late_arrival_report": (P.late_arrival_report, R.LATE_ARRIVAL_REPORT_SQL),
    "truncation_exposure": (A.truncation_exposure, R.TRUNCATION_EXPOSURE_SQL),
    "article_length_profile": (A.article_length_profile, R.ARTICLE_LENGTH_PROFILE_SQL),
    "summary_coverage": (A.summary_coverage, R.SUMMARY_COVERAGE_SQL),
    "summary_length_violations": (A.summary_length_violations, R.SUMMARY_LENGTH_VIOLATIONS_SQL),
    "check_scoring_inputs": (A.check_scoring_inputs, R.CHECK_SCORING_INPUTS_SQL),
    "check_encoder_states": (H.check_encoder_states, R.CHECK_ENCODER_STATES_SQL),
    "quarantine_invalid_posts": (P.quarantine_invalid_posts, R.QUARANTINE_INVALID_POSTS_SQL),
    "quarantine_invalid_articles": (A.quarantine_invalid_articles, R.QUARANTINE_INVALID_ARTICLES_SQL),
    "token_frequencies": (P.token_frequencies, R.TOKEN_FREQUENCIES_SQL),
    "build_vocabulary": (P.build_vocabulary, R.BUILD_VOCABULARY_SQL),
    "head_topic_scores": (H.head_topic_scores, R.HEAD_TOPIC_SCORES_SQL),
    "label_topic_scores": (H.label_topic_scores, R.HEAD_TOPIC_SCORES_SQL),
    "evaluate_summary_overlap": (A.evaluate_summary_overlap, R.EVALUATE_SUMMARY_OVERLAP_SQL),
    "source_summary_quality": (A.source_summary_quality, R.SOURCE_SUMMARY_QUALITY_SQL),
    "topic_score_profile": (H.topic_score_profile, R.TOPIC_SCORE_PROFILE_SQL),
    "top_posts_per_topic": (H.top_posts_per_topic, R.TOP_POSTS_PER_TOPIC_SQL),
    "compare_encoder_versions": (H.compare_encoder_versions, R.COMPARE_ENCODER_VERSIONS_SQL),
    "account_topic_profile": (H.account_topic_profile, R.ACCOUNT_TOPIC_PROFILE_SQL),
    "daily_topic_trends": (H.daily_topic_trends, R.DAILY_TOPIC_TRENDS_SQL),
    "evaluate_head_on_labels": (H.evaluate_head_on_labels, R.EVALUATE_HEAD_ON_LABELS_SQL),
    "truncate_token_ids": (P.truncate_token_ids, R.TRUNCATE_TOKEN_IDS_SQL),
    "pad_and_mask": (P.pad_and_mask, R.PAD_AND_MASK_SQL),
    "vocabulary_encode": (P.vocabulary_encode, R.VOCABULARY_ENCODE_SQL),
    "attach_labels": (P.attach_labels, R.ATTACH_LABELS_SQL),
    "unmapped_symbols": (P.unmapped_symbols, R.UNMAPPED_SYMBOLS_SQL),
    "dense_projection": (H.dense_projection, R.DENSE_PROJECTION_SQL),
    "tanh_gelu": (H.tanh_gelu, R.TANH_GELU_SQL),
    "sigmoid_scores": (H.sigmoid_scores, R.SIGMOID_SCORES_SQL),
    "topic_label_balance": (P.topic_label_balance, R.TOPIC_LABEL_BALANCE_SQL),
    "summary_length_profile": (A.summary_length_profile, R.SUMMARY_LENGTH_PROFILE_SQL),
    "encoder_state_coverage": (H.encoder_state_coverage, R.ENCODER_STATE_COVERAGE_SQL),
    "summary_quality_by_week": (A.summary_quality_by_week, R.SUMMARY_QUALITY_BY_WEEK_SQL),
}


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "isoformat"):
        ts = pd.Timestamp(v)
        return str(ts.tz_localize(None) if ts.tzinfo else ts)
    return v


def _canon(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    root = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(path)[:-8]} AS SELECT * FROM '{path}'")
    return root, con


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, tables, name):
    root, con = tables
    job, sql = CASES[name]
    df = job(spark, root)
    got = [tuple(r) for r in df.collect()]
    ref = con.execute(sql).fetchall()
    assert [d[0] for d in con.description] == df.columns
    assert _canon(got) == _canon(ref)
