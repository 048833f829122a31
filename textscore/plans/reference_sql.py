"""Reference SQL (DuckDB dialect) for jobs whose result SQL can state exactly.

Each constant computes one job's result over the tables registered as views
under their own names.  Tests run both and compare them; the SQL is written
independently of the Spark plans (window functions and list functions
instead of the Spark operators), so that agreement means something.
"""

from __future__ import annotations

from textscore.functions.text import (
    CLITIC_RULES,
    MERIDIEM_RULES,
    NEGATION_RULES,
    WS,
)
from textscore.operators.head import _ERF_TERMS, TOPIC_COLUMNS, TOPIC_OUTPUTS


def _q(s: str) -> str:
    """A SQL string literal."""
    return "'" + s.replace("'", "''") + "'"


def _rules(expr: str, rules: list[tuple[str, str]]) -> str:
    for find, rep in rules:
        expr = f"replace({expr}, {_q(find)}, {_q(rep)})"
    return expr


_TOKENS = _q(
    rf"(?i:https?://|www\.)[^{WS}]+"  # web address
    r"|[A-Za-z0-9_.+-]{1,64}@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"  # e-mail address
    r"|[@#][\p{L}\p{N}_]+"  # handle or hashtag
    r"|[:;=]-?[()DPp]"  # emoticon
    r"|\p{N}+(?:[.,:/]\p{N}+)+"  # number, date or time
    r"|[\p{L}\p{N}_][\p{L}\p{M}\p{N}_]*(?:['-][\p{L}\p{M}\p{N}_]+)*"  # word
    rf"|\.{{2,}}|[^{WS}]"  # dots, any other character
)
_WS_RUN = _q(f"[{WS}]+")
_BLANK = _q(rf"^[{WS}]*$")
_WORDS = _q(f"[^{WS}]+")


def _fold(col: str) -> str:
    return f"replace(replace({col}, '’', ''''), '…', '...')"


def _joined(col: str) -> str:
    return f"array_to_string(regexp_extract_all({_fold(col)}, {_TOKENS}), ' ')"


def _normalized(col: str, names: str = "names") -> str:
    mapped = (
        f"list_transform(regexp_extract_all({_fold(col)}, {_TOKENS}), lambda t: CASE "
        "WHEN starts_with(t, '@') THEN '@USER' "
        "WHEN starts_with(lower(t), 'http') OR starts_with(lower(t), 'www') THEN 'HTTPURL' "
        f"WHEN length(t) = 1 THEN coalesce({names}[t], t) ELSE t END)"
    )
    rewritten = _rules(_rules(_rules(f"array_to_string({mapped}, ' ')", NEGATION_RULES), CLITIC_RULES), MERIDIEM_RULES)
    return f"trim(regexp_replace({rewritten}, {_WS_RUN}, ' ', 'g'))"


_NAMES_CTE = "names_map AS (SELECT map(list(symbol), list(name)) AS names FROM emoji_lexicon WHERE length(symbol) = 1)"
_FIRST_POSTS_CTE = (
    "first_posts AS (SELECT post_id, account, lang, text, created_at, received_at FROM ("
    "SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY received_at, text NULLS FIRST, "
    "account NULLS FIRST, lang NULLS FIRST, created_at) AS rn FROM posts) WHERE rn = 1)"
)
_CURRENT_CTE = (
    "cur AS (SELECT DISTINCT * FROM articles WHERE version = '1.2.0' AND document IS NOT NULL "
    f"AND NOT regexp_matches(document, {_BLANK}))"
)


def _word_count(col: str) -> str:
    return f"len(regexp_extract_all({col}, {_WORDS}))"


FOLD_PUNCTUATION_SQL = f"SELECT post_id, {_fold('text')} AS folded FROM posts"

POST_TOKENS_SQL = f"SELECT post_id, regexp_extract_all(text, {_TOKENS}) AS tokens FROM posts"

MASK_MENTIONS_SQL = (
    f"SELECT post_id, list_transform(regexp_extract_all(text, {_TOKENS}), "
    "lambda t: CASE WHEN starts_with(t, '@') THEN '@USER' ELSE t END) AS tokens FROM posts"
)

MASK_URLS_SQL = (
    f"SELECT post_id, list_transform(regexp_extract_all(text, {_TOKENS}), "
    "lambda t: CASE WHEN starts_with(lower(t), 'http') OR starts_with(lower(t), 'www') THEN 'HTTPURL' ELSE t END) "
    "AS tokens FROM posts"
)

DEMOJIZE_TOKENS_SQL = (
    f"WITH {_NAMES_CTE} SELECT post_id, list_transform(regexp_extract_all(text, {_TOKENS}), "
    "lambda t: CASE WHEN length(t) = 1 THEN coalesce(names[t], t) ELSE t END) AS tokens FROM posts, names_map"
)

SPLIT_NEGATIONS_SQL = f"SELECT post_id, {_rules(_joined('text'), NEGATION_RULES)} AS rewritten FROM posts"
SPLIT_CLITICS_SQL = f"SELECT post_id, {_rules(_joined('text'), CLITIC_RULES)} AS rewritten FROM posts"
JOIN_MERIDIEM_SQL = f"SELECT post_id, {_rules(_joined('text'), MERIDIEM_RULES)} AS rewritten FROM posts"

SQUEEZE_WHITESPACE_SQL = f"SELECT post_id, trim(regexp_replace(text, {_WS_RUN}, ' ', 'g')) AS squeezed FROM posts"

NORMALIZE_POSTS_SQL = f"WITH {_NAMES_CTE} SELECT post_id, {_normalized('text')} AS normalized FROM posts, names_map"

DEDUPE_POST_DELIVERIES_SQL = f"WITH {_FIRST_POSTS_CTE} SELECT * FROM first_posts"

LATEST_ARTICLE_VERSIONS_SQL = (
    "SELECT article_id, version, split, source, published_at, ingested_at, document, summary FROM ("
    "SELECT *, row_number() OVER (PARTITION BY article_id ORDER BY "
    "list_transform(string_split(version, '.'), lambda x: CAST(x AS INTEGER)) DESC) AS rn FROM articles) WHERE rn = 1"
)

CORPUS_SPLIT_SCAN_SQL = "SELECT * FROM articles WHERE version = '1.2.0' AND split = 'train'"

FIRST_N_ARTICLES_SQL = (
    "SELECT article_id, document FROM (SELECT DISTINCT * FROM articles WHERE version = '1.2.0' AND split = 'train') "
    "ORDER BY article_id LIMIT 10"
)

SELECT_TEXT_INPUT_SQL = "SELECT post_id, text AS input_text FROM posts"

RESOLVE_MODEL_VERSION_SQL = (
    "SELECT model_name, requested_stage, version, min_length, max_length, truncation, do_sample FROM ("
    "SELECT r.*, s.requested_stage, row_number() OVER (PARTITION BY model_name, s.requested_stage "
    "ORDER BY version DESC) AS rn FROM registry_versions r, "
    "(SELECT unnest(['Production', 'Staging']) AS requested_stage) s "
    f"WHERE lower(regexp_replace(r.stage, {_q(f'^[{WS}]+|[{WS}]+$')}, '', 'g')) = lower(s.requested_stage)) "
    "WHERE rn = 1"
)

RESOLVE_POST_LABELS_SQL = (
    "SELECT post_id, arg_max(label, (labelled_at, -label)) AS label, count(DISTINCT annotator) AS annotators "
    "FROM post_labels WHERE label BETWEEN 0 AND 4 GROUP BY post_id"
)

LABEL_AGREEMENT_SQL = (
    "WITH per AS (SELECT post_id, annotator, arg_max(label, (labelled_at, -label)) AS label "
    "FROM post_labels WHERE label BETWEEN 0 AND 4 GROUP BY post_id, annotator), "
    "pairs AS (SELECT a.annotator, a.post_id, count(b.annotator) AS others, "
    "count(CASE WHEN b.label = a.label THEN 1 END) AS agree "
    "FROM per a LEFT JOIN per b ON a.post_id = b.post_id AND a.annotator <> b.annotator "
    "GROUP BY a.annotator, a.post_id) "
    "SELECT annotator, count(*) AS n_posts, count(CASE WHEN others > 0 THEN 1 END) AS n_shared, "
    "sum(others)::BIGINT AS n_pairs, sum(agree)::BIGINT AS n_agree, "
    "CASE WHEN sum(others) > 0 THEN sum(agree) / sum(others) END::DOUBLE AS agreement FROM pairs GROUP BY annotator"
)

LATE_ARRIVAL_REPORT_SQL = (
    "WITH d AS (SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day, "
    "epoch_us(received_at) - epoch_us(created_at) AS delay_us FROM posts), "
    "f AS (SELECT CAST(min(received_at) AT TIME ZONE 'UTC' AS DATE) AS day FROM posts GROUP BY post_id), "
    "fc AS (SELECT day, count(*) AS n_first FROM f GROUP BY day) "
    "SELECT d.day, count(*) AS n_rows, coalesce(any_value(fc.n_first), 0) AS n_first, "
    "count(*) - coalesce(any_value(fc.n_first), 0) AS n_repeat, "
    "count(CASE WHEN delay_us > 3600000000 THEN 1 END) AS late_1h, "
    "count(CASE WHEN delay_us > 86400000000 THEN 1 END) AS late_1d, "
    "CAST(floor(max(delay_us) / 1000000) AS BIGINT) AS max_delay_s "
    "FROM d LEFT JOIN fc ON d.day = fc.day GROUP BY d.day"
)

TRUNCATION_EXPOSURE_SQL = (
    f"WITH {_CURRENT_CTE}, w AS (SELECT source, {_word_count('document')} AS n_words FROM cur) "
    "SELECT source, count(*) AS n_articles, count(CASE WHEN n_words > 512 THEN 1 END) AS n_truncated, "
    "(count(CASE WHEN n_words > 512 THEN 1 END) / count(*))::DOUBLE AS share FROM w GROUP BY source"
)

ARTICLE_LENGTH_PROFILE_SQL = (
    f"WITH {_CURRENT_CTE}, w AS (SELECT source, {_word_count('document')} AS n_words FROM cur) "
    "SELECT source, count(*) AS n, min(n_words)::BIGINT AS min_words, "
    "list_sort(list(n_words))[CAST(ceil(count(*) / 2) AS BIGINT)]::BIGINT AS median_words, "
    "max(n_words)::BIGINT AS max_words, (count(CASE WHEN n_words < 20 THEN 1 END) / count(*))::DOUBLE AS share_short "
    "FROM w GROUP BY source"
)

_PRODUCTION_SUMMARIZER = (
    "(SELECT max(version) FROM registry_versions WHERE model_name = 'news_summarizer' "
    f"AND lower(regexp_replace(stage, {_q(f'^[{WS}]+|[{WS}]+$')}, '', 'g')) = 'production')"
)

SUMMARY_COVERAGE_SQL = (
    f"WITH {_CURRENT_CTE}, done AS (SELECT DISTINCT article_id FROM summary_results "
    f"WHERE model_version = {_PRODUCTION_SUMMARIZER} AND generated_summary IS NOT NULL) "
    "SELECT source, count(*) AS n_articles, count(done.article_id) AS n_scored, "
    "(count(done.article_id) / count(*))::DOUBLE AS share FROM cur LEFT JOIN done USING (article_id) GROUP BY source"
)

SUMMARY_LENGTH_VIOLATIONS_SQL = (
    "WITH s AS (SELECT r.model_version, r.generated_summary, g.min_length, g.max_length, "
    f"{_word_count('r.generated_summary')} AS w FROM summary_results r LEFT JOIN registry_versions g "
    "ON g.model_name = 'news_summarizer' AND g.version = r.model_version) "
    "SELECT model_version, count(*) AS n_rows, count(CASE WHEN generated_summary IS NULL THEN 1 END) AS null_summary, "
    "count(CASE WHEN generated_summary IS NOT NULL AND min_length IS NOT NULL AND w < min_length THEN 1 END) AS too_short, "
    "count(CASE WHEN generated_summary IS NOT NULL AND max_length IS NOT NULL AND w > max_length THEN 1 END) AS too_long "
    "FROM s GROUP BY model_version"
)


def _input_rules(table: str, col: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, r.rule, r.n_rows FROM (SELECT "
        f"count(*) AS total, count(CASE WHEN {col} IS NULL THEN 1 END) AS nulls, "
        f"count(CASE WHEN regexp_matches({col}, {_BLANK}) THEN 1 END) AS blanks, "
        f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS repeats FROM {table}) c, "
        "LATERAL (SELECT unnest(['rows', 'null_text', 'blank_text', 'valid', 'repeated_row']) AS rule, "
        "unnest([c.total, c.nulls, c.blanks, c.total - c.nulls - c.blanks, c.repeats])::BIGINT AS n_rows) r"
    )


CHECK_SCORING_INPUTS_SQL = f"{_input_rules('articles', 'document')} UNION ALL {_input_rules('posts', 'text')}"

_FINITE = "list_bool_and(list_transform(state, lambda x: x IS NOT NULL AND isfinite(x)))"

CHECK_ENCODER_STATES_SQL = (
    "SELECT encoder_version, count(*) AS n_rows, count(CASE WHEN state IS NULL THEN 1 END) AS null_state, "
    "count(CASE WHEN state IS NOT NULL AND len(state) <> 768 THEN 1 END) AS wrong_length, "
    f"count(CASE WHEN state IS NOT NULL AND len(state) = 768 AND NOT {_FINITE} THEN 1 END) AS non_finite, "
    f"count(CASE WHEN state IS NOT NULL AND len(state) = 768 AND {_FINITE} THEN 1 END) AS valid "
    "FROM encoder_states GROUP BY encoder_version"
)

QUARANTINE_INVALID_POSTS_SQL = (
    "SELECT post_id, account, lang, text, created_at, received_at, CASE WHEN text IS NULL THEN 'null_text' "
    f"WHEN regexp_matches(text, {_BLANK}) THEN 'blank_text' ELSE 'duplicate_delivery' END AS reason FROM ("
    "SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY received_at, text NULLS FIRST, "
    "account NULLS FIRST, lang NULLS FIRST) AS rn FROM posts) "
    f"WHERE text IS NULL OR regexp_matches(text, {_BLANK}) OR rn > 1"
)

QUARANTINE_INVALID_ARTICLES_SQL = (
    "SELECT article_id, version, split, source, published_at, ingested_at, document, summary, "
    "CASE WHEN document IS NULL THEN 'null_document' "
    f"WHEN regexp_matches(document, {_BLANK}) THEN 'blank_document' ELSE 'duplicate_row' END AS reason FROM ("
    "SELECT *, row_number() OVER (PARTITION BY article_id, version, split, source, published_at, ingested_at, "
    "document, summary) AS rn FROM articles) "
    f"WHERE document IS NULL OR regexp_matches(document, {_BLANK}) OR rn > 1"
)

_TOKEN_ROWS_CTE = (
    f"{_NAMES_CTE}, {_FIRST_POSTS_CTE}, norm AS (SELECT post_id, lang, {_normalized('text')} AS normalized "
    "FROM first_posts, names_map WHERE text IS NOT NULL), "
    "toks AS (SELECT post_id, lang, unnest(list_filter(string_split(normalized, ' '), lambda t: t <> '')) AS token FROM norm)"
)

TOKEN_FREQUENCIES_SQL = (
    f"WITH {_TOKEN_ROWS_CTE} SELECT lang, token, count(*) AS n, count(DISTINCT post_id) AS n_posts "
    "FROM toks GROUP BY lang, token"
)

BUILD_VOCABULARY_SQL = (
    f"WITH {_TOKEN_ROWS_CTE}, counts AS (SELECT token, count(*) AS n FROM toks "
    "WHERE token NOT IN ('<s>', '<pad>', '</s>', '<unk>') GROUP BY token), "
    "ranked AS (SELECT token, CAST(3 + row_number() OVER (ORDER BY n DESC, token) AS INTEGER) AS id, n FROM counts) "
    "SELECT token, id, CAST(NULL AS BIGINT) AS n FROM (VALUES ('<s>', 0), ('<pad>', 1), ('</s>', 2), ('<unk>', 3)) "
    "v(token, id) UNION ALL SELECT token, id, n FROM ranked WHERE id < 1004"
)


def _erf_sql(z: str) -> str:
    coeffs = []
    fact = 1.0
    for n in range(_ERF_TERMS):
        if n > 0:
            fact *= n
        coeffs.append((-1) ** n / (fact * (2 * n + 1)))
    acc = repr(coeffs[-1])
    for c in reversed(coeffs[:-1]):
        acc = f"({acc}) * ({z}) * ({z}) + {c!r}"
    return f"(1.1283791670955126 * ({z}) * ({acc}))"


_SCORE = (
    "1.0 / (1.0 + exp(-(0.5 * tanh(x) * (1.0 + "
    + _erf_sql("tanh(x) / sqrt(2.0)")
    + "))))"
)

HEAD_TOPIC_SCORES_SQL = (
    "WITH valid AS (SELECT post_id, encoder_version, CAST(state AS DOUBLE[]) AS s FROM encoder_states "
    f"WHERE state IS NOT NULL AND len(state) = 768 AND {_FINITE}), "
    "proj AS (SELECT v.post_id, v.encoder_version, h.out_index, "
    "h.bias + list_dot_product(v.s, CAST(h.weights AS DOUBLE[])) AS x FROM valid v, head_weights h "
    f"WHERE h.out_index IN ({', '.join(str(i) for i in TOPIC_OUTPUTS)})), "
    f"scored AS (SELECT post_id, encoder_version, out_index, {_SCORE} AS score FROM proj), "
    "wide AS (SELECT post_id, encoder_version, "
    + ", ".join(f"max(CASE WHEN out_index = {i} THEN score END) AS {c}" for c, i in zip(TOPIC_COLUMNS, TOPIC_OUTPUTS))
    + " FROM scored GROUP BY post_id, encoder_version) "
    "SELECT e.post_id, e.encoder_version, "
    + ", ".join(f"w.{c}" for c in TOPIC_COLUMNS)
    + " FROM encoder_states e LEFT JOIN wide w ON e.post_id = w.post_id AND e.encoder_version = w.encoder_version"
)

_OVERLAP_PAIRS_CTE = (
    "gen AS (SELECT article_id, model_version, generated_summary, scored_at FROM (SELECT *, row_number() OVER ("
    "PARTITION BY article_id, model_version ORDER BY scored_at DESC, generated_summary) AS rn "
    "FROM summary_results WHERE generated_summary IS NOT NULL) WHERE rn = 1), "
    "ref AS (SELECT DISTINCT article_id, summary FROM articles WHERE version = '1.2.0' AND summary IS NOT NULL), "
    "tok AS (SELECT g.article_id, g.model_version, g.scored_at, "
    "list_transform(regexp_extract_all(g.generated_summary, '[\\p{L}\\p{N}]+'), lambda t: lower(t)) AS gt, "
    "list_transform(regexp_extract_all(r.summary, '[\\p{L}\\p{N}]+'), lambda t: lower(t)) AS rt "
    "FROM gen g JOIN ref r USING (article_id)), "
    "ov AS (SELECT article_id, model_version, scored_at, len(gt) AS ng, len(rt) AS nr, "
    "coalesce(list_sum(list_transform(list_distinct(gt), lambda t: least(len(list_filter(gt, lambda x: x = t)), "
    "len(list_filter(rt, lambda x: x = t))))), 0) AS o FROM tok), "
    "pr AS (SELECT article_id, model_version, scored_at, CASE WHEN ng > 0 THEN o / ng ELSE 0 END::DOUBLE AS precision, "
    "CASE WHEN nr > 0 THEN o / nr ELSE 0 END::DOUBLE AS recall FROM ov), "
    "pairs AS (SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) "
    "ELSE 0 END::DOUBLE AS f1 FROM pr)"
)

EVALUATE_SUMMARY_OVERLAP_SQL = (
    f"WITH {_OVERLAP_PAIRS_CTE} SELECT article_id, model_version, precision, recall, f1 FROM pairs"
)

SUMMARY_QUALITY_BY_WEEK_SQL = (
    f"WITH {_OVERLAP_PAIRS_CTE} SELECT CAST(date_trunc('week', CAST(scored_at AT TIME ZONE 'UTC' AS DATE)) AS DATE) "
    "AS week, model_version, count(*) AS n_pairs, avg(precision) AS mean_precision, avg(recall) AS mean_recall, "
    "avg(f1) AS mean_f1 FROM pairs GROUP BY 1, 2"
)

SOURCE_SUMMARY_QUALITY_SQL = (
    f"WITH {_OVERLAP_PAIRS_CTE}, latest AS (SELECT article_id, "
    f"regexp_replace(source, {_q(f'^[{WS}]+|[{WS}]+$')}, '', 'g') AS source FROM ("
    "SELECT *, row_number() OVER (PARTITION BY article_id ORDER BY "
    "list_transform(string_split(version, '.'), lambda x: CAST(x AS INTEGER)) DESC) AS rn FROM articles) WHERE rn = 1) "
    "SELECT l.source, p.model_version, count(*) AS n_pairs, avg(p.precision) AS mean_precision, "
    "avg(p.recall) AS mean_recall, avg(p.f1) AS mean_f1 FROM pairs p JOIN latest l USING (article_id) "
    "GROUP BY l.source, p.model_version"
)


# ------------------------------------------------ reports over head scores

_SCORES_CTE = f"scores AS ({HEAD_TOPIC_SCORES_SQL})"
_OK_SCORES = f"ok AS (SELECT * FROM scores WHERE {TOPIC_COLUMNS[0]} IS NOT NULL)"
_LONG = (
    "long AS ("
    + " UNION ALL ".join(
        f"SELECT post_id, encoder_version, {i} AS topic_index, '{c}' AS topic, {c} AS score FROM ok"
        for i, c in enumerate(TOPIC_COLUMNS)
    )
    + ")"
)

TOPIC_SCORE_PROFILE_SQL = (
    f"WITH {_SCORES_CTE}, {_OK_SCORES}, {_LONG} SELECT encoder_version, topic, count(*) AS n, "
    "avg(score) AS mean_score, max(score) AS max_score, "
    "(count(CASE WHEN score > 0.5 THEN 1 END) / count(*))::DOUBLE AS share_above_half FROM long "
    "GROUP BY encoder_version, topic"
)

TOP_POSTS_PER_TOPIC_SQL = (
    f"WITH {_SCORES_CTE}, {_OK_SCORES}, {_LONG} SELECT encoder_version, topic, rank_no, post_id, score FROM ("
    "SELECT *, CAST(row_number() OVER (PARTITION BY encoder_version, topic ORDER BY score DESC, post_id) AS INTEGER) "
    "AS rank_no FROM long) WHERE rank_no <= 10"
)

_TOPIC_NAME_LIST = "['Technology', 'Environment', 'Politics', 'Entertainment', 'Health & Wellness']"

COMPARE_ENCODER_VERSIONS_SQL = (
    f"WITH {_SCORES_CTE}, {_OK_SCORES}, d AS (SELECT a.post_id, ["
    + ", ".join(f"abs(b.{c} - a.{c})" for c in TOPIC_COLUMNS)
    + "] AS diffs FROM ok a JOIN ok b ON a.post_id = b.post_id AND a.encoder_version = 1 AND b.encoder_version = 2) "
    "SELECT post_id, list_max(diffs) AS max_abs_diff, "
    f"{_TOPIC_NAME_LIST}[list_position(list_transform(diffs, lambda x: x >= list_max(diffs) - 1e-12), true)] AS topic FROM d"
)

_TOPIC_MEANS = ", ".join(f"avg(s.{c}) AS {c}" for c in TOPIC_COLUMNS)

ACCOUNT_TOPIC_PROFILE_SQL = (
    f"WITH {_SCORES_CTE}, {_OK_SCORES}, {_FIRST_POSTS_CTE} SELECT f.account, s.encoder_version, count(*) AS n_posts, "
    f"{_TOPIC_MEANS} FROM ok s JOIN first_posts f USING (post_id) GROUP BY f.account, s.encoder_version"
)

DAILY_TOPIC_TRENDS_SQL = (
    f"WITH {_SCORES_CTE}, {_OK_SCORES}, {_FIRST_POSTS_CTE} SELECT CAST(f.created_at AT TIME ZONE 'UTC' AS DATE) AS day, "
    f"f.lang, s.encoder_version, count(*) AS n_posts, {_TOPIC_MEANS} FROM ok s JOIN first_posts f USING (post_id) "
    "GROUP BY 1, 2, 3"
)

EVALUATE_HEAD_ON_LABELS_SQL = (
    f"WITH {_SCORES_CTE}, {_OK_SCORES}, {_LONG}, labels AS ({RESOLVE_POST_LABELS_SQL}), "
    "ex AS (SELECT l.encoder_version, l.topic_index, l.post_id, l.score, (lab.label = l.topic_index) AS pos "
    "FROM long l JOIN labels lab USING (post_id)), "
    "cnt AS (SELECT encoder_version, topic_index, count(*) AS n_examples, count(CASE WHEN pos THEN 1 END) AS n_positive "
    "FROM ex GROUP BY 1, 2), "
    "pairs AS (SELECT p.encoder_version, p.topic_index, sum(CASE WHEN p.score > n.score THEN 1.0 "
    "WHEN p.score = n.score THEN 0.5 ELSE 0.0 END) AS u FROM ex p JOIN ex n ON p.encoder_version = n.encoder_version "
    "AND p.topic_index = n.topic_index AND p.pos AND NOT n.pos GROUP BY 1, 2) "
    f"SELECT c.encoder_version, CAST(c.topic_index AS INTEGER) AS topic_index, {_TOPIC_NAME_LIST}[c.topic_index + 1] AS topic, "
    "c.n_examples, c.n_positive, CASE WHEN c.n_positive > 0 AND c.n_positive < c.n_examples "
    "THEN pairs.u / (c.n_positive * (c.n_examples - c.n_positive)) END::DOUBLE AS auc "
    "FROM cnt c LEFT JOIN pairs USING (encoder_version, topic_index)"
)


# --------------------------------------------------- vocabulary encodings

_ALL_TOKENS_CTE = (
    f"{_TOKEN_ROWS_CTE}, counts AS (SELECT token, count(*) AS n FROM toks "
    "WHERE token NOT IN ('<s>', '<pad>', '</s>', '<unk>') GROUP BY token), "
    "ranked AS (SELECT token, CAST(3 + row_number() OVER (ORDER BY n DESC, token) AS INTEGER) AS id FROM counts), "
    "vocab AS (SELECT token, id FROM ranked WHERE id < 1004 UNION ALL SELECT * FROM (VALUES ('<s>', 0), "
    "('<pad>', 1), ('</s>', 2), ('<unk>', 3)) v(token, id)), "
    "vmap AS (SELECT map(list(token), list(id)) AS m FROM vocab), "
    "alltok AS (SELECT post_id, CASE WHEN text IS NULL THEN NULL ELSE "
    f"list_filter(string_split({_normalized('text')}, ' '), lambda t: t <> '') END AS tokens FROM first_posts, names_map), "
    "ids AS (SELECT post_id, len(tokens) AS k, CASE WHEN tokens IS NULL THEN NULL ELSE list_concat([0], "
    "list_transform(list_slice(tokens, 1, 62), lambda t: coalesce(m[t], 3)), [2]) END AS ids FROM alltok, vmap)"
)

TRUNCATE_TOKEN_IDS_SQL = f"WITH {_ALL_TOKENS_CTE} SELECT post_id, CAST(ids AS INTEGER[]) AS ids FROM ids"

PAD_AND_MASK_SQL = (
    f"WITH {_ALL_TOKENS_CTE} SELECT post_id, "
    "CASE WHEN ids IS NOT NULL THEN CAST(list_concat(ids, list_transform(range(64 - len(ids)), lambda x: 1)) "
    "AS INTEGER[]) END AS input_ids, CASE WHEN ids IS NOT NULL THEN CAST(list_concat(list_transform(range(len(ids)), "
    "lambda x: 1), list_transform(range(64 - len(ids)), lambda x: 0)) AS INTEGER[]) END AS attention_mask FROM ids"
)

VOCABULARY_ENCODE_SQL = (
    f"WITH {_ALL_TOKENS_CTE} SELECT post_id, "
    "CASE WHEN ids IS NOT NULL THEN CAST(list_concat(ids, list_transform(range(64 - len(ids)), lambda x: 1)) "
    "AS INTEGER[]) END AS input_ids, CASE WHEN ids IS NOT NULL THEN CAST(list_concat(list_transform(range(len(ids)), "
    "lambda x: 1), list_transform(range(64 - len(ids)), lambda x: 0)) AS INTEGER[]) END AS attention_mask, CAST(k AS INTEGER) AS n_tokens FROM ids"
)

ATTACH_LABELS_SQL = (
    f"WITH {_ALL_TOKENS_CTE}, labels AS ({RESOLVE_POST_LABELS_SQL}) SELECT ids.post_id, "
    "CASE WHEN ids IS NOT NULL THEN CAST(list_concat(ids, list_transform(range(64 - len(ids)), lambda x: 1)) "
    "AS INTEGER[]) END AS input_ids, CASE WHEN ids IS NOT NULL THEN CAST(list_concat(list_transform(range(len(ids)), "
    "lambda x: 1), list_transform(range(64 - len(ids)), lambda x: 0)) AS INTEGER[]) END AS attention_mask, labels.label FROM ids LEFT JOIN labels USING (post_id)"
)

UNMAPPED_SYMBOLS_SQL = (
    f"WITH {_FIRST_POSTS_CTE}, t AS (SELECT post_id, unnest(regexp_extract_all({_fold('text')}, {_TOKENS})) AS symbol "
    "FROM first_posts) SELECT symbol, printf('U+%04X', ord(symbol)) AS code_point, count(*) AS n, "
    "count(DISTINCT post_id) AS n_posts FROM t WHERE length(symbol) = 1 AND regexp_matches(symbol, '^[\\p{So}\\p{Sk}]$') "
    "AND symbol NOT IN (SELECT symbol FROM emoji_lexicon) GROUP BY symbol"
)


# ------------------------------------------------------- head, stage by stage

_PROJECTED_CTE = (
    "valid AS (SELECT post_id, encoder_version, CAST(state AS DOUBLE[]) AS s FROM encoder_states "
    f"WHERE state IS NOT NULL AND len(state) = 768 AND {_FINITE}), "
    "proj AS (SELECT v.post_id, v.encoder_version, list(h.bias + list_dot_product(v.s, CAST(h.weights AS DOUBLE[])) "
    "ORDER BY h.out_index) AS projected FROM valid v, head_weights h GROUP BY v.post_id, v.encoder_version), "
    "projected AS (SELECT e.post_id, e.encoder_version, p.projected FROM encoder_states e LEFT JOIN proj p "
    "ON e.post_id = p.post_id AND e.encoder_version = p.encoder_version)"
)

_GELU_TANH = "0.5 * tanh(x) * (1.0 + " + _erf_sql("tanh(x) / sqrt(2.0)") + ")"

DENSE_PROJECTION_SQL = f"WITH {_PROJECTED_CTE} SELECT * FROM projected"

TANH_GELU_SQL = (
    f"WITH {_PROJECTED_CTE} SELECT post_id, encoder_version, "
    f"list_transform(projected, lambda x: {_GELU_TANH}) AS activated FROM projected"
)

SIGMOID_SCORES_SQL = (
    f"WITH {_PROJECTED_CTE} SELECT post_id, encoder_version, "
    f"list_transform(projected, lambda x: 1.0 / (1.0 + exp(-({_GELU_TANH})))) AS scores FROM projected"
)


TOPIC_LABEL_BALANCE_SQL = (
    f"WITH {_FIRST_POSTS_CTE}, labels AS ({RESOLVE_POST_LABELS_SQL}), c AS (SELECT f.lang, l.label AS topic_index, "
    "count(*) AS n_posts FROM labels l JOIN first_posts f USING (post_id) GROUP BY 1, 2) "
    f"SELECT lang, topic_index, {_TOPIC_NAME_LIST}[topic_index + 1] AS topic, n_posts, "
    "(n_posts / sum(n_posts) OVER (PARTITION BY lang))::DOUBLE AS share FROM c"
)

SUMMARY_LENGTH_PROFILE_SQL = (
    f"WITH w AS (SELECT r.model_version, {_word_count('r.generated_summary')} AS w, g.max_length "
    "FROM summary_results r LEFT JOIN registry_versions g ON g.model_name = 'news_summarizer' "
    "AND g.version = r.model_version WHERE r.generated_summary IS NOT NULL) "
    "SELECT model_version, count(*) AS n_summaries, min(w)::BIGINT AS min_words, avg(w)::DOUBLE AS mean_words, "
    "max(w)::BIGINT AS max_words, count(CASE WHEN w = max_length THEN 1 END) AS n_at_max_length FROM w GROUP BY model_version"
)


ENCODER_STATE_COVERAGE_SQL = (
    f"WITH {_FIRST_POSTS_CTE}, texts AS (SELECT post_id FROM first_posts WHERE text IS NOT NULL AND NOT regexp_matches(text, {_BLANK})), "
    "cached AS (SELECT DISTINCT post_id, encoder_version FROM encoder_states "
    f"WHERE state IS NOT NULL AND len(state) = 768 AND {_FINITE}), "
    "cov AS (SELECT encoder_version, count(*) AS n_cached FROM cached JOIN texts USING (post_id) GROUP BY 1), "
    "v AS (SELECT DISTINCT encoder_version FROM encoder_states) "
    "SELECT v.encoder_version, (SELECT count(*) FROM texts) AS n_posts, coalesce(cov.n_cached, 0) AS n_cached, "
    "(coalesce(cov.n_cached, 0) / greatest((SELECT count(*) FROM texts), 1))::DOUBLE AS share "
    "FROM v LEFT JOIN cov USING (encoder_version)"
)
