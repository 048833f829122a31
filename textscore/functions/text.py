"""Column functions for social-post normalisation.

Everything here is a `Column -> Column` function built from Spark SQL
expressions (regular expressions, `transform`, `replace`), so normalisation
runs inside the JVM with no Python worker.  The steps, in the order
`normalize_text` applies them:

1. fold U+2019 to an apostrophe and U+2026 to three dots;
2. split into tokens with one regular expression (URLs, e-mail addresses,
   handles and hashtags, emoticons, numbers, words, runs of dots, any other
   single character); white space separates tokens and is dropped;
3. map each token: a mention becomes ``@USER``, anything starting like a web
   address becomes ``HTTPURL``, a one-code-point emoji becomes its name from
   the lexicon, everything else is kept;
4. join the tokens with single spaces;
5. apply the literal rewrites for negations, clitics and a.m./p.m.;
6. collapse white space runs and trim.

Case is kept throughout.  Null text stays null; blank text becomes "".
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from textscore.functions.lookup import look_up

# White space as Python's str.split() sees it: Unicode category Z, the C0
# separators TAB..CR and FS..US, and NEL.  Used inside bracket expressions.
WS = r"\p{Z}\t-\r\x1c-\x1f\x85"

WS_RUN = f"[{WS}]+"
BLANK = rf"\A[{WS}]*\z"
NON_WS_RUN = f"[^{WS}]+"

# Token alternatives, tried in this order at each position.  Repeated groups are
# possessive (`++`, `*+`): Java would otherwise recurse once per repetition and
# overflow its stack on a long unbroken run.
TOKEN_PATTERNS = [
    ("url", rf"(?i:https?://|www\.)[^{WS}]+"),
    ("email", r"[A-Za-z0-9_.+-]{1,64}@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++"),
    ("handle", r"[@#][\p{L}\p{N}_]+"),
    ("emoticon", r"[:;=]-?[()DPp]"),
    ("number", r"\p{N}+(?:[.,:/]\p{N}+)++"),
    ("word", r"[\p{L}\p{N}_][\p{L}\p{M}\p{N}_]*(?:['-][\p{L}\p{M}\p{N}_]+)*+"),
    ("dots", r"\.{2,}"),
    ("other", rf"[^{WS}]"),
]
TOKEN_REGEX = "|".join(pattern for _, pattern in TOKEN_PATTERNS)

MENTION_PLACEHOLDER = "@USER"
URL_PLACEHOLDER = "HTTPURL"

# Literal rewrites applied to the space-joined tokens, each replacing every
# occurrence, in this order.  Negations: "cannot " and the n't forms, with
# can't and ain't restored.
NEGATION_RULES = [
    ("cannot ", "can not "),
    ("n't ", " n't "),
    ("n 't ", " n't "),
    ("ca n't", "can't"),
    ("ai n't", "ain't"),
]
# Clitics detached from the preceding word.
CLITIC_RULES = [
    ("'m ", " 'm "),
    ("'re ", " 're "),
    ("'s ", " 's "),
    ("'ll ", " 'll "),
    ("'d ", " 'd "),
    ("'ve ", " 've "),
]
# a.m. and p.m. rejoined after tokenising split them into letters and dots.
MERIDIEM_RULES = [
    (" p . m .", "  p.m."),
    (" p . m ", " p.m "),
    (" a . m .", " a.m."),
    (" a . m ", " a.m "),
]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold_punctuation(text: Column | str) -> Column:
    """U+2019 becomes an apostrophe and U+2026 three full stops; nothing else changes."""
    folded = F.replace(_col(text), F.lit("’"), F.lit("'"))
    return F.replace(folded, F.lit("…"), F.lit("..."))


def post_tokens(text: Column | str) -> Column:
    """Words, handles, hashtags, URLs, e-mails, emoticons, numbers and single symbols."""
    return F.regexp_extract_all(_col(text), F.lit(TOKEN_REGEX), F.lit(0))


def mask_mention(token: Column) -> Column:
    """One token: @USER when it starts with '@'."""
    return F.when(token.startswith("@"), F.lit(MENTION_PLACEHOLDER)).otherwise(token)


def is_url_like(token: Column) -> Column:
    """True when the lower-cased token starts with 'http' or 'www'."""
    lowered = F.lower(token)
    return lowered.startswith("http") | lowered.startswith("www")


def mask_mentions(tokens: Column | str) -> Column:
    """Every token whose first character is '@' becomes @USER (a lone '@' too)."""
    return F.transform(_col(tokens), mask_mention)


def mask_urls(tokens: Column | str) -> Column:
    """Every token whose lower-cased form starts with 'http' or 'www' becomes HTTPURL."""
    return F.transform(_col(tokens), lambda t: F.when(is_url_like(t), F.lit(URL_PLACEHOLDER)).otherwise(t))


def demojize_tokens(tokens: Column | str, emoji_names: Column) -> Column:
    """Tokens of exactly one code point found in the lookup table `emoji_names` become that name."""
    return F.transform(_col(tokens), lambda t: F.when(F.length(t) == 1, _name_of(t, emoji_names)).otherwise(t))


def _name_of(token: Column, emoji_names: Column) -> Column:
    return F.coalesce(look_up(emoji_names, token), token)


def map_tokens(tokens: Column | str, emoji_names: Column | None) -> Column:
    """The per-token normalisation; the first matching rule wins."""

    def one(t: Column) -> Column:
        mapped = F.when(t.startswith("@"), F.lit(MENTION_PLACEHOLDER)).when(is_url_like(t), F.lit(URL_PLACEHOLDER))
        if emoji_names is not None:
            mapped = mapped.when(F.length(t) == 1, _name_of(t, emoji_names))
        return mapped.otherwise(t)

    return F.transform(_col(tokens), one)


def apply_rules(text: Column | str, rules: list[tuple[str, str]]) -> Column:
    """Apply literal (find, replacement) rewrites in order, each replacing every occurrence."""
    out = _col(text)
    for find, replacement in rules:
        out = F.replace(out, F.lit(find), F.lit(replacement))
    return out


def split_negations(text: Column | str) -> Column:
    """Detach 'cannot' and n't forms, restoring can't and ain't."""
    return apply_rules(text, NEGATION_RULES)


def split_clitics(text: Column | str) -> Column:
    """Detach 'm, 're, 's, 'll, 'd and 've from the preceding word."""
    return apply_rules(text, CLITIC_RULES)


def join_meridiem(text: Column | str) -> Column:
    """Rejoin a.m. and p.m. that tokenising split into letters and dots."""
    return apply_rules(text, MERIDIEM_RULES)


def squeeze_whitespace(text: Column | str) -> Column:
    """Every run of white space becomes one space; both ends are trimmed."""
    return F.trim(F.regexp_replace(_col(text), F.lit(WS_RUN), F.lit(" ")))


def joined_tokens(text: Column | str) -> Column:
    """Folded, tokenised and joined with single spaces: the input of the rewrite rules."""
    return F.array_join(post_tokens(fold_punctuation(text)), " ")


def normalize_text(text: Column | str, emoji_names: Column | None) -> Column:
    """Full post normalisation for a social-media encoder (see module docstring)."""
    tokens = map_tokens(post_tokens(fold_punctuation(text)), emoji_names)
    rewritten = join_meridiem(split_clitics(split_negations(F.array_join(tokens, " "))))
    return squeeze_whitespace(rewritten)


def normalized_tokens(normalized: Column | str) -> Column:
    """Split normalised text on single spaces, dropping empty strings."""
    return F.filter(F.split(_col(normalized), " "), lambda t: t != "")


def is_blank(text: Column | str) -> Column:
    """True for empty or all-white-space text, null for null."""
    return F.regexp_like(_col(text), F.lit(BLANK))


def is_valid_text(text: Column | str) -> Column:
    """Not null and not blank."""
    c = _col(text)
    return c.isNotNull() & ~F.regexp_like(c, F.lit(BLANK))


def word_count(text: Column | str) -> Column:
    """Number of maximal runs of non-white-space characters."""
    return F.regexp_count(_col(text), F.lit(NON_WS_RUN)).cast("bigint")


def words(text: Column | str) -> Column:
    """The maximal runs of non-white-space characters, in order."""
    return F.regexp_extract_all(_col(text), F.lit(NON_WS_RUN), F.lit(0))
