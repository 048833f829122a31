"""The corpus jobs: each takes (spark, folder of tables) and returns its result table.

Tokenizer files are read from the folder that the environment variable
TOKENIZER_DIR names, unless a path is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textscore.llm.benchmark_overlap import drop_contaminated, find_benchmark_items
from textscore.llm.code_compression import codebooks_digest, compress_vectors, with_total
from textscore.llm.filter_audit import audit_filters, judge_documents
from textscore.llm.jaccard_join import link_documents
from textscore.llm.language_id import UNDETERMINED, identify_languages, train_language_model
from textscore.llm.packing import cut_pieces, pack_best_fit
from textscore.llm.piece_counts import count_pieces, piece_log_probs
from textscore.llm.subwords import read_tokenizer
from textscore.llm.text_likelihood import score_texts
from textscore.llm.token_store import token_store_index, write_token_store
from textscore.llm.url_rules import filter_urls, site_rule, word_rule
from textscore.llm.vector_search import nearest_vectors
from textscore.llm.weighted_fingerprints import compare_with_edits
from textscore.session import scratch_path

SEQUENCE_TOKENS = 4096
# The site rules of the crawl, and words whose sites no rule lists.
URL_RULES = [
    site_rule("allow", "com"),
    site_rule("block", "example.com", "/en/"),
    site_rule("allow", "www.example.com", "/en/"),
    site_rule("block", "net", "/es/"),
    site_rule("block", "net", "/fr/"),
]
URL_WORD_RULES = [word_rule("block", w) for w in ("adult", "casino", "escort", "gambling", "malware", "phishing", "poker", "porn", "sex", "torrent", "warez", "xxx")]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _share(n: int, taken: int) -> F.Column:
    """Whether a document is in a fixed share of 1/n, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % n == taken, F.lit(False))


def store_tokens(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Encode all documents into an ORC token store and list what the store holds per document."""
    path = path or scratch_path(spark, "token-store")
    write_token_store(_table(spark, folder, "documents"), path, read_tokenizer(_tokenizer_file("word_bpe_49k.json")), end_id=2)
    return token_store_index(spark, path)


def fingerprint_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint all documents and edited copies, to see how far fingerprints follow an edit."""
    return compare_with_edits(_table(spark, folder, "documents"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and unigram tokens of every document, to plan a training mix before tokenising it."""
    return count_pieces(_table(spark, folder, "documents"), piece_log_probs(_tokenizer_file("piece_bpe_32k.model")))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their 5-word shingles."""
    return link_documents(_table(spark, folder, "documents"))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-likelihood of every document; a fifth of the documents is held out of training."""
    return score_texts(_table(spark, folder, "documents"), _share(5, 1))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from the labels of three quarters of them."""
    documents = _table(spark, folder, "documents").select("doc_id", "text", "lang", _share(4, 2).alias("held_out"))
    model = train_language_model(documents.where(~F.col("held_out")))
    found = identify_languages(documents.select("doc_id", "held_out", "text"), model, score_column="score")
    return found.select("doc_id", "held_out", "lang_pred", "score")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which crawled pages the URL rules allow; `rule` names the site rule that decided, if one did."""
    judged = filter_urls(_table(spark, folder, "pages").select("page_id", "url"), URL_RULES + URL_WORD_RULES)
    rule = F.when(F.col("rule").isin([r.name for r in URL_RULES]), F.col("rule"))
    return judged.select("page_id", "host", "path", rule.alias("rule"), "verdict")


def pack(documents: DataFrame) -> DataFrame:
    """Cut and pack documents into training sequences of 4096 tokens."""
    pieces = cut_pieces(documents, read_tokenizer(_tokenizer_file("word_bpe_49k.json")), end_id=1, capacity=SEQUENCE_TOKENS)
    return pack_best_fit(pieces, SEQUENCE_TOKENS)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences."""
    return pack(_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, with the items."""
    return find_benchmark_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, to judge how similar the corpus is to itself."""
    return nearest_vectors(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove per language, in every order, and how much good and toxic text goes with it."""
    return audit_filters(judge_documents(_table(spark, folder, "documents")), _table(spark, folder, "labels"))


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Four-byte codes of all embeddings, with what they lose per vector and per label."""
    coded, codebooks = compress_vectors(_table(spark, folder, "embeddings").select("vec_id", "embedding", "label"))
    totals = with_total(coded.select("vec_id", "code", F.col("code_error").alias("error"), "label"), F.col("label"), "error", "label_error")
    return totals.select("vec_id", "code", "error", "label_error", F.lit(codebooks_digest(codebooks)).alias("codebooks_sha256"))


def keep_known_languages(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a recognisable language: no letters, or no language likelier than all others.

    Without labels to learn a language from, only documents without letters are dropped.
    """
    model = train_language_model(documents)
    if not model.languages:
        return documents.where(F.col("text").rlike(r"\p{L}"))
    found = identify_languages(documents, model, "_lang", "_score")
    return found.where((F.col("_lang") != UNDETERMINED) & (F.col("_score") > 0.5)).select(documents.columns)


def keep_one_of_each_group(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Rows that repeat a doc_id are copies of one document, of which one stays.
    Rows with a null doc_id belong to no group and stay.
    """
    linked = link_documents(documents)
    copies = linked.groupBy("doc_id").agg(F.min("component_id").alias("_first"), F.count("*").alias("_rows"))
    others = copies.where((F.col("_first") != F.col("doc_id")) | (F.col("_rows") > 1))
    kept = documents.join(others.select("doc_id"), "doc_id", "left_anti").select(documents.columns)
    repeated = documents.join(others.where(F.col("_first") == F.col("doc_id")).select("doc_id"), "doc_id", "left_semi")
    return kept.unionByName(repeated.select(documents.columns).dropDuplicates(["doc_id"]))


def keep_clean_of_benchmarks(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold items of the folder's benchmark table."""
    return drop_contaminated(documents, _table(spark, folder, "benchmark"))


def pack_sequences(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return pack(documents)
