"""A stored corpus that holds each article once, kept up to date from the article feed.

The feed is a folder that new files arrive in; Spark's file stream takes each
file once.  Every refresh folds the new rows into the corpus and writes it
anew, as a table bucketed by article_id.  Jobs that read it can therefore drop
copies, join results and group by article without shuffling any document, and
so does the next refresh: only the new rows move.

A refresh counts once it is entered in the corpus's log of refreshes, after all
its files are written.  A refresh that was cut short is simply done again, and
readers never see it.  Older states of the corpus stay in their folders; what
the log's last entry doesn't name can be deleted.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textscore.functions.text import is_valid_text
from textscore.operators.dedupe import ARTICLE_COLUMNS, latest_article_versions, version_key
from textscore.sources.tables import ARTICLES, read_if_written
from textscore.streaming.jobs import read_feed

BUCKETS = 64


def refresh_corpus(spark: SparkSession, source: str, corpus: str, file_glob: str | None = "articles.parquet", buckets: int = BUCKETS) -> None:
    """Fold the feed's new files into the corpus.

    A valid row enters if the corpus lacks its article or holds a lower
    version.  Rows with a null or blank document go to a table of their own.
    `buckets` is fixed when the corpus is created: choose it so that a bucket
    (a file) stays within a few GB.
    """

    def fold(batch: DataFrame, batch_id: int) -> None:
        log = _log(spark, corpus)
        if log and log["batch_id"] >= batch_id:
            return
        folder = f"{corpus}/refresh-{batch_id}-{uuid.uuid4().hex[:12]}"
        valid = F.coalesce(is_valid_text("document"), F.lit(False))
        batch.where(~valid).write.parquet(f"{folder}/invalid")
        n = log["buckets"] if log else buckets
        merged = _latest(read_corpus_table(spark, corpus) if log else None, batch.where(valid), n)
        writer = merged.write.format("parquet").bucketBy(n, "article_id").sortBy("article_id")
        writer.option("path", f"{folder}/articles").saveAsTable(_table_name(f"{folder}/articles"))
        entry = spark.createDataFrame([(batch_id, folder, n)], "batch_id bigint, folder string, buckets int")
        entry.coalesce(1).write.mode("append").parquet(f"{corpus}/log")

    feed = read_feed(spark, source, ARTICLES, file_glob)
    query = feed.writeStream.foreachBatch(fold).option("checkpointLocation", f"{corpus}/checkpoint").trigger(availableNow=True)
    query.start().awaitTermination()


def _latest(stored: DataFrame | None, new: DataFrame, buckets: int) -> DataFrame:
    """Each article of both once, in its highest version; only `new` is shuffled."""
    new = latest_article_versions(new.repartition(buckets, "article_id"))
    if stored is None:
        return new
    old, new = stored.select("article_id", F.struct(ARTICLE_COLUMNS).alias("old")), new.select("article_id", F.struct(ARTICLE_COLUMNS).alias("new"))
    higher = F.col("old").isNull() | (version_key("new.version") > version_key("old.version"))
    both = old.join(new.hint("shuffle_merge"), "article_id", "full_outer")
    return both.select(F.when(F.col("new").isNotNull() & higher, F.col("new")).otherwise(F.col("old")).alias("a")).select("a.*")


def _log(spark: SparkSession, corpus: str):
    """The last finished refresh, or None."""
    log = read_if_written(spark, f"{corpus}/log")
    return log.orderBy(F.desc("batch_id")).first() if log else None


def _table_name(path: str) -> str:
    return f"article_corpus_{hashlib.md5(path.encode()).hexdigest()[:16]}"


def read_corpus_table(spark: SparkSession, corpus: str) -> DataFrame:
    """The stored corpus, with its buckets known to Spark, also in a session that didn't write it."""
    log = _log(spark, corpus)
    if log is None:
        raise ValueError(f"there is no corpus at {corpus}")
    path = f"{log['folder']}/articles"
    name, columns = _table_name(path), ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ARTICLES.fields)
    clustered = f"CLUSTERED BY (article_id) SORTED BY (article_id) INTO {log['buckets']} BUCKETS"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet {clustered} LOCATION '{path}'")
    return spark.table(name)


def invalid_articles(spark: SparkSession, corpus: str) -> DataFrame:
    """All rows of the feed that never entered the corpus, because their document is null or blank."""
    folders = [row["folder"] for row in spark.read.parquet(f"{corpus}/log").select("folder").collect()]
    return spark.read.schema(ARTICLES).parquet(*(f"{folder}/invalid" for folder in folders))
