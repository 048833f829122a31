"""Structured Streaming jobs: deduplicate and score feeds as they arrive.

Every job reads its feed with `readStream` and a declared schema, keeps its
state in Spark's own state store, and writes with the Parquet file sink, whose
commit log makes the output exactly-once across restarts.

The article stream uses `dropDuplicates` without a watermark: it keeps one row
per article version, however late it arrives.  State grows with the number of
article versions (two short keys each).

The post streams must pass on each post's *earliest* delivery, and a first
delivery and its re-send can land in the same micro-batch, where
`dropDuplicates` keeps whichever row it meets first.  They keep one marker per
post instead (`FirstDelivery`), which Spark forgets 20 days after the post came
in.  A post that is older than everything seen so far still passes.

State is held in RocksDB, on the executors' disks, with its changes in the
checkpoint folder; so a micro-batch costs what its own rows cost, however long
the stream has run.

Models are resolved once, when a checkpoint is first used, and the choice is
stored next to the checkpoint so that a restarted query keeps it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from textscore.functions.text import is_valid_text
from textscore.operators.dedupe import FIRST_DELIVERY_ORDER, POST_COLUMNS
from textscore.operators.head import TOPIC_COLUMNS
from textscore.operators.lexicon import emoji_names
from textscore.operators.registry import SUMMARIZER, TOPIC_SCORER, resolve_version
from textscore.operators.models import ExtractiveSummarizerSpec, summarize_column
from textscore.operators.summarize import config_for
from textscore.operators.topics import score_texts, topic_model
from textscore.sources.tables import ARTICLES, POSTS, read_if_written

# Longest gap between a post's first delivery and a re-send that must still
# be recognised as a repeat.
RESEND_HORIZON = dt.timedelta(days=20)
# Groups that posts are dealt to; fixed for the life of a checkpoint.
POST_GROUPS = 1024
# Settings of queries with expiring state.  Markers are only looked at when rows arrive, so there is
# no need for micro-batches without rows (with processing time, Spark would run them without end).
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


def read_feed(spark: SparkSession, folder: str, schema, file_glob: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """A file feed as a stream: every new file in `folder` is read once.

    With `file_glob`, only what has a matching name is read: a file, or all
    files of a folder, as tables are stored in either form.
    """
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    # In braces even a plain name is a pattern; Spark accepts no single file otherwise.
    return reader.parquet(f"{folder.rstrip('/')}/{{{file_glob}}}" if file_glob else folder)


class FirstDelivery(StatefulProcessor):
    """Passes on the earliest row of every post that has not come up within `horizon`."""

    def __init__(self, horizon: dt.timedelta):
        self.horizon = horizon

    def init(self, handle: StatefulProcessorHandle) -> None:
        """Declare the markers, which expire one by one."""
        self.seen = handle.getMapState("seen", "post_id bigint", "seen boolean", int(self.horizon.total_seconds() * 1000))

    def handleInputRows(self, key, rows, timer_values) -> Iterator[pd.DataFrame]:
        """One row per post of this group of posts that has no marker yet."""
        first = earliest_rows(pd.concat(list(rows), ignore_index=True))
        # Each question about the state is a trip to the JVM: a group without any marker needs one in all.
        if self.seen.exists():
            first = first[[not self.seen.containsKey((post_id,)) for post_id in first["post_id"].tolist()]]
        for post_id in first["post_id"].tolist():
            self.seen.updateValue((post_id,), (True,))
        if len(first):
            yield first[POST_COLUMNS]

    def close(self) -> None:
        """Nothing to release."""


def earliest_rows(rows: pd.DataFrame) -> pd.DataFrame:
    """The first row of every post by arrival, ties as in `dedupe_post_deliveries`."""
    repeated = rows.duplicated("post_id", keep=False)
    if not repeated.any():
        return rows
    some = rows[repeated]
    # Nulls first, and text by its bytes, as Spark compares it.
    texts = [some[c].map(lambda x: (isinstance(x, str), x.encode() if isinstance(x, str) else b"")) for c in FIRST_DELIVERY_ORDER[1:]]
    order = pd.Series(zip(some["received_at"], *texts, some["created_at"]), index=some.index)
    first = [min(of_post, key=order.__getitem__) for of_post in some.groupby("post_id").groups.values()]
    return pd.concat([rows[~repeated], rows.loc[first]])


def first_deliveries(feed: DataFrame, horizon: dt.timedelta) -> DataFrame:
    """Each post of a stream once: its earliest delivery, recognising re-sends within the horizon.

    Posts are handled in POST_GROUPS groups, because calling Python once for
    every post would cost more than all the rest.
    """
    group = F.pmod(F.xxhash64("post_id"), F.lit(POST_GROUPS))
    return feed.withColumn("post_group", group).groupBy("post_group").transformWithStateInPandas(FirstDelivery(horizon), POSTS, outputMode="Append", timeMode="ProcessingTime")


def pinned_version(spark: SparkSession, checkpoint: str, registry: DataFrame, model_name: str, stage: str = "production"):
    """The version chosen when `checkpoint` was first used; resolved and stored on first use."""
    marker = f"{checkpoint.rstrip('/')}_model"
    stored = read_if_written(spark, marker)
    if stored is not None:
        row = stored.first()
        return resolve_version(registry, model_name, version=int(row["version"]))
    version = resolve_version(registry, model_name, stage=stage)
    spark.createDataFrame([(model_name, version.version)], "model_name string, version int").write.mode("overwrite").parquet(marker)
    return version


def stream_dedupe_posts(spark: SparkSession, source: str, sink: str, checkpoint: str, file_glob: str | None = "posts.parquet", horizon: dt.timedelta = RESEND_HORIZON, trigger_once: bool = True, files_per_trigger: int | None = None):
    """Pass each post on once: its earliest delivery, recognising re-sends within the horizon."""
    feed = read_feed(spark, source, POSTS, file_glob, files_per_trigger)
    return _start(first_deliveries(feed, horizon), sink, checkpoint, trigger_once, STATE_SETTINGS)


def stream_post_topics(spark: SparkSession, source: str, sink: str, checkpoint: str, lexicon: DataFrame, registry: DataFrame, head_weights: DataFrame, file_glob: str | None = "posts.parquet", horizon: dt.timedelta = RESEND_HORIZON, trigger_once: bool = True, tokenizer=None, encoder=None):
    """Score each post once with the production topic model, fixed for the checkpoint's life."""
    version = pinned_version(spark, checkpoint, registry, TOPIC_SCORER)
    spec = topic_model(head_weights, tokenizer, encoder)
    feed = read_feed(spark, source, POSTS, file_glob)
    scored = score_texts(first_deliveries(feed, horizon).select("post_id", "text", "received_at"), "text", spec, emoji_names(lexicon))
    out = scored.select("post_id", "received_at", F.lit(version.version).alias("model_version"), *TOPIC_COLUMNS)
    return _start(out, sink, checkpoint, trigger_once, STATE_SETTINGS)


def stream_article_summaries(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    registry: DataFrame,
    file_glob: str | None = "articles.parquet",
    trigger_once: bool = True,
    seed: int = 0,
    summarizer=ExtractiveSummarizerSpec,
):
    """Summarise each (article_id, version) once, with the production version fixed at start.

    Articles may arrive in any order and any time late: no watermark discards
    them, and a version seen before is recognised whenever it comes again.
    """
    version = pinned_version(spark, checkpoint, registry, SUMMARIZER)
    cfg = config_for(version, seed)
    feed = read_feed(spark, source, ARTICLES, file_glob).where(is_valid_text("document"))
    unique = feed.dropDuplicates(["article_id", "version"])
    scored = unique.select(
        "article_id",
        "version",
        "ingested_at",
        F.lit(version.version).alias("model_version"),
        summarize_column("document", cfg, summarizer=summarizer).alias("generated_summary"),
    )
    return _start(scored, sink, checkpoint, trigger_once)


def _start(rows: DataFrame, sink: str, checkpoint: str, trigger_once: bool, settings: dict[str, str] | None = None):
    """Start a query; it keeps the `settings`, while the session gets its own ones back."""
    conf = rows.sparkSession.conf
    before = {key: conf.get(key, None) for key in settings or {}}
    writer = rows.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="1 minute")
    try:
        for key, value in (settings or {}).items():
            conf.set(key, value)
        return writer.start()
    finally:
        for key, value in before.items():
            conf.unset(key) if value is None else conf.set(key, value)


def read_result(spark: SparkSession, sink: str) -> DataFrame:
    """The sink table: files of completed micro-batches only."""
    return spark.read.parquet(sink)
