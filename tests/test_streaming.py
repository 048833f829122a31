"""Streams: a restart from the checkpoint adds nothing and loses nothing."""

import os
import shutil
import tempfile

from pyspark.sql import functions as F

from textscore import streaming as S
from textscore.operators.dedupe import dedupe_post_deliveries
from textscore.sources import read_table


def _split_feed(spark, root, table, order_col, parts):
    """Write the table as several files in arrival order, one directory per part."""
    df = read_table(spark, root, table)
    ranked = df.withColumn("_b", F.ntile(parts).over(__import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(order_col)))
    base = tempfile.mkdtemp(prefix=f"feed-{table}-")
    for i in range(1, parts + 1):
        ranked.where(F.col("_b") == i).drop("_b").coalesce(1).write.parquet(os.path.join(base, f"part{i}"))
    return base


def _feed_dir_with(base, parts, upto):
    folder = tempfile.mkdtemp(prefix="stream-src-")
    for i in range(1, upto + 1):
        src = os.path.join(base, f"part{i}")
        for name in os.listdir(src):
            if name.endswith(".parquet"):
                os.link(os.path.join(src, name), os.path.join(folder, f"p{i}-{name}"))
    return folder


def test_dedupe_stream_restart(spark, small):
    base = _split_feed(spark, small, "posts", "received_at", 3)
    sink = tempfile.mkdtemp(prefix="sink-") + "/s"
    ckpt = tempfile.mkdtemp(prefix="ckpt-") + "/c"
    first = _feed_dir_with(base, 3, 1)
    S.stream_dedupe_posts(spark, first, sink, ckpt, file_glob=None).awaitTermination()
    n_first = S.read_result(spark, sink).count()
    # Add the remaining files to the same folder and restart on the same checkpoint.
    for i in (2, 3):
        src = os.path.join(base, f"part{i}")
        for name in os.listdir(src):
            if name.endswith(".parquet"):
                os.link(os.path.join(src, name), os.path.join(first, f"p{i}-{name}"))
    S.stream_dedupe_posts(spark, first, sink, ckpt, file_glob=None).awaitTermination()
    S.stream_dedupe_posts(spark, first, sink, ckpt, file_glob=None).awaitTermination()
    out = S.read_result(spark, sink)
    expected = dedupe_post_deliveries(read_table(spark, small, "posts"))
    assert n_first > 0
    assert out.count() == out.select("post_id").distinct().count() == expected.count()
    assert out.join(expected, ["post_id", "received_at"], "left_anti").count() == 0


def test_article_stream_equals_batch_keys(spark, small):
    sink = tempfile.mkdtemp(prefix="sink-") + "/a"
    ckpt = tempfile.mkdtemp(prefix="ckpt-") + "/a"
    reg = read_table(spark, small, "registry_versions")
    S.stream_article_summaries(spark, small, sink, ckpt, reg).awaitTermination()
    S.stream_article_summaries(spark, small, sink, ckpt, reg).awaitTermination()
    out = S.read_result(spark, sink)
    from textscore.functions.text import is_valid_text

    arts = read_table(spark, small, "articles").where(is_valid_text("document"))
    keys = arts.select("article_id", "version").distinct()
    assert out.count() == out.select("article_id", "version").distinct().count() == keys.count()
    assert out.where(F.col("model_version") != 3).count() == 0


def test_redelivered_file_adds_nothing(spark, small):
    src = tempfile.mkdtemp(prefix="stream-src-")
    shutil.copyfile(os.path.join(small, "posts.parquet"), os.path.join(src, "a.parquet"))
    sink = tempfile.mkdtemp(prefix="sink-") + "/s"
    ckpt = tempfile.mkdtemp(prefix="ckpt-") + "/c"
    S.stream_dedupe_posts(spark, src, sink, ckpt, file_glob=None).awaitTermination()
    first = S.read_result(spark, sink).count()
    # A second file with the very same deliveries: every post is a repeat.
    shutil.copyfile(os.path.join(small, "posts.parquet"), os.path.join(src, "b.parquet"))
    S.stream_dedupe_posts(spark, src, sink, ckpt, file_glob=None).awaitTermination()
    out = S.read_result(spark, sink)
    assert out.count() == first == out.select("post_id").distinct().count()


def test_stream_summaries_equal_batch_scoring(spark, small):
    from textscore.plans import articles as A

    sink = tempfile.mkdtemp(prefix="sink-") + "/b"
    ckpt = tempfile.mkdtemp(prefix="ckpt-") + "/b"
    S.stream_article_summaries(spark, small, sink, ckpt, read_table(spark, small, "registry_versions")).awaitTermination()
    streamed = {
        r.article_id: r.generated_summary
        for r in S.read_result(spark, sink).where(F.col("version") == "1.2.0").collect()
    }
    batch = {r.article_id: r.generated_summary for r in A.score_production_articles(spark, small).collect()}
    assert streamed == batch


def test_post_topic_stream_equals_batch_and_restarts_cleanly(spark, small):
    from textscore.plans import posts as P

    sink = tempfile.mkdtemp(prefix="sink-") + "/t"
    ckpt = tempfile.mkdtemp(prefix="ckpt-") + "/t"
    args = [read_table(spark, small, t) for t in ("emoji_lexicon", "registry_versions", "head_weights")]
    S.stream_post_topics(spark, small, sink, ckpt, *args).awaitTermination()
    S.stream_post_topics(spark, small, sink, ckpt, *args).awaitTermination()
    streamed = S.read_result(spark, sink)
    assert streamed.count() == streamed.select("post_id").distinct().count()
    batch = {r.post_id: tuple(r)[1:] for r in P.classify_post_topics(spark, small).collect()}
    got = {r.post_id: (r.model_version, *[r[c] for c in ("technology", "environment", "politics", "entertainment", "health_wellness")]) for r in streamed.collect()}
    assert got == batch
    firsts = {r.post_id: r.received_at for r in P.dedupe_post_deliveries_job(spark, small).collect()}
    assert {r.post_id: r.received_at for r in streamed.collect()} == firsts


def test_article_stream_restart_over_split_feed(spark, odd):
    from textscore.functions.text import is_valid_text

    base = _split_feed(spark, odd, "articles", "ingested_at", 3)
    src = _feed_dir_with(base, 3, 1)
    sink = tempfile.mkdtemp(prefix="sink-") + "/a"
    ckpt = tempfile.mkdtemp(prefix="ckpt-") + "/a"
    reg = read_table(spark, odd, "registry_versions")
    S.stream_article_summaries(spark, src, sink, ckpt, reg, file_glob=None).awaitTermination()
    for i in (2, 3):
        part = os.path.join(base, f"part{i}")
        for name in os.listdir(part):
            if name.endswith(".parquet"):
                os.link(os.path.join(part, name), os.path.join(src, f"p{i}-{name}"))
        S.stream_article_summaries(spark, src, sink, ckpt, reg, file_glob=None).awaitTermination()
    out = S.read_result(spark, sink)
    keys = read_table(spark, odd, "articles").where(is_valid_text("document")).select("article_id", "version").distinct()
    assert out.count() == out.select("article_id", "version").distinct().count() == keys.count()


def test_articles_older_than_those_seen_are_kept(spark, small):
    base = _split_feed(spark, small, "articles", "ingested_at", 2)
    src = tempfile.mkdtemp(prefix="stream-src-")
    sink, ckpt = tempfile.mkdtemp(prefix="sink-") + "/a", tempfile.mkdtemp(prefix="ckpt-") + "/a"
    reg = read_table(spark, small, "registry_versions")
    for part in ("part2", "part1", "part2"):  # the newer half first, then the older, then a redelivery
        for name in os.listdir(os.path.join(base, part)):
            if name.endswith(".parquet"):
                shutil.copyfile(os.path.join(base, part, name), os.path.join(src, f"{len(os.listdir(src))}-{name}"))
        S.stream_article_summaries(spark, src, sink, ckpt, reg, file_glob=None).awaitTermination()
    from textscore.functions.text import is_valid_text

    keys = read_table(spark, small, "articles").where(is_valid_text("document")).select("article_id", "version").distinct()
    out = S.read_result(spark, sink).select("article_id", "version")
    assert out.count() == out.distinct().count() == keys.count()


def test_many_small_batches_cost_the_same(spark, medium):
    """Forty micro-batches with re-sends among them, cut by a restart: each post once, and no batch reads the past."""
    parts = 40
    rows = read_table(spark, medium, "posts").orderBy("received_at").toPandas()
    feed, sink, ckpt = (tempfile.mkdtemp(prefix=p) for p in ("feed-", "sink-", "ckpt-"))
    times = []
    for half in (range(parts // 2), range(parts // 2, parts)):
        for i in half:
            part = rows.iloc[i * len(rows) // parts : (i + 1) * len(rows) // parts]
            part.to_parquet(os.path.join(feed, f"{i:03}.parquet"), coerce_timestamps="us")
            os.utime(os.path.join(feed, f"{i:03}.parquet"), (i + 1e9, i + 1e9))
        query = S.stream_dedupe_posts(spark, feed, sink, ckpt, file_glob=None, files_per_trigger=1)
        query.awaitTermination()
        times += [p["batchDuration"] for p in query.recentProgress if p["numInputRows"]]
    out = S.read_result(spark, sink)
    expected = dedupe_post_deliveries(read_table(spark, medium, "posts"))
    assert len(times) == parts
    assert out.count() == expected.count() and expected.exceptAll(out).count() == 0
    # The median of the last ten batches is no worse than twice that of the ten after the start.
    assert sorted(times[-10:])[5] < 2 * sorted(times[5:15])[5]


def test_markers_expire(spark, small):
    import datetime as dt

    feed, sink, ckpt = (tempfile.mkdtemp(prefix=p) for p in ("feed-", "sink-", "ckpt-"))
    posts = dedupe_post_deliveries(read_table(spark, small, "posts")).limit(20).toPandas()
    for name in ("a", "b"):
        posts.to_parquet(os.path.join(feed, f"{name}.parquet"), coerce_timestamps="us")
        S.stream_dedupe_posts(spark, feed, sink, ckpt, file_glob=None, horizon=dt.timedelta(milliseconds=1)).awaitTermination()
    assert S.read_result(spark, sink).count() == 40


def test_earliest_rows_break_ties_like_the_batch_job(spark):
    import datetime as dt

    import pandas as pd

    from textscore.operators.dedupe import POST_COLUMNS
    from textscore.sources.tables import POSTS

    t = dt.datetime(2026, 5, 1)
    late = t + dt.timedelta(seconds=1)
    # Made-up deliveries: equal times, null and non-ASCII texts.
    rows = [
        (1, "b", "it", "x", t, late), (1, "a", "it", "x", t, late), (1, "a", None, "x", t, late), (1, "a", "it", "w", t, late + dt.timedelta(1)),
        (2, "a", "it", "\U0001f600", t, t), (2, "a", "it", "\uffee", t, t), (3, "a", "it", "x", t, t), (3, "a", "it", None, t, t), (4, "a", "it", None, t, t),
    ]
    expected = {tuple(r) for r in dedupe_post_deliveries(spark.createDataFrame(rows, POSTS)).collect()}
    got = S.jobs.earliest_rows(pd.DataFrame(rows, columns=POST_COLUMNS))
    assert {tuple(None if pd.isna(x) else x for x in r) for r in got.itertuples(index=False)} == expected


def _tables_in_folders(spark, root, *names):
    """The tables, each as a folder of several files."""
    folder = tempfile.mkdtemp(prefix="tables-")
    for name in names:
        read_table(spark, root, name).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_article_stream_reads_a_table_of_several_files(spark, small):
    from textscore.plans import articles as A

    folder = _tables_in_folders(spark, small, "articles", "registry_versions")
    one, several = (A.stream_article_summaries(spark, root).drop("ingested_at") for root in (small, folder))
    assert several.count() == one.count() > 0 == several.exceptAll(one).count()


def test_post_dedupe_reads_a_table_of_several_files(spark, small):
    from textscore.plans import posts as P

    folder = _tables_in_folders(spark, small, "posts")
    out, expected = P.stream_dedupe_posts(spark, folder), P.dedupe_post_deliveries_job(spark, small)
    assert out.count() == expected.count() > 0 == out.exceptAll(expected).count()


def test_post_scoring_reads_a_table_of_several_files(spark, small):
    from textscore.plans import posts as P

    folder = _tables_in_folders(spark, small, "posts", "emoji_lexicon", "registry_versions", "head_weights")
    out, expected = P.stream_post_topics(spark, folder).drop("received_at"), P.classify_post_topics(spark, small)
    assert out.count() == expected.count() > 0 == out.exceptAll(expected).count()
