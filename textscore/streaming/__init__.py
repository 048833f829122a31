"""Streaming jobs over the post and article feeds."""

from textscore.streaming.jobs import (
    read_feed,
    read_result,
    stream_article_summaries,
    stream_dedupe_posts,
    stream_post_topics,
)

__all__ = ["read_feed", "read_result", "stream_article_summaries", "stream_dedupe_posts", "stream_post_topics"]
