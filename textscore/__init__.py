"""textscore: text preparation and batch/stream model scoring on Spark.

The package turns raw social posts and news articles into model inputs
(normalised text, fixed-length token ids, labelled mini-batches), applies
pluggable summarisation and topic-scoring models to whole tables and streams,
and maintains result tables (append, upsert, rescore, prediction logs) and
monitoring reports over them.  Every operator is a function over Spark
DataFrames or Columns; models run inside Arrow-batched pandas UDFs that load
once per Python worker.
"""

from textscore.session import checkpoint_root, get_spark

__all__ = ["checkpoint_root", "get_spark"]
