"""From raw documents to packed training sequences.

Each stage takes (spark, documents, folder of tables) and returns the
documents it keeps; the last returns their pieces packed into sequences.
Stages are written to the shared checkpoint folder and read again, so that a
lost executor costs at most one stage's tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textscore.llm import jobs
from textscore.session import cut_lineage

STAGES = [
    ("languages", jobs.keep_known_languages),
    ("near_duplicates", jobs.keep_one_of_each_group),
    ("benchmarks", jobs.keep_clean_of_benchmarks),
    ("packing", jobs.pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        documents = cut_lineage(stage(spark, documents, folder), f"stage-{name}")
    return documents
