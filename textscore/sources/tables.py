"""Table schemas and scans.

Every input is read with a declared schema, so a job fails fast on a feed
whose columns drift instead of inferring types per file.  Scans are plain
`spark.read` calls: Catalyst prunes columns and pushes filters into the
Parquet reader by itself, and partition columns (`version`, `split` of a
partitioned corpus) are pruned at planning time.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

POSTS = T.StructType(
    [
        T.StructField("post_id", T.LongType()),
        T.StructField("account", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

ARTICLES = T.StructType(
    [
        T.StructField("article_id", T.LongType()),
        T.StructField("version", T.StringType()),
        T.StructField("split", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("published_at", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("document", T.StringType()),
        T.StructField("summary", T.StringType()),
    ]
)

POST_EDITS = T.StructType(
    [
        T.StructField("post_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("edited_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

POST_LABELS = T.StructType(
    [
        T.StructField("post_id", T.LongType()),
        T.StructField("annotator", T.StringType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("labelled_at", T.TimestampType()),
    ]
)

ENCODER_STATES = T.StructType(
    [
        T.StructField("post_id", T.LongType()),
        T.StructField("encoder_version", T.IntegerType()),
        T.StructField("state", T.ArrayType(T.FloatType())),
        T.StructField("computed_at", T.TimestampType()),
    ]
)

SUMMARY_RESULTS = T.StructType(
    [
        T.StructField("article_id", T.LongType()),
        T.StructField("model_version", T.IntegerType()),
        T.StructField("generated_summary", T.StringType()),
        T.StructField("scored_at", T.TimestampType()),
    ]
)

REGISTRY_VERSIONS = T.StructType(
    [
        T.StructField("model_name", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("stage", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("base_model", T.StringType()),
        T.StructField("min_length", T.IntegerType()),
        T.StructField("max_length", T.IntegerType()),
        T.StructField("truncation", T.BooleanType()),
        T.StructField("do_sample", T.BooleanType()),
        T.StructField("registered_at", T.TimestampType()),
    ]
)

EMOJI_LEXICON = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("name", T.StringType()),
    ]
)

HEAD_WEIGHTS = T.StructType(
    [
        T.StructField("out_index", T.IntegerType()),
        T.StructField("weights", T.ArrayType(T.FloatType())),
        T.StructField("bias", T.FloatType()),
    ]
)

DOCUMENTS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("n_chars", T.LongType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "posts": POSTS,
    "articles": ARTICLES,
    "post_edits": POST_EDITS,
    "post_labels": POST_LABELS,
    "encoder_states": ENCODER_STATES,
    "summary_results": SUMMARY_RESULTS,
    "registry_versions": REGISTRY_VERSIONS,
    "emoji_lexicon": EMOJI_LEXICON,
    "head_weights": HEAD_WEIGHTS,
    "documents": DOCUMENTS,
}


def table_path(root: str, name: str) -> str:
    """Where table `name` lives below a folder of one Parquet file per table."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the known tables from `root` with its declared schema."""
    return table_scan(spark, table_path(root, name), schema=SCHEMAS[name])


def table_scan(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    schema: T.StructType | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read the table to score from `path` in format `fmt`.

    Parquet is the default; other formats (`orc`, `json`, `delta` where its
    package is on the classpath) pass straight through to `spark.read`.
    """
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load(path)


def corpus_split_scan(articles: DataFrame, version: str = "1.2.0", split: str = "train") -> DataFrame:
    """One split of one corpus version, compared exactly; all rows and columns kept.

    On a corpus written with `partitionBy("version", "split")` this filter
    becomes partition pruning; on a flat file it is a pushed-down Parquet
    predicate.
    """
    return articles.where((articles["version"] == version) & (articles["split"] == split))


class SchemaMismatch(ValueError):
    """A table lacks a column of a model's input signature or has the wrong type."""


def schema_violations(df: DataFrame, expected: T.StructType) -> list[str]:
    """Differences between `df`'s columns and a model's declared input signature.

    Checks that every expected column exists with the expected type; extra
    columns are allowed (scoring keeps them).  Row-level rules (nulls, blank
    text, array lengths) are counted by the check reports instead.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in expected.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(f"column {field.name} is {actual[field.name].simpleString()}, expected {field.dataType.simpleString()}")
    return problems


def require_schema(df: DataFrame, expected: T.StructType) -> DataFrame:
    """`df` unchanged if it carries the expected columns and types; raises otherwise."""
    problems = schema_violations(df, expected)
    if problems:
        raise SchemaMismatch("; ".join(problems))
    return df


def write_corpus(articles: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write an article table as a corpus partitioned by version and split.

    Reading one split of one version from it (`read_corpus` +
    `corpus_split_scan`) then lists and reads only that partition's files.
    """
    articles.write.mode(mode).partitionBy("version", "split").parquet(path)


def read_corpus(spark: SparkSession, path: str) -> DataFrame:
    """A corpus written by `write_corpus`, with the article columns in their usual order."""
    df = spark.read.parquet(path)
    return df.select(*[f.name for f in ARTICLES.fields])


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at `path`, or None if there is none yet; any other fault is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        # A folder without data files has no schema to infer.
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
