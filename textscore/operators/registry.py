"""Resolving which registered model version a job uses.

The registry table records each version's stage (written inconsistently:
'Production', 'production', ' staging', the string 'None', null) and its
saved inference settings.  A job resolves its version once, before scoring,
and then runs with that version's settings for the whole run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textscore.functions.text import WS

SUMMARIZER = "news_summarizer"
TOPIC_SCORER = "post_topic_scorer"
DEFAULT_STAGES = ("Production", "Staging")


class NoSuchModelVersion(LookupError):
    """No registered version matches the requested stage or number."""


@dataclass(frozen=True)
class ModelVersion:
    """One registered model version and its saved inference settings."""
    model_name: str
    version: int
    base_model: str
    run_id: str
    min_length: int | None
    max_length: int
    truncation: bool
    do_sample: bool


def _stage_key(col):
    """Stage compared ignoring case and surrounding blanks."""
    return F.lower(F.regexp_replace(col, f"^[{WS}]+|[{WS}]+$", ""))


def resolve_model_versions(registry: DataFrame, stages: tuple[str, ...] = DEFAULT_STAGES) -> DataFrame:
    """Highest matching version and its settings per (model_name, requested stage).

    A requested stage with no match yields no row.
    """
    requested = registry.withColumn("requested_stage", F.explode(F.array(*[F.lit(s) for s in stages])))
    matched = requested.where(_stage_key(F.col("stage")) == _stage_key(F.col("requested_stage")))
    settings = F.struct("version", "min_length", "max_length", "truncation", "do_sample")
    best = matched.groupBy("model_name", "requested_stage").agg(F.max_by(settings, F.col("version")).alias("s"))
    return best.select(
        "model_name",
        "requested_stage",
        "s.version",
        "s.min_length",
        "s.max_length",
        "s.truncation",
        "s.do_sample",
    )


def resolve_version(
    registry: DataFrame, model_name: str, stage: str | None = None, version: int | None = None
) -> ModelVersion:
    """One model version, by stage (highest match) or pinned number; raises if none.

    The registry is a small table; the result is a single row brought to the
    driver so that the whole run uses one fixed version.
    """
    if (stage is None) == (version is None):
        raise ValueError("give exactly one of stage or version")
    rows = registry.where(F.col("model_name") == model_name)
    if stage is not None:
        rows = rows.where(_stage_key(F.col("stage")) == _stage_key(F.lit(stage)))
    else:
        rows = rows.where(F.col("version") == version)
    found = rows.orderBy(F.col("version").desc()).limit(1).collect()
    if not found:
        what = f"stage {stage!r}" if stage is not None else f"version {version}"
        raise NoSuchModelVersion(f"{model_name} has no {what}")
    r = found[0]
    return ModelVersion(
        model_name=r["model_name"],
        version=int(r["version"]),
        base_model=r["base_model"],
        run_id=r["run_id"],
        min_length=r["min_length"],
        max_length=int(r["max_length"]),
        truncation=bool(r["truncation"]),
        do_sample=bool(r["do_sample"]),
    )
