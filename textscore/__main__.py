"""Run one job from the command line and write its result as Parquet.

    python -m textscore JOB TABLES_DIR OUTPUT_PATH [--mode overwrite]

JOB is the name of a job function in `textscore.plans` (for example
`classify_post_topics`, `article_length_profile`); TABLES_DIR holds one
`<table>.parquet` per table.  Under `spark-submit` the cluster's session is
used as it is; `spark.checkpoint.dir` should name a shared folder.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from textscore.plans import articles, heads, posts, training

JOB_MODULES = (posts, articles, heads, training)


def find_job(name: str):
    """The public job function called `name` in the plan modules."""
    for module in JOB_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> int:
    """Parse the arguments, run the job and write its result."""
    parser = argparse.ArgumentParser(prog="python -m textscore", description="Run one textscore job.")
    parser.add_argument("job")
    parser.add_argument("tables_dir")
    parser.add_argument("output_path")
    parser.add_argument("--mode", default="errorifexists", choices=["errorifexists", "overwrite", "append"])
    args = parser.parse_args(argv)
    job = find_job(args.job)
    spark = SparkSession.builder.appName(f"textscore-{args.job}").getOrCreate()
    job(spark, args.tables_dir).write.mode(args.mode).parquet(args.output_path)
    return 0


if __name__ == "__main__":
    sys.exit(main())
