"""The command-line runner finds jobs by name and writes their result."""

import tempfile

import pytest

from textscore.__main__ import find_job, main
from textscore.plans import posts


def test_find_job():
    assert find_job("late_arrival_report") is posts.late_arrival_report
    with pytest.raises(SystemExit):
        find_job("no_such_job")
    with pytest.raises(SystemExit):
        find_job("_posts")


def test_main_writes_result(spark, small):
    out = tempfile.mkdtemp(prefix="cli-") + "/r"
    assert main(["late_arrival_report", small, out]) == 0
    assert spark.read.parquet(out).count() == posts.late_arrival_report(spark, small).count()
