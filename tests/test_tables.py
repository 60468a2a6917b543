"""Published results: a new version never disturbs readers of an earlier one."""

from __future__ import annotations

import os

from revlens.plans import files
from revlens.sources import tables


def test_earlier_versions_stay_readable(spark, scratch):
    path = os.path.join(scratch, "out")
    assert tables.current_version(spark, path) is None
    first = spark.read.parquet(tables.publish(spark.range(3), path))
    second = tables.publish(spark.range(5), path)
    assert tables.current_version(spark, path) == second
    assert first.count() == 3 and spark.read.parquet(second).count() == 5


def test_failed_write_leaves_the_current_version(spark, scratch):
    path = os.path.join(scratch, "out")
    first = tables.publish(spark.range(3), path)

    def fail(df, folder):
        df.write.parquet(folder)
        raise OSError("disk full")  # made up for the test

    try:
        tables.publish(spark.range(9), path, fail)
    except OSError:
        pass
    assert tables.current_version(spark, path) == first


def test_a_second_run_leaves_the_result_of_the_first(spark, smoke_dir):
    for job in (files.quarantine_rated_lines, files.write_review_csv):
        first = job(spark, smoke_dir)
        files.read_rated_lines(spark, smoke_dir)
        again = job(spark, smoke_dir)
        assert sorted(map(str, first.collect())) == sorted(map(str, again.collect()))
