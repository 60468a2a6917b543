"""Seeded, exact-size splits and folds."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.operators.ranking import global_rank, hex_bucket, seeded_key
from revlens.session import fresh_path
from revlens.sources.tables import write_parquet


def test_count(n: int, test_size: float) -> int:
    """Number of test rows: ceil(test_size * n) in double precision."""
    return int(math.ceil(float(test_size) * n))


def split_train_test(df: DataFrame, key: str = "review_id", test_size: float = 0.2,
                     seed: int = 42, n: int | None = None) -> DataFrame:
    """Add ``split`` ('test' or 'train'): exactly ceil(test_size * n) test rows.

    Rows are ordered by md5("seed:key") (ties by key) and the first n_test
    are the test set: unstratified, pseudo-random, the same on every run and
    under any partitioning, different for another seed. ``key`` must be
    unique. An empty train set is an error.
    """
    if n is None:
        n = df.count()
    n_test = test_count(n, test_size)
    if n - n_test <= 0:
        raise ValueError(f"test_size={test_size} leaves no training rows out of {n}")
    order_key = seeded_key(seed, key)
    ranked = global_rank(df.withColumn("_order", order_key), ["_order", key],
                         hex_bucket(F.col("_order")), rank_col="_rank")
    return (ranked.withColumn("split", F.when(F.col("_rank") < n_test, "test").otherwise("train"))
            .drop("_order", "_rank"))


def split_groups(df: DataFrame, key: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Add ``split`` so that rows with equal ``key`` stay together.

    Exactly ceil(test_size * n) of the n distinct keys are 'test': those with
    the smallest md5("seed:key"). Counts by the hash's leading digits, three
    more each time, find where to cut, so each row is then decided on its own.
    """
    rows = write_parquet(df.withColumn("_order", seeded_key(seed, key)), fresh_path(df.sparkSession, "split-groups"))
    left, start = test_count(rows.select("_order").distinct().count(), test_size), ""
    while left:
        digits = F.substring("_order", 1, len(start) + 3)
        counts = rows.where(F.col("_order").startswith(start)).groupBy(digits.alias("start")) \
            .agg(F.count_distinct("_order").alias("n")).orderBy("start").collect()
        for start, n in counts:
            if left <= n:
                break
            left -= n
        if left == n:
            break
    # every hash that begins with ``start`` is on the test side
    is_test = F.substring("_order", 1, len(start)) <= start if start else F.lit(False)
    return rows.withColumn("split", F.when(is_test, "test").otherwise("train")).drop("_order")


def assign_folds(df: DataFrame, key: str = "review_id", folds: int = 5, seed: int = 42) -> DataFrame:
    """Add ``fold`` in 0..folds-1; fold sizes differ by at most one."""
    order_key = seeded_key(seed, key)
    ranked = global_rank(df.withColumn("_order", order_key), ["_order", key],
                         hex_bucket(F.col("_order")), rank_col="_rank")
    return ranked.withColumn("fold", (F.col("_rank") % folds).cast("int")).drop("_order", "_rank")
