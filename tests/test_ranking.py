"""Exact distributed ranks, splits and folds."""

import hashlib
import math

from pyspark.sql import Window
from pyspark.sql import functions as F

from revlens.operators.ranking import global_rank, hex_bucket, sampled_rank, seeded_key
from revlens.operators.sampling import assign_folds, split_train_test


def test_seeded_order_matches_md5_of_seed_and_id(spark):
    df = spark.range(10).withColumnRenamed("id", "review_id")
    got = split_train_test(df, test_size=0.2, seed=42)
    test = sorted(r.review_id for r in got.where("split = 'test'").collect())
    order = sorted(range(10), key=lambda i: (hashlib.md5(f"42:{i}".encode()).hexdigest(), i))
    assert order[:2] == [8, 5]
    assert test == sorted(order[:2])


def test_rank_equals_single_partition_rank_under_any_partitioning(spark):
    base = spark.range(3000).select(F.col("id").alias("k"),
                                    F.concat(F.lit("t"), (F.col("id") * 7919 % 1000).cast("string")).alias("term"))
    expected = {r.k: r.rn for r in base.select(
        "k", (F.row_number().over(Window.orderBy("term", "k")) - 1).alias("rn")).collect()}
    for parts in (1, 7):
        got = global_rank(base.repartition(parts), ["term", "k"], F.substring("term", 1, 3))
        assert {r.k: r.rank for r in got.collect()} == expected
        assert {r.k: r.rank for r in sampled_rank(base.repartition(parts), ["term", "k"]).collect()} == expected


def test_sampled_ranks_are_exact_and_spread_despite_one_huge_id_and_one_common_prefix(spark):
    rows = spark.range(20_000).select(
        F.when(F.col("id") == 7, F.lit(2 ** 62)).otherwise(F.col("id")).alias("k"),
        F.concat(F.lit("same-beginning-"), F.lpad((F.col("id") * 7919 % 20_000).cast("string"), 5, "0")).alias("term"),
        F.when(F.col("id") % 3 > 0, F.lit("a")).alias("kind"))
    for order in (["k"], ["term"]):
        got = sampled_rank(rows, order, within=["kind"]).toPandas()
        for _, own in got.groupby("kind", dropna=False):
            assert (own.sort_values(order)["rank"] == range(len(own))).all()
        ranges = rows.repartitionByRange(8, *order).groupBy(F.spark_partition_id()).count().collect()
        assert max(r["count"] for r in ranges) < 5_000


def test_split_is_exact_disjoint_and_seed_dependent(spark):
    df = spark.range(1003).withColumnRenamed("id", "review_id")
    a = split_train_test(df.repartition(5), test_size=0.2, seed=42)
    b = split_train_test(df.repartition(2), test_size=0.2, seed=42)
    c = split_train_test(df, test_size=0.2, seed=7)
    ta = {r.review_id for r in a.where("split = 'test'").collect()}
    assert len(ta) == math.ceil(0.2 * 1003)
    assert a.count() == 1003 and a.select("review_id").distinct().count() == 1003
    assert ta == {r.review_id for r in b.where("split = 'test'").collect()}
    assert ta != {r.review_id for r in c.where("split = 'test'").collect()}


def test_folds_differ_in_size_by_at_most_one(spark):
    sizes = [r["count"] for r in assign_folds(spark.range(103).withColumnRenamed("id", "review_id"))
             .groupBy("fold").count().collect()]
    assert sorted(sizes) == [20, 20, 21, 21, 21]


def test_hex_bucket_is_monotone(spark):
    rows = spark.range(200).select(seeded_key(1, "id").alias("h")).select(
        "h", hex_bucket(F.col("h")).alias("b")).collect()
    ordered = sorted(rows, key=lambda r: r.h)
    assert [r.b for r in ordered] == sorted(r.b for r in rows)
