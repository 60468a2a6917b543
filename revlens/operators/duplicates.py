"""Exact and near-duplicate review texts.

Near duplicates use MinHash with banded locality-sensitive hashing, then
verify every candidate pair with the exact Jaccard index of the shingle
sets, so every returned pair is a true match with an exact similarity.

Scale notes:

* texts with identical shingle sets are collapsed first to one
  representative per set; LSH runs on representatives only, so a text
  posted thousands of times does not flood a bucket with candidates;
* signatures come from numpy over Arrow batches (one vectorized min-hash
  per review); the candidate join, verification and expansion are joins
  and aggregations in Spark.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from revlens.functions.text import words
from revlens.session import fresh_path, ship_package
from revlens.sources.tables import write_parquet


def _mix(x: np.ndarray) -> np.ndarray:
    """splitmix64 finalizer: a well-mixed 64-bit hash of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def minhash_udf(num_hashes: int, seed: int):
    """Pandas UDF: array<long> shingle hashes -> array<long> min-hash signature.

    Hash function k is ``mix(x + offset_k)`` with random 64-bit offsets; the
    signature holds, per function, the minimum over the review's shingles.
    """
    offsets = np.random.default_rng(seed).integers(0, np.iinfo(np.int64).max, size=num_hashes,
                                                    dtype=np.int64).astype(np.uint64)

    @F.pandas_udf(ArrayType(LongType()))
    def signature(hashes: pd.Series) -> pd.Series:
        out = []
        with np.errstate(over="ignore"):
            for h in hashes:
                x = np.asarray(h, dtype=np.int64).view(np.uint64)
                if x.size == 0:
                    out.append(np.zeros(0, dtype=np.int64))
                    continue
                vals = _mix(x[None, :] + offsets[:, None])
                out.append(vals.min(axis=1).view(np.int64))
        return pd.Series(out)

    return signature


def shingle_hashes(word_array: Column, size: int = 5) -> Column:
    """Distinct 64-bit hashes of the runs of ``size`` consecutive words.

    ``word_array`` should be a column reference (not an expression): the
    lambda reads it once per position.
    """
    w = word_array
    n = F.size(w) - size
    grams = F.transform(F.sequence(F.lit(0), F.greatest(n, F.lit(0))),
                        lambda i: F.xxhash64(F.concat_ws(" ", F.slice(w, i + 1, size))))
    return F.when(F.size(w) >= size, F.array_sort(F.array_distinct(grams))) \
            .otherwise(F.array().cast("array<bigint>"))


def near_duplicate_pairs(docs: DataFrame, key: str = "review_id", text: str = "review_text",
                         threshold: float = 0.7, bands: int = 20, rows: int = 5,
                         shingle: int = 5, seed: int = 42, work_dir: str | None = None) -> DataFrame:
    """``(key_a, key_b, similarity)`` for pairs with shingle Jaccard >= threshold, a < b.

    With 20 bands of 5 rows a pair of similarity 0.8 becomes a candidate
    with probability 1 - (1 - 0.8^5)^20 > 0.999. The shingle sets and the
    signatures are written once under ``work_dir`` and read back: every
    later join starts from those files instead of re-running the text
    pipeline and the signature function.
    """
    spark = docs.sparkSession
    ship_package(spark)
    if work_dir is None:
        work_dir = fresh_path(spark, "near_duplicates")
    # Filter on the word count, not on the shingle array: a predicate on the
    # array would be pushed below its projection and re-run the word regex
    # inside the per-position lambda.
    sets = (docs.select(key, words(F.col(text)).alias("_w"))
                .where(F.size("_w") >= shingle)
                .select(key, shingle_hashes(F.col("_w"), shingle).alias("sh"))
                .withColumn("set_id", F.xxhash64("sh")))
    sets = write_parquet(sets, f"{work_dir}/sets", mode="overwrite")
    # One representative per distinct shingle set (sh is sorted, so equal sets hash equal).
    reps = (sets.groupBy("set_id")
                .agg(F.min(key).alias("rep"), F.first("sh").alias("sh")))
    sig = write_parquet(reps.withColumn("sig", minhash_udf(bands * rows, seed)(F.col("sh"))),
                        f"{work_dir}/signatures", mode="overwrite")
    reps = sig.select("set_id", "sh")
    band_keys = F.transform(F.sequence(F.lit(0), F.lit(bands - 1)),
                            lambda j: F.xxhash64(j, F.slice("sig", j * rows + 1, rows)))
    buckets = sig.select("set_id", F.posexplode(band_keys).alias("band", "bucket"))
    left = buckets.alias("l")
    right = buckets.alias("r")
    candidates = (left.join(right, (F.col("l.band") == F.col("r.band")) &
                            (F.col("l.bucket") == F.col("r.bucket")) &
                            (F.col("l.set_id") < F.col("r.set_id")))
                      .select(F.col("l.set_id").alias("sa"), F.col("r.set_id").alias("sb"))
                      .distinct())
    sh = reps.select("set_id", "sh")
    scored = (candidates.join(sh.withColumnRenamed("set_id", "sa").withColumnRenamed("sh", "sh_a"), "sa")
                        .join(sh.withColumnRenamed("set_id", "sb").withColumnRenamed("sh", "sh_b"), "sb")
                        .select("sa", "sb",
                                (F.size(F.array_intersect("sh_a", "sh_b")) /
                                 F.size(F.array_union("sh_a", "sh_b"))).alias("similarity"))
                        .where(F.col("similarity") >= threshold))
    members = sets.select("set_id", key)
    across = (scored.join(members.withColumnRenamed("set_id", "sa").withColumnRenamed(key, "ka"), "sa")
                    .join(members.withColumnRenamed("set_id", "sb").withColumnRenamed(key, "kb"), "sb")
                    .select(F.least("ka", "kb").alias(f"{key}_a"), F.greatest("ka", "kb").alias(f"{key}_b"),
                            "similarity"))
    ma, mb = members.alias("ma"), members.alias("mb")
    within = (ma.join(mb, (F.col("ma.set_id") == F.col("mb.set_id")) &
                      (F.col(f"ma.{key}") < F.col(f"mb.{key}")))
                .select(F.col(f"ma.{key}").alias(f"{key}_a"), F.col(f"mb.{key}").alias(f"{key}_b"),
                        F.lit(1.0).alias("similarity")))
    return across.unionByName(within)
