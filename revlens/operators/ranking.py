"""Exact global ranks without moving all rows to one partition.

``Window.orderBy`` with no partition key sorts the whole table in one task.
Instead rows are cut into ordered buckets (a coarse key that never
decreases along the sort order), the buckets are counted, each bucket gets
the running total of the buckets before it, and ``row_number`` runs inside
each bucket only. The bucket-count table is small (one row per bucket), so
the window over it is cheap and AQE broadcasts it back to the rows.

Where the sort key has no coarse form that spreads evenly (terms, ids with
gaps), ``sampled_rank`` lets Spark sample range boundaries instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.session import fresh_path
from revlens.sources.tables import write_parquet


def sampled_rank(df: DataFrame, order: list[str], within: list[str] | None = None,
                 rank_col: str = "rank") -> DataFrame:
    """Add ``rank_col``: the 0-based position of each row in ``order``, for each ``within`` group.

    Spark samples the keys once and deals the rows to ranges of about equal
    size, so neither one huge id nor one dominant prefix crowds a range. The
    sorted ranges are written with each row's place, and what comes before a
    range is added from their counts. ``order`` must end with a unique key.
    """
    parts = list(within or [])
    keys = parts + order
    ranged = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    # this id is the number of the partition, then 33 bits for the row in it
    placed = write_parquet(ranged.withColumn("_place", F.monotonically_increasing_id()),
                           fresh_path(df.sparkSession, "ranked")).withColumn("_range", F.shiftright("_place", 33))
    runs = placed.groupBy(*parts, "_range").agg(F.count(F.lit(1)).alias("_n"), F.min("_place").alias("_first"))
    before = Window.partitionBy(*parts).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = runs.select(*[F.col(c).alias(f"_of_{c}") for c in parts], F.col("_range").alias("_at"), "_first",
                         F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    same = F.col("_range") == F.col("_at")
    for c in parts:
        same = same & F.col(c).eqNullSafe(F.col(f"_of_{c}"))
    return placed.join(starts, same).select(
        *df.columns, (F.col("_before") + F.col("_place") - F.col("_first")).cast("long").alias(rank_col))


def global_rank(df: DataFrame, order: list[Column | str], bucket: Column,
                partition_by: list[str] | None = None, rank_col: str = "rank") -> DataFrame:
    """Add ``rank_col``: the 0-based position of each row in ``order``.

    ``bucket`` must be non-decreasing along ``order``; ``order`` must be a
    total order (end it with a unique key) so ranks do not depend on how the
    input is partitioned. Ranks restart for every ``partition_by`` group.
    """
    parts = list(partition_by or [])
    keys = parts + ["_bucket"]
    with_bucket = df.withColumn("_bucket", bucket)
    counts = with_bucket.groupBy(*keys).agg(F.count(F.lit(1)).alias("_bucket_rows"))
    before = Window.partitionBy(*parts).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, F.coalesce(F.sum("_bucket_rows").over(before), F.lit(0))
                            .cast("long").alias("_offset"))
    within = Window.partitionBy(*keys).orderBy(*order)
    return (with_bucket.join(offsets, keys)
            .withColumn(rank_col, F.col("_offset") + F.row_number().over(within) - 1)
            .drop("_bucket", "_offset"))


def seeded_key(seed: int | str, *cols: Column | str) -> Column:
    """A pseudo-random, repeatable sort key: md5 of ``"seed:col1:col2..."``.

    md5 is a built-in of Spark and of most SQL engines, so the order can be
    recomputed elsewhere to audit a split.
    """
    parts: list[Column] = [F.lit(str(seed))]
    for c in cols:
        parts.append(F.col(c).cast("string") if isinstance(c, str) else c.cast("string"))
    return F.md5(F.concat_ws(":", *parts))


def hex_bucket(key: Column, digits: int = 3) -> Column:
    """Bucket of a hex sort key: its first ``digits`` hex digits as a number."""
    return F.conv(F.substring(key, 1, digits), 16, 10).cast("int")
