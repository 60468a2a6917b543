"""The current state of each review, built from versioned deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REVIEW_COLUMNS = [
    "review_id", "product_id", "reviewer_id", "review_text", "rating",
    "reviewed_at", "loaded_at", "version", "lang", "source", "helpful_votes",
]


def latest_version(df: DataFrame, key: str = "review_id", version: str = "version",
                   columns: list[str] | None = None) -> DataFrame:
    """One row per ``key``: the row with the highest ``version``.

    Rows equal in (key, version) are copies of one delivery, so taking the
    maximum of ``struct(version, ...)`` picks the latest version and collapses
    re-deliveries in a single aggregation. The partial aggregate runs before
    the shuffle, so re-delivered copies never cross the network, and the
    output stays hash-partitioned by ``key`` for later per-review stages.
    A later version replaces every column, nulls included.
    """
    cols = columns or [c for c in df.columns]
    others = [c for c in cols if c not in (key, version)]
    packed = F.struct(F.col(version).alias(version), *[F.col(c) for c in others])
    return (df.groupBy(key)
              .agg(F.max(packed).alias("_latest"))
              .select(key, *[F.col(f"_latest.{c}").alias(c) for c in cols if c != key]))\
             .select(*cols)


def current_reviews(product_reviews: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Current reviews: the latest delivered version of every review_id.

    ``columns`` narrows the output (review_id and version are always read),
    which lets the Parquet scan skip the rest.
    """
    cols = columns or REVIEW_COLUMNS
    needed = list(dict.fromkeys(["review_id", "version", *cols]))
    cur = latest_version(product_reviews.select(*needed), columns=needed)
    return cur.select(*cols)


def labelled_reviews(current: DataFrame) -> DataFrame:
    """Current reviews that have both text and a rating."""
    return current.where(F.col("review_text").isNotNull() & F.col("rating").isNotNull())
