"""What was known about a product and a reviewer when a review was written."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.session import fresh_path
from revlens.sources.tables import write_parquet

#: Earlier than any review, in microseconds since 1970.
BEFORE_ALL = -(1 << 62)
HOUR = 3_600_000_000


def _by_subject(df: DataFrame, product: Column, reviewer: Column, *columns: Column | str) -> DataFrame:
    """A row for the product and one for the reviewer, where they are known."""
    both = F.create_map(F.lit("product"), product, F.lit("reviewer"), reviewer)
    return df.select(F.explode(both).alias("subject", "id"), *columns).where(F.col("id").isNotNull())


def rating_history(deliveries: DataFrame) -> DataFrame:
    """Number and mean of the ratings known of product and reviewer when each labelled review was written.

    A review is known by its highest version loaded before that moment, and
    counts if that version has a rating in 1..5. So each version counts from
    its own loading to the loading of a higher one: two changes on a
    timeline, whose running sums answer all reviews at once. Sums run first
    over whole hours and then within each hour, so that a product with a
    large share of all reviews spreads over many tasks.

    A review never counts towards itself, even if it was loaded before the
    time it bears. Without a time written nothing is known.
    """
    newest_first = Window.partitionBy("review_id").orderBy(F.desc("version"))
    labelled = F.col("review_text").isNotNull() & F.col("rating").isNotNull()
    rows = deliveries.select("review_id", "version", "product_id", "reviewer_id", "rating", "loaded_at",
                             F.coalesce(F.unix_micros("reviewed_at"), F.lit(BEFORE_ALL)).alias("written"),
                             labelled.alias("labelled")).distinct()
    current = F.struct("version", "product_id", "reviewer_id", "written", "labelled")
    versions = write_parquet(
        rows.withColumn("since", F.unix_micros("loaded_at"))
            .withColumn("until", F.min("since").over(newest_first.rowsBetween(Window.unboundedPreceding, -1)))
            .withColumn("current", F.first(current).over(newest_first)).drop("loaded_at"),
        fresh_path(deliveries.sparkSession, "rating-history", "versions"))

    counted = versions.where(F.col("rating").between(1, 5) & (F.col("until").isNull() | (F.col("since") < F.col("until"))))
    stars = F.col("rating").cast("long")
    nobody = F.lit(None).cast(dict(versions.dtypes)["review_id"])
    changes = _by_subject(
        counted.select("*", F.inline(F.array(
            F.struct(F.col("since").alias("at"), F.lit(1).cast("long").alias("n"), stars.alias("stars")),
            F.struct(F.col("until").alias("at"), F.lit(-1).cast("long").alias("n"), (-stars).alias("stars"))))),
        F.col("product_id"), F.col("reviewer_id"), "at", "n", "stars", nobody.alias("asked_by")) \
        .where(F.col("at").isNotNull())
    zero = F.lit(0).cast("long")
    asked = _by_subject(versions.where(F.col("labelled") & (F.col("version") == F.col("current.version"))),
                        F.col("product_id"), F.col("reviewer_id"),
                        F.col("written").alias("at"), zero.alias("n"), zero.alias("stars"),
                        F.col("review_id").alias("asked_by"))
    timeline = write_parquet(changes.unionByName(asked).withColumn("hour", F.floor(F.col("at") / HOUR)),
                             fresh_path(deliveries.sparkSession, "rating-history", "timeline"))

    earlier_hours = Window.partitionBy("subject", "id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = timeline.groupBy("subject", "id", "hour").agg(F.sum("n").alias("n"), F.sum("stars").alias("stars")).select(
        "subject", "id", "hour", *[F.coalesce(F.sum(c).over(earlier_hours), zero).alias(f"{c}_before") for c in ("n", "stars")])
    # strictly before: changes of the same microsecond aren't known yet
    same_hour = Window.partitionBy("subject", "id", "hour").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    answers = timeline.join(hours, ["subject", "id", "hour"]).select(
        F.col("asked_by").alias("review_id"), "subject",
        *[(F.col(f"{c}_before") + F.coalesce(F.sum(c).over(same_hour), zero)).alias(c) for c in ("n", "stars")]) \
        .where(F.col("review_id").isNotNull())

    written = F.col("current.written")
    of_itself = counted.where(F.col("current.labelled") & (F.col("since") < written)
                              & (F.col("until").isNull() | (written <= F.col("until"))))
    own = _by_subject(of_itself, F.when(F.col("product_id") == F.col("current.product_id"), F.col("product_id")),
                      F.when(F.col("reviewer_id") == F.col("current.reviewer_id"), F.col("reviewer_id")),
                      "review_id", F.lit(-1).cast("long").alias("n"), (-stars).alias("stars")).drop("id")

    def total(subject: str, column: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("subject") == subject, F.col(column))), zero)

    return answers.unionByName(own).groupBy("review_id").agg(
        total("product", "n").alias("product_n"),
        F.try_divide(total("product", "stars"), total("product", "n")).alias("product_avg"),
        total("reviewer", "n").alias("reviewer_n"),
        F.try_divide(total("reviewer", "stars"), total("reviewer", "n")).alias("reviewer_avg"))
