"""Reports over the review feed and the current reviews.

Every function takes ``(spark, base_dir)`` with ``product_reviews`` (and
``products`` where noted) under ``base_dir``. Current reviews are the latest
version of each review_id; labelled reviews also have text and rating.

Skew: one product may hold a large share of all reviews, and a few ratings
or texts hold most rows. Every grouping below starts with Spark's partial
(map-side) aggregation, and distinct counts are computed as two-level
aggregations, so a hot key costs one combined row per task, not a hot task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.functions.text import (code_points, collapse_whitespace, has_non_ascii, is_blank,
                                    normalize_text, strip_symbols as strip_expr, terms, trim_whitespace)
from revlens.functions.utc import utc_date, utc_month
from revlens.operators.current import current_reviews as latest, labelled_reviews
from revlens.operators.duplicates import near_duplicate_pairs
from revlens.operators.features import term_counts
from revlens.session import fresh_path, input_path
from revlens.sources.tables import publish, read_table, write_parquet


def _feed(spark: SparkSession, base_dir: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, base_dir, "product_reviews", columns)


def _current(spark: SparkSession, base_dir: str, columns: list[str] | None = None) -> DataFrame:
    return latest(_feed(spark, base_dir), columns)


def _valid(rating: Column | str = "rating") -> Column:
    r = F.col(rating) if isinstance(rating, str) else rating
    return r.between(1, 5)


def _clean_category(c: Column | str = "category") -> Column:
    return F.lower(trim_whitespace(c))


def _top(df: DataFrame, order: list[Column], top: int) -> DataFrame:
    """The first ``top`` rows in ``order`` with their 1-based rank (a top-k report)."""
    best = df.orderBy(*order).limit(top)
    # The window sees only the ``top`` rows that survive the limit.
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


# ----------------------------------------------------------- current state

def current_reviews(spark: SparkSession, base_dir: str, buckets: int | None = None) -> DataFrame:
    """The current state of every review, written as a table bucketed by review_id.

    Bucketing by the key lets later joins and aggregations on review_id skip
    their shuffle. The table is returned as read back from storage.
    """
    cur = _current(spark, base_dir)
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = "revlens_current_reviews"
    path = fresh_path(spark, "tables", name)  # earlier results stay readable
    (cur.write.mode("overwrite").bucketBy(n, "review_id").sortBy("review_id")
        .option("path", path).saveAsTable(name))
    return spark.table(name)


def validate_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per (current review, problem); clean reviews are written for later jobs."""
    cur = _current(spark, base_dir, ["review_id", "product_id", "review_text", "rating"])
    products = read_table(spark, base_dir, "products", ["product_id"]).distinct() \
        .withColumn("_known", F.lit(True))
    checked = cur.join(products, "product_id", "left")
    problems = F.filter(F.array(
        F.when(F.col("review_text").isNull(), F.lit("null_text")),
        F.when(is_blank("review_text"), F.lit("blank_text")),
        F.when(F.col("rating").isNull(), F.lit("null_rating")),
        F.when(F.col("rating").isNotNull() & ~_valid(), F.lit("rating_out_of_range")),
        F.when(F.col("_known").isNull(), F.lit("unknown_product"))), lambda p: p.isNotNull())
    flagged = checked.select("review_id", "product_id", "review_text", "rating",
                             problems.alias("problems"))
    root = input_path(spark, base_dir, "validation")
    flagged = write_parquet(flagged, fresh_path(spark, "flagged-reviews"))
    publish(flagged.where(F.size("problems") == 0).drop("problems"), f"{root}/passed")
    quarantine = flagged.select("review_id", "product_id", F.explode("problems").alias("problem"))
    return spark.read.parquet(publish(quarantine, f"{root}/quarantine"))


def strip_symbols(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current review texts keeping only ASCII letters, digits and white space."""
    cur = _current(spark, base_dir, ["review_id", "review_text"])
    return cur.where(F.col("review_text").isNotNull()) \
              .select("review_id", strip_expr("review_text").alias("text"))


def shift_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Zero-based class labels: rating minus one, unchecked."""
    cur = _current(spark, base_dir, ["review_id", "rating"])
    return cur.select("review_id", "rating", (F.col("rating") - 1).cast("int").alias("label"))


# ------------------------------------------------------------ rating mix

def rating_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current reviews per rating value (null and out-of-range included) with shares."""
    counts = _current(spark, base_dir, ["review_id", "rating"]).groupBy("rating") \
        .agg(F.count(F.lit(1)).alias("n"))
    # The window runs over the handful of distinct rating values only.
    total = F.sum("n").over(Window.partitionBy())
    return counts.select("rating", "n", (F.col("n") / total).alias("share"))


def product_rating_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per product: current reviews, valid-rating count, mean and sample spread."""
    cur = _current(spark, base_dir, ["review_id", "product_id", "rating"])
    valid = F.when(_valid(), F.col("rating"))
    summary = cur.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count(valid).alias("n_rated"),
        F.avg(valid).alias("avg_rating"),
        F.stddev_samp(valid).alias("stddev_rating"),
        F.count_if(~_valid() | F.col("rating").isNull()).alias("n_invalid"))
    titles = read_table(spark, base_dir, "products", ["product_id", "title"])
    return summary.join(titles, "product_id", "left").select(
        "product_id", "title", "n_reviews", "n_rated", "avg_rating", "stddev_rating",
        F.col("n_invalid").cast("long"))


def category_rating_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per cleaned category: volume, distinct products, mean valid rating, share of fives."""
    cur = _current(spark, base_dir, ["review_id", "product_id", "rating"])
    cats = read_table(spark, base_dir, "products", ["product_id", "category"]) \
        .select("product_id", _clean_category().alias("category"))
    joined = cur.join(cats, "product_id", "left")
    # Distinct products per category in two levels: (category, product) first.
    per_product = joined.groupBy("category", "product_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(_valid()).alias("n_valid"),
        F.sum(F.when(_valid(), F.col("rating"))).alias("s"),
        F.count_if(F.col("rating") == 5).alias("n5"))
    return per_product.groupBy("category").agg(
        F.sum("n").cast("long").alias("n_reviews"),
        F.count(F.lit(1)).cast("long").alias("n_products"),
        F.try_divide(F.sum("s").cast("double"), F.sum("n_valid").cast("double")).alias("avg_rating"),
        F.try_divide(F.sum("n5").cast("double"), F.sum("n_valid").cast("double")).alias("share_5"))


def reviewer_activity_top(spark: SparkSession, base_dir: str, top: int = 100) -> DataFrame:
    """The ``top`` reviewers by current reviews, ties by smaller reviewer_id."""
    cur = _current(spark, base_dir, ["review_id", "reviewer_id", "product_id", "rating", "reviewed_at"]) \
        .where(F.col("reviewer_id").isNotNull())
    per_product = cur.groupBy("reviewer_id", "product_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(_valid()).alias("nv"),
        F.sum(F.when(_valid(), F.col("rating"))).alias("s"),
        F.min("reviewed_at").alias("first_at"), F.max("reviewed_at").alias("last_at"))
    stats = per_product.groupBy("reviewer_id").agg(
        F.sum("n").cast("long").alias("n_reviews"),
        F.count(F.lit(1)).cast("long").alias("n_products"),
        F.try_divide(F.sum("s").cast("double"), F.sum("nv").cast("double")).alias("avg_rating"),
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
    ranked = _top(stats, [F.col("n_reviews").desc(), F.col("reviewer_id").asc()], top)
    return ranked.select("rank", "reviewer_id", "n_reviews", "n_products", "avg_rating",
                         "first_at", "last_at")


def review_language_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current reviews per cleaned language tag and channel.

    Tags and channels are trimmed and lower-cased (``EN`` and ``en `` are
    one). For each pair: current reviews, labelled ones (text and rating),
    and the mean of ratings in 1..5.
    """
    cur = _current(spark, base_dir, ["review_id", "lang", "source", "review_text", "rating"])
    labelled = F.col("review_text").isNotNull() & F.col("rating").isNotNull()
    return (cur.groupBy(F.lower(trim_whitespace("lang")).alias("lang"),
                        F.lower(trim_whitespace("source")).alias("source"))
               .agg(F.count(F.lit(1)).alias("n_reviews"),
                    F.count_if(labelled).cast("long").alias("n_labelled"),
                    F.avg(F.when(_valid(), F.col("rating"))).alias("avg_rating")))


def reviewer_rating_bias(spark: SparkSession, base_dir: str, min_reviews: int = 5) -> DataFrame:
    """Reviewers who rate systematically above or below the products they review.

    Over current reviews with a rating in 1..5: each product's mean valid
    rating, then per reviewer with at least ``min_reviews`` such reviews
    the mean of (own rating - product mean) and the mean own rating.
    Product means are one row per product; the join back to the reviews
    is broadcast while that table is small and skew-split by AQE otherwise,
    so the hot product does not make a hot task.
    """
    cur = _current(spark, base_dir, ["review_id", "product_id", "reviewer_id", "rating"]) \
        .where(_valid())
    means = cur.groupBy("product_id").agg(F.avg("rating").alias("product_mean"))
    rated = cur.where(F.col("reviewer_id").isNotNull()).join(means, "product_id")
    return (rated.groupBy("reviewer_id")
                 .agg(F.count(F.lit(1)).alias("n_reviews"),
                      F.avg("rating").alias("avg_rating"),
                      F.avg(F.col("rating") - F.col("product_mean")).alias("avg_bias"))
                 .where(F.col("n_reviews") >= min_reviews))


# ------------------------------------------------------------- the feed

def _deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per distinct delivery (review_id, version) with its copy count.

    Rows equal in (review_id, version) are identical, so this collapses
    re-deliveries without comparing whole rows.
    """
    feed = _feed(spark, base_dir, ["review_id", "version", "reviewed_at", "loaded_at"])
    return feed.groupBy("review_id", "version").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("loaded_at").alias("loaded_at"),
        F.min("reviewed_at").alias("reviewed_at"))


def daily_load_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per load day: rows, re-deliveries, new reviews and edits."""
    d = _deliveries(spark, base_dir).withColumn("day", utc_date("loaded_at"))
    return d.groupBy("day").agg(
        F.sum("copies").cast("long").alias("n_rows"),
        F.sum(F.col("copies") - 1).cast("long").alias("n_redelivered"),
        F.count_if(F.col("version") == 1).cast("long").alias("n_new"),
        F.count_if(F.col("version") > 1).cast("long").alias("n_edits"))


def late_arrival_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month written: first versions, how many arrived over a day late, and how late."""
    d = _deliveries(spark, base_dir).where(F.col("version") == 1)
    delay = F.col("loaded_at").cast("double") - F.col("reviewed_at").cast("double")
    late = delay > 24 * 3600
    return (d.withColumn("month", utc_month("reviewed_at"))
             .groupBy("month").agg(
                 F.count(F.lit(1)).alias("n"),
                 F.count_if(late).cast("long").alias("n_late"),
                 (F.max(delay) / 3600.0).alias("max_delay_hours"))
             .withColumn("share_late", F.col("n_late") / F.col("n")))


def approx_distinct_reviewers(spark: SparkSession, base_dir: str, rsd: float = 0.01,
                              exact_below: int = 200) -> DataFrame:
    """Distinct reviewers per product: a HyperLogLog++ sketch, exact for small products.

    The sketch (relative standard deviation ``rsd``) is one pass with
    partial aggregation, whatever the size of the hot product. Products whose
    estimate is under ``exact_below`` are recounted exactly with a two-level
    aggregation restricted to them, so small counts carry no sketch error.
    """
    rows = _feed(spark, base_dir, ["product_id", "reviewer_id"]).where(F.col("reviewer_id").isNotNull())
    sketch = rows.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("reviewer_id", rsd).alias("estimate"))
    small = sketch.where(F.col("estimate") < exact_below).select("product_id")
    exact = (rows.join(small, "product_id", "left_semi")
                 .groupBy("product_id", "reviewer_id").agg(F.lit(1).alias("_one"))
                 .groupBy("product_id").agg(F.count(F.lit(1)).alias("exact")))
    return (sketch.join(exact, "product_id", "left")
                  .select("product_id", F.col("n_rows").cast("long"),
                          F.coalesce("exact", "estimate").cast("long").alias("approx_reviewers")))


def approx_length_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile text length (code points) per rating."""
    cur = _current(spark, base_dir, ["review_id", "review_text", "rating"]) \
        .where(F.col("review_text").isNotNull())
    q = F.percentile_approx(code_points("review_text"), [0.5, 0.9, 0.99], accuracy)
    return (cur.groupBy("rating").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
               .select("rating", "n", F.col("q")[0].cast("long").alias("p50"),
                       F.col("q")[1].cast("long").alias("p90"), F.col("q")[2].cast("long").alias("p99")))


# ------------------------------------------------------------- text views

def text_cleaning_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """What cleaning does to current texts, in one aggregation."""
    cur = _current(spark, base_dir, ["review_id", "review_text"])
    t = F.col("review_text")
    stripped = strip_expr(t)
    has = t.isNotNull()
    return cur.agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count_if(~has).alias("n_null_text"),
        F.count_if(has & has_non_ascii(t)).alias("n_non_ascii"),
        F.count_if(has & (stripped != t)).alias("n_changed_by_strip"),
        F.count_if(has & is_blank(stripped)).alias("n_empty_after_strip"),
        F.count_if(has & (F.size(terms(F.lower(t))) == 0)).alias("n_no_terms"))


def exact_duplicate_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """Texts shared by several current reviews, ignoring case and white-space differences."""
    cur = _current(spark, base_dir, ["review_id", "product_id", "review_text"]) \
        .where(F.col("review_text").isNotNull())
    keyed = cur.select("review_id", "product_id",
                       collapse_whitespace(F.lower("review_text")).alias("norm_text")) \
        .where(F.length("norm_text") > 0)
    per_product = keyed.groupBy("norm_text", "product_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("review_id").alias("first_id"))
    return (per_product.groupBy("norm_text").agg(
                F.sum("n").cast("long").alias("n_reviews"),
                F.count(F.lit(1)).cast("long").alias("n_products"),
                F.min("first_id").alias("first_review_id"))
            .where(F.col("n_reviews") >= 2))


def near_duplicate_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of current reviews whose 5-word shingle sets have Jaccard >= 0.7."""
    cur = _current(spark, base_dir, ["review_id", "review_text"]).where(F.col("review_text").isNotNull())
    return near_duplicate_pairs(cur)


# ------------------------------------------------------------ term views

def _labelled(spark: SparkSession, base_dir: str, extra: list[str] | None = None) -> DataFrame:
    return labelled_reviews(_current(spark, base_dir, ["review_id", "review_text", "rating", *(extra or [])]))


def review_length_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per rating: reviews, mean and max length in code points, mean term count."""
    docs = _labelled(spark, base_dir)
    n_terms = F.size(terms(normalize_text("review_text")))
    return (docs.select("rating", code_points("review_text").alias("chars"), n_terms.alias("nt"))
                .groupBy("rating").agg(
                    F.count(F.lit(1)).alias("n"), F.avg("chars").alias("avg_chars"),
                    F.max("chars").cast("long").alias("max_chars"), F.avg("nt").alias("avg_terms"),
                    F.count_if(F.col("nt") == 0).cast("long").alias("n_no_terms")))


def top_terms_by_rating(spark: SparkSession, base_dir: str, top: int = 20) -> DataFrame:
    """The ``top`` terms by occurrences for each rating, ties by term.

    The rank filter lets Spark keep only the best rows per rating in each
    task before the shuffle (window group limit), so no task sorts a whole
    rating's vocabulary.
    """
    counts = term_counts(_labelled(spark, base_dir), extra=["rating"])
    per = counts.groupBy("rating", "term").agg(F.sum("count").cast("long").alias("occurrences"),
                                               F.count(F.lit(1)).cast("long").alias("reviews"))
    w = Window.partitionBy("rating").orderBy(F.col("occurrences").desc(), F.col("term").asc())
    return (per.withColumn("rank", F.row_number().over(w).cast("int"))
               .where(F.col("rank") <= top)
               .select("rating", "rank", "term", "occurrences", "reviews"))


def vocabulary_growth_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month: reviews, distinct terms, terms first seen that month, running vocabulary."""
    docs = _labelled(spark, base_dir, ["reviewed_at"]).withColumn(
        "month", utc_month("reviewed_at"))
    term_months = (term_counts(docs, extra=["month"])
                   .groupBy("term", "month").agg(F.lit(1).alias("_one")))
    first = term_months.groupBy("term").agg(F.min("month").alias("first_month"))
    per_month = term_months.groupBy("month").agg(F.count(F.lit(1)).cast("long").alias("n_terms"))
    new = first.groupBy(F.col("first_month").alias("month")).agg(
        F.count(F.lit(1)).cast("long").alias("n_new_terms"))
    reviews = docs.groupBy("month").agg(F.count(F.lit(1)).cast("long").alias("n_reviews"))
    out = (reviews.join(per_month, "month", "left").join(new, "month", "left")
                  .fillna(0, ["n_terms", "n_new_terms"]))
    # The running total spans months only (a few dozen rows).
    run = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return out.select("month", "n_reviews", "n_terms", "n_new_terms",
                      F.sum("n_new_terms").over(run).cast("long").alias("cumulative_terms"))


def hot_product_term_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per product: labelled reviews, distinct terms, term occurrences, cleaned category."""
    docs = _labelled(spark, base_dir, ["product_id"])
    counts = term_counts(docs, extra=["product_id"])
    per_term = counts.groupBy("product_id", "term").agg(F.sum("count").alias("occ"))
    terms_stats = per_term.groupBy("product_id").agg(
        F.count(F.lit(1)).cast("long").alias("n_terms"), F.sum("occ").cast("long").alias("total_terms"))
    reviews = docs.groupBy("product_id").agg(F.count(F.lit(1)).cast("long").alias("n_reviews"))
    cats = read_table(spark, base_dir, "products", ["product_id", "category"]) \
        .select("product_id", _clean_category().alias("category"))
    return (reviews.join(terms_stats, "product_id", "left").join(cats, "product_id", "left")
                   .select("product_id", "category", "n_reviews",
                           F.coalesce("n_terms", F.lit(0)).cast("long").alias("n_terms"),
                           F.coalesce("total_terms", F.lit(0)).cast("long").alias("total_terms")))
