"""Jobs over landed files: rated-text lines and exported review CSV files.

Each function takes ``(spark, base_dir)`` where ``base_dir`` holds the
``rated_lines`` and ``review_csv_files`` tables (one row per raw line, one
row per whole CSV file). Written outputs go under the session storage root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.text import strip_symbols
from revlens.operators.current import current_reviews
from revlens.session import fresh_path, input_path
from revlens.sources import rated_lines as lines_src
from revlens.sources import review_csv as csv_src
from revlens.sources.tables import publish, read_table, write_parquet

CLEAN_SCHEMA = "Product_Review string, Ratings int"


# ------------------------------------------------------------ rated lines

def read_rated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Well-formed rated lines as ``(line_id, text, rating)``.

    Malformed lines are written to the quarantine table with their reason.
    """
    quarantine_rated_lines(spark, base_dir)
    return lines_src.read_rated_lines(read_table(spark, base_dir, "rated_lines"))


def quarantine_rated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Malformed rated lines with their reason, written to their own table."""
    bad = lines_src.quarantine_rated_lines(read_table(spark, base_dir, "rated_lines"))
    return spark.read.parquet(publish(bad, input_path(spark, base_dir, "quarantine", "rated_lines")))


# ---------------------------------------------------------------- CSV files

def _files(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "review_csv_files", ["file_id", "file_name", "content"])


def read_review_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed records of every exported CSV file, markers turned into nulls."""
    return csv_src.read_review_csv(_files(spark, base_dir))


def select_review_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Only text and rating of every record; fails naming a file that lacks either column."""
    files = _files(spark, base_dir)
    csv_src.require_columns(files, ["Product_Review", "Ratings"])
    return csv_src.read_review_csv(files).select("file_id", "record_no", "product_review", "ratings")


def drop_missing_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records whose text and rating are both present; other columns may be missing."""
    return select_review_columns(spark, base_dir).where(
        F.col("product_review").isNotNull() & F.col("ratings").isNotNull())


def cleaned_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """Symbol-free text and zero-based ratings of every complete record."""
    kept = drop_missing_reviews(spark, base_dir)
    return kept.select("file_id", "record_no",
                       strip_symbols("product_review").alias("product_review"),
                       (F.col("ratings") - 1).cast("int").alias("ratings"))


def export_clean_csv(cleaned: DataFrame, path: str) -> str:
    """Publish ``Product_Review,Ratings`` as a CSV folder; returns the folder of this version."""
    body = cleaned.select(F.col("product_review").alias("Product_Review"),
                          F.col("ratings").alias("Ratings"))
    return publish(body, path, csv_src.write_review_csv)


def preprocess_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean the exported CSV files into a two-column CSV; returns the cleaned records."""
    cleaned = cleaned_reviews(spark, base_dir)
    export_clean_csv(cleaned, input_path(spark, base_dir, "exports", "preprocessed_reviews"))
    return cleaned


def review_csv_roundtrip_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the cleaned records, read them back and count what does not match.

    The written file has no key, so records are compared as a multiset of
    (text, rating) pairs with null-safe equality.
    """
    cleaned = cleaned_reviews(spark, base_dir)
    path = input_path(spark, base_dir, "exports", "roundtrip_check")
    back = csv_src.read_written_csv(spark, export_clean_csv(cleaned, path), CLEAN_SCHEMA)
    written = cleaned.groupBy(F.col("product_review").alias("t"), F.col("ratings").alias("r")) \
        .agg(F.count(F.lit(1)).alias("nw"))
    read = back.groupBy(F.col("Product_Review").alias("t"), F.col("Ratings").alias("r")) \
        .agg(F.count(F.lit(1)).alias("nr"))
    cond = written["t"].eqNullSafe(read["t"]) & written["r"].eqNullSafe(read["r"])
    joined = written.join(read, cond, "full_outer")
    nw = F.coalesce(F.col("nw"), F.lit(0))
    nr = F.coalesce(F.col("nr"), F.lit(0))
    return joined.agg(F.sum(nw).cast("long").alias("n_written"),
                      F.sum(nr).cast("long").alias("n_read"),
                      F.sum(F.greatest(nw - nr, F.lit(0))).cast("long").alias("n_mismatch")) \
                 .select(F.coalesce("n_written", F.lit(0)).alias("n_written"),
                         F.coalesce("n_read", F.lit(0)).alias("n_read"),
                         F.coalesce("n_mismatch", F.lit(0)).alias("n_mismatch"))


def csv_missing_marker_census(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each column holds the empty field or each missing marker."""
    cells = csv_src.read_cells(_files(spark, base_dir))
    return (cells.where(csv_src.is_missing(F.col("raw")))
                 .groupBy("column_name", F.col("raw").alias("marker"))
                 .agg(F.count(F.lit(1)).alias("n")))


def csv_schema_inference(spark: SparkSession, base_dir: str) -> DataFrame:
    """One inferred type per column over all files, after markers become null."""
    return csv_src.infer_types(_files(spark, base_dir))


def import_csv_with_inferred_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records of all exported files with every column they have, published as a typed table."""
    records = csv_src.read_inferred_csv(_files(spark, base_dir))
    return spark.read.parquet(publish(records, input_path(spark, base_dir, "imports", "inferred_csv")))


def import_rated_lines(spark: SparkSession, path: str, target: str) -> DataFrame:
    """Load one file of rated lines into tables under ``target``: ``line_no``, ``text``, ``rating``, ``reason``.

    Well-formed lines go to ``lines`` and malformed ones, with the reason,
    to ``quarantine``; both become current together. The result holds all.
    """
    parsed = lines_src.parse_lines(lines_src.number_lines(spark, path))

    def write(df: DataFrame, folder: str) -> None:
        staged = write_parquet(df, fresh_path(spark, "numbered-lines"))
        staged.where("reason is null").drop("reason").write.parquet(f"{folder}/lines")
        staged.where("reason is not null").select("line_no", "reason").write.parquet(f"{folder}/quarantine")

    folder = publish(parsed.select("line_no", "text", "rating", "reason"), target, write)
    return spark.read.parquet(f"{folder}/lines").unionByName(
        spark.read.parquet(f"{folder}/quarantine"), allowMissingColumns=True)


# -------------------------------------------------------------- exporting

def write_review_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export current reviews as CSV and return the export read back.

    Padded, multi-line and empty texts survive the trip; null stays null and
    is written differently from the empty string.
    """
    cur = current_reviews(read_table(spark, base_dir, "product_reviews"),
                          ["review_id", "review_text", "rating"])
    body = cur.select(F.col("review_id").alias("Review_Id"),
                      F.col("review_text").alias("Product_Review"),
                      F.col("rating").alias("Ratings"))
    path = input_path(spark, base_dir, "exports", "current_reviews_csv")
    back = csv_src.read_written_csv(spark, publish(body, path, csv_src.write_review_csv), "Review_Id long, Product_Review string, Ratings int")
    return back.select(F.col("Review_Id").alias("review_id"),
                       F.col("Product_Review").alias("product_review"),
                       F.col("Ratings").alias("ratings"))
