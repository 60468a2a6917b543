"""Sequence-model data jobs: tokens, examples, batches and batch inference.

Functions take ``(spark, base_dir)``; the tokenizer is the installed
50,257-id byte-level BPE file unless another path is given.
Batches are written partitioned by split and epoch, with the split
assignment beside them, under the session storage root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.text import code_points
from revlens.operators import batching, inference, tokens
from revlens.operators.metrics import correct_expr, rss_expr
from revlens.operators.sampling import split_train_test as seeded_split
from revlens.plans.files import drop_missing_reviews
from revlens.plans.rating import SEED, TEST_SIZE, backtest_scores, input_fingerprint, reviews, split_reviews
from revlens.session import fresh_path, input_path, job_path
from revlens.sources.tables import current_version, publish, read_table, write_parquet

BATCH_SIZE = 32
EPOCHS = 10


def _encoded_reviews(spark: SparkSession, base_dir: str, tokenizer_path: str | None = None,
                     extra: list[str] | None = None) -> DataFrame:
    cur = reviews(spark, base_dir, ["review_id", "review_text", *(extra or [])])
    return tokens.tokenize(cur, "review_text", tokenizer_path, keep=["review_id", *(extra or [])])


def tokenize_corpus(spark: SparkSession, base_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Token ids and an all-ones mask for every current review with text."""
    return _encoded_reviews(spark, base_dir, tokenizer_path)


def detokenize_corpus(spark: SparkSession, base_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Current reviews decoded back from their token ids (lossless)."""
    enc = _encoded_reviews(spark, base_dir, tokenizer_path)
    return enc.select("review_id", tokens.decode(spark, F.col("input_ids"), tokenizer_path).alias("text"))


def token_length_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per rating: reviews, total and longest token count, over-limit and empty reviews."""
    enc = _encoded_reviews(spark, base_dir, extra=["rating"])
    n = F.col("n_tokens")
    return enc.groupBy("rating").agg(
        F.count(F.lit(1)).alias("n"), F.sum(n).cast("long").alias("total_tokens"),
        F.max(n).cast("int").alias("max_tokens"),
        F.count_if(n > tokens.MAX_POSITIONS).cast("long").alias("n_over_limit"),
        F.count_if(n == 0).cast("long").alias("n_empty"))


def sequences_over_limit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current reviews longer than the model's 5,000 positions."""
    cur = reviews(spark, base_dir, ["review_id", "product_id", "review_text"])
    enc = tokens.tokenize(cur, "review_text", keep=["review_id", "product_id", "review_text"])
    return (enc.where(F.col("n_tokens") > tokens.MAX_POSITIONS)
               .select("review_id", "product_id", "n_tokens",
                       code_points("review_text").alias("n_chars")))


def review_length_outliers(spark: SparkSession, base_dir: str, factor: float = 5.0) -> DataFrame:
    """Current reviews more than ``factor`` times as long as their product's median review.

    Length is measured in code points and in tokens; either is enough.
    Medians are exact and include the review itself: tasks count equal
    lengths before the shuffle, so a product with very many reviews sends
    only its distinct lengths.
    """
    cur = reviews(spark, base_dir, ["review_id", "product_id", "review_text"]) \
        .withColumn("n_chars", code_points("review_text").cast("long"))
    sized = tokens.tokenize(cur, "review_text", keep=["review_id", "product_id", "n_chars"])
    # written once: both the medians and the comparison read the lengths
    sized = write_parquet(sized.drop("input_ids", "attention_mask"), fresh_path(spark, "review-lengths"))
    medians = sized.groupBy("product_id").agg(F.median("n_chars").alias("median_chars"),
                                              F.median("n_tokens").alias("median_tokens"))
    return (sized.join(medians, "product_id")
                 .where((F.col("n_chars") > factor * F.col("median_chars"))
                        | (F.col("n_tokens") > factor * F.col("median_tokens")))
                 .select("review_id", "product_id", "n_chars", "n_tokens", "median_chars", "median_tokens"))


def token_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences and containing reviews of every token id."""
    # in order, equal ids of a review are neighbours, so tasks count reviews before the shuffle
    ids = _encoded_reviews(spark, base_dir).select(F.array_sort("input_ids").alias("ids"))
    marked = F.transform("ids", lambda token, i: F.struct(
        token.alias("token_id"), (~token.eqNullSafe(F.get("ids", i - 1))).alias("is_first")))
    return ids.select(F.inline(marked)).groupBy("token_id").agg(
        F.count(F.lit(1)).alias("occurrences"), F.count_if("is_first").alias("reviews"))


def token_vocabulary_usage(spark: SparkSession, base_dir: str,
                           tokenizer_path: str | None = None) -> DataFrame:
    """Every id of the tokenizer's vocabulary with how often current reviews use it.

    The vocabulary (50,257 ids) is a fixed, model-sized table; it is joined
    to the corpus counts, so unused ids show 0 and can be pruned from an
    embedding table.
    """
    vocab = tokens.vocabulary(spark, tokenizer_path)
    used = token_frequency(spark, base_dir)
    return (vocab.join(F.broadcast(used), "token_id", "left")
                 .select("token_id", "token",
                         F.coalesce("occurrences", F.lit(0)).cast("long").alias("occurrences"),
                         F.coalesce("reviews", F.lit(0)).cast("long").alias("reviews")))


# --------------------------------------------------------------- examples

def _examples(spark: SparkSession, base_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Labelled reviews, split, tokenized and numbered per split.

    Written once per input state and tokenizer, then shared by the example,
    batch and training-data jobs.
    """
    tag = input_fingerprint(spark, base_dir, ["product_reviews"], "examples", TEST_SIZE, SEED,
                       tokenizer_path or tokens.default_tokenizer_path())
    path = job_path(spark, "examples", tag)
    done = current_version(spark, path)
    if done:
        return spark.read.parquet(done)
    split = split_reviews(spark, base_dir)
    enc = tokens.tokenize(split, "review_text", tokenizer_path, keep=["review_id", "split", "rating"])
    # written once: numbering reads the keys before it reads the rows
    enc = write_parquet(enc, fresh_path(spark, "encoded-reviews"))
    ex = batching.build_examples(enc.withColumnRenamed("rating", "label"), ["review_id"])
    return spark.read.parquet(publish(
        ex.select("review_id", "split", "pos", "input_ids", "attention_mask", "label"), path))


def build_examples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Examples with their split and 0-based position in review_id order."""
    return _examples(spark, base_dir)


def take_examples(spark: SparkSession, base_dir: str, step: int = 10) -> DataFrame:
    """Train examples at positions 0, step, 2*step, ... up to the train count plus step - 1."""
    ex = _examples(spark, base_dir).where(F.col("split") == "train")
    n_train = ex.count()
    positions = spark.range(0, n_train + step, step).withColumnRenamed("id", "pos")
    return batching.take_examples(ex, positions).select(
        "review_id", "pos", "input_ids", "attention_mask", "label")


def assign_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Epoch, batch and slot of every example (train reshuffled per epoch, test in order)."""
    ex = _examples(spark, base_dir)
    return batching.assign_batches(ex, ["review_id"], BATCH_SIZE, EPOCHS, SEED)


def collate_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Padded id, mask and label arrays for every batch."""
    ex = _examples(spark, base_dir)
    assigned = batching.assign_batches(ex, ["review_id"], BATCH_SIZE, EPOCHS, SEED)
    return batching.collate_batches(assigned, ex, ["review_id"])


def _write_batches(spark: SparkSession, base_dir: str, name: str, batches: DataFrame, split: DataFrame) -> DataFrame:
    def write(df: DataFrame, folder: str) -> None:
        split.write.parquet(f"{folder}/split")
        # a task keeps a file open for each split and epoch, so the padded batches need no sort
        writers = "spark.sql.maxConcurrentOutputFileWriters"
        before = spark.conf.get(writers)
        spark.conf.set(writers, str(EPOCHS + 1))
        try:
            df.write.partitionBy("split", "epoch").option("compression", "zstd").parquet(f"{folder}/batches")
        finally:
            spark.conf.set(writers, before)

    folder = publish(batches, input_path(spark, base_dir, "batches", name), write)
    return spark.read.parquet(f"{folder}/batches") \
        .select("split", F.col("epoch").cast("int"), "batch_id", "input_ids", "attention_mask", "labels")


def prepare_training_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole data job: current rated reviews to shuffled, padded train and test batches."""
    ex = _examples(spark, base_dir)
    assigned = batching.assign_batches(ex, ["review_id"], BATCH_SIZE, EPOCHS, SEED)
    batches = batching.collate_batches(assigned, ex, ["review_id"])
    return _write_batches(spark, base_dir, "reviews", batches, ex.select("review_id", "split"))


def csv_training_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same data job on exported CSV files, records keyed by (file_id, record_no)."""
    keys = ["file_id", "record_no"]
    kept = drop_missing_reviews(spark, base_dir)
    keyed = kept.withColumn("_key", F.concat_ws(":", "file_id", "record_no"))
    split = seeded_split(keyed, key="_key", test_size=TEST_SIZE, seed=SEED).drop("_key")
    enc = tokens.tokenize(split, "product_review", keep=[*keys, "split", "ratings"])
    enc = write_parquet(enc, fresh_path(spark, "encoded-csv"))
    ex = batching.build_examples(enc.withColumnRenamed("ratings", "label"), keys)
    ex = write_parquet(ex, fresh_path(spark, "csv-examples"))
    assigned = batching.assign_batches(ex, keys, BATCH_SIZE, EPOCHS, SEED)
    batches = batching.collate_batches(assigned, ex, keys)
    return _write_batches(spark, base_dir, "csv", batches, ex.select(*keys, "split"))


# -------------------------------------------------------------- inference

def _weights(spark: SparkSession, base_dir: str):
    return inference.load_weights(read_table(spark, base_dir, "model_weights"))


def encode_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encoder output vectors for every token of every current review."""
    enc = _encoded_reviews(spark, base_dir)
    return inference.encode_sequences(enc, _weights(spark, base_dir))


def score_sequence_pairs(spark: SparkSession, base_dir: str, top_k: int = 5) -> DataFrame:
    """Top-k logits at each target position for (review tokens, rating) pairs.

    The source is the review's token ids; the target is the one-token
    sequence holding the review's star rating, as the training draft pairs
    reviews with their labels.
    """
    enc = _encoded_reviews(spark, base_dir, extra=["rating"]).where(F.col("rating").isNotNull())
    pairs = enc.select("review_id", F.col("input_ids").alias("src"),
                       F.array(F.col("rating").cast("int")).alias("tgt"))
    return inference.score_sequence_pairs(pairs, _weights(spark, base_dir), top_k=top_k)


def score_candidate_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each current review, how the sequence model divides its favour among one to five stars.

    Each review is encoded once; the encoder output is published as a table,
    and all five ratings are decoded from there. Reviews without tokens, or
    with more than the model has positions, keep their rows with a null share.
    """
    enc = write_parquet(_encoded_reviews(spark, base_dir).select("review_id", "input_ids", "n_tokens"),
                        fresh_path(spark, "review-tokens"))
    weights = _weights(spark, base_dir)
    readable = enc.where(F.col("n_tokens").between(1, tokens.MAX_POSITIONS))
    stored = publish(inference.encode_sequences(readable, weights), input_path(spark, base_dir, "encoded_reviews"))
    shares = inference.score_candidates(spark.read.parquet(stored), weights, [1, 2, 3, 4, 5]) \
        .withColumnRenamed("candidate", "rating")
    rows = enc.select("review_id", F.explode(F.sequence(F.lit(1), F.lit(5))).alias("rating"))
    return rows.join(shares, ["review_id", "rating"], "left")


def compare_rating_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """Error of the linear and of the sequence model on the same later reviews, per quarter.

    The linear model is fitted on all reviews before the quarter. The
    sequence model is used as supplied and predicts the mean of its shares
    for one to five stars. Reviews that it can't read count for neither.
    """
    sequence = score_candidate_ratings(spark, base_dir).where(F.col("share").isNotNull()) \
        .groupBy("review_id").agg(F.sum(F.col("rating") * F.col("share")).alias("sequence"))
    sequence = write_parquet(sequence, fresh_path(spark, "sequence-scores"))
    report = spark.createDataFrame([], "quarter date, model string, n long, rss double, accuracy double")
    for _, rows in backtest_scores(spark, base_dir):
        both = rows.withColumnRenamed("score", "linear").join(sequence, "review_id", "left")
        linear = F.when(F.col("sequence").isNotNull(), F.col("linear"))
        each = both.select("quarter", "label", F.explode(F.create_map(
            F.lit("linear"), linear, F.lit("sequence"), F.col("sequence"))).alias("model", "score"))
        n = F.count("score")
        part = each.groupBy("quarter", "model").agg(
            n.alias("n"), rss_expr().alias("rss"),
            F.try_divide(correct_expr().cast("double"), n.cast("double")).alias("accuracy"))
        report = report.unionByName(write_parquet(part, fresh_path(spark, "model-comparison")))
    return report


def prune_sequence_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sequence model without the token ids that no current review uses.

    Ratings and the padding token stay too. The smaller model gives the same
    scores once ids are renumbered; it is written with a table of old and
    new ids beside it.
    """
    used = _encoded_reviews(spark, base_dir).select(F.explode("input_ids").alias("id")).distinct()
    always = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 5, tokens.END_OF_TEXT)], "id int")
    # no more ids than the tokenizer has
    ids = used.unionByName(always).agg(F.array_sort(F.collect_set("id")).alias("kept")) \
        .select(F.posexplode("kept").alias("new_id", "old_id"))

    def write(df: DataFrame, folder: str) -> None:
        kept = write_parquet(df, f"{folder}/token_ids").orderBy("new_id").toPandas().old_id.tolist()
        inference.keep_tokens(read_table(spark, base_dir, "model_weights"), kept).write.parquet(f"{folder}/weights")

    return spark.read.parquet(f"{publish(ids, input_path(spark, base_dir, 'pruned_model'), write)}/weights")
