"""Rating-model jobs over the review table.

Each public function takes ``(spark, base_dir)``: ``base_dir`` is a folder of
Parquet tables holding ``product_reviews`` (and ``products`` where noted).
Intermediate tables (vocabulary, split assignment, models, reports) are
written under the session's storage root, which is the cluster's shared
checkpoint folder.

Labelled reviews are current reviews (latest version per review_id) with
both text and rating. TF-IDF follows the classic vectorizer defaults; the
split is exact and seeded; the model is the iterate after 1000 full-batch
gradient steps at learning rate 0.01 from zero.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.functions.text import collapse_whitespace, normalize_text as normalize_expr
from revlens.functions.utc import utc_month
from revlens.operators.current import current_reviews, labelled_reviews
from revlens.operators.features import (assemble_features as assemble, fit_vocabulary as fit_vocab,
                                        term_counts as count_terms, tfidf_weights as weigh)
from revlens.operators.history import rating_history
from revlens.operators.metrics import evaluate_by
from revlens.operators.blocked import BlockedWeights
from revlens.operators.regression import (Track, fits_broadcast, gradient_descent, model_frame, predict_stars,
                                          score_features)
from revlens.operators.sampling import assign_folds, split_groups, split_train_test as seeded_split
from revlens.session import fresh_path, input_path, job_path
from revlens.sources.tables import (current_version, make_current, new_version, path_exists, publish, read_table,
                                    write_parquet)

LEARNING_RATE = 0.01
EPOCHS = 1000
TEST_SIZE = 0.2
SEED = 42
#: Changes with the layout of the tables kept for later jobs, so that old ones are not read.
TABLE_FORMAT = "4"


# ------------------------------------------------------------------ corpus

def reviews(spark: SparkSession, base_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Current reviews of ``product_reviews`` (optionally only some columns)."""
    return current_reviews(read_table(spark, base_dir, "product_reviews"), columns)


def labelled(spark: SparkSession, base_dir: str, extra: list[str] | None = None) -> DataFrame:
    cols = ["review_id", "review_text", "rating", *(extra or [])]
    return labelled_reviews(reviews(spark, base_dir, cols))


def input_fingerprint(spark: SparkSession, base_dir: str, tables: list[str], *params) -> str:
    """Identity of an input state: table files (size, mtime) plus parameters."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = [TABLE_FORMAT, base_dir, *map(str, params)]
    for name in tables:
        path = jvm.org.apache.hadoop.fs.Path(f"{base_dir.rstrip('/')}/{name}.parquet")
        fs = path.getFileSystem(conf)
        for status in fs.listStatus(path):
            parts.append(f"{status.getPath()}:{status.getLen()}:{status.getModificationTime()}")
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]


@dataclass
class Corpus:
    """Labelled reviews with their TF-IDF features, written once per input state."""
    docs: DataFrame        # review_id, review_text, rating, (split)
    counts: DataFrame      # review_id, term, count
    vocab: DataFrame       # term, term_index, df, idf
    weights: DataFrame     # review_id, term, term_index, weight
    features: DataFrame    # review_id, idx, val, label, dim, (split)
    n: int
    dim: int
    root: str


def build_corpus(spark: SparkSession, docs: DataFrame, root: str, key: str = "review_id",
                 text: str = "review_text", label: str = "rating", split: bool = True,
                 vocab_rows: str | None = None, stored: str | None = None) -> Corpus:
    """Normalize, count terms, fit the vocabulary, weight and assemble.

    With ``split`` the seeded 80/20 split is assigned and written. With
    ``vocab_rows='train'`` the vocabulary and IDF come from training rows
    only and unseen terms are dropped before normalizing. ``stored`` names
    the folder that ``docs`` were read from if they have their split already.
    Each stage is written under ``root`` and read back, so the reports and
    the training loop start from files, not from a long lineage.
    """
    done = current_version(spark, root)
    if done:
        return _read_corpus(spark, done, key)
    root = new_version(root)  # two applications may build the same corpus at once
    n = docs.count()
    if stored is None:
        docs = docs.select(key, text, label)
        if split:
            docs = seeded_split(docs, key=key, test_size=TEST_SIZE, seed=SEED, n=n)
        stored = f"{root}/docs"
        docs = write_parquet(docs, stored)
    counts = write_parquet(count_terms(docs, key=key, text=text), f"{root}/counts")
    if vocab_rows == "train":
        train = docs.where(F.col("split") == "train")
        n_fit = train.count()
        fit_counts = counts.join(train.select(key), key, "left_semi")
    else:
        n_fit, fit_counts = n, counts
    vocab = write_parquet(fit_vocab(fit_counts, n_fit), f"{root}/vocab")
    size = vocab.count()
    if size == 0:
        raise ValueError("empty vocabulary: no document has a term of two or more characters")
    weights = write_parquet(weigh(counts, vocab, key), f"{root}/weights")
    extra = ["split"] if split else []
    features = assemble(docs, weights, size + 1, key=key, label=label, extra=extra)
    write_parquet(features, f"{root}/features")
    spark.createDataFrame([(n, size + 1, stored)], "n long, dim int, docs string").write.parquet(f"{root}/meta")
    make_current(spark, root)
    return _read_corpus(spark, root, key)


def _read_corpus(spark: SparkSession, root: str, key: str) -> Corpus:
    meta = spark.read.parquet(f"{root}/meta").first()
    return Corpus(docs=spark.read.parquet(meta["docs"]),
                  counts=spark.read.parquet(f"{root}/counts"),
                  vocab=spark.read.parquet(f"{root}/vocab"),
                  weights=spark.read.parquet(f"{root}/weights"),
                  features=spark.read.parquet(f"{root}/features"),
                  n=int(meta["n"]), dim=int(meta["dim"]), root=root)


def stored_split(spark: SparkSession, base_dir: str) -> str:
    """The folder of the labelled reviews with their seeded 80/20 split, written once per input state."""
    tag = input_fingerprint(spark, base_dir, ["product_reviews"], "split", TEST_SIZE, SEED)
    root = job_path(spark, "split_reviews", tag)
    return current_version(spark, root) or publish(
        seeded_split(labelled(spark, base_dir), test_size=TEST_SIZE, seed=SEED), root)


def split_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """``review_id``, ``review_text``, ``rating`` and ``split`` of every labelled review."""
    return spark.read.parquet(stored_split(spark, base_dir))


def review_corpus(spark: SparkSession, base_dir: str, vocab_rows: str | None = None) -> Corpus:
    """The labelled-review corpus of ``base_dir``, built once per application."""
    tag = input_fingerprint(spark, base_dir, ["product_reviews"], "reviews", TEST_SIZE, SEED, vocab_rows)
    root = job_path(spark, "corpus", tag)
    stored = stored_split(spark, base_dir)
    return build_corpus(spark, spark.read.parquet(stored), root, vocab_rows=vocab_rows, stored=stored)


def fit_tracks(corpus: Corpus, tracks: list[Track], tag: str,
               epochs: int = EPOCHS) -> np.ndarray | BlockedWeights:
    """Fit (or reuse) the weights of ``tracks`` on ``corpus``; ``[dim, k]``.

    Models too wide for the driver are tables of blocks, with the same values.
    """
    spark = corpus.features.sparkSession
    root = f"{corpus.root}/models/{tag}"
    names = [t.name for t in tracks]
    done = current_version(spark, root)
    if done and not fits_broadcast(corpus.dim, len(tracks)):
        return BlockedWeights(spark.read.parquet(done), tuple(f"w{j}" for j in range(len(tracks))))
    if done:
        table = spark.read.parquet(done).toArrow()
        order = np.argsort(table.column("feature_index").to_numpy())
        return np.column_stack([table.column(n).to_numpy()[order] for n in names])
    weights = gradient_descent(corpus.features, corpus.dim, tracks, epochs=epochs)
    if isinstance(weights, BlockedWeights):
        return BlockedWeights(spark.read.parquet(publish(weights.table, root)), weights.columns)
    import pandas as pd
    frame = pd.DataFrame({"feature_index": np.arange(corpus.dim, dtype=np.int32)})
    for j, name in enumerate(names):
        frame[name] = weights[:, j]
    publish(spark.createDataFrame(frame).coalesce(1), root)
    return weights


#: Learning rates compared by the sweep; the first is the default.
SWEEP_RATES = (0.01, 0.05, 0.1, 0.2, 0.4)


def core_models(corpus: Corpus) -> np.ndarray:
    """The two models most jobs report on, fitted together.

    Column 0 is fitted on all labelled reviews, column 1 on the training
    split, both at the default rate and epochs. Each epoch is one pass over
    the cached rows for both models, so the pair costs one read of the data
    per epoch instead of two. The weights are stored with the corpus and
    shared by the score, prediction, error, confusion, residual, drift,
    split-evaluation and unrated-review reports.
    """
    tracks = [Track("all", LEARNING_RATE), Track("train", LEARNING_RATE, F.col("split") == "train")]
    return fit_tracks(corpus, tracks, f"core-{LEARNING_RATE}-{EPOCHS}")


def full_model(corpus: Corpus) -> np.ndarray:
    """Model fitted on all labelled reviews (default rate and epochs)."""
    return core_models(corpus)[:, 0]


def train_model(corpus: Corpus, rates: tuple[float, ...] = (LEARNING_RATE,)) -> np.ndarray:
    """Models fitted on the training split only, one column per learning rate.

    The default rate comes from the core pair; other rates train together,
    one pass over the data per epoch for all of them.
    """
    if tuple(rates) == (LEARNING_RATE,):
        return core_models(corpus)[:, 1:2]
    names = [f"train_{j}" for j in range(len(rates))]
    rows = F.col("split") == "train"  # one object, as all rates learn from the same rows
    tracks = [Track(n, r, rows) for n, r in zip(names, rates)]
    return fit_tracks(corpus, tracks, "train-" + "-".join(map(str, rates)) + f"-{EPOCHS}")


def scored(corpus: Corpus, weights: np.ndarray, extra: list[str] | None = None) -> DataFrame:
    """Raw scores of every document (one score column per model), with its label."""
    return score_features(corpus.features, weights, keep=["label", *(extra or [])])


# ----------------------------------------------------------------- queries

def normalize_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lower-cased review texts with ',' and '.' deleted, one row per current review."""
    cur = reviews(spark, base_dir, ["review_id", "review_text"])
    return cur.where(F.col("review_text").isNotNull()).select(
        "review_id", normalize_expr("review_text").alias("text"))


def split_train_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seeded exact 80/20 split of labelled reviews: ``(review_id, split)``."""
    return split_reviews(spark, base_dir).select("review_id", "split")


def term_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of each term in each labelled review."""
    return review_corpus(spark, base_dir).counts.select("review_id", "term", "count")


def fit_vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vocabulary of all labelled reviews with df and smoothed idf."""
    return review_corpus(spark, base_dir).vocab.select("term", "term_index", "df", "idf")


def tfidf_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """L2-normalized TF-IDF weights, vocabulary fitted on all labelled reviews."""
    return review_corpus(spark, base_dir).weights.select("review_id", "term", "term_index", "weight")


def tfidf_fit_on_train(spark: SparkSession, base_dir: str) -> DataFrame:
    """TF-IDF weights with the vocabulary fitted on training reviews only."""
    return review_corpus(spark, base_dir, vocab_rows="train").weights.select(
        "review_id", "term", "term_index", "weight")


def assemble_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """One sparse feature row per labelled review, intercept first."""
    return review_corpus(spark, base_dir).features.select("review_id", "idx", "val", "label", "dim")


def fit_linear_gd(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coefficients after 1000 gradient steps on all labelled reviews."""
    corpus = review_corpus(spark, base_dir)
    return model_frame(spark, full_model(corpus)[:, None], corpus.dim)


def score_linear(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw score of every labelled review under the full-data model."""
    corpus = review_corpus(spark, base_dir)
    return scored(corpus, full_model(corpus)).select("review_id", "label", "score")


def predict_rating(spark: SparkSession, base_dir: str) -> DataFrame:
    """Star prediction (round half to even, clip to 1..5) of every labelled review."""
    return score_linear(spark, base_dir).select(
        "review_id", "score", predict_stars("score").alias("prediction"))


def residual_sum_of_squares(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(n, rss)`` of the full-data model over all labelled reviews."""
    from revlens.operators.metrics import rss
    return rss(score_linear(spark, base_dir))


def rating_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(n, correct, accuracy)`` of the full-data model's star predictions."""
    from revlens.operators.metrics import accuracy
    return accuracy(score_linear(spark, base_dir))


def confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of (given rating, predicted stars) over labelled reviews."""
    return (score_linear(spark, base_dir)
            .groupBy(F.col("label").alias("rating"),
                     predict_stars("score").cast("int").alias("prediction"))
            .agg(F.count(F.lit(1)).alias("n")))


def largest_residuals(spark: SparkSession, base_dir: str, top: int = 100) -> DataFrame:
    """The ``top`` labelled reviews with the largest |label - score|."""
    corpus = review_corpus(spark, base_dir)
    rows = (scored(corpus, full_model(corpus))
            .withColumn("residual", F.col("label").cast("double") - F.col("score")))
    # A top-k report: Spark's TakeOrderedAndProject keeps k rows per task.
    best = rows.orderBy(F.abs("residual").desc(), F.col("review_id").asc()).limit(top)
    # The window below sees only the ``top`` rows kept by the limit.
    ranked = best.withColumn("rank", F.row_number().over(
        Window.orderBy(F.abs("residual").desc(), F.col("review_id").asc())).cast("int"))
    return (ranked.join(corpus.docs.select("review_id", "review_text"), "review_id")
                  .select("rank", "review_id", "label", "score", "residual", "review_text"))


def rating_drift_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month written: labelled reviews, mean rating, mean prediction and error.

    Uses the model fitted on all labelled reviews; a month whose mean
    prediction or squared error moves away from the others shows drift.
    """
    corpus = review_corpus(spark, base_dir)
    months = labelled(spark, base_dir, ["reviewed_at"]).select(
        "review_id", utc_month("reviewed_at").alias("month"))
    rows = scored(corpus, full_model(corpus)).join(months, "review_id")
    diff = F.col("label").cast("double") - F.col("score")
    return (rows.groupBy("month")
                .agg(F.count(F.lit(1)).alias("n"),
                     F.avg("label").alias("avg_rating"),
                     F.avg(predict_stars("score")).alias("avg_prediction"),
                     F.avg(diff * diff).alias("mse"),
                     F.try_divide(F.count_if(predict_stars("score") == F.col("label").cast("double"))
                                  .cast("double"), F.count(F.lit(1)).cast("double")).alias("accuracy")))


def evaluate_splits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train and test error of the model fitted on the training split."""
    corpus = review_corpus(spark, base_dir)
    return evaluate_by(scored(corpus, train_model(corpus)[:, 0], ["split"]), "split") \
        .select("split", "n", "rss", "accuracy")


def rating_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole rating job: current reviews to a train/test report.

    Writes the vocabulary, split assignment, model and report under the
    storage root and returns the report read back.
    """
    corpus = review_corpus(spark, base_dir)
    weights = train_model(corpus)[:, 0]
    report = evaluate_by(scored(corpus, weights, ["split"]), "split")
    publish(model_frame(spark, weights[:, None], corpus.dim), f"{corpus.root}/reports/model")
    return spark.read.parquet(publish(report.select("split", "n", "rss", "accuracy"),
                                      f"{corpus.root}/reports/rating_regression"))


def learning_rate_sweep(spark: SparkSession, base_dir: str,
                        rates: tuple[float, ...] = SWEEP_RATES) -> DataFrame:
    """Train/test error for several learning rates on one split, fitted in shared passes."""
    corpus = review_corpus(spark, base_dir)
    weights = train_model(corpus, rates)
    rows = scored(corpus, weights, ["split"])
    parts = []
    for j, rate in enumerate(rates):
        parts.append(evaluate_by(rows.withColumnRenamed(f"score{j}", "score"), "split")
                     .select(F.lit(float(rate)).alias("learning_rate"), "split", "n", "rss", "accuracy"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cross_validated_regression(spark: SparkSession, base_dir: str, folds: int = 5) -> DataFrame:
    """Five-fold cross-validation: every fold scored by a model fitted on the others.

    All fold models train together: each pass over the data updates every
    fold's weights, each from its own training rows.
    """
    corpus = review_corpus(spark, base_dir)
    tag = f"cv{folds}-{SEED}"
    fold_root = f"{corpus.root}/folds-{tag}"
    fold_of = spark.read.parquet(current_version(spark, fold_root) or publish(
        assign_folds(corpus.docs.select("review_id"), folds=folds, seed=SEED), fold_root))
    with_fold = Corpus(**{**corpus.__dict__,
                          "features": corpus.features.join(fold_of, "review_id")})
    tracks = [Track(f"fold{f}", LEARNING_RATE, F.col("fold") != f) for f in range(folds)]
    weights = fit_tracks(with_fold, tracks, tag)
    rows = scored(with_fold, weights, ["fold"])
    held_out = F.col("score0")
    for f in range(1, folds):
        held_out = F.when(F.col("fold") == f, F.col(f"score{f}")).otherwise(held_out)
    return (evaluate_by(rows.withColumn("score", held_out), "fold")
            .select(F.col("fold").cast("int").alias("fold"), "n", "rss", "accuracy"))


def score_texts(corpus: Corpus, docs: DataFrame) -> DataFrame:
    """``(review_id, score)`` of any reviews with text under the full-data model.

    Terms outside the fitted vocabulary are dropped before normalizing; a
    review with no known term scores the intercept.
    """
    features = assemble(docs, weigh(count_terms(docs), corpus.vocab), corpus.dim)
    return score_features(features, full_model(corpus))


def score_unrated_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted stars for current reviews that have text but no rating."""
    unrated = reviews(spark, base_dir, ["review_id", "review_text", "rating"]) \
        .where(F.col("review_text").isNotNull() & F.col("rating").isNull())
    return score_texts(review_corpus(spark, base_dir), unrated).select(
        "review_id", "score", predict_stars("score").alias("prediction"))


def product_ratings_with_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean stars per product over all its reviews, predicted where no valid rating was given.

    Ratings outside 1..5 count as not given. Reviews with neither a valid
    rating nor a text have no stars and are only counted.
    """
    given = F.coalesce(F.col("rating").between(1, 5), F.lit(False))
    cur = reviews(spark, base_dir, ["review_id", "product_id", "review_text", "rating"])
    predicted = score_texts(review_corpus(spark, base_dir), cur.where(~given & F.col("review_text").isNotNull())) \
        .select("review_id", predict_stars("score").alias("predicted"))
    stars = F.when(given, F.col("rating").cast("double"))
    return (cur.join(predicted, "review_id", "left").groupBy("product_id")
               .agg(F.count(stars).alias("n_given"), F.count("predicted").alias("n_predicted"),
                    F.count_if(stars.isNull() & F.col("predicted").isNull()).alias("n_no_stars"),
                    F.avg(stars).alias("avg_given"), F.avg(F.coalesce(stars, "predicted")).alias("avg_all")))


def rating_term_effects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stars that each term adds to the raw scores of the reviews it occurs in, on average."""
    corpus = review_corpus(spark, base_dir)
    means = corpus.weights.groupBy("term_index").agg(F.avg("weight").alias("mean_weight"))
    # feature 0 is the intercept
    coefs = model_frame(spark, full_model(corpus)[:, None], corpus.dim).select(
        (F.col("feature_index") - 1).alias("term_index"), "coef")
    return (corpus.vocab.join(means, "term_index").join(coefs, "term_index")
            .select("term", "df", "coef", (F.col("mean_weight") * F.col("coef")).alias("avg_effect")))


def backtest_scores(spark: SparkSession, base_dir: str) -> Iterator[tuple[int, DataFrame]]:
    """For each quarter but the first, its reviews scored by a model fitted on all reviews before it.

    Gives the number of earlier reviews and ``(review_id, quarter, label,
    score)``. Vocabulary and weights come from the earlier reviews only.
    There is one fit a quarter, so the number of fits grows with the
    calendar, not with the reviews.
    """
    corpus = review_corpus(spark, base_dir)
    month = utc_month("reviewed_at")
    quarter = F.add_months(month, -((F.month(month) - 1) % 3))
    docs = write_parquet(labelled(spark, base_dir, ["reviewed_at"]).select(
        "review_id", "rating", quarter.alias("quarter")), fresh_path(spark, "backtest", "reviews"))
    sizes = [tuple(row) for row in docs.groupBy("quarter").count().orderBy("quarter").collect()]
    n_train = 0
    for i, (start, size) in enumerate(sizes):
        if i:
            past = docs.where(F.col("quarter") < F.lit(start)).select("review_id")
            seen = corpus.counts.join(past, "review_id", "left_semi")
            vocab = write_parquet(fit_vocab(seen, n_train), fresh_path(spark, "backtest", "vocabulary"))
            known = docs.where(F.col("quarter") <= F.lit(start))
            counts = corpus.counts.join(known.select("review_id"), "review_id", "left_semi")
            dim = vocab.count() + 1
            features = write_parquet(assemble(known, weigh(counts, vocab), dim, extra=["quarter"]),
                                     fresh_path(spark, "backtest", "features"))
            weights = gradient_descent(features.where(F.col("quarter") < F.lit(start)), dim,
                                       [Track("past", LEARNING_RATE)], epochs=EPOCHS,
                                       work_dir=fresh_path(spark, "backtest", "work"))[:, 0]
            test = features.where(F.col("quarter") == F.lit(start))
            yield n_train, score_features(test, weights, keep=["label", "quarter"])
        n_train += size


def backtest_rating_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Error of the model on each quarter's reviews when fitted on all reviews before it."""
    report = spark.createDataFrame([], "quarter date, n_train long, n_test long, rss double, accuracy double")
    for n_train, rows in backtest_scores(spark, base_dir):
        row = evaluate_by(rows, "quarter").select(
            "quarter", F.lit(n_train).cast("long").alias("n_train"), F.col("n").alias("n_test"), "rss", "accuracy")
        report = report.unionByName(write_parquet(row, fresh_path(spark, "backtest", "report")))
    return report


def rating_history_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the ratings of its product and reviewer were when each labelled review was written.

    Further features for the model that hold nothing from later reviews.
    """
    return rating_history(read_table(spark, base_dir, "product_reviews"))


def export_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write feature rows partitioned by split, with the vocabulary beside them.

    Rows and vocabulary become current together; the rows are returned as read back.
    """
    corpus = review_corpus(spark, base_dir)
    path = input_path(spark, base_dir, "exports", "features")
    rows = corpus.features.select("review_id", "split", "idx", "val", "label")

    def write(df: DataFrame, folder: str) -> None:
        df.write.partitionBy("split").parquet(f"{folder}/rows")
        corpus.vocab.write.parquet(f"{folder}/vocabulary")

    back = spark.read.parquet(f"{publish(rows, path, write)}/rows")
    return back.select("review_id", "split", "idx", "val", "label")


def resume_linear_gd(spark: SparkSession, base_dir: str, state_dir: str | None = None,
                     stop_after: int | None = None) -> DataFrame:
    """The full-data model, fitted resumably: weights and epoch are saved every 50 epochs.

    A rerun with the same ``state_dir`` continues from the last saved epoch;
    the model table is written, and marked complete, only after the last
    epoch. ``stop_after`` ends a run early (after that many epochs in total).
    """
    corpus = review_corpus(spark, base_dir)
    state_dir = state_dir or f"{corpus.root}/resumable/state"
    done_path = f"{state_dir}/model"
    if path_exists(spark, f"{done_path}/_SUCCESS"):
        return spark.read.parquet(done_path)
    weights = gradient_descent(corpus.features, corpus.dim, [Track("all", LEARNING_RATE)],
                               epochs=EPOCHS, work_dir=f"{state_dir}.work", state_dir=state_dir,
                               save_every=50, stop_after=stop_after)
    if stop_after is not None and stop_after < EPOCHS:
        raise InterruptedError(f"stopped after epoch {stop_after}; rerun to resume")
    model = model_frame(spark, weights, corpus.dim).withColumn("epochs_done", F.lit(EPOCHS))
    model.write.mode("overwrite").parquet(done_path)
    return spark.read.parquet(done_path)


# ------------------------------------------------------------ rated lines

def rated_lines_corpus(spark: SparkSession, base_dir: str) -> Corpus:
    """Corpus of well-formed rated lines keyed by line_id; malformed lines are quarantined."""
    from revlens.sources.rated_lines import parse_lines
    tag = input_fingerprint(spark, base_dir, ["rated_lines"], "lines", TEST_SIZE, SEED)
    root = job_path(spark, "corpus", tag)
    done = current_version(spark, root)
    if done:
        return _read_corpus(spark, done, "line_id")
    parsed = write_parquet(parse_lines(read_table(spark, base_dir, "rated_lines")), fresh_path(spark, "parsed-lines"))
    publish(parsed.where(F.col("reason").isNotNull()).select("line_id", "file_name", "line_no", "reason"),
            f"{root}/quarantine")
    good = parsed.where(F.col("reason").isNull()).select("line_id", "text", "rating")
    return build_corpus(spark, good, root, key="line_id", text="text", label="rating")


def rated_lines_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole rating job on raw rated lines: train/test report of the fitted model."""
    corpus = rated_lines_corpus(spark, base_dir)
    features = corpus.features.withColumnRenamed("line_id", "review_id")
    lines = Corpus(**{**corpus.__dict__, "features": features})
    weights = fit_tracks(lines, [Track("train", LEARNING_RATE, F.col("split") == "train")],
                         f"train-{LEARNING_RATE}-{EPOCHS}")[:, 0]
    report = evaluate_by(scored(lines, weights, ["split"]), "split").select("split", "n", "rss", "accuracy")
    publish(model_frame(spark, weights[:, None], corpus.dim), f"{corpus.root}/reports/model")
    return spark.read.parquet(publish(report, f"{corpus.root}/reports/rated_lines_regression"))


# ------------------------------------------------------------- all feeds

def feed_corpora(spark: SparkSession, base_dir: str) -> dict[str, Corpus]:
    """A corpus for each feed of rated text, all keyed by ``review_id``."""
    from revlens.plans.files import drop_missing_reviews

    def rekeyed(df: DataFrame) -> DataFrame:
        return df.withColumnRenamed("line_id", "review_id")

    lines = rated_lines_corpus(spark, base_dir)
    lines = replace(lines, docs=rekeyed(lines.docs), counts=rekeyed(lines.counts), features=rekeyed(lines.features))
    tag = input_fingerprint(spark, base_dir, ["review_csv_files"], "csv")
    records = drop_missing_reviews(spark, base_dir).select(
        F.concat_ws(":", "file_id", "record_no").alias("review_id"), "product_review", "ratings")
    csv = build_corpus(spark, records, job_path(spark, "corpus", tag), text="product_review", label="ratings",
                       split=False)
    return {"reviews": review_corpus(spark, base_dir), "lines": lines, "csv": csv}


def cross_source_evaluation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Error on every feed of the model fitted on each feed, to tell whether one model can serve all.

    Vocabulary and weights come from all rows of the training feed; terms
    that it lacks are dropped before the other feeds' rows are normalized.
    """
    corpora = feed_corpora(spark, base_dir)
    report = None
    for trained, model in corpora.items():
        weights = fit_tracks(model, [Track("all", LEARNING_RATE)], f"all-{LEARNING_RATE}-{EPOCHS}")[:, 0]
        for tested, corpus in corpora.items():
            features = corpus.features if tested == trained else assemble(
                corpus.features, weigh(corpus.counts, model.vocab), model.dim, label="label")
            rows = score_features(features, weights, keep=["label"]).withColumn("test_source", F.lit(tested))
            part = evaluate_by(rows, "test_source").select(
                F.lit(trained).alias("train_source"), "test_source", "n", "rss", "accuracy")
            report = part if report is None else report.unionByName(part)
    return spark.read.parquet(publish(report, input_path(spark, base_dir, "reports", "cross_source_evaluation")))


def merge_training_feeds(spark: SparkSession, base_dir: str) -> DataFrame:
    """One training set from all feeds of rated text, each text and rating once.

    Texts that differ only in case and white space are one text. All its rows
    are on the same side of the split, whatever their ratings, so that no
    test text was seen in training. The set is written partitioned by split.
    """
    from revlens.plans.files import drop_missing_reviews, read_rated_lines

    feeds = {"n_reviews": labelled(spark, base_dir).select(F.col("review_text").alias("text"), "rating"),
             "n_lines": read_rated_lines(spark, base_dir).select("text", "rating"),
             "n_csv": drop_missing_reviews(spark, base_dir).select(
                 F.col("product_review").alias("text"), F.col("ratings").alias("rating"))}
    records = None
    for name, feed in feeds.items():
        feed = feed.withColumn("feed", F.lit(name))
        records = feed if records is None else records.unionByName(feed)
    merged = (records.groupBy(collapse_whitespace(F.lower("text")).alias("norm_text"), "rating")
                     .agg(F.min("text").alias("text"), *[F.count_if(F.col("feed") == name).alias(name) for name in feeds]))
    rows = split_groups(merged, "norm_text", test_size=TEST_SIZE, seed=SEED)
    folder = publish(rows, input_path(spark, base_dir, "training_feeds"),
                     lambda df, path: df.write.partitionBy("split").parquet(path))
    return spark.read.parquet(folder).select("norm_text", "rating", "text", *feeds, "split")
