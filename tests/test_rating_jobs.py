"""The rating-model jobs against the same model worked out with dense NumPy arrays.

Terms are taken from the library, whose counts are compared with SQL
elsewhere; weights, 1000 plain gradient steps and all reports are computed
here from their definitions.
"""

import hashlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from revlens.operators.features import term_counts
from revlens.plans import files, rating, sequences


def design(counts: pd.DataFrame, ids: list[int], fitted_on: list[int]) -> tuple[np.ndarray, pd.Series]:
    """TF-IDF rows of ``ids``, intercept first, and the document frequency of each term."""
    df = counts[counts.review_id.isin(fitted_on)].groupby("term").size().sort_index()
    idf = np.log((1 + len(fitted_on)) / (1 + df)) + 1
    column, row = {t: i for i, t in enumerate(df.index)}, {r: i for i, r in enumerate(ids)}
    x = np.zeros((len(ids), len(df)))
    for r, term, n in counts[["review_id", "term", "count"]].itertuples(index=False):
        if r in row and term in column:
            x[row[r], column[term]] = n * idf[term]
    length = np.linalg.norm(x, axis=1, keepdims=True)
    return np.hstack([np.ones((len(ids), 1)), x / np.where(length > 0, length, 1)]), df


def fit(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    w = np.zeros(x.shape[1])
    for _ in range(1000):
        w += 2 * 0.01 / len(y) * x.T @ (y - x @ w)
    return w


def stars(scores: np.ndarray) -> np.ndarray:
    return np.clip(np.rint(scores), 1, 5)


@dataclass
class Expected:
    current: pd.DataFrame
    labelled: pd.DataFrame
    counts: pd.DataFrame
    x: np.ndarray
    df: pd.Series
    w: np.ndarray


@pytest.fixture(scope="module")
def expected(spark, smoke_dir) -> Expected:
    feed = pd.read_parquet(f"{smoke_dir}/product_reviews.parquet")
    current = feed.sort_values("version").drop_duplicates("review_id", keep="last").sort_values("review_id")
    labelled = current[current.review_text.notna() & current.rating.notna()].reset_index(drop=True)
    counts = term_counts(rating.reviews(spark, smoke_dir, ["review_id", "review_text"])
                         .where(F.col("review_text").isNotNull())).toPandas()
    ids = labelled.review_id.tolist()
    x, df = design(counts, ids, ids)
    return Expected(current, labelled, counts, x, df, fit(x, labelled.rating.to_numpy(float)))


def test_model_and_scores(spark, smoke_dir, expected):
    coef = rating.fit_linear_gd(spark, smoke_dir).toPandas().sort_values("feature_index").coef
    np.testing.assert_allclose(coef, expected.w, atol=1e-7)
    got = rating.predict_rating(spark, smoke_dir).toPandas().sort_values("review_id")
    assert got.review_id.tolist() == expected.labelled.review_id.tolist()
    np.testing.assert_allclose(got.score, expected.x @ expected.w, atol=1e-7)
    assert (got.prediction == stars(expected.x @ expected.w)).all()


def test_error_reports(spark, smoke_dir, expected):
    y, scores = expected.labelled.rating.to_numpy(float), expected.x @ expected.w
    rss = rating.residual_sum_of_squares(spark, smoke_dir).first()
    assert (rss.n, rss.rss) == (len(y), pytest.approx(((y - scores) ** 2).sum()))
    accuracy = rating.rating_accuracy(spark, smoke_dir).first()
    assert accuracy.correct == (stars(scores) == y).sum()
    cells = {(r.rating, r.prediction): r.n for r in rating.confusion_matrix(spark, smoke_dir).collect()}
    assert cells == pd.Series(list(zip(y, stars(scores)))).value_counts().to_dict()
    worst = rating.largest_residuals(spark, smoke_dir).toPandas().sort_values("rank")
    np.testing.assert_allclose(worst.residual.abs(), np.sort(np.abs(y - scores))[::-1][:len(worst)], atol=1e-7)


def test_split_reports(spark, smoke_dir, expected):
    split = rating.split_train_test(spark, smoke_dir).toPandas().set_index("review_id").split
    train = (split[expected.labelled.review_id] == "train").to_numpy()
    y = expected.labelled.rating.to_numpy(float)
    scores = expected.x @ fit(expected.x[train], y[train])
    for job in (rating.rating_regression, rating.evaluate_splits):
        got = {r.split: r for r in job(spark, smoke_dir).collect()}
        for name, rows in (("train", train), ("test", ~train)):
            assert got[name].n == rows.sum()
            assert got[name].rss == pytest.approx(((y - scores)[rows] ** 2).sum())
            assert got[name].accuracy == pytest.approx((stars(scores) == y)[rows].mean())


def test_term_effects(spark, smoke_dir, expected):
    got = rating.rating_term_effects(spark, smoke_dir).toPandas().set_index("term").loc[expected.df.index]
    assert (got.df == expected.df).all()
    np.testing.assert_allclose(got.coef, expected.w[1:], atol=1e-7)
    np.testing.assert_allclose(got.avg_effect, expected.x[:, 1:].sum(axis=0) * expected.w[1:] / expected.df, atol=1e-7)


def test_product_ratings_fill_in_predictions(spark, smoke_dir, expected):
    current = expected.current
    given = current.rating.where(current.rating.between(1, 5))
    open_ids = current.review_id[given.isna() & current.review_text.notna()].tolist()
    x, _ = design(expected.counts, open_ids, expected.labelled.review_id.tolist())
    predicted = current.review_id.map(dict(zip(open_ids, stars(x @ expected.w))))
    rows = pd.DataFrame({"product_id": current.product_id, "given": given.astype(float), "predicted": predicted,
                         "all": given.astype(float).fillna(predicted)})
    want = rows.groupby("product_id").agg(n=("product_id", "size"), n_given=("given", "count"),
                                          n_predicted=("predicted", "count"), avg_given=("given", "mean"),
                                          avg_all=("all", "mean"))
    got = rating.product_ratings_with_predictions(spark, smoke_dir).toPandas().set_index("product_id").loc[want.index]
    assert len(open_ids) and (got.n_given + got.n_predicted + got.n_no_stars == want.n).all()
    for name in ("n_given", "n_predicted", "avg_given", "avg_all"):
        np.testing.assert_allclose(got[name].astype(float), want[name])


def test_backtest_uses_past_reviews_only(spark, smoke_dir, expected):
    rows = expected.labelled
    quarter = rows.reviewed_at.dt.tz_localize(None).dt.to_period("Q")
    got = {pd.Period(r.quarter, "Q"): r for r in rating.backtest_rating_model(spark, smoke_dir).collect()}
    assert sorted(got) == sorted(quarter.unique())[1:]
    ids, y = rows.review_id.to_numpy(), rows.rating.to_numpy(float)
    for start in (min(got), max(got)):
        past, test = (quarter < start).to_numpy(), (quarter == start).to_numpy()
        x, _ = design(expected.counts, ids.tolist(), ids[past].tolist())
        scores = x[test] @ fit(x[past], y[past])
        assert (got[start].n_train, got[start].n_test) == (past.sum(), test.sum())
        assert got[start].rss == pytest.approx(((y[test] - scores) ** 2).sum())
        assert got[start].accuracy == pytest.approx((stars(scores) == y[test]).mean())


def test_length_outliers(spark, smoke_dir, expected):
    rows = expected.current[expected.current.review_text.notna()].set_index("review_id")
    tokens = sequences.tokenize_corpus(spark, smoke_dir).select("review_id", "n_tokens").toPandas()
    sizes = pd.DataFrame({"product_id": rows.product_id, "n_chars": rows.review_text.str.len(),
                          "n_tokens": tokens.set_index("review_id").n_tokens})
    medians = sizes.groupby("product_id").transform("median")
    want = sizes[(sizes.n_chars > 5 * medians.n_chars) | (sizes.n_tokens > 5 * medians.n_tokens)]
    got = sequences.review_length_outliers(spark, smoke_dir).toPandas().set_index("review_id").sort_index()
    assert len(want) and got.index.tolist() == want.index.sort_values().tolist()
    np.testing.assert_allclose(got.median_chars, medians.n_chars[got.index])
    np.testing.assert_allclose(got.median_tokens, medians.n_tokens[got.index])


def report(y: np.ndarray, scores: np.ndarray) -> tuple:
    return len(y), pytest.approx(((y - scores) ** 2).sum()), pytest.approx((stars(scores) == y).mean())


def test_vocabulary_of_training_reviews_only(spark, smoke_dir, expected):
    split = rating.split_train_test(spark, smoke_dir).toPandas().set_index("review_id").split
    ids = expected.labelled.review_id.tolist()
    x, df = design(expected.counts, ids, [i for i in ids if split[i] == "train"])
    got = rating.tfidf_fit_on_train(spark, smoke_dir).toPandas()
    assert len(got) == (x[:, 1:] > 0).sum() and set(got.term) == set(df.index)
    place = {r: k for k, r in enumerate(ids)}
    np.testing.assert_allclose(got.weight, x[got.review_id.map(place), got.term_index + 1])


def test_exported_features_and_vocabulary(spark, smoke_dir, expected):
    place = {r: k for k, r in enumerate(expected.labelled.review_id)}
    rows = rating.export_features(spark, smoke_dir).collect()
    split = {r.review_id: r.split for r in rating.split_train_test(spark, smoke_dir).collect()}
    assert {r.review_id: r.split for r in rows} == split
    for r in rows:
        want = expected.x[place[r.review_id]]
        assert r.idx == np.flatnonzero(want).tolist() and r.label == expected.labelled.rating[place[r.review_id]]
        np.testing.assert_allclose(r.val, want[r.idx])


def test_learning_rates_and_folds(spark, smoke_dir, expected):
    y, ids = expected.labelled.rating.to_numpy(float), expected.labelled.review_id
    split = rating.split_train_test(spark, smoke_dir).toPandas().set_index("review_id").split
    train = (split[ids] == "train").to_numpy()
    got = {(r.learning_rate, r.split): r for r in rating.learning_rate_sweep(spark, smoke_dir).collect()}
    assert len(got) == 10
    for rate in (0.05, 0.4):
        w = np.zeros(expected.x.shape[1])
        for _ in range(1000):
            w += 2 * rate / train.sum() * expected.x[train].T @ (y - expected.x @ w)[train]
        for name, rows in (("train", train), ("test", ~train)):
            r = got[rate, name]
            assert (r.n, r.rss, r.accuracy) == report(y[rows], expected.x[rows] @ w)

    order = sorted(ids, key=lambda i: (hashlib.md5(f"42:{i}".encode()).hexdigest(), i))
    fold = ids.map({r: k % 5 for k, r in enumerate(order)}).to_numpy()
    folds = {r.fold: r for r in rating.cross_validated_regression(spark, smoke_dir).collect()}
    for k in range(5):
        w = fit(expected.x[fold != k], y[fold != k])
        assert (folds[k].n, folds[k].rss, folds[k].accuracy) == report(y[fold == k], expected.x[fold == k] @ w)


def test_drift_by_month(spark, smoke_dir, expected):
    y, scores = expected.labelled.rating.to_numpy(float), expected.x @ expected.w
    rows = pd.DataFrame({"month": expected.labelled.reviewed_at.dt.strftime("%Y-%m"), "y": y, "p": stars(scores),
                         "e": (y - scores) ** 2, "hit": stars(scores) == y})
    want = rows.groupby("month").agg(n=("y", "size"), avg_rating=("y", "mean"), avg_prediction=("p", "mean"),
                                     mse=("e", "mean"), accuracy=("hit", "mean"))
    got = rating.rating_drift_by_month(spark, smoke_dir).toPandas()
    got = got.set_index(pd.to_datetime(got.month).dt.strftime("%Y-%m")).loc[want.index]
    for name in want:
        np.testing.assert_allclose(got[name].astype(float), want[name])


def test_every_feed_is_tested_with_the_model_of_every_feed(spark, smoke_dir, expected):
    lines = files.read_rated_lines(spark, smoke_dir).toPandas()
    csv = files.drop_missing_reviews(spark, smoke_dir).toPandas()
    feeds = {"reviews": (expected.labelled.review_text, expected.labelled.rating), "lines": (lines.text, lines.rating),
             "csv": (csv.product_review, csv.ratings)}
    rows, ids, labels, first = [], {}, {}, 0
    for name, (texts, ratings) in feeds.items():
        ids[name], labels[name] = list(range(first, first + len(texts))), ratings.to_numpy(float)
        rows += zip(ids[name], texts)
        first += len(texts)
    counts = term_counts(spark.createDataFrame(rows, "review_id long, review_text string")).toPandas()
    got = {(r.train_source, r.test_source): r for r in rating.cross_source_evaluation(spark, smoke_dir).collect()}
    assert len(got) == 9
    for trained in feeds:
        w = fit(design(counts, ids[trained], ids[trained])[0], labels[trained])
        for tested in feeds:
            r = got[trained, tested]
            scores = design(counts, ids[tested], ids[trained])[0] @ w
            assert (r.n, r.rss, r.accuracy) == report(labels[tested], scores)
    lined = {r.split: r for r in rating.rated_lines_regression(spark, smoke_dir).collect()}
    order = sorted(zip(lines.line_id, range(len(lines))), key=lambda x: (hashlib.md5(f"42:{x[0]}".encode()).hexdigest(), x[0]))
    test = np.zeros(len(lines), bool)
    test[[k for _, k in order[:int(np.ceil(0.2 * len(lines)))]]] = True
    x = design(counts, ids["lines"], ids["lines"])[0]
    w = fit(x[~test], labels["lines"][~test])
    for name, own in (("train", ~test), ("test", test)):
        assert (lined[name].n, lined[name].rss, lined[name].accuracy) == report(labels["lines"][own], x[own] @ w)
