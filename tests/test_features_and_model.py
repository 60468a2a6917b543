"""TF-IDF, gradient descent, scoring and metrics on a three-document case.

Expected values were worked out by hand from the definitions:
idf = ln((1 + n) / (1 + df)) + 1, rows L2-normalized, and
w <- w + (2 * lr / n) X^T (y - X w) from zero.
"""

import numpy as np
import pytest
from pyspark.sql import functions as F

from revlens.operators.features import assemble_features, fit_vocabulary, term_counts, tfidf_weights
from revlens.operators import blocked, regression
from revlens.operators.regression import Track, gradient_descent, predict_stars, score_features


@pytest.fixture()
def docs(spark):
    return spark.createDataFrame([(0, "good good item", 5), (1, "bad item", 1), (2, "a", 3)],
                                 "review_id long, review_text string, rating int")


@pytest.fixture()
def features(docs):
    counts = term_counts(docs)
    vocab = fit_vocabulary(counts, 3)
    weights = tfidf_weights(counts, vocab)
    return vocab, weights, assemble_features(docs, weights, vocab.count() + 1)


def test_vocabulary_and_weights(features):
    vocab, weights, _ = features
    v = {r.term: (r.term_index, r.df, r.idf) for r in vocab.collect()}
    assert [v[t][0] for t in ("bad", "good", "item")] == [0, 1, 2]
    assert v["bad"][2] == pytest.approx(1.693147, abs=1e-6)
    assert v["item"][2] == pytest.approx(1.287682, abs=1e-6)
    w = {(r.review_id, r.term): r.weight for r in weights.collect()}
    assert w[(0, "good")] == pytest.approx(0.934702, abs=1e-6)
    assert w[(0, "item")] == pytest.approx(0.355432, abs=1e-6)
    assert w[(1, "bad")] == pytest.approx(0.795961, abs=1e-6)
    assert w[(1, "item")] == pytest.approx(0.605349, abs=1e-6)


def test_document_without_terms_keeps_its_intercept_row(features):
    rows = {r.review_id: r for r in features[2].collect()}
    assert rows[2].idx == [0] and rows[2].val == [1.0]
    assert rows[0].idx == [0, 2, 3] and rows[0].dim == 4


def _dense(rows, dim):
    x = np.zeros((len(rows), dim))
    for i, r in enumerate(rows):
        x[i, r.idx] = r.val
    return x, np.array([r.label for r in rows], dtype=float)


def test_gradient_descent_steps(spark, features, scratch):
    feats = features[2]
    state = f"{scratch}/state"
    w2 = gradient_descent(feats, 4, [Track("all", 0.01)], epochs=2, state_dir=state, save_every=1)
    from revlens.operators.regression import _load_state
    epoch1 = spark.read.parquet(f"{state}/epoch=0000001").orderBy("feature_index").toPandas()["all"].to_numpy()
    assert epoch1 == pytest.approx([0.06, 0.005306, 0.031157, 0.015883], abs=1e-6)
    assert w2[:, 0] == pytest.approx([0.118476, 0.010221, 0.061723, 0.031244], abs=1e-6)
    assert _load_state(spark, state, ["all"], 4)[0] == 2


@pytest.mark.parametrize("sum_on_driver", [True, False])
def test_multi_track_matches_numpy(spark, features, monkeypatch, sum_on_driver):
    from revlens.operators import regression
    if not sum_on_driver:
        monkeypatch.setattr(regression, "MAX_DIRECT_GRADIENT_VALUES", 0)
    feats = features[2].withColumn("even", F.col("review_id") % 2 == 0).repartition(3)
    tracks = [Track("a", 0.01), Track("b", 0.3, F.col("even")), Track("c", 0.1, ~F.col("even"))]
    got = gradient_descent(feats, 4, tracks, epochs=7)
    rows = sorted(feats.collect(), key=lambda r: r.review_id)
    x, y = _dense(rows, 4)
    for j, (rate, mask) in enumerate([(0.01, [1, 1, 1]), (0.3, [1, 0, 1]), (0.1, [0, 1, 0])]):
        m = np.array(mask, dtype=float)
        w = np.zeros(4)
        for _ in range(7):
            w = w + (2 * rate / m.sum()) * x.T @ ((y - x @ w) * m)
        assert got[:, j] == pytest.approx(w, abs=1e-9)


def test_resume_continues_from_saved_epoch(spark, features, scratch):
    feats = features[2]
    full = gradient_descent(feats, 4, [Track("all", 0.05)], epochs=6)
    state = f"{scratch}/resume"
    gradient_descent(feats, 4, [Track("all", 0.05)], epochs=6, state_dir=state, save_every=2, stop_after=3)
    resumed = gradient_descent(feats, 4, [Track("all", 0.05)], epochs=6, state_dir=state, save_every=2)
    assert resumed == pytest.approx(full, abs=1e-12)


def test_predictions_round_half_to_even_and_clip(spark):
    df = spark.createDataFrame([(s,) for s in [-1.0, 1.5, 2.5, 3.5, 4.5, 7.0, None, float("nan")]],
                               "score double")
    got = [r.p for r in df.select(predict_stars("score").alias("p")).collect()]
    assert got[:6] == [1.0, 2.0, 2.0, 4.0, 4.0, 5.0]
    assert got[6] is None and got[7] is None


@pytest.mark.parametrize("epochs", [3, 20])
def test_blocked_weights_equal_those_of_arrays(spark, features, monkeypatch, epochs):
    monkeypatch.setattr(blocked, "BLOCK", 3)
    monkeypatch.setattr(regression, "BLOCK", 3)
    feats = features[2].withColumn("even", F.col("review_id") % 2 == 0)
    tracks = [Track("a", 0.02), Track("b", 0.03, F.col("even"))]
    arrays = gradient_descent(feats, 8, tracks, epochs=epochs)
    tables = gradient_descent(feats, 8, tracks, epochs=epochs, broadcast_limit=0)
    assert tables.table.count() == 3
    frame = tables.by_feature(8, ["a", "b"]).toPandas().sort_values("feature_index")
    assert frame[["a", "b"]].to_numpy() == pytest.approx(arrays, abs=1e-10)
    by_array, by_table = ({r.review_id: r.score for r in score_features(feats, w[:, 1], keep=["label"]).collect()}
                          for w in (arrays, tables))
    assert by_table == pytest.approx(by_array, abs=1e-10)


def test_short_series_equals_a_thousand_steps(spark):
    rng = np.random.default_rng(3)
    x = np.abs(rng.normal(size=(60, 25))) * (rng.random((60, 25)) < 0.3)
    x[:, 0] = 1.0
    x[:, 1:] /= np.maximum(np.linalg.norm(x[:, 1:], axis=1, keepdims=True), 1e-9)
    y = rng.integers(1, 6, 60).astype(float)
    rows = [(i, np.flatnonzero(r).tolist(), r[r != 0].tolist(), float(v)) for i, (r, v) in enumerate(zip(x, y))]
    feats = spark.createDataFrame(rows, "review_id long, idx array<int>, val array<double>, label double")
    tracks = [Track("slow", 0.01), Track("fast", 0.4), Track("half", 0.05, F.col("review_id") < 30)]
    got = gradient_descent(feats, 25, tracks, epochs=1000)
    for j, (rate, n) in enumerate(((0.01, 60), (0.4, 60), (0.05, 30))):
        w = np.zeros(25)
        for _ in range(1000):
            w += 2 * rate / n * x[:n].T @ (y[:n] - x[:n] @ w)
        np.testing.assert_allclose(got[:, j], w, rtol=1e-8, atol=1e-9)


@pytest.fixture()
def passes(monkeypatch):
    """How many columns the gradient of each pass over the rows has had."""
    seen = []
    real = regression._gradient_pass

    def counted(weights, masks):
        seen.append(len(masks))
        return real(weights, masks)

    monkeypatch.setattr(regression, "_gradient_pass", counted)
    return seen


def test_saved_epochs_share_few_passes(spark, features, scratch, passes):
    feats, state = features[2], f"{scratch}/state"
    tracks = [Track("all", 0.01), Track("even", 0.02, F.col("review_id") % 2 == 0)]
    gradient_descent(feats, 4, tracks, epochs=1000, state_dir=state, stop_after=220)
    resumed = gradient_descent(feats, 4, tracks, epochs=1000, state_dir=state)
    assert len(passes) < 120
    x, y = _dense(sorted(feats.collect(), key=lambda r: r.review_id), 4)
    w = np.zeros((4, 2))
    mask = np.array([[1, 1], [1, 0], [1, 1]])
    for epoch in range(1, 1001):
        w = w + np.array([0.02 / 3, 0.04 / 2]) * (x.T @ ((y[:, None] - x @ w) * mask))
        if epoch % 50 == 0 or epoch == 220:
            saved = spark.read.parquet(f"{state}/epoch={epoch:07d}").orderBy("feature_index").toPandas()
            np.testing.assert_allclose(saved[["all", "even"]].to_numpy(), w, rtol=1e-8, atol=1e-9)
    np.testing.assert_allclose(resumed, w, rtol=1e-8, atol=1e-9)


def test_driver_gets_each_gradient_value_once(spark, features, monkeypatch):
    from pyspark.sql.classic.dataframe import DataFrame

    monkeypatch.setattr(regression, "MAX_DIRECT_GRADIENT_VALUES", 0)
    monkeypatch.setattr(regression, "TASK_NON_ZEROS", (1, 2))
    fetched, real = [], DataFrame.toArrow

    def counted(df):
        table = real(df)
        fetched.append(table.nbytes)
        return table

    monkeypatch.setattr(DataFrame, "toArrow", counted)
    gradient_descent(features[2], 4, [Track("all", 0.01)], epochs=1000)
    # eight bytes for each of four features, and less than that for its place and size
    assert fetched and max(fetched) < 2 * 8 * 4


def test_learning_rates_share_one_gradient(spark, features, passes):
    even = F.col("review_id") % 2 == 0
    got = gradient_descent(features[2], 4, [Track("slow", 0.01, even), Track("fast", 0.1, even)], epochs=1000)
    assert set(passes) == {1}
    alone = gradient_descent(features[2], 4, [Track("fast", 0.1, even)], epochs=1000)
    np.testing.assert_allclose(got[:, 1:], alone, rtol=1e-8, atol=1e-9)


@pytest.mark.parametrize("non_zeros, tasks", [(0, 1), (250_000, 3), (10 ** 8, 12), (10 ** 9, 12), (10 ** 10, 100)])
def test_gradients_do_not_multiply_with_the_rows(non_zeros, tasks):
    assert regression.pass_tasks(non_zeros, cores=12) == tasks
