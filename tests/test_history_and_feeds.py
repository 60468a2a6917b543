"""Rating histories, the merged training feeds, the pruned model and the comparison of models."""

from __future__ import annotations

import hashlib
import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from compare import differences, duckdb_result
from revlens.operators.sampling import split_groups
from revlens.plans import files, rating, sequences
from revlens.plans.oracles import ORACLES
from revlens.sources.tables import current_version


def test_history_with_ties_edits_and_early_loads(spark, scratch):
    """Made-up deliveries at few moments: products change, loads tie, come out of order or precede the review."""
    rng = np.random.default_rng(5)
    rows = []
    for review in range(150):
        written = int(rng.integers(0, 12))
        for version in range(1, 1 + int(rng.integers(1, 5))):
            rows.append((review, int(rng.integers(0, 3)), rng.choice([None, 1, 2]), rng.choice([None, "good"], p=[.2, .8]),
                         rng.choice([None, -1, 1, 3, 5, 6]), written, int(rng.integers(0, 12)), version))
    rows += rows[::7]
    feed = pd.DataFrame(rows, columns=["review_id", "product_id", "reviewer_id", "review_text", "rating",
                                       "reviewed_at", "loaded_at", "version"])
    feed = feed.astype({"reviewer_id": "Int64", "rating": "Int32"})
    for name in ("reviewed_at", "loaded_at"):
        feed[name] = pd.Timestamp("2024-03-01", tz="UTC") + pd.to_timedelta(feed[name] * 20, unit="min")
    feed.to_parquet(f"{scratch}/product_reviews.parquet", coerce_timestamps="us")
    got = rating.rating_history_features(spark, scratch).toPandas()
    assert len(got) > 50 and got.product_n.max() > 5
    assert differences(got, duckdb_result(scratch, ORACLES["rating_history_features"])) is None


@pytest.mark.parametrize("n", [0, 1, 7, 9000])
def test_groups_stay_on_one_side(spark, n):
    names = [f"text {i}" for i in range(n)]
    df = spark.createDataFrame([(t, r) for t in names for r in range(2)], "t string, r int")
    rows = split_groups(df, "t", test_size=0.2, seed=7).collect()
    by_hash = sorted(names, key=lambda t: hashlib.md5(f"7:{t}".encode()).hexdigest())
    test = set(by_hash[:math.ceil(0.2 * n)])
    assert Counter((r.t, r.r, r.split) for r in rows) == Counter(
        (t, r, "test" if t in test else "train") for t in names for r in range(2))


def test_merged_feeds_hold_every_record_once(spark, smoke_dir):
    feeds = [[(r.review_text, r.rating) for r in rating.labelled(spark, smoke_dir).collect()],
             [(r.text, r.rating) for r in files.read_rated_lines(spark, smoke_dir).collect()],
             [(r.product_review, r.ratings) for r in files.drop_missing_reviews(spark, smoke_dir).collect()]]
    counts = [Counter((" ".join(t.lower().split()), r) for t, r in feed) for feed in feeds]
    got = rating.merge_training_feeds(spark, smoke_dir).toPandas()
    assert not got.duplicated(["norm_text", "rating"]).any()
    for column, want in zip(("n_reviews", "n_lines", "n_csv"), counts):
        assert {(r.norm_text, r.rating): getattr(r, column) for r in got.itertuples() if getattr(r, column)} == want
    assert set(zip(got.text, got.rating)) <= {pair for feed in feeds for pair in feed}
    assert (got.text.map(lambda t: " ".join(t.lower().split())) == got.norm_text).all()
    sides = got.groupby("norm_text").split.agg(["nunique", "first"])
    assert (sides["nunique"] == 1).all() and (sides["first"] == "test").sum() == math.ceil(0.2 * len(sides))


def test_models_are_compared_on_the_same_reviews(spark, smoke_dir, monkeypatch):
    monkeypatch.setattr(sequences.tokens, "MAX_POSITIONS", 60)
    shares = sequences.score_candidate_ratings(spark, smoke_dir).toPandas().dropna()
    mean = (shares.rating * shares.share).groupby(shares.review_id).sum()
    got = {(r.quarter, r.model): r for r in sequences.compare_rating_models(spark, smoke_dir).collect()}
    quarters = [rows.toPandas() for _, rows in rating.backtest_scores(spark, smoke_dir)]
    assert len(got) == 2 * len(quarters)
    for rows in quarters:
        both = rows.set_index("review_id").join(mean.rename("sequence"), how="inner")
        assert 0 < len(both) < len(rows)
        for model, scores in (("linear", both.score), ("sequence", both.sequence)):
            r = got[rows.quarter[0], model]
            assert r.n == len(both) and r.rss == pytest.approx(((both.label - scores) ** 2).sum())
            assert r.accuracy == pytest.approx((np.clip(np.rint(scores), 1, 5) == both.label).mean())
