"""Byte-level BPE tokens, training examples and padded batches."""

from __future__ import annotations

import math
import os

import pytest
from revlens.plans import sequences


def test_prepare_training_batches_laws(spark, smoke_dir):
    batches = sequences.prepare_training_batches(spark, smoke_dir).collect()
    split = {r.review_id: r.split for r in sequences.build_examples(spark, smoke_dir).collect()}
    n = len(split)
    n_test = sum(1 for s in split.values() if s == "test")
    assert n_test == math.ceil(0.2 * n)
    per_epoch = {}
    for b in batches:
        assert len(b.input_ids) == len(b.attention_mask) == len(b.labels)
        width = len(b.input_ids[0])
        assert all(len(ids) == width for ids in b.input_ids)
        per_epoch[(b.split, b.epoch)] = per_epoch.get((b.split, b.epoch), 0) + len(b.labels)
    assert {k: v for k, v in per_epoch.items() if k[0] == "train"} == \
        {("train", e): n - n_test for e in range(10)}
    assert per_epoch[("test", 0)] == n_test


def test_take_examples_counts(spark, smoke_dir):
    ex = sequences.build_examples(spark, smoke_dir)
    n_train = ex.where("split = 'train'").count()
    got = sequences.take_examples(spark, smoke_dir).collect()
    assert len(got) == math.ceil(n_train / 10)
    assert sorted(r.pos for r in got) == list(range(0, n_train, 10))


def test_token_counts_shuffle_no_row_for_each_review_and_token(spark, scratch):
    rows = [(1, 1, "no no no"), (2, 1, " no yes"), (2, 2, " no"), (3, 1, ""), (4, 1, None)]
    spark.createDataFrame(rows, "review_id long, version int, review_text string").write.parquet(
        f"{scratch}/product_reviews.parquet")
    counts = sequences.token_frequency(spark, scratch)
    assert {(r.occurrences, r.reviews) for r in counts.collect()} == {(1, 1), (3, 2)}
    plan = counts._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate") == 2  # current reviews, and one sum for each token


def test_batches_need_no_text_features(spark, scratch, monkeypatch):
    from revlens.plans import rating

    def refuse(*args, **kwargs):
        raise AssertionError("built features that nobody reads")

    monkeypatch.setattr(rating, "build_corpus", refuse)
    spark.createDataFrame([(i, 1, f"made up {i}", 3) for i in range(10)],
                          "review_id long, version int, review_text string, rating int").write.parquet(
        f"{scratch}/product_reviews.parquet")
    rows = sequences.assign_batches(spark, scratch).collect()
    assert sorted((r.split, r.epoch) for r in rows) == sorted(
        [("test", 0)] * 2 + [("train", epoch) for epoch in range(10) for _ in range(8)])
