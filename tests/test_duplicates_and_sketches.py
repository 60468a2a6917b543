"""Duplicate detection and sketches against brute-force answers."""

from __future__ import annotations

import itertools
import os
import re

import numpy as np
import pandas as pd
import pytest

from revlens.operators.duplicates import near_duplicate_pairs
from revlens.plans import reports

WORDS = ("great soft warm bag strap zipper seller fast cheap broke after week love colour size fits "
         "small large return refund box smell battery charge screen bright dim sound loud quiet").split()


def _shingles(text: str, size: int = 5) -> set[tuple[str, ...]]:
    words = re.findall(r"\w+", text.lower())
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}


def _corpus(seed: int = 7) -> list[tuple[int, str]]:
    """Made-up reviews: a few templates with small edits, exact copies and unrelated texts."""
    rng = np.random.default_rng(seed)
    docs, rid = [], 0
    for _ in range(6):
        base = list(rng.choice(WORDS, size=int(rng.integers(30, 60))))
        for _ in range(int(rng.integers(2, 6))):
            words = list(base)
            for _ in range(int(rng.integers(0, 3))):
                words[int(rng.integers(0, len(words)))] = str(rng.choice(WORDS))
            text = " ".join(words)
            if rng.random() < 0.3:
                text = text.upper() + "  "
            docs.append((rid, text))
            rid += 1
    for _ in range(40):
        docs.append((rid, " ".join(rng.choice(WORDS, size=int(rng.integers(0, 40))))))
        rid += 1
    docs.append((rid, "too short"))
    return docs


def test_near_duplicates_meet_the_error_bounds(spark):
    docs = _corpus()
    df = spark.createDataFrame(docs, "review_id long, review_text string")
    got = {(r.review_id_a, r.review_id_b): r.similarity for r in near_duplicate_pairs(df).collect()}
    sets = {i: _shingles(t) for i, t in docs}
    truth = {}
    for (a, sa), (b, sb) in itertools.combinations(sorted(sets.items()), 2):
        if sa and sb:
            truth[(a, b)] = len(sa & sb) / len(sa | sb)
    for pair, sim in got.items():
        assert pair[0] < pair[1]
        assert truth[pair] >= 0.7
        assert abs(sim - truth[pair]) <= 0.1
    strong = [p for p, s in truth.items() if s >= 0.8]
    assert strong, "the made-up corpus must hold near duplicates"
    assert sum(p in got for p in strong) >= 0.9 * len(strong)


def test_exact_duplicates_ignore_case_and_spacing(spark, scratch):
    rows = [(1, 10, 1, "Great  bag", 1), (2, 11, 1, " great bag\t", 1), (3, 10, 1, "GREAT BAG", 1),
            (4, 12, 1, "Great bag!", 1), (5, 12, 1, "   ", 1), (6, 13, 1, "", 1), (7, 13, 1, None, 1),
            (1, 10, 1, "Great  bag", 1)]
    df = spark.createDataFrame(rows, "review_id long, product_id long, version int, review_text string, "
                                     "rating int")
    folder = os.path.join(scratch, "tables")
    df.write.parquet(os.path.join(folder, "product_reviews.parquet"))
    got = [tuple(r) for r in reports.exact_duplicate_reviews(spark, folder).collect()]
    assert got == [("great bag", 3, 2, 1)]


def _exact(smoke_dir):
    raw = pd.read_parquet(os.path.join(smoke_dir, "product_reviews.parquet"))
    return raw, raw.sort_values("version").groupby("review_id").tail(1)


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_distinct_reviewers_within_bounds(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    raw, _ = _exact(base)
    rows = raw[raw.reviewer_id.notna()]
    truth = rows.groupby("product_id").agg(n_rows=("reviewer_id", "size"),
                                           n=("reviewer_id", "nunique"))
    got = {r.product_id: (r.n_rows, r.approx_reviewers)
           for r in reports.approx_distinct_reviewers(spark, base).collect()}
    assert set(got) == set(truth.index)
    for pid, (n_rows, n) in truth.iterrows():
        assert got[pid][0] == n_rows
        if n < 100:
            assert got[pid][1] == n
        else:
            assert abs(got[pid][1] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_length_quantiles_within_one_percent_of_rank(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    _, cur = _exact(base)
    cur = cur[cur.review_text.notna()]
    got = {r.rating: r for r in reports.approx_length_quantiles(spark, base).collect()}
    for rating, grp in cur.groupby(cur.rating.fillna(-999)):
        lengths = np.sort(grp.review_text.str.len().to_numpy())
        row = got[None if rating == -999 else int(rating)]
        assert row.n == len(lengths)
        for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert value in set(lengths.tolist())
            lo = np.searchsorted(lengths, value, "left")
            hi = np.searchsorted(lengths, value, "right")
            target = q * len(lengths)
            slack = 0.01 * len(lengths) + 1
            assert lo - slack <= target <= hi + slack
