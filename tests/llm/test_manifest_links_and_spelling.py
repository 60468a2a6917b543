"""Embedding links, document manifests and spelling variants against brute force."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from revlens.llm import embedding_duplicates, merkle, spelling

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, extra string"


# ------------------------------------------------------------ embeddings

def brute_links(vectors: dict[int, list[float]], limit: float = 0.9):
    ids = sorted(vectors)
    usable = {i: np.array(vectors[i], float) / max(map(abs, vectors[i])) for i in ids
              if vectors[i] and None not in vectors[i] and np.isfinite(vectors[i]).all() and any(vectors[i])}
    links, group = Counter(), {i: i for i in ids}
    for a, b in combinations(usable, 2):
        x, y = usable[a], usable[b]
        if len(x) == len(y) and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= limit:
            links.update((a, b))
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return {i: (links[i], group[i], group[i] == i) for i in ids}


def near_copies(seed: int) -> dict[int, list[float]]:
    """Made-up vectors: loners, a large tight group, a chain, and some that can't be compared."""
    rng = np.random.default_rng(seed)
    vectors = {i: rng.standard_normal(12).tolist() for i in range(100)}
    centre = rng.standard_normal(12)
    vectors |= {200 + i: (centre * (1 + i) + rng.standard_normal(12) * 0.05).tolist() for i in range(60)}
    vectors |= {300 + i: [math.cos(i / 4), math.sin(i / 4), *[0.0] * 10] for i in range(9)}
    return vectors | {400: None, 401: [], 402: [0.0] * 12, 403: [1.0, None, *[0.0] * 10],
                      404: [math.nan] * 12, 405: [math.inf] * 12, 406: [1.0, 0.0], 407: [2.0, 0.0], 408: [1e300] * 12}


def linked(spark, rows, **options):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, links string").repartition(5)
    return {r.vec_id: (r.n_links, r.component_id, r.kept)
            for r in embedding_duplicates.link_vectors(table, **options).collect()}


def test_links_equal_those_of_all_pairs(spark):
    vectors = near_copies(1)
    rows = [(i, v, "x") for i, v in vectors.items()]
    assert linked(spark, rows + rows[150:170]) == brute_links(vectors)  # repeated rows change nothing


def test_links_are_the_same_when_buckets_are_cut_into_blocks(spark, monkeypatch):
    monkeypatch.setattr(embedding_duplicates, "BLOCK_VECTORS", 16)
    monkeypatch.setattr(embedding_duplicates, "TILE", 7)
    vectors = near_copies(2)
    assert linked(spark, [(i, v, "x") for i, v in vectors.items()]) == brute_links(vectors)


def test_no_vectors_have_no_links(spark):
    assert linked(spark, []) == {}
    assert linked(spark, [(None, [1.0, 0.0], "x"), (3, [1.0, 0.0], "x")]) == {None: (0, None, True), 3: (0, 3, True)}


# -------------------------------------------------------------- manifest

def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_hash(row) -> str:
    doc_id, text, lang, source, n_chars, _ = row
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def climb(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The last hash over ``nodes``, and for each of them the hashes beside its way."""
    beside, own = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, members = [], []
        for k in range(0, len(nodes), 8):
            run = nodes[k:k + 8]
            for j in range(len(run)):
                for i in own[k + j]:
                    beside[i] += run[:j] + run[j + 1:]
            above.append(sha("".join(run)))
            members.append([i for group in own[k:k + 8] for i in group])
        nodes, own = above, members
    return nodes[0], beside


def brute_manifest(rows):
    langs = defaultdict(list)
    for row in sorted(rows, key=lambda r: (r[0], leaf_hash(r))):
        langs[row[2]].append(row)
    order = sorted(langs, key=lambda x: (x is not None, (x or "").encode()))
    trees = [climb([leaf_hash(r) for r in langs[x]]) for x in order]
    root, tops = climb([t[0] for t in trees])
    return root, sorted((r[0], leaf_hash(r), subroot, sha("".join(own + top)))
                        for x, (subroot, beside), top in zip(order, trees, tops) for r, own in zip(langs[x], beside))


def documents(counts: dict[str | None, int]):
    """Made-up documents; some hold nulls, some have the same text."""
    rows, k = [], 0
    for lang, n in counts.items():
        for _ in range(n):
            k += 1
            rows.append((k * 7 % 1009, None if k % 11 == 0 else f"Text É{k % 5}\n", lang, "web" if k % 3 else None,
                         k if k % 4 else None, "x"))
    return rows


@pytest.mark.parametrize("counts", [
    {"en": 1}, {"en": 8}, {"en": 9, None: 1}, {"en": 130, "de": 65, None: 3, "": 8, "zz": 1},
    {f"l{i:02d}": 1 + i % 3 for i in range(20)}])
def test_manifest_equals_a_tree_built_in_memory(spark, counts):
    rows = documents(counts)
    docs = spark.createDataFrame(rows, DOCUMENTS).repartition(3)
    manifest = merkle.build_manifest(docs)
    root, expected = brute_manifest(rows)
    altered = docs.withColumn("text", F.when(F.col("doc_id") % 2 == 0, F.upper("text")).otherwise(F.col("text")))
    got = merkle.verify(manifest, altered).collect()
    assert manifest.root == root
    assert sorted((r.doc_id, r.leaf, r.subroot, r.proof_sha256) for r in got) == expected
    texts = {r[0]: r[1] for r in rows}
    for r in got:
        same = r.doc_id % 2 == 1 or texts[r.doc_id] is None
        assert r.verified == same and (r.folded_root == root) == same and len(r.folded_root) == 64


def test_missing_documents_are_not_verified_and_repeated_rows_are(spark):
    rows = documents({"en": 20})
    rows += [rows[3], (rows[4][0], "another", "en", None, None, "x"), (None, "no id", "en", None, None, "x")]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    manifest = merkle.build_manifest(docs)
    assert manifest.root == brute_manifest(rows[:-1])[0]
    got = merkle.verify(manifest, docs.where(F.col("doc_id") != rows[0][0])).collect()
    assert len(got) == len(rows) - 1
    assert {r.doc_id for r in got if not r.verified} == {rows[0][0]}
    assert merkle.verify(merkle.build_manifest(docs.limit(0)), docs.limit(0)).count() == 0


# -------------------------------------------------------------- spelling

def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_spellings(words: list[str | None]):
    n = {w: k for w, k in Counter(w for w in words if w is not None).items() if len(w) >= 5 and k >= 3}
    near = {w: sorted((v for v in n if one_edit(w, v)), key=lambda v: (-n[v], v)) for w in n}
    form = {w: v[0] if v and n[v[0]] >= 2 * n[w] else None for w, v in near.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted((w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n)


def test_spellings_equal_those_of_all_pairs(spark):
    draw = random.Random(5)
    stems = ["".join(draw.choices("abcé", k=draw.randint(4, 9))) for _ in range(120)]
    words = []
    for stem in stems:  # made-up misspellings: letters lost, added, replaced
        for _ in range(draw.choice([1, 2, 4, 9])):
            at = draw.randint(0, len(stem))
            form = draw.choice([stem, stem[:at] + stem[at + 1:], stem[:at] + draw.choice("abé") + stem[at:],
                                stem[:at] + "c" + stem[at + 1:]])
            words += [form] * draw.choice([1, 3, 3, 7, 20])
    long = "ab" * 60  # longer than the tries are deep, with edits at both ends and in the middle
    words += [w for w in (long, "b" + long, long + "c", long[:60] + "é" + long[61:], long[:-1]) for _ in range(3)]
    words += ["house"] * 30 + ["houses"] * 9 + ["hosue"] * 3 + ["hous"] * 9 + ["houzes"] * 3 + [None] * 5
    table = spark.createDataFrame([(w, 1) for w in words], "word string, n int").repartition(4)
    got = spelling.group_spellings(table).select("word", "form", "root", "n", "n_near", "form_n").collect()
    assert sorted(map(tuple, got)) == brute_spellings(words)


def test_no_words_have_no_spellings(spark):
    texts = spark.createDataFrame([(1, None), (2, ""), (3, "12 ... a b")], "doc_id long, text string")
    assert spelling.letter_runs(texts).count() == 2
    assert spelling.group_spellings(spelling.letter_runs(texts)).count() == 0
    once = spark.createDataFrame([("alone",)] * 3, "word string")
    assert [tuple(r) for r in spelling.group_spellings(once).collect()] == [("alone", None, "alone", 3, 0, None)]


def test_letter_runs_lower_only_plain_capitals(spark):
    texts = spark.createDataFrame([(1, "Äpfel-MUS 3x ŁÓDŹ")], "doc_id long, text string")
    assert [r.word for r in spelling.letter_runs(texts).collect()] == ["Äpfel", "mus", "x", "Ód"]
