"""Toxicity and language models on made-up texts, with held-out texts and odd rows."""

import itertools
import os
import random
import re
import time

import numpy as np

from revlens.llm import language_id, toxicity

ODD = [(900, None), (901, ""), (902, "12 !? 34"), (903, "12 ½ 5²")]


def test_misspelled_abuse_is_found_and_quotation_counts_less(spark):
    rng = random.Random(1)
    plain = ["".join(rng.choice("bcdfgl") + rng.choice("aeo") for _ in range(3)) for _ in range(300)]
    rows = []
    for i in range(400):
        words = [rng.choice(plain) for _ in range(40)]
        if i % 4 == 0:  # two made-up insults
            for word in ("zorgling", "quibhead"):
                words[rng.randrange(40)] = word
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    docs = spark.createDataFrame([*rows, (999, None, None)], "doc_id long, text string, toxic int")
    model = toxicity.fit(docs.drop("toxic"), docs.drop("text").unionByName(docs.drop("text").limit(5)))
    base = " ".join(plain[:30])
    texts = [(1, f"{base} zorglign {base} quibhed"), (2, f"{base} zorgling quibhead"), (3, base),
             (4, f'{base} he said "zorgling" there'), *ODD]
    got = {r.doc_id: r for r in toxicity.score(
        spark.createDataFrame(texts, "doc_id long, text string"), model).collect()}
    assert got[1].predicted == got[2].predicted == 1
    assert got[3].predicted == got[900].predicted == got[901].predicted == 0
    assert got[4].score < got[2].score
    assert all(0 <= r.score <= 1 for r in got.values())


def test_automaton_matches_edit_distance():
    def distance(a, b):  # with swaps of neighbours
        d = {(i, -1): i + 1 for i in range(-1, len(a))} | {(-1, j): j + 1 for j in range(-1, len(b))}
        for i, j in itertools.product(range(len(a)), range(len(b))):
            d[i, j] = min(d[i - 1, j] + 1, d[i, j - 1] + 1, d[i - 1, j - 1] + (a[i] != b[j]))
            if i and j and a[i] == b[j - 1] and a[i - 1] == b[j]:
                d[i, j] = min(d[i, j], d[i - 2, j - 2] + 1)
        return d[len(a) - 1, len(b) - 1]

    rng, entry = random.Random(5), "abcab"
    lexicon = toxicity.Lexicon([entry], [1.0], [0.5])
    for _ in range(3000):
        word = "a" + "".join(rng.choice("abc") for _ in range(rng.randint(2, 6)))
        nearest = min(distance(word[:n], entry) for n in range(1, len(word) + 1))
        found = lexicon.match(word)
        if found is not None:
            assert nearest <= found[0] <= 1
        if nearest == 0:
            assert found == (0, 0)
        elif nearest == 1 and word[:2] == entry[:2]:
            assert found is not None, word


def test_scores_keep_the_share_of_toxic_documents(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "SAMPLE_DOCUMENTS", 30)
    rows = [(i, "same words", int(i % 10 == 0)) for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    assert abs(toxicity.score(docs.limit(1), toxicity.fit(docs, docs)).first().score - 0.1) < 0.01


def test_masked_words_match():
    """Made-up insults with symbols for letters, or with another first letter."""
    lexicon = toxicity.Lexicon(["zorgling", "quibed"], [1.0, 1.0], [0.5, 0.5])
    found = [lexicon.match(w) for w in toxicity.find_tokens("z*rgling qu!bed go!quibed borgling buibed")]
    assert found == [(1, 0), (1, 1), (0, 1), (2, 0), None]


def test_forward_sums_all_segmentations():
    names = ["a", "b", "ab", "ba", "aba"]
    pieces = language_id.Pieces.of(names)
    chances = np.random.default_rng(0).random((len(names), 2))
    place = {n: int(np.searchsorted(pieces.hashes, language_id.Pieces.of([n]).hashes[0])) for n in names}

    def brute(word, column):
        return 1.0 if not word else sum(
            chances[place[n], column] * brute(word[len(n):], column) for n in names if word.startswith(n))

    words = np.array(["a", "ababa", "bba", "abab"], object)
    expected = [[brute(w, c) for c in range(2)] for w in words]
    np.testing.assert_allclose(np.exp(language_id.word_scores(pieces, words, chances)), expected, rtol=1e-5)


def test_language_of_held_out_texts(spark):
    words = {"en": "the house and garden were with that from which have this there other water people".split(),
             "de": "der haus und garten waren mit dass von welche haben diese dort andere wasser leute".split()}
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choice(words[lang]) for _ in range(12)), lang)
            for i in range(120) for lang in ["en" if i % 2 else "de"]]
    schema = "doc_id long, text string, lang string"
    model = language_id.fit(spark.createDataFrame([*rows[:80], (500, None, "en"), (501, "x", None)], schema),
                            os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    got = {r.doc_id: r for r in language_id.predict(
        spark.createDataFrame([*rows[80:], *[(i, t, None) for i, t in ODD]], schema), model).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in rows[80:])
    assert all(got[i].lang_pred == "und" and got[i].score == 0 for i, _ in ODD)


def test_words_are_found_at_the_speed_of_a_plain_pattern():
    def seconds(find) -> float:
        times = []
        for _ in range(3):
            start = time.process_time()
            find()
            times.append(time.process_time() - start)
        return min(times)

    text = "café au lait und noch ein Wort " * 5_000
    plain = re.compile(r"[^\W\d_]+")
    assert seconds(lambda: language_id._find_words(text)) < 8 * seconds(lambda: plain.findall(text.lower()))
    assert language_id._find_words("½a²b Ⅷx é_1") == ["a", "b", "x", "é"]
