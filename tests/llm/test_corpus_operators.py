"""Near duplicates, leaks, token files, mixing and URLs against brute force; texts are made up."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from revlens.llm import decontamination, mixing, near_duplicates, token_files, url_filter

DOCS = "doc_id long, text string, source string, lang string, topic string"


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(11)
    words = ["".join(rng.choice("aeioubdgklmnrst") for _ in range(rng.randint(2, 7))) for _ in range(900)]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randint(30, 160))) for _ in range(40)]
    for i in range(60):  # near copies with one to nine other words
        copy = texts[i % 12].split()
        for _ in range(rng.randint(1, 9)):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        texts.append(" ".join(copy))
    return [*texts, texts[3], texts[3].upper(), None, "", "hi", "hi", "two words"]


def brute_force_groups(texts):
    """The smallest index of each text's group, from comparing all pairs."""
    sets = {i: {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))}
            for i, t in enumerate(texts) if (w := (t or "").lower().split())}
    root = {i: i for i in range(len(texts))}
    for a in sets:
        for b in sets:
            if a < b and root[a] != root[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    return root


def test_groups_hold_every_link(spark, corpus):
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(corpus)], DOCS)
    group = {r.doc_id: r.group_id for r in near_duplicates.duplicate_groups(docs).collect()}
    root = brute_force_groups(corpus)
    assert group == root
    kept = near_duplicates.drop_duplicates(docs.unionByName(docs)).collect()
    assert sorted(r.doc_id for r in kept) == sorted(set(root.values()))
    assert near_duplicates.drop_duplicates(docs.limit(0)).count() == 0


def test_texts_at_the_edge_of_a_large_group_join_it(spark, monkeypatch):
    """Many copies of one made-up text, each with other words: some match few others only."""
    rng = random.Random(5)
    base = [f"w{rng.randrange(5000)}" for _ in range(200)]
    texts = []
    for i in range(300):
        copy = list(base)
        for place in rng.sample(range(200), rng.randint(2, 8)):
            copy[place] = f"x{rng.randrange(10 ** 6)}"
        texts.append(" ".join(copy))
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], DOCS)
    compared = []
    verified = near_duplicates.verified
    monkeypatch.setattr(near_duplicates, "verified",
                        lambda pairs, sketches: compared.append(pairs.count()) or verified(pairs, sketches))
    root = brute_force_groups(texts)
    assert 1 < len(set(root.values())) < len(texts)
    exact = {r.doc_id: r.group_id for r in near_duplicates.duplicate_groups(docs, exhaustive=True).collect()}
    assert exact == root
    exhaustive, compared[:] = sum(compared), []
    group = {r.doc_id: r.group_id for r in near_duplicates.duplicate_groups(docs).collect()}
    assert group == root
    assert sum(compared) < exhaustive


def test_long_texts_at_the_limit_are_compared_whole(spark):
    rng = random.Random(8)
    texts = []
    for i in range(40):  # similarities of 0.77 to 0.83
        words = [f"w{rng.randrange(10 ** 6)}" for _ in range(1000)]
        copy = list(words)
        for k in range(19 + i % 8):
            copy[10 + 37 * k] = f"x{k}"
        texts += [" ".join(words), " ".join(copy)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    group = {r.doc_id: r.group_id for r in near_duplicates.duplicate_groups(docs).collect()}
    root = brute_force_groups(texts)
    assert 40 < len(set(root.values())) < 80
    assert group == root


def test_leaks_with_other_values_are_found(spark, corpus):
    question = ("If Peter has 12 apples and Anna buys 30 more apples for 4 dollars each "
                "then how many apples has Peter now?")
    other = question.replace("Peter", "Maria").replace("12", "7").replace("30", "9").replace("Anna", "Kurt")
    mixed = other[:60] + other[60:].replace("Maria", "Kurt")
    items = spark.createDataFrame([(1, question), (2, "too short"), (3, None), (4, question)],
                                  "item_id long, text string")
    texts = [*corpus, f"{corpus[0]} {question} {corpus[1]}", f"So. {other} Yes", mixed]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], DOCS)
    n = len(corpus)
    leaks = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, items).collect()}
    assert leaks == {(n, 1), (n, 4), (n + 1, 1), (n + 1, 4)}
    assert decontamination.remove_leaks(docs, items).count() == len(texts) - 2
    assert decontamination.find_leaks(docs, items.limit(0)).count() == 0


def leaking(spark, question, texts):
    """The places of the texts that hold the question."""
    items = spark.createDataFrame([(1, question)], "item_id long, text string")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r.doc_id for r in decontamination.find_leaks(docs, items).collect()}


def test_numbers_equal_by_chance_do_not_hide_a_leak(spark):
    question = ("James runs 3 sprints 3 times a week. He runs 60 meters each sprint. "
                "How many total meters does he run in a week?")
    other = question.replace("3 sprints 3 times", "4 sprints 5 times")
    equal = question.replace("3 sprints 3 times", "60 sprints 60 times")
    assert leaking(spark, question, [other, equal, "He runs 3 sprints 3 times a week and rests."]) == {0, 1}
    assert leaking(spark, other, [question]) == {0}


def test_names_that_begin_sentences_may_change(spark):
    question = "Tom has 5 apples. Tom gives 2 to Mary. Tom eats 1. How many are left?"
    other = question.replace("Tom", "Anna").replace("5", "9")
    assert leaking(spark, question, [other, question.lower().replace("mary", "Mary")]) == {0, 1}


def test_lists_of_other_values_are_no_leaks_but_copied_lists_are(spark):
    """Made-up lists: placeholders alone say nothing."""
    numbers = "Which of these numbers is the largest: " + " ".join(str(n * 37 % 101) for n in range(30))
    names = "Which of these people came first: " + " ".join(f"{a}{b}na" for a in "BDFGKL" for b in "aeiou")
    counting = "We count: " + " ".join(map(str, range(1000, 1100)))
    staff = "Our staff: " + " ".join(f"{a}{b}rt" for a in "MNPRST" for b in "aeiou")
    assert leaking(spark, numbers, [counting, staff, f"So: {numbers} Well", numbers[60:]]) == {2, 3}
    assert leaking(spark, names, [counting, staff, f"So: {names} Well"]) == {2}


def test_longer_lists_make_no_more_matches_than_words(spark):
    """Made-up lists of different numbers share no window, however long they are."""
    for length in (50, 200):
        rows = [(i, " ".join(str(i * 1000 + k) for k in range(length))) for i in range(5)]
        items = decontamination.template_windows(spark.createDataFrame(rows, "item_id long, text string"), "item_id")
        windows = items.where("names_open").groupBy("window").count()
        assert windows.agg(F.max("count")).first()[0] == 1


def test_token_files_read_back_what_the_tokenizer_gives(spark, corpus):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [*corpus, "Don't  stop\n\nI'm 12,5% sure\t<|endoftext|> é́ ΑΣ", "x" * 3000]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], DOCS)
    got = sorted(token_files.encode_corpus(docs, path, 2).collect())
    tokenizer, start = Tokenizer.from_file(path), 0
    for i, (text, row) in enumerate(zip(texts, got, strict=True)):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert tuple(row) == (i, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert token_files.encode_corpus(docs.limit(0), path, 2).count() == 0


def test_tokenizers_that_join_spaces_to_words_are_refused():
    with pytest.raises(ValueError, match="space"):
        token_files.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_damaged_record_is_refused(tmp_path):
    record = bytearray(token_files.pack_record(7, np.arange(9, dtype="<u2")))
    (tmp_path / "good").write_bytes(record)
    record[20] ^= 1
    (tmp_path / "bad").write_bytes(record)
    with open(tmp_path / "good", "rb") as f:
        assert [(i, list(ids)) for i, ids in token_files.read_records(f)] == [(7, list(range(9)))]
    with open(tmp_path / "bad", "rb") as f, pytest.raises(ValueError):
        list(token_files.read_records(f))


def test_mixture_meets_all_targets(spark):
    rng = random.Random(4)
    rows = [(i, "w " * rng.randint(1, 50), rng.choice("aaaab") if i % 9 else None, rng.choice("xxy"),
             rng.choice("pqq")) for i in range(600)]
    got = mixing.mixing_probabilities(spark.createDataFrame(rows, DOCS), 0.5).toPandas()
    assert len(got) == 600 and got.probability.between(0, 1).all() and got.probability.max() > 0.999
    expected = got.tokens * got.probability
    for kind in mixing.KINDS:
        target = got.groupby(kind).tokens.sum() ** 0.5
        share = expected.groupby(got[kind]).sum() / expected.sum()
        assert np.allclose(share, target / target.sum(), rtol=0.02)
    empty = spark.createDataFrame([], DOCS)
    assert mixing.mixing_probabilities(empty).count() == 0


def test_stray_document_does_not_thin_the_mixture(spark):
    rng = random.Random(6)
    rows = [(i, "w " * rng.randint(20, 60), rng.choice("aaab"), rng.choice("xxy"), rng.choice("pqq"))
            for i in range(2000)]
    stray = (2000, "w", "new", None, "p")
    for keep in (None, 0.7):
        before, after = (mixing.mixing_probabilities(spark.createDataFrame(r, DOCS), keep=keep).toPandas()
                         .set_index("doc_id").sort_index() for r in (rows, [*rows, stray]))
        assert len(after) == 2001
        assert np.allclose(before.probability, after.probability[:2000], rtol=0.01)
    assert np.isclose((after.tokens * after.probability).sum(), 0.7 * after.tokens.sum())


def test_url_list_has_no_false_positives(spark):
    rows = [(i, f"https://www.Site{i}.example.com/a/{i}/?b=2&utm_x=1&a=1#top") for i in range(3000)]
    odd = [(-1, None), (-2, "no host"), (-3, "http://x.net"), (-4, "http://x.net/a"), (-5, "http://net/b")]
    listed = [(f"http://site{i}.example.com/a/{i}?a=1&b=2",) for i in range(0, 3000, 7)] + [(None,)]
    rules = [url_filter.Rule("net", "/", "block"), url_filter.Rule("x.net", "/a", "allow")]
    got = {r.page_id: r for r in url_filter.judge_urls(
        spark.createDataFrame(rows + odd, "page_id long, url string"),
        spark.createDataFrame(listed, "url string"), rules).collect()}
    assert len(got) == 3005
    assert {i for i, r in got.items() if r.is_listed} == set(range(0, 3000, 7))
    assert all((got[i].verdict == "block") == (i % 7 == 0) for i in range(3000))
    assert [(got[i].rule, got[i].verdict) for i in range(-5, 0)] == [
        ("net/", "block"), ("x.net/a", "allow"), (None, "allow"), (None, "allow"), (None, "allow")]


def test_canonical_url_column(spark):
    url = url_filter.canonical_url(F.lit("HTTP://WWW.A.com:80/B/?ref=1&z=1&c=2"))
    assert spark.range(1).select(url).first()[0] == "a.com/B?c=2&z=1"


def test_mixed_documents_are_the_sampled_ones_with_all_their_columns(spark):
    rows = [(i if i % 50 else None, "one two " * (i % 7), "big" if i % 10 else None, "en" if i % 3 else "de", i, "x")
            for i in range(1, 401)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, Combination int, "
                                       "probability string")
    sampled = mixing.mixing_probabilities(mixing.with_topic(docs), keep=0.5).where("sampled and doc_id is not null")
    got = mixing.mix_documents(docs, keep=0.5)
    assert got.columns == docs.columns and 0 < sampled.count() < 392
    assert {tuple(r) for r in got.collect()} == {r for r in rows if r[0] is None} | {
        rows[r.doc_id - 1] for r in sampled.collect()}


def test_rows_that_repeat_id_and_text_are_reduced_to_one(spark):
    text = "a text of enough words to be told from every other one here"
    rows = [(1, text, "a"), (1, text, "b"), (2, text, "a"), (3, None, "a"), (3, None, "b"), (3, "", "a"),
            (None, text, "a"), (None, text, "b"), (None, None, "a")]
    got = near_duplicates.drop_duplicates(spark.createDataFrame(rows, "doc_id long, text string, row_hash string"))
    assert got.columns == ["doc_id", "text", "row_hash"]
    assert sorted([tuple(r)[:2] for r in got.collect()], key=repr) == sorted(
        [(1, text), (3, None), (3, ""), (None, text), (None, None)], key=repr)
