"""Quality counts and shards against plain Python."""

import random
import re
import zlib

from revlens.llm import quality, sharding

DOCS = "doc_id long, text string, lang string, source string, shard string"


def texts():
    rng = random.Random(3)
    words = "the of and a to in river house walked slowly under green trees near old stone bridge".split()
    prose = [" ".join(rng.choice(words) for _ in range(rng.randint(5, 300))) for _ in range(40)]
    odd = [None, "", " \n\t", "one", "same line\nsame line\n\nsame line", " ".join("abcdefgh" * 9),
           "x" * 50_000, "# $ | <a> %", "a\x0bb\x0cc d e", "\n".join(["a b c d e f g h i j"] * 5)]
    return prose + odd + prose[:3]


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered))


def test_quality_counts_match_plain_python(spark):
    rows = [(i, t, None if i % 5 == 0 else "en", "s", "x") for i, t in enumerate(texts())]
    got = {r.doc_id: r for r in quality.judge_quality(spark.createDataFrame(rows, DOCS)).collect()}
    assert len(got) == len(rows)
    for i, text, *_ in rows:
        r, expected = got[i], counts(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected, text
        assert r.base_failed == (expected[0] < 20 or 100 * expected[4] > 30 * expected[0])
        assert not (r.kept and r.base_failed)


def test_symbol_litter_is_dropped_and_prose_kept(spark):
    prose = [t for t in texts()[:40] if len(t.split()) >= 60]
    litter = " ".join(w + "%%%###$$$" for w in prose[0].split())
    rows = [(i, t, "en", None, None) for i, t in enumerate([*prose, litter])]
    kept = {r.doc_id for r in quality.drop_low_quality(spark.createDataFrame(rows, DOCS)).collect()}
    assert len(prose) not in kept and len(kept) >= 0.9 * len(prose)


def test_a_rare_language_is_not_its_own_reference(spark):
    """Made-up litter in a language of one document is dropped, and prose in another one kept."""
    prose = [t for t in texts()[:40] if len(t.split()) >= 60]
    litter = " ".join(w + "%%%###$$$" for w in prose[0].split())
    rows = [(i, t, "en", None, None) for i, t in enumerate(prose)] + [
        (100, litter, "xx", None, None),
        (101, " ".join(f"{a}{b}lo metsä" for a in "hjklmnprst" for b in "aeiouyäö"), "fi", None, None)]
    got = {r.doc_id: r for r in quality.judge_quality(spark.createDataFrame(rows, DOCS)).collect()}
    assert not got[100].kept and not got[100].base_failed
    assert got[101].kept and got[101].word_distance is None


def test_short_keyword_lists_are_dropped_and_short_prose_kept(spark):
    prose = [t for t in texts()[:40] if len(t.split()) >= 60]
    short = " ".join(prose[0].split()[:50])
    keywords = " ".join(f"{a}{b}widget" for a in "bcdfg" for b in "aeiouy")  # thirty words, made up
    rows = [(i, t, "en", None, None) for i, t in enumerate([*prose, short, keywords])]
    kept = {r.doc_id for r in quality.drop_low_quality(spark.createDataFrame(rows, DOCS)).collect()}
    assert len(prose) in kept and len(prose) + 1 not in kept


def test_shards_are_contiguous_gapless_and_even(spark):
    rows = [(i * 7 % 1000, t, "en", "s", "x") for i, t in enumerate(texts() * 4) if len(t or "") < 5000]
    docs = spark.createDataFrame([*rows, rows[0], (None, "x", None, None, None)], DOCS)
    index = sharding.shard_index(docs, 6).collect()
    order = sorted(index, key=lambda r: (r.shard, r.slot))
    assert len(index) == len(rows) + 2
    ids = [-1 if r.doc_id is None else r.doc_id for r in order]
    assert ids == sorted(ids)
    total, biggest = sum(r["size"] for r in index), max(r["size"] for r in index)
    for shard in range(6):
        own = [r for r in order if r.shard == shard]
        assert [r.slot for r in own] == list(range(len(own)))
        assert abs(sum(r["size"] for r in own) - total / 6) <= biggest
    by_id = {(r.doc_id, r.text_crc32): r.shard for r in index}
    for r in sharding.shard_documents(docs, 6).collect():
        assert r.shard == by_id[r.doc_id, zlib.crc32((r.text or "").encode())]
    assert sharding.shard_documents(docs.limit(0), 6).count() == 0
