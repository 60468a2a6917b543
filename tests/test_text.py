"""Text rules: normalization, symbol stripping, terms."""

from pyspark.sql import functions as F

from revlens.functions.text import (collapse_whitespace, is_blank, normalize_text, strip_symbols,
                                    terms, trim_whitespace)


def _one(spark, expr, value):
    return spark.createDataFrame([(value,)], "t string").select(expr(F.col("t")).alias("o")).first()["o"]


def test_normalize_deletes_commas_and_full_stops(spark):
    assert _one(spark, normalize_text, "Snug,warm. 4.5 Stars!") == "snugwarm 45 stars!"
    assert _one(spark, normalize_text, "") == ""
    assert _one(spark, normalize_text, None) is None


def test_normalize_uses_full_unicode_lowercase(spark):
    assert _one(spark, normalize_text, "İ") == "i̇"
    assert _one(spark, normalize_text, "ΣΑΣ") == "σας"
    twice = _one(spark, lambda c: normalize_text(normalize_text(c)), "A,B.C Über")
    assert twice == _one(spark, normalize_text, "A,B.C Über")


def test_terms_are_runs_of_two_or_more_word_characters(spark):
    got = _one(spark, lambda c: terms(normalize_text(c)), "Snug,warm. 4.5 Stars!")
    assert got == ["snugwarm", "45", "stars"]
    got = _one(spark, lambda c: terms(normalize_text(c)), "It’s well-made 😀 über_x a")
    assert got == ["it", "well", "made", "über_x"]


def test_strip_symbols_keeps_ascii_alphanumerics_and_whitespace(spark):
    assert _one(spark, strip_symbols, "Snug,warm. 4.5 Stars!") == "Snugwarm 45 Stars"
    assert _one(spark, strip_symbols, "It’s well-made 😀 über_x") == "Its wellmade  berx"
    assert _one(spark, strip_symbols, "😀😀") == ""
    assert _one(spark, strip_symbols, "a b c\td") == "a b c\td"


def test_whitespace_follows_python_semantics(spark):
    text = "\t\x1c a b 　\r"
    assert _one(spark, trim_whitespace, text) == text.strip()
    assert _one(spark, collapse_whitespace, " a \t\n b ") == "a b"
    assert _one(spark, trim_whitespace, "﻿x ") == "﻿x"
    assert _one(spark, is_blank, "  \n") is True
