"""Keep documents whose letters and common words are spread as in their language.

Two histograms describe a document: its characters by class, and its words
by which common word of the language they are (or none). Each is compared
with the language's reference by the Jensen-Shannon distance (0: equal,
1: nothing in common). Tables, symbol litter and keyword lists lie far from
any prose. The references are computed from all documents. A language of a few
documents can't tell what is usual in it: those are compared with the
characters of the whole corpus, and not by their words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.common import bind, staged, without, words

SYMBOLS = r"[#*$%&|<>]"
#: Character classes of the first histogram; marks are what is left in words.
CLASSES = ["letters", "digits", "symbols", "marks", "spaces"]
WINDOW = 8
MIN_WORDS, MAX_REPEATED_PERCENT = 20, 30
#: A common word has at most this many letters, as nearly all function words do.
COMMON_LETTERS = 5
#: Common words kept for each language.
COMMON_WORDS = 16
#: A language has references of its own from this many documents on.
MIN_LANGUAGE_DOCUMENTS = 20
#: Shorter documents are not judged by their characters, or by their words.
MIN_CHARACTERS, MIN_PLAIN_WORDS = 200, 20
#: The largest distance by characters, and by characters and words added up.
MAX_CLASS_DISTANCE, MAX_SUMMED_DISTANCE = 0.3, 0.40
#: Texts of fewer plain words stray further by chance, so their limit is wider.
FULL_PLAIN_WORDS, MAX_SHORT_SUMMED_DISTANCE = 60, 0.48


def count_matches(text: Column, pattern: str) -> Column:
    """How many characters of a text match a one-character pattern."""
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def window_hashes(tokens: Column) -> Column:
    """A hash of every window of ``WINDOW`` (8) words, made by joining halves three times."""
    def joined(width: int):
        return lambda h: F.zip_with(h, F.slice(h, width + 1, F.size(h)), lambda x, y: F.xxhash64(x, y))

    single = F.transform(tokens, lambda w: F.xxhash64(w))
    pairs = bind(single, joined(1))
    eights = bind(bind(pairs, joined(2)), joined(4))
    return F.slice(eights, 1, F.size(tokens) - (WINDOW - 1))  # the rest run past the end


def repeated_window_words(tokens: Column) -> Column:
    """Words inside 8-word windows that occur twice or more in the text, first ones included."""
    def covered(ordered: Column) -> Column:
        # equal hashes are neighbours in this order: keep the places of those that have one
        twice = F.filter(ordered, lambda x, k: (
            (x["hash"] == F.get(ordered, k - 1)["hash"]) | (x["hash"] == F.get(ordered, k + 1)["hash"])))
        return bind(F.sort_array(F.transform(twice, lambda x: x["at"])), lambda at: F.aggregate(
            F.transform(at, lambda p, k: F.least(
                F.lit(WINDOW), F.coalesce(F.get(at, k + 1) - p, F.lit(WINDOW)))),
            F.lit(0).cast("long"), lambda total, x: total + x))

    def repeats(hashes: Column) -> Column:
        placed = F.transform(hashes, lambda x, i: F.struct(x.alias("hash"), i.alias("at")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")) \
            .otherwise(bind(F.sort_array(placed), covered))

    return F.when(F.size(tokens) <= WINDOW, F.lit(0).cast("long")) \
        .otherwise(bind(window_hashes(tokens), repeats))


def plain_words(text: Column) -> Column:
    """Lower-case runs of letters."""
    return F.array_remove(F.split(F.lower(text), r"\P{L}+"), "")


def common_words(docs: DataFrame) -> DataFrame:
    """Per ``language`` the most frequent short words of all its documents: ``common``."""
    short = F.filter(plain_words(F.col("text")), lambda w: F.length(w) <= COMMON_LETTERS)
    counts = docs.select("language", F.explode(short).alias("word")).groupBy("language", "word").count()
    first = Window.partitionBy("language").orderBy(F.col("count").desc(), "word")
    return (counts.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= COMMON_WORDS)
            .groupBy("language").agg(F.sort_array(F.collect_list(F.struct("rank", "word"))).alias("top"))
            .select("language", F.col("top.word").alias("common")))


def common_word_counts(plain: Column, common: Column) -> Column:
    """How often each word of ``common`` occurs in ``plain``, then all other words."""
    places = F.transform(F.filter(plain, lambda w: F.length(w) <= COMMON_LETTERS),
                         lambda w: F.array_position(common, w))
    return bind(places, lambda at: F.concat(
        F.transform(common, lambda _, k: F.size(at) - F.size(F.array_remove(at, (k + 1).cast("long")))),
        F.array(F.size(plain) - F.size(F.filter(at, lambda p: p > 0)))))


def measure(text: Column, common: Column) -> Column:
    """Everything a text is judged by, as one struct; ``text`` must not be null.

    ``n_dup_lines`` counts lines with a word that equal an earlier line.
    """
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return bind(words(text), lambda w: bind(plain_words(text), lambda plain: F.struct(
        F.length(text).alias("n_chars"),
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        count_matches(text, SYMBOLS).alias("n_symbols"),
        bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_window_words(w).alias("n_repeat_words"),
        F.length(F.array_join(plain, "")).alias("n_letters"),
        count_matches(text, r"\p{N}").alias("n_digits"),
        F.size(plain).alias("n_plain"),
        common_word_counts(plain, common).alias("common_counts"))))


def shares(counts: Column) -> Column:
    """Counts as shares of their sum; all 0 where there is nothing to share."""
    return bind(counts, lambda c: bind(
        F.greatest(F.aggregate(c, F.lit(0.0), lambda s, x: s + x), F.lit(1.0)),
        lambda total: F.transform(c, lambda x: x / total)))


def jensen_shannon(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance, base 2, of two arrays of shares."""
    def part(x: Column, other: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (x + other))).otherwise(0.0)

    terms = F.zip_with(p, q, lambda x, y: part(x, y) + part(y, x))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda s, x: s + x), F.lit(0.0)) / 2)


def judge_quality(docs: DataFrame) -> DataFrame:
    """One row per document: its counts, ``base_failed``, both distances and ``kept``.

    A document fails the base rules with under 20 words, or when over 30 % of
    its words are in repeated 8-word windows. Of the others, those far from
    their language's reference in characters or in common words are not
    kept. A language's reference is the mean histogram of its documents that
    pass the base rules; under 20 of them, the characters are compared with those of all
    documents that pass, and the words with nothing. A distance is null, and rejects nothing, for texts
    under its minimum length. Null and empty texts have no words and fail.
    Documents without a language are compared with each other. Repeated rows
    are judged each; other columns are ignored.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                        F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("language"))
    # one short row a language: written first, so that Spark knows whether it may broadcast them
    measured = texts.join(staged(common_words(texts), "common-words"), "language", "left").select(
        "doc_id", "language", measure(
            F.col("text"), F.coalesce("common", F.array().cast("array<string>"))).alias("m"))
    counted = staged(measured.select("doc_id", "language", "m.*"), "quality-counts").withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))

    marks = F.col("word_chars") - F.col("n_letters") - F.col("n_digits") - F.col("n_symbols")
    histograms = counted.withColumns({
        "classes": shares(F.array("n_letters", "n_digits", "n_symbols", F.greatest(marks, F.lit(0)),
                                  F.col("n_chars") - F.col("word_chars"))),
        "common": shares(F.col("common_counts"))})
    by_class = [F.avg(F.col("classes")[i]) for i in range(len(CLASSES))]
    by_word = [F.avg(F.get("common", F.lit(i))) for i in range(COMMON_WORDS + 1)]
    passed = histograms.where("not base_failed")
    references = staged(passed.groupBy("language").agg(
        F.count("*").alias("n"), F.array(*by_class).alias("class_reference"),
        F.array_compact(F.array(*by_word)).alias("word_reference"))
        .where(F.col("n") >= MIN_LANGUAGE_DOCUMENTS).drop("n"), "language-references")
    overall = passed.agg(F.array(*by_class).alias("classes")).first()["classes"]
    class_distance = F.when(F.col("n_chars") >= MIN_CHARACTERS,
                            jensen_shannon(F.col("classes"), F.coalesce(
                                "class_reference", F.array(*map(F.lit, overall)).cast("array<double>"))))
    word_distance = F.when((F.col("n_plain") >= MIN_PLAIN_WORDS) & F.col("word_reference").isNotNull(),
                           jensen_shannon(F.col("common"), F.col("word_reference")))
    return (histograms.join(references, "language", "left")
            .withColumns({"class_distance": class_distance, "word_distance": word_distance})
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed",
                    (~F.col("base_failed")
                     & (F.coalesce("class_distance", F.lit(0.0)) <= MAX_CLASS_DISTANCE)
                     & (F.coalesce(F.col("class_distance") + F.col("word_distance"), F.lit(0.0))
                        <= F.when(F.col("n_plain") < FULL_PLAIN_WORDS, MAX_SHORT_SUMMED_DISTANCE)
                        .otherwise(MAX_SUMMED_DISTANCE))).alias("kept"),
                    "class_distance", "word_distance"))


def drop_low_quality(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents that ``judge_quality`` rejects; those without an id stay."""
    return without(docs, judge_quality(docs).where("not kept"), "rejected")
