"""Find the usual spelling of rare word forms: words one edit away that are far more common.

All words form a trie, kept as a table of edges. A frontier of states (word,
position, node, edits) is joined with the edges level by level: a state
moves on where the next letter agrees, and may differ once. States that end
with one edit at the end of a word are neighbours.

An edit leaves the first or the second half of a word as it was. So there is
a second trie of reversed words, states start in the middle of each word, and
the crowded nodes near the roots are never searched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.common import staged

LETTERS = r"[A-Za-zÀ-ÿ]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MIN_LETTERS, MIN_OCCURRENCES = 5, 3
#: A form's usual spelling is at least this many times as frequent.
TIMES = 2
#: The tries end at this depth; what follows of longer words is compared as a whole.
DEEPEST = 48


def letter_runs(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``word`` for every run of Latin letters of every text, with A to Z lower-cased."""
    runs = F.regexp_extract_all(F.translate("text", CAPITALS, SMALL), F.lit(LETTERS), 0)
    return docs.select("doc_id", F.explode(runs).alias("word"))


def count_words(occurrences: DataFrame) -> DataFrame:
    """``word`` and ``n``: words of five letters or more that occur three times or more."""
    return (occurrences.where(F.char_length("word") >= MIN_LETTERS).groupBy("word").agg(F.count("*").alias("n"))
            .where(F.col("n") >= MIN_OCCURRENCES))


def both_ways(words: DataFrame) -> DataFrame:
    """``text``: each word after ``>`` and its reverse after ``<``, so that one trie holds both kinds."""
    return words.select(F.explode(F.array(
        F.concat(F.lit(">"), "word"), F.concat(F.lit("<"), F.reverse("word")))).alias("text"))


def half(text: Column) -> Column:
    """Letters of the first half of a text, the mark included."""
    return (F.floor((F.char_length(text) - 1) / 2) + 1).cast("int")


def trie_edges(texts: DataFrame) -> DataFrame:
    """``node`` (a beginning), its ``depth``, ``label`` and, for inner edges, whether a text ``ends`` there.

    An edge is one letter long where several texts go on with it; else its
    label is all that follows, and ``ends`` is null.
    """
    depths = F.sequence(F.lit(4), F.least(F.char_length("text"), F.lit(DEEPEST)))  # no text starts above depth 3
    below = texts.select("text", F.explode(depths).alias("to")).withColumn("child", F.expr("left(text, to)"))
    grouped = below.where(F.col("to") < DEEPEST).groupBy("child").agg(
        F.count("*").alias("n"), F.max("text").alias("text"), F.max(F.char_length("text") == F.col("to")).alias("ends"))
    depth = F.char_length("child") - 1
    inner = grouped.select(
        F.expr("left(child, char_length(child) - 1)").alias("node"), depth.alias("depth"),
        F.when(F.col("n") > 1, F.expr("right(child, 1)")).otherwise(
            F.expr("substring(text, char_length(child))")).alias("label"),
        F.when(F.col("n") > 1, F.col("ends")).alias("ends"))
    deep = below.where(F.col("to") == DEEPEST).select(
        F.expr("left(child, to - 1)").alias("node"), F.lit(DEEPEST - 1).alias("depth"),
        F.expr("substring(text, to)").alias("label"), F.lit(None).cast("boolean").alias("ends"))
    return inner.unionByName(deep)


def step(states: DataFrame, edges: DataFrame) -> DataFrame:
    """All states one level down; ``found`` is the neighbour where a state has come to the end of a word.

    ``rest`` is what follows of the word. Where the trie's word has one
    letter more, that letter is skipped. The opposite case is left out: it
    is found from the longer word.
    """
    first, after = F.expr("left(rest, 1)"), F.expr("substring(rest, 2)")
    is_last = F.col("ends").isNull()
    agrees = F.when(is_last, F.when(F.col("edits") == 0, F.levenshtein("rest", "label", 1) == 1)
                    .otherwise(F.col("rest") == F.col("label"))) \
        .otherwise((F.col("edits") == 0) | (first == F.col("label")))
    joined = states.join(edges, "node").where(agrees).withColumn("child", F.concat("node", "label"))

    def state(edits: Column, rest: Column) -> Column:
        return F.struct(edits.alias("edits"), rest.alias("rest"))

    one, differs = F.lit(1), (first != F.col("label")).cast("int")
    moves = (F.when(is_last, F.array(state(one, F.lit(""))))
             .when(F.col("edits") == 1, F.array(state(one, after)))
             .otherwise(F.array(state(differs, after), state(one, F.col("rest")))))
    at_end = (F.col("to.edits") == 1) & (F.col("to.rest") == "")
    return (joined.select("text", "child", "ends", F.explode(moves).alias("to"))
            .where(~at_end | F.coalesce("ends", F.lit(True)))
            .select("text", F.col("child").alias("node"), "to.edits", "to.rest",
                    F.when(at_end, F.col("child")).alias("found")))


def neighbours(words: DataFrame) -> DataFrame:
    """Pairs ``word``, ``near`` that one inserted, deleted or replaced letter tells apart, both ways round."""
    texts = staged(both_ways(words), "spelling-texts")
    edges = staged(trie_edges(texts), "trie-edges")
    start = texts.select("text", F.least(half(F.col("text")), F.lit(DEEPEST - 1)).alias("depth")).select(
        "text", "depth", F.expr("left(text, depth)").alias("node"), F.lit(0).alias("edits"),
        F.expr("substring(text, depth + 1)").alias("rest"))
    bounds = start.agg(F.min("depth"), F.max(F.least(F.char_length("text"), F.lit(DEEPEST)))).first()
    states, found = None, None
    for depth in range(bounds[0] or 0, bounds[1] or 0):
        here = start.where(F.col("depth") == depth).drop("depth")
        here = here if states is None else here.unionByName(states.where("found is null").drop("found"))
        states = staged(step(here, edges.where(F.col("depth") == depth).drop("depth")), "spelling-frontier")
        new = states.where("found is not null").select("text", "found")
        found = new if found is None else found.unionByName(new)
    if found is None:
        return words.select("word", F.col("word").alias("near")).limit(0)

    def word(text: str) -> Column:
        letters = F.expr(f"substring({text}, 2)")
        return F.when(F.col(text).startswith("<"), F.reverse(letters)).otherwise(letters)

    pairs = found.select(word("text").alias("word"), word("found").alias("near"))
    return pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("word").alias("near"))).distinct()


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: where the forms of each word lead in the end.

    A form is at least twice as frequent as its word, so no chain has a
    circle, and every step doubles how far all words have looked.
    """
    roots = staged(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = staged(roots.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
            "spelling-roots")
        roots = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return roots


def group_spellings(occurrences: DataFrame) -> DataFrame:
    """One row per word: ``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n``.

    ``occurrences`` has one row, with ``word``, for each time a word occurs;
    null words are ignored. Words have five letters or more and occur three
    times or more. ``form`` is the most frequent word that one edit makes of
    it (of equal ones the first in code-point order), if that is at least
    twice as frequent, else null; ``root`` follows the forms to the last.
    ``n_near`` counts all words at one edit. Without words there are no rows.
    """
    words = staged(count_words(occurrences), "words")
    pairs = neighbours(words.select("word"))
    near = pairs.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(
        F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
    usual = F.coalesce(-F.col("best.order") >= TIMES * F.col("n"), F.lit(False))
    judged = staged(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.order")).alias("form_n")),
        "spellings")
    roots = follow_forms(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
