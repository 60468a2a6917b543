"""Find benchmark questions in documents, also with other numbers, names or units.

Words that a question can be re-asked with are replaced by typed
placeholders, on both sides, and every window of eight words is hashed. A
capitalized word that begins a sentence may be a name or not, so each text is
read both ways, and windows are compared with those of the same reading. The
windows of the benchmark are sent to the documents in blocks of bounded
size; windows of documents that are among them are joined to the benchmark's
by their hash. A window of mostly placeholders, as in a list of numbers, fits
any other list, so such windows are hashed by their actual words. The words behind the placeholders must then correspond: one
value of the question always stands for one value in the document. Windows
with a value that does not are left out, unless all their words are equal.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.arrays import hash_words, window_hashes, word_slices
from revlens.llm.common import bind, staged, without
from revlens.session import ship_package

WINDOW = 8
#: Windows with more placeholders are compared by their words.
MAX_SLOTS = 4
#: A document holds a question if it has this share of its windows, or this many words in a row.
MIN_SHARE, MIN_WORDS_IN_A_ROW = 0.5, 13
#: Benchmark windows sent to the tasks at once (8 bytes each).
BLOCK_WINDOWS = 2_000_000

NUMBER = re.compile(r"[$€£#(]*[+-]?\d[\d.,:/]*(st|nd|rd|th|%)?")
UNITS = frozenset(
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms "
    "ounce ounces pound pounds ton tons ml l liter liters litre litres gallon gallons cup cups "
    "second seconds minute minutes hour hours day days week weeks month months year years "
    "cent cents dollar dollars euro euros percent degree degrees mph kmh".split())
MARKS = ".,;:!?\"'()[]{}…»«“”’"
NUMBER_SLOT, UNIT_SLOT, NAME_SLOT = np.uint64(1), np.uint64(2), np.uint64(3)

WINDOW_SCHEMA = "id long, names_open boolean, at long, window long, slots array<string>"


def canonical_hashes(codes: np.ndarray, distinct: np.ndarray, starts: np.ndarray
                     ) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray]]:
    """A hash per word, lower case without marks, and for both readings the same or a placeholder.

    A number is any word of digits; a unit is a word of ``UNITS`` after a
    number; a name is a capitalized word, in the second reading also one that begins a
    sentence. ``starts`` says which words begin a text.
    """
    bare = [word.strip(MARKS) for word in distinct]
    plain = hash_words(np.array([b.lower() for b in bare], object)) | np.uint64(4)
    number = np.array([bool(NUMBER.fullmatch(b)) for b in bare], bool)[codes]
    unit = np.array([b.lower() in UNITS for b in bare], bool)[codes]
    capital = np.array([b[:1].isupper() and b[1:].islower() for b in bare], bool)[codes]
    ends = np.array([word[-1] in ".!?:\n" for word in distinct], bool)[codes]
    after_number, opens = np.roll(number, 1), np.roll(ends, 1) | starts
    readings = plain[codes], plain[codes]
    for hashes, names in zip(readings, (capital & ~opens, capital), strict=True):
        hashes[names] = NAME_SLOT
        hashes[unit & after_number & ~starts] = UNIT_SLOT
        hashes[number] = NUMBER_SLOT
    return plain[codes], readings


def mostly_slots(hashes: np.ndarray) -> np.ndarray:
    """Whether each window holds more than ``MAX_SLOTS`` placeholders."""
    before = np.append(0, np.cumsum(hashes <= NAME_SLOT))
    return before[WINDOW:] - before[:-WINDOW] > MAX_SLOTS


def _words(text: str) -> list[str]:
    """Words, with a line break kept at the end of the last word of its line."""
    return [w for line in text.split("\n") if (ws := line.split())
            for w in (*ws[:-1], ws[-1] + "\n")]


def template_windows(table: DataFrame, id_col: str, wanted: np.ndarray | None = None) -> DataFrame:
    """The template windows of each text: ``id``, ``names_open``, ``at``, ``window`` and ``slots``.

    Each text is read twice, with and without names that begin a sentence.
    ``slots`` holds the words behind the placeholders, in order. With
    ``wanted`` (sorted hashes) only windows among them are returned. Texts of
    fewer than eight words have no window.
    """
    ship_package(table.sparkSession)
    sent = None if wanted is None else table.sparkSession.sparkContext.broadcast(wanted)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for part in word_slices(batch.column(1).to_pylist(), _words):
                if not len(part.codes):
                    continue
                text = part.text_of_word
                first = np.zeros(len(text), bool)
                first[np.cumsum(part.sizes[:-1])[part.sizes[1:] > 0]] = True
                first[0] = True
                begin = np.cumsum(part.sizes) - part.sizes
                plain, readings = canonical_hashes(part.codes, part.distinct, first)
                exact = window_hashes(plain, WINDOW)
                for names_open, hashes in zip((False, True), readings, strict=True):
                    windows = window_hashes(hashes, WINDOW)
                    n = len(windows)
                    if n:
                        windows = np.where(mostly_slots(hashes), exact, windows)
                    keep = text[:n] == text[WINDOW - 1:][:n]  # not over the end of a text
                    if sent is not None and n:
                        place = np.searchsorted(sent.value, windows)
                        keep &= sent.value[np.minimum(place, len(sent.value) - 1)] == windows
                    found = np.flatnonzero(keep)
                    slots = [[part.distinct[part.codes[i]].strip(MARKS + "\n").lower()
                              for i in range(at, at + WINDOW) if hashes[i] <= NAME_SLOT] for at in found]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(ids[part.first + text[found]], pa.int64()),
                        pa.array(np.full(len(found), names_open)), pa.array(found - begin[text[found]]),
                        pa.array(windows[found].view(np.int64)), pa.array(slots, pa.list_(pa.string()))],
                        names=["id", "names_open", "at", "window", "slots"])

    return table.select(F.col(id_col).cast("long"), "text").mapInArrow(find, WINDOW_SCHEMA)


def sound_places(windows: Column) -> tuple[Column, Column]:
    """Where windows of one alignment count, in order: for its share, and for words in a row.

    ``windows`` holds ``at`` and ``slots``, pairs of ``item`` and ``doc``
    words. Two numbers of a question may be equal by chance, so a value that
    stands for several discounts only the windows that hold it. Such an
    alignment is no full copy, so its words in a row must be the same words.
    """
    def places(kept: Column) -> Column:
        return F.array_sort(F.array_distinct(F.transform(kept, lambda w: w["at"])))

    pairs = F.array_distinct(F.flatten(F.transform(windows, lambda w: w["slots"])))
    clashing = bind(pairs, lambda all_pairs: F.when(
        (F.size(F.array_distinct(all_pairs["item"])) == F.size(all_pairs))
        & (F.size(F.array_distinct(all_pairs["doc"])) == F.size(all_pairs)), F.slice(all_pairs, 1, 0))
        .otherwise(F.filter(all_pairs, lambda p: F.exists(
            all_pairs, lambda q: (p["item"] == q["item"]) != (p["doc"] == q["doc"])))))
    same = F.filter(windows, lambda w: F.forall(w["slots"], lambda p: p["item"] == p["doc"]))
    sound = bind(clashing, lambda bad: F.filter(windows, lambda w: ~F.arrays_overlap(w["slots"], bad)))
    return places(F.concat(sound, same)), places(F.when(F.size(clashing) == 0, windows).otherwise(same))


def longest_run(places: Column) -> Column:
    """The most neighbours in a row among sorted places."""
    def step(s: Column, at: Column) -> Column:
        run = F.when(at == s["last"] + 1, s["run"] + 1).otherwise(1)
        return F.struct(at.alias("last"), run.alias("run"), F.greatest(s["longest"], run).alias("longest"))

    start = F.struct(F.lit(-2).cast("long").alias("last"), F.lit(0).alias("run"), F.lit(0).alias("longest"))
    return F.aggregate(places, start, step, lambda s: s["longest"])


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of a document and a benchmark item it holds: ``doc_id``, ``item_id``,
    ``matched_windows``, ``item_windows``, ``longest_words``.

    Windows count when document and item line up and the words behind the
    placeholders correspond. Items (and documents) of fewer than eight words
    are too short to tell and match nothing, and so do null texts. Rows that
    repeat an id count as one text with the windows of all. Without any
    benchmark there are no leaks.
    """
    items = staged(template_windows(benchmark.where("item_id is not null"), "item_id"), "benchmark-windows")
    hashes = items.select("window").distinct()
    blocks = max(1, -(-hashes.count() // BLOCK_WINDOWS))
    found = None
    for block in range(blocks):
        own = hashes.where(F.pmod("window", F.lit(blocks)) == block).toArrow().column(0).to_numpy()
        if len(own):
            hits = template_windows(docs, "doc_id", np.sort(own.view(np.uint64)))
            found = hits if found is None else found.unionByName(hits)
    if found is None:
        found = items.limit(0)

    item_rows = items.groupBy("id").agg(F.count_distinct("at").alias("item_windows"))
    pairs = found.alias("d").join(items.alias("b"), ["window", "names_open"]).select(
        "names_open",
        F.col("d.id").alias("doc_id"), F.col("b.id").alias("item_id"), F.col("b.at").alias("at"),
        (F.col("d.at") - F.col("b.at")).alias("shift"),
        F.arrays_zip(F.col("b.slots").alias("item"), F.col("d.slots").alias("doc")).alias("slots"))
    # one row for each way an item lies in a document; it has at most the item's windows
    aligned = pairs.groupBy("doc_id", "item_id", "shift", "names_open").agg(
        F.collect_set(F.struct("at", "slots")).alias("windows"))
    places, in_a_row = sound_places(F.col("windows"))
    return (aligned.select("doc_id", "item_id", places.alias("places"), longest_run(in_a_row).alias("run"))
        .where("size(places) > 0").groupBy("doc_id", "item_id").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("matched_windows"),
        F.when(F.max("run") > 0, F.max("run") + WINDOW - 1).otherwise(0).alias("longest_words"))
        .join(item_rows.withColumnRenamed("id", "item_id"), "item_id")
        .where((F.col("matched_windows") >= MIN_SHARE * F.col("item_windows"))
               | (F.col("longest_words") >= MIN_WORDS_IN_A_ROW))
        .select("doc_id", "item_id", "matched_windows", "item_windows", "longest_words"))


def remove_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; those without an id stay."""
    return without(docs, find_leaks(docs, benchmark), "leaks")
