"""Tell a text's language from the pieces its words can be cut into.

Every language has a probability for each piece of a fixed public
vocabulary. A word's probability is the sum over all ways to cut it into
pieces, which the forward algorithm adds up without listing them; a text's
is the product over its words. The piece probabilities are fitted by
expectation-maximization: the forward and backward sums say how often each
piece is expected in the words of a language.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.arrays import mix, word_slices
from revlens.llm.common import staged
from revlens.llm.labelled import bounded_sample
from revlens.session import ship_package

#: Documents of each language that the probabilities are fitted on, at most.
SAMPLE_DOCUMENTS = 1500
PASSES = 4
#: Longer runs of letters are cut, so that a word's probability stays a normal number.
LONGEST_WORD = 24
#: Words worked on at once.
WORD_BLOCK = 50_000
#: Probability of a letter that is no piece, and count added to each piece.
UNKNOWN, SMOOTHING = 1e-7, 0.05
#: Fractions, superscripts and the like become spaces: a regular expression takes them for word characters.
NUMERALS = {i: " " for i in range(0x110000) if chr(i).isnumeric() and not chr(i).isalpha()}
WORD = re.compile(rf"[^\W\d_]{{1,{LONGEST_WORD}}}")
FILTER_BITS = 22
UNDETERMINED = "und"


def _find_words(text: str) -> list[str]:
    text = text.lower()
    words = WORD.findall(text)
    return words if "".join(words).isalpha() else WORD.findall(text.translate(NUMERALS))


def _step(hashes: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """Hashes of pieces that are one letter longer."""
    return mix(hashes ^ letters.astype(np.uint64))


@dataclass
class Pieces:
    """The vocabulary as sorted hashes, with a bitmap that rules out most other strings."""

    hashes: np.ndarray
    bitmap: np.ndarray
    longest: int

    @classmethod
    def of(cls, pieces: list[str]) -> Pieces:
        hashes = []
        for piece in pieces:
            h = np.zeros(1, np.uint64)
            for letter in piece:
                h = _step(h, np.array([ord(letter)]))
            hashes.append(h[0])
        hashes = np.unique(np.array(hashes, np.uint64))
        bitmap = np.zeros(1 << FILTER_BITS, bool)
        bitmap[hashes >> np.uint64(64 - FILTER_BITS)] = True
        return cls(hashes, bitmap, max(map(len, pieces)))

    def in_words(self, words: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """For each start and length: which words have a piece there, and which piece it is."""
        letters = np.ascontiguousarray(words).view(np.uint32).reshape(len(words), -1)
        lengths = np.char.str_len(words)
        for start in range(letters.shape[1]):
            at = np.flatnonzero(lengths > start)
            hashes = np.zeros(len(at), np.uint64)
            for size in range(1, min(self.longest, letters.shape[1] - start) + 1):
                inside = lengths[at] >= start + size
                at, hashes = at[inside], _step(hashes[inside], letters[at[inside], start + size - 1])
                maybe = np.flatnonzero(self.bitmap[hashes >> np.uint64(64 - FILTER_BITS)])
                place = np.minimum(np.searchsorted(self.hashes, hashes[maybe]), len(self.hashes) - 1)
                real = self.hashes[place] == hashes[maybe]
                yield start, size, at[maybe[real]], place[real]


def vocabulary(model_file: str) -> list[str]:
    """The lower-case letter strings among the pieces of a sentencepiece model."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    texts = {model.id_to_piece(i).lstrip("▁").lower() for i in range(model.get_piece_size())}
    return sorted(t for t in texts if t.isalpha() and len(t) <= LONGEST_WORD)


def forward(pieces: Pieces, words: np.ndarray, chances: np.ndarray) -> tuple[np.ndarray, list]:
    """Probability of every start of each word, summed over all segmentations.

    ``chances`` has a row a piece and a column a language. Returns an array
    by position, word and language, and the pieces found on the way.
    """
    longest = int(np.char.str_len(words).max())
    total = np.zeros((longest + 1, len(words), chances.shape[1]))
    total[0] = 1
    found = []
    for start, size, at, piece in pieces.in_words(words):
        if size == 1:
            total[start + 1] += total[start] * UNKNOWN
        total[start + size, at] += total[start, at] * chances[piece]
        found.append((start, size, at, piece))
    return total, found


def word_scores(pieces: Pieces, words: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """Log-probability of each word in each language."""
    scores = np.zeros((len(words), chances.shape[1]))
    for first in range(0, len(words), WORD_BLOCK):
        block = words[first:first + WORD_BLOCK].astype(str)
        total, _ = forward(pieces, block, chances)
        scores[first:first + WORD_BLOCK] = np.log(
            total[np.char.str_len(block), np.arange(len(block))] + 1e-300)
    return scores


def expected_pieces(pieces: Pieces, words: np.ndarray, counts: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """How often each piece is expected in words that occur ``counts`` times, for one language."""
    total, found = forward(pieces, words, chances)
    lengths = np.char.str_len(words)
    whole = total[lengths, np.arange(len(words)), 0]
    rest = np.zeros(total.shape[:2])  # probability of what follows each position
    rest[lengths, np.arange(len(words))] = 1
    expected = np.zeros(len(pieces.hashes))
    for start, size, at, piece in reversed(found):
        share = chances[piece, 0] * rest[start + size, at]
        np.add.at(expected, piece, counts[at] * total[start, at, 0] * share / whole[at])
        rest[start, at] += share
        if size == 1:
            rest[start] += UNKNOWN * rest[start + 1]
    return expected


@dataclass
class LanguageModel:
    languages: list[str]
    pieces: Pieces
    chances: np.ndarray  # a row a piece, a column a language


def fit(docs: DataFrame, model_file: str) -> LanguageModel:
    """Fit piece probabilities to labelled documents (``doc_id``, ``text``, ``lang``).

    Uses at most ``SAMPLE_DOCUMENTS`` documents of each language; rows without
    a text or a language teach nothing.
    """
    spark = docs.sparkSession
    ship_package(spark)
    pieces = Pieces.of(vocabulary(model_file))
    sent = spark.sparkContext.broadcast(pieces)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), object)
            for part in word_slices(batch.column(1).to_pylist(), _find_words):
                own = langs[part.first + part.text_of_word]
                for lang in set(own):
                    n = np.bincount(part.codes[own == lang], minlength=len(part.distinct))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * int((n > 0).sum()), pa.string()),
                         pa.array(part.distinct[n > 0], pa.string()), pa.array(n[n > 0])],
                        names=["lang", "word", "n"])

    sample = bounded_sample(docs.where("text is not null and lang is not null")
                            .select("doc_id", "text", "lang"), "lang", SAMPLE_DOCUMENTS)
    counts = staged(sample.select("lang", "text").mapInArrow(count, "lang string, word string, n long")
                    .groupBy("lang", "word").agg(F.sum("n").alias("n")), "language-words")
    languages = [row[0] for row in counts.select("lang").distinct().orderBy("lang").collect()]
    chances = np.full((len(pieces.hashes), len(languages)), 1 / len(pieces.hashes))

    for _ in range(PASSES if languages else 0):
        now = spark.sparkContext.broadcast(chances)

        def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(now.value.shape)
            for batch in batches:
                lang, word, n = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
                for i, name in enumerate(languages):
                    own = lang == name
                    if own.any():
                        sums[:, i] += expected_pieces(sent.value, word[own].astype(str), n[own],
                                                      now.value[:, i:i + 1])
            piece, at = np.nonzero(sums)
            yield pa.RecordBatch.from_arrays([pa.array(piece), pa.array(at), pa.array(sums[piece, at])],
                                             names=["piece", "at", "n"])

        # at most one row for each piece of the vocabulary and language
        table = (counts.mapInArrow(expect, "piece long, at long, n double")
                 .groupBy("piece", "at").agg(F.sum("n").alias("n")).toArrow())
        expected = np.full(chances.shape, SMOOTHING)
        expected[table["piece"].to_numpy(), table["at"].to_numpy()] += table["n"].to_numpy()
        chances = expected / expected.sum(axis=0)
    return LanguageModel(languages, pieces, chances)


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` for every document, from its whole text.

    ``score`` is the probability of the predicted language given the text,
    all languages being equally likely beforehand. Texts that are null or
    have no letter are ``und`` with score 0, as is every text when the model
    knows no language; ties go to the first language by name.
    """
    ship_package(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sent.value
        names = np.array([*known.languages, UNDETERMINED], object)
        for batch in batches:
            for part in word_slices(batch.column(1).to_pylist(), _find_words):
                logs = np.zeros((len(part.sizes), len(known.languages)))
                if len(part.codes) and known.languages:
                    words = word_scores(known.pieces, part.distinct, known.chances)
                    text = part.text_of_word
                    for i in range(len(known.languages)):
                        logs[:, i] = np.bincount(text, words[part.codes, i], len(part.sizes))
                has_words = (part.sizes > 0) & bool(known.languages)
                best = np.full(len(logs), len(known.languages))
                sure = np.zeros(len(logs))
                if known.languages:
                    best = np.where(has_words, logs.argmax(axis=1), best)
                    sure = has_words / np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.first, len(part.sizes)), pa.array(names[best], pa.string()),
                     pa.array(sure)], names=["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        score, "doc_id long, lang_pred string, score double")
