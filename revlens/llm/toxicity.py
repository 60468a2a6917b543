"""Score texts for toxicity from abusive words, also misspelled ones.

The lexicon is learned: word beginnings that toxic documents have far more
often than others. It is kept as a trie, and words run through the
Levenshtein automata of all entries at once: a state is the set of trie
nodes a word may have reached, with the edits spent. States and steps are
made when first met and then looked up, so nearly every word is done after a
few letters. What a match counts for depends on the words around it: it
counts little inside quotation marks or after words that report speech.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.arrays import word_slices
from revlens.llm.common import staged
from revlens.llm.labelled import sampled_ids
from revlens.session import ship_package

#: Documents of each label that the lexicon and the weights are fitted on, at most.
SAMPLE_DOCUMENTS = 6000
STEM_LETTERS = (4, 5, 6, 7, 8)
MAX_ENTRIES = 300
#: An entry is this much likelier in toxic documents (natural logarithm), and so many
#: standard deviations more frequent there than by chance.
MIN_LOG_RATIO, MIN_DEVIATIONS = 1.6, 6.0
#: Letters an entry needs for one edit and for two; another first letter counts as two.
ONE_EDIT, TWO_EDITS = 5, 8
#: A misspelled match counts for at most this share of a plain one.
MISSPELLED = 0.8
#: Words to each side that may show a quotation, and what a quoted match counts for.
CONTEXT, QUOTED = 4, 0.25
REPORTING = frozenset("said says quote quoted quotes wrote called term word words phrase "
                      "sagte schrieb wort dit écrit mot dijo escribió palabra".split())
OPENING, CLOSING = "\"“„«‘'", "\"”“»’'"

#: Symbols that mask letters; they stay inside a word.
MASKS = re.compile(r"[@*$#!%&+]+")
TOKEN = re.compile(rf"[^\W_]+(?:{MASKS.pattern}[^\W_]+)*|[\"“”„«»‘’']")


def find_tokens(text: str) -> list[str]:
    """Lower-case words, and quotation marks as words of their own."""
    return TOKEN.findall(text.lower())


@dataclass
class Lexicon:
    """Word beginnings with what a plain and a misspelled match are worth."""

    entries: list[str]
    plain: list[float]
    misspelled: list[float]
    _states: list = field(default_factory=list, repr=False)
    _steps: list = field(default_factory=list, repr=False)
    _ids: dict = field(default_factory=dict, repr=False)

    def __post_init__(self):
        self.children: list[dict[str, int]] = [{}]
        self.ends: list[int | None] = [None]
        self.edits: list[int] = [0]  # edits that some entry below a node allows
        for number, entry in enumerate(self.entries):
            allowed = (len(entry) >= ONE_EDIT) + (len(entry) >= TWO_EDITS)
            node = 0
            for letter in entry:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.ends.append(None)
                    self.edits.append(0)
                node = self.children[node][letter]
                self.edits[node] = max(self.edits[node], allowed)
            self.ends[node] = number
        self.start = self._state({(0, 0, "")})

    def _state(self, places: set) -> int:
        """Number of a set of (node, edits, letter still owed by a swap)."""
        reach = set(places)
        todo = [p for p in places if p[0] and not p[2]]
        while todo:  # letters the word leaves out
            node, edits, _ = todo.pop()
            for child in self.children[node].values():
                place = (child, edits + 1, "")
                if edits < self.edits[child] and place not in reach:
                    reach.add(place)
                    todo.append(place)
        key = frozenset(reach)
        if key not in self._ids:
            self._ids[key] = len(self._states)
            best = None
            for node, edits, owed in key:
                entry = self.ends[node]
                if entry is not None and not owed:
                    length = len(self.entries[entry])
                    if edits <= (length >= ONE_EDIT) + (length >= TWO_EDITS):
                        best = min(best or (9, 0), (edits, entry))
            self._states.append((key, best))
            self._steps.append({})
        return self._ids[key]

    def _next(self, state: int, letter: str) -> int:
        after = set()
        for node, edits, owed in self._states[state][0]:
            if owed:
                if letter == owed:
                    after.add((node, edits, ""))
                continue
            for own, child in self.children[node].items():
                if own == letter:
                    after.add((child, edits, ""))
                elif not node and self.edits[child] == 2:
                    after.add((child, 2, ""))  # another first letter
                elif node and edits < self.edits[child]:
                    after.add((child, edits + 1, ""))  # another letter
                    if letter in self.children[child]:  # two letters swapped
                        after.add((self.children[child][letter], edits + 1, own))
            if node and edits < self.edits[node]:
                after.add((node, edits + 1, ""))  # a letter too many
        return self._state(after)

    def match(self, word: str) -> tuple[int, int] | None:
        """Edits and number of the nearest entry that ``word`` begins with, if any.

        Symbols inside a word may stand for letters or part two words.
        """
        if word.isalnum():
            return self._match(word)
        return min(filter(None, map(self._match, [word, *MASKS.split(word)])), default=None)

    def _match(self, word: str) -> tuple[int, int] | None:
        state, best = self.start, None
        for letter in word:
            steps = self._steps[state]
            if letter not in steps:
                steps[letter] = self._next(state, letter)
            state = steps[letter]
            places, found = self._states[state]
            if not places:
                break
            if found and (best is None or found < best):
                best = found
        return best

    def worth(self, match: tuple[int, int] | None) -> float:
        if match is None:
            return 0.0
        return (self.misspelled if match[0] else self.plain)[match[1]]


def is_quoted(tokens: list[str], at: int) -> bool:
    """Whether the words around a match show that it is quoted, not said."""
    before, after = tokens[max(0, at - CONTEXT):at], tokens[at + 1:at + 1 + CONTEXT]
    return (any(t in OPENING for t in before) and any(t in CLOSING for t in after)) \
        or not REPORTING.isdisjoint(before)


def text_features(texts: list[str | None], lexicon: Lexicon) -> np.ndarray:
    """Per text: worth of its matches, the same per thousand words, and different matches."""
    features = np.zeros((len(texts), 3))
    for part in word_slices(texts, find_tokens):
        worth = np.array([lexicon.worth(lexicon.match(w)) for w in part.distinct])
        begin = np.cumsum(part.sizes) - part.sizes
        hits = np.flatnonzero(worth[part.codes] > 0) if len(part.codes) else np.zeros(0, int)
        text = part.text_of_word
        total, different = np.zeros(len(part.sizes)), [set() for _ in part.sizes]
        for at in hits:
            first, own = begin[text[at]], text[at]
            around = part.distinct[part.codes[max(first, at - CONTEXT):min(
                first + part.sizes[own], at + CONTEXT + 1)]].tolist()
            quoted = is_quoted(around, at - max(first, at - CONTEXT))
            total[own] += worth[part.codes[at]] * (QUOTED if quoted else 1)
            if not quoted:
                different[own].add(part.codes[at])
        rows = slice(part.first, part.first + len(part.sizes))
        features[rows] = np.column_stack([
            np.log1p(total), np.log1p(1000 * total / (part.sizes + 50)),
            np.log1p([len(d) for d in different])])
    return features


def _log_ratio(toxic, clean, n_toxic: int, n_clean: int):
    return np.log((toxic + 0.5) / (n_toxic + 1)) - np.log((clean + 0.5) / (n_clean + 1))


def learn_entries(sample: DataFrame, n_toxic: int, n_clean: int) -> tuple[list[str], list[float]]:
    """Word beginnings typical of toxic documents, and their log ratios."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stems: dict[str, list[int]] = {}
            for text, toxic in zip(*(c.to_pylist() for c in batch.columns)):
                for stem in {w[:n] for w in set(find_tokens(text)) for n in STEM_LETTERS if len(w) >= n}:
                    stems.setdefault(stem, [0, 0])[toxic] += 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(stems), pa.string()), pa.array([n[1] for n in stems.values()], pa.int64()),
                 pa.array([n[0] for n in stems.values()], pa.int64())], names=["stem", "toxic", "clean"])

    counts = (sample.select("text", "toxic").mapInArrow(count, "stem string, toxic long, clean long")
              .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    expected = (F.col("toxic") + F.col("clean")) * n_toxic / (n_toxic + n_clean)
    ratio = F.log((F.col("toxic") + 0.5) / (n_toxic + 1)) - F.log((F.col("clean") + 0.5) / (n_clean + 1))
    typical = (counts.withColumn("deviations", (F.col("toxic") - expected) / F.sqrt(expected))
               .withColumn("ratio", ratio)
               .where((F.col("deviations") >= MIN_DEVIATIONS) & (F.col("ratio") >= MIN_LOG_RATIO))
               .orderBy(F.col("deviations").desc(), F.length("stem").desc(), "stem")
               .limit(20 * MAX_ENTRIES).collect())
    chosen: dict[str, float] = {}
    for row in typical:  # beginnings of a chosen entry, and its continuations, add nothing
        if len(chosen) < MAX_ENTRIES and not any(
                c.startswith(row.stem) or row.stem.startswith(c) for c in chosen):
            chosen[row.stem] = row.ratio
    return list(chosen), list(chosen.values())


def fit_weights(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method, the constant first; slightly regularized."""
    x = np.column_stack([np.ones(len(features)), features])
    weights = np.zeros(x.shape[1])
    keep = np.diag([1e-6] + [0.5] * features.shape[1])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-x @ weights))
        slope = x.T @ (labels - chance) - keep @ weights
        weights += np.linalg.solve((x * (chance * (1 - chance))[:, None]).T @ x + keep, slope)
    return weights


@dataclass
class ToxicityModel:
    lexicon: Lexicon
    weights: np.ndarray


def fit(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit lexicon and weights to ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic``: 1 or 0).

    Uses at most ``SAMPLE_DOCUMENTS`` documents of each label, chosen by their
    ids before any text is read; rows without a
    label are skipped and null texts have no words. Without documents of
    both labels the lexicon is empty and every text scores the share of toxic ones.
    """
    ship_package(docs.sparkSession)
    rows = staged(labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
                  .join(docs.select("doc_id"), "doc_id", "left_semi"), "labelled-ids")
    everything = {row.toxic: row["count"] for row in rows.groupBy("toxic").count().collect()}
    chosen = F.broadcast(sampled_ids(rows, "toxic", SAMPLE_DOCUMENTS))  # SAMPLE_DOCUMENTS ids a label at most
    sample = staged(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(chosen, "doc_id"),
                    "labelled-sample")
    numbers = {row.toxic: row["count"] for row in sample.groupBy("toxic").count().collect()}
    n_toxic, n_clean = numbers.get(1, 0), numbers.get(0, 0)
    if not n_toxic or not n_clean:
        share = (n_toxic + 0.01) / (n_toxic + n_clean + 1)
        return ToxicityModel(Lexicon([], [], []), np.array([np.log(share / (1 - share)), 0, 0, 0]))
    entries, ratios = learn_entries(sample, n_toxic, n_clean)
    finder = Lexicon(entries, ratios, ratios)

    def misspelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text, toxic in zip(*(c.to_pylist() for c in batch.columns)):
                matches = {finder.match(w) for w in set(find_tokens(text))}
                found += [(m[1], toxic) for m in matches if m and m[0]]
            yield pa.RecordBatch.from_arrays(
                [pa.array([f[i] for f in found], pa.int32()) for i in range(2)], names=["entry", "toxic"])

    # near matches that are ordinary words must not count: learn what they are worth
    near = np.zeros((len(entries), 2))
    for row in (sample.select("text", "toxic").mapInArrow(misspelled, "entry int, toxic int")
                .groupBy("entry", "toxic").count().collect()):
        near[row.entry, row.toxic] = row["count"]
    learned = _log_ratio(near[:, 1], near[:, 0], n_toxic, n_clean)
    seen = near.sum(axis=1)
    trust = seen / (seen + 2)
    plain = np.array(ratios)
    worth = np.clip(trust * learned + (1 - trust) * plain * MISSPELLED, 0, plain * MISSPELLED)
    lexicon = Lexicon(entries, ratios, np.where(worth < 1, 0, worth).tolist())

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = text_features(batch.column(0).to_pylist(), lexicon)
            yield pa.RecordBatch.from_arrays([*map(pa.array, features.T), batch.column(1)],
                                             names=["a", "b", "c", "toxic"])

    # at most SAMPLE_DOCUMENTS rows of four numbers for each label
    rows = sample.select("text", "toxic").mapInArrow(
        describe, "a double, b double, c double, toxic int").toPandas().to_numpy()
    weights = fit_weights(rows[:, :3], rows[:, 3])
    # the sample may hold another share of toxic documents than there are
    weights[0] += np.log(everything[1] / n_toxic) - np.log(everything[0] / n_clean)
    return ToxicityModel(lexicon, weights)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from 0.5) from every whole text.

    Null and empty texts score as texts without any abusive word. Repeated
    rows are each scored; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = sent.value.weights
        for batch in batches:
            features = text_features(batch.column(1).to_pylist(), sent.value.lexicon)
            chance = 1 / (1 + np.exp(-(weights[0] + features @ weights[1:])))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(chance), pa.array((chance >= 0.5).astype(np.int32))],
                names=["doc_id", "score", "predicted"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        judge, "doc_id long, score double, predicted int")
