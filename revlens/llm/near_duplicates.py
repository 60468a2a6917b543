"""Group documents whose texts nearly match, at any size of group.

A text is a set of 5-word shingles, weighted by how often they occur.
ProbMinHash gives each text a signature: two signatures agree at a place
with the probability Jaccard similarity of the texts. Places are joined to
bands, and texts that share a band are candidates. Within a band all are
compared with one member first and then with the best-linked text, which
joins most of a group of n texts in n comparisons instead of their square.
For those that remain apart the band is narrowed step by step to texts that
also agree at further places, ever closer ones, and each step compares them
with one or a few texts of other groups. Those still apart are then compared
with every text that shares enough of their rarest shingles to be similar, so
that no link of theirs is lost. Every link is verified on the shingles themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.arrays import hash_words, mix, window_hashes, word_slices
from revlens.llm.common import free_name, staged, without
from revlens.session import ship_package

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
#: Two texts of similarity 0.8 share one of 24 bands of 7 places with probability 0.996.
BANDS, BAND_PLACES = 24, 7
#: Shingle hashes compared first, the smallest ones: exact up to this many shingles;
#: beyond, an estimate over the whole text with a standard error under 0.02.
SKETCH = 512
#: Where the estimate is this close to the limit, all shingles are compared.
UNSURE = 0.08
#: Ways to choose the member that a band's texts are compared with.
ORDERS = 3
#: How often a band is narrowed for texts that stay apart, and by how many places.
NARROWINGS, NARROWED_PLACES = 9, 2

SIGNATURE_SCHEMA = ("doc_id long, content long, bands array<long>, places binary, sketch array<int>, "
                    "rest array<int>")


def prob_min_hash(elements: np.ndarray, weights: np.ndarray, owner: np.ndarray,
                  owners: int, places: int) -> np.ndarray:
    """ProbMinHash signatures of many weighted sets at once, one row each.

    Every element fires at random times, at a rate of its weight, each time
    at a random place; a place keeps its earliest element. An element is done
    once it fires later than all places of its set are taken.
    """
    signature = np.zeros(owners * places, np.uint64)
    earliest = np.full(owners * places, np.inf)
    time = np.zeros(len(elements))
    state = elements
    while len(state):
        state = mix(state)
        time = time - np.log(((state >> np.uint64(11)).astype(float) + 0.5) / 2.0 ** 53) / weights
        place = owner * places + (mix(state ^ np.uint64(places)) % np.uint64(places)).astype(np.int64)
        np.minimum.at(earliest, place, time)
        first = earliest[place] == time
        signature[place[first]] = elements[first]
        last = earliest.reshape(owners, places).max(axis=1)
        going = time < last[owner]
        state, time, owner, weights, elements = (
            x[going] for x in (state, time, owner, weights, elements))
    return signature.reshape(owners, places)


def _find_words(text: str) -> list[str]:
    return text.lower().split()


def signatures(docs: DataFrame) -> DataFrame:
    """``content`` (equal for equal shingle sets) and what texts are compared by, for every document.

    ``places`` is the signature with one byte for each place. ``sketch`` holds the smallest shingle hashes and ``rest`` all others.
    Texts of fewer than five words are one shingle. Those without a word have
    null ``content`` and no bands.
    """
    ship_package(docs.sparkSession)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in word_slices(batch.column(1).to_pylist(), _find_words):
                ids = batch.column(0).slice(part.first, len(part.sizes))
                n = len(part.sizes)
                words = hash_words(part.distinct)[part.codes]
                # shorter texts are filled up with 0 to make one shingle
                filled = np.where(part.sizes > 0, np.maximum(part.sizes, SHINGLE_WORDS), 0)
                begin = np.cumsum(filled) - filled
                text = part.text_of_word
                flat = np.zeros(filled.sum(), np.uint64)
                flat[np.arange(len(words)) + (begin - (np.cumsum(part.sizes) - part.sizes))[text]] = words
                owner = np.repeat(np.arange(n), filled)
                shingles = window_hashes(flat, SHINGLE_WORDS)
                inside = owner[:len(shingles)] == owner[SHINGLE_WORDS - 1:][:len(shingles)]
                shingles, owner = shingles[inside], owner[:len(inside)][inside]

                order = np.lexsort((shingles, owner))
                shingles, owner = shingles[order], owner[order]
                new = np.ones(len(shingles), bool)
                new[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
                at = np.flatnonzero(new)
                times = np.diff(np.append(at, len(shingles)))
                shingles, owner = shingles[at], owner[at]

                places = prob_min_hash(shingles, 1 + np.log(times), owner, n, BANDS * BAND_PLACES)
                bands = np.zeros((n, BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
                for i in range(BAND_PLACES):
                    bands = mix(bands ^ places[:, i::BAND_PLACES])
                count = np.bincount(owner, minlength=n)
                content = np.zeros(n, np.uint64)
                np.add.at(content, owner, mix(shingles))
                content = mix(content ^ count.astype(np.uint64))

                # shingles are sorted within their text: the first ones are the smallest
                rank = np.arange(len(owner)) - (np.cumsum(count) - count)[owner]
                short = (shingles >> np.uint64(32)).astype(np.uint32).view(np.int32)
                in_sketch = np.minimum(count, SKETCH)
                sketch, rest = (pa.ListArray.from_arrays(
                    np.append(0, np.cumsum(sizes)).astype(np.int32), pa.array(short[chosen]))
                    for sizes, chosen in ((in_sketch, rank < SKETCH), (count - in_sketch, rank >= SKETCH)))
                some = np.append(0, np.cumsum((count > 0) * BANDS)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    ids, pa.array(content.view(np.int64), mask=count == 0),
                    pa.ListArray.from_arrays(some, pa.array(bands[count > 0].ravel().view(np.int64))),
                    pa.array([row.tobytes() for row in places.astype(np.uint8)], pa.binary()),
                    sketch, rest], names=["doc_id", "content", "bands", "places", "sketch", "rest"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sign, SIGNATURE_SCHEMA)


def similarity(a: Column, b: Column) -> Column:
    """Jaccard similarity of two sketches."""
    both = F.size(F.array_intersect(a, b))
    whole = both / (F.size(a) + F.size(b) - both)
    # the smallest of both sketches together are a fair sample of the union; unsigned order
    smallest = F.slice(F.array_sort(F.transform(
        F.array_union(a, b), lambda x: F.pmod(x.cast("long"), F.lit(2 ** 32)))), 1, SKETCH)
    shared = F.transform(F.array_intersect(a, b), lambda x: F.pmod(x.cast("long"), F.lit(2 ** 32)))
    return F.when((F.size(a) < SKETCH) & (F.size(b) < SKETCH), whole).otherwise(
        F.size(F.array_intersect(smallest, shared)) / F.size(smallest))


def verified(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` of contents whose similarity is high enough.

    Sketches decide where they hold all shingles or leave no doubt; the other
    pairs are compared on all shingles.
    """
    def with_both(pairs: DataFrame, value: Column) -> DataFrame:
        for end in ("a", "b"):
            pairs = pairs.join(sketches.select(F.col("content").alias(end), value.alias(f"of_{end}")), end)
        return pairs

    estimated = F.greatest(F.size("of_a"), F.size("of_b")) >= SKETCH
    close = staged(with_both(pairs, F.col("sketch")).select(
        "a", "b", similarity(F.col("of_a"), F.col("of_b")).alias("similarity"), estimated.alias("estimated"))
        .where(F.col("similarity") >= MIN_SIMILARITY - F.when(F.col("estimated"), UNSURE).otherwise(0.0)),
        "close-pairs")
    unsure = F.col("estimated") & (F.col("similarity") < MIN_SIMILARITY + UNSURE)
    whole = with_both(close.where(unsure).select("a", "b"), F.concat("sketch", "rest"))
    shared, union = F.size(F.array_intersect("of_a", "of_b")), F.size(F.array_union("of_a", "of_b"))
    return close.where(~unsure).select("a", "b").unionByName(
        whole.where(shared / union >= MIN_SIMILARITY).select("a", "b"))


def components(links: DataFrame) -> DataFrame:
    """``content`` and ``component`` (its smallest content) of everything linked by ``a``, ``b``.

    Each step takes the smallest label among neighbours and then the label of
    that label, so the steps grow with the logarithm of a chain's length.
    """
    both = staged(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))), "links")
    labels = staged(both.groupBy("a").agg(F.least("a", F.min("b")).alias("component"))
                    .withColumnRenamed("a", "content"), "components")
    while True:
        near = (both.join(labels.withColumnRenamed("content", "b"), "b").groupBy("a")
                .agg(F.min("component").alias("near")).withColumnRenamed("a", "content"))
        lower = labels.join(near, "content").select(
            "content", F.col("component").alias("old"), F.least("component", "near").alias("component"))
        jump = labels.select(F.col("content").alias("component"), F.col("component").alias("next"))
        moved = staged(lower.join(jump, "component", "left").select(
            "content", "old", F.least("component", F.coalesce("next", "component")).alias("component")),
            "components")
        labels = moved.drop("old")
        if moved.where("component != old").isEmpty():
            return labels


def merged(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``labels`` (``content``, ``component``) after joining the components that ``links`` connect.

    Only the connected components are searched, so late links cost little.
    """
    ends = links
    for end in ("a", "b"):
        ends = ends.join(labels.select(F.col("content").alias(end), F.col("component").alias(f"{end}_of")), end)
    between = ends.where("a_of != b_of").select(F.col("a_of").alias("a"), F.col("b_of").alias("b")).distinct()
    moved = components(between).select(F.col("content").alias("component"), F.col("component").alias("lowest"))
    return staged(labels.join(moved, "component", "left").select(
        "content", F.coalesce("lowest", "component").alias("component")), "labels")


def apart(members: DataFrame, hubs: DataFrame, labels: DataFrame) -> DataFrame:
    """``content``, ``band``, ``component``, ``hub`` and ``main`` (the hub's component) of each text outside that."""
    of_hub = hubs.join(labels.select(F.col("content").alias("hub"), F.col("component").alias("main")), "hub")
    return members.join(labels, "content").join(of_hub, "band").where("component != main")


def pair(a: str, b: str) -> list[Column]:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def all_pairs(outside: DataFrame, members: DataFrame, labels: DataFrame) -> DataFrame:
    """Pairs of texts outside their hub's component with every text of their band in another component."""
    others = members.join(labels, "content").select(
        "band", F.col("content").alias("other"), F.col("component").alias("other_component"))
    return outside.join(others, "band").where("component != other_component").select(*pair("content", "other"))


def narrowed_pairs(outside: DataFrame, members: DataFrame, labels: DataFrame, places: DataFrame) -> DataFrame:
    """Pairs of texts outside their hub's component with a few texts of each narrower part of their band.

    A part holds the texts of a band that agree at 0, 2, 4, ... further
    places. Each gives up to ``ORDERS`` texts of the hub's component and two of
    others, so the pairs grow with the texts and not with their square.
    """
    mixed = outside.groupBy("band").agg(F.first("main").alias("main"))  # one component for each band
    twice = F.concat("places", "places")
    begin = (F.pmod("band", F.lit(BANDS * BAND_PLACES)) + 1).cast("int")
    parts = F.array(*[F.xxhash64("band", F.substring(twice, begin, F.lit(i * NARROWED_PLACES)))
                      for i in range(NARROWINGS)])
    placed = staged(members.join(mixed, "band").join(labels, "content").join(places, "content").select(
        "content", "component", "main", F.explode(parts).alias("part")), "narrowed-bands")
    is_main = F.col("component") == F.col("main")
    text = F.struct("component", "content")
    samples = placed.groupBy("part").agg(
        *[F.min(F.when(is_main, F.struct(F.xxhash64("content", F.lit(i)).alias("order"), "content")))
          .alias(f"hub{i}") for i in range(ORDERS)],
        F.min(F.when(~is_main, text)).alias("low"), F.max(F.when(~is_main, text)).alias("high"))
    met = placed.where(~is_main).join(samples, "part").select("content", F.explode(F.array_compact(F.array(
        *[F.col(f"hub{i}.content") for i in range(ORDERS)], *[F.when(F.col(f"{x}.component") != F.col("component"), F.col(f"{x}.content"))
                                for x in ("low", "high")]))).alias("other"))
    return met.select(*pair("content", "other"))


def matching_pairs(outside: DataFrame, members: DataFrame, labels: DataFrame, sketches: DataFrame) -> DataFrame:
    """All pairs of texts in different components that can be similar enough, one of them outside its hub's component.

    With shingles in one order for all texts, similar texts have a common
    shingle so early that all they must share can still follow in both. The
    rarest come first, so few texts meet that aren't similar.
    """
    mixed = members.join(outside.select("band").distinct(), "band", "left_semi").select("content").distinct()
    shingles = sketches.join(mixed, "content").select("content", F.explode(F.concat("sketch", "rest")).alias("shingle"))
    spread = shingles.groupBy("shingle").agg(F.count("*").alias("texts"))
    ordered = shingles.join(spread, "shingle").groupBy("content").agg(
        F.array_sort(F.collect_list(F.struct("texts", "shingle"))).alias("shingles"))
    size = F.size("shingles")
    # a similar text shares at least this part of the shingles, so one of the others or the next is common
    early = F.slice("shingles", F.lit(1), (size - F.ceil(size * MIN_SIMILARITY - 1e-9) + 1).cast("int"))
    is_outside = outside.select("content", F.lit(True).alias("is_outside")).distinct()
    placed = ordered.select("content", size.alias("size"), F.posexplode(early).alias("before", "at")) \
        .where("at.texts > 1").select("content", "size", (F.col("size") - F.col("before")).alias("left"), "at.shingle") \
        .join(labels, "content").join(is_outside, "content", "left")
    placed = staged(placed, "early-shingles")
    x, y = placed.where("is_outside").alias("x"), placed.alias("y")
    shared = (F.col("x.size") + F.col("y.size")) * (MIN_SIMILARITY / (1 + MIN_SIMILARITY)) - 1e-9
    return x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.component") != F.col("y.component"))
                  & (F.least("x.left", "y.left") >= shared)
                  & (F.col("y.is_outside").isNull() | (F.col("x.content") < F.col("y.content")))) \
        .select(*pair("x.content", "y.content"))


def duplicate_groups(docs: DataFrame, exhaustive: bool = False) -> DataFrame:
    """One row per document: ``doc_id`` and ``group_id``, the smallest ``doc_id`` of its group.

    Documents are grouped when a chain of links joins them; a link is a
    similarity of at least 0.8 over 5-word shingles, upper and lower case
    being equal. Exact copies always share a group. Texts that are null or
    have no word form groups of their own, as does any text without a match.
    Repeated rows are each returned; other columns are ignored.

    Texts at the edge of a large group, close to few of its texts, are found
    by their rarest shingles. ``exhaustive`` compares them with all others of
    their bands instead, which takes the square of a group's size.
    """
    signed = staged(signatures(docs), "signatures")
    known = signed.where("content is not null")
    members = staged(known.select("content", F.explode("bands").alias("band")).distinct(), "bands")
    # bands of one text only can link nothing
    shared = members.groupBy("band").agg(F.count("*").alias("n"), *[
        F.min_by("content", F.xxhash64("content", F.lit(i))).alias(f"anchor{i}") for i in range(ORDERS)])
    shared = staged(shared.where("n > 1"), "shared-bands")
    # a band uses one of the orders, so that a text meets few but different anchors
    anchors = shared.select("band", F.element_at(
        F.array(*[f"anchor{i}" for i in range(ORDERS)]),
        (F.pmod("band", F.lit(ORDERS)) + 1).cast("int")).alias("anchor"))
    members = staged(members.join(shared.select("band"), "band", "left_semi"), "band-members")
    sketches = staged(known.join(members.select("content").distinct(), "content", "left_semi")
                      .select("content", "sketch", "rest").dropDuplicates(["content"]), "sketches")

    labels = sketches.select("content", F.col("content").alias("component"))
    first = staged(members.join(anchors, "band").where("content != anchor")
                   .select(*pair("content", "anchor")).distinct(), "pairs")
    links = staged(verified(first, sketches), "links")
    labels = merged(labels, links)

    # texts outside the component of their band's best-linked text meet that text, then a few others, then all that can match
    degrees = links.select(F.explode(F.array("a", "b")).alias("content")).groupBy("content").count()
    hubs = members.join(degrees, "content").groupBy("band").agg(F.max(F.struct("count", "content")).alias("hub"))
    hubs = staged(shared.select("band", "anchor0").join(hubs, "band", "left").select(
        "band", F.coalesce("hub.content", "anchor0").alias("hub")), "hubs")
    places = known.select("content", "places").dropDuplicates(["content"])
    tested = first
    for step in ("hub", "band") if exhaustive else ("hub", "parts", "shingles"):
        outside = staged(apart(members, hubs, labels), "apart")
        if step == "hub":
            pairs = outside.select(*pair("content", "hub"))
        elif step == "band":
            pairs = all_pairs(outside, members, labels)
        elif step == "parts":
            pairs = narrowed_pairs(outside, members, labels, places)
        else:
            pairs = matching_pairs(outside, members, labels, sketches)
        pairs = staged(pairs.distinct().join(tested, ["a", "b"], "left_anti"), "pairs")
        labels = merged(labels, staged(verified(pairs, sketches), "links"))
        tested = tested.unionByName(pairs)

    grouped = signed.select("doc_id", "content").join(labels, "content", "left").select(
        "doc_id", F.coalesce("component", "content").alias("component"))
    first = grouped.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("group_id"))
    return grouped.join(first, "component", "left").select(
        "doc_id", F.coalesce("group_id", "doc_id").alias("group_id"))


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest ``doc_id``.

    Rows that repeat both id and text are reduced to one. Documents without
    an id are only ever reduced that way.
    """
    kept = without(docs, duplicate_groups(docs).where("doc_id != group_id"), "copies")
    row, text = free_name(docs, "row_hash"), free_name(docs, "text_hash")
    kept = kept.withColumn(row, F.xxhash64("doc_id", "text"))
    # only rows that occur more than once are shuffled with their texts
    repeated = staged(kept.groupBy(row).count().where("count > 1").select(row), "repeated-rows")
    once = kept.join(repeated, row, "left_anti").select(docs.columns)
    return once.unionByName(kept.join(repeated, row, "left_semi").withColumn(text, F.xxhash64("text"))
                            .dropDuplicates(["doc_id", text]).select(docs.columns))
