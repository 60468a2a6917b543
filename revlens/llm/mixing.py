"""Sample documents so that their tokens meet target shares of several kinds at once.

Tokens are counted per combination of source, language and topic.
Iterative proportional fitting (raking) then scales the combinations, one
kind after the other, until the tokens of every source, of every language
and of every topic add up to their targets. These scales become the
probabilities that documents are kept: all are raised or lowered together
until the wanted share of tokens is kept, and none exceeds 1.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.common import bind, free_name, staged, words

KINDS = ("source", "lang", "topic")
#: Share of documents with the unit ``xxhash64`` value below it.
HASH_STEPS = 2 ** 32
#: Raking stops when no share is further than this from its target, relative to the target.
TOLERANCE = 0.005
MAX_SWEEPS = 50
#: Values with a smaller share of the tokens are weighted as one group.
RARE_SHARE = 0.001
RARE = "(rare)"
#: Share of the tokens that a mixed corpus keeps.
KEPT_TOKENS = 0.6

#: Topics by the lower-case phrases that show them; the first that fits is taken.
TOPICS = {
    "legal": ["licensed under", "copyright", "warranty"],
    "contact": ["@", "phone", "token ="],
    "table": [" | "],
}


def text_topic(text: Column) -> Column:
    """A coarse topic of a text: an entry of ``TOPICS``, else ``prose``."""
    def of(lowered: Column) -> Column:
        topic = F.lit("prose")
        for name, phrases in reversed(TOPICS.items()):
            topic = F.when(reduce(Column.__or__, [lowered.contains(p) for p in phrases]), name).otherwise(topic)
        return topic

    return bind(F.lower(text), of)


def flattened_targets(cells: DataFrame, kind: str, power: float) -> DataFrame:
    """Target share per value of ``kind``: its present share to a power below 1, summing to 1.

    This lowers large sources and raises small ones.
    """
    own = cells.groupBy(kind).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("weight"))
    total = own.agg(F.sum("weight")).first()[0] or 1.0
    return own.select(kind, (F.col("weight") / total).alias("target"))


def fold_rare(cells: DataFrame, kind: str) -> DataFrame:
    """``cells`` with the rare values of ``kind`` replaced by the one value ``RARE``.

    If these together are still rare, the smallest other value joins them, so
    that a few stray documents are weighted like a source that exists.
    """
    values = cells.groupBy(kind).agg(F.sum("tokens").alias("of_value"))
    least = RARE_SHARE * (cells.agg(F.sum("tokens")).first()[0] or 0)
    folded = F.col("of_value") < least
    found = values.agg(F.sum(F.when(folded, F.col("of_value"))).alias("tokens"),
                       F.min(F.when(~folded, F.struct("of_value", kind)))[kind].alias("next")).first()
    if found.tokens is None:
        return cells
    if found.tokens < least and found.next is not None:
        folded = folded | (F.col(kind) == found.next)
    names = values.select(kind, F.when(folded, RARE).otherwise(F.col(kind)).alias("folded"))
    return cells.join(names, kind).withColumn(kind, F.col("folded")).drop("folded")


def rake(cells: DataFrame, targets: dict[str, DataFrame]) -> DataFrame:
    """``cells`` (one row a combination, with ``tokens``) with a fitted ``weight``.

    ``targets`` maps each kind to a table of its values and their ``target``
    shares. After fitting, ``tokens * weight`` meets all targets within
    ``TOLERANCE``, or as nearly as ``MAX_SWEEPS`` sweeps bring it. Values
    without a target, or with a target of 0, get weight 0.
    """
    total = cells.agg(F.sum("tokens")).first()[0]
    if not total:
        return cells.withColumn("weight", F.lit(1.0))
    fitted = cells.withColumn("weight", F.lit(1.0))
    for _ in range(MAX_SWEEPS):
        errors = []
        for kind, target in targets.items():
            now = fitted.groupBy(kind).agg((F.sum(F.col("tokens") * F.col("weight")) / total).alias("share"))
            scale = now.join(target, kind, "left").select(
                kind, F.when(F.col("share") > 0, F.coalesce("target", F.lit(0.0)) / F.col("share"))
                .otherwise(0.0).alias("scale"))
            errors.append(f"off_{kind}")
            fitted = fitted.join(scale, kind).withColumn("weight", F.col("weight") * F.col("scale")) \
                .withColumn(errors[-1], F.when(F.col("scale") > 0, F.abs(F.col("scale") - 1))) \
                .drop("scale")
        fitted = staged(fitted, "raked-cells")
        off = fitted.agg(F.max(F.greatest(F.lit(0.0), *errors))).first()[0]
        fitted = fitted.drop(*errors)
        if not off or off <= TOLERANCE:
            break
    return fitted


def scale_to_keep(cells: DataFrame, keep: float) -> float:
    """The factor of all weights that keeps the share ``keep`` of the tokens.

    Combinations whose probability would exceed 1 are kept whole, and the
    others make up for what those cannot give.
    """
    wanted = keep * (cells.agg(F.sum("tokens")).first()[0] or 0)
    scale = 0.0
    while True:  # the scale only grows, and each step but the last keeps more combinations whole
        whole = F.col("weight") * scale >= 1
        sums = cells.agg(F.sum(F.when(whole, F.col("tokens"))).alias("whole"),
                         F.sum(F.when(~whole, F.col("tokens") * F.col("weight"))).alias("free")).first()
        if not sums.free:
            return scale or 1.0
        larger = (wanted - (sums.whole or 0)) / sums.free
        if larger <= scale * (1 + 1e-9):
            return scale
        scale = larger


def kind_values() -> list[Column]:
    """The kinds of a document as text; null values count as ``unknown``."""
    return [F.coalesce(F.col(k).cast("string"), F.lit("unknown")).alias(k) for k in KINDS]


def chance(seed: int) -> Column:
    """A number from 0 to 1 that only ``doc_id`` and ``seed`` decide."""
    return F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(HASH_STEPS)) / F.lit(HASH_STEPS)


def document_tokens(docs: DataFrame) -> DataFrame:
    """``doc_id``, kinds and ``tokens`` of each document; texts without words count one token."""
    return staged(docs.select("doc_id", *kind_values(), F.greatest(F.size(words(F.col("text"))), F.lit(1))
                              .cast("long").alias("tokens")), "document-tokens")


def fit_probabilities(sized: DataFrame, power: float, targets: dict[str, DataFrame] | None,
                      keep: float | None) -> DataFrame:
    """The ``probability`` to keep a document, for each combination of kinds in ``sized``."""
    cells = staged(sized.groupBy(*KINDS).agg(F.sum("tokens").alias("tokens"))
                   .withColumn("own", F.struct(*KINDS)), "cells")
    if not targets:
        for kind in KINDS:
            cells = fold_rare(cells, kind)
        targets = {k: flattened_targets(cells, k, power) for k in KINDS}
    fitted = rake(cells, targets)
    if keep is None:
        scale = 1 / (fitted.agg(F.max("weight")).first()[0] or 1.0)
    else:
        scale = scale_to_keep(fitted, keep)
    return staged(fitted.select("own.*", F.least(F.lit(1.0), F.col("weight") * scale).alias("probability")),
                  "probabilities")


def mixing_probabilities(docs: DataFrame, power: float = 0.9, seed: int = 0,
                         targets: dict[str, DataFrame] | None = None,
                         keep: float | None = None) -> DataFrame:
    """One row per document: its ``tokens``, the calibrated ``probability``, and ``sampled``.

    ``docs`` needs ``doc_id``, ``text``, ``source``, ``lang`` and ``topic``;
    null values count as ``unknown``. Targets default to present shares
    raised to ``power``, with rare values as one group. The expected tokens of
    the sample are the share ``keep`` of all. Combinations that would need a
    probability above 1 are kept whole and stay below their target. Without
    ``keep`` the sample is as large as it can be with no such combination,
    and the expected tokens have the target shares. The decision hashes
    ``doc_id`` and ``seed``: it is the same in every run, and for all rows of
    one id and combination. Texts without words count one token.
    """
    sized = document_tokens(docs)
    return sized.join(fit_probabilities(sized, power, targets, keep), list(KINDS)).select(
        "doc_id", *KINDS, "tokens", "probability", (chance(seed) < F.col("probability")).alias("sampled"))


def with_topic(docs: DataFrame) -> DataFrame:
    """The columns that mixing needs, with topics told from the texts."""
    topic = text_topic(F.coalesce("text", F.lit("")))
    return docs.select("doc_id", "text", "source", "lang", topic.alias("topic"))


def mix_documents(docs: DataFrame, power: float = 0.9, seed: int = 0,
                  keep: float = KEPT_TOKENS) -> DataFrame:
    """The sampled rows of ``docs``, all columns kept; rows without an id stay.

    Each row is decided on where it lies: only the short table of
    combinations and their probabilities is sent to the tasks.
    """
    probabilities = fit_probabilities(document_tokens(with_topic(docs)), power, None, keep)
    own, probability = free_name(docs, "combination"), free_name(docs, "probability")
    topic = text_topic(F.coalesce("text", F.lit("")))
    return (docs.withColumn(own, F.struct(*kind_values()[:2], topic.alias("topic")))
            .join(probabilities.select(F.struct(*KINDS).alias(own), F.col("probability").alias(probability)), own)
            .where(F.col("doc_id").isNull() | (chance(seed) < F.col(probability))).select(docs.columns))
