"""Choosing the labelled documents that a classifier is fitted on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of the id, written as text, leaves ``fold`` divided by ``folds``."""
    return F.crc32(doc_id.cast("string")) % folds == fold


def sampled_ids(ids: DataFrame, label: str, per_label: int) -> DataFrame:
    """``doc_id`` and ``label`` of at most ``per_label`` documents of each label: those with the smallest hash of their id.

    Hashes are uniform, so the label's count tells below which value more
    than enough of them lie, and only those rows are ranked, however many
    documents the label has.
    """
    placed = ids.select("doc_id", label, (F.pmod(F.xxhash64("doc_id"), F.lit(2 ** 32)) / 2 ** 32).alias("_place"))
    enough = placed.groupBy(label).agg((F.lit(2.0 * per_label + 50) / F.count("*")).alias("_enough"))
    order = Window.partitionBy(label).orderBy("_place", "doc_id")
    return (placed.join(enough, label).where("_place <= _enough").withColumn("_rank", F.row_number().over(order))
            .where(F.col("_rank") <= per_label).select("doc_id", label).distinct())


def bounded_sample(docs: DataFrame, label: str, per_label: int) -> DataFrame:
    """The documents that ``sampled_ids`` chooses; texts are read only for those."""
    chosen = sampled_ids(docs, label, per_label).select("doc_id").distinct()
    return docs.join(F.broadcast(chosen), "doc_id", "left_semi")  # per_label ids a label at most
