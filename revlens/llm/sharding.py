"""Cut a corpus into contiguous shards of nearly equal bytes.

Documents are put in order by a range shuffle of their sizes only. The byte
totals of the ranges, added up, say where each range starts in the corpus;
with the running sum inside the range this gives every document its offset,
and the shards are cut at equal steps of that offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.common import staged

#: What is equal between shards: their bytes.
LAW = "bytes"


def shard_index(docs: DataFrame, shards: int = 16) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``law``, ``shard``, ``slot`` for every document.

    ``size`` is the text's UTF-8 bytes plus one, so null and empty texts
    count one. Shards follow the order of ``doc_id`` (null first); rows of one
    ``doc_id`` are ordered by checksum and size, and wholly equal rows take
    neighbouring slots. A document belongs to the shard that holds its
    middle byte, so a shard misses its target by less than one document and
    a document larger than the target can leave a shard empty. ``slot``
    counts from 0 in each shard. An empty table gives no rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    order = ["doc_id", "text_crc32", "size"]
    ranges = staged(
        docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                    F.crc32(text).alias("text_crc32"))
        .repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "shard-ranges")

    totals = ranges.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(
        "part", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("first_byte"),
        F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("first_row"))
    corpus_bytes = ranges.agg(F.sum("size")).first()[0] or 1

    inside = Window.partitionBy("part").orderBy(*order)
    end = F.col("first_byte") + F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0))
    middle = end - F.col("size") / 2
    placed = ranges.join(starts, "part").select(
        *order, F.least(F.lit(shards - 1), F.floor(middle * shards / corpus_bytes))
        .cast("int").alias("shard"),
        (F.col("first_row") + F.row_number().over(inside) - 1).alias("row"))
    first = placed.groupBy("shard").agg(F.min("row").alias("shard_row"))
    return placed.join(F.broadcast(first), "shard").select(  # one row a shard
        "doc_id", "size", "text_crc32", F.lit(LAW).alias("law"), "shard",
        (F.col("row") - F.col("shard_row")).alias("slot"))


def shard_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """``docs`` with the ``shard`` that ``shard_index`` gives each of them.

    Shards are contiguous, so the first document of each (at most ``shards``
    rows) is all that must be known: the texts are not shuffled. Wholly equal
    rows go to one shard. A column of ``docs`` named ``shard`` is replaced.
    """
    order = ("doc_id", "text_crc32", "size")
    cuts = (shard_index(docs, shards).groupBy("shard")
            .agg(F.min(F.struct(*order)).alias("first")).orderBy("shard").collect())
    text = F.coalesce(F.col("text"), F.lit(""))
    own = F.struct(F.col("doc_id"), F.crc32(text).alias("text_crc32"),
                   (F.octet_length(text) + 1).cast("long").alias("size"))
    shard = F.lit(0)
    for cut in cuts:
        first = F.struct(F.lit(cut["first"]["doc_id"]).cast(docs.schema["doc_id"].dataType)
                         .alias("doc_id"),
                         *[F.lit(cut["first"][c]).cast("long").alias(c) for c in order[1:]])
        shard = F.when(own >= first, F.lit(cut["shard"])).otherwise(shard)
    return docs.withColumn("shard", shard)
