"""From raw documents to training shards.

Each stage takes the documents that the stage before kept, and its result is
written as Parquet before the next one reads it, so a stage can be repeated
without those before it. All but the last return the columns of
``documents``; the last adds ``shard``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.llm import decontamination, mixing, near_duplicates, quality, sharding
from revlens.llm.common import staged
from revlens.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return quality.drop_low_quality(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop all but one document of each group of near copies."""
    return near_duplicates.drop_duplicates(docs)


def remove_benchmark(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold a question of the table ``benchmark``."""
    return decontamination.remove_leaks(docs, read_table(spark, base_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Sample documents so that small sources, languages and topics weigh more."""
    return mixing.mix_documents(docs)


def cut_shards(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Give each document its shard; shards have equal bytes."""
    return sharding.shard_documents(docs)


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", remove_benchmark),
    ("source mixture", mix_sources),
    ("shards", cut_shards),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
