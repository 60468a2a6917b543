"""The corpus jobs over a folder of Parquet tables, each ``(spark, base_dir) -> DataFrame``.

``documents`` holds the corpus, ``benchmark`` the questions it must not
contain and ``labels`` the documents marked toxic or not. Tokenizer files are
found in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm import (
    decontamination,
    embedding_duplicates,
    language_id,
    mixing,
    near_duplicates,
    quality,
    sharding,
    token_files,
    toxicity,
)
from revlens.llm.labelled import held_out
from revlens.sources.tables import read_table

#: The id that ends every document in the token files.
END_ID = 2


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def group_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the group of near copies it belongs to."""
    return near_duplicates.duplicate_groups(read_table(spark, base_dir, "documents"))


def calibrate_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its probability in a mixture that lifts small sources, languages and topics."""
    return mixing.mixing_probabilities(mixing.with_topic(read_table(spark, base_dir, "documents")),
                                       keep=mixing.KEPT_TOKENS)


def assign_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its place in sixteen shards of equal bytes."""
    return sharding.shard_index(read_table(spark, base_dir, "documents")).withColumn(
        "grown_shard", F.lit(None).cast("int"))  # only sharding by key says where rows go later


def encode_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the corpus as token files and describe each document as read back from them."""
    return token_files.encode_corpus(read_table(spark, base_dir, "documents"),
                                     _tokenizer("word_bpe_49k.json"), END_ID)


def find_benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold a benchmark question, word for word or with other values."""
    return decontamination.find_leaks(read_table(spark, base_dir, "documents"),
                                      read_table(spark, base_dir, "benchmark"))


def judge_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its quality counts and whether it is kept."""
    return quality.judge_quality(read_table(spark, base_dir, "documents"))


def score_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its toxicity; a fifth of the documents teaches nothing."""
    docs = read_table(spark, base_dir, "documents", ["doc_id", "text"])
    labels = read_table(spark, base_dir, "labels", ["doc_id", "toxic"])
    model = toxicity.fit(docs, labels.where(~held_out(F.col("doc_id"), 5, 0)))
    return toxicity.score(docs, model).select(
        "doc_id", held_out(F.col("doc_id"), 5, 0).alias("held_out"), "score", "predicted")


def identify_language(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its language as told from the text; a third teaches nothing."""
    docs = read_table(spark, base_dir, "documents", ["doc_id", "text", "lang"])
    model = language_id.fit(docs.where(~held_out(F.col("doc_id"), 3, 1)), _tokenizer("piece_bpe_32k.model"))
    return language_id.predict(docs, model).select(
        "doc_id", held_out(F.col("doc_id"), 3, 1).alias("held_out"), "lang_pred", "score")


def link_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every vector with its number of near copies and the group they form."""
    return embedding_duplicates.link_vectors(read_table(spark, base_dir, "embeddings", ["vec_id", "embedding"]))
