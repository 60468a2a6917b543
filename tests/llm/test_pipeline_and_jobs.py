"""The corpus pipeline stage by stage, and what the classifiers may learn from."""

from __future__ import annotations

import os
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from revlens.llm import decontamination, jobs, near_duplicates, quality
from revlens.sources.tables import read_table


def ids(df) -> set[int]:
    return {r.doc_id for r in df.select("doc_id").collect()}


def test_each_stage_acts_on_what_the_stage_before_kept(spark, smoke_dir):
    docs = given = read_table(spark, smoke_dir, "documents")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, smoke_dir).cache()
        assert docs.columns == given.columns
        kept.append(ids(docs))
    good = ids(quality.judge_quality(given).where("kept"))
    assert kept[0] == good and len(good) < given.count()
    groups = near_duplicates.duplicate_groups(given.where(F.col("doc_id").isin(list(good))))
    assert kept[1] == {r.group_id for r in groups.collect()} and len(kept[1]) < len(good)
    leaks = ids(decontamination.find_leaks(given, read_table(spark, smoke_dir, "benchmark")))
    assert kept[2] == kept[1] - leaks
    assert kept[3] < kept[2]
    result = corpus_pipeline.run(spark, smoke_dir)
    assert result.columns == [*given.columns, "shard"]
    assert result.drop("shard").exceptAll(docs).isEmpty() and ids(result) == kept[3]


@pytest.mark.parametrize("table, label, folds, fold, job", [
    ("labels", "toxic", 5, 0, jobs.score_toxicity), ("documents", "lang", 3, 1, jobs.identify_language)])
def test_held_out_labels_teach_nothing(spark, smoke_dir, scratch, table, label, folds, fold, job):
    held_out = F.crc32(F.col("doc_id").cast("string")) % folds == fold
    other = F.when(held_out, F.lit(1) - F.col(label) if label == "toxic" else F.lit("xx")).otherwise(F.col(label))
    for name in ("documents", "labels"):
        rows = read_table(spark, smoke_dir, name)
        (rows.withColumn(label, other) if name == table else rows).write.parquet(f"{scratch}/{name}.parquet")
    rows = {r.doc_id: tuple(r)[1:] for r in job(spark, smoke_dir).collect()}
    changed = {r.doc_id: tuple(r)[1:] for r in job(spark, scratch).collect()}
    assert {i: r[0] for i, r in rows.items()} == {i: zlib.crc32(str(i).encode()) % folds == fold for i in rows}
    assert all(r == pytest.approx(changed[i], abs=1e-6) if label == "toxic" else r[1] == changed[i][1]
               for i, r in rows.items())


def test_token_job_names_its_tokenizer_folder(spark, smoke_dir):
    got = jobs.encode_documents(spark, smoke_dir)
    assert os.environ["TOKENIZER_DIR"] and got.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    assert got.count() == read_table(spark, smoke_dir, "documents").count()
