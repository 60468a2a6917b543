"""A manifest that proves which documents a data set holds: a hash tree kept as tables.

Each document is a leaf. The leaves of a language, in the order of their
ids, are hashed in runs of eight, these hashes again, and so on up to one
subroot; the subroots are hashed the same way up to one root. Every run is
stored as a row that names the run above it. To check a delivered document, a
recursive query climbs from its leaf: each step adds the hashes beside it and
folds them with its own, and the last hash must be the root.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.llm.common import staged
from revlens.operators.ranking import sampled_rank

RUN = 8
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Number of the tree over the subroots; the trees of languages count from 0.
TOP = -1

#: One row per leaf and level. ``hashes`` holds the digests of a run, 32 bytes each.
CLIMB = """
WITH RECURSIVE climb AS (
  SELECT leaf_id, 0 AS level, folded, parent, place, CAST('' AS BINARY) AS beside
  FROM {leaves}
  UNION ALL
  SELECT c.leaf_id, c.level + 1,
         unhex(sha2(lower(hex(concat(substring(r.hashes, 1, 32 * c.place), c.folded,
                                     substring(r.hashes, 32 * c.place + 33)))), 256)),
         r.parent, r.place,
         concat(substring(r.hashes, 1, 32 * c.place), substring(r.hashes, 32 * c.place + 33))
  FROM climb c JOIN {runs} r ON c.parent = r.run_id
)
SELECT leaf_id, level, beside, CASE WHEN parent IS NULL THEN folded END AS top FROM climb
"""


@dataclass
class Manifest:
    """``leaves``: doc_id, copy, leaf_id, leaf, subroot, parent, place. ``runs``: run_id, hashes, parent, place."""

    leaves: DataFrame
    runs: DataFrame
    root: str | None


def document_hash(fields: tuple[str, ...] = FIELDS) -> Column:
    """SHA-256 of a row in hex: per field ``-`` if null, else its length in bytes, a colon and its value."""
    def part(name: str) -> Column:
        value = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(part, fields)), 256)


def hashed(docs: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    """``doc_id``, ``lang``, ``leaf`` and ``copy``, which numbers rows of one id by their hash."""
    same_id = Window.partitionBy("doc_id").orderBy("leaf")
    return docs.where("doc_id is not null").select(
        "doc_id", "lang", document_hash(fields).alias("leaf")).withColumn("copy", F.row_number().over(same_id))


def node_id(tree: Column, level: int, at: Column) -> Column:
    return F.concat_ws("/", tree.cast("string"), F.lit(str(level)), at.cast("string"))


def above(tree: Column, level: int, at: Column, size: Column, trees: int) -> tuple[Column, Column]:
    """The run that hashes node ``at`` of a level of ``size`` nodes, and the node's place in it.

    A tree's last node goes on in the tree over all trees; the root has no run above.
    """
    in_tree, in_top = size > 1, (size == 1) & (tree != TOP) & F.lit(trees > 1)
    return (F.when(in_tree, node_id(tree, level + 1, F.floor(at / RUN)))
            .when(in_top, node_id(F.lit(TOP), 1, F.floor(tree / RUN))),
            F.pmod(F.when(in_tree, at).otherwise(tree), F.lit(RUN)).cast("int"))


def build_runs(nodes: DataFrame, trees: int, name: str) -> tuple[list[DataFrame], DataFrame]:
    """All runs above ``nodes`` (``tree``, ``at``, ``size``, ``hash``), and each tree's last node."""
    runs, last, level = [], nodes.where("size = 1").select("tree", "hash"), 0
    below = nodes.where("size > 1")
    while not below.isEmpty():
        level += 1
        grouped = below.groupBy("tree", F.floor(F.col("at") / RUN).alias("at")).agg(
            F.ceil(F.max("size") / RUN).alias("size"),
            F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "hash"))),
                                     lambda x: x["hash"]), "").alias("joined"))
        parent, place = above(F.col("tree"), level, F.col("at"), F.col("size"), trees)
        done = staged(grouped.select(
            "tree", "at", "size", F.sha2("joined", 256).alias("hash"), F.unhex("joined").alias("hashes"),
            node_id(F.col("tree"), level, F.col("at")).alias("run_id"),
            parent.alias("parent"), place.alias("place")), f"{name}-runs")
        runs.append(done.select("run_id", "hashes", "parent", "place"))
        last = last.unionByName(done.where("size = 1").select("tree", "hash"))
        below = done.where("size > 1").select("tree", "at", "size", "hash")
    return runs, last


def build_manifest(docs: DataFrame, fields: tuple[str, ...] = FIELDS) -> Manifest:
    """The hash tree over ``docs``, which needs ``doc_id``, ``lang`` and all ``fields``.

    Documents without a language form a language of their own, the first.
    Rows that repeat an id are leaves each, ordered by their hash. Rows
    without an id can't be looked up and are left out. Without any document
    there is no root.
    """
    ranked = staged(sampled_rank(hashed(docs, fields), ["doc_id", "copy"], within=["lang"], rank_col="at"), "leaves")
    # one row a language
    sizes = ranked.groupBy("lang").agg(F.count("*").alias("size"))
    langs = staged(sizes.withColumn("tree", (F.row_number().over(Window.orderBy("lang")) - 1).cast("long")),
                   "languages")
    trees = langs.count()
    nodes = ranked.withColumnRenamed("lang", "own").join(langs, F.col("own").eqNullSafe(F.col("lang"))).select(
        "doc_id", "copy", "leaf", "tree", "at", "size")
    runs, subroots = build_runs(nodes.withColumnRenamed("leaf", "hash"), trees, "language")
    subroots = staged(subroots, "subroots")
    tops, root = build_runs(subroots.select(
        F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("at"), F.lit(trees).cast("long").alias("size"),
        "hash"), trees, "top")
    parent, place = above(F.col("tree"), 0, F.col("at"), F.col("size"), trees)
    leaves = nodes.join(subroots.withColumnRenamed("hash", "subroot"), "tree").select(
        "doc_id", "copy", node_id(F.col("tree"), 0, F.col("at")).alias("leaf_id"),
        "leaf", "subroot", parent.alias("parent"), place.alias("place"))
    spark = docs.sparkSession
    stored = spark.createDataFrame([], "run_id string, hashes binary, parent string, place int")
    for level in [*runs, *tops]:
        stored = stored.unionByName(level)
    first = root.first()
    return Manifest(staged(leaves, "manifest-leaves"), staged(stored, "manifest-runs"), first and first["hash"])


def climb(spark: SparkSession, leaves: DataFrame, runs: DataFrame) -> DataFrame:
    """Per ``leaf_id`` the hashes beside its way up (``proof``, in hex) and the root it folds to."""
    limit = "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")  # the rows are leaves times levels, however many
    try:
        steps = staged(spark.sql(CLIMB, leaves=leaves, runs=runs), "climb")
    finally:
        spark.conf.set(limit, before)
    beside = F.transform(F.array_sort(F.collect_list(F.struct("level", "beside"))), lambda x: F.hex(x["beside"]))
    return steps.groupBy("leaf_id").agg(
        F.lower(F.array_join(beside, "")).alias("proof"), F.lower(F.hex(F.max("top"))).alias("folded_root"))


def verify(manifest: Manifest, docs: DataFrame, fields: tuple[str, ...] = FIELDS) -> DataFrame:
    """Check delivered ``docs`` against a manifest: one row per leaf of the manifest.

    ``proof_sha256`` is the hash of all hashes beside the leaf's way up,
    ``folded_root`` the root that follows from the delivered document, and
    ``verified`` whether that is the manifest's. Documents that were not
    delivered have a null ``folded_root`` and are not verified; delivered
    ones that the manifest doesn't know are ignored. Rows that repeat an id
    are matched in the order of their hashes.
    """
    spark = docs.sparkSession
    delivered = hashed(docs, fields).select("doc_id", "copy", F.unhex("leaf").alias("folded"))
    found = staged(manifest.leaves.join(delivered, ["doc_id", "copy"], "left"), "delivered-leaves")
    climbed = climb(spark, found.select("leaf_id", "folded", "parent", "place"), manifest.runs)
    return found.join(climbed, "leaf_id").select(
        "doc_id", "leaf", "subroot", F.lit(manifest.root).alias("root"), F.sha2("proof", 256).alias("proof_sha256"),
        "folded_root", F.coalesce(F.col("folded_root") == manifest.root, F.lit(False)).alias("verified"))
