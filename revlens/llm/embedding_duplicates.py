"""Group vectors that point nearly the same way, and count each one's links.

The signs of a vector towards some random hyperplanes are its bucket in one
table. Vectors of a small angle share a bucket in at least one of several
tables, and those that do are compared exactly. A bucket is compared inside
one task, as a product of two matrices, and only its counts and one link for
each linked vector leave the task, so a group of n near copies gives n rows
and not n squared. Crowded buckets are cut into blocks, and each pair of
blocks is a task of its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.common import staged
from revlens.llm.near_duplicates import components
from revlens.session import ship_package

MIN_COSINE = 0.9
#: Share of the links at exactly the smallest cosine that no table may find.
MISSED = 0.001
#: Vectors of a bucket to aim for, and the most that one side of a comparison holds.
BUCKET_VECTORS, BLOCK_VECTORS = 2048, 8192
MIN_BITS, MAX_BITS = 4, 16
#: Rows and columns of the cosine matrix computed at once.
TILE = 2048

SIGNED_SCHEMA = "vec_id long, width int, buckets array<int>, vector binary"
LINKED_SCHEMA = "vec_id long, links long, near long"


def plan_tables(vectors: int, min_cosine: float) -> tuple[int, int]:
    """How many tables to use, and hyperplanes in each.

    Two vectors lie on one side of a hyperplane with a probability of 1 minus
    their angle over 180 degrees.
    """
    bits = min(MAX_BITS, max(MIN_BITS, round(math.log2(max(vectors, 1) / BUCKET_VECTORS))))
    agree = 1 - math.acos(min_cosine) / math.pi
    return math.ceil(math.log(MISSED) / math.log(1 - agree ** bits)), bits


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, in double precision; without overflow for huge values."""
    vectors = vectors.astype(float)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True, initial=0)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def number_type(vectors: DataFrame) -> str:
    """The numpy type that holds the vectors' values without loss."""
    return "<f4" if vectors.schema["embedding"].dataType.elementType.typeName() == "float" else "<f8"


def signed_vectors(vectors: DataFrame, tables: int, bits: int) -> DataFrame:
    """Usable vectors with their bucket in each table; ``vector`` holds the values as bytes."""
    dtype = number_type(vectors)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            widths = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            flat = lists.flatten().to_numpy(zero_copy_only=False).astype(float)  # nulls become NaN
            begin = np.cumsum(widths) - widths
            for width in np.unique(widths[widths > 0]).tolist():
                rows = np.flatnonzero(widths == width)
                own = flat[begin[rows][:, None] + np.arange(width)]
                usable = np.isfinite(own).all(axis=1) & own.any(axis=1)
                rows, own = rows[usable], own[usable]
                planes = np.random.default_rng(width).standard_normal((width, tables * bits))
                signs = (unit(own) @ planes > 0).reshape(len(rows), tables, bits)
                buckets = signs @ (1 << np.arange(bits))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(rows)), pa.array(np.full(len(rows), width, np.int32)),
                    pa.ListArray.from_arrays(np.arange(0, buckets.size + 1, tables, np.int32),
                                             pa.array(buckets.ravel().astype(np.int32))),
                    pa.array([v.tobytes() for v in own.astype(dtype)], pa.binary())],
                    names=["vec_id", "width", "buckets", "vector"])

    return vectors.where("vec_id is not null").select(
        F.col("vec_id").cast("long"), "embedding").mapInArrow(sign, SIGNED_SCHEMA)


def join_groups(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of ``a[i]`` and ``b[i]``; ``parent`` leads to the smallest member."""
    while True:
        own, other = parent[a], parent[b]
        apart = own != other
        if not apart.any():
            return
        a, b, own, other = a[apart], b[apart], own[apart], other[apart]
        np.minimum.at(parent, np.maximum(own, other), np.minimum(own, other))
        while (parent[parent] != parent).any():
            parent[:] = parent[parent]


def linked_in_bucket(ids: np.ndarray, buckets: np.ndarray, vectors: np.ndarray, second: np.ndarray | None,
                     table: int, min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of each vector found first in this table, and the first member of its group.

    With ``second`` (a mask) only pairs between the marked vectors and the others count.
    """
    links, parent = np.zeros(len(ids), np.int64), np.arange(len(ids))
    left = np.arange(len(ids)) if second is None else np.flatnonzero(~second)
    right = left if second is None else np.flatnonzero(second)
    for i in range(0, len(left), TILE):
        for j in range(i if second is None else 0, len(right), TILE):
            a, b = left[i:i + TILE], right[j:j + TILE]
            near = vectors[a] @ vectors[b].T >= min_cosine
            x, y = np.nonzero(np.triu(near, 1) if second is None and i == j else near)
            x, y = a[x], b[y]
            for earlier in range(table):  # a pair counts in the first table where it meets
                new = buckets[x, earlier] != buckets[y, earlier]
                x, y = x[new], y[new]
            links += np.bincount(x, minlength=len(ids)) + np.bincount(y, minlength=len(ids))
            join_groups(parent, x, y)
    return links, parent


def find_links(signed: DataFrame, dtype: str, min_cosine: float) -> DataFrame:
    """``vec_id``, ``links`` and ``near`` (a vector it is linked with, directly or not) for each bucket."""
    places = signed.select("width", F.posexplode("buckets").alias("table", "bucket"))
    crowded = staged(places.groupBy("width", "table", "bucket").count().where(F.col("count") > BLOCK_VECTORS)
                     .select("width", "table", "bucket", F.ceil(F.col("count") / BLOCK_VECTORS).alias("blocks")),
                     "crowded-buckets")
    rows = (signed.select("*", F.posexplode("buckets").alias("table", "bucket"))
            .join(crowded, ["width", "table", "bucket"], "left")
            .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
            .withColumn("own", F.pmod(F.xxhash64("vec_id"), "blocks"))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
            .select("vec_id", "buckets", "vector", "width", "table", "bucket", "own",
                    F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))

    def compare(key: tuple, group: pa.Table) -> pa.Table:
        _, table, _, low, high = (k.as_py() for k in key)
        ids, first = np.unique(group["vec_id"].to_numpy(), return_index=True)  # repeated rows are one vector
        group = group.take(pa.array(first))
        vectors = unit(np.frombuffer(b"".join(group["vector"].to_pylist()), dtype).reshape(len(ids), -1))
        buckets = np.array(group["buckets"].to_pylist(), np.int32)
        second = None if low == high else group["own"].to_numpy() == high
        links, parent = linked_in_bucket(ids, buckets, vectors, second, table, min_cosine)
        some = links > 0
        return pa.table([ids[some], links[some], ids[parent[some]]], names=["vec_id", "links", "near"])

    return rows.groupBy("width", "table", "bucket", "low", "high").applyInArrow(compare, LINKED_SCHEMA)


def link_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """One row per ``vec_id``: ``n_links``, ``component_id`` and ``kept``.

    Two vectors are linked when their cosine, in double precision, is at
    least ``min_cosine``; at that very limit one link in a thousand may be
    missed, closer ones practically never. ``component_id`` is the smallest id that links
    lead to, the vector's own without any; ``kept`` marks one vector of each
    component. Vectors that are null, empty or zero, or hold null or
    non-finite values, have no links, and neither have vectors without an id.
    Vectors of different lengths are never linked. Rows that repeat an id and
    its vector are one vector; other columns are ignored.
    """
    ship_package(vectors.sparkSession)
    tables, bits = plan_tables(vectors.count(), min_cosine)
    signed = staged(signed_vectors(vectors, tables, bits), "signed-vectors")
    found = staged(find_links(signed, number_type(vectors), min_cosine), "vector-links")
    totals = found.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    groups = components(found.where("vec_id != near").select(
        F.col("vec_id").alias("a"), F.col("near").alias("b")).distinct()).withColumnRenamed("content", "vec_id")
    component = F.coalesce("component", "vec_id")
    return (vectors.select(F.col("vec_id").cast("long")).distinct()
            .join(totals, "vec_id", "left").join(groups, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept")))
