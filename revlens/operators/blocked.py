"""Model weights as tables, for vocabularies too wide for one machine.

Features are cut into blocks of neighbours. A weight vector is a table of one
array for each block, spread over the cluster, and so is a gradient; the
driver never holds either. Rows are joined to the weights block by block.
The arithmetic of ``BlockedWeights`` is that of a numpy array with one column
for each model, so the same descent runs on both.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.session import fresh_path, ship_package
from revlens.sources.tables import write_parquet

#: Features in a block.
BLOCK = 1 << 16


@dataclass(frozen=True)
class BlockedWeights:
    """``table`` has ``block`` and, for each model, an array column of ``columns``."""

    table: DataFrame
    columns: tuple[str, ...]
    __array_ufunc__ = None  # numpy leaves its operators to this class

    def __getitem__(self, key: tuple) -> BlockedWeights:
        """The models that ``[:, which]`` would choose of an array; ``None`` only adds an axis."""
        which = key[1]
        if which is None:
            return self
        chosen = tuple(self.columns[i] for i in which) if isinstance(which, list) else self.columns[which]
        return BlockedWeights(self.table, (chosen,) if isinstance(chosen, str) else chosen)

    def _combined(self, other, join) -> BlockedWeights:
        """A new table of ``join(own value, other value)``; ``other`` may hold one number for each model."""
        names = tuple(f"w{j}" for j in range(len(self.columns)))
        if isinstance(other, BlockedWeights):
            theirs = other.table.select("block", *[F.col(c).alias(f"_{n}") for c, n in zip(other.columns, names)])
            rows = self.table.join(theirs, "block")
            values = [F.zip_with(c, f"_{n}", join) for c, n in zip(self.columns, names)]
        else:
            def each(column: str, number: float) -> Column:
                return F.transform(column, lambda x: join(x, F.lit(number)))

            rows = self.table
            values = [each(c, float(v)) for c, v in zip(self.columns, np.broadcast_to(np.ravel(other), len(names)))]
        return BlockedWeights(rows.select("block", *[v.alias(n) for v, n in zip(values, names)]), names)

    def __add__(self, other):
        return self._combined(other, lambda x, y: x + y)

    def __sub__(self, other):
        return self._combined(other, lambda x, y: x - y)

    def __mul__(self, other):
        return self._combined(other, lambda x, y: x * y)

    def __truediv__(self, other):
        return self._combined(other, lambda x, y: x / y)

    __radd__, __rmul__ = __add__, __mul__

    def by_feature(self, dim: int, names: list[str]) -> DataFrame:
        """``feature_index`` and one number column for each model."""
        rows = self.table.select("block", F.posexplode(F.arrays_zip(*[
            F.col(c).alias(n) for c, n in zip(self.columns, names)])).alias("at", "w"))
        index = F.col("block") * BLOCK + F.col("at")
        return rows.where(index < dim).select(index.cast("int").alias("feature_index"), *[
            F.col(f"w.{n}").alias(n) for n in names])


def settled(weights: np.ndarray | BlockedWeights) -> np.ndarray | BlockedWeights:
    """The same weights, blocked ones written to files, so that no plan grows with the steps of a fit."""
    if not isinstance(weights, BlockedWeights):
        return weights
    return BlockedWeights(write_parquet(weights.table, fresh_path(weights.table.sparkSession, "weights")), weights.columns)


def row_blocks(features: DataFrame, key: str) -> DataFrame:
    """``key``, ``block``, ``at`` and ``val``: each sparse row cut into its blocks."""
    def block_of(i: Column) -> Column:
        return F.floor(i / BLOCK).cast("int")

    rows = features.select(key, F.arrays_zip(F.col("idx").alias("i"), F.col("val").alias("v")).alias("entries"),
                           F.explode(F.array_distinct(F.transform("idx", block_of))).alias("block"))
    own = F.filter("entries", lambda e: block_of(e["i"]) == F.col("block"))
    return rows.select(key, "block", own.alias("own")).select(
        key, "block", F.transform("own", lambda e: (e["i"] % BLOCK).cast("int")).alias("at"),
        F.transform("own", lambda e: e["v"].cast("double")).alias("val"))


def blocked_scores(blocks: DataFrame, weights: BlockedWeights, key: str, names: list[str]) -> DataFrame:
    """``(key, name...)``: the dot product of each row with each model."""
    table = weights.table.select("block", *[F.col(c).alias(f"_{n}") for c, n in zip(weights.columns, names)])

    def part(name: str) -> Column:
        products = F.zip_with("at", "val", lambda i, v: v * F.get(F.col(f"_{name}"), i))
        return F.aggregate(products, F.lit(0.0), lambda total, x: total + x).alias(name)

    return blocks.join(table, "block").select(key, *map(part, names)).groupBy(key).agg(*[F.sum(n).alias(n) for n in names])


def blocked_gradient(blocks: DataFrame, rows: DataFrame, weights: BlockedWeights | None, masks: list[int],
                     n_blocks: int) -> BlockedWeights:
    """X'(y - Xw) for each model; ``rows`` holds ``_key``, ``label`` and the columns ``m0``, ``m1``, ... of ``masks``."""
    models = len(masks)
    names = tuple(f"w{j}" for j in range(models))
    spark = blocks.sparkSession
    ship_package(spark)
    scored = rows if weights is None else rows.join(blocked_scores(blocks, weights, "_key", list(names)), "_key")
    left = [((F.col("label") - (F.lit(0.0) if weights is None else F.col(n))) * F.col(f"m{masks[j]}")).alias(f"r{j}")
            for j, n in enumerate(names)]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One array for each block of this task; blocks come one after the other."""
        now, total = None, None

        def done():
            return pa.RecordBatch.from_arrays([pa.array([now], pa.int32()), *[
                pa.array([column], pa.list_(pa.float64())) for column in total]], names=["block", *names])

        for batch in batches:
            block = batch.column(0).to_numpy()
            sizes = batch.column(1).value_lengths().to_numpy()
            at, val = (batch.column(i).flatten().to_numpy() for i in (1, 2))
            owner = np.repeat(np.arange(len(block)), sizes)
            for own in np.unique(block):
                if own != now:
                    if total is not None:
                        yield done()
                    now, total = own, np.zeros((models, BLOCK))
                here = block[owner] == own
                for j in range(models):
                    residual = batch.column(3 + j).to_numpy()[owner[here]]
                    total[j] += np.bincount(at[here], val[here] * residual, BLOCK)
        if total is not None:
            yield done()

    schema = "block int, " + ", ".join(f"{n} array<double>" for n in names)
    partial = (blocks.join(scored.select("_key", *left), "_key")
               .select("block", "at", "val", *[f"r{j}" for j in range(models)])
               .sortWithinPartitions("block").mapInArrow(add_up, schema))
    # every block, also those that no row touches, as a row for each feature is summed
    at = partial.select("block", F.posexplode(F.arrays_zip(*names)).alias("at", "g"))
    sums = at.groupBy("block", "at").agg(*[F.sum(f"g.{n}").alias(n) for n in names])
    packed = sums.groupBy("block").agg(F.array_sort(F.collect_list(F.struct("at", *names))).alias("all")).select(
        "block", *[F.col(f"all.{n}").alias(n) for n in names])
    empty = F.array_repeat(F.lit(0.0), BLOCK)
    every = spark.range(n_blocks).select(F.col("id").cast("int").alias("block"))
    return settled(BlockedWeights(every.join(packed, "block", "left").select(
        "block", *[F.coalesce(n, empty).alias(n) for n in names]), names))
