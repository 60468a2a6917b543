"""Linear rating model fitted by full-batch gradient descent on squared error.

    w <- 0
    repeat epochs times:  w <- w + (2 * learning_rate / n) * X^T (y - X w)

The answer is the iterate after exactly ``epochs`` steps (not the least
squares optimum); the intercept is feature 0 and is updated like any weight.

Distributed design: the sparse feature rows are written once, read back and
persisted, so every epoch is one pass over cached data. In each pass every
task computes its rows' scores under the broadcast weights and emits its
partial gradient ``X_p^T r_p`` in parts of neighbouring features; a shuffle
brings equal parts together to be summed and the driver, which holds
only model-sized state, gets each value once and applies the update. Several models ("tracks": other
learning rates, other training rows such as cross-validation folds) share
one pass over the data, so a five-rate sweep costs the same passes as one fit.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from revlens.operators.blocked import (BLOCK, BlockedWeights, blocked_gradient, blocked_scores, row_blocks,
                                       settled)
from revlens.session import fresh_path, ship_package
from revlens.sources.tables import path_exists


@dataclass(frozen=True)
class Track:
    """One model trained in a shared pass.

    ``train`` is a boolean column selecting the rows this model learns from
    (None means all rows); ``learning_rate`` is its step size. Models that
    share one ``train`` object share most of the work of a fit.
    """
    name: str
    learning_rate: float = 0.01
    train: Column | None = None


#: Largest weight matrix (dim x models x 8 bytes) shipped to every task as a
#: broadcast. Larger models (very wide vocabularies) stay tables, cut into
#: blocks of features (see ``blocked``), and give the same weights.
MAX_BROADCAST_BYTES = 256 << 20


#: Partial-gradient values (partitions x features x models) a pass may send
#: straight to the driver, which adds them up; beyond this the partial
#: gradients are summed by a shuffle first. A fit takes up to some hundred passes.
MAX_DIRECT_GRADIENT_VALUES = 250_000
#: Neighbouring features whose gradient values travel together.
GRADIENT_PART = 1 << 14
#: Non-zeros per task, at least where there are idle cores and at most. Every
#: task emits a gradient of its own, so there are no more tasks than needed.
TASK_NON_ZEROS = (100_000, 100_000_000)


def fits_broadcast(dim: int, k: int, limit: int | None = None) -> bool:
    """Whether a ``[dim, k]`` float64 weight matrix may be broadcast."""
    return dim * k * 8 <= (MAX_BROADCAST_BYTES if limit is None else limit)


# ---------------------------------------------------------------- task side

def _flatten(batch: pa.RecordBatch):
    idx_col, val_col = batch.column(0), batch.column(1)
    rows = pc.list_parent_indices(idx_col).to_numpy()
    idx = idx_col.flatten().to_numpy(zero_copy_only=False).astype(np.int64, copy=False)
    val = val_col.flatten().to_numpy(zero_copy_only=False)
    return rows, idx, val


def _scores(rows, idx, val, weights: np.ndarray, n_rows: int) -> np.ndarray:
    out = np.empty((n_rows, weights.shape[1]))
    for j in range(weights.shape[1]):
        out[:, j] = np.bincount(rows, weights=val * weights[idx, j], minlength=n_rows)
    return out


def _part_row(part: int, values: np.ndarray) -> pa.RecordBatch:
    """One row: a part of the features and the bytes of its gradient values."""
    return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([values.tobytes()], pa.binary())],
                                      names=["part", "g"])


def _gradient_pass(weights_bc, masks: list[int]):
    """mapInArrow function: this partition's X^T (y - Xw), masked per column of the weights."""

    def run(batches):
        weights = weights_bc.value
        dim = len(weights)
        grad = np.zeros(weights.shape)
        for batch in batches:
            n_rows = batch.num_rows
            if n_rows == 0:
                continue
            rows, idx, val = _flatten(batch)
            y = batch.column(2).to_numpy(zero_copy_only=False).astype(np.float64)
            mask = np.column_stack([batch.column(3 + m).to_numpy(zero_copy_only=False)
                                    for m in masks]).astype(np.float64)
            resid = (y[:, None] - _scores(rows, idx, val, weights, n_rows)) * mask
            for j in range(len(masks)):
                grad[:, j] += np.bincount(idx, weights=val * resid[rows, j], minlength=dim)
        touched = np.unique(np.flatnonzero(np.any(grad != 0.0, axis=1)) // GRADIENT_PART)
        for part in touched.tolist():
            yield _part_row(part, grad[part * GRADIENT_PART:(part + 1) * GRADIENT_PART])

    return run


def _sum_parts(batches):
    """mapInArrow function: the sum of all rows of each part."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, g in zip(batch.column(0).to_pylist(), batch.column(1)):
            values = np.frombuffer(g.as_buffer())
            sums[part] = sums[part] + values if part in sums else values.copy()
    for part, values in sums.items():
        yield _part_row(part, values)


def _score_pass(weights_bc, names: list[str]):
    """mapInArrow function: raw scores of each row under every track's weights."""

    def run(batches):
        weights = weights_bc.value
        for batch in batches:
            if batch.num_rows == 0:
                continue
            rows, idx, val = _flatten(batch)
            scores = _scores(rows, idx, val, weights, batch.num_rows)
            cols = batch.columns[2:] + [pa.array(scores[:, j]) for j in range(len(names))]
            yield pa.RecordBatch.from_arrays(cols, names=batch.schema.names[2:] + names)

    return run


# -------------------------------------------------------------- driver side

def pass_tasks(non_zeros: int, cores: int) -> int:
    """One task per core; fewer where task overhead would outweigh the work."""
    least, most = TASK_NON_ZEROS
    return max(1, min(cores, math.ceil(non_zeros / least)), math.ceil(non_zeros / most))


def _prepare(features: DataFrame, trains: list[Column | None], work_dir: str,
             key: str = "review_id") -> tuple[DataFrame, list[int], int, float]:
    """Write the training rows once, read them back and cache them.

    Reading from the written table cuts the lineage: a lost executor costs a
    re-read of its files, not a rerun of the feature pipeline. The row key
    is kept last, for the join route of wide models.
    """
    masks = [F.lit(True) if train is None else train for train in trains]
    rows = features.select(
        F.col("idx").cast("array<int>").alias("idx"),
        F.col("val").cast("array<double>").alias("val"),
        F.col("label").cast("double").alias("label"),
        *[F.when(m, F.lit(1.0)).otherwise(F.lit(0.0)).alias(f"m{j}") for j, m in enumerate(masks)],
        F.col(key).alias("_key"))
    spark = features.sparkSession
    path = f"{work_dir}/rows"
    if not path_exists(spark, f"{path}/_SUCCESS"):
        rows.write.mode("overwrite").parquet(path)
    data = spark.read.parquet(path)
    squares = F.aggregate("val", F.lit(0.0), lambda total, x: total + x * x)
    stats = data.agg(F.sum(F.size("idx")).alias("nnz"), F.max(squares).alias("largest"),
                     *[F.sum(f"m{j}").alias(f"n{j}") for j in range(len(masks))]).first()
    nnz = int(stats["nnz"] or 0)
    parts = pass_tasks(nnz, spark.sparkContext.defaultParallelism)
    data = data.repartition(parts).persist(StorageLevel.MEMORY_AND_DISK)
    data.count()
    counts = [int(round(stats[f"n{j}"] or 0)) for j in range(len(masks))]
    return data, counts, parts, float(stats["largest"] or 1.0)


def _save_state(spark: SparkSession, state_dir: str, epoch: int, weights: np.ndarray,
                names: list[str]) -> None:
    import pandas as pd
    frame = pd.DataFrame({"feature_index": np.arange(weights.shape[0], dtype=np.int32)})
    for j, name in enumerate(names):
        frame[name] = weights[:, j]
    path = f"{state_dir}/epoch={epoch:07d}"
    spark.createDataFrame(frame).coalesce(1).write.mode("overwrite").parquet(path)


def _load_state(spark: SparkSession, state_dir: str, names: list[str], dim: int):
    """The latest completely written epoch snapshot, or (0, None)."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(state_dir)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return 0, None
    done = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("epoch=") and fs.exists(jvm.org.apache.hadoop.fs.Path(
                f"{state_dir}/{name}/_SUCCESS")):
            done.append(int(name.split("=", 1)[1]))
    if not done:
        return 0, None
    epoch = max(done)
    table = spark.read.parquet(f"{state_dir}/epoch={epoch:07d}").toArrow()
    order = np.argsort(table.column("feature_index").to_numpy())
    weights = np.column_stack([table.column(n).to_numpy()[order] for n in names])
    if weights.shape[0] != dim:
        raise ValueError(f"saved state in {state_dir} has {weights.shape[0]} features, expected {dim}")
    return epoch, weights


def descent_series(rate: float, epochs: int, largest: float) -> np.ndarray | None:
    """Chebyshev coefficients of what ``epochs`` steps from zero do to the first gradient.

    With A = X'X/n and b = X'y/n, the steps give f(A) b for the polynomial
    f(x) = (1 - (1 - 2 rate x)^epochs) / x. The eigenvalues of A lie between 0
    and the largest squared row norm; there a short series equals f to
    rounding error. None where the steps could grow.
    """
    if rate * largest > 1:
        return None
    nodes = min(epochs + 1, 4096)
    turn = (np.arange(nodes) + 0.5) * np.pi / nodes
    x = largest * (np.cos(turn) + 1) / 2
    left = np.where(rate * x < 0.25, np.expm1(epochs * np.log1p(-np.minimum(2 * rate * x, 0.5))),
                    (1 - 2 * rate * x) ** epochs - 1)
    series = np.cos(np.outer(np.arange(nodes), turn)) @ (-left / x) * 2 / nodes
    series[0] /= 2
    size = np.abs(series)  # what follows the last term that counts is rounding noise
    return series[:max(2, int(np.flatnonzero(size > 1e-13 * size.sum())[-1]) + 1)]


def apply_series(gradient, series: list[list[np.ndarray]], rows_of: list[int], counts: np.ndarray, largest: float,
                 start: np.ndarray | None = None) -> Iterator[np.ndarray | BlockedWeights]:
    """The weights after each of several numbers of steps from ``start`` (or zero), one after the other.

    ``series`` has a list for each number of steps, ascending, with one series
    for each model. A term takes one pass over the rows, which serves all
    numbers of steps and all models that learn from the same rows:
    ``rows_of`` says which column of the gradient is a model's.
    """
    rows = np.maximum(counts, 1)
    at_zero = settled(gradient(None) / rows)
    first = at_zero if start is None else gradient(start) / rows
    waiting = []
    for models in series:
        terms = np.zeros((max(map(len, models)), len(models)))
        for j, own in enumerate(models):
            terms[:len(own), j] = own
        waiting.append(terms)

    def shifted(v):  # (2 A / largest - 1) v
        return (at_zero - gradient(v) / rows) * (2 / largest) - v

    before, now = first, settled(shifted(first))
    sums = [terms[0] * before[:, rows_of] + terms[1] * now[:, rows_of] for terms in waiting]
    at = 2
    while sums:
        if at >= len(waiting[0]):
            waiting.pop(0)
            done = sums.pop(0)
            yield done if start is None else start + done
            continue
        before, now = now, settled(2 * shifted(now) - before)
        sums = [settled(total + terms[at] * now[:, rows_of]) if at < len(terms) else total
                for total, terms in zip(sums, waiting)]
        at += 1


def gradient_descent(features: DataFrame, dim: int, tracks: list[Track], epochs: int = 1000,
                     work_dir: str | None = None, state_dir: str | None = None,
                     save_every: int = 50, stop_after: int | None = None,
                     key: str = "review_id", broadcast_limit: int | None = None) -> np.ndarray | BlockedWeights:
    """Run full-batch gradient descent for every track; returns weights ``[dim, len(tracks)]``.

    ``features`` holds ``idx``, ``val`` and ``label`` (see ``assemble_features``).
    With ``state_dir`` the weights and epoch are saved every ``save_every``
    epochs and a rerun resumes from the last saved epoch; ``stop_after`` ends
    this run early after that many epochs in total (to split a long fit
    over several runs). Weights up to ``broadcast_limit`` bytes are
    broadcast to the tasks; wider models come back as ``BlockedWeights``,
    tables with the same values, and can't be saved on the way. Where
    ``descent_series`` takes fewer passes than steps, the epochs to save, or
    only the last one, are computed with it.
    """
    spark = features.sparkSession
    sc = spark.sparkContext
    ship_package(spark)
    if work_dir is None:
        work_dir = fresh_path(spark, "gd")
    names = [t.name for t in tracks]
    trains = list({id(t.train): t.train for t in tracks}.values())
    rows_of = [next(i for i, train in enumerate(trains) if train is t.train) for t in tracks]
    data, set_counts, parts, largest = _prepare(features, trains, work_dir, key)
    counts = [set_counts[i] for i in rows_of]
    entries = None
    if not fits_broadcast(dim, len(tracks), broadcast_limit):
        if state_dir is not None:
            raise ValueError(f"a fit of {dim} features is too wide to be saved on the way")
        entries = row_blocks(data, "_key").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        start, weights = (0, None)
        if state_dir is not None:
            start, weights = _load_state(spark, state_dir, names, dim)
        steps = np.array([2.0 * t.learning_rate / c if c else 0.0 for t, c in zip(tracks, counts)])
        last = epochs if stop_after is None else min(epochs, stop_after)
        # Each pass is the same small plan (scan cache, map, sum); run-time
        # re-planning cannot improve it but costs time per job.
        previous_aqe = spark.conf.get("spark.sql.adaptive.enabled")
        if entries is None:
            spark.conf.set("spark.sql.adaptive.enabled", "false")

        def gradient(at_weights, masks=rows_of):
            k = len(masks)
            if entries is not None:
                return blocked_gradient(entries, data, at_weights, masks, math.ceil(dim / BLOCK))
            bc = sc.broadcast(np.zeros((dim, k)) if at_weights is None else at_weights)
            grads = data.mapInArrow(_gradient_pass(bc, masks), "part int, g binary")
            # Small gradients go straight to the driver, one of each task.
            if parts > 1 and parts * dim * k > MAX_DIRECT_GRADIENT_VALUES:
                tasks = min(parts, math.ceil(dim / GRADIENT_PART))
                grads = grads.repartition(tasks, "part").mapInArrow(_sum_parts, grads.schema)
            total = np.zeros((dim, k))
            for part, g in zip(*(c.to_pylist() for c in grads.toArrow().columns)):
                total[part * GRADIENT_PART:(part + 1) * GRADIENT_PART] += np.frombuffer(g).reshape(-1, k)
            bc.destroy()
            return total

        def save(epoch, weights):
            if state_dir is not None:
                _save_state(spark, state_dir, epoch, weights, names)

        targets = [e for e in range(start + 1, last + 1) if e == last or state_dir is not None and e % save_every == 0]
        # weights of several epochs are summed up at once, as many as a model may be large
        together = max(1, MAX_BROADCAST_BYTES // (dim * len(tracks) * 8))
        while targets:
            ahead, targets = targets[:together], targets[together:]
            series = [[descent_series(t.learning_rate, e - start, largest) for t in tracks] for e in ahead]
            if all(own is not None and len(own) < ahead[-1] - start for models in series for own in models):
                if weights is None:  # models that learn from the same rows begin with the same gradient
                    masks, own = list(range(len(trains))), rows_of
                else:
                    masks, own = rows_of, list(range(len(tracks)))
                found = apply_series(lambda at: gradient(at, masks), series, own,
                                     np.array([set_counts[i] for i in masks]), largest, weights)
                for epoch, weights in zip(ahead, found):
                    save(epoch, weights)
            else:
                for epoch in range(start + 1, ahead[-1] + 1):
                    change = gradient(weights) * steps[None, :]
                    weights = settled(change if weights is None else weights + change)
                    if epoch in ahead:
                        save(epoch, weights)
            start = ahead[-1]
        if weights is None:
            weights = np.zeros((dim, len(tracks))) if entries is None else gradient(None) * 0.0
        return weights
    finally:
        if "previous_aqe" in locals():
            spark.conf.set("spark.sql.adaptive.enabled", previous_aqe)
        data.unpersist()
        if entries is not None:
            entries.unpersist()


def model_frame(spark: SparkSession, weights: np.ndarray | BlockedWeights, dim: int, column: int = 0) -> DataFrame:
    """``(feature_index, coef)`` for one track's weights."""
    import pandas as pd
    if isinstance(weights, BlockedWeights):
        return weights[:, column].by_feature(dim, ["coef"])
    frame = pd.DataFrame({"feature_index": np.arange(weights.shape[0], dtype=np.int32),
                          "coef": weights[:, column].astype(np.float64)})
    return spark.createDataFrame(frame, "feature_index int, coef double")


def model_weights(model: DataFrame, dim: int | None = None) -> np.ndarray:
    """Dense coefficient vector from a ``(feature_index, coef)`` table (model-sized)."""
    table = model.select("feature_index", "coef").toArrow()
    at = table.column("feature_index").to_numpy()
    size = dim if dim is not None else (int(at.max()) + 1 if len(at) else 0)
    out = np.zeros(size)
    out[at] = table.column("coef").to_numpy()
    return out


def score_features(features: DataFrame, weights: np.ndarray | BlockedWeights, key: str = "review_id",
                   names: list[str] | None = None,
                   keep: list[str] | None = None) -> DataFrame:
    """``(key, *keep, score...)``: raw dot products of each feature row with the weights.

    ``weights`` is ``[dim]`` or ``[dim, k]`` (one score column per track).
    Arrays are broadcast and the scan stays narrow (no shuffle, no skew);
    blocked weights are joined to the rows block by block.
    """
    spark = features.sparkSession
    ship_package(spark)
    blocked = isinstance(weights, BlockedWeights)
    if not blocked and weights.ndim == 1:
        weights = weights[:, None]
    models = len(weights.columns) if blocked else weights.shape[1]
    names = names or (["score"] if models == 1 else [f"score{j}" for j in range(models)])
    if blocked:
        scores = blocked_scores(row_blocks(features, key), weights, key, names)
        return features.select(key, *keep).join(scores, key) if keep else scores
    bc = spark.sparkContext.broadcast(weights)
    rows = features.select(F.col("idx").cast("array<int>"), F.col("val").cast("array<double>"), key, *(keep or []))
    schema = StructType([*rows.schema.fields[2:], *[StructField(n, DoubleType()) for n in names]])
    return rows.mapInArrow(_score_pass(bc, names), schema)


def predict_stars(score: Column | str, low: float = 1.0, high: float = 5.0) -> Column:
    """Round half to even, then clip to [low, high]; null or NaN scores give null."""
    s = F.col(score) if isinstance(score, str) else score
    clipped = F.least(F.greatest(F.rint(s), F.lit(float(low))), F.lit(float(high)))
    return F.when(s.isNull() | F.isnan(s), F.lit(None).cast("double")).otherwise(clipped)
