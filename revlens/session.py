"""Session settings and the shared folder that jobs write their tables to."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings the jobs are tuned for. AQE re-plans joins and coalesces
#: partitions at run time; skew-join splitting protects the joins on hot
#: terms and the hot product. Streaming state (one entry per review) lives
#: in RocksDB, on local disk, instead of the executors' heap.
RECOMMENDED_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "revlens", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def application_root(spark: SparkSession) -> str:
    """Folder for tables that only this application reads: its own checkpoint folder.

    Spark makes it under the shared folder named by ``spark.checkpoint.dir``.
    Only when nothing is configured and the master is local (tests, laptops)
    do we pick a fresh temporary folder ourselves.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="revlens-ckpt-"))
    else:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return sc.getCheckpointDir().rstrip("/")


def job_path(spark: SparkSession, *parts: str) -> str:
    """A path for results that later applications find again.

    It lies directly in the folder that ``spark.checkpoint.dir`` names, so a
    stream or a fit resumes after a restart. Where that is not set, results
    last as long as the application.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or application_root(spark)
    return "/".join([root.rstrip("/"), "revlens", *parts])


def input_path(spark: SparkSession, base_dir: str, *parts: str) -> str:
    """A path for the results of one input folder: other inputs never overwrite them."""
    return job_path(spark, *parts, hashlib.sha1(base_dir.rstrip("/").encode()).hexdigest()[:16])


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused path for a table that only this application reads."""
    return "/".join([application_root(spark), "revlens", *parts, uuid.uuid4().hex[:12]])


def local_path(path: str) -> str | None:
    """The local file-system path behind a ``file:`` URI, else None."""
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" not in path and os.path.isabs(path):
        return path
    return None


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``revlens`` importable in Python workers on every executor.

    Functions that run inside tasks (Arrow batch functions, pandas UDFs) are
    pickled by reference to this package, so executors need it on their
    path. The package is zipped once per SparkContext and added with
    ``addPyFile``; Spark distributes it to each executor.
    """
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="revlens-pkg-"), "revlens.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(app)
