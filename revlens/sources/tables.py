"""Reading the input tables and writing job outputs."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Read one Parquet table; selecting ``columns`` prunes the scan."""
    df = spark.read.parquet(table_path(base_dir, name))
    return df.select(*columns) if columns else df


def file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = file_system(spark, path)
    return bool(fs.exists(jpath))


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet and return the written table read back.

    Reading back cuts the lineage: later stages, and retries after a lost
    executor, start from the files instead of recomputing the plan.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


#: The small file that names the current version of a published result.
POINTER = "CURRENT"


def new_version(path: str) -> str:
    """An unused folder for the next version of the result at ``path``."""
    return f"{path.rstrip('/')}/version-{uuid.uuid4().hex}"


def make_current(spark: SparkSession, folder: str) -> None:
    """Let the result that ``folder`` is a version of be read from there.

    The pointer file is written aside and renamed over the old one in one
    step, so readers find the old version or the new one.
    """
    jvm = spark.sparkContext._jvm
    path, version = folder.rsplit("/", 1)
    fs, aside = file_system(spark, f"{path}/.{POINTER}-{uuid.uuid4().hex}")
    out = fs.create(aside)
    out.write(version.encode())
    out.close()
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(aside, jvm.org.apache.hadoop.fs.Path(f"{path}/{POINTER}"), options)


def current_version(spark: SparkSession, path: str) -> str | None:
    """The folder that holds the result published at ``path``, or None."""
    fs, pointer = file_system(spark, f"{path.rstrip('/')}/{POINTER}")
    if not fs.exists(pointer):
        return None
    stream = fs.open(pointer)
    try:
        return f"{path.rstrip('/')}/{spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, 'UTF-8')}"
    finally:
        stream.close()


def publish(df: DataFrame, path: str, write: Callable[[DataFrame, str], None] | None = None) -> str:
    """Write ``df`` as a new version of the result at ``path``; returns the version's folder.

    Earlier versions stay where they are, so results that were read from
    them remain readable; their owner removes them when nobody needs them.
    Without ``write`` the version is a Parquet table.
    """
    folder = new_version(path)
    if write is None:
        df.write.parquet(folder)
    else:
        write(df, folder)
    make_current(df.sparkSession, folder)
    return folder
