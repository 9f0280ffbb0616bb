"""Writing stage tables: versions of whole tables, per-partition replacement and small logs.

Every write goes through Spark's commit protocol, so a lost executor only reruns its task. A table is
replaced by writing a new version of it, once, into a folder of its own. The version counts from the
moment an empty file marks it as complete, and the newest complete version is the table. So a write
that fails at any point leaves the previous rows in place. A version may also hold several tables,
which then change together.

Versions replaced by later runs stay on disk for readers that still use them, and can be deleted at
any time.
"""

from __future__ import annotations

import time
import uuid
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession

#: Stage tables are mostly ids, which this codec stores in about two thirds of the space that Spark's default takes.
CODEC = "zstd"
_VERSION = "_version-"
_COMPLETE = "_COMPLETE"
#: Versions that this process has written, by table.
_written: dict[str, list[str]] = defaultdict(list)


def _located(spark: SparkSession, path: str):
    """The file system of a path, and the path as that system takes it."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target


def _versions(spark: SparkSession, path: str) -> list[str]:
    """Names of all versions of a table, complete or not, from the newest to the oldest."""
    files, folder = _located(spark, path)
    if not files.exists(folder):
        return []
    names = (status.getPath().getName() for status in files.listStatus(folder))
    return sorted((name for name in names if name.startswith(_VERSION)), reverse=True)


def new_version(spark: SparkSession, path: str) -> str:
    """A folder for the next version of what ``path`` holds; nothing reads it before it is complete."""
    newest = next((int(name.removeprefix(_VERSION).split("-")[0]) for name in _versions(spark, path)), 0)
    return f"{path.rstrip('/')}/{_VERSION}{max(time.time_ns(), newest + 1):020d}-{uuid.uuid4().hex[:8]}"


def complete_version(spark: SparkSession, version: str) -> None:
    """Make a completely written version the current one, in one step."""
    files, mark = _located(spark, f"{version}/{_COMPLETE}")
    files.create(mark, True).close()


def current_version(spark: SparkSession, path: str) -> str | None:
    """The folder of the newest complete version, if there is one."""
    for name in _versions(spark, path):
        files, mark = _located(spark, f"{path.rstrip('/')}/{name}/{_COMPLETE}")
        if files.exists(mark):
            return f"{path.rstrip('/')}/{name}"
    return None


def overwrite_table(df: DataFrame, path: str) -> None:
    """Replace the whole table with ``df`` (an empty ``df`` leaves an empty table).

    ``df`` may read the table itself. Read it with ``read_stage``. Of versions that this process wrote,
    the last two stay, so a stream that replaces its table again and again doesn't fill the disk.
    """
    spark = df.sparkSession
    version = new_version(spark, path)
    df.write.option("compression", CODEC).parquet(version)
    complete_version(spark, version)
    written = _written[path]
    written.append(version)
    while len(written) > 2:
        remove_own(spark, written.pop(0))


def overwrite_folder(df: DataFrame, path: str) -> None:
    """Replace one partition folder, such as a batch, that its job writes again if it is stopped."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").option("compression", CODEC).parquet(path)


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller itself created in this run."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions that ``df`` holds rows for, keeping all others."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", CODEC)
        .partitionBy(*partition_by)
        .parquet(path)
    )


def append_rows(df: DataFrame, path: str) -> None:
    """Append ``df`` to a log table."""
    df.write.mode("append").parquet(path)


def read_stage(spark: SparkSession, path: str) -> DataFrame:
    """Read back a table written by an earlier stage."""
    return spark.read.parquet(current_version(spark, path) or path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a readable Parquet table."""
    if current_version(spark, path):
        return True
    try:
        spark.read.parquet(path).schema
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return False
        raise
    return True
