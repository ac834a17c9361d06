"""Tables published as immutable versions, so replacing one never deletes.

Each write of a table goes to a fresh version folder below the table's path,
named so that names sort by write time. Readers take the newest version
whose write finished (Spark's `_SUCCESS` marker), so a job stopped half-way
leaves the previous version in force and a rerun simply publishes a newer
one. Earlier versions stay where they are; how long to keep them is the
operator's choice, not the job's.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _children(spark: SparkSession, path: str) -> list[str]:
    hpath, fs = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath) if s.isDirectory())


def _finished(spark: SparkSession, path: str) -> bool:
    hpath, fs = _fs(spark, f"{path}/_SUCCESS")
    return bool(fs.exists(hpath))


def publish(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """Writes `df` as a new version of the table at `path`; returns its folder."""
    version = f"{path.rstrip('/')}/v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(version)
    return version


def latest(spark: SparkSession, path: str) -> str | None:
    """The newest finished version folder of a table, or None."""
    for name in reversed(_children(spark, path)):
        if name.startswith("v") and _finished(spark, f"{path.rstrip('/')}/{name}"):
            return f"{path.rstrip('/')}/{name}"
    return None


def read_latest(spark: SparkSession, path: str) -> DataFrame:
    version = latest(spark, path)
    if version is None:
        raise FileNotFoundError(f"no finished version of {path}")
    return spark.read.parquet(version)


def latest_of_each(spark: SparkSession, path: str, exclude: Sequence[str] = ()) -> list[str]:
    """The newest finished version of every sub-table below `path`."""
    out = []
    for name in _children(spark, path):
        if name in exclude:
            continue
        version = latest(spark, f"{path.rstrip('/')}/{name}")
        if version is not None:
            out.append(version)
    return out


def has_rows(spark: SparkSession, version: str) -> bool:
    """Whether a version folder holds any data (an empty write leaves only markers)."""
    hpath, fs = _fs(spark, version)
    return any(not str(s.getPath().getName()).startswith(("_", "."))
               for s in fs.listStatus(hpath))


def read_versions(spark: SparkSession, versions: Sequence[str]) -> DataFrame | None:
    """The union of several version folders, each read with its own partitions.

    Versions written from an empty result hold no files and are skipped;
    None when nothing is left.
    """
    frames = [spark.read.parquet(v) for v in versions if has_rows(spark, v)]
    if not frames:
        return None
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out
