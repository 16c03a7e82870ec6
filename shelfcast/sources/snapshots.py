"""Versioned, write-once table snapshots on plain Parquet.

A snapshot is written to ``<root>/v=<version>-<attempt>``; it is complete once
Spark has written ``_SUCCESS`` into it.  Readers take the highest complete
version.  A writer never deletes: an interrupted attempt is simply ignored and
a fresh attempt folder is used, and a version that is already complete is not
written again, which makes every write idempotent per version.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_VERSION = re.compile(r"^v=(\d{9})-([0-9a-f]+)$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def mark_complete(spark: SparkSession, path: str) -> None:
    """Create the ``_SUCCESS`` marker of a folder written in several steps."""
    fs, hpath, jvm = _fs(spark, f"{path.rstrip('/')}/_SUCCESS")
    fs.create(hpath, False).close()


def _children(spark: SparkSession, root: str) -> list[str]:
    fs, hpath, _ = _fs(spark, root)
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]


def complete_versions(spark: SparkSession, root: str) -> dict[int, str]:
    """Version number to folder, for every complete snapshot under ``root``."""
    found: dict[int, str] = {}
    for name in sorted(_children(spark, root)):
        m = _VERSION.match(name)
        if m and is_complete(spark, f"{root}/{name}"):
            found.setdefault(int(m.group(1)), f"{root}/{name}")
    return found


def latest_version(spark: SparkSession, root: str) -> int | None:
    versions = complete_versions(spark, root)
    return max(versions) if versions else None


def version_path(spark: SparkSession, root: str, version: int) -> str | None:
    """The folder of one complete snapshot; looks at that version's folders only."""
    fs, pattern, _ = _fs(spark, f"{root.rstrip('/')}/v={version:09d}-*")
    names = sorted(s.getPath().getName() for s in fs.globStatus(pattern) or [])
    return next((f"{root}/{n}" for n in names if is_complete(spark, f"{root}/{n}")), None)


def write_version(df: DataFrame, root: str, version: int, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as snapshot ``version`` unless that version is already complete."""
    spark = df.sparkSession
    done = version_path(spark, root, version)
    if done:
        return done
    path = f"{root.rstrip('/')}/v={version:09d}-{uuid.uuid4().hex[:12]}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_latest(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """The newest complete snapshot under ``root``."""
    version = latest_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no complete snapshot under {root}")
    return spark.read.schema(schema).parquet(complete_versions(spark, root)[version])


def read_all(spark: SparkSession, root: str, schema: StructType, below: int | None = None) -> DataFrame:
    """The rows of all complete snapshots under ``root``, or of those numbered below ``below``."""
    paths = [p for v, p in complete_versions(spark, root).items() if below is None or v < below]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def read_versions(spark: SparkSession, root: str, schema: StructType, first: int, last: int) -> DataFrame:
    """The rows of complete snapshots ``first`` to ``last``, each with its ``version``."""
    # The folder of a snapshot begins with its version.
    version = F.regexp_extract("_metadata.file_path", r"/v=(\d{9})-[^/]*/[^/]*$", 1).cast("long").alias("version")
    paths = [path for v, path in complete_versions(spark, root).items() if first <= v <= last]
    return spark.read.schema(schema).parquet(*paths).select(version, *schema.fieldNames())


def read_version(spark: SparkSession, root: str, version: int, schema: StructType) -> DataFrame:
    path = version_path(spark, root, version)
    if path is None:
        raise FileNotFoundError(f"snapshot {version} under {root} is missing or incomplete")
    return spark.read.schema(schema).parquet(path)
