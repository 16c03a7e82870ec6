"""Where jobs keep what they write: models, snapshots, stream checkpoints.

Everything lives under the cluster's shared checkpoint directory, read from
the session (``spark.checkpoint.dir``), so every executor and a restarted
driver see the same files.  Nothing is written to a machine-local folder.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession


# Part of every workspace path; raised when the layout of written state changes,
# so a job never resumes from files an older version wrote.
LAYOUT = "layout-6"


class WorkspaceNotConfigured(RuntimeError):
    pass


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint directory the session was started with."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise WorkspaceNotConfigured(
            "set spark.checkpoint.dir to a folder every executor can reach before running jobs that write"
        )
    return root.rstrip("/")


def _input_signature(spark: SparkSession, tables_dir: str) -> str:
    """Path plus name, size and modification time of each file in ``tables_dir``, at any depth.

    New or rewritten input files give a new signature, so derived tables and
    models of older data are never reused for newer data.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(tables_dir)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    entries = []
    if fs.exists(path):
        files = fs.listFiles(path, True)
        while files.hasNext():
            status = files.next()
            entries.append(f"{status.getPath()}:{status.getLen()}:{status.getModificationTime()}")
    return "|".join([tables_dir.rstrip("/"), *sorted(entries)])


def workspace(spark: SparkSession, tables_dir: str, *parts: str) -> str:
    """A folder for outputs derived from ``tables_dir``: the same inputs give the same folder."""
    tag = hashlib.sha1(_input_signature(spark, tables_dir).encode()).hexdigest()[:16]
    return "/".join([checkpoint_root(spark), "shelfcast", LAYOUT, tag, *parts])


def stream_workspace(spark: SparkSession, source_dir: str, *parts: str) -> str:
    """A folder for a stream over ``source_dir``, keyed by path only: new arrivals
    in the folder resume the same stream instead of starting a new one."""
    tag = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:16]
    return "/".join([checkpoint_root(spark), "shelfcast", LAYOUT, "streams", tag, *parts])


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet to a new folder under the checkpoint directory and read it back.

    This cuts the lineage (a lost executor re-reads the files instead of
    recomputing the plan) in a single columnar pass.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/shelfcast-materialized/{uuid.uuid4().hex}"
    df.write.parquet(path)
    # The known schema also reads back an empty result, which has no data files.
    return spark.read.schema(df.schema).parquet(path)


def written_output(spark: SparkSession, tables_dir: str, name: str, build) -> DataFrame:
    """The output table ``name`` for these inputs: written once (``build()`` gives the
    DataFrame), then read back on every later call, including after a stop."""
    from shelfcast.sources import snapshots

    root = workspace(spark, tables_dir, "outputs", name)
    path = snapshots.version_path(spark, root, 1)
    if path is None:
        path = snapshots.write_version(build(), root, 1)
    return spark.read.parquet(path)
