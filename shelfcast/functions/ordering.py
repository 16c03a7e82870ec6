"""Exact positions in a total order, without funnelling rows through one task.

``row_number().over(Window.orderBy(...))`` with no partition moves every row
to a single task.  Here the rows are range-partitioned on the order keys
(sampled bounds, so even one very hot key prefix is spread over several
partitions), sorted inside each partition, and numbered locally.  A second,
tiny table holds one row per partition with its row count; a running sum over
it gives each partition's offset.  That table is bounded by the number of
partitions, so broadcasting it is safe at any data size.

The locally numbered rows are written once as Parquet under the session's
checkpoint directory and read back before the counts are taken, so the
partition ids used for the counts and for the rows are the same ones even if
an executor is lost and a stage is recomputed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.sources.workspace import materialize

_PID = "_range_part"
_LOCAL = "_range_local"


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    conf = df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    return int(conf or 200)


def global_position(
    df: DataFrame,
    order: Sequence[Column],
    name: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` (BIGINT, from 0) numbering the rows in ``order``.

    ``order`` must be a total order (ties only between rows that are equal in
    every output column) for the numbering to be reproducible.
    """
    n = _partitions(df, partitions)
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn(_PID, F.spark_partition_id())
        # monotonically_increasing_id packs (partition << 33) + local index.
        .withColumn(_LOCAL, F.monotonically_increasing_id() - F.shiftleft(F.col(_PID).cast("long"), 33))
    )
    ranged = materialize(ranged)
    counts = ranged.groupBy(_PID).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        _PID,
        (F.sum("_n").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, ["_offset"])
    return (
        ranged.join(F.broadcast(offsets), _PID)
        .withColumn(name, F.col("_offset") + F.col(_LOCAL))
        .drop(_PID, _LOCAL, "_offset")
    )


def position_in_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    name: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """Number rows from 0 inside each group, in ``order``.

    Rows get a global position in (group, order); each group's first global
    position is an ordinary partial aggregate, so a group holding a third of
    all rows is never sorted by one task.
    """
    gcols = [F.col(g) for g in group]
    ranked = global_position(df, [*(c.asc_nulls_last() for c in gcols), *order], "_gpos", partitions)
    starts = ranked.groupBy(*group).agg(F.min("_gpos").alias("_gstart"))
    starts = starts.select(*[F.col(g).alias(f"_g_{g}") for g in group], "_gstart")
    cond = [ranked[g].eqNullSafe(starts[f"_g_{g}"]) for g in group]
    return ranked.join(starts, cond).select(
        *df.columns, (F.col("_gpos") - F.col("_gstart")).alias(name)
    )
