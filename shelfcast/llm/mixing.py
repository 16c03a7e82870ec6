"""Mixing sources to target weights by repeating or leaving out documents.

Each document appears a Poisson-distributed number of times whose mean is the
repetition rate of its source.  The number comes from inverting the distribution
at a hash of the document's id and a seed, so a rerun or a recomputed partition
gives the same sample.  The copies are then put in one random order.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.sources.workspace import materialize

#: Up to this many sources, their rates are sent to every task; beyond, they are joined by a shuffle.
BROADCAST_SOURCES = 10_000


def source_rates(docs: DataFrame, targets: Mapping[str, float] | None, flatten: float, most: float) -> DataFrame:
    """source, bytes, rate (how often a document appears on average), and the source's target and expected share of bytes.

    What a source cannot take, because ``most`` bounds its rate, goes to the others by their weights.
    """
    size = docs.groupBy("source").agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0))).alias("bytes"))
    size = materialize(size)
    if targets is None:
        weight = F.pow(F.col("bytes"), flatten)
    else:
        named = F.create_map(*[F.lit(x) for pair in targets.items() for x in pair]) if targets else F.create_map()
        weight = F.coalesce(F.try_element_at(named.cast("map<string,double>"), F.coalesce("source", F.lit(""))), F.lit(0.0))
    weighted = size.withColumn("weight", F.when(F.col("bytes") > 0, weight).otherwise(0.0))
    total = weighted.agg(F.sum("bytes").alias("b"), F.sum("weight").alias("w")).first()
    scale, n_full = (total.b or 0) / total.w if total.w else 0.0, 0
    while scale:
        full = (F.col("weight") > 0) & (F.col("weight") * scale >= most * F.col("bytes"))
        row = weighted.agg(
            F.count_if(full).alias("n"), F.sum(F.when(full, F.col("bytes"))).alias("b"), F.sum(F.when(~full, F.col("weight"))).alias("w")
        ).first()
        if row.n <= n_full or not row.w:
            break
        scale, n_full = (total.b - most * row.b) / row.w, row.n
    rate = F.when(F.col("bytes") > 0, F.col("weight") * scale / F.col("bytes")).otherwise(0.0)
    rated = weighted.withColumn("rate", F.least(rate, F.lit(float(most))))
    expected = rated.agg(F.sum(F.col("rate") * F.col("bytes"))).first()[0]
    return rated.select(
        "source", "bytes", "rate",
        (F.col("weight") / F.lit(total.w or 1.0)).alias("target_share"),
        (F.col("rate") * F.col("bytes") / F.lit(expected or 1.0)).alias("expected_share"),
    )


def _cumulative(rate: Column, terms: int) -> Column:
    """P(count <= k) for k from 0 on, until nothing is left to double precision."""
    none = F.exp(-rate)
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(terms)),
        F.struct(none.alias("p"), F.array(none).alias("sums")),
        lambda so_far, k: F.struct(
            (so_far["p"] * rate / k).alias("p"),
            F.array_append(so_far["sums"], F.element_at(so_far["sums"], -1) + so_far["p"] * rate / k).alias("sums"),
        ),
        lambda done: done["sums"],
    )


def mix_sources(
    docs: DataFrame, targets: Mapping[str, float] | None = None, flatten: float = 0.7, most: float = 8.0, seed: int = 1
) -> DataFrame:
    """``docs`` (doc_id, text, source and more) sampled so that sources reach their target shares of bytes.

    ``targets`` gives weights by source; sources it doesn't name are left out.
    Without it, a source of b bytes gets the weight b ** ``flatten``, which lifts
    small sources.  ``most`` is the highest mean number of appearances of a document;
    what it takes from a source goes to the others, so the expected total size is that
    of the input unless all sources are at ``most``.  :func:`source_rates` has the shares.

    Returns the input's columns with one row for each appearance and ``copy``, its
    number from 1 (a column of that name is replaced), in a global random order.
    A null source is a source of its own, without a target weight.  Repeated rows
    share an id and so appear equally often.  Documents without text have no
    weight of their own and follow their source.
    """
    rates = source_rates(docs, targets, flatten, most)
    terms = int(most + 12 * most**0.5 + 20)
    chances = rates.select(F.col("source").alias("_mix_source"), _cumulative(F.col("rate"), terms).alias("_mix_chances"))
    if chances.limit(BROADCAST_SOURCES + 1).count() <= BROADCAST_SOURCES:
        chances = F.broadcast(chances)
    # 53 bits of the hash as a number from 0 to below 1
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id")), 11) / F.lit(float(1 << 53))
    columns = [F.col(f"`{c}`") for c in docs.columns if c != "copy"]
    appearances = (
        docs.join(chances, F.col("source").eqNullSafe(F.col("_mix_source")))
        .withColumn("_mix_draw", draw)
        .withColumn("_mix_count", F.size(F.filter("_mix_chances", lambda c: F.col("_mix_draw") >= c)))
        .where("_mix_count > 0")
        .select(*columns, F.explode(F.sequence(F.lit(1), F.col("_mix_count"))).alias("copy"))
    )
    return appearances.orderBy(F.xxhash64(F.lit(seed + 1), F.col("doc_id"), F.col("text"), F.col("copy")))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents, sampled so that small sources weigh more, in random order."""
    return mix_sources(spark.read.parquet(f"{tables_dir}/documents.parquet"))
