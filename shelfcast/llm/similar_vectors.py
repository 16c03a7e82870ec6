"""Near-duplicate embeddings by NN-descent.

Equal vectors are searched as one point that knows its number of copies.  Every
point has 256 sign bits of random projections; few different bits mean a small
angle.  A first neighbour graph links points that fall next to each other in
buckets of these bits.  It is refined through neighbours of neighbours, and edges
at or above the threshold, by exact cosine, give the components.

A point whose whole list is above the threshold is saturated: it may have more links
than the list can hold.  Its list is enlarged by its component, whose members are
all compared exactly, in blocks, and the search goes on for the closest points
outside of it, until no list is filled with links.

A sample of points is compared with all others.  The search goes on with new
projections while the points that have links, or those that have only a few, miss
too many of them on average.  Where the sample holds too few such points to tell,
the search goes on until new projections add almost nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.llm.components import components
from shelfcast.sources.workspace import materialize

LIST = 8
ROUNDS = 2
BLOCK = 512
AUDITED = (2048, 16384)
FEW = 3
SEEN = 50
RECALL = 0.98
ATTEMPTS = 12
SIGNS = ["s0", "s1", "s2", "s3"]


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """id, label and unit (doubles of length one), for vectors that can have links."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i, label, x in zip(*(batch.column(c).to_pylist() for c in ("id", "label", "embedding"))):
                x = np.array([np.nan if v is None else v for v in x], np.float64)
                if len(x) and np.isfinite(x).all() and x.any():
                    x = x / np.abs(x).max()
                    x = x / np.linalg.norm(x) + 0.0  # no negative zeros: equal vectors have equal bytes
                    rows.append((i, label, x.tobytes()))
            columns = list(zip(*rows)) or [[]] * 3
            types = [pa.int64(), batch.schema.field("label").type, pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["id", "label", "unit"])

    usable = vectors.where("id is not null and label is not null and embedding is not null")
    return usable.mapInArrow(run, f"id long, label {dict(vectors.dtypes)['label']}, unit binary")


def sign_bits(points: DataFrame, seed: int) -> DataFrame:
    """id, label and the sign bits of the points' random projections."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        drawn: dict[int, np.ndarray] = {}
        for batch in batches:
            signs = np.zeros((batch.num_rows, len(SIGNS)), np.int64)
            for k, x in enumerate(batch.column("unit").to_pylist()):
                x = np.frombuffer(x)
                if len(x) not in drawn:  # the same projections on every machine
                    drawn[len(x)] = np.random.default_rng([seed, len(x)]).standard_normal((len(x), 256))
                signs[k] = np.packbits(x @ drawn[len(x)] > 0).view(np.int64)
            columns = [batch.column("id"), batch.column("label"), *map(pa.array, signs.T.copy())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "label", *SIGNS])

    kind = dict(points.dtypes)["label"]
    return points.select("id", "label", "unit").mapInArrow(run, f"id long, label {kind}, " + ", ".join(f"{s} long" for s in SIGNS))


def _apart() -> Column:
    """How many sign bits of u and v differ."""
    return reduce(lambda x, y: x + y, [F.bit_count(F.col(f"u.{s}").bitwiseXOR(F.col(f"v.{s}"))) for s in SIGNS])


def _closest(pairs: DataFrame) -> DataFrame:
    """The best :data:`LIST` neighbours v of each u outside its component; pairs count in both directions."""
    apart = pairs.where("u.component <> v.component")
    both = apart.select("u", "v").union(apart.select("v", "u")).groupBy(F.col("u.id").alias("a"), F.col("v.id").alias("b"))
    ranked = both.agg(F.first("u").alias("u"), F.first("v").alias("v")).withColumn("apart", _apart())
    order = Window.partitionBy("a").orderBy("apart", "b")
    return ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= LIST).select("u", "v")


def _before(placed: DataFrame, bucket: list[Column], order: list[Column]) -> DataFrame:
    """u and v: each point with the three that stand before its run of one component in the bucket."""
    beside = Window.partitionBy(*bucket).orderBy(*order)
    last = F.lag("u.component").over(beside)
    starts = placed.withColumn("v", F.when(last.isNull() | (last != F.col("u.component")), F.array(*[F.lag("u", k).over(beside) for k in (1, 2, 3)])))
    so_far = beside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return starts.select("u", F.last("v", ignorenulls=True).over(so_far).alias("v")).select("u", F.explode("v").alias("v")).where("v is not null")


def neighbour_graph(points: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """a and b (ids): for each of ``points`` (id, label, component, sign bits) the closest others of its label that were
    found outside its component.  ``known`` has neighbours (a, b) inside components, through which the search may go."""
    point = points.select("label", F.struct("id", "component", *SIGNS).alias("u"))
    bits = min(16, max(4, (points.count() // 32).bit_length()))
    slices = F.array(*[F.shiftrightunsigned(F.col(f"u.{s}"), 16 * k).bitwiseAND(F.lit((1 << 16) - 1)) for s in SIGNS for k in range(4)])
    placed = point.select("label", "u", F.posexplode(slices).alias("table", "slice"))
    bucket = [F.col("label"), F.col("table"), F.shiftright("slice", 16 - bits)]
    order = [F.col(c) for c in ("slice", *[f"u.{s}" for s in SIGNS], "u.id")]
    near = _before(placed, bucket, order)
    if known is not None:
        near = near.union(_before(placed, bucket, [c.desc() for c in order]))
        ends = point.select(F.col("u.id").alias("a"), "u")
        known = known.join(ends, "a").join(ends.select(F.col("a").alias("b"), F.col("u").alias("v")), "b").select("u", "v")
        known = materialize(known.distinct())
    graph = materialize(_closest(near))
    for _ in range(ROUNDS):
        steps = graph if known is None else graph.union(known)
        onward = steps.select(F.col("u.id").alias("via"), F.col("v").alias("w"))
        further = steps.withColumn("via", F.col("v.id")).join(onward, "via").select("u", F.col("w").alias("v"))
        graph = materialize(_closest(graph.union(further)))
    return graph.select(F.col("u.id").alias("a"), F.col("v.id").alias("b"))


def _cosines(pairs: DataFrame, units: DataFrame, threshold: float) -> DataFrame:
    """The ``pairs`` (a, b) whose cosine reaches the threshold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (batch.column(c).to_pylist() for c in ("x", "y"))
            same = [len(p) == len(q) and np.frombuffer(p) @ np.frombuffer(q) >= threshold for p, q in zip(x, y)]
            yield batch.select(["a", "b"]).filter(pa.array(same, pa.bool_()))

    one = units.select(F.col("id").alias("a"), F.col("unit").alias("x"))
    other = units.select(F.col("id").alias("b"), F.col("unit").alias("y"))
    return pairs.join(one, "a").join(other, "b").mapInArrow(run, "a long, b long")


def _linked(points: DataFrame, seed: int, threshold: float, pairs: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """``pairs`` (a, b) and those that one set of projections finds besides, and their components.

    Two points miss each other for want of room only if both lists are filled with
    links.  Such points are searched again without their components' members.
    """
    signed = materialize(sign_bits(points, seed))
    labels = None if pairs is None else components(pairs)
    searched, known = signed, pairs
    while True:
        component = F.col("id") if labels is None else F.coalesce("component", "id")
        placed = searched if labels is None else searched.join(labels, "id", "left")
        graph = neighbour_graph(materialize(placed.withColumn("component", component)), known)
        near = materialize(_cosines(graph, points, threshold))
        pairs = near if pairs is None else pairs.union(near)
        known = graph if known is None else known.union(graph)
        if labels is None or not near.isEmpty():
            labels = components(pairs)
        full = near.groupBy(F.col("a").alias("id")).count().where(F.col("count") >= LIST).select("id")
        searched = materialize(signed.join(full, "id"))
        if searched.isEmpty():
            return pairs, labels


def _counted(points: DataFrame, labels: DataFrame, threshold: float) -> DataFrame:
    """id and n_links: copies of others in the component whose cosine reaches the threshold, compared block by block."""
    members = materialize(points.join(labels, "id").select("id", "component", "unit", "copies"))
    blocks = members.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    dealt = materialize(members.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int")))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    asking = dealt.select("component", "block", every.alias("other"), "id", "unit", "copies", F.lit(True).alias("asks"))
    asked = dealt.select("component", every.alias("block"), F.col("block").alias("other"), "id", "unit", "copies", F.lit(False).alias("asks"))

    def compare(table: pa.Table) -> pa.Table:
        asks, ids, copies = (table.column(c).to_numpy() for c in ("asks", "id", "copies"))
        units = table.column("unit").to_pylist()
        links = np.zeros(len(ids), np.int64)
        for size in {len(x) for x in units}:
            fit = np.array([len(x) == size for x in units])
            x, y = (np.flatnonzero(fit & side) for side in (asks, ~asks))
            if len(x) and len(y):
                near = np.array([np.frombuffer(units[k]) for k in x]) @ np.array([np.frombuffer(units[k]) for k in y]).T >= threshold
                links[x] = (near & (ids[x][:, None] != ids[y])) @ copies[y]
        return pa.table({"id": ids[asks], "links": links[asks]})

    compared = asking.union(asked).groupBy("component", "block", "other").applyInArrow(compare, "id long, links long")
    return compared.groupBy("id").agg(F.sum("links").alias("n_links"))


def _sampled(points: DataFrame, size: int, threshold: float) -> DataFrame:
    """id and n_links of those of ``size`` random points that have links, by comparison with all points."""
    sample: dict[tuple, list] = {}
    for q in points.orderBy(F.xxhash64("id"), "id").limit(size).select("id", "label", "unit").collect():
        sample.setdefault((q.label, len(q.unit)), []).append((q.id, np.frombuffer(q.unit)))
    asked = {key: (np.array([i for i, _ in rows]), np.array([x for _, x in rows])) for key, rows in sample.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links = {key: np.zeros(len(ids), np.int64) for key, (ids, _) in asked.items()}
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                others: dict[tuple, list] = {}
                for i, label, x, n in zip(*(c.to_pylist() for c in batch.slice(start, BLOCK).columns)):
                    others.setdefault((label, len(x)), []).append((i, np.frombuffer(x), n))
                for key in others.keys() & asked.keys():
                    ids, units, copies = map(np.array, zip(*others[key]))
                    near = (units @ asked[key][1].T >= threshold) & (ids[:, None] != asked[key][0])
                    links[key] += copies @ near
        for key, (ids, _) in asked.items():
            yield pa.RecordBatch.from_arrays([pa.array(ids[links[key] > 0]), pa.array(links[key][links[key] > 0])], ["id", "n_links"])

    partial = points.select("id", "label", "unit", "copies").mapInArrow(run, "id long, n_links long")
    return partial.groupBy("id").agg(F.sum("n_links").alias("n_links"))


def _recall(found: DataFrame, true: DataFrame) -> tuple[float, int]:
    """The mean share of its ``true`` links (id, n_links) that a point has in ``found``, of all points or of those with
    few links, whichever is lower; and how many have few."""
    share = F.coalesce(F.col("found.n_links"), F.lit(0)) / F.col("true.n_links")
    few = F.col("true.n_links") <= FEW
    joined = true.where("n_links > 0").alias("true").join(found.alias("found"), F.col("true.id") == F.col("found.id"), "left")
    row = joined.agg(F.avg(share).alias("all"), F.avg(F.when(few, share)).alias("few"), F.count_if(few).alias("n_few")).first()
    return min((x for x in (row["all"], row.few) if x is not None), default=1.0), row.n_few


def audit(points: DataFrame, found: DataFrame, threshold: float) -> tuple[float, bool]:
    """The recall of ``found`` (id, n_links) in a sample, and whether the sample was large enough to tell."""
    total = points.count()
    for size in AUDITED:
        recall, n_few = _recall(found, _sampled(points, size, threshold))
        if recall < RECALL or n_few >= SEEN or size >= total:
            return recall, True
    return recall, False


def find_similar_vectors(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """Links between vectors of ``vectors`` (vec_id, embedding, label) with an equal label and a cosine of ``threshold`` or more.

    Returns for each row vec_id, n_links, component_id (the smallest vec_id that
    links reach) and kept (whether it is its own component_id).  Vectors that are
    null, zero or empty, or have null or non-finite components, and rows without
    a label or an id link with nothing.  Vectors of different lengths don't link.
    Rows that repeat an id count as one vector, the first by label and components.
    Raises RuntimeError if too many links are still missing after :data:`ATTEMPTS` searches.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("id"), "label", "embedding")
    single = rows.groupBy("id").agg(F.min(F.struct("label", "embedding")).alias("x")).select("id", "x.label", "x.embedding")
    units = materialize(unit_vectors(single))
    points = materialize(units.groupBy("label", "unit").agg(F.min("id").alias("id"), F.count("*").alias("copies")))
    pairs = counts = None
    for attempt in range(ATTEMPTS):
        before = counts
        pairs, labels = _linked(points, attempt, threshold, pairs)
        counts = materialize(_counted(points, labels, threshold))
        recall, certain = audit(points, counts, threshold)
        if recall >= RECALL and (certain or (before is not None and _recall(before, counts)[0] >= RECALL)):
            break
    else:
        raise RuntimeError(f"links are missing after {ATTEMPTS} searches: recall {recall:.3f} in the sample, wanted {RECALL}")
    known = points.join(labels.join(counts, "id"), "id", "left").select(
        "label", "unit", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component")
    )
    known = units.join(known, ["label", "unit"]).select("id", "n_links", "component")
    joined = vectors.select(F.col("vec_id").cast("long").alias("id")).join(known, "id", "left")
    component = F.coalesce("component", "id")
    return joined.select(
        F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate links and components of all embeddings."""
    return find_similar_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
