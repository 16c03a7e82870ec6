"""Near-duplicate documents: an exact join on the Jaccard similarity of word shingles.

Grouped prefix join: the shingles of a document are ordered from rare to common
in the corpus.  Documents above the threshold share a shingle within the first
quarter or so, the prefix.  Documents with the same prefix and size form one
group; groups that share a prefix shingle, and have enough shingles from there on,
are candidates, and their members are then compared in full.

Large clusters don't form all their pairs.  Every member is first compared with a
few pivots of each shared shingle, which connects most of a cluster; after that
only pairs from different components remain to be tried, all of them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import shards, text_arrays as ta
from shelfcast.llm.components import components
from shelfcast.sources.workspace import materialize

PIVOTS = 6
SETS = "doc_id long, n_shingles long, whole long, prefix long, tokens array<long>, shingles array<long>"


def shingle_sets(docs: DataFrame, size: int, percent: int, shard_bytes: int) -> DataFrame:
    """The shingle set of each document that can have a partner (:data:`SETS`); for others only its size."""
    dealt, count = shards.deal(docs.select(F.col("doc_id").cast("long"), "text"), "text", shard_bytes)
    buckets = max(shards.LEAST_PARTS, count // 4)

    def sets(table: pa.Table):
        """By piece: the first document, shingle hashes ordered by document and hash, and where each document's begin."""
        data, offsets = ta.buffers(table.column("text"))
        for first, part, at in ta.pieces(data, offsets):
            starts, ends, words = ta.word_spans(part, at)
            hashes = ta.word_hashes(part, starts, ends, ta.FOLDED_VALUES)
            grams, place = ta.gram_hashes(hashes, words, size)
            owner = np.searchsorted(words, place, "right") - 1
            lengths = np.diff(words)
            short = np.flatnonzero((lengths > 0) & (lengths < size))
            sums = ta.running_sums(hashes, int(ta.WORD_BASE))
            whole = ta.mix(ta.span_hashes(sums, words[short], words[short + 1], int(ta.WORD_BASE)))
            grams, owner = np.append(grams, whole), np.append(owner, short)
            order = np.lexsort((grams, owner))
            grams, owner = grams[order], owner[order]
            new = np.ones(len(grams), bool)
            new[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
            grams, owner = grams[new], owner[new]
            yield first, grams, np.searchsorted(owner, np.arange(len(at)))

    def held(table: pa.Table, _):
        return np.unique(np.concatenate([np.zeros(0, np.uint64), *(g for _, g, _ in sets(table))]), return_counts=True)

    def documents(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        _, place = np.unique(keys, return_inverse=True)
        return np.minimum(np.bincount(place, counts)[place], np.iinfo(np.uint16).max)

    frequency = shards.Topic("frequency", held, documents, np.uint32, np.uint16)

    def finish(table: pa.Table, answers: pa.Table) -> pa.Table:
        keys, spread = frequency.hear(table, answers, buckets)
        rows = []
        for _, grams, at in sets(table):
            common = spread[np.searchsorted(keys, grams)] if len(grams) else grams
            for i, j in zip(at[:-1], at[1:]):
                n, own, df = int(j - i), grams[i:j], common[i:j]
                need = -(-percent * n // 100)
                if n == 0 or np.count_nonzero(df > 1) < need:
                    rows.append((n, None, None, None, None))
                    continue
                first = np.lexsort((own, df))[: n - need + 1]
                digest = lambda x: int(ta.mix(np.array([np.bitwise_xor.reduce(ta.mix(x)) + np.uint64(n)], np.uint64)).view(np.int64)[0])
                rows.append((n, digest(own), digest(own[first]), own[first[df[first] > 1]].view(np.int64), own.view(np.int64)))
        number, whole, prefix, tokens, shingles = zip(*rows)
        return pa.table(
            {
                "doc_id": table.column("doc_id"),
                "n_shingles": pa.array(number, pa.int64()),
                "whole": pa.array(whole, pa.int64()),
                "prefix": pa.array(prefix, pa.int64()),
                "tokens": pa.array(tokens, pa.list_(pa.int64())),
                "shingles": pa.array(shingles, pa.list_(pa.int64())),
            }
        )

    return shards.conclude(dealt, shards.ask(dealt, frequency, buckets), finish, SETS)


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) of sets whose similarity reaches the threshold."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("y"))
    both = F.size(F.array_intersect("x", "y"))
    union = F.size("x") + F.size("y") - both
    return pairs.distinct().join(left, "a").join(right, "b").where(100 * both >= percent * union).select("a", "b")


def find_similar_documents(docs: DataFrame, size: int = 5, percent: int = 75, shard_bytes: int = shards.SHARD_BYTES) -> DataFrame:
    """doc_id, n_shingles and component_id for each row of ``docs`` (doc_id, text).

    A document's set has its distinct runs of ``size`` words, lower-cased in A-Z;
    a shorter text is one run as a whole, and a text without words has none.
    Two documents are linked when their sets' intersection is at least ``percent``
    per cent of the union.  component_id is the smallest doc_id that links reach.

    The join is exact: no link is lost, at any size of cluster.  Null or blank text
    and rows without an id are linked with nothing.  Rows with equal ids are told
    apart by their texts.
    """
    every = materialize(shingle_sets(docs, size, percent, shard_bytes))
    linkable = F.col("whole").isNotNull() & F.col("doc_id").isNotNull()
    some = every.where(linkable)

    # One entry for each different set, under the smallest id that has it.
    ids = some.groupBy("whole").agg(F.min("doc_id").alias("id"))
    known = materialize(
        some.join(ids, "whole").where("doc_id = id").dropDuplicates(["whole"])
        .select(F.col("whole").alias("id"), "prefix", "n_shingles", "tokens", "shingles")
    )
    # One group for each prefix and size, under its first member.
    groups = materialize(known.groupBy("prefix").agg(F.min("id").alias("first"), F.first("n_shingles").alias("n"), F.first("tokens").alias("tokens")))
    # Tokens leave out what only one document has; the fewer such shingles, the nearer a document is to its cluster's middle.
    rare = F.col("n") - F.ceil(percent * F.col("n") / 100) + 1 - F.size("tokens")
    postings = materialize(
        groups.select(F.posexplode("tokens").alias("place", "token"), "prefix", "first", "n", rare.alias("rare"))
        .withColumn("place", F.col("place") + F.col("rare"))
    )
    # Sets of n and m shingles whose first common one has these places have no more in common than what follows in either.
    fits = lambda n, place, m, other: (100 + percent) * F.least(n - place, m - other) >= percent * (n + m)

    # Every member against the pivots of its group and of the shingles it shares.
    order = lambda k: F.struct((F.col("rare") * (k % 2)).alias("rare"), F.xxhash64(F.lit(k), "first").alias("rank"), "first", "n", "place")
    pivots = postings.groupBy("token").agg(F.count("*").alias("held"), F.array(*[F.min(order(k)) for k in range(PIVOTS)]).alias("pivots"))
    near = (
        postings.join(pivots.where("held > 1").select("token", F.explode(F.array_distinct("pivots")).alias("pivot")), "token")
        .where((F.col("first") != F.col("pivot.first")) & fits(F.col("n"), F.col("place"), F.col("pivot.n"), F.col("pivot.place")))
        .select("prefix", F.col("pivot.first").alias("b")).distinct()
    )
    members = known.select("id", "prefix")
    within = members.join(groups.select("prefix", F.col("first").alias("b")), "prefix").where("id <> b")
    tried = members.join(near, "prefix").select(F.col("id").alias("a"), "b").union(within.select(F.col("id").alias("a"), "b"))
    links = materialize(_similar(tried, known, percent))

    # What is left: pairs of groups that share a shingle and lie in different components.
    labels = components(links)
    placed = materialize(
        known.join(labels, "id", "left").select("id", "prefix", F.coalesce("component", "id").alias("component"))
    )
    parts = placed.groupBy("prefix", "component").agg(F.count("*").alias("members"))
    spread = materialize(
        postings.join(parts, "prefix").select("token", "prefix", "n", "place", "component")
        .union(parts.join(groups, "prefix").select(F.xxhash64("prefix"), "prefix", "n", F.lit(0), "component"))
    )
    by_part = spread.groupBy("token", "component").agg(F.count("*").alias("times"))
    mixed = by_part.groupBy("token").agg(F.count("*").alias("parts"), F.max_by("component", F.struct("times", "component")).alias("main")).where("parts > 1")
    open_ = materialize(spread.join(mixed.select("token", "main"), "token"))
    left = open_.where("component <> main").select("token", F.col("prefix").alias("p"), F.col("n").alias("m"), F.col("place").alias("other"), F.col("component").alias("c"))
    apart = (F.col("component") != F.col("c")) & ((F.col("component") == F.col("main")) | (F.col("component") > F.col("c")))
    rest = left.join(open_, "token").where(apart & fits(F.col("n"), F.col("place"), F.col("m"), F.col("other"))).select("p", "c", "prefix", "component").distinct()
    one = placed.select(F.col("prefix").alias("p"), F.col("component").alias("c"), F.col("id").alias("a"))
    other = placed.withColumnRenamed("id", "b")
    pairs = rest.join(one, ["p", "c"]).join(other, ["prefix", "component"]).select("a", "b")
    more = _similar(pairs, known, percent)
    joined = components(links.union(more))

    # From sets back to documents: a component goes by its smallest document.
    sets = ids.join(joined.withColumnRenamed("id", "whole"), "whole", "left").withColumn("component", F.coalesce("component", "whole"))
    least = sets.groupBy("component").agg(F.min("id").alias("component_id"))
    named = materialize(sets.join(least, "component").select("whole", "component_id"))
    columns = ["doc_id", "n_shingles", "component_id"]
    return some.join(named, "whole").select(*columns).union(
        every.where(~linkable).select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    )


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return find_similar_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
