"""Removal of word passages that an earlier document has already.

Fixed-block anchors: the words of every document are cut into blocks of seven
that do not overlap; these are the index.  Every document probes the index with
the seven words from each of its words on.  Any run of thirteen shared words
holds one whole block of either document, so no shared run is missed.  Hits are
extended: the thirteen-word windows around them are compared as wholes, and the
union of those that an earlier document has is the maximal exact repeat.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import shards, text_arrays as ta

LAST = np.iinfo(np.int64).max


def remove_shared_passages(docs: DataFrame, window: int = 13, shard_bytes: int = shards.SHARD_BYTES) -> DataFrame:
    """Each document of ``docs`` (doc_id, text) without the words it shares with earlier ones.

    A word goes if it lies in ``window`` consecutive words of its document that
    also stand, in that order, in a document with a smaller ``doc_id``.  All
    documents are judged as they came, not by what is left of others.  Words are
    runs without ASCII white space, compared exactly.

    Returns doc_id, n_words, n_removed and kept_text (the words left, joined by
    one space), one row for each input row.  Null text has no words.  Rows with
    equal ids leave each other alone; a null id counts as the largest.
    """
    block = (window + 1) // 2
    dealt, count = shards.deal(docs.select(F.col("doc_id").cast("long"), "text"), "text", shard_bytes)
    buckets = max(shards.LEAST_PARTS, count // 4)

    def texts(table: pa.Table):
        """For pieces of the shard: the number of the first document, hashes of the words, first word of each document."""
        data, offsets = ta.buffers(table.column("text"))
        for first, part, at in ta.pieces(data, offsets):
            starts, ends, words = ta.word_spans(part, at)
            yield first, ta.word_hashes(part, starts, ends), words

    def probes(table: pa.Table, _):
        found = [(np.zeros(0, np.uint64), np.zeros(0, bool))]
        for _, hashes, words in texts(table):
            keys, at = ta.gram_hashes(hashes, words, block)
            found.append((keys, (at - np.repeat(words[:-1], np.diff(words))[at]) % block == 0))
        keys, repeated = shards.distinct(np.concatenate([k for k, _ in found]))
        indexed = np.zeros(len(keys), np.uint8)
        indexed[np.searchsorted(keys, np.concatenate([k[b] for k, b in found]))] = 2
        return keys, repeated | indexed

    def hits(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
        unique, place = np.unique(keys, return_inverse=True)
        indexed = np.zeros(len(unique), bool)
        indexed[place[values & 2 > 0]] = True
        return shards.recurs(keys, values & 1) & indexed[place]

    anchors = shards.Topic("anchors", probes, hits)

    def around(table: pa.Table, heard):
        """Windows that hold a hit: number of the first document, first word of each, window hashes, their first words."""
        keys, hit = heard
        for first, hashes, words in texts(table):
            grams, at = ta.gram_hashes(hashes, words, block)
            near = np.zeros(len(hashes) + window + 1, np.int64)
            near[at + 1] = hit[np.searchsorted(keys, grams)] if len(grams) else 0
            near = np.cumsum(near)
            whole, at = ta.gram_hashes(hashes, words, window)
            held = near[at + window - block + 1] > near[at]
            yield first, words, whole[held], at[held]

    def ids(table: pa.Table) -> np.ndarray:
        return table.column("doc_id").combine_chunks().fill_null(LAST).to_numpy(zero_copy_only=False)

    def owned(table: pa.Table, heard):
        numbers = ids(table)
        keys, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for first, words, whole, at in around(table, heard):
            keys.append(whole)
            owners.append(numbers[first + np.searchsorted(words, at, "right") - 1])
        keys, owners = np.concatenate(keys), np.concatenate(owners)
        order = np.lexsort((owners, keys))
        keys, owners = keys[order], owners[order]
        new = np.ones(len(keys), bool)
        new[1:] = keys[1:] != keys[:-1]
        return keys[new], owners[new]

    windows = shards.Topic("windows", owned, earliest, np.int64, np.int64, after=anchors)

    def finish(table: pa.Table, answers: pa.Table) -> pa.Table:
        keys, owner = windows.hear(table, answers, buckets)
        numbers, column = ids(table), table.column("text").to_pylist()
        totals, removed, kept = [], [], []
        for first, words, whole, at in around(table, anchors.hear(table, answers, buckets)):
            document = first + np.searchsorted(words, at, "right") - 1
            late = owner[np.searchsorted(keys, whole)] < numbers[document] if len(whole) else np.zeros(0, bool)
            gone = ta.covered(at[late], window, words[-1])
            for k, (i, j) in enumerate(zip(words[:-1], words[1:])):
                own = (column[first + k] or "").encode().split()
                left = own if not gone[i:j].any() else list(compress(own, ~gone[i:j]))
                totals.append(len(own))
                removed.append(len(own) - len(left))
                kept.append(b" ".join(left).decode())
        return pa.table(
            {
                "doc_id": table.column("doc_id"),
                "n_words": pa.array(totals, pa.int64()),
                "n_removed": pa.array(removed, pa.int64()),
                "kept_text": pa.array(kept, pa.string()),
            }
        )

    found = shards.ask(dealt, anchors, buckets)
    answers = found.unionByName(shards.ask(dealt, windows, buckets, found))
    return shards.conclude(dealt, answers, finish, "doc_id long, n_words long, n_removed long, kept_text string")


def earliest(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """An answer: the smallest value that any shard gave for the key."""
    unique, place = np.unique(keys, return_inverse=True)
    least = np.full(len(unique), LAST)
    np.minimum.at(least, place, values)
    return least[place]


def shared_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats earlier ones, and a digest of what is left."""
    cleaned = remove_shared_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
