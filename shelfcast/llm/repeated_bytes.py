"""Removal of long byte strings that occur more than once.

Depth-limited radix sort: the suffixes of all texts are ordered by most
significant digits, and only through their first 400 bytes; suffixes that are
still together then are exactly the repeated windows.

The first digit of a suffix is what stands at its anchor: the place, within its
first 200 bytes, whose eight bytes hash lowest, and the 200 bytes from there on.
Neighbouring suffixes have the same anchor, so one entry stands for a whole run
of them, about a hundred.  A run alone in its group leaves the sort.  So does one
whose group holds nothing but copies of the same longer string: all its windows
repeat.  The last digit, the full 400 bytes, is compared only for the rest.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import shards, text_arrays as ta

GRAM = 8
ALONE, SAME, MIXED = 0, 1, 2


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])


def remove_repeated_bytes(docs: DataFrame, window: int = 400, shard_bytes: int = shards.SHARD_BYTES) -> DataFrame:
    """Each text of ``docs`` (doc_id, text) without its repeated byte strings.

    A byte goes if it lies in a string of ``window`` bytes that also starts
    anywhere else in the corpus, in the same text or another; occurrences may
    overlap and all are removed.  Strings never cross texts and are judged on
    the texts as they came.

    Returns doc_id, n_bytes, n_removed, n_spans (runs removed) and kept (the bytes
    left; binary, as a cut may fall within a character), one row for each input
    row.  Null text has no bytes; a repeated row removes its own long strings.
    """
    half = window // 2
    width = half - GRAM + 1  # places at which an anchor can stand
    dealt, count = shards.deal(docs.select("doc_id", "text"), "text", shard_bytes)
    buckets = max(shards.LEAST_PARTS, count // 4)

    def runs(table: pa.Table):
        """For each text of at least a window, in pieces: its number, sums for hashes, its runs (first start, end, anchor)."""
        data, offsets = ta.buffers(table.column("text"))
        for first, part, at in ta.pieces(data, offsets):
            if len(part) < window:
                continue
            sums = ta.running_sums(ta.BYTE_VALUES[part])
            starts = np.arange(len(part) - GRAM + 1)
            places = np.uint64((1 << 32) - 1)
            # Equal hashes go by the place, so that the first of them is the anchor.
            rank = ta.span_hashes(sums, starts, starts + GRAM) & ~places | starts.astype(np.uint64) & places
            anchor = (_lowest(rank, width) & places).astype(np.int64)
            for k in np.flatnonzero(np.diff(at) >= window):
                i, j = at[k], at[k + 1] - window + 1
                own = anchor[i:j]
                cut = np.flatnonzero(np.diff(own)) + 1
                yield first + k, i, sums, np.append(i, i + cut), np.append(i + cut, j), own[np.append(0, cut)]

    def digits(table: pa.Table, _):
        keys, wholes = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
        for _, _, sums, begin, end, anchor in runs(table):
            keys.append(ta.span_hashes(sums, anchor, anchor + half))
            # The anchor's place in the run is part of what must agree.
            wholes.append(ta.mix(ta.span_hashes(sums, begin, end + window - 1) + (anchor - begin).astype(np.uint64)))
        keys, wholes = np.concatenate(keys), np.concatenate(wholes)
        order = np.argsort(keys, kind="stable")
        keys, wholes = keys[order], wholes[order]
        new = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
        if len(keys) == 0:
            return keys, wholes
        low, high = np.minimum.reduceat(wholes, new), np.maximum.reduceat(wholes, new)
        counts = np.diff(np.append(new, len(keys)))
        # The two lowest bits tell: once, again as the same string, or as different ones.
        state = np.where(counts == 1, ALONE, np.where(low == high, SAME, MIXED)).astype(np.uint64)
        return keys[new], low & ~np.uint64(3) | state

    def group(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
        unique, place, counts = np.unique(keys, return_inverse=True, return_counts=True)
        state, whole = values & np.uint64(3), values >> np.uint64(2)
        low, high, most = np.full(len(unique), np.iinfo(np.uint64).max), np.zeros(len(unique), np.uint64), np.zeros(len(unique), np.uint64)
        np.minimum.at(low, place, whole)
        np.maximum.at(high, place, whole)
        np.maximum.at(most, place, state)
        found = np.where((low != high) | (most == MIXED), MIXED, np.where((counts > 1) | (most == SAME), SAME, ALONE))
        return found[place]

    first_digit = shards.Topic("first digit", digits, group, np.uint64)

    def parted(table: pa.Table, heard):
        """Runs with what their group says: number of the text, its first byte, sums, begin, end, state."""
        keys, states = heard
        for number, base, sums, begin, end, anchor in runs(table):
            yield number, base, sums, begin, end, states[np.searchsorted(keys, ta.span_hashes(sums, anchor, anchor + half))]

    def places(begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """All suffix starts of the runs."""
        sizes = end - begin
        return np.repeat(begin - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())

    def last_digits(table: pa.Table, heard):
        keys = [np.zeros(0, np.uint64)]
        for _, _, sums, begin, end, state in parted(table, heard):
            at = places(begin[state == MIXED], end[state == MIXED])
            keys.append(ta.span_hashes(sums, at, at + window))
        return shards.distinct(np.concatenate(keys))

    last_digit = shards.Topic("last digit", last_digits, shards.recurs, after=first_digit)

    def finish(table: pa.Table, answers: pa.Table) -> pa.Table:
        keys, again = last_digit.hear(table, answers, buckets)
        texts = [(x or "").encode() for x in table.column("text").to_pylist()]
        removed, spans = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
        for number, base, sums, begin, end, state in parted(table, first_digit.hear(table, answers, buckets)):
            at = places(begin[state == MIXED], end[state == MIXED])
            if len(at):
                at = at[again[np.searchsorted(keys, ta.span_hashes(sums, at, at + window))] > 0]
            at = np.append(at, places(begin[state == SAME], end[state == SAME])) - base
            if len(at):
                gone = ta.covered(at, window, len(texts[number]))
                removed[number] = gone.sum()
                spans[number] = gone[0] + (gone[1:] & ~gone[:-1]).sum()
                texts[number] = np.frombuffer(texts[number], np.uint8)[~gone].tobytes()
        left = pa.array(texts, pa.binary())
        return pa.table(
            {
                "doc_id": table.column("doc_id"),
                "n_bytes": pa.array([len(x) for x in texts], pa.int64()).to_numpy() + removed,
                "n_removed": removed,
                "n_spans": spans,
                "kept": left,
            }
        )

    found = shards.ask(dealt, first_digit, buckets)
    answers = found.unionByName(shards.ask(dealt, last_digit, buckets, found))
    kind = dict(docs.dtypes)["doc_id"]
    return shards.conclude(dealt, answers, finish, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document lies in long byte strings that recur, and a digest of what is left."""
    cleaned = remove_repeated_bytes(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
