"""Removal of lines that repeat an earlier line of the corpus, up to one changed word.

Deletion-neighbourhood join: a line stands under the hashes of all its variants,
itself and the line with any one word left out.  Lines within one edit share a
variant.  Each variant carries the place of the missing word, which settles the
edit distance: two lines that miss the same place differ in one word at most, and
a whole line is one deletion away from any other line under its hash.  The
earliest such line stays and the others go, without forming pairs.

Before that, lines are sifted: two lines within one edit have their first or last
half in common, so only lines with a half that recurs emit variants.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from shelfcast.llm import shards, text_arrays as ta

LINE_BASE = int(ta.WORD_BASE)
LAST = np.iinfo(np.int64).max
PLACE = np.dtype([("missing", "<i4"), ("line", "<i4"), ("doc", "<i8")])
WHOLE = 0


def remove_similar_lines(
    docs: DataFrame, exact_words: int = 3, near_words: int = 8, shard_bytes: int = shards.SHARD_BYTES
) -> DataFrame:
    """``docs`` (doc_id, text and more) without lines that an earlier line makes needless.

    Lines end at a newline; words are runs without ASCII white space.  A line of
    ``near_words`` or more words goes if an earlier such line, by ``doc_id`` and
    place in the text, is equal or differs in one word (changed, added or
    missing).  Lines of ``exact_words`` up to that go only if the words are equal; shorter
    ones always stay.  All lines are judged as they came, whatever happens to the
    earlier one.

    Returns all rows and columns with ``text`` reduced to the lines left, and the
    counts ``n_lines`` and ``n_removed_lines`` (columns of these names are replaced).
    Null text stays null.  A null id counts as the largest.  Rows with equal ids
    don't tell which is earlier, so equal lines at the same place both stay.
    """
    folded = shards.fold(docs.drop("n_lines", "n_removed_lines"), "doc_id", "text")
    dealt, count = shards.deal(folded, "text", shard_bytes)
    buckets = max(shards.LEAST_PARTS, count // 4)

    def lines(table: pa.Table):
        """By piece: sums over word hashes; per line with enough words its first and end word, text and number in it."""
        data, offsets = ta.buffers(table.column("text"))
        for first, part, at in ta.pieces(data, offsets):
            starts, ends, words = ta.word_spans(part, at)
            breaks = np.flatnonzero(part == 10)
            line = np.searchsorted(breaks, starts)
            text = np.repeat(np.arange(len(at) - 1), np.diff(words))
            new = np.ones(len(starts), bool)
            new[1:] = (line[1:] != line[:-1]) | (text[1:] != text[:-1])
            begin = np.flatnonzero(new)
            end = np.append(begin[1:], len(starts))[: len(begin)]
            fit = end - begin >= exact_words
            begin, end = begin[fit], end[fit]
            number = line[begin] - np.searchsorted(breaks, at[text[begin]])
            sums = ta.running_sums(ta.word_hashes(part, starts, ends), LINE_BASE)
            yield sums, begin, end, first + text[begin], number

    def halves(sums, begin, end) -> list[tuple[np.ndarray, np.ndarray]]:
        """Keys of which similar lines share one, each with the lines it belongs to."""
        near = end - begin >= near_words
        short = np.flatnonzero(~near)
        found = [(ta.span_hashes(sums, begin[short], end[short], LINE_BASE), short)]
        long = np.flatnonzero(near)
        begin, end = begin[long], end[long]
        for half in ((end - begin) // 2, (end - begin - 1) // 2):
            found.append((ta.mix(ta.span_hashes(sums, begin, begin + half, LINE_BASE) + np.uint64(1)), long))
            found.append((ta.mix(ta.span_hashes(sums, end - half, end, LINE_BASE) + np.uint64(2)), long))
        # A line of odd length has the same half twice, which is no recurrence.
        odd = (end - begin) % 2 == 1
        found[3:] = [(keys[~odd], at[~odd]) for keys, at in found[3:]]
        return found

    def sift(table: pa.Table, _):
        keys = [k for sums, begin, end, _, _ in lines(table) for k, _ in halves(sums, begin, end)]
        return shards.distinct(np.concatenate([np.zeros(0, np.uint64), *keys]))

    recurring = shards.Topic("halves", sift, shards.recurs)

    def variants(table: pa.Table, heard):
        """All variants in order, which of them are the first of their kind in the shard, and whose they are."""
        known, again = heard
        ids = table.column("doc_id").combine_chunks().cast(pa.int64()).fill_null(LAST).to_numpy(zero_copy_only=False)
        keys, places = [np.zeros(0, np.uint64)], [np.zeros(0, PLACE)]
        texts = [np.zeros(0, np.int64)]
        for sums, begin, end, text, number in lines(table):
            chosen = np.zeros(len(begin), bool)
            for half, at in halves(sums, begin, end):
                chosen[at] |= again[np.searchsorted(known, half)] > 0 if len(half) else False
            begin, end, text, number = begin[chosen], end[chosen], text[chosen], number[chosen]
            size = end - begin
            whole = ta.span_hashes(sums, begin, end, LINE_BASE)
            whole[size < near_words] = ta.mix(whole[size < near_words] + np.uint64(3))
            size = np.where(size < near_words, 0, size)
            own = np.repeat(np.arange(len(begin)), size)
            missing = np.arange(len(own)) - np.repeat(np.cumsum(size) - size, size)
            gap = begin[own] + missing
            inverse = ta.powers(len(sums) + 1, pow(LINE_BASE, -1, 1 << 64))
            rest = (sums[gap] - sums[begin[own]]) * inverse[begin[own]] + (sums[end[own]] - sums[gap + 1]) * inverse[begin[own] + 1]
            line = np.append(np.arange(len(begin)), own)
            place = np.zeros(len(line), PLACE)
            place["missing"] = np.append(np.full(len(begin), WHOLE), missing + 1)
            place["line"], place["doc"] = number[line], ids[text[line]]
            keys.append(np.append(whole, ta.mix(rest)))
            places.append(place)
            texts.append(text[line])
        keys, places, texts = map(np.concatenate, (keys, places, texts))
        order = np.lexsort((places["line"], places["doc"], places["missing"], keys))
        keys, places = keys[order], places[order]
        new = np.ones(len(keys), bool)
        new[1:] = (keys[1:] != keys[:-1]) | (places["missing"][1:] != places["missing"][:-1])
        return keys, places, new, texts[order]

    def emit(table: pa.Table, heard):
        keys, places, new, _ = variants(table, heard)
        return keys[new], places[new]

    similar = shards.Topic("variants", emit, earliest_similar, PLACE, PLACE, after=recurring)

    def finish(table: pa.Table, answers: pa.Table) -> pa.Table:
        _, first = similar.hear(table, answers, buckets)
        _, places, new, owners = variants(table, recurring.hear(table, answers, buckets))
        first = first[np.cumsum(new) - 1] if len(new) else first
        late = (first["doc"] < places["doc"]) | (first["doc"] == places["doc"]) & (first["line"] < places["line"])
        gone: dict[int, set[int]] = {}
        for text, line in set(zip(owners[late].tolist(), places["line"][late].tolist())):
            gone.setdefault(text, set()).add(line)
        texts = table.column("text").to_pylist()
        totals = [0 if x is None else x.count("\n") + 1 for x in texts]
        for k, out in gone.items():
            texts[k] = "\n".join(x for i, x in enumerate(texts[k].split("\n")) if i not in out)
        removed = [len(gone.get(k, ())) for k in range(len(texts))]
        table = table.drop_columns("shard").set_column(1, "text", pa.array(texts, pa.string()))
        return table.append_column("n_lines", pa.array(totals, pa.int64())).append_column("n_removed_lines", pa.array(removed, pa.int64()))

    found = shards.ask(dealt, recurring, buckets)
    answers = found.unionByName(shards.ask(dealt, similar, buckets, found))
    counts = [StructField("n_lines", LongType()), StructField("n_removed_lines", LongType())]
    return shards.unfold(shards.conclude(dealt, answers, finish, StructType([*folded.schema.fields, *counts])), docs.columns)


def earliest_similar(keys: np.ndarray, places: np.ndarray) -> np.ndarray:
    """For each variant, the place of the earliest line within one edit of it, itself included."""
    order = np.lexsort((places["line"], places["doc"]))
    rank = np.empty(len(keys), np.int64)
    rank[order] = np.arange(len(keys))
    _, variant = np.unique(keys, return_inverse=True)
    whole = places["missing"] == WHOLE
    wholes, others = np.full(len(keys), len(keys)), np.full(len(keys), len(keys))
    np.minimum.at(wholes, variant[whole], rank[whole])
    np.minimum.at(others, variant[~whole], rank[~whole])
    _, same = np.unique(ta.mix(keys + places["missing"].astype(np.uint64)), return_inverse=True)
    alike = np.full(len(keys), len(keys))
    np.minimum.at(alike, same, rank)
    least = np.minimum(alike[same], np.where(whole, others[variant], wholes[variant]))
    return places[order][least]


def similar_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents without lines that repeat an earlier one up to a word."""
    return remove_similar_lines(spark.read.parquet(f"{tables_dir}/documents.parquet"))
