"""Packing documents into training sequences of a fixed length, best fit first.

Documents are dealt into groups by a hash; each group is packed by itself, so
the work spreads over all tasks and one group's last open sequences are the only
loss.  Within a group, pieces go from longest to shortest.  Open sequences are
ordered by the room they have left, and carry a bitmap of the sources and the
clusters of duplicates they hold.  A piece searches from its own length upwards
until it finds the tightest sequence without a conflict.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from shelfcast.llm import shards

GROUP_BYTES = 8 << 20


class Sequences:
    """The sequences of one group, for pieces that come from longest to shortest."""

    def __init__(self, capacity: int):
        self.capacity, self.count = capacity, 0
        self.open: list[dict[int, list[int]]] = [{} for _ in range(capacity + 1)]  # by room left, then by bitmap
        self.rooms = 0  # bit r: some sequence has r left
        self.holding: dict[int, Counter[int]] = defaultdict(Counter)  # label -> room -> sequences with that label
        self.total: Counter[int] = Counter()  # room -> sequences
        self.shut: dict[int, int] = defaultdict(int)  # label -> rooms at which every sequence has that label
        self.shut_at: dict[int, set[int]] = defaultdict(set)

    def _change(self, room: int, bitmap: int, number: int, step: int) -> None:
        at = self.open[room]
        if step > 0:
            at.setdefault(bitmap, []).append(number)
        elif not at[bitmap]:
            del at[bitmap]
        self.total[room] += step
        self.rooms = self.rooms | 1 << room if self.total[room] else self.rooms & ~(1 << room)
        rest = bitmap
        while rest:
            label = (rest & -rest).bit_length() - 1
            self.holding[label][room] += step
            rest &= rest - 1
        for label in list(self.shut_at[room]):
            if self.holding[label][room] < self.total[room]:
                self.shut[label] &= ~(1 << room)
                self.shut_at[room].discard(label)

    def place(self, size: int, labels: tuple[int, ...]) -> tuple[int, int]:
        """The sequence for a piece and the place at which it starts there."""
        wanted = sum(1 << label for label in set(labels))
        able = self.rooms >> size << size
        for label in labels:
            able &= ~self.shut[label]
        while able:
            room = (able & -able).bit_length() - 1
            for bitmap, numbers in self.open[room].items():
                if not bitmap & wanted:
                    number = numbers.pop()
                    self._change(room, bitmap, number, -1)
                    if room > size:
                        self._change(room - size, bitmap | wanted, number, 1)
                    return number, self.capacity - room
            for label in labels:
                if self.holding[label][room] == self.total[room]:
                    self.shut[label] |= 1 << room
                    self.shut_at[room].add(label)
            able &= able - 1
        self.count += 1
        if size < self.capacity:
            self._change(self.capacity - size, wanted, self.count - 1, 1)
        return self.count - 1, 0


def pack_group(documents: list[tuple[object, object, int]], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Pieces of the documents (source, cluster, words): document, first word, length, sequence, start.

    A length counts the end mark that closes each document.  A source has as many
    lanes as three times its mean number of pieces in a sequence; a sequence holds one
    piece of each lane, so no source crowds one sequence.
    """
    pieces = []
    for k, (_, _, words) in enumerate(documents):
        for start in range(0, words + 1, capacity):
            pieces.append((min(capacity, words + 1 - start), k, start))
    least = max(1, -(-sum(size for size, _, _ in pieces) // capacity))
    of_source = Counter(documents[k][0] for size, k, _ in pieces if size < capacity)
    lanes = {source: -(-3 * n // least) for source, n in of_source.items()}
    repeated = {c for c, n in Counter(c for _, c, _ in documents).items() if n > 1}
    names: dict[object, int] = {}
    sequences, turn, out = Sequences(capacity), Counter(), []
    for size, k, start in sorted(pieces, key=lambda x: (-x[0], x[1], x[2])):
        source, cluster, _ = documents[k]
        if size == capacity:
            labels = ()
        else:
            turn[source] += 1
            labels = (names.setdefault(("source", source, turn[source] % lanes[source]), len(names)),)
            if cluster in repeated:
                labels += (names.setdefault(("cluster", cluster), len(names)),)
        out.append((k, start, size, *sequences.place(size, labels)))
    return out


def pack_documents(docs: DataFrame, capacity: int = 2048, cluster: Column | None = None, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """Every word of ``docs`` (doc_id, text, source) placed in a sequence of ``capacity`` words.

    Words are runs without ASCII white space; one end mark follows each document
    and counts as a word.  Longer documents are cut into pieces.  Two documents of
    one ``cluster`` never share a sequence, and a sequence holds at most three times the
    mean number of documents of a source, rounded up.  By default documents
    with equal words, ignoring case, are a cluster.

    Returns one row for each piece: doc_id, source, sequence, start (its first place
    there), first_word (its place in the document), n_words (with the end mark, if
    the piece has it) and text (its words, joined by one space).  Null or empty text
    gives a piece with nothing but the end mark; null sources are one source.
    Repeated rows are packed as often as they occur, each in another sequence.
    """
    words = F.lower(F.regexp_replace(F.coalesce("text", F.lit("")), "[ \\t-\\r]+", " "))
    own = F.xxhash64(F.trim(words)) if cluster is None else F.xxhash64(cluster)
    dealt, _ = shards.deal(docs.select("doc_id", "source", "text", own.alias("cluster")), "text", group_bytes)
    # Copies have the same id and text, so the deal put them in one group, where the bitmaps keep them apart.
    schema = StructType(
        [
            StructField("doc_id", docs.schema["doc_id"].dataType),
            StructField("source", StringType()),
            StructField("sequence", LongType()),
            StructField("start", IntegerType()),
            StructField("first_word", IntegerType()),
            StructField("n_words", IntegerType()),
            StructField("text", StringType()),
        ]
    )

    def pack(key: tuple, table: pa.Table) -> pa.Table:
        texts = [(x or "").encode().split() for x in table.column("text").to_pylist()]
        about = zip(table.column("source").to_pylist(), table.column("cluster").to_pylist(), map(len, texts))
        placed = pack_group(list(about), capacity)
        document, first, size, sequence, start = (list(x) for x in zip(*placed))
        return pa.table(
            {
                "doc_id": table.column("doc_id").take(pa.array(document)),
                "source": table.column("source").take(pa.array(document)).cast(pa.string()),
                "sequence": pa.array([(key[0].as_py() << 32) + x for x in sequence], pa.int64()),
                "start": pa.array(start, pa.int32()),
                "first_word": pa.array(first, pa.int32()),
                "n_words": pa.array(size, pa.int32()),
                "text": pa.array([b" ".join(texts[k][i : i + n]).decode() for k, i, n in zip(document, first, size)], pa.string()),
            }
        )

    return dealt.groupBy("shard").applyInArrow(pack, schema)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 words."""
    return pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
