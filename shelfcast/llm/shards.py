"""Questions that many groups of documents ask about the whole corpus at once.

Documents are dealt into shards of a few megabytes by a hash.  A shard sends
each distinct key it holds (a hashed phrase, a window of bytes, a context) once,
however often the key occurs in it, so a phrase that a third of the corpus
shares costs one entry per shard and never gathers documents in one place.
Keys meet in buckets; a bucket answers every entry, and the answers travel back
to the shard, which reads its own texts again and decides.

Entries travel packed, one row per shard and bucket, as sorted differences in
byte planes that compress well.  The number of such rows is that of the blocks
of an ordinary shuffle; raise ``shard_bytes`` with the memory of the executors.
All sides reuse one shuffle of the texts.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.llm.text_arrays import mix

SHARD_BYTES = 4 << 20
LEAST_PARTS = 64

Answers = dict[str, np.ndarray]


def deal(docs: DataFrame, text: str = "text", shard_bytes: int = SHARD_BYTES) -> tuple[DataFrame, int]:
    """``docs`` with a column ``shard``, and the number of shards.

    Rows are dealt by a hash of id and text, so rows without an id don't gather in a shard.
    """
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    count = max(LEAST_PARTS, -(-total // shard_bytes))
    return docs.withColumn("shard", F.pmod(F.xxhash64("doc_id", text), F.lit(count)).cast("int")), count


def fold(docs: DataFrame, *own: str) -> DataFrame:
    """The columns ``own`` and all others as one, so that no name clashes with those used here."""
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in own]
    return docs.select(*own, F.struct(F.lit(True).alias("_row"), *rest).alias("rest"))


def unfold(docs: DataFrame, order: list[str]) -> DataFrame:
    """The opposite of :func:`fold`: columns in the given order, then new ones."""
    own = [c for c in docs.columns if c != "rest"]
    first = [F.col(c) if c in own else F.col(f"rest.`{c}`") for c in order if c in own or c in docs.schema["rest"].dataType.names]
    return docs.select(*first, *[c for c in own if c not in order])


def _pack(keys: np.ndarray) -> bytes:
    steps = np.diff(keys, prepend=np.uint64(0))
    return steps.view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(packed, np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.uint64).ravel(), dtype=np.uint64)


def _dealt(keys: np.ndarray, buckets: int, shift: int) -> tuple[np.ndarray, np.ndarray]:
    """The order that puts sorted keys into buckets, and where each bucket begins."""
    to = (mix(keys >> np.uint64(shift)) % np.uint64(buckets)).astype(np.uint32)
    order = np.argsort(to, kind="stable")
    return order, np.searchsorted(to[order], np.arange(buckets + 1))


def _read(answers: pa.Table, topic: str, dtype: type, keys: np.ndarray, buckets: int, shift: int) -> np.ndarray:
    """Answers to ``keys``, which the shard asked in the same order before."""
    order, _ = _dealt(keys, buckets, shift)
    rows = [(b, v) for t, b, v in zip(*(answers.column(c).to_pylist() for c in ("topic", "bucket", "answers"))) if t == topic]
    got = np.zeros(len(keys), dtype)
    got[order] = np.frombuffer(b"".join(v for _, v in sorted(rows)), dtype)
    return got


class Topic:
    """One kind of question.

    ``keys(table, heard)`` gives a shard's keys in ascending order and
    a value for each (both arrays; the values have type ``value``).  It must
    give the same keys each time it reads the same shard.  ``heard`` has the
    shard's answers to the topic ``after``, if there is one.

    ``answer(keys, values)`` gets all entries of a bucket, in any order, and
    returns one value of type ``reply`` for each.  Keys that agree above the
    lowest ``shift`` bits meet in the same bucket.
    """

    def __init__(
        self,
        name: str,
        keys: Callable[..., tuple[np.ndarray, np.ndarray]],
        answer: Callable[[np.ndarray, np.ndarray], np.ndarray],
        value: type = np.uint8,
        reply: type = np.uint8,
        shift: int = 0,
        after: Topic | None = None,
    ):
        self.name, self.keys, self.answer, self.value, self.reply = name, keys, answer, value, reply
        self.shift, self.after = shift, after

    def hear(self, table: pa.Table, answers: pa.Table, buckets: int) -> tuple[np.ndarray, np.ndarray]:
        """A shard's keys and the answers to them."""
        earlier = self.after.hear(table, answers, buckets) if self.after else None
        keys, _ = self.keys(table, earlier)
        return keys, _read(answers, self.name, self.reply, keys, buckets, self.shift)


def ask(shards: DataFrame, topic: Topic, buckets: int, earlier: DataFrame | None = None) -> DataFrame:
    """Answers for every shard: shard, topic, bucket, answers. ``earlier`` has those of ``topic.after``."""
    schema = pa.schema([("shard", pa.int32()), ("bucket", pa.int32()), ("keys", pa.binary()), ("values", pa.binary())])

    def send(shard: int, keys: np.ndarray, values: np.ndarray) -> pa.Table:
        order, ends = _dealt(keys, buckets, topic.shift)
        keys, values = keys[order], np.asarray(values, topic.value)[order]
        rows = [(b, i, j) for b, (i, j) in enumerate(zip(ends[:-1], ends[1:])) if i < j]
        columns = [
            pa.array([shard] * len(rows), pa.int32()),
            pa.array([b for b, _, _ in rows], pa.int32()),
            pa.array([_pack(keys[i:j]) for _, i, j in rows], pa.binary()),
            pa.array([values[i:j].tobytes() for _, i, j in rows], pa.binary()),
        ]
        return pa.Table.from_arrays(columns, schema=schema)

    def first(key: tuple, table: pa.Table) -> pa.Table:
        return send(key[0].as_py(), *topic.keys(table, None))

    def later(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        return send(key[0].as_py(), *topic.keys(table, topic.after.hear(table, answers, buckets)))

    def meet(key: tuple, rows: pa.Table) -> pa.Table:
        packed = [_unpack(x) for x in rows.column("keys").to_pylist()]
        values = np.frombuffer(b"".join(rows.column("values").to_pylist()), topic.value)
        found = np.asarray(topic.answer(np.concatenate(packed), values), topic.reply)
        ends = np.cumsum([len(x) for x in packed])
        return pa.table(
            {
                "shard": rows.column("shard"),
                "topic": pa.array([topic.name] * len(packed), pa.string()),
                "bucket": rows.column("bucket"),
                "answers": pa.array([x.tobytes() for x in np.split(found, ends[:-1])], pa.binary()),
            }
        )

    sent = "shard int, bucket int, keys binary, values binary"
    if earlier is None:
        asked = shards.groupBy("shard").applyInArrow(first, sent)
    else:
        asked = shards.groupBy("shard").cogroup(earlier.groupBy("shard")).applyInArrow(later, sent)
    return asked.groupBy("bucket").applyInArrow(meet, "shard int, topic string, bucket int, answers binary")


def conclude(shards: DataFrame, answers: DataFrame, finish: Callable[[pa.Table, pa.Table], pa.Table], schema: str | StructType) -> DataFrame:
    """``finish(texts, answers)`` for every shard."""

    def run(key: tuple, table: pa.Table, heard: pa.Table) -> pa.Table:
        return finish(table, heard)

    return shards.groupBy("shard").cogroup(answers.groupBy("shard")).applyInArrow(run, schema)


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each key once, in ascending order, and 1 where it occurs again, else 0."""
    unique, counts = np.unique(keys, return_counts=True)
    return unique, (counts > 1).astype(np.uint8)


def recurs(keys: np.ndarray, repeated: np.ndarray) -> np.ndarray:
    """An answer: 1 for keys that several shards hold or that recur within one."""
    unique, place, counts = np.unique(keys, return_inverse=True, return_counts=True)
    again = counts > 1
    again[place[repeated > 0]] = True
    return again[place]
