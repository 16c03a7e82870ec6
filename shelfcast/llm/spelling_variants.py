"""Groups rare spellings with the frequent words they are one edit away from.

The words of a corpus form an acceptor: an automaton in which words with the same
rest share states.  Composed with a transducer that makes one edit, and with itself
again, it accepts the pairs of words that differ by one inserted, deleted or replaced
character.  Two such words share their first half or their last half, so
the composition splits into parts that begin in one state each, the one behind a
half word.  A part holds distinct words of two lengths with the same half, however
often they occur; parts are dealt over all tasks.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.sources.workspace import materialize

LEAST_LENGTH = 6
LEAST_COUNT = 5
#: How many times as frequent a word must be to count as the form of another.
FORM_RATIO = 5
# Latin letters, accented ones of the first 256 characters included.
RUN = re.compile("[A-Za-zÀ-ÿ]+")
COUNTED_WORDS = 500_000
PAIRS_PER_BATCH = 50_000


class Acceptor:
    """The smallest automaton that accepts given texts; state numbers grow towards the start."""

    def __init__(self, texts: list[str]) -> None:
        self.arcs: list[dict[str, int]] = []
        self.final: list[bool] = []
        self._known: dict[tuple, int] = {}
        self._common: dict[tuple[int, int], list[str]] = {}
        self._edits: dict[int, list[tuple[str, str]]] = {}
        before, open_states = "", [({}, [False])]
        for text in sorted(texts):
            shared = 0
            while shared < min(len(before), len(text)) and before[shared] == text[shared]:
                shared += 1
            self._close(open_states, before, shared)
            open_states += [({}, [False]) for _ in text[shared:]]
            open_states[-1][1][0] = True
            before = text
        self._close(open_states, before, 0)
        self.start = self._state(*open_states[0])

    def _close(self, open_states: list, text: str, down_to: int) -> None:
        while len(open_states) - 1 > down_to:
            state = self._state(*open_states.pop())
            open_states[-1][0][text[len(open_states) - 1]] = state

    def _state(self, arcs: dict[str, int], final: list[bool]) -> int:
        key = (final[0], *arcs.items())
        if key not in self._known:
            self._known[key] = len(self.arcs)
            self.arcs.append(arcs)
            self.final.append(final[0])
        return self._known[key]

    def _shared(self, a: int, b: int) -> list[str]:
        """The rests that lead from both states to an end."""
        key = (a, b) if a < b else (b, a)
        if key not in self._common:
            found, todo = [], [(a, b, "")]
            while todo:
                a, b, text = todo.pop()
                if self.final[a] and self.final[b]:
                    found.append(text)
                todo += [(to, self.arcs[b][c], text + c) for c, to in self.arcs[a].items() if c in self.arcs[b]]
            self._common[key] = found
        return self._common[key]

    def _edits_at(self, state: int) -> list[tuple[str, str]]:
        """Pairs of rests of ``state`` that one edit of the first character turns into each other."""
        if state not in self._edits:
            arcs, found = sorted(self.arcs[state].items()), []
            for i, (c, to) in enumerate(arcs):
                # In a run of equal characters, only the last counts as the one deleted.
                found += [(c + rest, rest) for rest in self._shared(to, state) if rest[:1] != c]
                found += [(c + rest, d + rest) for d, other in arcs[i + 1 :] for rest in self._shared(to, other)]
            self._edits[state] = found
        return self._edits[state]

    def one_edit_apart(self) -> Iterator[tuple[str, str]]:
        """Each pair of accepted texts that differ by one edit, once."""
        todo = [(self.start, "")]
        while todo:
            state, text = todo.pop()
            yield from ((text + a, text + b) for a, b in self._edits_at(state))
            todo += [(to, text + c) for c, to in self.arcs[state].items()]


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """word and its number of occurrences ``n`` in all texts; A-Z counts as a-z, null texts have no words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for value in batch.column(0):
                # Bytes lower-case A-Z only.
                counts.update(RUN.findall((value.as_py() or "").encode().lower().decode()))
                if len(counts) > COUNTED_WORDS:
                    yield pa.RecordBatch.from_pydict({"word": list(counts), "n": list(counts.values())})
                    counts.clear()
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    return docs.select(text).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def near_words(words: DataFrame) -> DataFrame:
    """Pairs (word, near, near_n) of ``words`` (word, n; each word once) that differ by one edit, in both directions.

    ``size`` is the length of the shorter word of a pair.  Words whose first halves are
    equal meet there; the others meet at the last half.
    """
    sizes = words.select("word", "n", F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("size")).where("size > 0")
    half = F.expr("size div 2")
    first = F.substring("word", F.lit(1), half)
    last = F.substring("word", F.length("word") - F.col("size") + half + 1, F.col("size") - half)
    ends = F.explode(F.array(F.struct(F.lit(True).alias("at_start"), first.alias("half")), F.struct(F.lit(False).alias("at_start"), last.alias("half"))))
    parts = sizes.select("size", ends.alias("end"), "word", "n").select("size", "end.at_start", "end.half", "word", "n")
    keys = ["size", "at_start", "half"]

    def pairs(rows: Iterator[tuple]) -> Iterator[tuple[str, str, int]]:
        for (size, at_start, half), group in groupby(rows, lambda r: r[:3]):
            counts = {r[3]: r[4] for r in group}
            if len(counts) < 2:
                continue
            rest = slice(len(half), None) if at_start else slice(None, -len(half))
            for a, b in Acceptor([w[rest] for w in counts]).one_edit_apart():
                a, b = (half + a, half + b) if at_start else (a + half, b + half)
                if min(len(a), len(b)) == size and (at_start or a[: size // 2] != b[: size // 2]):
                    yield a, b, counts[b]
                    yield b, a, counts[a]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        found = pairs(rows)
        while some := [p for _, p in zip(range(PAIRS_PER_BATCH), found)]:
            yield pa.RecordBatch.from_pydict(dict(zip(["word", "near", "near_n"], zip(*some))))

    return parts.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, "word string, near string, near_n long")


def group_spellings(docs: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT, ratio: int = FORM_RATIO) -> DataFrame:
    """The frequent words of ``docs`` (column text) and what they are spellings of.

    Words are runs of Latin letters with at least ``least_length`` characters and
    ``least_count`` occurrences.  The form of a word is its most frequent near word (of
    equal ones, the first in code-point order) if that occurs ``ratio`` times as often, else
    null.  Returns word, form, ``root`` (where following forms ends; the word itself without
    a form), n, ``n_near`` (how many near words there are) and ``form_n`` (the form's n or null).
    Null and empty texts have no words, repeated rows count each time, and other columns play no part.
    """
    words = materialize(count_words(docs).where((F.length("word") >= least_length) & (F.col("n") >= least_count)))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best")
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    frequent = -F.col("best.less") >= ratio * F.col("n")
    formed = materialize(
        words.join(near, "word", "left").select(
            "word",
            F.when(frequent, F.col("best.form")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
            F.when(frequent, -F.col("best.less")).alias("form_n"),
        )
    )
    # Each round doubles the length of the way followed; ways are short, as n grows by ``ratio`` with each step.
    roots = formed.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = materialize(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        roots = further.select("word", "root")
        if further.where("moved").isEmpty():
            break
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
