"""License scans by template matching.

A license wording is written as a template: plain words are mandatory,
``[[ ... ]]`` is a region that may be missing, and ``{{n}}`` stands for up to n
words of any kind, such as a name or a year.  Templates are compiled into
automata over words; a text carries the license where an automaton accepts,
that is, where the mandatory wording stands exactly.

The full license texts are templates in the folder ``license_texts``.  Besides,
there are the notices and short statements that put a work under a license by
its name and version.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from importlib.resources import files

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Names that count wherever their words stand in a row.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

_GPL_GRANT = (
    "free software you can redistribute it and/or modify it under the terms of the GNU General Public License "
    "as published by the Free Software Foundation [[either]] version %s [[of the License]] [[or at your option any later version]] "
    "[[{{6}} distributed in the hope that it will be useful but WITHOUT ANY WARRANTY without even the implied warranty of "
    "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE See the GNU General Public License for more details]]"
)

#: Notices and statements by SPDX-style label; each template begins with a mandatory word.
NOTICES = {
    "apache-2.0": [
        "licensed under the apache license [[,]] version 2.0",
        "Licensed under the Apache License, Version 2.0 (the License) you may not use {{4}} except in compliance with the License "
        "You may obtain a copy of the License at {{1}} www.apache.org/licenses/LICENSE-2.0 [[{{1}}]] "
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
        "AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. "
        "See the License for the specific language governing permissions and limitations under the License",
    ],
    "cc-by-4.0": [
        "licensed under [[a]] [[the]] cc by 4.0",
        "licensed under [[a]] [[the]] creative commons attribution 4.0 [[international]] [[license]]",
    ],
    "cc-by-nc-4.0": [
        "licensed under [[a]] [[the]] cc by-nc 4.0",
        "licensed under [[a]] [[the]] creative commons attribution noncommercial 4.0 [[international]] [[license]]",
        "licensed under [[a]] [[the]] creative commons attribution non-commercial 4.0 [[international]] [[license]]",
    ],
    "gpl-2.0": ["licensed under the [[terms of the]] gnu general public license version 2", _GPL_GRANT % 2],
    "gpl-3.0": ["licensed under the [[terms of the]] gnu general public license version 3", _GPL_GRANT % 3],
    "mit-notice": ["released under the [[{{2}}]] mit license", "licensed under the [[{{2}}]] mit license"],
}


def _full_texts() -> dict[str, str]:
    """The templates of whole license texts by label."""
    return {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in files(__package__).joinpath("license_texts").iterdir() if f.name.endswith(".txt")}


FULL_TEXTS = _full_texts()
TEMPLATES = {x: NOTICES.get(x, []) + [t for label, t in FULL_TEXTS.items() if label == x] for x in sorted({*NOTICES, *FULL_TEXTS})}

#: Everything in ASCII but letters and digits separates words; A-Z becomes a-z.
_FOLD = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())


def _words(text: str) -> list[bytes]:
    return text.encode().translate(_FOLD).split()


class Automaton:
    """Accepts word sequences that fit a template."""

    def __init__(self, template: str):
        self.steps: list[tuple[bytes | None, int]] = []  # of each state: the word it takes (None: any), and the next state
        self.skips: dict[int, list[int]] = {}  # states that may be entered without a word
        opened: list[int] = []
        for part in re.findall(r"\[\[|\]\]|\{\{\d+\}\}|(?:(?!\[\[|\]\]|\{\{).)+", template):
            if part == "[[":
                opened.append(len(self.steps))
            elif part == "]]":
                self.skips.setdefault(opened.pop(), []).append(len(self.steps))
            elif part.startswith("{{"):
                end = len(self.steps) + int(part[2:-2])
                while len(self.steps) < end:
                    self.skips.setdefault(len(self.steps), []).append(end)
                    self.steps.append((None, len(self.steps) + 1))
            else:
                for word in _words(part):
                    self.steps.append((word, len(self.steps) + 1))
        markup = re.search(r"\[\[|\{\{", template)
        self.start = b" ".join(_words(template[: markup.start()] if markup else template))
        if not self.start:
            raise ValueError(f"a template must begin with a mandatory word: {template}")

    def _reach(self, states: set[int]) -> set[int]:
        todo = list(states)
        while todo:
            for state in self.skips.get(todo.pop(), ()):
                if state not in states:
                    states.add(state)
                    todo.append(state)
        return states

    def match(self, words: list[bytes], at: int) -> int:
        """The length of the longest accepted run of words from ``at`` on; 0 for none."""
        states, length = self._reach({0}), 0
        for k in range(at, len(words)):
            states = self._reach({to for s in states if s < len(self.steps) for word, to in [self.steps[s]] if word in (None, words[k])})
            if not states:
                break
            if len(self.steps) in states:
                length = k - at + 1
        return length


def places(line: bytes, phrase: bytes) -> Iterator[int]:
    """Numbers of the words at which ``phrase`` stands in ``line``, whose words have one space on either side."""
    phrase, number, before = b" " + phrase + b" ", 0, 0
    at = line.find(phrase)
    while at >= 0:
        number, before = number + line.count(b" ", before, at), at
        yield number
        at = line.find(phrase, at + 1)


def scan_licenses(docs: DataFrame, templates: Mapping[str, list[str]] = TEMPLATES, phrases: Mapping[str, str] = PHRASES) -> DataFrame:
    """What licenses the texts of ``docs`` (doc_id, text) name or carry.

    Words are runs of ASCII letters and digits and of all other characters beyond
    ASCII; A-Z counts as a-z.  Returns for each row doc_id, n_words, and ``found``,
    an array of (label, by_template, first_word, n_words) in order of place: one for
    each place of a phrase and each accepted template, without those that lie within
    a longer one of their label.  Null text has no words.
    """
    automata = {label: [Automaton(t) for t in texts] for label, texts in templates.items()}
    names = [(label, b" ".join(_words(phrase))) for phrase, label in phrases.items()]
    found_type = pa.list_(
        pa.struct([("label", pa.string()), ("by_template", pa.bool_()), ("first_word", pa.int64()), ("n_words", pa.int64())])
    )

    def scan(text: str | None) -> tuple[int, list[dict]]:
        words = _words(text or "")
        line = b" " + b" ".join(words) + b" "
        found = [(at, label, False, phrase.count(b" ") + 1) for label, phrase in names for at in places(line, phrase)]
        for label, accepting in automata.items():
            end = 0
            for at, less in sorted((at, -a.match(words, at)) for a in accepting for at in places(line, a.start)):
                if less and at - less > end:
                    end = at - less
                    found.append((at, label, True, -less))
        keys = ("first_word", "label", "by_template", "n_words")
        return len(words), [dict(zip(keys, x)) for x in sorted(found)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [scan(x.as_py()) for x in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([n for n, _ in rows], pa.int64()), pa.array([f for _, f in rows], found_type)],
                ["doc_id", "n_words", "found"],
            )

    kind = dict(docs.dtypes)["doc_id"]
    found = "array<struct<label:string,by_template:boolean,first_word:long,n_words:long>>"
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_words long, found {found}")


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licenses of every document; the score is the share of its words in license wording, at most 1."""
    scanned = scan_licenses(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    named = F.filter("found", lambda x: ~x["by_template"])
    starts = F.transform(named, lambda x: x["first_word"])
    labels = lambda found: F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda x: x["label"]))), ",")
    worded = F.aggregate("found", F.lit(0).cast("long"), lambda total, x: total + x["n_words"])
    return scanned.select(
        "doc_id",
        "n_words",
        F.size(named).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(named).alias("base_labels"),
        labels(F.col("found")).alias("labels"),
        F.least(F.lit(1.0), worded / F.greatest("n_words", F.lit(1))).alias("score"),
    )
