"""Byte-pair encoding by a deterministic automaton over tokens.

The automaton accepts exactly the token sequences that the merges lead to.  It
starts with one state, where any symbol may follow any other.  Each merge of
``left`` and ``right`` then adds a gadget: the state behind ``left`` loses its
arc for ``right``, and an arc for the merged token takes the place of the two.
That token leads where ``right`` led and may stand where ``left`` may.  Tokens
that behave alike share a state (as left neighbours) or a column of the
transition table (as right ones), so the table stays at some 20 MB for 49,000
tokens whatever the texts are; it is compiled once and broadcast.

Any text has one accepted path, which a walk through the table finds.
"""

from __future__ import annotations

import json
import os
import re
import struct
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.text import WHITESPACE

# Bounds of what a Python worker keeps: about 60 MB.
CACHED_CHUNKS = 250_000
# Rows whose tokens and texts a worker holds before it passes them on.
ROWS_AT_ONCE = 500
CACHED_LENGTH = 40
CHUNK = re.compile(f"[^{WHITESPACE}]+")


class _Classes:
    """Tokens that behave alike share a class, until one of them begins to differ."""

    def __init__(self, tokens: Sequence[str]) -> None:
        self.of = dict.fromkeys(tokens, 0)
        self.sizes = [len(self.of)]

    def join(self, token: str, like: str) -> None:
        self.of[token] = self.of[like]
        self.sizes[self.of[like]] += 1

    def part(self, token: str) -> tuple[int, int]:
        """Give ``token`` a class of its own; returns its old and its new class."""
        old = self.of[token]
        if self.sizes[old] > 1:
            self.sizes[old] -= 1
            self.of[token] = len(self.sizes)
            self.sizes.append(1)
        return old, self.of[token]


@dataclass(frozen=True)
class TokenAutomaton:
    """Transition table of the accepted token sequences.

    ``arcs`` maps a token's text to (id, state behind it, column); ``table`` holds
    one bit per state and column, set where the arc exists, in rows of ``width`` bytes.
    """

    arcs: dict[str, tuple[int, int, int]]
    table: bytes
    width: int
    suffix: str
    longest: int

    def path(self, word: str) -> list[int]:
        """Ids of the tokens of one pre-split word, given as the vocabulary's symbols.

        Follows the longest arc first.  A place from which the end is out of reach is
        left for good: each start of a word has one accepted path only.
        """
        arcs, table, width, end = self.arcs, self.table, self.width, len(word)
        at, row, tokens, back, closed = 0, -1, [], [], set()
        stop = min(end, self.longest)
        while at < end:
            while stop > at:
                arc = arcs.get(word[at:stop] if stop < end else word[at:] + self.suffix)
                if arc and (row < 0 or table[row + (arc[2] >> 3)] >> (arc[2] & 7) & 1) and stop not in closed:
                    break
                stop -= 1
            else:
                if not back:
                    raise ValueError(f"the vocabulary lacks a symbol of {word!r}")
                closed.add(at)
                stop, (at, row) = at - 1, back.pop()
                tokens.pop()
                continue
            back.append((at, row))
            tokens.append(arc[0])
            at, row, stop = stop, arc[1] * width, min(end, stop + self.longest)
        return tokens


def compile_merges(vocabulary: dict[str, int], merges: Sequence[tuple[str, str]], suffix: str) -> TokenAutomaton:
    """The automaton of ``merges``, which are in order of priority.

    ``suffix`` marks symbols and tokens that end a word.  A merge that no text can
    reach, as earlier ones take its parts away, adds no arc.
    """
    made = {left + right for left, right in merges}
    if len(made) < len(merges):
        raise ValueError("two merges make the same token")
    symbols = [t for t in vocabulary if t not in made]
    states, columns = _Classes(symbols), _Classes(symbols)
    gadgets = []
    for left, right in merges:
        states.join(left + right, right)
        gadgets.append((*states.part(left), *columns.part(right)))
        columns.join(left + right, left)
    table = np.zeros((len(states.sizes), len(columns.sizes)), bool)
    table[0, 0] = True
    unreachable = set()
    for (left, right), (state, own_state, column, own_column) in zip(merges, gadgets):
        if own_state != state:
            table[own_state] = table[state]
        if own_column != column:
            table[:, own_column] = table[:, column]
        if left in unreachable or right in unreachable or not table[own_state, own_column]:
            unreachable.add(left + right)
        table[own_state, own_column] = False
    packed = np.packbits(table, axis=1, bitorder="little")
    arcs = {t: (i, states.of[t], columns.of[t]) for t, i in vocabulary.items() if t in states.of and t not in unreachable}
    longest = max(len(t.removesuffix(suffix)) for t in arcs)
    return TokenAutomaton(arcs, packed.tobytes(), packed.shape[1], suffix, longest)


def _byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the others follow from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = (b for b in range(256) if b not in plain)
    table = {b: chr(b) for b in plain} | {b: chr(0x100 + i) for i, b in enumerate(others)}
    return [table[b] for b in range(256)]


@dataclass(frozen=True)
class Tokenizer:
    """An automaton with the rules that split texts into words before it."""

    automaton: TokenAutomaton
    word_pattern: str
    specials: dict[str, int]
    labels: dict[int, str]


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> Tokenizer:
    """Compile a ``tokenizers`` file whose BPE model has word ends and drops white space.

    Other kinds of files raise ValueError, as their texts would be split by other rules.
    """
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    model, split, level = spec["model"], *(spec["pre_tokenizer"].get("pretokenizers") or [{}, {}])
    normal = [n["type"] for n in (spec["normalizer"] or {}).get("normalizers", [])]
    if not (
        (model["type"], normal, spec["decoder"]) == ("BPE", ["NFC", "Replace", "Lowercase"], None)
        and model["end_of_word_suffix"]
        and (split.get("type"), split.get("behavior"), split.get("invert")) == ("Split", "Removed", True)
        and (level.get("type"), level.get("add_prefix_space")) == ("ByteLevel", False)
    ):
        raise ValueError(f"{path} is not a lower-case BPE vocabulary with word ends")
    merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
    specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
    labels = {i: t for t, i in (model["vocab"] | specials).items()}
    automaton = compile_merges({t: i for t, i in model["vocab"].items() if t not in specials}, merges, model["end_of_word_suffix"])
    return Tokenizer(automaton, split["pattern"]["Regex"], specials, labels)


class _Encoder(dict):
    """Token ids (little-endian unsigned 32-bit integers) of runs without white space.

    Frequent runs are found again without a walk; a Python worker keeps them from one task to the next.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__()
        self.automaton = tokenizer.automaton
        self.words = regex.compile(tokenizer.word_pattern)
        self.symbols = _byte_symbols()
        self.specials = {t: i.to_bytes(4, "little") for t, i in tokenizer.specials.items()}
        self.split = re.compile("(" + "|".join(map(re.escape, self.specials)) + ")") if self.specials else None

    def __missing__(self, chunk: str) -> bytes:
        # One character at a time: a final sigma is lower-cased like any other.
        text = chunk.lower() if chunk.isascii() else "".join(map(str.lower, unicodedata.normalize("NFC", chunk)))
        # Visible ASCII characters are their own symbols, and letters alone are one word.
        plain = text.isascii() and text.isprintable()
        ids: list[int] = []
        for word in [text] if plain and text.isalpha() else self.words.findall(text):
            ids += self.automaton.path(word if plain else "".join([self.symbols[b] for b in word.encode()]))
        packed = struct.pack(f"<{len(ids)}I", *ids)
        # What is frequent comes early, so a full store is left as it is.
        if len(chunk) <= CACHED_LENGTH and len(self) < CACHED_CHUNKS:
            self[chunk] = packed
        return packed

    def encode(self, text: str) -> bytes:
        parts = self.split.split(text) if self.split and any(s in text for s in self.specials) else [text]
        return b"".join(
            self.specials[p] if i % 2 else b"".join([self[c] for c in CHUNK.findall(p)]) for i, p in enumerate(parts)
        )


@lru_cache(maxsize=1)
def _encoder(shared: Broadcast) -> _Encoder:
    return _Encoder(shared.value)


def _decode(ids: bytes, labels: list[str]) -> str:
    return " ".join([labels[i] for i in np.frombuffer(ids, "<u4").tolist()])


def _labels(tokenizer: Tokenizer) -> list[str]:
    return [tokenizer.labels.get(i, "") for i in range(max(tokenizer.labels) + 1)]


def encode_texts(docs: DataFrame, tokenizer_path: str, text: str = "text", decoded: bool = False) -> DataFrame:
    """doc_id and ``token_ids`` of every row: its whole text as little-endian unsigned 32-bit integers.

    ``decoded`` adds the text that :func:`decode_tokens` gives, in the same pass.

    Null and empty texts have no tokens; rows that repeat an id or a text each
    give their own row, and other columns play no part.  The names of special
    tokens in a text become these tokens.  The tokenizer file is read where this
    function is called; tasks get the compiled automaton.
    """
    shared = docs.sparkSession.sparkContext.broadcast(load_tokenizer(tokenizer_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared)
        labels = _labels(shared.value)
        for batch in (whole.slice(at, ROWS_AT_ONCE) for whole in batches for at in range(0, len(whole), ROWS_AT_ONCE)):
            ids = [encoder.encode(t.as_py() or "") for t in batch.column(1)]
            columns = {"doc_id": batch.column(0), "token_ids": pa.array(ids, pa.binary())}
            if decoded:
                columns["decoded"] = pa.array([_decode(i, labels) for i in ids], pa.string())
            yield pa.RecordBatch.from_pydict(columns)

    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, token_ids binary" + ", decoded string" * decoded
    return docs.select("doc_id", text).mapInArrow(run, schema)


def decode_tokens(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """``encoded`` (doc_id, token_ids) with ``decoded``: the labels of the tokens' arcs, one space between them.

    Labels keep their word ends, and special tokens appear by name.  Null token_ids give an empty text.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(_labels(load_tokenizer(tokenizer_path)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [_decode(t.as_py() or b"", shared.value) for t in batch.column("token_ids")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "token_ids", "decoded"])

    columns = encoded.select("doc_id", "token_ids")
    return columns.mapInArrow(run, f"doc_id {dict(encoded.dtypes)['doc_id']}, token_ids binary, decoded string")


def encoded_documents(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Token counts of all documents, with digests of their token ids and of the texts decoded from these.

    The vocabulary defaults to ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    decoded = encode_texts(spark.read.parquet(f"{tables_dir}/documents.parquet"), path, decoded=True)
    return decoded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
