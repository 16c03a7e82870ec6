"""Words and hashes of many texts at once, as numpy arrays.

All functions take the UTF-8 bytes of several texts laid end to end and the
offsets at which each text begins, so a task handles megabytes of text without
a Python loop over words.  Hashes are polynomial in random byte values modulo
2^64 with a final mix; they are the same on every machine.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15  # odd, so that its powers have inverses modulo 2^64
WORD_BASE = np.uint64(0xD6E8FEB86659FD93)
SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
PIECE_BYTES = 1 << 20

_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit value over all its bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
#: As BYTE_VALUES, with A-Z hashed as a-z.
FOLDED_VALUES = BYTE_VALUES.copy()
FOLDED_VALUES[65:91] = BYTE_VALUES[97:123]


def buffers(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and len(texts) + 1 offsets. Null texts are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[at[0] : at[-1]], at - at[0]


def pieces(data: np.ndarray, offsets: np.ndarray, limit: int = PIECE_BYTES):
    """Runs of whole texts of about ``limit`` bytes (a longer text comes alone): first text, bytes, offsets."""
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = SPACES):
    """Start and end byte of every word, and for each text the number of its first word (one more at the end)."""
    inside = ~separators[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    filled = offsets[:-1] < offsets[1:]
    begins, finals = offsets[:-1][filled], offsets[1:][filled] - 1
    first[begins], last[finals] = inside[begins], inside[finals]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def powers(n: int, base: int = BASE) -> np.ndarray:
    """base^0 .. base^(n-1) modulo 2^64."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        size = max(n, PIECE_BYTES + 1)
        have = np.full(size, base, np.uint64)
        have[0] = 1
        np.multiply.accumulate(have, out=have)
        if size <= 4 * PIECE_BYTES:
            _powers[base] = have
    return have[:n]


def running_sums(values: np.ndarray, base: int = BASE) -> np.ndarray:
    """Sums from which :func:`span_hashes` reads the hash of any span of ``values``."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(len(values), base), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = BASE) -> np.ndarray:
    inverse = powers(len(sums), pow(base, -1, 1 << 64))
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    return span_hashes(running_sums(values[data]), starts, ends)


def gram_hashes(words: np.ndarray, word_offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every run of ``size`` words within one text, and the number of each run's first word."""
    count = len(words) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(count, np.uint64)
    for k in range(size):
        total = total * WORD_BASE + words[k : k + count]
    ends = np.repeat(word_offsets[1:], np.diff(word_offsets))[:count]
    at = np.flatnonzero(np.arange(size, size + count) <= ends)
    return mix(total[at]), at


def covered(starts: np.ndarray, size: int, length: int) -> np.ndarray:
    """True for each of ``length`` places that lies in a run of ``size`` places from one of ``starts``."""
    steps = np.zeros(length + 1, np.int32)
    np.add.at(steps, starts, 1)
    np.add.at(steps, np.minimum(starts + size, length), -1)
    return np.cumsum(steps[:-1]) > 0
