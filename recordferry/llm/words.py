"""Words of a text as 64-bit hashes, computed on whole Arrow buffers.

Spark lower-cases a text and reduces it to words that each end in one space
(``normal_words``). Python tasks then hash every word of a run of rows at
once with numpy, straight from the Arrow buffer, without making a Python
string per word.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

NOT_WORD = r"[^\p{L}\p{M}\p{N}]+"
SPACE = 32
_BASE = 0x9E3779B97F4A7C15 | 1
_BLOCK = 1 << 20


def normal_words(text: Column | str) -> Column:
    """Lower-case words of letters, marks and digits, each followed by one
    space; an empty string for NULL and for texts without a word."""
    text = F.col(text) if isinstance(text, str) else text
    spaced = F.regexp_replace(F.concat(F.lower(text), F.lit(" ")), NOT_WORD, " ")
    return F.coalesce(F.ltrim(spaced), F.lit(""))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@functools.cache
def constants(n: int, seed: int) -> np.ndarray:
    """``n`` fixed odd 64-bit multipliers."""
    steps = np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed << 20)
    return mix(steps * np.uint64(_BASE)) | np.uint64(1)


_BYTE_VALUES = constants(256, 1)
_POWERS = np.ones(1, dtype=np.uint64)
_INVERSES = np.ones(1, dtype=np.uint64)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    global _POWERS, _INVERSES
    if len(_POWERS) < n:
        size = max(n, _BLOCK + 1)
        for name, base in (("_POWERS", _BASE), ("_INVERSES", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            globals()[name] = np.multiply.accumulate(steps)
    return _POWERS, _INVERSES


def _hash_words(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the words of ``data``; ``ends`` are its space positions."""
    out = np.empty(len(ends), dtype=np.uint64)
    start, done = 0, 0
    while done < len(ends):
        # blocks end at a space, so temporaries stay small however long a text is
        upto = max(int(np.searchsorted(ends, start + _BLOCK)), done + 1)
        stop = int(ends[upto - 1]) + 1
        power, inverse = _powers(stop - start + 1)
        sums = np.zeros(stop - start + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[data[start:stop]] * power[:stop - start], out=sums[1:])
        last = ends[done:upto] - start
        first = np.empty_like(last)
        first[0] = 0
        first[1:] = last[:-1] + 1
        out[done:upto] = (sums[last] - sums[first]) * inverse[first]
        start, done = stop, upto
    return mix(out)


def byte_runs(texts: pa.Array, max_bytes: int = 1 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(first row, bytes, offsets)`` for runs of rows of a string
    column; row ``first + i`` owns the bytes ``offsets[i]:offsets[i + 1]``. A
    run holds about ``max_bytes``, or one longer row."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if len(texts) == 0:
        return
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(texts.buffers()[1], dtype=width)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(texts):
        upto = max(int(np.searchsorted(offsets, offsets[row] + max_bytes, side="right")) - 1, row + 1)
        yield row, data[offsets[row]:offsets[upto]], offsets[row:upto + 1] - offsets[row]
        row = upto


def word_runs(texts: pa.Array, max_bytes: int = 1 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(first row, word hashes, bounds)`` for runs of rows of a column
    made by ``normal_words``; row ``first + i`` owns the words
    ``bounds[i]:bounds[i + 1]``."""
    for row, data, offsets in byte_runs(texts, max_bytes):
        ends = np.flatnonzero(data == SPACE)
        yield row, _hash_words(data, ends), np.searchsorted(ends, offsets)


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` words; of the whole text if it is
    shorter, and none if it is empty."""
    width = min(width, len(words))
    if width == 0:
        return words
    out = np.zeros(len(words) - width + 1, dtype=np.uint64)
    for k, factor in enumerate(constants(width, 2)):
        out += words[k:k + len(out)] * factor
    return mix(out)
