"""Pack tokenised documents into fixed windows with the least slack.

A document's ids are cut into full windows and one rest. Rests are packed by
minimum bin slack: the longest rest left opens a window, and a subset-sum over
the multiset of remaining lengths, kept as the bits of one number, finds the
rests that fill it closest to capacity. A combination found is used for as
many windows as the counts allow.

Only the number of rests of each length reaches the driver, at most one row
per token of a window, however many documents there are. Each rest finds its
window from its length and its place among the rests of that length.
"""

from __future__ import annotations

import functools
import os
import struct
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from recordferry.llm.numbering import number_within
from recordferry.session import materialize

WINDOW = 4096
END_OF_DOCUMENT = 2
REMEMBERED_WORDS = 300_000  # about 60 MB, which a Python worker keeps for later tasks
# str.split() parts words at these characters, the tokenizer does not
_NOT_SPACES = "\x1c\x1d\x1e\x1f"


class _Remembered(dict):
    """Values by key; ``make`` gives those that are missing."""

    def __init__(self, make: Callable[[str], bytes]):
        super().__init__()
        self.make = make

    def __missing__(self, key: str) -> bytes:
        found = self[key] = self.make(key)
        return found


class WordEncoder:
    """Ids of whole texts from a tokenizer that never joins words across white
    space: every distinct word is encoded once and remembered."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.known = _Remembered(self._word)

    def _encode(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def _word(self, word: str) -> bytes:
        # letters and the mark after them are separate tokens, unless lowering
        # leaves a combining dot before the mark
        if len(word) > 1 and word[-1] in ",.;:!?" and word[:-1].isalpha() and "İ" not in word:
            return self._letters(word[:-1]) + self._letters(word[-1])
        return self._letters(word)

    def _letters(self, word: str) -> bytes:
        # two capitals change by context or into two letters when lowered
        low = word if "Σ" in word or "İ" in word or not word.isalpha() else word.lower()
        found = self.known.get(low)
        if found is None:
            found = self.known[low] = self._encode(low)
        return found

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian 32-bit numbers."""
        if any(mark in text for mark in _NOT_SPACES):
            return self._encode(text)
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        return b"".join(map(self.known.__getitem__, text.split()))


@functools.cache
def _encoder(definition: str) -> WordEncoder:
    """One encoder per Python worker, so tasks share the words they know."""
    return WordEncoder(definition)


def _pieces(batches: Iterator[pa.RecordBatch], definition, window: int, end: int) -> Iterator[pa.RecordBatch]:
    """Cut the ids of each document into full windows and a rest."""
    encoder = _encoder(definition.value)
    last = end.to_bytes(4, "little")
    for batch in batches:
        rows, starts, lengths, sums, totals = [], [], [], [], []
        for row, text in enumerate(batch.column(1)):
            ids = encoder.encode(text.as_py() or "") + last
            for start in range(0, len(ids), 4 * window):
                piece = ids[start:start + 4 * window]
                rows.append(row)
                starts.append(start // 4)
                lengths.append(len(piece) // 4)
                sums.append(zlib.crc32(piece))
                totals.append(len(ids) // 4)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(rows, pa.int64())), *(pa.array(x, pa.int64()) for x in (starts, lengths, sums, totals))],
            names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """The multiset of lengths, within ``counts``, whose sum comes closest to
    ``room`` without exceeding it."""
    mask, sums, steps = (1 << (room + 1)) - 1, 1, []
    for length in sorted((x for x in counts if x <= room), reverse=True):
        left, copies = min(counts[length], room // length), 1
        while left:
            copies = min(copies, left)
            steps.append((sums, length, copies))
            sums |= (sums << (length * copies)) & mask
            left -= copies
            copies *= 2
        if sums >> room:
            break
    at, taken = sums.bit_length() - 1, {}
    for before, length, copies in reversed(steps):
        if not before >> at & 1:
            taken[length] = taken.get(length, 0) + copies
            at -= length * copies
    return taken


def plan_windows(counts: dict[int, int], window: int) -> list[tuple[int, int, int, int, int, int]]:
    """Rows ``(length, from, until, copies, offset, sequence)``: the pieces of
    a length numbered from ``from`` to before ``until`` go ``copies`` to each
    window from ``sequence`` on, the first at ``offset``."""
    left, used, rows, sequence = dict(counts), dict.fromkeys(counts, 0), [], 0
    while left:
        longest = max(left)
        rest = {**left, longest: left[longest] - 1}
        chosen = fullest({k: n for k, n in rest.items() if n}, window - longest)
        chosen[longest] = chosen.get(longest, 0) + 1
        times = min(left[length] // copies for length, copies in chosen.items())
        offset = 0
        for length, copies in sorted(chosen.items(), reverse=True):
            rows.append((length, used[length], used[length] + copies * times, copies, offset, sequence))
            used[length] += copies * times
            left[length] -= copies * times
            offset += length * copies
            if not left[length]:
                del left[length]
        sequence += times
    return rows


def pack(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text",
         window: int = WINDOW, end: int = END_OF_DOCUMENT) -> DataFrame:
    """``(doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset)``
    for every piece of every document; ``tokenizer`` is the path of a
    tokenizer definition. A NULL or empty text is its end mark alone."""
    spark = docs.sparkSession
    with open(tokenizer, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    kind = docs.schema[doc_id].dataType.simpleString()
    pieces = materialize(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        lambda it: _pieces(it, definition, window, end),
        f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long"), "pieces")
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    plan = spark.createDataFrame(plan_windows(counts, window),
                                 "planned long, from long, until long, copies long, first_offset long, first_sequence long")
    numbered = number_within(pieces, "length", ["doc_id", "start", "ids_crc32", "doc_tokens"], "number", buckets=64)
    nth = F.col("number") - F.col("from")
    return (numbered.join(F.broadcast(plan), (F.col("length") == F.col("planned")) & (F.col("number") >= F.col("from"))
                          & (F.col("number") < F.col("until")))
            .select(F.col("doc_id").alias(doc_id), "start", "length", "ids_crc32", "doc_tokens",
                    (F.col("first_sequence") + F.floor(nth / F.col("copies"))).alias("sequence_id"),
                    (F.col("first_offset") + nth % F.col("copies") * F.col("length")).alias("offset")))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into windows of 4096 tokens."""
    return pack(spark.read.parquet(f"{sf_dir}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
