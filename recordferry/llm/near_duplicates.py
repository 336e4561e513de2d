"""Near-duplicate documents by ProbMinHash, banding and verification.

A document is its set of five-word shingles, a repeated shingle weighing more
(1 + ln of its count). ProbMinHash gives every shingle a Poisson process of
arrivals, faster for heavier shingles; each arrival claims one register, the
earliest claim holds it, and a document stops once no further arrival can
change a register. Two documents then agree on a register with their
probability Jaccard similarity. Registers are cut into bands; documents that
share a band are candidates, verified on their texts by the Jaccard similarity
of their distinct shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordferry.llm.linking import linked_classes
from recordferry.llm.numbering import with_row_keys
from recordferry.llm.words import constants, mix, normal_words, shingles, word_runs
from recordferry.session import materialize

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 34, 7
REGISTERS = 256  # the last ones complete the packed signature only
_STEP = np.uint64(0x9E3779B97F4A7C15)
# Four bits of each register are kept for estimates; unrelated registers
# agree on them once in 16.
_NIBBLES = REGISTERS // 16


def prob_minhash(elements: np.ndarray, weights: np.ndarray, registers: int = REGISTERS) -> np.ndarray:
    """The element that holds each register after all arrivals that matter."""
    time = np.full(registers, np.inf)
    holder = np.zeros(registers, dtype=np.uint64)
    # enough arrivals per element to fill all registers at the first attempt
    block = int(np.ceil(registers * (np.log(registers) + 1) / max(weights.sum(), 1.0)))
    reached, number = np.zeros(len(elements)), 1
    while len(elements):
        steps = np.arange(number, number + block, dtype=np.uint64) * _STEP
        draws = mix(elements[:, None] + steps)
        gaps = -np.log(((draws >> np.uint64(12)).astype(np.float64) + 0.5) * 2.0 ** -52)
        gaps[:, 0] += reached
        arrivals = np.cumsum(gaps, axis=1)
        when = (arrivals / weights[:, None]).ravel()
        # the low 12 bits took no part in the gap
        where = ((draws & np.uint64(0xFFF)) % np.uint64(registers)).astype(np.int64).ravel()
        sooner = np.flatnonzero(when < time[where])
        sooner = sooner[np.argsort(-when[sooner], kind="stable")]  # the earliest is written last
        time[where[sooner]] = when[sooner]
        holder[where[sooner]] = elements[sooner // block]
        alive = arrivals[:, -1] / weights < time.max()
        elements, weights, reached = elements[alive], weights[alive], arrivals[alive, -1]
        number += block
    return holder


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text: its band keys and its packed signature."""
    band_factors = constants(ROWS, 5)
    places = (np.arange(16, dtype=np.uint64) * np.uint64(4))
    for batch in batches:
        ids, texts = batch.columns
        for first, words, bounds in word_runs(texts):
            rows, keys, packed = [], [], []
            for i in range(len(bounds) - 1):
                elements, counts = np.unique(shingles(words[bounds[i]:bounds[i + 1]], SHINGLE_WORDS), return_counts=True)
                if len(elements) == 0:
                    continue
                held = prob_minhash(elements, 1 + np.log(counts))
                bands = (held[:BANDS * ROWS].reshape(BANDS, ROWS) * band_factors).sum(axis=1, dtype=np.uint64)
                keys.append(mix(bands + np.arange(BANDS, dtype=np.uint64) * _STEP))
                nibbles = (mix(held) & np.uint64(15)).reshape(_NIBBLES, 16) << places
                packed.append(np.bitwise_or.reduce(nibbles, axis=1))
                rows.append(first + i)
            if rows:
                lists = [pa.ListArray.from_arrays(
                    pa.array(np.arange(len(rows) + 1, dtype=np.int32) * size),
                    pa.array(np.concatenate(part).view(np.int64)))
                    for part, size in ((keys, BANDS), (packed, _NIBBLES))]
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(rows)), *lists], names=["node", "bands", "signature"])


def _similar(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """Pairs whose texts share enough of their distinct shingles."""
    for batch in batches:
        sides = []
        for column in ("text_a", "text_b"):
            sides.append([shingles(words[bounds[i]:bounds[i + 1]], SHINGLE_WORDS)
                          for _, words, bounds in word_runs(batch.column(column)) for i in range(len(bounds) - 1)])
        keep = []
        for a, b in zip(*sides, strict=True):
            a, b = np.unique(a), np.unique(b)
            both = np.concatenate([a, b])
            both.sort()
            shared = int((both[1:] == both[:-1]).sum())
            keep.append(shared >= least * (len(both) - shared) - 1e-9)
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _verify(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """The pairs ``(a, b)`` that are similar, their texts joined in."""
    a = texts.select(F.col("node").alias("a"), F.col("words").alias("text_a"))
    b = texts.select(F.col("node").alias("b"), F.col("words").alias("text_b"))
    return pairs.join(a, "a").join(b, "b").select("a", "b", "text_a", "text_b").mapInArrow(
        lambda it: _similar(it, least), "a long, b long")


def _differing(a: str, b: str):
    """How many registers of two packed signatures differ, by their nibbles."""
    def one(k: int):
        x = F.col(f"{a}.s{k}").bitwiseXOR(F.col(f"{b}.s{k}"))
        low = reduce(lambda p, shift: p.bitwiseOR(F.shiftrightunsigned(x, shift)), (1, 2, 3), x)
        return F.bit_count(low.bitwiseAND(F.lit(0x1111111111111111)))
    return reduce(lambda p, q: p + q, (one(k) for k in range(_NIBBLES)))


def _row_classes(docs: DataFrame, doc_id: str, text: str, similarity: float) -> DataFrame:
    """``(row, id, class_id, copies, kept)`` of every row of ``docs``, which
    has row keys; ``kept`` is the key of the row that stands for the class."""
    rows = docs.select(F.col("_row").alias("row"), F.col(doc_id).cast("long").alias("id"), normal_words(text).alias("words"))
    # equal texts are one node, named by their smallest row key; the key's two
    # hashes make a false match of different texts practically impossible
    keyed = rows.select("row", "id", F.when(F.col("words") != "", F.struct(
        F.xxhash64("words").alias("h1"), F.xxhash64(F.lit(1), "words").alias("h2"))).alias("key"))
    members = materialize(keyed, "members")
    nodes = members.where("key IS NOT NULL").groupBy("key").agg(F.min("row").alias("node"))
    texts = rows.select(F.col("row").alias("node"), "words")
    sketches = materialize(texts.join(nodes.select("node"), "node", "left_semi").select("node", "words")
                           .mapInArrow(_sketches, "node long, bands array<long>, signature array<long>"), "sketches")

    # at the wanted similarity this share of the nibbles differs; 3.5 standard
    # deviations above it nearly no similar pair is left
    share = (1 - similarity) * 15 / 16
    most = REGISTERS * share + 3.5 * (REGISTERS * share * (1 - share)) ** 0.5
    packed = sketches.select("node", F.col("bands").alias("groups"),
                             *(F.col("signature")[k].alias(f"s{k}") for k in range(_NIBBLES)))
    final = linked_classes(packed, lambda pairs: _verify(pairs, texts, similarity), _differing("a", "b") <= most)

    named = nodes.join(final, "node", "left").select("key", F.coalesce("component", "node").alias("class"))
    # the smallest id stands for its class, rows without an id come last
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "row"))
    classes = (members.join(named, "key").groupBy("class").agg(F.count(F.lit(1)).alias("copies"), first.alias("first"))
               .select("class", "copies", F.col("first.id").alias("class_id"), F.col("first.row").alias("kept")))
    alone = F.col("copies").isNull()
    return (members.join(named.join(classes, "class"), "key", "left")
            .select("row", "id", F.when(alone, F.col("id")).otherwise(F.col("class_id")).alias("class_id"),
                    F.coalesce("copies", F.lit(1)).alias("copies"), F.coalesce("kept", "row").alias("kept")))


def duplicate_classes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                      similarity: float = SIMILARITY) -> DataFrame:
    """``(doc_id, class_id, copies)``: one row per document, its class named
    by the smallest id in it, with the number of documents in the class.

    Texts with the same words are copies of each other. NULL texts and texts
    without a word are alone in their class. ``doc_id`` is a long that may
    repeat or be NULL; a class without any id has none as its name.
    """
    return (_row_classes(with_row_keys(docs.select(doc_id, text)), doc_id, text, similarity)
            .select(F.col("id").alias(doc_id), "class_id", "copies"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each class, unchanged: the one with the smallest id."""
    keyed = with_row_keys(docs)
    others = _row_classes(keyed, "doc_id", "text", SIMILARITY).where("row != kept").select(F.col("row").alias("_row"))
    return keyed.join(others, "_row", "left_anti").select(docs.columns)


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return duplicate_classes(spark.read.parquet(f"{sf_dir}/documents.parquet"))
