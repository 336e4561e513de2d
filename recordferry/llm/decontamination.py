"""Find benchmark items quoted in training documents, words replaced or not.

Spaced seeds: a mask covers eight neighbouring words and ignores three of them,
so a hit survives a replaced word that plain word runs would not. The masked
hashes of the benchmark and of every document are joined, and each hit is
verified on the words around it: the document is contaminated when some
stretch of ``window`` words holding the hit (the whole item if it is shorter)
agrees with the item in at least ``min_equal`` of its words, position by
position. Items shorter than a mask must be quoted whole, word for word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordferry.llm.numbering import with_row_keys
from recordferry.llm.words import constants, mix, normal_words, shingles, word_runs
from recordferry.session import materialize

# Five of eight words count. Whichever fifth of the words of a stretch is
# replaced, some mask fits in somewhere without a replaced word.
MASKS = ("11001011", "10111001", "00011111", "01110110")
SPAN = 8
# The filter of benchmark hashes has 2**FILTER_BITS bits (8 MB), whatever the
# size of the benchmark; a full filter only lets more windows into the join.
FILTER_BITS = 26


def _seeds(words: np.ndarray) -> list[np.ndarray]:
    """Per mask, the hash of the masked words from every position."""
    out = []
    for number, mask in enumerate(MASKS):
        total = np.full(max(len(words) - SPAN + 1, 0), number + 1, dtype=np.uint64)
        for k, factor in enumerate(constants(SPAN, 3)):
            if mask[k] == "1" and len(total):
                total += words[k:k + len(total)] * factor
        out.append(mix(total))
    return out


def _windows(batches: Iterator[pa.RecordBatch], window: int, pad: int, min_words: int,
             filter_words) -> Iterator[pa.RecordBatch]:
    """Masked hashes with the words around them, one row per mask and
    position that passes the filter."""
    reach = window - SPAN
    around = np.arange(-reach, SPAN + reach)
    for batch in batches:
        ids, texts = batch.columns
        for first, words, bounds in word_runs(texts):
            lengths = np.diff(bounds)
            owner = np.repeat(np.arange(len(lengths)), lengths)
            fits = np.arange(len(words)) + SPAN <= bounds[1:][owner]
            fits &= lengths[owner] >= min_words
            short = (words % np.uint64(0xFFFFFFFD)).astype(np.uint32) + np.uint32(2)
            for seeds in _seeds(words):
                keep = fits[:len(seeds)]
                if filter_words is not None:
                    slot = seeds & np.uint64((1 << FILTER_BITS) - 1)
                    bits = filter_words.value[(slot >> np.uint64(6)).astype(np.int64)]
                    keep = keep & ((bits >> (slot & np.uint64(63))) & np.uint64(1)).astype(bool)
                hits = np.flatnonzero(keep)
                for part in np.array_split(hits, len(hits) // 50_000 + 1):
                    if len(part) == 0:
                        continue
                    row = owner[part]
                    at = part[:, None] + around
                    inside = (at >= bounds[row][:, None]) & (at < bounds[row + 1][:, None])
                    context = np.where(inside, short[np.clip(at, 0, len(short) - 1)], np.uint32(pad))
                    size = 4 * len(around)
                    offsets = np.arange(len(part) + 1, dtype=np.int32) * size
                    yield pa.RecordBatch.from_arrays([
                        ids.take(pa.array(first + row)),
                        pa.array(seeds[part].view(np.int64)),
                        pa.array(part - bounds[row]),
                        pa.array(lengths[row]),
                        pa.Array.from_buffers(pa.binary(), len(part), [
                            None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(context))]),
                    ], names=["id", "seed", "position", "words", "around"])


def _whole_runs(batches: Iterator[pa.RecordBatch], widths: list[int], filter_words) -> Iterator[pa.RecordBatch]:
    """Hashes of all runs of so many words that pass the filter; without a
    filter, of the texts that have just so many words."""
    for batch in batches:
        ids, texts = batch.columns
        for first, words, bounds in word_runs(texts):
            lengths = np.diff(bounds)
            owner = np.repeat(np.arange(len(lengths)), lengths)
            for width in widths:
                if len(words) < width:
                    continue
                runs = mix(shingles(words, width) + np.uint64(width))
                start = np.arange(len(runs))
                row = owner[:len(runs)]
                keep = start + width <= bounds[1:][row]
                if filter_words is None:
                    keep &= lengths[row] == width
                else:
                    slot = runs & np.uint64((1 << FILTER_BITS) - 1)
                    bits = filter_words.value[(slot >> np.uint64(6)).astype(np.int64)]
                    keep &= ((bits >> (slot & np.uint64(63))) & np.uint64(1)).astype(bool)
                hits = np.flatnonzero(keep)
                yield pa.RecordBatch.from_arrays([
                    ids.take(pa.array(first + row[hits])), pa.array(runs[hits].view(np.int64)),
                    pa.array(hits - bounds[row[hits]]), pa.array(np.full(len(hits), width, dtype=np.int64)),
                ], names=["id", "seed", "start", "words"])


def _whole_quotes(docs: DataFrame, items: DataFrame) -> DataFrame | None:
    """Quotes of the items that no mask fits into; None if there are none.
    Both tables are ``(id, words)``."""
    count = F.size(F.split("words", " ")) - 1
    # at most SPAN - 1 numbers
    widths = sorted(r.n for r in items.select(count.alias("n")).where(F.col("n").between(1, SPAN - 1)).distinct().collect())
    if not widths:
        return None
    shape = "id {}, seed long, start long, words long"
    item_runs = items.mapInArrow(lambda it: _whole_runs(it, widths, None), shape.format(items.schema["id"].dataType.simpleString()))
    bitmap = _filter(item_runs)
    doc_runs = docs.mapInArrow(lambda it: _whole_runs(it, widths, bitmap), shape.format(docs.schema["id"].dataType.simpleString()))
    # a short item may stand in a text many times: its first place is enough
    firsts = doc_runs.groupBy("id", "seed", "words").agg(F.min("start").alias("start"))
    return (firsts.join(item_runs.select(F.col("id").alias("item_id"), "seed"), "seed")
            .select("id", "item_id", "start", F.col("words").alias("equal_words"), F.col("words").alias("compared_words")))


def _verified(batches: Iterator[pa.RecordBatch], window: int, min_equal: float) -> Iterator[pa.RecordBatch]:
    """Hits whose surroundings agree, with the best stretch's equal words."""
    reach = window - SPAN
    for batch in batches:
        n = batch.num_rows
        if n == 0:
            continue
        doc, item = (np.frombuffer(b"".join(batch.column(c).to_pylist()), dtype=np.uint32).reshape(n, -1)
                     for c in ("around", "item_around"))
        equal = np.zeros((n, doc.shape[1] + 1), dtype=np.int64)
        np.cumsum(doc == item, axis=1, out=equal[:, 1:])
        position, words = (batch.column(c).to_numpy() for c in ("item_position", "item_words"))
        length = np.minimum(window, words)
        best, best_at = np.full(n, -1), np.zeros(n, dtype=np.int64)
        for shift in range(reach + 1):
            start = position - reach + shift  # of the stretch, in the item
            stop = np.minimum(shift + length, doc.shape[1])
            count = equal[np.arange(n), stop] - equal[:, shift]
            better = (start >= 0) & (start + length <= words) & (count > best)
            best[better], best_at[better] = count[better], (shift - reach)
        keep = best >= np.ceil(min_equal * length - 1e-9)
        out = pa.RecordBatch.from_arrays([
            batch.column("id"), batch.column("item_id"),
            pa.array(np.maximum(batch.column("position").to_numpy() + best_at, 0)), pa.array(best), pa.array(length),
        ], names=["id", "item_id", "start", "equal_words", "compared_words"])
        yield out.filter(pa.array(keep))


def _filter(seeds: DataFrame):
    """The benchmark's hashes as a bitmap; at most 2**FILTER_BITS / 64 rows
    reach the driver."""
    slot = F.col("seed").bitwiseAND(F.lit((1 << FILTER_BITS) - 1))
    bits = (seeds.select(F.shiftright(slot, 6).alias("at"), slot.bitwiseAND(F.lit(63)).cast("int").alias("bit"))
            .groupBy("at").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")).toPandas())
    table = np.zeros(1 << (FILTER_BITS - 6), dtype=np.uint64)
    table[bits["at"].to_numpy(dtype=np.int64)] = bits["bits"].to_numpy(dtype=np.int64).view(np.uint64)
    return seeds.sparkSession.sparkContext.broadcast(table)


def quoted_items(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", item_id: str = "item_id",
                 text: str = "text", window: int = 16, min_equal: float = 0.8) -> DataFrame:
    """``(doc_id, item_id, start, equal_words, compared_words)`` for every
    document that quotes an item: where its best stretch starts, in words, and
    how many of the compared words agree.

    Items under eight words are found only where all their words stand in a row;
    leave out items that are common phrases. NULL and empty texts match
    nothing. Repeated items each report their own rows; documents that
    share an id are taken as one.
    """
    if window < SPAN:
        raise ValueError(f"window must be at least {SPAN} words")
    kinds = {c: df.schema[c].dataType.simpleString() for df, c in ((docs, doc_id), (items, item_id))}
    shape = "id {}, seed long, position long, words long, around binary"
    item_words = items.select(F.col(item_id).alias("id"), normal_words(text).alias("words"))
    doc_words = docs.select(F.col(doc_id).alias("id"), normal_words(text).alias("words"))
    item_seeds = item_words.mapInArrow(lambda it: _windows(it, window, 1, SPAN, None), shape.format(kinds[item_id]))
    bitmap = _filter(item_seeds)
    doc_seeds = doc_words.mapInArrow(lambda it: _windows(it, window, 0, 1, bitmap), shape.format(kinds[doc_id]))
    hits = doc_seeds.drop("words").join(item_seeds.select(
        F.col("id").alias("item_id"), "seed", F.col("position").alias("item_position"),
        F.col("words").alias("item_words"), F.col("around").alias("item_around")), "seed")
    found = hits.mapInArrow(
        lambda it: _verified(it, window, min_equal),
        f"id {kinds[doc_id]}, item_id {kinds[item_id]}, start long, equal_words long, compared_words long")
    whole = _whole_quotes(doc_words, item_words)
    if whole is not None:
        found = found.unionByName(whole)
    best = F.max(F.struct("equal_words", (-F.col("start")).alias("back"), "compared_words")).alias("best")
    return (found.groupBy("id", "item_id").agg(best)
            .select(F.col("id").alias(doc_id), F.col("item_id").alias(item_id), (-F.col("best.back")).alias("start"),
                    "best.equal_words", "best.compared_words"))


def without_quotes(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that quote no benchmark item, unchanged. Rows that share
    an id go together; each row without an id is a document of its own."""
    keyed = with_row_keys(docs)
    rows = materialize(quoted_items(keyed, items, doc_id="_row").select("_row").distinct(), "quotes")
    ids = keyed.select("_row", "doc_id").join(rows, "_row").select("doc_id").distinct()
    return keyed.join(rows, "_row", "left_anti").join(ids, "doc_id", "left_anti").select(docs.columns)


def benchmark_quotes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document that quotes a benchmark item, with the item."""
    return quoted_items(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
