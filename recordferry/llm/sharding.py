"""Shards of nearly equal bytes that never part equal texts.

Documents with the same text form an atomic group. Groups are lined up by the
hash of their text, and the line is cut into contiguous shards: a binary
search finds the smallest capacity for which filling shard after shard holds
everything, and the cuts are placed within that capacity, each as close to an
equal share as it allows.

The search runs on a summary of the line: at most ``CELLS`` group boundaries
reach the driver. Where boundaries inside a cell could still change the
capacity, those cells are looked up in finer steps until it is exact. A
document's shard follows from its text's hash and the cuts alone, so no join
is needed and a text that fills a third of the table is no hot key.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordferry.llm.numbering import number_within
from recordferry.session import materialize

CELLS = 50_000
DOCUMENT_OVERHEAD = 8  # bytes a document takes besides its text


class Line:
    """Known group boundaries along the line of all groups. ``hidden[i]``
    tells that more boundaries lie between boundary ``i - 1`` and ``i``."""

    def __init__(self, boundaries: list[tuple[int, int, bool]]):
        self.ends = [end for end, _, _ in boundaries]
        self.keys = [key for _, key, _ in boundaries]
        self.hidden = [more for _, _, more in boundaries]

    def fill(self, capacity: int, shards: int, hopeful: bool) -> list[int]:
        """Where greedily filled shards end. A hopeful filling ends a shard
        anywhere that a hidden boundary might be."""
        stops, at = [], 0
        for _ in range(shards):
            i = bisect_right(self.ends, at + capacity)
            stop = self.ends[i - 1] if i else 0
            if hopeful and i < len(self.ends) and self.hidden[i]:
                stop = min(at + capacity, self.ends[i] - 1)
            at = max(at, stop)
            stops.append(at)
        return stops

    def smallest(self, shards: int, hopeful: bool) -> int:
        """Smallest capacity whose filling holds the whole line."""
        low, high = 0, self.ends[-1]
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (low, middle) if self.fill(middle, shards, hopeful)[-1] == self.ends[-1] else (middle, high)
        return high

    def cuts(self, capacity: int, shards: int) -> list[int]:
        """Keys of the last groups of all shards but the last: within the
        capacity, and as near to equal shares of the rest as it allows."""
        # filling from the end shows how far each shard must reach at least
        least = [self.ends[-1]]
        for _ in range(shards - 1):
            i = bisect_left(self.ends, least[-1] - capacity)
            least.append(self.ends[i] if least[-1] > capacity else 0)
        keys, at = [], 0
        for left in range(shards, 1, -1):
            wish = at + (self.ends[-1] - at) / left
            i = bisect_left(self.ends, wish)
            if i and (i == len(self.ends) or wish - self.ends[i - 1] < self.ends[i] - wish):
                i -= 1
            i = min(max(i, bisect_left(self.ends, least[left - 1])), bisect_right(self.ends, at + capacity) - 1)
            if i >= 0 and self.ends[i] > at:
                at = self.ends[i]
                keys.append(self.keys[i])
            else:
                keys.append(keys[-1] if keys else None)
        return keys


def _boundaries(groups: DataFrame, step: int, within: list[tuple[int, int]]) -> list[tuple[int, int, bool]]:
    """The last boundary of every ``step`` bytes inside the given ranges."""
    inside = reduce(lambda a, b: a | b, (F.col("end").between(low, high) for low, high in within))
    rows = (groups.where(inside).groupBy(F.floor((F.col("end") - 1) / step).alias("cell"))
            .agg(F.max(F.struct("end", "key")).alias("last"), F.count(F.lit(1)).alias("n")).collect())
    return [(row["last"]["end"], row["last"]["key"], row["n"] > 1) for row in rows]


def contiguous_cuts(groups: DataFrame, shards: int) -> tuple[int, list[int]]:
    """Smallest capacity and cut keys for ``groups (key, end)``, ``end`` being
    the running total of sizes in the order of ``key``."""
    total = groups.agg(F.max("end")).first()[0]
    if total is None:
        return 0, [None] * (shards - 1)
    step, line = -(-total // CELLS), None
    ranges = [(1, total)]
    while True:
        found = _boundaries(groups, step, ranges)
        if line is not None:
            known = {end: (key, more) for end, key, more in zip(line.ends, line.keys, line.hidden, strict=True)}
            # a range was widened to whole cells, so nothing stays hidden in it but what is found now
            known = {end: value for end, value in known.items() if not any(a <= end <= b for a, b in ranges)}
            found += [(end, *value) for end, value in known.items()]
        line = Line(sorted(found))
        least, most = line.smallest(shards, True), line.smallest(shards, False)
        if least == most:
            return most, line.cuts(most, shards)
        # each cut of the true filling lies between these two fillings
        spans = zip(line.fill(least, shards, False), line.fill(most, shards, True), strict=True)
        ranges = []
        for low, high in sorted(spans):
            a, b = bisect_left(line.ends, low), min(bisect_left(line.ends, high), len(line.ends) - 1)
            low, high = (line.ends[a - 1] + 1 if a else 1), line.ends[b]
            if ranges and low <= ranges[-1][1] + 1:
                ranges[-1] = (ranges[-1][0], max(high, ranges[-1][1]))
            else:
                ranges.append((low, high))
        step = max(1, min(step // 2, -(-sum(high - low + 1 for low, high in ranges) // CELLS)))


def shard_documents(docs: DataFrame, shards: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, size, text_crc32, shard, slot)`` for every document: its
    bytes, its shard from 0 on and its gapless place in it.

    A NULL text has no bytes and no checksum, and all NULL texts are one
    group. With fewer groups than shards some shards stay empty.
    """
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + DOCUMENT_OVERHEAD
    rows = materialize(docs.select(F.col(doc_id).alias("doc_id"), size.alias("size"), F.crc32(F.col(text).cast("binary")).alias("text_crc32"),
                                   F.xxhash64(text).alias("key")), "sizes")
    # the key's top bits split the line into ranges that are summed apart
    grouped = rows.groupBy("key").agg(F.sum("size").alias("bytes")).withColumn("range", F.shiftright("key", 52))
    offsets = rows.groupBy(F.shiftright("key", 52).alias("range")).agg(F.sum("size").alias("bytes")).select(
        "range", F.coalesce(F.sum("bytes").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    running = F.sum("bytes").over(Window.partitionBy("range").orderBy("key").rowsBetween(Window.unboundedPreceding, 0))
    # one row for each of at most 4096 ranges is broadcast
    line = materialize(grouped.withColumn("running", running).join(F.broadcast(offsets), "range")
                       .select("key", (F.col("before") + F.col("running")).alias("end")), "line")
    _, cuts = contiguous_cuts(line, shards)
    shard = reduce(lambda a, b: a + b, ((F.col("key") > cut).cast("int") if cut is not None else F.lit(1) for cut in cuts), F.lit(0))
    return (number_within(rows.withColumn("shard", shard), "shard", ["doc_id", "key"], "slot")
            .select(F.col("doc_id").alias(doc_id), "size", "text_crc32", "shard", "slot"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes."""
    sharded = shard_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), 24)
    return sharded.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                          F.lit(None).cast("int").alias("grown_shard"))
