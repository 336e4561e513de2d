"""Phrases whose words keep company: collocations of two or three words.

Every run of one to three words is a phrase with a count. Tasks count the
phrases of their own texts first and pass them on in sorted blocks, so a very
common phrase reaches the next step as one number per block. The total counts
then lie as sorted streams: joining the stream in prefix order with itself gives
the count of each phrase's beginning, in suffix order that of its end, and both
together the longer phrases around it. These joins merge sorted rows; nothing is
looked up in a table in memory.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordferry.llm.words import byte_runs
from recordferry.session import materialize

LONGEST = 3
LEAST = 10
SCALE = 1_000_000
COVERED = 50  # percent of a phrase's uses inside one longer phrase that make it a mere part
RUN_BYTES = 1 << 21  # text that a task counts at a time
GROUP_BYTES = 1 << 22  # text whose phrases are added up in one group
RANK_BUCKETS = 64

# A-Z in lower case, tabs as spaces, and what ends a piece as a line end.
_ENDS = b".,;:!?\n\v\f\r"
_NORMAL = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t" + _ENDS, b"abcdefghijklmnopqrstuvwxyz " + b"\n" * len(_ENDS))


def _distinct(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct codes in order, where each code stands among them, and their counts."""
    return np.unique(codes, return_inverse=True, return_counts=True)


def _phrases(data: bytes) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """``(phrases, hashes, counts)`` of the runs of one, two and three words
    in normal text; each phrase ends in a line end."""
    words = data.split()  # on space and line end; no other white space is left
    if not words:
        return
    raw = np.frombuffer(data, np.uint8)
    gap = (raw == 32) | (raw == 10)
    starts = np.flatnonzero(~gap & np.concatenate([[True], gap[:-1]]))
    piece = np.cumsum(raw == 10, dtype=np.int32)[starts]
    coded = pa.array(words, pa.large_binary()).dictionary_encode()
    del words
    names, ids = coded.dictionary, coded.indices.to_numpy().astype(np.int64)
    hashes = np.fromiter((zlib.crc32(name) for name in names.to_pylist()), np.uint64, len(names))
    end = pa.scalar(b"", pa.large_binary())
    line, space = pa.scalar(b"\n", pa.large_binary()), pa.scalar(b" ", pa.large_binary())
    # a phrase is the place of its first words among all such, and its last word
    parts, mixed, code = names, hashes, ids
    counts = np.bincount(ids, minlength=len(names))
    for length in range(1, LONGEST + 1):
        if length > 1:
            whole = piece[length - 1:] == piece[:len(piece) - length + 1]
            follows = np.full(len(code), -1)
            joined = code[:len(whole)][whole] * len(names) + ids[length - 1:][whole]
            if len(joined) == 0:
                return
            found, places, counts = _distinct(joined)
            follows[:len(whole)][whole] = places
            before, last = found // len(names), found % len(names)
            parts = pc.binary_join_element_wise(parts.take(pa.array(before)), names.take(pa.array(last)), space)
            mixed = mixed[before] * np.uint64(0x100000001B3) + hashes[last]
            code = follows
        yield pc.binary_join_element_wise(parts, end, line), mixed, counts


def _count_runs(batches: Iterator[pa.RecordBatch], groups: int) -> Iterator[pa.RecordBatch]:
    """Per language and group: phrases, one to a line, and their counts."""
    for batch in batches:
        langs = batch.column("lang").dictionary_encode()
        for number, lang in enumerate(langs.dictionary):
            texts = batch.column("text").filter(pc.equal(langs.indices, number))
            for _, data, _ in byte_runs(texts, RUN_BYTES):
                data, start = data.tobytes().translate(_NORMAL), 0
                while start < len(data):
                    # a long text is cut where a piece ends, which no phrase reaches over
                    stop = data.find(b"\n", min(start + RUN_BYTES, len(data) - 1)) + 1
                    yield from _count_run(data[start:stop], lang, groups)
                    start = stop


def _count_run(data: bytes, lang: pa.Scalar, groups: int) -> Iterator[pa.RecordBatch]:
    for phrases, hashes, counts in _phrases(data):
        group = ((hashes ^ (hashes >> np.uint64(29))) % np.uint64(groups)).astype(np.int32)
        order = np.argsort(group, kind="stable")
        phrases, group = phrases.take(pa.array(order)), group[order]
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(group)) + 1, [len(group)]])
        ends = np.frombuffer(phrases.buffers()[1], np.int64)[:len(phrases) + 1]
        lines = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(cuts) - 1, [
            None, pa.py_buffer(ends[cuts].copy()), phrases.buffers()[2]])
        yield pa.RecordBatch.from_arrays([
            pa.array([lang.as_py()] * (len(cuts) - 1)), pa.array(group[cuts[:-1]]), lines.cast(pa.binary()),
            pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), pa.array(counts[order].astype(np.int64)))],
            names=["lang", "group", "phrases", "counts"])


def _add_up(table: pa.Table, least: int) -> pa.Table:
    """Total counts of a group's phrases, and all words of the group."""
    chunks = []
    for lines, counts in zip(table.column("phrases"), table.column("counts"), strict=True):
        chunks.append(pa.table({"phrase": pa.array(lines.as_py().split(b"\n")[:-1], pa.large_binary()), "a": counts.values}))
    totals = pa.concat_tables(chunks).group_by("phrase").aggregate([("a", "sum")])
    spaces = pc.count_substring(totals["phrase"], b" ")
    words = pc.sum(totals["a_sum"].filter(pc.equal(spaces, 0))).as_py() or 0
    kept = pc.greater_equal(totals["a_sum"], least)
    phrases = [*totals["phrase"].filter(kept).to_pylist(), None]
    lang = table.column("lang")[0].as_py()
    return pa.table({"lang": pa.array([lang] * len(phrases), pa.string()), "phrase": pa.array(phrases, pa.binary()),
                     "a": pa.array([*totals["a_sum"].filter(kept).to_pylist(), words], pa.int64())})


def phrase_counts(docs: DataFrame, least: int = LEAST, text: str = "text", lang: str = "lang") -> DataFrame:
    """``(lang, phrase, a)``: how often each phrase of one to three words
    occurs, if at least ``least`` times. The rows with a NULL ``phrase`` add up
    to the number of all words. Staged.

    A-Z count as a-z; phrases don't reach over line ends or ``.,;:!?``. NULL
    texts are empty and a NULL language is ``und``.
    """
    # a line end after each text keeps phrases from reaching into the next one
    texts = (docs.where(F.col(text) != "")
             .select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.concat(F.col(text), F.lit("\n")).alias("text")))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = -(-size // GROUP_BYTES) + 1
    runs = texts.mapInArrow(lambda it: _count_runs(it, groups), "lang string, group int, phrases binary, counts array<long>")
    return materialize(runs.groupBy("lang", "group").applyInArrow(
        lambda table: _add_up(table, least), "lang string, phrase binary, a long")
        .withColumn("phrase", F.col("phrase").cast("string")), "phrases")


def _part(words: Column, start: int, length: Column | int) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def collocations(docs: DataFrame, top: int, least: int = LEAST, text: str = "text", lang: str = "lang") -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: the ``top`` phrases of two or
    three words of each language.

    ``a``, ``l`` and ``r`` count the phrase, its beginning and its end where it is
    cut at its weakest point, and ``n`` all words. The score is
    ``SCALE * a * a / (l * r)``, rounded down; of equally weak cuts the first
    counts. Phrases of which ``COVERED`` percent lie inside one longer phrase are
    left out. Ties: the more frequent, then the smaller phrase in UTF-8 order.
    """
    counts = phrase_counts(docs, least, text, lang)
    totals = counts.where("phrase IS NULL").groupBy("lang").agg(F.sum("a").alias("n"))
    words = F.split("phrase", " ")
    stream = counts.where("phrase IS NOT NULL").withColumn("size", F.size(words))
    known = stream.select("lang", F.col("phrase").alias("part"), F.col("a").alias("count"))
    cuts = (stream.where("size > 1").select("lang", "phrase", "a", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
            .withColumn("first", _part(words, 1, F.col("cut"))).withColumn("rest", F.substring("phrase", F.length("first") + 2, F.length("phrase"))))

    def merged(rows: DataFrame, key: str, out: str) -> DataFrame:
        side = known.select("lang", F.col("part").alias(key), F.col("count").alias(out)).hint("merge")
        return rows.join(side, ["lang", key])

    cuts = merged(merged(cuts, "first", "l"), "rest", "r")
    exact = lambda name: F.col(name).cast("decimal(15,0)")
    # a fraction of at most 1, so the whole part fits a long
    score = F.call_function("div", exact("a") * exact("a") * F.lit(SCALE).cast("decimal(7,0)"), exact("l") * exact("r"))
    weakest = F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("weakest")
    scored = cuts.groupBy("lang", "phrase", "a", "size").agg(weakest)

    longer = stream.where(F.col("size") == LONGEST)
    around = (longer.select("lang", _part(words, 1, LONGEST - 1).alias("phrase"), F.col("a").alias("longer"))
              .union(longer.select("lang", _part(words, 2, LONGEST - 1), "a")))
    covering = around.groupBy("lang", "phrase").agg(F.max("longer").alias("longer")).hint("merge")
    kept = (scored.join(covering, ["lang", "phrase"], "left")
            .where(F.coalesce(100 * F.col("longer") < COVERED * F.col("a"), F.lit(True))))

    best = [F.desc("weakest.score"), F.desc("a"), "phrase"]
    # the best of each part first: one language may hold most phrases
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(RANK_BUCKETS))).orderBy(*best)
    few = kept.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= top)
    ranked = few.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best))).where(F.col("rank") <= top)
    return (ranked.join(totals, "lang")
            .select("lang", "rank", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score"))


def document_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2000 strongest collocations of each language of the documents."""
    return collocations(spark.read.parquet(f"{sf_dir}/documents.parquet"), 2000)
