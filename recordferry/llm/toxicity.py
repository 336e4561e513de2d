"""Toxicity of whole texts by two class-conditional Kneser-Ney models.

One model is learned from toxic and one from ordinary documents; both predict
each letter from the four before it, so an insult is recognised in any
inflection. Their counts are discounted, and the freed mass goes to shared
backoff counts: after how many different letters of the whole corpus an
expression continues in this way. A rare expression therefore looks the same
to both models unless one class uses it markedly more. A text's margin is the
difference of its two log-likelihoods divided by its length; a logistic curve,
fitted on labelled documents that the models have not seen, turns it into a
probability.

Bounds, whatever the corpus: the models learn from at most ``CLASS_DOCS``
documents of a class and the curve from ``FIT_DOCS`` (a hash of the id picks
them). The models hold every letter run of those documents; the shared counts
are taken over all runs of the corpus by Spark.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordferry.llm.numbering import with_row_keys
from recordferry.llm.words import byte_runs, constants, normal_words
from recordferry.session import materialize

CLASS_DOCS = 20_000
FIT_DOCS = 10_000
ORDER = 5  # bytes of UTF-8
DISCOUNT = 0.75
# letters counted or looked up at once; each takes about a hundred bytes of arrays
RUN_BYTES = 1 << 17
_KEY_BITS = 8 * ORDER
_KEY_MASK = (1 << _KEY_BITS) - 1


def _letters(text: str) -> Column:
    """The words of a text between single spaces, starting with a space."""
    return F.concat(F.lit(" "), normal_words(text))


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every run of ORDER bytes within a text as a number, and the bounds of
    each text among them."""
    grams = np.zeros(max(len(data) - ORDER + 1, 0), dtype=np.int64)
    for k in range(ORDER):
        grams = (grams << 8) | data[k:k + len(grams)]
    lengths = np.diff(offsets)
    inside = np.ones(len(grams), dtype=bool)
    for k in range(1, ORDER):
        last = offsets[1:] - k
        last = last[(last >= 0) & (last < len(grams))]
        inside[last] = False
    return grams[inside], np.concatenate([[0], np.cumsum(np.maximum(lengths - ORDER + 1, 0))])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The letter runs of all texts, counted where the text has a label."""
    for batch in batches:
        toxic = batch.column(1).fill_null(-1).to_numpy()
        for first, data, offsets in byte_runs(batch.column(0), RUN_BYTES):
            grams, bounds = _grams(data, offsets)
            label = np.repeat(toxic[first:first + len(offsets) - 1], np.diff(bounds))
            # the label in the low bits, so one sort both groups and counts
            tagged = np.sort((grams << 2) | (label + 1))
            at = np.flatnonzero(np.diff(tagged, prepend=-1))
            n = np.diff(at, append=len(tagged))
            kind = tagged[at] & 3
            yield pa.RecordBatch.from_arrays(
                [pa.array(tagged[at] >> 2), pa.array(np.where(kind == 1, n, 0)), pa.array(np.where(kind == 2, n, 0))],
                names=["gram", "ordinary", "toxic"])


class RunTable:
    """A value for each of many letter runs, without collisions.

    A run lies in the first level where its cell was free. A level's cell and
    check together are a reordering of all possible runs, so different runs
    never match."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.levels: list[tuple[int, np.ndarray, np.ndarray]] = []
        while len(keys):
            bits = max(int(2 * len(keys)).bit_length(), _KEY_BITS - 32)
            cell, check = self._place(keys, len(self.levels), bits)
            _, first = np.unique(cell, return_index=True)
            checks, held = np.zeros(1 << bits, dtype=np.uint32), np.zeros(1 << bits, dtype=np.float32)
            checks[cell[first]], held[cell[first]] = check[first], values[first]
            self.levels.append((bits, checks, held))
            keys, values = np.delete(keys, first), np.delete(values, first)

    @staticmethod
    def _place(keys: np.ndarray, level: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
        mask, factor = np.uint64(_KEY_MASK), constants(64, 7)[level % 64]
        x = (keys.view(np.uint64) * factor) & mask
        x ^= x >> np.uint64(_KEY_BITS // 2)
        x = (x * factor) & mask
        rest = np.uint64(_KEY_BITS - bits)
        return (x >> rest).astype(np.int64), (x & ((np.uint64(1) << rest) - np.uint64(1))).astype(np.uint32)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The value of each run; 0 for unknown ones."""
        out = np.zeros(len(keys))
        left = np.arange(len(keys))
        for level, (bits, checks, held) in enumerate(self.levels):
            cell, check = self._place(keys[left], level, bits)
            # a free cell may match, but then no level holds the run
            hit = checks[cell] == check
            out[left[hit]] = held[cell[hit]]
            left = left[~hit]
        return out


class ClassModels:
    """Per letter run, how much likelier the toxic model finds its last
    letter (natural logarithm); runs without a label are no evidence.

    ``grams (gram, ordinary, toxic, shared)`` holds the labelled runs, with
    the shared probability of each run's last letter."""

    def __init__(self, grams: pd.DataFrame):
        key = grams["gram"].to_numpy(dtype=np.int64)
        shared = grams["shared"].to_numpy(dtype=float)
        _, context = np.unique(key >> 8, return_inverse=True)
        logs = []
        for name in ("ordinary", "toxic"):
            n = grams[name].to_numpy(dtype=float)
            total = np.maximum(np.bincount(context, n), 1) if len(key) else np.empty(0)
            kinds = np.bincount(context, n > 0) if len(key) else np.empty(0)
            backoff = np.where(kinds > 0, DISCOUNT * kinds / total, 1.0)
            logs.append(np.log(np.maximum(n - DISCOUNT, 0) / total[context] + backoff[context] * shared))
        self.table = RunTable(key, logs[1] - logs[0])
        self.slope, self.offset = 1.0, 0.0

    def margins(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Toxic minus ordinary log-likelihood per letter; 0 for texts too
        short to hold a run."""
        grams, bounds = _grams(data, offsets)
        found = [self.table.find(grams[i:i + RUN_BYTES]) for i in range(0, len(grams), RUN_BYTES)]
        sums = np.cumsum(np.concatenate([[0.0], *found]))
        return (sums[bounds[1:]] - sums[bounds[:-1]]) / np.maximum(np.diff(bounds), 1)

    def fit(self, margins: np.ndarray, toxic: np.ndarray) -> None:
        """Logistic curve from margins to probabilities, by Newton steps with
        a weak pull towards zero."""
        scale = float(margins.std()) if len(margins) else 0.0
        scale = scale or 1.0
        x = np.stack([margins / scale, np.ones(len(margins))], axis=1)
        weights = np.zeros(2)
        for _ in range(50):
            p = 1 / (1 + np.exp(-x @ weights))
            hessian = (x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2)
            weights += np.clip(np.linalg.solve(hessian, x.T @ (toxic - p) - 0.01 * weights), -2, 2)
        self.slope, self.offset = max(weights[0], 0.0) / scale, weights[1]

    def probabilities(self, margins: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.offset, -700, 700)))


def _margins(letters: pa.Array, model: ClassModels) -> np.ndarray:
    parts = [model.margins(data, offsets) for _, data, offsets in byte_runs(letters)]
    return np.concatenate(parts) if parts else np.empty(0)


def labelled_runs(grams: DataFrame) -> DataFrame:
    """The runs of ``grams (gram, ordinary, toxic)`` that have a label, plus
    ``shared``: of the different letters before the middle of a run, with any
    letter after it, the share that has the run's last letter after it."""
    ending = F.col("gram").bitwiseAND(F.lit((1 << 8 * (ORDER - 1)) - 1)).alias("ending")
    endings = grams.groupBy(ending).agg(F.count(F.lit(1)).alias("before"))
    middles = endings.groupBy(F.shiftright("ending", 8).alias("middle")).agg(F.sum("before").alias("all"))
    return (grams.where("ordinary + toxic > 0").withColumn("ending", ending).join(endings, "ending")
            .withColumn("middle", F.shiftright("ending", 8)).join(middles, "middle")
            .select("gram", "ordinary", "toxic", (F.col("before") / F.col("all")).alias("shared")))


def train(docs: DataFrame, labels: DataFrame) -> ClassModels:
    """Learn from ``docs (doc_id, text)`` and ``labels (doc_id, toxic)``.
    Rows without an id or a 0/1 label teach nothing; without any label every
    text scores 0.5. A quarter of the labelled ids, by hash, serve the curve."""
    known = (labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy("doc_id")
             .agg(F.max("toxic").cast("int").alias("toxic")).withColumn("order", F.xxhash64("doc_id")))
    models, curve = known.where("pmod(order, 4) != 0"), known.where("pmod(order, 4) = 0")
    picked = (models.where("toxic = 1").orderBy("order").limit(CLASS_DOCS)
              .union(models.where("toxic = 0").orderBy("order").limit(CLASS_DOCS)).drop("order"))
    texts = docs.select("doc_id", _letters("text").alias("letters"))
    # at most 2 * CLASS_DOCS rows are broadcast, and FIT_DOCS below
    grams = materialize(texts.join(F.broadcast(picked), "doc_id", "left").select("letters", "toxic")
                        .mapInArrow(_count, "gram long, ordinary long, toxic long")
                        .groupBy("gram").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")), "letter-runs")
    model = ClassModels(labelled_runs(grams).toPandas())
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def margins(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(_margins(batch.column(0), sent.value)), batch.column(1)],
                                             names=["margin", "toxic"])

    unseen = curve.orderBy("order").limit(FIT_DOCS).drop("order")
    fit = (texts.join(F.broadcast(unseen), "doc_id").select("letters", "toxic")
           .mapInArrow(margins, "margin double, toxic int").toPandas())
    model.fit(fit["margin"].to_numpy(dtype=float), fit["toxic"].to_numpy(dtype=float))
    return model


def score(docs: DataFrame, model: ClassModels) -> DataFrame:
    """``docs`` plus ``toxicity``, from 0 to 1, of each whole text. NULL and
    empty texts have margin 0."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def toxicity(letters: pa.Array) -> pa.Array:
        return pa.array(sent.value.probabilities(_margins(letters, sent.value)))

    return docs.withColumn("toxicity", F.arrow_udf(toxicity, "double")(_letters("text")))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that score above one half. Without any label all
    documents score one half and stay.

    Only the keys of toxic documents leave the scoring step, so no task both
    scores and writes whole texts.
    """
    keyed = with_row_keys(docs)
    model = train(docs.select("doc_id", "text"), labels)
    toxic = materialize(score(keyed.select("_row", "text"), model).where("toxicity > 0.5").select("_row"), "toxic")
    return keyed.join(toxic, "_row", "left_anti").select(docs.columns)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document; a fifth of the ids, by checksum, never teach."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out)
    return score(docs, train(docs, labels)).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
