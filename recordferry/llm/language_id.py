"""Language of whole texts by unigram piece models, summed over segmentations.

Each language gives every piece of one fixed public vocabulary a probability.
A word's likelihood is the sum over all ways to cut it into pieces, which the
forward algorithm computes over the matches of the vocabulary; no single
segmentation has to be chosen. The probabilities come from expectation
maximisation over the word counts of labelled documents, and a text's
likelihood is the product over its words.

Bounds, whatever the corpus: a language learns from at most ``LANGUAGE_DOCS``
documents, picked by a hash of their text, and its ``LANGUAGE_WORDS`` most
frequent words.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordferry.llm.pieces import load_pieces, matcher
from recordferry.llm.words import normal_words

LANGUAGE_DOCS = 2_000
HASH_BUCKETS = 64
ROUNDS = 3
# Longer words are cut: a product of this many letter probabilities, each above
# 1e-12, is still a number that a double holds.
WORD_LETTERS = 25
REMEMBERED_WORDS = 400_000
UNKNOWN = 1e-8  # of a letter outside the vocabulary, in every language
UNDETERMINED = "und"


class Lattice:
    """All piece matches of many words, ordered by where they end, so that one
    numpy step per letter position serves all words at once. Each word starts
    with a space, as pieces at the start of a word do."""

    def __init__(self, words: list[str], matches, single: set[str], unknown: int):
        starts, ends, pieces, depth = [], [], [], []
        self.first = np.empty(len(words), dtype=np.int64)
        self.last = np.empty(len(words), dtype=np.int64)
        at = 0
        for i, word in enumerate(words):
            word = " " + word
            self.first[i] = at
            for last, (length, _, number) in matches(word):
                starts.append(at + last + 1 - length)
                ends.append(at + last + 1)
                pieces.append(number)
                depth.append(last)
            for last, letter in enumerate(word):
                if letter not in single:
                    starts.append(at + last)
                    ends.append(at + last + 1)
                    pieces.append(unknown)
                    depth.append(last)
            at += len(word)
            self.last[i] = at
            at += 1
        self.cells = at
        depth = np.array(depth, dtype=np.int64)
        order = np.argsort(depth, kind="stable")
        self.starts, self.ends, self.pieces = (np.array(x, dtype=np.int64)[order] for x in (starts, ends, pieces))
        self.steps = np.searchsorted(depth[order], np.arange(depth.max() + 2 if len(depth) else 1))

    def forward(self, probability: np.ndarray) -> np.ndarray:
        """Summed probability of reaching each cell; one column per language."""
        reach = np.zeros((self.cells, probability.shape[1]))
        reach[self.first] = 1.0
        for a, b in zip(self.steps[:-1], self.steps[1:], strict=True):
            np.add.at(reach, self.ends[a:b], reach[self.starts[a:b]] * probability[self.pieces[a:b]])
        return reach

    def backward(self, probability: np.ndarray) -> np.ndarray:
        """Summed probability of finishing the word from each cell. Matches
        are taken by falling end, and all those that end in a cell before any
        that start there have been used."""
        finish = np.zeros((self.cells, probability.shape[1]))
        finish[self.last] = 1.0
        for a, b in zip(self.steps[-2::-1], self.steps[:0:-1], strict=True):
            np.add.at(finish, self.starts[a:b], finish[self.ends[a:b]] * probability[self.pieces[a:b]])
        return finish


def _cut(words: list[str]) -> list[str]:
    return [word[k:k + WORD_LETTERS] for word in words for k in range(0, len(word), WORD_LETTERS)]


class LanguageModels:
    """Piece probabilities per language; the row after the last piece stands
    for letters outside the vocabulary."""

    def __init__(self, languages: list[str], pieces: list[tuple[str, float]], probability: np.ndarray):
        self.languages, self.pieces, self.probability = languages, pieces, probability

    def scorer(self):
        """A function from a text of normal words to its log-likelihoods; it
        remembers words, so each task makes its own."""
        matches = matcher(self.pieces).iter
        single = {piece for piece, _ in self.pieces if len(piece) == 1}
        known: dict[str, int] = {}
        table = np.empty((0, len(self.languages)))

        def score(texts: list[str]) -> np.ndarray:
            nonlocal table
            split = [text.split() for text in texts]
            if len(known) > REMEMBERED_WORDS:
                known.clear()
                table = table[:0]
            new = list({word for words in split for word in words if word not in known})
            for k in range(0, len(new), 20_000):
                part = new[k:k + 20_000]
                owner = np.repeat(np.arange(len(part)), [-(-len(word) // WORD_LETTERS) for word in part])
                lattice = Lattice(_cut(part), matches, single, len(self.pieces))
                logs = np.log(lattice.forward(self.probability)[lattice.last])
                summed = np.zeros((len(part), len(self.languages)))
                np.add.at(summed, owner, logs)
                known.update(zip(part, range(len(table), len(table) + len(part)), strict=True))
                table = np.concatenate([table, summed])
            return np.array([table[[known[word] for word in words]].sum(axis=0) for words in split])

        return score


def _expected(batches: Iterator[pa.RecordBatch], sent) -> Iterator[pa.RecordBatch]:
    """Expected uses of each piece in counted words, by language."""
    pieces, probability = sent.value
    matches, single = matcher(pieces).iter, {piece for piece, _ in pieces if len(piece) == 1}
    total = np.zeros_like(probability)
    for batch in batches:
        for k in range(0, batch.num_rows, 20_000):
            language, words, counts = (column.slice(k, 20_000) for column in batch.columns)
            words = words.to_pylist()
            lattice = Lattice(words, matches, single, len(pieces))
            cells = lattice.last - lattice.first + 1
            language = np.repeat(language.to_numpy(), cells)
            counts = np.repeat(counts.to_numpy().astype(float), cells)
            forward, backward = lattice.forward(probability), lattice.backward(probability)
            whole = np.repeat(forward[lattice.last], cells, axis=0)
            a, b, p = lattice.starts, lattice.ends, lattice.pieces
            spoken = language[a]
            share = forward[a, spoken] * probability[p, spoken] * backward[b, spoken] / whole[a, spoken]
            np.add.at(total, (p, spoken), share * counts[a])
    piece, language = np.nonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(piece), pa.array(language), pa.array(total[piece, language])],
                                     names=["piece", "language", "uses"])


def training_texts(texts: DataFrame) -> DataFrame:
    """``(lang, words, copies)``: the ``LANGUAGE_DOCS`` texts of each language
    with the smallest hashes, equal ones as one row. Only hashes are ranked,
    first within buckets, so no task holds the texts of a language."""
    hashed = texts.withColumn("hash", F.xxhash64("words"))
    bucket = Window.partitionBy("lang", F.pmod("hash", F.lit(HASH_BUCKETS))).orderBy("hash")
    lowest = (hashed.groupBy("lang", "hash").agg(F.count(F.lit(1)).alias("n"))
              .withColumn("place", F.row_number().over(bucket)).where(F.col("place") <= LANGUAGE_DOCS))
    smaller = Window.partitionBy("lang").orderBy("hash").rowsBetween(Window.unboundedPreceding, -1)
    free = F.lit(LANGUAGE_DOCS) - F.coalesce(F.sum("n").over(smaller), F.lit(0))
    picked = lowest.withColumn("free", free).where("free > 0").select("lang", "hash", F.least("n", "free").alias("copies"))
    return (hashed.join(F.broadcast(picked), ["lang", "hash"]).dropDuplicates(["lang", "hash"])
            .select("lang", "words", "copies"))


def train(docs: DataFrame, vocabulary: str, text: str = "text", lang: str = "lang") -> LanguageModels:
    """Learn every language that labels a text with a word. Rows whose
    language is NULL teach nothing. Languages are taken to be few: the model
    has one column of piece probabilities for each."""
    spark = docs.sparkSession
    pieces = load_pieces(vocabulary)
    words = docs.where(F.col(lang).isNotNull()).select(F.col(lang).alias("lang"), normal_words(text).alias("words")).where("words != ''")
    # long words are learned in the parts that they are scored in
    parts = F.regexp_replace(F.rtrim("words"), f"([^ ]{{{WORD_LETTERS}}})(?=[^ ])", "$1 ")
    counted = (training_texts(words).select("lang", "copies", F.explode(F.split(parts, " ")).alias("word"))
               .groupBy("lang", "word").agg(F.sum("copies").alias("n")))
    counted = counted.persist()
    languages = sorted(row["lang"] for row in counted.select("lang").distinct().collect())
    if not languages:
        return LanguageModels([], pieces, np.empty((len(pieces) + 1, 0)))
    numbered = counted.join(F.broadcast(spark.createDataFrame(list(enumerate(languages)), "language int, lang string")), "lang")
    numbered = numbered.select("language", "word", "n")
    probability = np.full((len(pieces) + 1, len(languages)), 1.0 / len(pieces))
    probability[-1] = UNKNOWN
    for _ in range(ROUNDS):
        sent = spark.sparkContext.broadcast((pieces, probability))
        uses = (numbered.mapInArrow(lambda it, sent=sent: _expected(it, sent), "piece long, language long, uses double")
                .groupBy("piece", "language").agg(F.sum("uses").alias("uses")).toPandas())
        total = np.zeros_like(probability)
        total[uses["piece"], uses["language"]] = uses["uses"]
        total[-1] = 0
        total[:-1] += 0.01  # pieces that a language never used stay possible
        probability = total / total.sum(axis=0)
        probability[-1] = UNKNOWN
    counted.unpersist()
    return LanguageModels(languages, pieces, probability)


def identify(docs: DataFrame, model: LanguageModels, text: str = "text") -> DataFrame:
    """``docs`` plus ``language`` and ``language_score``, the language's share
    of the likelihood over all languages. Texts that are NULL or hold no
    letter are ``und`` with score 0, as is every text if nothing was learned;
    of equally likely languages the alphabetically first is named."""
    sent = docs.sparkSession.sparkContext.broadcast(model)
    added = [c for c in docs.columns if c not in ("language", "language_score")]

    def likeliest(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        score = sent.value.scorer()
        for column in columns:
            names, shares = [], []
            for k in range(0, len(column), 500):
                for logs in score(column.slice(k, 500).to_pylist()):
                    best = int(np.argmax(logs))
                    names.append(sent.value.languages[best])
                    shares.append(1 / np.exp(logs - logs[best]).sum())
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(shares, pa.float64())], ["name", "share"])

    found = (F.arrow_udf(likeliest, "name string, share double", F.ArrowUDFType.SCALAR_ITER)(normal_words(text))
             if model.languages else F.struct(F.lit(UNDETERMINED).alias("name"), F.lit(0.0).alias("share")))
    spoken = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    return (docs.select(*added, found.alias("_found"), spoken.alias("_spoken"))
            .select(*added, F.when(F.col("_spoken"), F.col("_found.name")).otherwise(UNDETERMINED).alias("language"),
                    F.when(F.col("_spoken"), F.col("_found.share")).otherwise(0.0).alias("language_score")))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document; a third of the ids, by checksum, never
    teach."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = train(docs.where(~held_out), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), F.col("language_score").alias("score"))
