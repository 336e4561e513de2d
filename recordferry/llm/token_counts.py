"""Token counts of a unigram tokenizer, without making the tokens.

The best segmentation of a text has the highest sum of piece scores. An
Aho-Corasick automaton lists the vocabulary's matches, and dynamic programming
over their ends carries only the best score and its number of pieces. Ties go
to the segmentation whose last piece is longer, as unigram tokenizers have it.
No piece spans a gap between words, so words are segmented apart and each
distinct word once per task.
"""

from __future__ import annotations

import os
import re
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordferry.llm.pieces import load_pieces, matcher

UNKNOWN_PENALTY = 10.0  # below the lowest score of the vocabulary
# A word with the spaces before it, a line end, or spaces at the end of a line.
CHUNKS = re.compile(r"\n| *[^ \n]+| +")
REMEMBERED_WORDS = 400_000


class PieceCounter:
    """Counts pieces of words by the vocabulary's best segmentation."""

    def __init__(self, pieces: list[tuple[str, float]]):
        if any(re.search(r"[^ ] |\n", piece) for piece, _ in pieces):
            raise ValueError("a piece spans words, so words cannot be segmented apart")
        self.matches = matcher(pieces).iter
        self.single = {piece for piece, _ in pieces if len(piece) == 1}
        self.unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY
        self.known: dict[str, tuple[int, float]] = {}

    def segment(self, word: str) -> tuple[int, float]:
        """Number of pieces and score; a character outside the vocabulary
        costs one piece per byte of UTF-8."""
        best = [0.0] + [float("-inf")] * len(word)
        count = [0] * (len(word) + 1)
        gaps = deque(i for i, letter in enumerate(word) if letter not in self.single)
        gaps.append(len(word))  # never reached

        def cross(until: int) -> None:
            while gaps[0] < until:
                i = gaps.popleft()
                if best[i] + self.unknown > best[i + 1]:
                    best[i + 1] = best[i] + self.unknown
                    count[i + 1] = count[i] + len(word[i].encode("utf-8", "replace"))

        for last, (length, score, _) in self.matches(word):
            if gaps[0] < last:
                cross(last)
            start = last + 1 - length
            if best[start] + score > best[last + 1]:
                best[last + 1] = best[start] + score
                count[last + 1] = count[start] + 1
        cross(len(word))
        return count[-1], best[-1]

    def count(self, text: str) -> tuple[int, float]:
        """Number of tokens and score of a whole text."""
        if not text:
            return 0, 0.0
        tokens, total, known = 0, 0.0, self.known
        for chunk in CHUNKS.findall(" " + text):
            found = known.get(chunk)
            if found is None:
                if len(known) >= REMEMBERED_WORDS:
                    known.clear()
                found = known[chunk] = self.segment(chunk)
            tokens += found[0]
            total += found[1]
        return tokens, total


def count_tokens(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """``docs`` plus ``tokens`` and ``token_score`` of each whole text under
    the sentencepiece vocabulary at the path ``vocabulary``. NULL and empty
    texts have no token."""
    sent = docs.sparkSession.sparkContext.broadcast(load_pieces(vocabulary))
    added = [c for c in docs.columns if c not in ("tokens", "token_score")]

    def count(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = PieceCounter(sent.value)
        for column in columns:
            pairs = [counter.count(value.as_py()) for value in column]
            yield pa.StructArray.from_arrays([pa.array([p[0] for p in pairs], pa.int64()),
                                              pa.array([p[1] for p in pairs], pa.float64())], ["tokens", "score"])

    counted = F.arrow_udf(count, "tokens long, score double", F.ArrowUDFType.SCALAR_ITER)(text)
    return (docs.select(*added, counted.alias("_counted"))
            .select(*added, F.col("_counted.tokens").alias("tokens"), F.col("_counted.score").alias("token_score")))


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count of every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    counted = count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return counted.select("doc_id", "tokens", "token_score")
