"""Exact search for the largest inner products by reading sorted lists.

Vectors are made of integers, so scores are exact. A shard keeps one list per
component, its vectors sorted by that component. Queries read all lists from
their better end, each time half of what is left, and never look a vector up.
What was read of a vector, and how far each list has come, bound the vector's
score from below and above. A query stops when only few vectors can still be
among its best; their final scores are then worked out and compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordferry.llm.numbering import with_row_keys

SHARD_ROWS = 4_096
QUERY_ROWS = 8_192
CONTENDERS = 64  # vectors of a shard whose final scores are worked out for a query
SCALE = 256
_TOGETHER = 256  # queries whose bounds are kept at a time


class SortedLists:
    """The vectors of a shard, as two lists per component: largest first, for
    queries with a positive weight there, and smallest first for the others."""

    def __init__(self, vectors: np.ndarray):
        rising = np.argsort(vectors, axis=0, kind="stable")
        self.rows = np.hstack([rising[::-1], rising])
        self.values = np.take_along_axis(np.hstack([vectors, vectors]), self.rows, axis=0)

    def contenders(self, queries: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray]]:
        """For each query, the rows that may be among its ``k`` best: all that
        are, and few others."""
        count, lists = self.values.shape
        weights = np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)]).T
        # floats of 32 bits are exact for integers below 2 ** 24
        largest = np.abs(self.values).max(initial=0) * np.abs(weights).sum(axis=0).max(initial=0)
        values = self.values.astype(np.float32 if largest < 1 << 24 else np.float64)
        weights = weights.astype(values.dtype)
        # what is not read yet counts as the list's last value, or as the latest read
        least, unread = np.tile(values[-1:], (count, 1)), np.ones((count, lists), bool)
        waiting, done, number = np.arange(len(queries)), 0, np.arange(lists)
        while len(waiting):
            upto = done + max((count - done) // 2, 1)
            least[self.rows[done:upto], number], unread[self.rows[done:upto], number] = values[done:upto], False
            done, most, later = upto, np.where(unread, values[upto - 1], least), []
            for some in np.split(waiting, range(_TOGETHER, len(waiting), _TOGETHER)):
                lower, upper = least @ weights[:, some], most @ weights[:, some]
                possible = upper >= np.partition(lower, count - k, axis=0)[count - k]
                ready = (possible.sum(axis=0) <= CONTENDERS) | (done == count)
                later.append(some[~ready])
                for i in np.flatnonzero(ready):
                    yield some[i], np.flatnonzero(possible[:, i])
            waiting = np.concatenate(later)


def _matrix(vectors: pd.Series) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    lengths = vectors.map(len).to_numpy()
    out = np.zeros((len(vectors), lengths.max(initial=0)), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = np.concatenate(vectors.to_numpy())
    return out


def _search(k: int):
    """The ``k`` best of one shard for each query of one block."""

    def search(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(rows) and len(queries):
            vectors, asked = _matrix(rows["vector"]), _matrix(queries["asked"])
            width = min(vectors.shape[1], asked.shape[1])  # a missing component counts as 0
            vectors, asked = np.ascontiguousarray(vectors[:, :width]), asked[:, :width]
            keys, ids, own = rows["row"].to_numpy(), rows["id"].to_numpy(), queries["query"].to_numpy()
            # one row more, as one may be the query itself
            for i, left in SortedLists(vectors).contenders(asked, min(k + 1, len(rows))):
                left = left[keys[left] != own[i]]
                scores = vectors[left] @ asked[i]
                best = np.lexsort((ids[left], -scores))[:k]
                found.append((np.full(len(best), own[i]), ids[left[best]], scores[best]))
        columns = map(np.concatenate, zip(*found, strict=True)) if found else ([], [], [])
        return pd.DataFrame(dict(zip(("query", "vec_id", "score"), columns, strict=True)))

    return search


def best_scores(vectors: DataFrame, is_query: Column, k: int, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` largest inner products of
    every row that ``is_query`` selects with the other rows; ties go to the
    smaller id.

    Each component ``x`` counts as ``floor(SCALE * x)``; sums of products must stay
    below 2 ** 53. Vectors that are NULL or hold a NULL, infinite or undefined
    component take no part, nor do rows without an id. Components that a shorter
    vector lacks count as 0. Rows with equal ids are rows of their own.
    """
    wide = F.col(embedding).cast("array<double>")
    finite = F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = with_row_keys(vectors.select(
        F.col(vec_id).cast("long").alias("id"), F.transform(wide, lambda x: F.floor(x * SCALE).cast("long")).alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("asks")).where(F.col("id").isNotNull() & finite))
    count = usable.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    shards, blocks = max(-(-count[0] // SHARD_ROWS), 1), max(-(-count[1] // QUERY_ROWS), 1)

    def dealt(parts: int) -> Column:
        return F.pmod(F.xxhash64("_row"), F.lit(parts)).cast("int")

    def each(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    rows = usable.select(F.col("_row").alias("row"), "id", "vector", dealt(shards).alias("shard"), each(blocks).alias("block"))
    asked = usable.where("asks").select(F.col("_row").alias("query"), F.col("vector").alias("asked"),
                                        dealt(blocks).alias("query_block"), each(shards).alias("query_shard"))
    found = (rows.groupBy("shard", "block").cogroup(asked.groupBy("query_shard", "query_block"))
             .applyInPandas(_search(k), "query long, vec_id long, score long"))
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
    best = found.withColumn("rank", place).where(F.col("rank") <= k)
    names = usable.where("asks").select(F.col("_row").alias("query"), F.col("id").alias("query_id"))
    return best.join(names, "query").select("query_id", "rank", "vec_id", "score")


def embedding_top_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 5 best scores of every fiftieth embedding."""
    return best_scores(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0, 5)
