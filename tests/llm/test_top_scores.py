"""Search over sorted lists against all inner products, on vectors made up for
the tests."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from recordferry.llm import top_scores


def brute_force(rows, asks, k):
    usable = [(i, vec_id, [math.floor(256 * x) for x in v]) for i, (vec_id, v) in enumerate(rows)
              if vec_id is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for i, query_id, q in usable:
        if asks(query_id):
            best = sorted((-sum(a * b for a, b in zip(q, v)), vec_id) for j, vec_id, v in usable if j != i)[:k]
            out += [(query_id, rank, vec_id, -score) for rank, (score, vec_id) in enumerate(best, 1)]
    return sorted(out)


@pytest.mark.parametrize("spread", [1.0, 0.01])
def test_best_scores_equal_brute_force(spark, monkeypatch, spread):
    monkeypatch.setattr(top_scores, "SHARD_ROWS", 130)
    monkeypatch.setattr(top_scores, "QUERY_ROWS", 20)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(9, 12))
    rows = [(i, [float(x) for x in (centres[i % 9] + rng.normal(size=12)) * spread]) for i in range(500)]
    rows += [(500 + i, rows[3][1]) for i in range(200)]  # one very common vector
    rows += [(800, [0.0] * 12), (801, None), (802, [1.0, None] * 6), (803, [math.nan] * 12), (804, [math.inf] * 12),
             (810, []), (820, [5.0, 5.0]), (None, [9.0] * 12), rows[10], rows[10]]
    frame = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, rank int").repartition(5)
    got = top_scores.best_scores(frame, F.col("vec_id") % 10 == 0, 5)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, lambda i: i % 10 == 0, 5)


def test_few_and_no_rows(spark):
    few = spark.createDataFrame([(0, [1.0, 2.0]), (1, [0.5, -1.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in top_scores.best_scores(few, F.col("vec_id") == 0, 5).collect()] == [(0, 1, 1, 128 * 256 - 256 * 512)]
    assert top_scores.best_scores(few.limit(0), F.col("vec_id") == 0, 5).count() == 0


def test_reading_stops_early_with_all_of_the_best():
    rng = np.random.default_rng(2)
    vectors = np.floor(256 * (rng.normal(size=(20, 16))[rng.integers(0, 20, 3000)] + rng.normal(size=(3000, 16)) / 8)).astype(np.int64)
    found = dict(top_scores.SortedLists(vectors).contenders(vectors[:20], 6))
    assert len(found) == 20
    for i, left in found.items():
        scores = vectors @ vectors[i]
        assert set(np.flatnonzero(scores >= np.sort(scores)[-6])) <= set(left)
