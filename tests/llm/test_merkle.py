"""The Merkle manifest against a plain recursive tree, on rows made up for the
tests."""

import hashlib
import random
import zlib

import pytest
from pyspark.sql import functions as F

from recordferry.llm import merkle


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(nodes):
    """Root of ``nodes`` and, for each, its siblings from the lowest level up."""
    ways, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(places):
            ways[i] += nodes[place ^ 1:(place ^ 1) + 1]
            places[i] = place // 2
        nodes = [sha("".join(nodes[i:i + 2])) for i in range(0, len(nodes), 2)]
    return nodes[0], ways


def written(*fields):
    return "".join("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields)


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice(["web", None, ""]), lang, rng.choice([None, 7, 12]), rng.choice([None, "", "añ|o", "x:" * 40]))
            for lang, n in [("en", 150), (None, 33), ("fr", 32), ("é", 1), ("", 2)] for i in rng.sample(range(10_000), n)]
    rows += [rows[0], rows[0], (None, "web", "en", 3, "no id"), (None, "web", "en", 3, "no id either")]
    return rows


def test_proofs_equal_a_plain_tree(spark, documents, tmp_path):
    path = f"{tmp_path}/documents.parquet"
    (spark.createDataFrame(documents, "doc_id long, source string, lang string, n_chars long, text string")
     .withColumn("tree", F.lit("clash")).withColumn("place", F.lit("clash")).repartition(7).write.parquet(path))
    got = merkle.document_proofs(spark, str(tmp_path)).collect()

    first = lambda value: (value is not None, value if value is not None else 0)
    groups = {}
    for row in documents:
        groups.setdefault(row[2], []).append((first(row[0]), sha(written(*row)), row))
    trees = {lang: sorted(rows, key=lambda r: r[:2]) for lang, rows in groups.items()}
    langs = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    subtrees = {lang: plain_tree([leaf for _, leaf, _ in trees[lang]]) for lang in langs}
    root, upper = plain_tree([subtrees[lang][0] for lang in langs])
    expected = []
    for lang, more in zip(langs, upper, strict=True):
        for (_, leaf, row), way in zip(trees[lang], subtrees[lang][1], strict=True):
            changed = row[0] is not None and row[3] is not None and zlib.crc32(str(row[0]).encode()) % 7 == 0
            expected.append((row[0], leaf, subtrees[lang][0], root, sha("".join(way + more)), not changed))
    found = [(r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for r in got]
    assert sorted(found, key=repr) == sorted(expected, key=repr)
    assert all((r.folded_root == root) == r.verified for r in got)


def test_proof_of_one_row_reads_its_subtrees_only(spark):
    leaves = spark.range(1000).select(F.lit(0).alias("tree"), F.col("id").alias("place"), F.sha2(F.col("id").cast("string"), 256).alias("node"))
    levels = merkle.stored_levels(leaves)
    assert [level.count() for level in levels] == [1000, 32, 1]
    wanted = spark.createDataFrame([(0, 999), (0, 31)], "tree int, place long")
    rows = merkle.proofs(levels, wanted).collect()
    root, ways = plain_tree([sha(str(i)) for i in range(1000)])
    assert levels[-1].first()["node"] == root
    assert {r.place: [s.node for s in r.siblings if s.node] for r in rows} == {i: ways[i] for i in (999, 31)}


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, source string, lang string, n_chars long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert merkle.document_proofs(spark, str(tmp_path)).count() == 0
