"""Merkle manifest of a dataset: one hash that changes with any row, and short
proofs that a row belongs to it.

Rows form one tree per group, and the groups' roots a tree of their own. Only
every few levels of a tree are stored. A proof needs the siblings on a row's way
to the root; those between stored levels are computed again from the stored
nodes below them, one aligned subtree at a time, and not kept. Subtrees have a
fixed size, so no task holds more than ``2 ** LEVELS`` nodes of a tree at once,
whatever share of the rows a group has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordferry.operators.joins import broadcast_if_small
from recordferry.operators.sequence import with_sequence
from recordferry.session import materialize

LEVELS = 5  # levels between two stored ones
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts: Column) -> Column:
    """SHA-256 of the concatenated texts, as lower-case hex."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(fields: list[Column]) -> Column:
    """Digest of a row: each field as its length in UTF-8 bytes, a colon and
    its text, or ``-`` if it is NULL, so no two rows write the same bytes."""
    texts = [field.cast("string") for field in fields]
    return digest(*(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts))


def _parents(nodes: Column) -> Column:
    """The next level: every two nodes hashed together, a last single one alone."""
    pairs = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / 2).cast("int"))
    return F.transform(pairs, lambda i: digest(F.get(nodes, i * 2), F.coalesce(F.get(nodes, i * 2 + 1), F.lit(""))))


def _subtrees(nodes: DataFrame, more: list[str] | None = None) -> DataFrame:
    """``(tree, block, height, members, levels)``: the nodes of a stored level by
    aligned subtree, with all levels up to the next stored one computed. The
    columns named in ``more`` stay with their nodes."""
    block = F.shiftright("place", LEVELS)
    grouped = nodes.groupBy("tree", block.alias("block")).agg(
        F.first("height").alias("height"), F.sort_array(F.collect_list(F.struct("place", "node", *(more or [])))).alias("members"))
    steps = F.slice(F.array(*(F.lit(i) for i in range(LEVELS))), 1, F.greatest(F.lit(0), F.least(F.lit(LEVELS), "height")))
    lowest = F.array(F.transform("members", lambda member: member["node"])).cast("array<array<string>>")
    levels = F.aggregate(steps, lowest, lambda below, _: F.concat(below, F.array(_parents(F.element_at(below, -1)))))
    return grouped.select("tree", "block", "height", "members", levels.alias("levels"))


def stored_levels(nodes: DataFrame) -> list[DataFrame]:
    """The stored levels of all trees, lowest first, each staged as a table.

    ``nodes`` holds the leaves as ``(tree, place, node)``, with any further
    columns; places count from 0 within a tree. ``height`` is the number of levels above a node. The last
    table has one row per tree: its root.
    """
    sizes = materialize(nodes.groupBy("tree").agg(F.max("place").alias("last")), "trees")
    height = F.length(F.bin("last")) * (F.col("last") > 0).cast("int")
    levels = [materialize(nodes.join(broadcast_if_small(sizes.select("tree", height.alias("height"))), "tree"), "tree-level")]
    highest = levels[0].agg(F.max("height")).first()[0] or 0
    while highest > 0:
        above = _subtrees(levels[-1]).select("tree", F.col("block").alias("place"), F.col("levels")[F.size("levels") - 1][0].alias("node"),
                                             F.greatest(F.lit(0), F.col("height") - LEVELS).alias("height"))
        levels.append(materialize(above, "tree-level"))
        highest -= LEVELS
    return levels


def _siblings(place: Column) -> Column:
    """The other node of each pair on the way from ``place`` to the root of its
    subtree, with whether it stands before."""
    def other(step: Column) -> Column:
        number = F.call_function("shiftright", place, step)
        before = number.bitwiseAND(F.lit(1)) == 1
        inside = number + F.when(before, -1).otherwise(1) - F.call_function("shiftright", F.shiftleft("block", LEVELS), step)
        return F.struct(F.get(F.get("levels", step), inside.cast("int")).alias("node"), before.alias("before"))

    # the subtree's own root has no sibling in it
    return F.transform(F.slice(F.array(*(F.lit(i) for i in range(LEVELS))), 1, F.size("levels") - 1), other)


def proofs(levels: list[DataFrame], wanted: DataFrame | None = None) -> DataFrame:
    """The leaves plus ``siblings``, or only the ``wanted`` leaves, given as
    ``(tree, place)``.

    ``siblings`` lists, from the leaf's level to below the root, the other node
    of each pair as ``node`` (NULL where there is none) and whether it stands
    ``before``. Only subtrees on the way of a wanted leaf are computed.
    """
    ways = [wanted.select("tree", "place").distinct()] if wanted is not None else []
    for _ in levels[1:] if ways else ():
        ways.append(ways[-1].select("tree", F.shiftright("place", LEVELS).alias("place")).distinct())
    more = [c for c in levels[0].columns if c not in ("tree", "place", "node", "height")]
    found = levels[-1].select("tree", "place", F.lit(None).cast("array<struct<node: string, before: boolean>>").alias("siblings"))
    for i in reversed(range(max(len(levels) - 1, 1))):
        nodes, kept = levels[i], more if i == 0 else []
        if ways:
            asked = ways[min(i + 1, len(ways) - 1)].select("tree", F.col("place").alias("_block"))
            nodes = nodes.join(asked, (nodes["tree"] == asked["tree"]) & (F.shiftright("place", LEVELS) == F.col("_block")), "left_semi")
        own = F.transform("members", lambda member: F.struct(member.alias("member"), _siblings(member["place"]).alias("lower")))
        # both sides are dealt out by subtree, so the lower part stays where it was made
        lower = _subtrees(nodes, kept).select("tree", "block", F.explode(own).alias("own")).select(
            "tree", "block", "own.member.place", *(["own.member.node"] if i == 0 else []), *(f"own.member.{c}" for c in kept), "own.lower")
        upper = found.select("tree", F.col("place").alias("block"), F.col("siblings").alias("_upper"))
        found = (lower.join(upper, ["tree", "block"]).withColumn("siblings", F.concat("lower", F.coalesce("_upper", F.array())))
                 .drop("block", "lower", "_upper"))
        if ways:
            found = found.join(ways[i], ["tree", "place"], "left_semi")
    return found


def fold(leaf: Column, siblings: Column) -> Column:
    """The root that a leaf and its siblings lead to."""
    return F.aggregate(siblings, leaf, lambda node, other: F.when(other["node"].isNull(), digest(node)).when(
        other["before"], digest(other["node"], node)).otherwise(digest(node, other["node"])))


def number_rows(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` plus ``tree`` and ``place``: the rank of its ``group``, NULL
    first, and its own rank in the group by ``order``, both from 0."""
    ranked = with_sequence(rows.withColumn("_order", F.struct(group, *order)), "_order", out="_rank", start=0).drop("_order")
    starts = materialize(ranked.groupBy(group).agg(F.min("_rank").alias("_start")), "groups")
    groups = materialize(with_sequence(starts, "_start", out="tree", start=0), "groups")
    same = groups.withColumnRenamed(group, "_group")
    placed = ranked.join(broadcast_if_small(same), ranked[group].eqNullSafe(same["_group"]))
    return placed.withColumn("place", F.col("_rank") - F.col("_start")).select(*rows.columns, "tree", "place")


def prove_rows(leaves: DataFrame, group: str, order: list[str], leaf: str = "leaf") -> DataFrame:
    """``leaves`` plus ``subroot``, ``root`` and the ``siblings`` on each row's
    way to the root.

    ``leaf`` is a row's digest. Rows are placed by ``order`` and then digest, so
    repeated rows take neighbouring places; NULL comes first everywhere.
    """
    levels = stored_levels(materialize(number_rows(leaves, group, [*order, leaf]).withColumnRenamed(leaf, "node"), "leaves"))
    subroots = levels[-1].select(F.lit(0).alias("tree"), F.col("tree").alias("place"), "node")
    top = stored_levels(subroots)
    last = top[-1].first()
    upper = proofs(top).select(F.col("place").alias("tree"), F.col("siblings").alias("_upper"), F.col("node").alias("subroot"))
    # one row per group
    upper = broadcast_if_small(materialize(upper, "groups"))
    return (proofs(levels).join(upper, "tree").withColumnRenamed("node", leaf)
            .select(*leaves.columns, "subroot", F.lit(last["node"] if last else None).cast("string").alias("root"),
                    F.concat("siblings", "_upper").alias("siblings")))


def document_proofs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The dataset manifest's proof of every document, and whether the document
    still leads to the root. To show what verification catches, one document in
    seven counts as tampered with: its ``n_chars`` grew by 1."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    fields = {name: F.col(name) for name in FIELDS}
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    found = F.when(tampered, row_digest([*{**fields, "n_chars": F.col("n_chars") + 1}.values()]))
    leaves = docs.select("doc_id", "lang", row_digest([*fields.values()]).alias("leaf"), found.alias("found"))
    proved = prove_rows(leaves, "lang", ["doc_id"])
    proof = F.sha2(F.array_join(F.transform("siblings", lambda other: other["node"]), ""), 256)
    return (proved.select("doc_id", "leaf", "subroot", "root", proof.alias("proof_sha256"),
                          fold(F.coalesce("found", "leaf"), F.col("siblings")).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
