"""Classes of similar rows, found through candidate groups of any size.

Classes need connections, not all pairs. In every candidate group each row is
first compared with the group's most central row only: the one that shares
groups with most rows, as the text does that others were copied from. Rows that
this leaves in different classes are then compared across classes, so no link
between two classes is missed while a group of thousands of copies stays cheap.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordferry.operators.components import connected_components
from recordferry.session import materialize, release_folders, tracked_staging


def _classes(links: DataFrame) -> DataFrame:
    """``(node, component)`` of the links ``(a, b)``; b is the shared key."""
    return connected_components(links.select(F.col("a").alias("node"), F.col("b").alias("key"))
                                .union(links.select("b", "b")))


def _links(pairs: DataFrame, verify: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The similar ones of ``pairs``; what ``verify`` staged for them is
    deleted."""
    with tracked_staging() as steps:
        similar = verify(pairs)
    links = materialize(similar, "links")
    release_folders(pairs.sparkSession, steps)
    return links


def linked_classes(rows: DataFrame, verify: Callable[[DataFrame], DataFrame], close: Column) -> DataFrame:
    """``(node, component)`` for every row that is linked to another one.

    ``rows`` holds a unique long ``node``, its candidate ``groups`` as an
    array, and whatever ``close`` reads: a cheap condition on two rows ``a``
    and ``b`` that similar rows meet. ``verify`` reduces pairs ``(a, b)`` of
    nodes to the similar ones.
    """
    placed = rows.select("node", F.explode("groups").alias("group"))
    sizes = placed.groupBy("group").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    with tracked_staging() as steps:
        grouped = materialize(placed.join(sizes, "group"), "groups")
    met = grouped.groupBy("node").agg(F.sum("size").alias("met"))
    firsts = grouped.join(met, "node").groupBy("group").agg(F.max(F.struct("met", "node"))["node"].alias("first"))
    shared = materialize(grouped.select("node", "group").join(firsts, "group"), "groups")
    release_folders(rows.sparkSession, steps)
    with_first = (shared.where("node != first")
                  .select(F.greatest("node", "first").alias("a"), F.least("node", "first").alias("b")).distinct())
    near = _links(with_first, verify)
    first_classes = _classes(near)

    # groups whose rows ended in several classes: rows outside the class of
    # the group's central row meet all rows of other classes
    classed = shared.join(first_classes, "node", "left").withColumn("class", F.coalesce("component", "node")).drop("component")
    mixed = classed.groupBy("group").agg(F.min("class").alias("low"), F.max("class").alias("high"),
                                         F.min(F.when(F.col("node") == F.col("first"), F.col("class"))).alias("main")).where("low < high")
    opened = materialize(classed.join(mixed.select("group", "main"), "group").join(rows, "node"), "open")
    a, b = opened.where("class != main").alias("a"), opened.alias("b")
    across = a.join(b, (F.col("a.group") == F.col("b.group")) & (F.col("a.class") != F.col("b.class"))
                    & ((F.col("b.class") == F.col("b.main")) | (F.col("a.node") > F.col("b.node"))) & close
                    # pairs with the central row were verified above
                    & (F.col("a.node") != F.col("a.first")) & (F.col("b.node") != F.col("b.first"))
                    # each pair once: in the smallest group that both are in
                    & (F.array_min(F.array_intersect("a.groups", "b.groups")) == F.col("a.group")))
    pairs = across.select(F.greatest("a.node", "b.node").alias("a"), F.least("a.node", "b.node").alias("b")).distinct()
    more = _links(pairs, verify)
    return _classes(near.union(more)) if more.limit(1).count() else first_classes
