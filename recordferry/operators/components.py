"""Connected components of a bipartite node-key graph, as DataFrame jobs.

Nodes are linked when they share a key; components are the transitive
closure. Labels start as each node's own value and propagate as minima:
every key takes the smallest label of its nodes, every node the smallest
label of its keys. Each round is two grouped minima (partially aggregated
before the shuffle, so a key shared by very many nodes is no hot group) and
two joins. A label is itself a node of the same component, so every round
ends with pointer jumping: a node also takes the label of its label. That
shortens label chains geometrically, so a long path of shared keys converges
in a number of rounds logarithmic in its length rather than linear. Rounds
repeat until no label changes. Labels are staged every round so the lineage
stays short, and a round's staged tables are deleted once the next round's
are written, so staging holds at most two rounds at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordferry.session import materialize, release_folders, tracked_staging


def _jump(labels: DataFrame, node: str) -> DataFrame:
    """Each node's label replaced by the smaller of it and its label's label."""
    of_label = labels.select(F.col(node).alias("_label"), F.col("component").alias("_next"))
    return (labels.join(of_label, labels["component"] == of_label["_label"], "left")
            .select(node, F.least("component", F.coalesce("_next", "component")).alias("component")))


def connected_components(edges: DataFrame, node: str = "node", key: str = "key") -> DataFrame:
    """``(node, component)`` for every node of ``edges``; the component is
    the smallest node value reachable through shared keys."""
    spark = edges.sparkSession
    e = materialize(edges.select(node, key).where(F.col(node).isNotNull() & F.col(key).isNotNull())
                    .distinct(), "edges")
    with tracked_staging() as previous:
        labels = materialize(e.groupBy(node).agg(F.min(F.col(node)).alias("component")), "labels")
    while True:
        with tracked_staging() as current:
            key_labels = (e.join(labels, node).groupBy(key)
                          .agg(F.min("component").alias("_key_component")))
            proposed = materialize(e.join(key_labels, key).groupBy(node)
                                   .agg(F.min("_key_component").alias("component")), "labels")
            updated = materialize(_jump(proposed, node), "labels")
            changed = (updated.join(labels.withColumnRenamed("component", "_old"), node)
                       .where(F.col("component") != F.col("_old")).limit(1).count())
        # the previous round's labels are read by nothing from here on
        release_folders(spark, previous)
        previous = current
        labels = updated
        if changed == 0:
            return labels
