"""Who owns the keys that somebody asks for: nobody, one owner or how many."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordferry.session import materialize


def match_owners(asked: DataFrame, owned: DataFrame) -> DataFrame:
    """``(asker, owners, owner)`` for every asker that shares a key with an owner.

    ``asked`` holds ``(asker, key)`` and ``owned`` ``(key, owner)``; rows may
    repeat. ``owners`` counts the distinct owners of an asker's keys, each once
    however many keys it shares; ``owner`` is that owner if there is just one.

    A key may belong to very many owners. Those of an asker's most common key
    enter as one number; only owners of its other keys are listed, and added if
    they lack the common key. Askers with the same keys should be one asker.
    """
    owned = materialize(owned.select("key", "owner").distinct(), "owned-keys")
    sizes = owned.groupBy("key").agg(F.count(F.lit(1)).alias("size"), F.min("owner").alias("first"))
    keys = materialize(asked.select("asker", "key").distinct().join(sizes, "key"), "asked-keys")
    common = keys.groupBy("asker").agg(F.max(F.struct("size", "key")).alias("common"), F.min("first").alias("first"))
    rest = (keys.join(common.select("asker", F.col("common.key").alias("common_key")), "asker").where("key != common_key")
            .join(owned, "key").select("asker", F.col("common_key").alias("key"), "owner").distinct()
            .join(owned, ["key", "owner"], "left_anti").groupBy("asker").agg(F.count(F.lit(1)).alias("more")))
    owners = F.col("common.size") + F.coalesce("more", F.lit(0))
    return (common.join(rest, "asker", "left")
            .select("asker", owners.alias("owners"), F.when(owners == 1, F.col("first")).alias("owner")))
