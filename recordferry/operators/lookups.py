"""Resolving legacy names to dimension ids.

A dimension may list a name twice, so every lookup first reduces it to one id
per name (the lowest). Exact lookups compare text exactly; pattern lookups
treat the *record's* value as a case-insensitive LIKE pattern over the
dimension names. A miss, or a NULL value, gives the default id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordferry.functions.patterns import ilike_matches, is_usable_pattern, least_length, literal_runs
from recordferry.operators.joins import broadcast_if_small, is_small
from recordferry.session import materialize


def name_index(dim: DataFrame, name: str, id_col: str) -> DataFrame:
    """One row per non-NULL name with its lowest id: ``(_name, _id)``."""
    return (dim.where(F.col(name).isNotNull())
            .groupBy(F.col(name).alias("_name"))
            .agg(F.min(id_col).alias("_id")))


def lookup_id(df: DataFrame, key: str, dim: DataFrame, dim_name: str, dim_id: str,
              default: int | None, out: str, check_size: bool = False) -> DataFrame:
    """``df`` plus ``out``: the lowest id whose name equals ``key`` exactly.

    Row count is preserved. The dimension is read from its own table, so
    Catalyst knows its size when planning and broadcasts it when it is under
    ``spark.sql.autoBroadcastJoinThreshold``; a larger one is joined by
    shuffle, where adaptive execution splits skewed keys. Pass
    ``check_size=True`` for a dimension computed from other tables: its rows
    are then counted before a broadcast hint is given.
    """
    index = name_index(dim, dim_name, dim_id)
    index = index.select(F.col("_name").alias(f"_{out}_name"), F.col("_id").alias(f"_{out}_id"))
    if check_size and is_small(index):
        index = F.broadcast(index)
    joined = df.join(index, df[key] == F.col(f"_{out}_name"), "left")
    return joined.select(*df.columns,
                         F.coalesce(F.col(f"_{out}_id"), F.lit(default)).cast("long").alias(out))


# Characters that make a pattern more than a case-insensitive literal.
_PATTERN_SYNTAX = r"[%_\\]"


# Names up to this number are all compared with every wildcard pattern; more
# names are looked up by the fragments they share with a pattern.
COMPARE_ALL_NAMES = 2_000
FRAGMENT = 3  # characters of a fragment; shorter runs of a pattern are fragments as they are


def _fragments(text: Column, length: Column | int) -> Column:
    """All fragments of ``length`` characters of a text."""
    starts = F.sequence(F.lit(1), F.length(text) - length + 1)
    length = F.lit(length) if isinstance(length, int) else length
    return F.when(F.length(text) >= length, F.transform(starts, lambda i: F.substring(text, i, length))).otherwise(
        F.array().cast("array<string>"))


def fragment_matches(patterns: DataFrame, pattern: str, names: DataFrame) -> DataFrame:
    """``patterns`` joined with the rows of ``names`` (``_dim_name``, ``_dim_id``)
    that may match: those that hold the pattern's rarest fragment.

    An index lists the fragments of every name. Each pattern picks, among the
    fragments between its wildcards, the one that fewest names hold; a pattern
    with a fragment that no name holds matches nothing. Patterns of wildcards
    only have no fragment and meet all names.
    """
    distinct = materialize(names.select("_dim_name").distinct(), "names")
    index = materialize(distinct.select("_dim_name", F.explode(F.array_distinct(F.concat(*(
        _fragments(F.lower("_dim_name"), k) for k in range(1, FRAGMENT + 1))))).alias("_fragment")), "fragments")
    sizes = index.groupBy("_fragment").agg(F.count(F.lit(1)).alias("_size"))
    runs = patterns.select(pattern, F.filter(literal_runs(pattern), lambda run: run != "").alias("_runs"))
    wanted = runs.select(pattern, F.explode(F.array_distinct(F.flatten(F.transform(
        "_runs", lambda run: _fragments(run, F.least(F.lit(FRAGMENT), F.length(run))))))).alias("_fragment"))
    rarest = (wanted.join(sizes, "_fragment", "left").groupBy(pattern)
              .agg(F.min(F.struct(F.coalesce("_size", F.lit(0)).alias("_size"), "_fragment")).alias("_rarest"))
              .where("_rarest._size > 0").select(pattern, F.col("_rarest._fragment").alias("_fragment")))
    found = rarest.join(index, "_fragment").select(pattern, "_dim_name")
    bare = runs.where(F.size("_runs") == 0).select(pattern).join(broadcast_if_small(distinct), F.lit(True))
    return found.unionByName(bare).join(names, "_dim_name")


def pattern_matches(patterns: DataFrame, pattern: str, dim: DataFrame, dim_name: str,
                    dim_id: str) -> DataFrame:
    """All (pattern, id) pairs where the dimension name matches the pattern.

    Only distinct patterns are matched. A pattern without ``%``, ``_`` or a
    backslash matches exactly the names equal to it ignoring case, so those
    are resolved with an equi-join on the lower-cased text. Patterns with
    wildcards or escapes are compared with all names of a small catalog, and
    with the names that share their rarest fragment in a large one. Patterns
    longer than every name match none and are not compared at all.
    """
    usable = patterns.where(is_usable_pattern(F.col(pattern)))
    literal = ~F.col(pattern).rlike(_PATTERN_SYNTAX)
    names = (dim.where(F.col(dim_name).isNotNull())
             .select(F.col(dim_name).alias("_dim_name"), F.col(dim_id).alias("_dim_id")))
    exact = (usable.where(literal).withColumn("_folded", F.lower(F.col(pattern)))
             .join(names.withColumn("_folded", F.lower("_dim_name")), "_folded", "inner")
             .drop("_folded"))
    wild = usable.where(~literal)
    # the length is compared first: matching a very long pattern would take a
    # stack as deep as the pattern is long
    fits = F.when(F.length(F.lower("_dim_name")) >= least_length(pattern), ilike_matches(F.col("_dim_name"), F.col(pattern)))
    if is_small(names, COMPARE_ALL_NAMES):
        # the patterns stream, so this never becomes a product of two shuffled sides
        return exact.unionByName(wild.join(F.broadcast(names), fits, "inner"))
    longest = names.agg(F.max(F.length(F.lower("_dim_name")))).first()[0]
    return exact.unionByName(fragment_matches(wild.where(least_length(pattern) <= longest), pattern, names)
                             .where(fits).select(*patterns.columns, "_dim_name", "_dim_id"))


def pattern_index(df: DataFrame, pattern: str, dim: DataFrame, dim_name: str,
                  dim_id: str) -> DataFrame:
    """Lowest matching id per distinct pattern value: ``(pattern, _id)``."""
    patterns = df.select(pattern).where(F.col(pattern).isNotNull()).distinct()
    return (pattern_matches(patterns, pattern, dim, dim_name, dim_id)
            .groupBy(pattern).agg(F.min("_dim_id").alias("_id")))


def lookup_id_like(df: DataFrame, pattern: str, dim: DataFrame, dim_name: str, dim_id: str,
                   default: int | None, out: str, patterns_from: DataFrame | None = None) -> DataFrame:
    """``df`` plus ``out``: the lowest id whose name matches the record's pattern.

    The pattern index is built from the distinct values of ``patterns_from``
    (by default ``df``; pass the scanned source to avoid recomputing ``df``)
    and staged as a table, so Catalyst plans the join with its real size:
    broadcast under the threshold, else a shuffle join in which adaptive
    execution splits the hot pattern values.
    """
    source = df if patterns_from is None else patterns_from
    index = materialize(pattern_index(source.select(pattern), pattern, dim, dim_name, dim_id),
                        "patterns")
    index = index.select(F.col(pattern).alias(f"_{out}_pattern"), F.col("_id").alias(f"_{out}_id"))
    joined = df.join(index, df[pattern] == F.col(f"_{out}_pattern"), "left")
    return joined.select(*df.columns,
                         F.coalesce(F.col(f"_{out}_id"), F.lit(default)).cast("long").alias(out))
