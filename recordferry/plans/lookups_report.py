"""Reports on how legacy values resolve against the loaded dimensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordferry.operators.lookups import lookup_id_like, pattern_matches
from recordferry.operators.sequence import with_sequence
from recordferry.operators.similar import within_edits
from recordferry.plans import dimensions, normalized, quality, wide
from recordferry.session import materialize
from recordferry.sources.tables import read_clients, read_table


def plan_pattern_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plan id of every record by pattern, against normalized and wide plans."""
    c = read_clients(spark, source_dir).select("src_ord", "Profile")
    norm_plans = normalized.loaded_plans(spark, source_dir)
    wide_plans = dimensions.load_wide_plans(read_table(spark, source_dir, "net_plan"))
    df = lookup_id_like(c, "Profile", norm_plans, "name", "id", normalized.PLAN_DEFAULT, "plan_id")
    df = lookup_id_like(df, "Profile", wide_plans, "name", "id", wide.PLAN_DEFAULT,
                        "plan_id_wide", patterns_from=c)
    return df.select("src_ord", "plan_id", "plan_id_wide")


def profile_counts(clients: DataFrame) -> DataFrame:
    """Records per distinct Profile value, NULL included (partial aggregate)."""
    return clients.groupBy("Profile").agg(F.count(F.lit(1)).alias("records"))


def profile_matches(profiles: DataFrame, plans: DataFrame) -> DataFrame:
    """Per matching Profile: number of matching plans and the lowest id."""
    return (pattern_matches(profiles.select("Profile"), "Profile", plans, "name", "id")
            .groupBy("Profile")
            .agg(F.count(F.lit(1)).alias("matches"), F.min("_dim_id").alias("plan_id")))


def profile_match_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each distinct profile text: records, matching plans, chosen plan."""
    profiles = materialize(profile_counts(read_clients(spark, source_dir))
                           .where(F.col("Profile").isNotNull()), "profiles")
    matches = profile_matches(profiles, normalized.loaded_plans(spark, source_dir))
    return (profiles.join(matches, "Profile", "left")
            .select("Profile", "records", F.coalesce("matches", F.lit(0)).alias("matches"),
                    "plan_id"))


def unmatched_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile texts (NULL included) that match no loaded plan."""
    profiles = materialize(profile_counts(read_clients(spark, source_dir)), "profiles")
    matches = profile_matches(profiles, normalized.loaded_plans(spark, source_dir))
    return profiles.join(matches.select("Profile"), "Profile", "left_anti").select(
        "Profile", "records")


def _shown(column: str) -> Column:
    """Text without white space at its ends, in lower case."""
    return F.lower(F.trim(F.col(column), F.lit(quality.PAD_CHARACTERS)))


def suggestions(values: DataFrame, names: DataFrame) -> DataFrame:
    """``(dimension, value, suggestion, distance, records)``: the names that an
    unmatched value may be a misspelling of, at most two edits away.

    ``values (dimension, value, records)`` and ``names (dimension, suggestion)``
    are compared in lower case and without white space at their ends; those with
    nothing else are left out. Equally near names are all listed.
    """
    values = materialize(values.withColumn("text", _shown("value")).where("text != ''"), "values")
    names = materialize(names.distinct().withColumn("name", _shown("suggestion")).where("name != ''"), "names")
    near = within_edits(values.select("text").distinct(), names.select("name").distinct())
    return (values.join(near, "text").join(names, ["name", "dimension"])
            .select("dimension", "value", "suggestion", "distance", "records"))


def dimension_value_suggestions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Names that client values without a match may be misspellings of."""
    def unmatched(dimension: str, rows: DataFrame, column: str) -> DataFrame:
        return rows.select(F.lit(dimension).alias("dimension"), F.col(column).alias("value"), "records")

    def names(dimension: str, rows: DataFrame, column: str) -> DataFrame:
        return rows.select(F.lit(dimension).alias("dimension"), F.col(column).alias("suggestion"))

    values = (quality.unmatched_dimension_values(spark, source_dir).select("dimension", "value", "records")
              .union(unmatched("server", quality.unmatched_server_locations(spark, source_dir), "ServerLocation"))
              .union(unmatched("grouping", quality.unmatched_groupings(spark, source_dir), "Grouping"))
              .union(unmatched("plan", unmatched_profiles(spark, source_dir), "Profile")))
    known = (names("status", read_table(spark, source_dir, "subscription_status"), "status")
             .union(names("server", read_table(spark, source_dir, "servers"), "Location"))
             .union(names("grouping", read_table(spark, source_dir, "group_manager"), "Name"))
             .union(names("plan", normalized.loaded_plans(spark, source_dir), "name")))
    for dimension in ("subscription_mode", "disconnection_mode", "connection_type"):
        known = known.union(names(dimension, read_table(spark, source_dir, dimension), "name"))
    return suggestions(values, known)


def client_sequence_numbers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Consecutive numbers 1..N of all records in scan order."""
    c = read_clients(spark, source_dir).select("src_ord")
    return with_sequence(c, "src_ord", "seq", start=1)
