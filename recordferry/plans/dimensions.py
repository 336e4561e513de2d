"""Loads of the plan catalog, customer groups and access servers.

Both target schemas key plans by (name, parsed speed, unit), groups by name
and servers by location. Ids follow the catalog's scan order and are assigned
before duplicates and rejects are dropped, so skipped rows leave gaps. The
wide schema seeds an ``UNKNOWN`` member with id 1 ahead of the source rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordferry.functions import parsing
from recordferry.operators.loading import insert_if_absent, with_unknown_member
from recordferry.operators.sequence import with_sequence

UNKNOWN = "UNKNOWN"
UNKNOWN_ID = 1


def numbered(df: DataFrame, start: int) -> DataFrame:
    """``df`` with ``id`` = ``start`` + rank of ``src_ord``."""
    return with_sequence(df, "src_ord", "id", start=start)


def next_id(existing: DataFrame | None) -> int:
    """First free id of a wide dimension: above the stored ids, or next to the
    ``UNKNOWN`` member in an empty table."""
    top = None if existing is None else existing.agg(F.max("id")).first()[0]
    return (top or UNKNOWN_ID) + 1


def plan_candidates(net_plan: DataFrame, id_start: int = 1) -> DataFrame:
    """Every catalog row with its id, parsed speed and unit, price in
    hundredths (NULL when not integer text) and description."""
    rows = numbered(net_plan, id_start)
    speed = parsing.parse_speed("Speed")
    unit = parsing.parse_unit("Speed")
    # the legacy Name and Price are kept as source_name and source_price:
    # column names resolve case-insensitively, so "Name" would clash with "name"
    return rows.select(
        "id", "src_ord", F.col("Name").alias("source_name"), F.col("Price").alias("source_price"),
        F.col("Name").alias("name"),
        parsing.plan_description("Name", speed, unit).alias("description"),
        speed.alias("speed"), unit.alias("unit"),
        parsing.to_minor_units("Price").alias("price"),
        F.col("Tx").alias("tx"), F.col("Rx").alias("rx"))


# --- normalized schema -------------------------------------------------------

NORMALIZED_PLAN_COLUMNS = ["id", "name", "description", "speed", "unit", "price", "tx", "rx"]


def normalized_plan_rejects(candidates: DataFrame) -> DataFrame:
    """Rows the normalized load rejects: NULL name, or a price that is not
    integer text."""
    reason = (F.when(F.col("source_name").isNull(), F.lit("name"))
              .when(F.col("price").isNull(), F.lit("price")))
    return (candidates.where(reason.isNotNull())
            .select("src_ord", "id", F.col("source_name").alias("Name"),
                    F.col("source_price").alias("Price"), reason.alias("reason")))


def load_normalized_plans(candidates: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Plans a normalized load inserts: accepted rows whose (name, speed,
    unit) is new, the first by id winning."""
    accepted = candidates.where(F.col("name").isNotNull() & F.col("price").isNotNull())
    rows = accepted.select(*NORMALIZED_PLAN_COLUMNS)
    return insert_if_absent(rows, ["name", "speed", "unit"], "id", existing)


def normalized_server_rows(servers: DataFrame) -> DataFrame:
    return servers.select(
        "src_ord", F.col("Location").alias("name"), F.col("Location").alias("location"),
        F.col("Address").alias("host"), F.col("Port").alias("port"),
        F.col("User").alias("username"), F.col("Password").alias("password"))


def load_normalized_servers(servers: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Servers a normalized load inserts: one per location, first wins; NULL
    locations are always inserted."""
    return insert_if_absent(normalized_server_rows(servers), ["location"], "src_ord", existing)


def load_normalized_groupings(groups: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Groups a normalized load inserts: one per distinct name, first wins."""
    rows = groups.select("src_ord", F.col("Name").alias("name"))
    return insert_if_absent(rows, ["name"], "src_ord", existing)


# --- wide schema -------------------------------------------------------------

WIDE_PLAN_COLUMNS = ["id", "name", "description", "speed", "unit", "price", "tag", "tx", "rx"]


def wide_plan_rejects(candidates: DataFrame) -> DataFrame:
    """Rows the wide load rejects: a price that is not integer text."""
    return candidates.where(F.col("price").isNull()).select(
        "src_ord", "id", F.col("source_name").alias("Name"), F.col("source_price").alias("Price"))


def load_wide_plans(net_plan: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Plans a wide load inserts: ``UNKNOWN`` as id 1, then catalog rows with
    ids after the stored ones, skipping rows whose key an earlier row holds."""
    candidates = plan_candidates(net_plan, id_start=next_id(existing))
    rows = (candidates.where(F.col("price").isNotNull())
            .select("id", "name", F.col("name").alias("description"), "speed", "unit",
                    "price", F.col("name").alias("tag"), "tx", "rx"))
    seeded = with_unknown_member(
        rows, {"name": UNKNOWN, "description": UNKNOWN, "speed": 0, "unit": "Mbps",
               "price": 0, "tag": UNKNOWN, "tx": "0", "rx": "0"},
        order="id", unknown_order=UNKNOWN_ID)
    return insert_if_absent(seeded, ["name", "speed", "unit"], "id", existing)


def load_wide_groupings(groups: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Groups a wide load inserts: ``UNKNOWN`` as id 1, then one per name."""
    rows = numbered(groups, next_id(existing)).select("id", F.col("Name").alias("name"))
    seeded = with_unknown_member(rows, {"name": UNKNOWN}, order="id", unknown_order=UNKNOWN_ID)
    return insert_if_absent(seeded, ["name"], "id", existing)


def load_wide_servers(servers: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Servers a wide load inserts: ``UNKNOWN`` as id 1, then one per location."""
    rows = numbered(servers, next_id(existing)).select(
        "id", F.col("Location").alias("location"), F.col("Address").alias("host_addr"),
        F.col("Port").alias("port"), F.col("User").alias("user"),
        F.col("Password").alias("password"))
    seeded = with_unknown_member(
        rows, {c: UNKNOWN for c in ["location", "host_addr", "port", "user", "password"]},
        order="id", unknown_order=UNKNOWN_ID)
    return insert_if_absent(seeded, ["location"], "id", existing)
