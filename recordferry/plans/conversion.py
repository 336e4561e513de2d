"""Subscriptions of the wide schema, turned into normalized ones.

The wide tables hold all that the normalized ones need, so the legacy export is
not read again. Wide ids are translated by what they name.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordferry.functions.parsing import wall_clock
from recordferry.operators.joins import broadcast_if_small
from recordferry.plans import normalized, wide
from recordferry.plans.cleaning import DEFAULT_AS_OF
from recordferry.plans.dimensions import UNKNOWN_ID
from recordferry.session import materialize
from recordferry.sources.tables import read_clients, read_table


def converted_records(subscriptions: DataFrame, plans: DataFrame, servers: DataFrame, dims: normalized.Dimensions,
                      existing: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Wide subscriptions whose id is not in ``existing``, as client records with
    the ids of the normalized dimensions.

    The unknown plan, server and status become the normalized defaults. ``as_of``
    is the time that the wide migration stored for dates it could not read; they
    are NULL here. The wide tables do not hold a login's mode.
    """
    key = ["name", "speed", "unit"]
    plan_ids = (plans.where(F.col("id") != UNKNOWN_ID).select(F.col("id").alias("plan_id"), *key)
                .join(dims.plans.groupBy(*key).agg(F.min("id").alias("_plan")), key).select("plan_id", "_plan"))
    locations = servers.where(F.col("id") != UNKNOWN_ID).select(F.col("id").alias("server_id"), F.col("location").alias("ServerLocation"))
    new = subscriptions.join(existing.select("id").where("id IS NOT NULL"), "id", "left_anti")
    date = F.when(F.col("reg_date") != wall_clock(as_of), F.date_format("reg_date", "yyyy-MM-dd"))
    status = F.when(F.col("status_id") == wide.STATUS_DEFAULT, normalized.STATUS_DEFAULT).otherwise(F.col("status_id"))
    records = (new.join(broadcast_if_small(plan_ids), "plan_id", "left").join(broadcast_if_small(locations), "server_id", "left")
               .select(F.col("id").alias("AccountNumber"), "src_ord", status.cast("long").alias("status_id"),
                       F.coalesce("_plan", F.lit(normalized.PLAN_DEFAULT)).cast("long").alias("plan_id"),
                       F.col("name").alias("ClientName"), F.col("note").alias("Note"), "ServerLocation",
                       date.alias("DateEntry"), F.col("email").alias("Email"), F.col("cpnum_1").alias("ContactNumber"),
                       F.col("fb_link").alias("Facebook"), F.col("installation_address").alias("Address"),
                       F.col("sub_mode").alias("SubscriptionMode"), F.col("dc_mode").alias("DisconnectionMode"),
                       F.col("conn_type").alias("ConnectionType"), F.col("acc_name").alias("AccountName"),
                       F.col("password").alias("Password"), F.lit(None).cast("string").alias("AuthenticationMode")))
    return normalized.resolve_modes(records, dims)


def convert_wide_subscriptions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalized subscriptions made from the state that a wide migration leaves."""
    dims = wide.WideDimensions.from_source(spark, source_dir)
    state = materialize(wide.latest_subscription_rows(read_clients(spark, source_dir), dims), "wide-state")
    records = converted_records(state, dims.plans, dims.servers, normalized.Dimensions.from_source(spark, source_dir),
                                read_table(spark, source_dir, "subscription"))
    return normalized.subscription_rows(records).drop("src_ord")
