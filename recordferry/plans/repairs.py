"""Repair of subscriptions that a stopped migration left without details."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordferry.operators.dedup import keep_first
from recordferry.plans.normalized import detail_rows
from recordferry.sources.tables import read_clients, read_table


def missing_details(subscriptions: DataFrame, details: DataFrame, clients: DataFrame) -> DataFrame:
    """One row per subscription without a detail row: the detail derived from
    the account's first client record, or ``repaired = false`` and NULLs if
    the export has no record of the account."""
    missing = subscriptions.select("id").join(details.select("id"), "id", "left_anti")
    records = clients.join(missing.select(F.col("id").alias("AccountNumber")), "AccountNumber", "left_semi")
    found = detail_rows(keep_first(records, ["AccountNumber"], "src_ord"), "src_ord")
    return (missing.join(found, "id", "left")
            .select("id", F.col("src_ord").isNotNull().alias("repaired"), "src_ord", "email", "mobile",
                    "mobile_alt", "facebook_url", "address"))


def backfill_subscriber_details(spark: SparkSession, source_dir: str) -> DataFrame:
    """Details that the stored subscriptions lack, and which cannot be repaired."""
    return missing_details(read_table(spark, source_dir, "subscription"),
                           read_table(spark, source_dir, "subscriber_detail"), read_clients(spark, source_dir))
