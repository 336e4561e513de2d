"""Import of printed bills, after the client records have been migrated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordferry.session import materialize, releases_staging
from recordferry.sources.sinks import write_table
from recordferry.sources.tables import read_clients, read_table

# "PHP 1,499.00", "-12" or "999.5": commas part every three digits or none.
AMOUNT_PATTERN = r"^(?:PHP )?(-?)([0-9]+|[0-9]{1,3}(?:,[0-9]{3})+)(?:\.([0-9]{1,2}))?$"


def amount_in_hundredths(amount: Column) -> Column:
    """A printed amount as integer hundredths; NULL when it is no amount or
    too large for a long."""
    text = F.regexp_replace(amount, r"(?U)^\s+|\s+$", "")
    whole = F.regexp_replace(F.regexp_extract(text, AMOUNT_PATTERN, 2), ",", "")
    cents = F.rpad(F.regexp_extract(text, AMOUNT_PATTERN, 3), 2, "0")
    return F.when(text.rlike(AMOUNT_PATTERN) & ~text.endswith("\n"),
                  F.concat(F.regexp_extract(text, AMOUNT_PATTERN, 1), whole, cents).try_cast("long"))


def imported_bills(bills: DataFrame, clients: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Every bill with its amount and the reason to reject it, if any.

    A bill needs a known subscription: one that is stored, or that the
    migration makes of a client record."""
    known = (subscriptions.select(F.col("id").alias("_known")).union(clients.select("AccountNumber"))
             .where(F.col("_known").isNotNull()).distinct())
    amount = amount_in_hundredths(F.col("AmountDue"))
    reason = F.when(F.col("_known").isNull(), "account").when(F.col("amount_minor").isNull(), "amount")
    return (bills.withColumn("amount_minor", amount).join(known, F.col("AccountNumber") == F.col("_known"), "left")
            .select("src_ord", "AccountNumber", "Type", "amount_minor", reason.alias("reject_reason")))


def import_bills(spark: SparkSession, source_dir: str) -> DataFrame:
    """The printed bills of a source folder, usable or rejected."""
    return imported_bills(read_table(spark, source_dir, "bill_print"), read_clients(spark, source_dir),
                          read_table(spark, source_dir, "subscription"))


@releases_staging
def write_bills(spark: SparkSession, source_dir: str, target_dir: str, reports_dir: str) -> None:
    """Write usable bills as a target table and rejected ones as a report;
    a rerun replaces both."""
    bills = materialize(import_bills(spark, source_dir), "bills")
    write_table(bills.where("reject_reason IS NULL").drop("reject_reason"), f"{target_dir}/bill", mode="overwrite")
    write_table(bills.where("reject_reason IS NOT NULL"), f"{reports_dir}/bill_rejects", mode="overwrite")
