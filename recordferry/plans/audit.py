"""Contact audit: records with no usable email or no usable phone.

One pruned scan of the client export; each record yields one row per failed
check, labelled by report (``No_emails``, ``No_phone``). No shuffle is needed:
the labels are exploded from an array built per record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordferry.functions import contacts, validation
from recordferry.functions.validation import is_valid_email, is_valid_mobile
from recordferry.sources.schemas import CONTACT_REPORT_COLUMNS
from recordferry.sources.tables import read_clients

NO_EMAILS = "No_emails"
NO_PHONE = "No_phone"
REPORT_COLUMNS = ["src_ord", *CONTACT_REPORT_COLUMNS]


def failed_contact_checks(clients: DataFrame) -> DataFrame:
    """One row per client record and failed check, with a ``report`` label."""
    labels = F.filter(
        F.array(F.when(~is_valid_email("Email"), F.lit(NO_EMAILS)),
                F.when(~is_valid_mobile("ContactNumber"), F.lit(NO_PHONE))),
        lambda x: x.isNotNull())
    return clients.select(F.explode(labels).alias("report"), *REPORT_COLUMNS)


def invalid_email_rows(clients: DataFrame) -> DataFrame:
    return clients.where(~is_valid_email("Email")).select(*REPORT_COLUMNS)


def invalid_phone_rows(clients: DataFrame) -> DataFrame:
    return clients.where(~is_valid_mobile("ContactNumber")).select(*REPORT_COLUMNS)


def contact_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records with no usable email or phone, labelled by report."""
    return failed_contact_checks(read_clients(spark, source_dir))


def invalid_emails(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records whose email fails validation, duplicates kept."""
    return invalid_email_rows(read_clients(spark, source_dir))


def invalid_phones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records whose whole contact cell is not one valid mobile number."""
    return invalid_phone_rows(read_clients(spark, source_dir))


def unreachable_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts that no record gives a usable email or mobile number for, with
    the names and addresses of their last record, to follow up by other means."""
    trimmed = F.transform(contacts.split_contacts("ContactNumber"), lambda part: F.regexp_replace(part, r"(?U)^\s+|\s+$", ""))
    usable = validation.is_valid_email("Email") | F.coalesce(
        F.exists(trimmed, lambda part: validation.is_valid_mobile(part, allow_plus=True)), F.lit(False))
    last = F.max(F.struct("src_ord", "ClientName", "Facebook", "Address")).alias("last")
    return (read_clients(spark, source_dir).where(F.col("AccountNumber").isNotNull())
            .groupBy("AccountNumber").agg(F.count(F.lit(1)).alias("records"), last, F.max(usable).alias("reachable"))
            .where(~F.col("reachable"))
            .select("AccountNumber", "records", F.col("last.src_ord").alias("last_src_ord"),
                    "last.ClientName", "last.Facebook", "last.Address"))
