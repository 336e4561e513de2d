"""Customers filed together under the placeholder account number.

The migration would keep one record of them all. Here their records are told
apart by customer, matched with the real accounts that share a contact, and
those that match none get a new account number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordferry.operators.codes import free_codes
from recordferry.operators.components import connected_components
from recordferry.operators.matching import match_owners
from recordferry.plans.normalized import PLACEHOLDER_ACCOUNT
from recordferry.plans.quality import account_contacts, contact_keys
from recordferry.session import materialize
from recordferry.sources import schemas
from recordferry.sources.schemas import CLIENT_COLUMNS
from recordferry.sources.tables import read_clients, read_table

ACCOUNT_DIGITS = 10


def placeholder_customers(clients: DataFrame) -> DataFrame:
    """``(src_ord, customer, customer_key, candidates, matched_account)`` for every
    record under the placeholder account.

    Records belong to one customer if they share a contact or are equal, directly
    or through others. ``customer`` is the customer's first position and
    ``customer_key`` a digest of that record, the same in a later export.
    ``candidates`` counts the real accounts that share a contact with any of the
    customer's records; ``matched_account`` names it if there is just one.
    """
    content = F.sha2(F.to_json(F.struct(*CLIENT_COLUMNS)), 256)
    records = materialize(clients.where(F.col("AccountNumber") == PLACEHOLDER_ACCOUNT)
                          .select("src_ord", content.alias("record"), contact_keys().alias("keys")), "placeholder-records")
    edges = records.select("src_ord", F.explode(F.concat("keys", F.array(F.concat(F.lit("r:"), "record")))).alias("key"))
    labels = connected_components(edges, node="src_ord", key="key").withColumnRenamed("component", "customer")
    owned = account_contacts(clients.where(F.col("AccountNumber") != PLACEHOLDER_ACCOUNT)).withColumnRenamed("AccountNumber", "owner")
    asked = edges.join(labels, "src_ord").select(F.col("customer").alias("asker"), "key")
    found = match_owners(asked, owned).withColumnRenamed("asker", "customer")
    first = records.select(F.col("src_ord").alias("customer"), F.col("record").alias("customer_key"))
    return (labels.join(first, "customer").join(found, "customer", "left")
            .select("src_ord", "customer", "customer_key", F.coalesce("owners", F.lit(0)).cast("long").alias("candidates"),
                    F.col("owner").alias("matched_account")))


def assigned_accounts(customers: DataFrame, clients: DataFrame, subscription_ids: DataFrame,
                      stored: DataFrame | None = None) -> DataFrame:
    """``(customer_key, account)``: a free account number for every customer
    without candidates that has none in ``stored``."""
    new = customers.where("candidates = 0").select("customer_key")
    taken = clients.select("AccountNumber").union(subscription_ids)
    if stored is not None:
        new = new.join(stored, "customer_key", "left_anti")
        taken = taken.union(stored.select("account"))

    def number(attempt: int):
        hashed = F.pmod(F.xxhash64("customer_key", F.lit(attempt)), F.lit(10 ** ACCOUNT_DIGITS))
        return F.lpad(hashed.cast("string"), ACCOUNT_DIGITS, "0")

    return free_codes(new, "customer_key", number, taken).withColumnRenamed("code", "account")


def records_with_accounts(clients: DataFrame, customers: DataFrame, assigned: DataFrame) -> DataFrame:
    """The first client record of every customer with a new account, under it."""
    firsts = (customers.where("candidates = 0 AND src_ord = customer").join(assigned, "customer_key")
              .select("src_ord", F.col("account").alias("_account")))
    return clients.join(firsts, "src_ord").withColumn("AccountNumber", F.col("_account")).select(
        schemas.CLIENT.fieldNames())


def migrate_placeholder_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer of every record under the placeholder account, and the
    account it belongs to or gets."""
    clients = read_clients(spark, source_dir)
    customers = materialize(placeholder_customers(clients), "customers")
    assigned = assigned_accounts(customers, clients, read_table(spark, source_dir, "subscription").select("id"))
    return customers.join(assigned, "customer_key", "left").select(
        "src_ord", "customer", "candidates", "matched_account", F.col("account").alias("new_account"))
