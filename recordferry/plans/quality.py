"""Data-quality reports over the legacy exports and the stored target state.

They answer, before or after a migration, which values will fall back to
defaults, which records collide or disagree, and what an earlier interrupted
run left behind. All are grouped aggregates (partial aggregation before the
shuffle, so skewed locations or the placeholder account stay cheap) or anti-
and semi-joins on the tables' keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordferry.functions import contacts, parsing, validation
from recordferry.operators.components import connected_components
from recordferry.operators.dedup import keep_first
from recordferry.operators.joins import broadcast_if_small
from recordferry.operators.lookups import lookup_id
from recordferry.operators.matching import match_owners
from recordferry.plans.normalized import PLACEHOLDER_ACCOUNT, STATUS_DEFAULT
from recordferry.session import materialize
from recordferry.sources.schemas import CLIENT_COLUMNS
from recordferry.sources.tables import read_bills, read_clients, read_plans, read_table

# Relative standard deviation asked of the distinct-count sketch: the
# reported estimate stays well within 5% of the exact count.
APPROX_DISTINCT_RSD = 0.01

# Characters that make a value "padded" when they start or end it.
PAD_CHARACTERS = " \t\n\r"


def contact_quality_by_server(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per server location: records, accounts, failed email and phone checks."""
    c = read_clients(spark, source_dir)
    bad_email = ~validation.is_valid_email("Email")
    bad_phone = ~validation.is_valid_mobile("ContactNumber")
    return c.groupBy("ServerLocation").agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("AccountNumber").alias("accounts"),
        F.count_if(bad_email).alias("bad_email"),
        F.count_if(bad_phone).alias("bad_phone"),
        F.count_if(bad_email & bad_phone).alias("bad_both"))


def approx_distinct_accounts_by_server(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per server location: exact records and a sketch of distinct accounts."""
    c = read_clients(spark, source_dir)
    return c.groupBy("ServerLocation").agg(
        F.count(F.lit(1)).alias("records"),
        F.approx_count_distinct("AccountNumber", APPROX_DISTINCT_RSD).cast("double")
        .alias("approx_accounts"))


def duplicate_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts with several records: counts, span and how much they disagree."""
    c = read_clients(spark, source_dir).where(F.col("AccountNumber").isNotNull())
    # distinct records ignoring src_ord: a digest stands for the legacy
    # columns, so notes of several KB are not shuffled
    compared = ["ClientName", "Email", "ContactNumber", "Status", "Profile"]
    record = F.sha2(F.to_json(F.struct(*CLIENT_COLUMNS)), 256).alias("_record")
    variants = c.select("AccountNumber", "src_ord", record, *compared).groupBy("AccountNumber", "_record", *compared).agg(
        F.count(F.lit(1)).alias("_n"), F.min("src_ord").alias("_first"),
        F.max("src_ord").alias("_last"))
    per_account = variants.groupBy("AccountNumber").agg(
        F.sum("_n").alias("records"), F.count(F.lit(1)).alias("_variants"),
        F.min("_first").alias("first_src_ord"), F.max("_last").alias("last_src_ord"),
        *[F.countDistinct(col).alias(out) for col, out in [
            ("ClientName", "names"), ("Email", "emails"), ("ContactNumber", "contacts"),
            ("Status", "statuses"), ("Profile", "profiles")]])
    return (per_account.where(F.col("records") >= 2)
            .select("AccountNumber", "records", "first_src_ord", "last_src_ord",
                    (F.col("records") - F.col("_variants")).alias("copies"),
                    "names", "emails", "contacts", "statuses", "profiles"))


def placeholder_account_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records under the placeholder account, flagging the one that is kept."""
    c = read_clients(spark, source_dir).where(F.col("AccountNumber") == PLACEHOLDER_ACCOUNT)
    # the kept record's scan position is a single value, computed by a
    # partial aggregate and passed back as a literal
    first = c.agg(F.min("src_ord")).first()[0]
    kept = F.coalesce(F.col("src_ord") == F.lit(first), F.lit(False))
    return c.select("src_ord", "AccountName", "ClientName", "ServerLocation", "DateEntry",
                    kept.alias("kept"))


def _value_counts(c: DataFrame, column: str) -> DataFrame:
    return c.groupBy(column).agg(F.count(F.lit(1)).alias("records"))


def unmatched_dimension_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Client values (NULL included) that match no name of their dimension."""
    c = read_clients(spark, source_dir)
    pairs = F.explode(F.array(*[
        F.struct(F.lit(dim).alias("dimension"), F.col(col).alias("value"))
        for dim, col in [("status", "Status"), ("subscription_mode", "SubscriptionMode"),
                         ("disconnection_mode", "DisconnectionMode"),
                         ("connection_type", "ConnectionType")]]))
    counts = (c.select(pairs.alias("p")).select("p.dimension", "p.value")
              .groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("records")))
    names = read_table(spark, source_dir, "subscription_status").select(
        F.lit("status").alias("dimension"), F.col("status").alias("value"))
    for dim in ["subscription_mode", "disconnection_mode", "connection_type"]:
        names = names.unionByName(read_table(spark, source_dir, dim).select(
            F.lit(dim).alias("dimension"), F.col("name").alias("value")))
    # code tables are small; the anti-join side is broadcast once its size is checked
    return counts.join(broadcast_if_small(names.distinct()), ["dimension", "value"], "left_anti")


def unmatched_server_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Server locations (NULL included) that match no access server."""
    c = read_clients(spark, source_dir)
    counts = c.groupBy("ServerLocation").agg(
        F.count(F.lit(1)).alias("records"), F.countDistinct("AccountNumber").alias("accounts"))
    servers = read_table(spark, source_dir, "servers").select(
        F.col("Location").alias("ServerLocation")).distinct()
    return counts.join(servers, "ServerLocation", "left_anti")


def unmatched_groupings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group names (NULL included) that match no customer group."""
    counts = _value_counts(read_clients(spark, source_dir), "Grouping")
    groups = read_table(spark, source_dir, "group_manager").select(
        F.col("Name").alias("Grouping")).distinct()
    return counts.join(groups, "Grouping", "left_anti")


def plan_catalog_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalog rows colliding on (name, speed, unit), skipped at load."""
    p = read_plans(spark, source_dir).where(F.col("Name").isNotNull())
    keyed = p.select("src_ord", "Name", "Price", parsing.parse_speed("Speed").alias("speed"),
                     parsing.parse_unit("Speed").alias("unit"))
    return (keyed.groupBy("Name", "speed", "unit")
            .agg(F.count(F.lit(1)).alias("rows"), F.min("src_ord").alias("first_src_ord"),
                 F.countDistinct("Price").alias("prices"))
            .where(F.col("rows") >= 2))


def bills_without_client(spark: SparkSession, source_dir: str) -> DataFrame:
    """Printed bills whose account matches no client record (NULL included)."""
    bills = read_bills(spark, source_dir)
    accounts = (read_clients(spark, source_dir).select("AccountNumber")
                .where(F.col("AccountNumber").isNotNull()).distinct())
    return bills.join(accounts, "AccountNumber", "left_anti").select(
        "src_ord", "AccountNumber", "AccountName", "Type", "amount_due")


def entry_date_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records whose entry date the normalized migration stores as NULL."""
    c = read_clients(spark, source_dir)
    return (c.where(parsing.parse_registration_date("DateEntry").isNull())
            .select("src_ord", "AccountNumber", "DateEntry"))


def existing_subscription_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored subscriptions compared field by field with their first record."""
    subs = read_table(spark, source_dir, "subscription")
    c = read_clients(spark, source_dir).select(
        "src_ord", "AccountNumber", "Status", "ClientName", "ServerLocation", "DateEntry")
    firsts = keep_first(c, ["AccountNumber"], "src_ord")
    firsts = lookup_id(firsts, "Status", read_table(spark, source_dir, "subscription_status"),
                       "status", "id", STATUS_DEFAULT, "_status_id")
    firsts = firsts.withColumn("_date", parsing.parse_registration_date("DateEntry"))
    joined = subs.join(firsts, subs["id"] == firsts["AccountNumber"], "inner")

    def differs(a: str, b: str):
        return ~F.col(a).eqNullSafe(F.col(b))

    return joined.select(
        "id", differs("status_id", "_status_id").alias("status_differs"),
        differs("name", "ClientName").alias("name_differs"),
        differs("server_name", "ServerLocation").alias("server_differs"),
        differs("registration_date", "_date").alias("date_differs"))


def subscriptions_without_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subscriptions with no subscriber detail row."""
    subs = read_table(spark, source_dir, "subscription")
    details = read_table(spark, source_dir, "subscriber_detail").select("id")
    return subs.join(details, "id", "left_anti").select("id", "name", "registration_date")


def orphan_subscriber_details(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subscriber details whose subscription does not exist."""
    details = read_table(spark, source_dir, "subscriber_detail")
    subs = read_table(spark, source_dir, "subscription").select("id")
    users = (read_table(spark, source_dir, "portal_user")
             .select(F.col("username").alias("id"), F.lit(True).alias("_user")).distinct())
    orphans = details.join(subs, "id", "left_anti")
    return orphans.join(users, "id", "left").select(
        "id", "email", "mobile", F.coalesce("_user", F.lit(False)).alias("has_user"))


def detail_contact_recheck(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored contacts re-checked against the audit rules."""
    d = read_table(spark, source_dir, "subscriber_detail")
    return d.select("id", validation.is_valid_email("email").alias("email_valid"),
                    validation.is_valid_mobile("mobile").alias("mobile_valid"),
                    validation.is_valid_mobile("mobile_alt").alias("mobile_alt_valid"))


def client_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per legacy column: NULLs, empty strings, padded values, distinct values."""
    c = read_clients(spark, source_dir)
    cells = c.select(F.explode(F.array(*[
        F.struct(F.lit(col).alias("column_name"), F.col(col).alias("value"))
        for col in CLIENT_COLUMNS])).alias("cell")).select("cell.column_name", "cell.value")
    pad = f"[{PAD_CHARACTERS.encode('unicode_escape').decode()}]"
    padded = (F.col("value") != "") & F.col("value").rlike(f"^{pad}|{pad}\\z")
    # one row per distinct (column, value), long values as digests: the partial
    # aggregate collapses repeated values on every task before the shuffle
    short = F.when(F.length("value") > 64, F.sha2("value", 256)).otherwise(F.col("value"))
    values = (cells.select("column_name", short.alias("value"), padded.alias("padded"))
              .groupBy("column_name", "value", "padded").agg(F.count(F.lit(1)).alias("n")))
    return values.groupBy("column_name").agg(
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
        F.coalesce(F.sum(F.when(F.col("value") == "", F.col("n"))), F.lit(0)).alias("empties"),
        F.coalesce(F.sum(F.when(F.col("padded"), F.col("n"))), F.lit(0)).alias("padded"),
        F.count("value").alias("distinct_values"))


def migration_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where every client record goes in one normalized run."""
    c = read_clients(spark, source_dir)
    per_key = c.groupBy("AccountNumber").agg(F.count(F.lit(1)).alias("n"))
    present = (read_table(spark, source_dir, "subscription").select(F.col("id").alias("AccountNumber"))
               .where(F.col("AccountNumber").isNotNull()).distinct()
               .withColumn("_present", F.lit(True)))
    keyed = per_key.join(present, "AccountNumber", "left")
    has_key = F.col("AccountNumber").isNotNull()
    is_present = has_key & F.coalesce(F.col("_present"), F.lit(False))
    out = keyed.agg(
        F.sum("n").alias("source_records"),
        F.coalesce(F.sum(F.when(~has_key, F.col("n"))), F.lit(0)).alias("null_account"),
        F.count_if(has_key).alias("accounts"),
        F.coalesce(F.sum(F.when(has_key, F.col("n") - 1)), F.lit(0)).alias("duplicate_records"),
        F.count_if(is_present).alias("already_present"),
        F.coalesce(F.sum(F.when(F.col("AccountNumber") == PLACEHOLDER_ACCOUNT, F.col("n"))),
                   F.lit(0)).alias("placeholder_records"))
    return out.select(
        F.coalesce("source_records", F.lit(0)).cast("long").alias("source_records"),
        F.col("null_account").cast("long"), F.col("accounts").cast("long"),
        F.col("duplicate_records").cast("long"), F.col("already_present").cast("long"),
        (F.col("accounts") - F.col("already_present")).cast("long").alias("inserted"),
        F.col("placeholder_records").cast("long"))


def contact_keys() -> Column:
    """The contacts that tell a customer: sorted, each once, and none for most
    placeholders and typing errors.

    A valid email counts in lower case; mobiles are the stored numbers (first two
    contact parts) that pass the mobile rule, with white space removed.
    """
    def mobile_key(m):
        return F.when(validation.is_valid_mobile(m),
                      F.concat(F.lit("m:"), F.regexp_replace(m, r"(?U)\s", "")))

    email_key = F.when(validation.is_valid_email("Email"), F.concat(F.lit("e:"), F.lower("Email")))
    keys = F.array(email_key, mobile_key(contacts.clean_mobile("ContactNumber")), mobile_key(contacts.clean_mobile_alt("ContactNumber")))
    return F.array_sort(F.array_distinct(F.array_compact(keys)))


def account_contacts(clients: DataFrame) -> DataFrame:
    """``(AccountNumber, key)`` for every contact key of a record."""
    return clients.where(F.col("AccountNumber").isNotNull()).select("AccountNumber", F.explode(contact_keys()).alias("key"))


def shared_contacts(edges: DataFrame) -> DataFrame:
    """The rows of ``(AccountNumber, key)`` whose contact several accounts have.
    The others link nothing, and need not be moved in every round of the search
    for groups."""
    edges = materialize(edges, "contacts")
    # numbers are aggregated without sorting, texts are not
    account = F.xxhash64("AccountNumber")
    shared = materialize(edges.groupBy("key").agg(F.min(account).alias("low"), F.max(account).alias("high"))
                         .where("low < high").select("key"), "shared-contacts")
    return edges.join(broadcast_if_small(shared), "key", "left_semi").select("AccountNumber", "key")


def accounts_sharing_contacts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts linked, directly or through others, by a shared contact."""
    edges = shared_contacts(account_contacts(read_clients(spark, source_dir)))
    labels = connected_components(edges, node="AccountNumber", key="key")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return (labels.join(sizes.where(F.col("group_size") >= 2), "component")
            .select("AccountNumber", F.col("component").alias("group_id"), "group_size"))


def placeholder_account_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every record under the placeholder account, how many real accounts
    share a contact with it, and which one if there is just one.

    Records with the same contacts are looked up once, so a contact that a large
    share of all records has costs no more than any other.
    """
    clients = read_clients(spark, source_dir)
    records = clients.where(F.col("AccountNumber") == PLACEHOLDER_ACCOUNT).select("src_ord", contact_keys().alias("keys"))
    owned = account_contacts(clients.where(F.col("AccountNumber") != PLACEHOLDER_ACCOUNT)).withColumnRenamed("AccountNumber", "owner")
    askers = records.select(F.col("keys").alias("asker")).distinct()
    found = match_owners(askers.select("asker", F.explode("asker").alias("key")), owned)
    return (records.join(found, F.col("keys") == F.col("asker"), "left")
            .select("src_ord", F.coalesce("owners", F.lit(0)).alias("candidates"), F.col("owner").alias("matched_account")))
