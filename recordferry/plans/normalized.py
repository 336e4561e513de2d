"""Normalized migration: legacy client records into the normalized schema.

For every account (non-NULL ``AccountNumber``, exact text) not yet in the
target, the account's first record (smallest ``src_ord``) becomes a
subscription with five resolved dimension keys, plus one row in each child
table (subscriber detail, login profile, installation). Every processed record
is logged with typed verdicts for its contacts, email and entry date; records
without an account number go to a rejects output.

Plan of the job: dimensions are loaded first and reduced to one id per name;
the client scan is filtered by the allow-list, reduced to one record per
account with a partial (map-side) aggregate, anti-joined with the existing
subscriptions, materialized once, then resolved against the broadcast
dimensions and projected into the four target tables.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordferry.functions import contacts, parsing, validation
from recordferry.operators.dedup import keep_first
from recordferry.operators.loading import insert_new
from recordferry.operators.lookups import lookup_id, lookup_id_like
from recordferry.plans import dimensions
from recordferry.session import materialize
from recordferry.sources.tables import read_clients, read_plans, read_table

# Default ids when a name matches no dimension row.
STATUS_DEFAULT = 1
PLAN_DEFAULT = 0
MODE_DEFAULT = 1
WIDE_STATUS_DEFAULT = 8

# Allow-list used by the restricted migration reports: the two main sites.
EXAMPLE_ALLOWED_SERVERS = ("NORTH HILLCREST", "SOUTH HILLCREST")

PLACEHOLDER_ACCOUNT = "0000000000"


def keep_allowed(clients: DataFrame, allowed: Sequence[str] = ()) -> DataFrame:
    """Records served from a listed location; an empty list keeps all."""
    if not allowed:
        return clients
    return clients.where(F.col("ServerLocation").isin(list(allowed)))


class Dimensions:
    """The dimension tables a normalized migration resolves against."""

    def __init__(self, plans: DataFrame, statuses: DataFrame, subscription_modes: DataFrame,
                 disconnection_modes: DataFrame, connection_types: DataFrame):
        self.plans = plans
        self.statuses = statuses
        self.subscription_modes = subscription_modes
        self.disconnection_modes = disconnection_modes
        self.connection_types = connection_types

    @classmethod
    def from_source(cls, spark: SparkSession, source_dir: str,
                    plans: DataFrame | None = None) -> "Dimensions":
        if plans is None:
            plans = loaded_plans(spark, source_dir)
        return cls(plans, read_table(spark, source_dir, "subscription_status"),
                   read_table(spark, source_dir, "subscription_mode"),
                   read_table(spark, source_dir, "disconnection_mode"),
                   read_table(spark, source_dir, "connection_type"))


def loaded_plans(spark: SparkSession, source_dir: str) -> DataFrame:
    """The plan table a first normalized load writes."""
    return dimensions.load_normalized_plans(dimensions.plan_candidates(read_plans(spark, source_dir)))


def resolve_modes(records: DataFrame, dims: Dimensions, default: int | None = MODE_DEFAULT) -> DataFrame:
    """Add the ids of the two modes and of the connection type."""
    df = lookup_id(records, "SubscriptionMode", dims.subscription_modes, "name", "id", default, "subscription_mode_id")
    df = lookup_id(df, "DisconnectionMode", dims.disconnection_modes, "name", "id", default, "disconnection_mode_id")
    return lookup_id(df, "ConnectionType", dims.connection_types, "name", "id", default, "connection_type_id")


def resolve_keys(records: DataFrame, dims: Dimensions, patterns_from: DataFrame | None = None,
                 defaults: bool = True) -> DataFrame:
    """Add the five dimension ids of the normalized schema. A value without a
    match gets its default id, or NULL if ``defaults`` is off."""
    df = lookup_id(records, "Status", dims.statuses, "status", "id", STATUS_DEFAULT if defaults else None, "status_id")
    df = lookup_id_like(df, "Profile", dims.plans, "name", "id", PLAN_DEFAULT if defaults else None, "plan_id",
                        patterns_from=patterns_from)
    return resolve_modes(df, dims, MODE_DEFAULT if defaults else None)


def new_account_records(clients: DataFrame, existing: DataFrame | None, unshuffled: bool = False) -> DataFrame:
    """First record of every account that is not yet a subscription."""
    return insert_new(clients, ["AccountNumber"], "src_ord", existing, ["id"], unshuffled)


def subscription_rows(resolved: DataFrame) -> DataFrame:
    date = parsing.parse_registration_date("DateEntry")
    return resolved.select(
        F.col("AccountNumber").alias("id"), "src_ord", "status_id", "plan_id",
        "connection_type_id", "subscription_mode_id", "disconnection_mode_id",
        F.col("ClientName").alias("name"), F.col("Note").alias("note"),
        F.col("ServerLocation").alias("server_name"),
        date.alias("registration_date"), date.alias("activation_date"))


def detail_rows(records: DataFrame, *more: str) -> DataFrame:
    """Subscriber details of client records, plus the columns named in ``more``."""
    ok = validation.is_valid_email("Email")
    return records.select(
        F.col("AccountNumber").alias("id"),
        F.when(ok, F.col("Email")).otherwise(F.lit("N/A")).alias("email"),
        contacts.clean_mobile("ContactNumber").alias("mobile"),
        contacts.clean_mobile_alt("ContactNumber").alias("mobile_alt"),
        F.col("Facebook").alias("facebook_url"), F.col("Address").alias("address"), *more)


def profile_rows(records: DataFrame) -> DataFrame:
    return records.select(
        F.col("AccountNumber").alias("id"), F.col("AuthenticationMode").alias("mode"),
        F.col("AccountName").alias("username"), F.col("Password").alias("password"))


def installation_rows(records: DataFrame) -> DataFrame:
    return records.select(
        F.col("AccountNumber").alias("id"),
        parsing.parse_registration_date("DateEntry").alias("date"),
        F.col("Address").alias("address"))


def import_log(clients: DataFrame) -> DataFrame:
    """One row per processed record with the name flag and typed verdicts.

    Passwords and other columns are never copied into the log.
    """
    verdicts = contacts.mobile_verdicts("ContactNumber")
    email_ok = validation.is_valid_email("Email")
    date_ok = parsing.parse_registration_date("DateEntry").isNotNull()
    return clients.select(
        "src_ord", "AccountNumber", "AccountName", "ClientName",
        contacts.contains_enye("ClientName").alias("with_enye"),
        verdicts["mobile_ok"].alias("mobile_ok"),
        verdicts["mobile_alt_ok"].alias("mobile_alt_ok"),
        email_ok.alias("email_ok"),
        verdicts["mobile_rejected"].alias("mobile_rejected"),
        verdicts["mobile_alt_rejected"].alias("mobile_alt_rejected"),
        F.when(~email_ok, F.col("Email")).alias("email_rejected"),
        F.when(~date_ok, F.col("DateEntry")).alias("date_rejected"))


def client_rejects(clients: DataFrame, *more: str) -> DataFrame:
    """Records that cannot become subscriptions: no account number. The columns
    named in ``more`` come along."""
    return (clients.where(F.col("AccountNumber").isNull())
            .select("src_ord", "AccountName", "ClientName",
                    F.lit("account_number").alias("reason"), *more))


def new_subscriptions(clients: DataFrame, existing: DataFrame | None, dims: Dimensions,
                      allowed: Sequence[str] = (),
                      materialized: bool = False) -> tuple[DataFrame, DataFrame]:
    """(subscriptions, source records) a normalized run inserts.

    The source records are one per new account, with all legacy columns.
    A job that writes the result passes ``materialized=True``: the records are
    then computed once, so the subscription row and its three children come
    from the same record and appends to the target cannot change them.
    """
    records = new_account_records(keep_allowed(clients, allowed), existing, unshuffled=materialized)
    if materialized:
        records = materialize(records)
    return subscription_rows(resolve_keys(records, dims, patterns_from=clients)), records


# --- queries over a source folder ------------------------------------------------

def _existing_subscriptions(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "subscription")


def normalized_subscriptions(spark: SparkSession, source_dir: str) -> DataFrame:
    """New subscriptions of one run against the stored subscription table."""
    subs, _ = new_subscriptions(read_clients(spark, source_dir),
                                _existing_subscriptions(spark, source_dir),
                                Dimensions.from_source(spark, source_dir))
    return subs


def normalized_subscriptions_allowed_servers(spark: SparkSession, source_dir: str) -> DataFrame:
    """New subscriptions when only two server locations are migrated."""
    subs, _ = new_subscriptions(read_clients(spark, source_dir),
                                _existing_subscriptions(spark, source_dir),
                                Dimensions.from_source(spark, source_dir),
                                allowed=EXAMPLE_ALLOWED_SERVERS)
    return subs


def normalized_first_load_subscriptions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subscriptions of a first run into an empty target."""
    subs, _ = new_subscriptions(read_clients(spark, source_dir), None,
                                Dimensions.from_source(spark, source_dir))
    return subs


def subscriptions_of_runs(batches: Sequence[DataFrame], existing: DataFrame | None,
                          dims: Dimensions) -> DataFrame:
    """Rows inserted by successive normalized runs, one run per batch of
    client records, each against the stored table plus every row the earlier
    runs inserted. A run's rows are staged before the next run reads them, as
    its writes would be."""
    inserted: list[DataFrame] = []
    stored = None if existing is None else existing.select("id")
    for i, batch in enumerate(batches):
        subs, _ = new_subscriptions(batch, stored, dims)
        if i < len(batches) - 1:
            subs = materialize(subs, "run")
            ids = subs.select("id")
            stored = ids if stored is None else stored.unionByName(ids)
        inserted.append(subs)
    return functools.reduce(DataFrame.unionByName, inserted)


def _children(spark: SparkSession, source_dir: str) -> DataFrame:
    return new_account_records(read_clients(spark, source_dir), _existing_subscriptions(spark, source_dir))


def normalized_subscriber_details(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subscriber detail rows of the new subscriptions."""
    return detail_rows(_children(spark, source_dir))


def normalized_subscription_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Login profile rows of the new subscriptions."""
    return profile_rows(_children(spark, source_dir))


def normalized_subscription_installations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Installation rows of the new subscriptions."""
    return installation_rows(_children(spark, source_dir))


def normalized_import_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-record import log of a run without allow-list."""
    return import_log(read_clients(spark, source_dir))


def normalized_client_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records quarantined for a missing account number."""
    return client_rejects(read_clients(spark, source_dir))


def normalized_load_servers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Servers a first normalized load inserts, with their scan position."""
    return dimensions.load_normalized_servers(read_table(spark, source_dir, "servers"))


def normalized_load_plans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plans a first normalized load inserts."""
    return loaded_plans(spark, source_dir)


def normalized_plan_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalog rows the normalized load rejects."""
    return dimensions.normalized_plan_rejects(
        dimensions.plan_candidates(read_plans(spark, source_dir)))


def normalized_load_groupings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups a first normalized load inserts."""
    return dimensions.load_normalized_groupings(read_table(spark, source_dir, "group_manager"))


def processed_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records a run processes, without and with the example allow-list."""
    c = read_clients(spark, source_dir)
    allowed = F.col("ServerLocation").isin(list(EXAMPLE_ALLOWED_SERVERS))
    return c.agg(F.count(F.lit(1)).alias("processed"),
                 F.count_if(F.coalesce(allowed, F.lit(False))).alias("allowed_processed"))


def allow_list_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records served from the two example locations."""
    c = keep_allowed(read_clients(spark, source_dir), EXAMPLE_ALLOWED_SERVERS)
    return c.select("src_ord", "AccountNumber", "ServerLocation")


def first_record_per_account(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each account's first record, the one the normalized migration keeps."""
    c = read_clients(spark, source_dir).select("AccountNumber", "src_ord")
    return keep_first(c, ["AccountNumber"], "src_ord", count_as="records")


def status_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Status ids of every record with the normalized and the wide default."""
    c = read_clients(spark, source_dir).select("src_ord", "Status")
    statuses = read_table(spark, source_dir, "subscription_status")
    df = lookup_id(c, "Status", statuses, "status", "id", STATUS_DEFAULT, "status_id_normalized")
    df = lookup_id(df, "Status", statuses, "status", "id", WIDE_STATUS_DEFAULT, "status_id_wide")
    return df.select("src_ord", "status_id_normalized", "status_id_wide")


def mode_lookups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subscription mode, disconnection mode and connection type ids."""
    c = read_clients(spark, source_dir).select(
        "src_ord", "SubscriptionMode", "DisconnectionMode", "ConnectionType")
    for key, table, out in [("SubscriptionMode", "subscription_mode", "subscription_mode_id"),
                            ("DisconnectionMode", "disconnection_mode", "disconnection_mode_id"),
                            ("ConnectionType", "connection_type", "connection_type_id")]:
        c = lookup_id(c, key, read_table(spark, source_dir, table), "name", "id", MODE_DEFAULT, out)
    df = c
    return df.select("src_ord", "subscription_mode_id", "disconnection_mode_id",
                     "connection_type_id")
