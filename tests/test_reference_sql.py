"""Every query compared with its reference SQL, run in DuckDB on the same
tables: the smallest scale factor and the copy with nulls and repeated keys."""

import os

import duckdb
import pytest

from recordferry.plans import (
    audit, cleaning, conversion, landing, lookups_report, normalized, quality, reference_sql)
from recordferry.streaming import jobs as streaming

from compare import duck_views, rows

TABLES = ["client", "net_plan", "group_manager", "servers", "bill_print", "subscription_status",
          "subscription_mode", "disconnection_mode", "connection_type", "subscription",
          "subscriber_detail", "portal_user"]

QUERIES = {
    "contact_audit": audit.contact_audit,
    "invalid_emails": audit.invalid_emails,
    "invalid_phones": audit.invalid_phones,
    "email_validity": cleaning.email_validity,
    "mobile_validity": cleaning.mobile_validity,
    "plan_speed_units": cleaning.plan_speed_units,
    "plan_tx_rx_integers": cleaning.plan_tx_rx_integers,
    "plan_price_minor_units": cleaning.plan_price_minor_units,
    "plan_descriptions": cleaning.plan_descriptions,
    "entry_date_parse": cleaning.entry_date_parse,
    "split_contact_numbers": cleaning.split_contact_numbers,
    "clean_contact_numbers": cleaning.clean_contact_numbers,
    "clean_emails": cleaning.clean_emails,
    "enye_flags": cleaning.enye_flags,
    "scan_bills": cleaning.scan_bills,
    "status_lookup": normalized.status_lookup,
    "mode_lookups": normalized.mode_lookups,
    "first_record_per_account": normalized.first_record_per_account,
    "allow_list_filter": normalized.allow_list_filter,
    "processed_count": normalized.processed_count,
    "normalized_load_servers": normalized.normalized_load_servers,
    "normalized_load_plans": normalized.normalized_load_plans,
    "normalized_plan_rejects": normalized.normalized_plan_rejects,
    "normalized_load_groupings": normalized.normalized_load_groupings,
    "normalized_subscriptions": normalized.normalized_subscriptions,
    "normalized_subscriptions_allowed_servers": normalized.normalized_subscriptions_allowed_servers,
    "normalized_first_load_subscriptions": normalized.normalized_first_load_subscriptions,
    "normalized_subscriber_details": normalized.normalized_subscriber_details,
    "normalized_subscription_profiles": normalized.normalized_subscription_profiles,
    "normalized_subscription_installations": normalized.normalized_subscription_installations,
    "normalized_import_log": normalized.normalized_import_log,
    "normalized_client_rejects": normalized.normalized_client_rejects,
    "convert_wide_subscriptions": conversion.convert_wide_subscriptions,
    "plan_pattern_lookup": lookups_report.plan_pattern_lookup,
    "profile_match_counts": lookups_report.profile_match_counts,
    "unmatched_profiles": lookups_report.unmatched_profiles,
    "client_sequence_numbers": lookups_report.client_sequence_numbers,
    "land_client_export": landing.land_client_export,
    "contact_quality_by_server": quality.contact_quality_by_server,
    "duplicate_accounts": quality.duplicate_accounts,
    "placeholder_account_records": quality.placeholder_account_records,
    "unmatched_dimension_values": quality.unmatched_dimension_values,
    "unmatched_server_locations": quality.unmatched_server_locations,
    "unmatched_groupings": quality.unmatched_groupings,
    "plan_catalog_duplicates": quality.plan_catalog_duplicates,
    "bills_without_client": quality.bills_without_client,
    "entry_date_rejects": quality.entry_date_rejects,
    "existing_subscription_drift": quality.existing_subscription_drift,
    "subscriptions_without_detail": quality.subscriptions_without_detail,
    "orphan_subscriber_details": quality.orphan_subscriber_details,
    "detail_contact_recheck": quality.detail_contact_recheck,
    "client_column_profile": quality.client_column_profile,
    "migration_reconciliation": quality.migration_reconciliation,
    "accounts_sharing_contacts": quality.accounts_sharing_contacts,
    "placeholder_account_matches": quality.placeholder_account_matches,
    "stream_contact_audit": streaming.stream_contact_audit,
    "stream_import_log": streaming.stream_import_log,
    "stream_normalized_subscriptions": streaming.stream_normalized_subscriptions,
    "stream_wide_upsert": streaming.stream_wide_upsert,
}

DATA_SETS = ["sf0.001", "odd"]


def _duck_name(name: str, spark_columns: list[str]) -> str:
    """DuckDB names are case-insensitive: a second column that differs from
    another only in case comes back with a ``_1`` suffix."""
    lowered = [c.lower() for c in spark_columns]
    base, _, suffix = name.rpartition("_")
    if name.lower() not in lowered and suffix.isdigit() and base.lower() in lowered:
        return base.lower()
    return name.lower()


@pytest.fixture(scope="module")
def duck():
    cons = {}
    for name in DATA_SETS:
        con = duckdb.connect()
        duck_views(con, f"{os.environ['TEST_DATA_DIR']}/{name}", TABLES)
        cons[name] = con
    return cons


@pytest.mark.parametrize("data_set", DATA_SETS)
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_reference_sql(spark, duck, name, data_set):
    if name not in reference_sql.available():
        pytest.skip("no fixed result to state in SQL")
    got = QUERIES[name](spark, f"{os.environ['TEST_DATA_DIR']}/{data_set}").toPandas()
    expected = duck[data_set].execute(reference_sql.load(name)).df()
    columns = list(got.columns)
    assert [_duck_name(c, columns) for c in expected.columns] == [c.lower() for c in columns]
    expected.columns = columns
    assert rows(got, columns) == rows(expected, columns)
