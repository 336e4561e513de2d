"""The migrations end to end on a tiny export, with expected results worked
out by hand from the migration rules."""

import datetime as dt

import pytest
from recordferry.plans import audit, normalized
from recordferry.sources import schemas
from recordferry.sources.tables import read_target

from golden import write_source


@pytest.fixture()
def source(spark, workdir):
    return write_source(spark, f"{workdir}/source")


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_normalized_plans_and_subscriptions(spark, source):
    plans = normalized.normalized_load_plans(spark, source)
    assert _rows(plans, "id", "price") == [(1, 99900), (2, 149900), (4, 129900), (5, 50000)]
    subs = normalized.normalized_first_load_subscriptions(spark, source)
    assert _rows(subs, "id", "src_ord", "status_id", "plan_id") == [
        ("A1", 1, 2, 1), ("A2", 2, 3, 2), ("A3", 4, 1, 0)]
    dates = dict(_rows(subs, "id", "registration_date"))
    assert dates == {"A1": dt.date(2021, 3, 7), "A2": dt.date(2021, 3, 7), "A3": None}


def test_allow_list_applies_before_first_wins(spark, source):
    clients = normalized.keep_allowed(normalized.read_clients(spark, source), ["SOUTH"])
    dims = normalized.Dimensions.from_source(spark, source)
    subs, _ = normalized.new_subscriptions(clients, None, dims)
    assert _rows(subs, "id", "src_ord") == [("A1", 3), ("A2", 2)]
    assert normalized.import_log(clients).count() == 2


def test_contact_audit_reports(spark, source):
    got = _rows(audit.contact_audit(spark, source), "report", "src_ord")
    assert got == [("No_emails", 2), ("No_emails", 4), ("No_phone", 2), ("No_phone", 3),
                   ("No_phone", 4)]


def _state(spark, target):
    out = {}
    for name, schema in [("subscription", schemas.SUBSCRIPTION),
                         ("subscriber_detail", schemas.SUBSCRIBER_DETAIL),
                         ("subscription_profile", schemas.SUBSCRIPTION_PROFILE),
                         ("subscription_installation", schemas.SUBSCRIPTION_INSTALLATION),
                         ("plan", schemas.PLAN), ("server", schemas.SERVER),
                         ("grouping", schemas.GROUPING)]:
        out[name] = sorted(map(tuple, read_target(spark, f"{target}/{name}", schema).collect()),
                           key=repr)
    return out


def _batches(spark, source, *groups):
    clients = normalized.read_clients(spark, source)
    return [clients.where(clients["src_ord"].isin(*g)) for g in groups]


def test_successive_normalized_runs_insert_each_account_once(spark, source):
    dims = normalized.Dimensions.from_source(spark, source)
    in_order = normalized.subscriptions_of_runs(_batches(spark, source, [1, 2], [3, 4]), None, dims)
    assert _rows(in_order, "id", "src_ord") == [("A1", 1), ("A2", 2), ("A3", 4)]
    # a later run never re-inserts an account an earlier run inserted
    reversed_runs = normalized.subscriptions_of_runs(
        _batches(spark, source, [3, 4], [1, 2]), None, dims)
    assert _rows(reversed_runs, "id", "src_ord") == [("A1", 3), ("A2", 2), ("A3", 4)]
