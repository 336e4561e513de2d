"""Migrations of merged accounts, of placeholder customers and from the wide
schema, and undoing a run: what they write, and that repeating them adds nothing."""

import pytest

from recordferry.operators.codes import free_codes
from recordferry.plans import placeholders
from recordferry.sources import schemas
from recordferry.sources.tables import read_clients, read_table
from pyspark.sql import functions as F

CHILDREN = {"subscriber_detail": schemas.SUBSCRIBER_DETAIL, "subscription_profile": schemas.SUBSCRIPTION_PROFILE,
            "subscription_installation": schemas.SUBSCRIPTION_INSTALLATION, "subscription": schemas.SUBSCRIPTION}


def _expected_customers(spark, data_dir):
    """Customers by union of contact keys, record by record."""
    rows = read_clients(spark, data_dir).select("*", placeholders.contact_keys().alias("keys")).collect()
    owners, filed = {}, []
    for r in rows:
        if r.AccountNumber == "0000000000":
            filed.append((r.src_ord, {*r["keys"], tuple(r[c] for c in schemas.CLIENT_COLUMNS)}))
        elif r.AccountNumber is not None:
            for key in r["keys"]:
                owners.setdefault(key, set()).add(r.AccountNumber)
    groups = []
    for place, keys in filed:
        joined = [g for g in groups if g[1] & keys]
        groups = [g for g in groups if not g[1] & keys]
        groups.append(({place}.union(*(g[0] for g in joined)), keys.union(*(g[1] for g in joined))))
    found = {}
    for places, keys in groups:
        accounts = set().union(*(owners.get(k, set()) for k in keys))
        for place in places:
            found[place] = (min(places), len(accounts), next(iter(accounts)) if len(accounts) == 1 else None)
    return found


@pytest.mark.parametrize("data_set", ["sf0.001", "odd"])
def test_placeholder_customers(spark, small_dir, data_set):
    data_dir = small_dir.replace("sf0.001", data_set)
    rows = placeholders.migrate_placeholder_customers(spark, data_dir).collect()
    assert {r.src_ord: (r.customer, r.candidates, r.matched_account) for r in rows} == _expected_customers(spark, data_dir)
    numbers = {r.customer: r.new_account for r in rows if r.candidates == 0}
    taken = {r[0] for r in read_clients(spark, data_dir).select("AccountNumber").union(
        read_table(spark, data_dir, "subscription").select("id")).collect()}
    assert len(set(numbers.values())) == len(numbers) and not taken & set(numbers.values())
    assert all(len(n) == 10 and n.isdigit() for n in numbers.values())
    assert all(r.new_account == numbers.get(r.customer) for r in rows)


def test_free_codes_fill_a_narrow_range(spark):
    # 60 items for the 65 codes that are left of 70
    items, taken = spark.range(60).withColumnRenamed("id", "item"), spark.range(5)
    given = free_codes(items, "item", lambda n: F.pmod(F.xxhash64("item", F.lit(n)), F.lit(70)), taken).collect()
    assert len({r.code for r in given}) == len({r.item for r in given}) == 60
    with pytest.raises(RuntimeError):
        free_codes(items, "item", lambda n: F.lit(1).cast("long"), taken)
