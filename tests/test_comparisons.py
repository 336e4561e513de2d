"""Comparing texts and exports, checked against plain versions on rows made up
for the tests."""

import os
import random

import pytest

from recordferry.operators.changes import apply_changes
from recordferry.operators.similar import within_edits
from recordferry.plans import landing, lookups_report, normalized, quality
from recordferry.sources import schemas
from recordferry.sources.tables import read_table


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_texts_within_two_edits_equal_brute_force(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abñ") for _ in range(rng.randrange(8)))
    texts, names = {word() for _ in range(200)} | {"x" * 100_000}, {word() for _ in range(60)} | {"fiber home plan"}
    texts |= {"fibre home plan", "iber home pla", "fiber  home plann", "a fiber home plans"}
    got = within_edits(spark.createDataFrame([(t,) for t in texts], "text string"), spark.createDataFrame([(n,) for n in names], "name string"))
    expected = {(t, n, edits(t, n)) for t in texts for n in names if abs(len(t) - len(n)) <= 2 and edits(t, n) <= 2}
    rows = [tuple(r) for r in got.select("text", "name", "distance").collect()]
    assert len(rows) == len(expected) and set(rows) == expected


@pytest.mark.parametrize("data_set", ["sf0.001", "odd"])
def test_suggestions_for_all_unmatched_values(spark, data_set):
    path = f"{os.environ['TEST_DATA_DIR']}/{data_set}"
    shown = lambda text: text.strip(" \t\n\r").lower()
    values = [(r.dimension, r.value, r.records) for r in quality.unmatched_dimension_values(spark, path).collect()]
    for dimension, rows in (("server", quality.unmatched_server_locations), ("grouping", quality.unmatched_groupings), ("plan", lookups_report.unmatched_profiles)):
        values += [(dimension, r[0], r.records) for r in rows(spark, path).collect()]
    names = {("plan", r.name) for r in normalized.loaded_plans(spark, path).collect()}
    for dimension, table, column in (("status", "subscription_status", "status"), ("server", "servers", "Location"), ("grouping", "group_manager", "Name"),
                                     *((d, d, "name") for d in ("subscription_mode", "disconnection_mode", "connection_type"))):
        names |= {(dimension, r[column]) for r in read_table(spark, path, table).collect()}
    expected = sorted((d, v, n, edits(shown(v), shown(n)), records) for d, v, records in values if v and shown(v)
                      for e, n in names if d == e and n and shown(n) and edits(shown(v)[:200], shown(n)) <= 2)
    got = sorted(tuple(r) for r in lookups_report.dimension_value_suggestions(spark, path).collect())
    assert got == expected and got


def test_changes_turn_the_old_export_into_the_new(spark, workdir):
    rng = random.Random(9)
    def record(place):
        values = dict.fromkeys(schemas.CLIENT_COLUMNS)
        values |= {"AccountNumber": rng.choice([None, "1", "2", "3", *map(str, range(10, 60))]), "Email": rng.choice([None, "", "a"]), "Note": rng.choice("xy")}
        return (place, *values.values())
    same = record(0)[1:]
    old = [record(i) for i in range(60)] + [(i, *same) for i in range(100, 140)]
    new = [r for r in old if rng.random() < 0.7] + [record(i) for i in range(60, 90)] + [(i, *same) for i in range(200, 230)]
    new = [record(r[0]) if rng.random() < 0.2 else r for r in new]
    before, after = (spark.createDataFrame(rows, schemas.CLIENT) for rows in (old, new))
    kinds = {r.change for r in landing.client_changes(before, after).collect()}
    assert kinds == {"moved", "changed", "deleted", "inserted"}
    landing.land_client_changes(before, after, f"{workdir}/changes")
    replayed = apply_changes(before, spark.read.parquet(f"{workdir}/changes"), "src_ord")
    assert sorted(map(repr, replayed.collect())) == sorted(map(repr, after.collect()))
    assert landing.client_changes(after, after).count() == 0
