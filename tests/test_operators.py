"""Operators checked against brute-force versions on rows built here,
including NULL keys and one key holding a third of all rows."""

import random
import re

import pytest
from pyspark.sql import functions as F

from recordferry.operators import dedup
from recordferry.operators.components import connected_components
from recordferry.operators.dedup import keep_first, keep_first_unshuffled, keep_last
from recordferry.operators.loading import insert_if_absent, insert_new, upsert, with_unknown_member
from recordferry.operators import lookups
from recordferry.operators.lookups import lookup_id, lookup_id_like
from recordferry.operators.matching import match_owners
from recordferry.operators.sequence import with_sequence


def _records(n=300, seed=7):
    rng = random.Random(seed)
    orders = rng.sample(range(10_000, 10_000_000), n)
    rows = []
    for i, o in enumerate(orders):
        key = "HOT" if i % 3 == 0 else (None if i % 17 == 0 else f"k{rng.randrange(40)}")
        rows.append((o, key, f"v{i}"))
    return rows


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_sequence_is_the_rank_at_any_size(spark, reuse):
    # more rows than a partition's sample holds, so sampled bounds can differ
    rows = [(i * 7919 % 40_009, f"k{i % 13}", "v" * (i % 50)) for i in range(40_000)]
    df = spark.createDataFrame(rows, "o long, k string, v string").repartition(7)
    before = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        got = dict(with_sequence(df, "o", "seq", start=5, partitions=3).select("o", "seq").collect())
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)
    assert got == {o: i + 5 for i, o in enumerate(sorted(r[0] for r in rows))}


def test_rerun_does_not_repeat_rows_without_a_key(spark):
    rows = spark.createDataFrame([(1, None, "x"), (2, None, "y"), (3, "a", "x")], "id long, k string, v string")
    again = spark.createDataFrame([(9, None, "x"), (10, None, "z"), (11, "a", "x")], "id long, k string, v string")
    assert [r.id for r in insert_if_absent(again, ["k"], "id", rows).collect()] == [10]


@pytest.mark.parametrize("pick,choose", [(keep_first, min), (keep_last, max)])
def test_first_and_last_wins_with_hot_key(spark, pick, choose):
    rows = _records()
    df = spark.createDataFrame(rows, "o long, k string, v string").repartition(5)
    got = sorted(map(tuple, pick(df, ["k"], "o", count_as="n").collect()))
    by_key = {}
    for o, k, v in rows:
        if k is not None:
            by_key.setdefault(k, []).append((o, v))
    expected = sorted((choose(vals)[0], k, choose(vals)[1], len(vals)) for k, vals in by_key.items())
    assert got == expected


def test_insert_if_absent_keeps_null_keys_and_skips_existing(spark):
    incoming = spark.createDataFrame(
        [(1, "a", "x1"), (2, "a", "x2"), (3, None, "x3"), (4, None, "x4"), (5, "b", "x5")],
        "o long, k string, v string")
    existing = spark.createDataFrame([("b",)], "k string")
    got = sorted(r["o"] for r in insert_if_absent(incoming, ["k"], "o", existing).collect())
    assert got == [1, 3, 4]
    assert sorted(r["o"] for r in insert_new(incoming, ["k"], "o", existing).collect()) == [1]


def test_upsert_replaces_wholly_and_keeps_others(spark):
    existing = spark.createDataFrame([("a", 1, "old"), ("b", 2, "keep")], "id string, o long, v string")
    incoming = spark.createDataFrame([("a", 5, None), ("a", 4, "mid"), ("c", 3, "new")],
                                     "id string, o long, v string")
    got = sorted(map(tuple, upsert(existing, incoming, ["id"], "o").collect()))
    assert got == [("a", 5, None), ("b", 2, "keep"), ("c", 3, "new")]


def test_unknown_member_comes_first(spark):
    rows = spark.createDataFrame([(2, "UNKNOWN"), (3, "x")], "id long, name string")
    seeded = with_unknown_member(rows, {"name": "UNKNOWN"}, order="id", unknown_order=1)
    got = sorted(map(tuple, insert_if_absent(seeded, ["name"], "id").collect()))
    assert got == [(1, "UNKNOWN"), (3, "x")]


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for node, key in edges:
        find(node)
        by_key.setdefault(key, []).append(node)
    for nodes in by_key.values():
        for other in nodes[1:]:
            a, b = find(nodes[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for node in parent:
        groups.setdefault(find(node), []).append(node)
    return {n: min(g) for g in groups.values() for n in g}


def test_components_match_union_find(spark):
    rng = random.Random(3)
    nodes = [f"n{i:03d}" for i in range(120)]
    # a long chain forces many propagation rounds; random edges add branching
    edges = [(nodes[i], f"chain{i}") for i in range(30)] + [
        (nodes[i + 1], f"chain{i}") for i in range(30)]
    edges += [(rng.choice(nodes), f"k{rng.randrange(60)}") for _ in range(90)]
    edges += [("HUB", f"k{i}") for i in range(0, 60, 7)]
    df = spark.createDataFrame(edges, "node string, key string")
    got = dict(connected_components(df).collect())
    assert got == _union_find(edges)


def test_components_long_chain_converges_in_few_rounds(spark):
    # a path of 400 nodes whose smallest node is at one end: plain label
    # propagation would need about 400 rounds
    nodes = [f"p{i:04d}" for i in range(400)]
    edges = [(nodes[i], f"link{i}") for i in range(399)] + [
        (nodes[i + 1], f"link{i}") for i in range(399)]
    df = spark.createDataFrame(edges, "node string, key string")
    got = dict(connected_components(df).collect())
    assert got == _union_find(edges)


def _like_to_regex(pattern):
    out, i = [], 0
    while i < len(pattern):
        ch = pattern[i]
        if ch == "\\":
            if i + 1 == len(pattern):
                return None
            out.append(re.escape(pattern[i + 1]))
            i += 2
            continue
        out.append(".*" if ch == "%" else "." if ch == "_" else re.escape(ch))
        i += 1
    return re.compile("".join(out), re.S | re.I)


def test_pattern_lookup_matches_python_like(spark):
    names = [(1, "Fiber 25"), (2, "Basic 5"), (3, "basic 5"), (4, "50% off"), (5, "a\\b"),
             (6, None), (7, "Fiber_25")]
    patterns = ["fiber_25", "%", "BASIC 5", "basic%", "50\\% off", "a\\\\b", "a\\b", "x\\",
                "Fiber 25 ", None, "", "fiber\\_25", "_asic 5"]
    dim = spark.createDataFrame(names, "id long, name string")
    recs = spark.createDataFrame(list(enumerate(patterns)), "i long, p string")
    got = dict(lookup_id_like(recs, "p", dim, "name", "id", 0, "plan").select("i", "plan").collect())
    expected = {}
    for i, p in enumerate(patterns):
        rx = _like_to_regex(p) if p is not None else None
        hits = [n_id for n_id, n in names if rx is not None and n is not None and rx.fullmatch(n)]
        expected[i] = min(hits) if hits else 0
    assert got == expected


def test_fragments_find_what_comparing_all_names_finds(spark, monkeypatch):
    rng = random.Random(11)
    text = lambda letters, n: "".join(rng.choice(letters) for _ in range(rng.randrange(n)))
    dim = spark.createDataFrame([(i, text("aAbBñ%_\\\\ ", 9)) for i in range(400)] + [(900, None), (901, "ab" * 60)], "id long, name string")
    made = {text("abÑ%%__\\\\ ", 8) for _ in range(300)} | {"%", "", "_", "%a%", "%ba%ab%", "%" * 50_000 + "ab"}
    patterns = spark.createDataFrame([(p,) for p in made], "p string")
    found = []
    for limit in (10_000, 0):
        monkeypatch.setattr(lookups, "COMPARE_ALL_NAMES", limit)
        found.append(sorted((r.p, r._dim_name, r._dim_id) for r in lookups.pattern_matches(patterns, "p", dim, "name", "id").collect()))
    assert len(found[0]) > 500 and found[0] == found[1]


def test_fragments_leave_few_names_to_compare(spark):
    names = spark.range(100_000).select(F.concat(F.lit("Plan "), F.md5(F.col("id").cast("string"))).alias("_dim_name"), F.col("id").alias("_dim_id"))
    patterns = spark.createDataFrame([("plan c4ca4238%",), ("%5b875%",), ("plan%",), ("plan _%zz%",)], "p string")
    counts = {r.p: r["count"] for r in lookups.fragment_matches(patterns, "p", names).groupBy("p").count().collect()}
    assert counts["plan%"] == 100_000 and "plan _%zz%" not in counts
    assert max(counts["plan c4ca4238%"], counts["%5b875%"]) < 5_000


@pytest.mark.parametrize("end", ["", "\\", "_", "%"])
def test_a_very_long_pattern_gets_its_default(spark, end):
    dim = spark.createDataFrame([(1, "Fiber 25")], "id long, name string")
    recs = spark.createDataFrame([("_a\\b" * 25_000 + end,), ("fiber" + "%" * 3,)], "p string")
    assert [r.plan for r in lookup_id_like(recs, "p", dim, "name", "id", 0, "plan").collect()] == [0, 1]


def test_owners_of_shared_keys(spark, monkeypatch):
    rng = random.Random(4)
    owned = [(rng.choice("abcdefgh"), f"o{rng.randrange(30)}") for _ in range(80)] + [("hot", f"o{i}") for i in range(60)]
    asked = [(f"r{i}", rng.choice(["a", "b", "c", "d", "hot", "none", "solo"])) for i in range(60) for _ in range(rng.randrange(4))]
    owned += [("solo", "o99"), ("solo", "o99")]
    got = {r.asker: (r.owners, r.owner) for r in match_owners(
        spark.createDataFrame(asked, "asker string, key string"), spark.createDataFrame(owned, "key string, owner string")).collect()}
    expected = {}
    for asker in {a for a, _ in asked}:
        owners = {o for a, k in asked if a == asker for key, o in owned if key == k}
        if owners:
            expected[asker] = (len(owners), min(owners) if len(owners) == 1 else None)
    assert got == expected


def test_exact_lookup_preserves_rows_and_takes_lowest_id(spark):
    dim = spark.createDataFrame([(4, "Disconnected"), (9, "Disconnected"), (2, "Active")],
                                "id long, status string")
    recs = spark.createDataFrame([("Disconnected",), ("active",), (None,), ("Active",)] * 3,
                                 "s string")
    out = lookup_id(recs, "s", dim, "status", "id", 1, "sid")
    assert out.count() == 12
    assert sorted({tuple(r) for r in out.collect()}, key=repr) == sorted(
        {("Disconnected", 4), ("active", 1), (None, 1), ("Active", 2)}, key=repr)


def test_plans_use_no_python_udf(spark, small_dir, capsys):
    from recordferry.plans import normalized, quality
    for df in [normalized.normalized_subscriptions(spark, small_dir),
               quality.client_column_profile(spark, small_dir)]:
        df.explain()
        plan = capsys.readouterr().out
        assert "Scan parquet" in plan
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scans_prune_columns_and_push_filters(spark, small_dir, capsys):
    from recordferry.plans import normalized
    normalized.allow_list_filter(spark, small_dir).explain()
    plan = capsys.readouterr().out
    assert "PushedFilters: [In(ServerLocation" in plan
    assert "ReadSchema: struct<src_ord:bigint,ServerLocation:string,AccountNumber:string>" in plan


def test_components_keep_only_the_last_rounds_staging(spark):
    import glob

    from recordferry.operators.components import connected_components
    from recordferry.session import checkpoint_root

    def label_folders():
        return set(glob.glob(f"{checkpoint_root(spark).removeprefix('file:')}/recordferry/labels-*"))

    # a path a-b-c-... of 40 nodes needs several rounds to converge
    chain = [(f"n{i:02d}", f"k{i}") for i in range(40)] + [(f"n{i + 1:02d}", f"k{i}") for i in range(39)]
    before = label_folders()
    labels = connected_components(spark.createDataFrame(chain, "node string, key string"))
    assert {r["component"] for r in labels.collect()} == {"n00"}
    assert len(label_folders() - before) <= 2


def test_only_shared_contacts_link_accounts(spark):
    from recordferry.plans.quality import shared_contacts

    # made-up accounts and contacts; a repeated record is no second account
    edges = [("A1", "x"), ("A1", "x"), ("A1", "y"), ("A2", "y"), ("A3", "z"), ("A3", "y"), ("A4", "w")]
    found = shared_contacts(spark.createDataFrame(edges, "AccountNumber string, key string"))
    assert sorted(map(tuple, found.collect())) == [("A1", "y"), ("A2", "y"), ("A3", "y")]


@pytest.mark.parametrize("bitmaps", [10_000, 0])
def test_first_records_are_kept_without_a_shuffle(spark, monkeypatch, bitmaps):
    monkeypatch.setattr(dedup, "MOST_BITMAPS", bitmaps)
    rng = random.Random(3)
    orders = [*range(-40, 2000), *rng.sample(range(10**6, 10**7), 500), 32768, 32769, 10**12]
    rng.shuffle(orders)
    rows = [(rng.choice([None, *(f"k{i}" for i in range(700))]), o, f"text {o}") for o in orders]
    records = spark.createDataFrame(rows, "key string, o long, text string")
    stored = spark.createDataFrame([(f"k{i}",) for i in range(0, 700, 3)], "key string")
    first = {}
    for key, o, text in sorted(rows, key=lambda r: r[1]):
        if key is not None and int(key[1:]) % 3:
            first.setdefault(key, (key, o, text))
    found = keep_first_unshuffled(records, ["key"], "o", exclude=stored)
    assert sorted(map(tuple, found.collect())) == sorted(first.values())
    if bitmaps:
        assert "Exchange hashpartitioning" not in found._jdf.queryExecution().toString()
