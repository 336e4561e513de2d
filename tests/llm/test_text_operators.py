"""Decontamination, near duplicates, line dedup and toxicity against small texts
made up for the tests, odd rows included."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from recordferry.llm import decontamination, near_duplicates, toxicity
from recordferry.llm.words import normal_words

WORDS = [a + b + c for a in ("ka", "lo", "mi", "ru", "se") for b in ("ba", "do", "fi", "gu") for c in ("n", "r", "st", "l", "m")]


def prose(seed: int, words: int) -> list[str]:
    rng = random.Random(seed)
    return [rng.choice(WORDS) for _ in range(words)]


def documents(spark, rows):
    """Documents with an extra column whose name clashes with internal ones."""
    return spark.createDataFrame([(i, text, "x") for i, text in rows], "doc_id long, text string, words string")


def shingle_set(text: str) -> set:
    words = text.lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def test_normal_words(spark):
    df = spark.createDataFrame([("Él vio  3 GATOS, ¿no?",), (None,), ("...",), ("",)], "text string")
    assert [r[0] for r in df.select(normal_words("text")).collect()] == ["él vio 3 gatos no ", "", "", ""]


def test_quotes_are_found_despite_replaced_words(spark):
    item = prose(1, 30)
    changed = list(item)
    for at in (6, 13, 21):
        changed[at] = "other"
    docs = documents(spark, [
        (1, " ".join(prose(2, 50) + item + prose(3, 50))),
        (2, " ".join(prose(4, 50) + changed)),
        (3, " ".join(prose(5, 400))),
        (4, " ".join(item[:8])),
        (5, None), (6, ""), (6, " ".join(item)),
    ])
    items = spark.createDataFrame([(10, " ".join(item)), (11, "too short"), (12, None), (13, " ".join(prose(9, 8)))],
                                  "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in decontamination.quoted_items(docs, items).collect()}
    assert set(found) == {(1, 10), (2, 10), (6, 10)}
    assert found[1, 10].equal_words == found[1, 10].compared_words == 16
    assert [r.doc_id for r in decontamination.without_quotes(docs, items).orderBy("doc_id").collect()] == [3, 4, 5]
    assert decontamination.quoted_items(docs.limit(0), items).count() == 0
    assert decontamination.quoted_items(docs, items.limit(0)).count() == 0


def test_short_items_are_found_whole_only(spark):
    rng = random.Random(17)
    texts = {i: [rng.choice("abcd") for _ in range(rng.randint(0, 12))] for i in range(60)}
    short = {i: [rng.choice("abcd") for _ in range(rng.randint(1, 7))] for i in range(100, 130)}
    docs = documents(spark, [(i, " ".join(t)) for i, t in texts.items()] + [(99, None)])
    items = spark.createDataFrame([(i, " ".join(t).upper() + "?") for i, t in short.items()] + [(200, None), (201, "")],
                                  "item_id long, text string")
    places = {(d, i): [at for at in range(len(t) - len(q) + 1) if t[at:at + len(q)] == q]
              for d, t in texts.items() for i, q in short.items()}
    found = {(r.doc_id, r.item_id): (r.start, r.equal_words, r.compared_words)
             for r in decontamination.quoted_items(docs, items).collect()}
    assert found == {(d, i): (at[0], len(short[i]), len(short[i])) for (d, i), at in places.items() if at}
    assert found


def test_prob_minhash_estimates_probability_jaccard():
    np = pytest.importorskip("numpy")
    from recordferry.llm.words import mix
    elements = mix(np.arange(1, 301, dtype=np.uint64))
    rng = np.random.default_rng(0)
    a, b = rng.uniform(0.5, 4, 300), rng.uniform(0.5, 4, 300)
    a[:60] = 0
    pa, pb = a / a.sum(), b / b.sum()
    both = (pa > 0) & (pb > 0)
    exact = sum(1 / np.maximum(pa / pa[i], pb / pb[i]).sum() for i in np.flatnonzero(both))
    one = near_duplicates.prob_minhash(elements[a > 0], a[a > 0], 4096)
    two = near_duplicates.prob_minhash(elements[b > 0], b[b > 0], 4096)
    assert abs((one == two).mean() - exact) < 0.04


def test_near_duplicate_classes_equal_brute_force(spark):
    rng, rows = random.Random(7), []
    for group in range(12):
        base = prose(100 + group, 120)
        for _ in range(rng.choice([1, 2, 15])):
            text = list(base)
            for _ in range(rng.choice([0, 1, 2, 3])):
                text[rng.randrange(len(text))] = rng.choice(WORDS)
            rows.append((len(rows), " ".join(text)))
    rows += [(900, None), (901, ""), (902, "..."), (903, "two words"), (904, "Two, words!"), (905, " ".join(prose(5, 9000)))]
    sets = {i: shingle_set(t) for i, t in rows if t and t not in ("...", "Two, words!")}
    sets[904] = sets[903]
    parent = {i: i for i, _ in rows}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in sets:
        for j in sets:
            if i < j and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                x, y = sorted((root(i), root(j)))
                parent[y] = x
    docs = documents(spark, rows)
    classes = near_duplicates.duplicate_classes(docs).collect()
    assert {r.doc_id: r.class_id for r in classes} == {i: root(i) for i, _ in rows}
    members = [root(i) for i, _ in rows]
    assert all(r.copies == members.count(r.class_id) for r in classes)
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(members))
    assert near_duplicates.duplicate_classes(docs.limit(0)).count() == 0


def test_missing_and_repeated_ids_leave_one_document(spark):
    a, b, c = (" ".join(prose(seed, 40)) for seed in (41, 42, 43))
    docs = documents(spark, [(1, a), (1, a), (None, a), (None, b), (None, b), (2, c), (None, None)])
    kept = near_duplicates.without_near_duplicates(docs).collect()
    assert sorted((r.text or "", r.doc_id) for r in kept if r.text != b) == [("", None), *sorted([(a, 1), (c, 2)])]
    assert [r.doc_id for r in kept if r.text == b] == [None]
    classes = [(r.doc_id, r.class_id, r.copies) for r in near_duplicates.duplicate_classes(docs).collect()]
    assert sorted(classes, key=str) == sorted([(1, 1, 3), (1, 1, 3), (None, 1, 3), (None, None, 2), (None, None, 2),
                                               (2, 2, 1), (None, None, 1)], key=str)
    items = spark.createDataFrame([(1, b)], "item_id long, text string")
    clean = decontamination.without_quotes(docs, items).collect()
    assert len(clean) == 5 and b not in [r.text for r in clean]


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            above, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, above + (x != y))
    return row[-1]


def test_toxicity_on_unseen_documents(spark):
    # the slurs are made up for this test
    rng, rows, labels = random.Random(3), [], []
    for i in range(600):
        words, toxic = prose(1000 + i, 60), int(i % 4 == 0)
        for _ in range(4 * toxic):
            words[rng.randrange(60)] = "zwurk" + rng.choice(["", "er", "ing"])
        rows.append((i, " ".join(words)))
        labels.append((i, toxic))
    rows += [(1000, None), (1001, ""), (1002, " ".join(["zwurking", *prose(8, 14)] * 3000))]
    docs = documents(spark, rows)
    known = spark.createDataFrame(labels + [(5, None), (None, 1)], "doc_id long, toxic int")
    model = toxicity.train(docs, known.where("doc_id < 400 OR doc_id IS NULL"))
    scores = {r.doc_id: r.toxicity for r in toxicity.score(docs, model).collect()}
    held_out = [(scores[i] >= 0.5) == bool(t) for i, t in labels if i >= 400]
    assert sum(held_out) / len(held_out) > 0.97
    assert scores[1002] > 0.5 > scores[1000] == scores[1001]
    assert all(0 <= s <= 1 for s in scores.values())


def test_every_letter_run_is_found():
    keys = np.unique(np.random.default_rng(5).integers(0, 1 << 40, 2_500_000))
    values = np.arange(1, len(keys) + 1, dtype=np.float32)
    table = toxicity.RunTable(keys[::2], values[::2])
    assert (table.find(keys[::2]) == values[::2]).all() and not table.find(keys[1::2]).any()


def test_shared_counts_take_in_runs_without_a_label(spark):
    def run(text):
        return int.from_bytes(text.encode(), "big")
    grams = spark.createDataFrame([(run("abcde"), 1, 0), (run("xbcde"), 0, 0), (run("ybcdf"), 0, 0), (run("zbcdf"), 0, 2)],
                                  "gram long, ordinary long, toxic long")
    grams = grams.union(spark.createDataFrame([(run("wbcde"), 0, 0)], grams.schema))
    assert {r.gram: r.shared for r in toxicity.labelled_runs(grams).collect()} == {run("abcde"): 0.6, run("zbcdf"): 0.4}


def test_toxicity_without_labels_or_documents(spark):
    docs = documents(spark, [(1, "some text here"), (2, None)])
    none = spark.createDataFrame([], "doc_id long, toxic int")
    model = toxicity.train(docs, none)
    assert {r.toxicity for r in toxicity.score(docs, model).collect()} == {0.5}
    assert toxicity.score(docs.limit(0), toxicity.train(docs.limit(0), none)).count() == 0
    assert toxicity.score(docs, model).select(F.count("toxicity")).first()[0] == 2
