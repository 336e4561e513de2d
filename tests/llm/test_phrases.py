"""Collocations against plain counting, on texts made up for the tests."""

import random
import re
from collections import Counter

from recordferry.llm import phrases


def plain(docs, least, top):
    counts, totals = {}, Counter()
    for lang, text in docs:
        own = counts.setdefault(lang or "und", Counter())
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            own.update(tuple(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        rows = []
        for p, a in f.items():
            inside = [f[q] for q in f if len(q) == 3 and len(p) == 2 and f[q] >= least and p in (q[:2], q[1:])]
            if len(p) > 1 and a >= least and not any(100 * x >= 50 * a for x in inside):
                score, k = min((10 ** 6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(rows)[:top], 1):
            out.append((lang, rank, p.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def test_collocations_equal_plain_counting(spark, monkeypatch):
    monkeypatch.setattr(phrases, "GROUP_BYTES", 2000)
    monkeypatch.setattr(phrases, "RUN_BYTES", 3000)
    rng = random.Random(5)
    vocabulary = ["New", "york", "CITY", "é", "É", " ", "a\x1cb", "日本", "the", "the", "of", "x" * 300]
    docs = [(rng.choice(["en", None, "fr", "und"]), "".join(
        rng.choice(vocabulary) + rng.choice([" ", " ", "  ", "\t", " ", ". ", "\r\n", ",", "\v"]) for _ in range(rng.randrange(60))))
        for _ in range(250)]
    docs += [("en", None), ("en", ""), ("en", " \t ."), ("one", "word"), (None, "new york city " * 300), ("en", "the " * 5000)]
    docs += docs[:3]
    frame = spark.createDataFrame([(lang, text, 1, "x") for lang, text in docs], "lang string, text string, phrase int, a string").repartition(5)
    for top in (2000, 7):
        got = [tuple(r) for r in phrases.collocations(frame, top).collect()]
        assert sorted(got) == plain(docs, 10, top)


def test_scores_past_64_bits_and_empty_tables(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string"), 5).count() == 0
    repeated = spark.createDataFrame([("en", "so it goes " * 400_000)], "lang string, text string")
    rows = {r.phrase: (r.a, r.l, r.r, r.score) for r in phrases.collocations(repeated, 5).collect()}
    assert rows["so it goes"] == (400_000, 400_000, 400_000, 1_000_000)
