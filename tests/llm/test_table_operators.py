"""URL rules, languages, shards, token counts, neighbours and packing against
brute force on small rows made up for the tests, odd rows included."""

import os
import random
import zlib
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from recordferry.llm import language_id, packing, sharding, token_counts, url_rules
from recordferry.llm.pieces import SPACE_MARK, load_pieces, matcher

PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
WORD_IDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def page(number, url, canonical=None, refresh=None):
    html = "<html><head>"
    html += f'<link rel="canonical" href="{canonical}">' if canonical else ""
    html += f'<meta http-equiv="refresh" content="0; url={refresh}">' if refresh else ""
    return number, url, html, "x"


def test_block_decisions_reach_aliases_unless_allowed(spark):
    pages = spark.createDataFrame([
        page(1, "https://Shop.Example.ORG/es/1?x=1"),
        page(2, "http://plain.net/a"),
        page(3, "http://alias.net/b", canonical="https://alias.net/c"),
        page(4, "https://alias.net/c#top", refresh="http://example.org/es/9"),
        page(5, "http://both.net/", canonical="http://example.org/es/9/"),
        page(6, "http://free.net/x", canonical="http://a.com/fr/1"),
        page(7, "http://free.net/y", refresh="http://free.net/x"),
        page(8, "http://a.com/de/1", canonical="/fr/1"),
        page(9, None), page(10, "no address"), page(10, "no address"), page(11, ""),
        (12, "http://org/", None, None),
    ], "page_id long, url string, html string, rule string")
    rules = spark.createDataFrame(list(url_rules.RULES), "decision string, rule string")
    rows = url_rules.judge(pages, rules).collect()
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in rows}
    assert len(rows) == 13
    assert found[1] == ("shop.example.org", "/es/1", "example.org/es/", "block")
    assert found[2] == ("plain.net", "/a", None, "allow")
    assert [found[i][3] for i in (3, 4, 5)] == ["block"] * 3
    # one component with an allowed and a blocked member: allow comes first
    assert [found[i][3] for i in (6, 7)] == ["allow"] * 2
    assert found[8] == ("a.com", "/de/1", "com/de/", "block")
    assert found[9] == found[10] == found[11] == ("", "", None, "allow")
    assert found[12][2:] == ("org/", "allow")
    assert url_rules.judge(pages.limit(0), rules).count() == 0


def test_relative_links_start_from_the_page(spark):
    pages = spark.createDataFrame([
        page(1, "http://a.com/start", refresh="de/start.html"), page(2, "http://a.com", canonical="de/x"),
        page(3, "http://a.com/x/y/z?q=1", refresh="../../de/./1"), page(4, "http://b.net/x/list", refresh="?page=2"),
        page(5, "http://b.net/x/list?page=2", canonical="http://a.com/de/2"), page(6, "http://a.com/x/start", refresh="de/start.html"),
        page(7, "http://a.com/self?x=1", canonical="#top"), page(8, "http://a.com/mail", refresh="mailto:de/"),
    ], "page_id long, url string, html string, rule string")
    rules = spark.createDataFrame(list(url_rules.RULES), "decision string, rule string")
    blocked = {r.page_id for r in url_rules.judge(pages, rules).where("verdict = 'block'").collect()}
    assert blocked == {1, 2, 3, 4, 5}
    logged = spark.createDataFrame([("http://a.com/mail", "de/moved")], "url string, target string")
    assert url_rules.judge(pages, rules, logged).where("page_id = 8").first().verdict == "block"


def all_segmentations(word, pieces):
    if not word:
        return 1.0
    return sum(p * all_segmentations(word[len(piece):], pieces) for piece, p in pieces.items() if word.startswith(piece))


def test_forward_algorithm_sums_all_segmentations():
    pieces = {" ": 0.1, "a": 0.2, "b": 0.1, "ab": 0.3, " a": 0.15, "ba": 0.05, "abb": 0.1}
    words = ["".join(letters) for n in range(1, 6) for letters in product("ab", repeat=n)]
    lattice = language_id.Lattice(words, matcher([(p, 0.0) for p in pieces]).iter, set("ab "), len(pieces))
    probability = np.array([*pieces.values(), 0.0])[:, None]
    exact = [all_segmentations(" " + word, pieces) for word in words]
    assert np.allclose(lattice.forward(probability)[lattice.last, 0], exact)
    assert np.allclose(lattice.backward(probability)[lattice.first, 0], exact)


def test_training_texts_are_those_of_the_smallest_hashes(spark, monkeypatch):
    monkeypatch.setattr(language_id, "LANGUAGE_DOCS", 25)
    rows = [(lang, f"text {i // 3} ") for lang in ("aa", "bb") for i in range(300)] + [("cc", "one ")] * 40
    texts = spark.createDataFrame(rows, "lang string, words string")
    picked = {(r.lang, r.words): r.copies for r in language_id.training_texts(texts).collect()}
    hashes = {r.words: r.hash for r in texts.select("words", F.xxhash64("words").alias("hash")).distinct().collect()}
    wanted = {}
    for lang in ("aa", "bb", "cc"):
        for words in sorted((w for known, w in rows if known == lang), key=hashes.get)[:25]:
            wanted[lang, words] = wanted.get((lang, words), 0) + 1
    assert picked == wanted


def test_long_words_teach_all_their_letters(spark):
    # both languages start their long words alike
    docs = spark.createDataFrame([("aa", "k" * 40 + "lomi" * 20), ("bb", "k" * 40 + "seru" * 20)], "lang string, text string")
    model = language_id.train(docs, PIECES)
    found = language_id.identify(spark.createDataFrame([("lomilomi",), ("seruseru",)], "text string"), model).collect()
    assert {r.text: r.language for r in found} == {"lomilomi": "aa", "seruseru": "bb"}


def test_languages_of_unseen_documents(spark):
    rng = random.Random(1)
    syllables = {"aa": ["ka", "lo", "min", "ru"], "bb": ["sch", "ein", "ver", "ung"]}
    rows = []
    for i in range(120):
        lang = rng.choice(["aa", "bb"])
        text = " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(20))
        rows.append((i, text, lang if i < 60 else None, lang))
    odd = [(900, None, "aa", None), (901, "", "bb", None), (902, "12 34 !", None, None), (903, "ka" * 50_000, None, None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, language string")
    model = language_id.train(docs, PIECES)
    found = {r.doc_id: r for r in language_id.identify(docs, model).collect()}
    assert all(found[i].language == lang for i, _, _, lang in rows)
    assert [found[i].language for i in (900, 901, 902, 903)] == ["und", "und", "und", "aa"]
    assert all(0 <= r.language_score <= 1 for r in found.values())
    nothing = language_id.train(docs.where("lang = 'zz'"), PIECES)
    assert {r.language for r in language_id.identify(docs, nothing).collect()} == {"und"}


def test_token_counts_equal_the_unigram_tokenizer(spark):
    pieces = load_pieces(PIECES)
    lowest = min(score for _, score in pieces)
    vocabulary = [("<unk>", 0.0), *((f"<0x{i:02X}>", lowest) for i in range(256)),
                  *((piece.replace(" ", SPACE_MARK), score) for piece, score in pieces)]
    tokenizer = Tokenizer(models.Unigram(vocabulary, 0, True))
    rng = random.Random(5)
    texts = ["".join(rng.choices("aeinrst  hélo,.\n漢🤗", k=rng.randrange(1, 80))) for _ in range(400)]
    texts += [" ", "\n\n", "  two  spaces  ", "word " * 30_000]
    docs = spark.createDataFrame([*enumerate(texts), (-1, None), (-2, "")], "tokens long, text string")
    found = {r.text: r.n for r in token_counts.count_tokens(docs, PIECES).withColumnRenamed("tokens", "n").collect()}
    assert found[None] == found[""] == 0
    for text in texts:
        assert found[text] == len(tokenizer.encode(SPACE_MARK + text.replace(" ", SPACE_MARK)).ids), text[:80]


def best_capacity(sizes, shards):
    def fits(capacity):
        used, at = 1, 0
        for size in sizes:
            if size > capacity:
                return False
            if at + size > capacity:
                used, at = used + 1, 0
            at += size
        return used <= shards
    return next(c for c in range(max(sizes), sum(sizes) + 1) if fits(c))


@pytest.mark.parametrize("cells", [3, 17, 50_000])
def test_cuts_reach_the_smallest_capacity(spark, monkeypatch, cells):
    monkeypatch.setattr(sharding, "CELLS", cells)
    rng = random.Random(cells)
    sizes = [rng.choice([1, 2, 3, 50]) for _ in range(90)]
    ends = np.cumsum(sizes).tolist()
    groups = spark.createDataFrame([(k, end) for k, end in enumerate(ends)], "key long, end long")
    capacity, cuts = sharding.contiguous_cuts(groups, 7)
    assert capacity == best_capacity(sizes, 7)
    bounds = [-1, *(c if c is not None else -1 for c in cuts), len(sizes) - 1]
    assert max(sum(sizes[a + 1:b + 1]) for a, b in zip(bounds, bounds[1:], strict=False)) <= capacity


def test_shards_keep_equal_texts_together(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice(["same"] * 3 + [None, "", "é" * rng.randrange(900)])) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("size", F.lit("x")).repartition(5)
    found = {r.doc_id: r for r in sharding.shard_documents(docs, 5).collect()}
    assert len(found) == 900
    places = {}
    for i, text in rows:
        data = None if text is None else text.encode()
        assert found[i].size == 8 + len(data or b"")
        assert found[i].text_crc32 == (None if data is None else zlib.crc32(data))
        places.setdefault(text, set()).add(found[i].shard)
    assert all(len(shards) == 1 for shards in places.values())
    for shard in range(5):
        slots = sorted(r.slot for r in found.values() if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert sharding.shard_documents(docs.limit(0), 5).count() == 0
    assert [r.shard for r in sharding.shard_documents(docs.limit(1), 5).collect()] in ([0], [4])


def test_fullest_combination_equals_brute_force():
    rng = random.Random(9)
    for _ in range(200):
        counts = {rng.randrange(1, 30): rng.randrange(1, 4) for _ in range(4)}
        room = rng.randrange(1, 60)
        sums = [sum(k * n for k, n in zip(counts, taken, strict=True)) for taken in product(*(range(n + 1) for n in counts.values()))]
        chosen = packing.fullest(counts, room)
        assert all(0 < n <= counts[k] for k, n in chosen.items())
        assert sum(k * n for k, n in chosen.items()) == max(s for s in sums if s <= room)


def test_packed_ids_are_whole_and_gapless(spark):
    rng = random.Random(6)
    texts = [" ".join(rng.choices(["Tokens,", "don't", "É", "1984", "x\x1cy", "<|endoftext|>", "naïve"], k=rng.randrange(1, 60))) for _ in range(300)]
    texts += [None, "", "long word " * 3000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("length", F.lit("x"))
    rows = packing.pack(docs, WORD_IDS, window=256).collect()
    tokenizer, pieces, windows = Tokenizer.from_file(WORD_IDS), {}, {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append(r)
        windows.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        at = 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == zlib.crc32(ids[at:at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for parts in windows.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 256
    assert sorted(windows) == list(range(len(windows)))
    assert sum(r.length for r in rows) / (256 * len(windows)) > 0.98
    assert packing.pack(docs.limit(0), WORD_IDS).count() == 0
