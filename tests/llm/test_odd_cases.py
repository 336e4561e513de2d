"""Cases that ordinary text seldom holds, made up for the tests."""

import math
import os
import random
import timeit
from itertools import combinations

import numpy as np
from tokenizers import Tokenizer

from recordferry.llm import decontamination, language_id, packing, token_counts, toxicity, url_rules
from recordferry.llm.pieces import load_pieces

PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
WORD_IDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_every_allowed_replacement_in_a_quote_is_found(spark):
    items = {n: [f"w{n}x{i}" for i in range(n)] for n in range(8, 17)}
    docs = []
    for n, words in items.items():
        for replaced in combinations(range(n), n - math.ceil(0.8 * n - 1e-9)):
            docs.append((len(docs), n, " ".join("other" if i in replaced else w for i, w in enumerate(words))))
    found = decontamination.quoted_items(
        spark.createDataFrame(docs, "doc_id long, n long, text string"),
        spark.createDataFrame([(n, " ".join(words)) for n, words in items.items()], "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(i, n) for i, n, _ in docs}


def test_without_labels_no_document_is_toxic(spark):
    docs = spark.createDataFrame([(1, "some text", "own"), (2, None, None), (None, "", "own")], "doc_id long, text string, toxicity string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert sorted(map(repr, toxicity.without_toxic(docs, labels).collect())) == sorted(map(repr, docs.collect()))


def test_long_words_of_an_unknown_script_leave_other_languages_alone(spark):
    rows = [("en", f"the {w} of the house was there") for w in ("door", "roof", "wall", "floor")] * 5
    rows += [("es", f"la {w} de la casa estaba allí") for w in ("puerta", "pared", "mesa", "luz")] * 5
    rows += [("am", "\u1200\u1208\u1210" * 70)]
    docs = spark.createDataFrame(rows, "lang string, text string")
    found = language_id.identify(docs, language_id.train(docs, PIECES)).collect()
    assert all(r.language == r.lang and 0 <= r.language_score <= 1 for r in found)


def test_ids_equal_the_tokenizer_on_odd_letters():
    with open(WORD_IDS, encoding="utf-8") as file:
        definition = file.read()
    tokenizer, encoder, rng = Tokenizer.from_str(definition), packing.WordEncoder(definition), random.Random(2)
    for _ in range(3000):
        text = "".join(rng.choice("aİıΣςßǅñé\u0301?.,! \u00a0東9-\u200d") for _ in range(rng.randrange(12)))
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text) == np.array(ids, "<u4").tobytes(), repr(text)


def test_known_words_take_no_step_for_each_letter():
    with open(WORD_IDS, encoding="utf-8") as file:
        encoder = packing.WordEncoder(file.read())
    text = " ".join(["é" * 1000] * 2000)

    def seconds(step):
        return min(timeit.repeat(step, number=1, repeat=5))

    assert 4 * seconds(lambda: encoder.encode(text)) < seconds(lambda: text.translate({0x1c: None}))


def test_links_written_with_entities(spark):
    pages = spark.createDataFrame([
        (1, "http://a.net/x", '<link rel="canonical" href="http://b.net/y?a=1&amp;b=2">'),
        (2, "http://b.net/y?a=1&b=2", '<meta http-equiv="refresh" content="0; url=http://a.com/de/1">')], "page_id long, url string, html string")
    rules = spark.createDataFrame(list(url_rules.RULES), "decision string, rule string")
    assert {r.page_id for r in url_rules.judge(pages, rules).where("verdict = 'block'").collect()} == {1, 2}


def test_long_text_outside_the_vocabulary_is_counted_in_one_pass():
    counter = token_counts.PieceCounter(load_pieces(PIECES))
    assert counter.count("\U00012000" * 300_000)[0] >= 4 * 300_000
