"""Language mixtures on texts made from small vocabularies, and held-out accuracy on the documents table."""

import os
import random

import pytest

from ledgerloom.llm import languages as L

WORDS = {
    "en": "the river and that thing with which they would have other through".split(),
    "de": "der fluß und das ding mit welchem sie würden haben andere durch".split(),
    "es": "el río y aquella cosa con la cual habrían tenido otros través".split(),
}


@pytest.fixture(scope="module")
def learned(spark):
    rng = random.Random(6)
    rows = [(" ".join(rng.choices(WORDS[lang], k=40)), lang) for lang in WORDS for _ in range(30)]
    return L.learn(spark.createDataFrame([*rows, (None, "en"), ("the", None)], "text string, lang string"))


def test_mixtures_and_odd_rows(spark, learned):
    rng = random.Random(7)
    say = lambda lang, n: " ".join(rng.choices(WORDS[lang], k=n))
    rows = [(1, say("de", 60)), (2, say("en", 150) + " " + say("es", 50)), (3, None), (4, ""), (5, "12 ²³ !?"), (None, say("es", 20)), (1, say("de", 60)), (6, "the")]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, languages string")
    got = [(r.document.doc_id, [x.lang for x in r.languages], r.languages) for r in L.with_languages(docs, spark.sparkContext.broadcast(learned)).collect()]
    assert [(d, names) for d, names, _ in got] == [(1, ["de"]), (2, ["en", "es"]), (3, []), (4, []), (5, []), (None, ["es"]), (1, ["de"]), (6, ["en"])]
    assert abs(got[1][2][0].share - 0.75) < 0.1


def test_copies_of_a_text_take_no_place_of_others(spark):
    rng = random.Random(8)
    rows = [(" ".join(rng.choices(WORDS[lang], k=40)), lang) for lang in WORDS for _ in range(12)]
    once, often = (L.learn(spark.createDataFrame(rows * n, "text string, lang string"), per_language=12) for n in (1, 20))
    assert once.names == often.names and (once.likelihood == often.likelihood).all()


def test_nothing_to_learn_from(spark):
    none = L.learn(spark.createDataFrame([], "text string, lang string"))
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    assert L.with_languages(docs, spark.sparkContext.broadcast(none)).first().languages == []


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "odd")
    found = L.document_languages(spark, folder).where("held_out AND lang_pred <> 'und'")
    pairs = found.join(spark.read.parquet(f"{folder}/documents.parquet").where("lang IS NOT NULL"), "doc_id").select("lang", "lang_pred").collect()
    assert len(pairs) > 250 and sum(a == b for a, b in pairs) > 0.97 * len(pairs)
