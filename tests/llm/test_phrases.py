"""Collocations against a plain count of every phrase."""

import random
import re
from collections import Counter, defaultdict

import pytest

from ledgerloom.llm import phrases as P

SCHEMA = "doc_id long, text string, lang string, phrase string, n string"


def _expected(rows, least, top, longest=5):
    count, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for k in range(1, longest + 1):
                count[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = set()
    for lang, f in count.items():
        n, found = total[lang], []
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = defaultdict(int)
        for p, a in often.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    inside[p[i : i + size]] = max(inside[p[i : i + size]], a)
        for p, a in often.items():
            if inside[p] < a:
                score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        found.sort()
        out |= {(lang, i + 1, p.decode(), -a, left, right, n, -score) for i, (score, a, p, left, right) in enumerate(found[:top])}
    return out


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(6)
    words = ["the", "of", "New", "york", "été", "漢字", "a.b", "x\x1cy", "stock", "exchange", "and", " "]
    made = ["New York stock exchange " * 30, "same " * 500, None, "", " \t ", ".,;", "the\x0bof\x0cthe\rof"]
    shared = " ".join(rng.choices(words, k=400))
    for i in range(300):
        own = [rng.choice(words) + rng.choice(["", "", "", ",", ".", "\n"]) for _ in range(rng.randint(0, 120))]
        made.append(rng.choice([" ", "  ", "\t"]).join([*own, "new york stock exchange", shared if i % 3 == 0 else ""]))
    return [(i, t, [None, "en", "en", "fr", "und"][i % 5], "clash", "clash") for i, t in enumerate(made)] + [(None, made[9], "en", None, None)] * 3


@pytest.mark.parametrize("least,top", [(100, 2000), (7, 150)])
def test_phrases_match_a_plain_count(spark, rows, least, top):
    got = {tuple(r) for r in P.collocations(spark.createDataFrame(rows, SCHEMA).repartition(5), least, top=top).collect()}
    want = _expected([(r[1], r[2]) for r in rows], least, top)
    assert want and got == want


def test_shared_text_is_kept_once(spark):
    text = " ".join(random.Random(1).choices([f"w{i}" for i in range(500)], k=5000))
    docs = spark.createDataFrame([(i, f"start{i} {text}", "en", None, None) for i in range(20)], SCHEMA)
    chunks = P.text_chunks(docs).collect()
    assert len(chunks) < 20 + 5000 / 20 and max(r.n for r in chunks) == 20


def test_no_documents(spark):
    assert P.collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_phrases_of_the_whole_table(spark, sf001):
    docs = [(r.text, r.lang) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("text", "lang").collect()]
    want = _expected(docs, P.LEAST, P.TOP)
    assert len(want) > 50 and {tuple(r) for r in P.document_collocations(spark, sf001).collect()} == want
