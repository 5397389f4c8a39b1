"""Shared passages against a search of every word window in plain Python."""

import random
import re

import pytest

from ledgerloom.llm import decontaminate as D

DOCS = "doc_id long, text string, found string, item_id string"


def _words(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def _expected(text, items):
    words, hit, names = _words(text), set(), set()
    for item, passage in items:
        own = _words(passage)
        for i in range(max(1, len(own) - 9)) if own else ():
            window = own[i : i + 10]
            for j in range(len(words) - len(window) + 1):
                if words[j : j + len(window)] == window:
                    hit.update(range(j, j + len(window)))
                    names.add(item)
    return len(words), sorted(hit), sorted(n for n in names if n is not None)


@pytest.fixture(scope="module")
def case():
    rng = random.Random(11)
    vocabulary = ["Über", "a", "B", "c3", "dé", "end", "f", "go"]
    text = lambda n: rng.choice([" ", "-", "\n"]).join(rng.choices(vocabulary, k=n))
    items = [("7", text(25)), ("12", text(14)), ("3", "Short one"), ("3", text(12)), ("8", None), (None, text(15)), ("9", "..."), ("5", text(10))]
    items.append(items[0])
    docs = [(1, None), (2, ""), (3, "?!"), (4, "short, ONE"), (5, text(4000)), (None, "x " + items[1][1] + " y")]
    for i in range(60):
        a = rng.choice(items[:2] + items[5:6])[1].split()
        docs.append((10 + i, text(rng.randint(0, 30)) + " " + " ".join(a[rng.randint(0, 3) :]) + " " + text(5)))
    docs.append(docs[7])
    return [(d, t, "same", "same") for d, t in docs], items


@pytest.mark.parametrize("block_windows", [500_000, 20])
def test_finds_what_a_plain_search_finds(spark, case, block_windows):
    docs, items = case
    rows = D.find_passages(
        spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id string, text string"), block_windows=block_windows
    ).collect()
    got = [
        (r.document.doc_id, r.document.found, r.found.n_words, [w for s in r.found.spans for w in range(s.first, s.last)], r.found["items"])
        for r in rows
    ]
    want = [(d[0], "same", *_expected(d[1], items)) for d in docs]
    assert sorted(map(repr, got)) == sorted(map(repr, want))


def test_removal_keeps_clean_text_as_it_is(spark, case):
    docs, items = case
    frame, benchmark = spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id string, text string")
    clean = [d for d in docs if not _expected(d[1], items)[1]]
    kept = D.without_passages(frame, benchmark)
    assert kept.columns == frame.columns
    assert sorted(map(repr, map(tuple, kept.collect()))) == sorted(map(repr, clean))
    cut = D.without_passages(frame, benchmark, remove="spans").collect()
    assert len(cut) == len(docs)
    for row in clean:
        assert row in [tuple(r) for r in cut]
    for r in cut:
        original = next(d[1] for d in docs if d[0] == r.doc_id)
        n, hit, _ = _expected(original, items)
        assert _words(r.text) == [w for i, w in enumerate(_words(original)) if i not in set(hit)]


def test_empty_tables(spark, case):
    docs, items = case
    none = spark.createDataFrame([], "item_id string, text string")
    assert D.without_passages(spark.createDataFrame(docs, DOCS), none).count() == len(docs)
    assert D.without_passages(spark.createDataFrame([], DOCS), spark.createDataFrame(items, none.schema)).count() == 0
