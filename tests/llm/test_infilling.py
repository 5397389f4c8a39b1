"""Infilling examples against plain Python that cuts texts by their characters."""

import hashlib
import random

import numpy as np
import pytest

from ledgerloom.llm import infilling as I

SCHEMA = "doc_id long, text string, n string, form string"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    shared = "".join(rng.choices("abc déñ 漢字🙂\n", k=3000))
    texts = [None, "", "a", "é", "🙂🙂", "a" * 30_000, "é" * 20_000, "has a <M> marker", "<P", "end <", shared, shared, shared + "!"]
    texts += ["".join(rng.choices("xyz <>PSM\tß漢", k=rng.randint(1, 2000))) + shared[: rng.randint(0, 3000)] for _ in range(120)]
    made = [(i, t, "clash", "clash") for i, t in enumerate(texts)]
    return [*made, made[20], made[20], (None, "no id", None, None)]


def _expected(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, two, keep, order = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or keep % 100 >= 90:
        return doc_id, len(text), "plain", None, None, text
    a, b = sorted((one % (len(text) + 1), two % (len(text) + 1)))
    start, end = "<P>" + text[:a], "<S>" + text[b:]
    form, both = ("spm", end + start) if order % 100 < 20 else ("psm", start + end)
    return doc_id, len(text), form, a, b - a, both + "<M>" + text[a:b]


def test_examples_match_plain_python(spark, rows):
    got = [tuple(r) for r in I.fill_in_middle(spark.createDataFrame(rows, SCHEMA)).collect()]
    want = [_expected(r[0], r[1]) for r in rows]
    assert {w[2] for w in want} == {"plain", "psm", "spm"}
    assert sorted(map(repr, got)) == sorted(map(repr, want))


def test_examples_give_their_texts_back(spark, rows):
    made = I.fill_in_middle(spark.createDataFrame(rows, SCHEMA))
    back = made.select(I.restored(made.output, made.form)).collect()
    assert sorted(r[0] for r in back) == sorted(r[1] or "" for r in rows)


def test_equal_text_is_cut_at_equal_places():
    rng = np.random.default_rng(5)
    shared = rng.integers(0, 256, 20_000).astype(np.uint8)
    borders = []
    for n in (100, 777):
        data = np.concatenate([rng.integers(0, 256, n).astype(np.uint8), shared])
        borders.append({b - n for b in I.chunk_borders(data, np.array([0])).tolist() if b - n > I.WINDOW})
    assert len(borders[0]) > 20 and borders[0] == borders[1]


def test_no_documents(spark):
    assert I.fill_in_middle(spark.createDataFrame([], SCHEMA)).count() == 0


def test_digests_of_the_whole_table(spark, odd):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()}
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    want = {(*(e := _expected(i, t))[:5], sha(e[5]), sha(t or "")) for i, t in docs.items()}
    assert {tuple(r) for r in I.infilling_digests(spark, odd).collect()} == want
