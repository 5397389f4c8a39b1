"""Repeated passages against a plain search over all sentences."""

import random
import re

import pytest

from ledgerloom.llm import passages as P

SCHEMA = "doc_id long, text string, removed string, content string"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(12)
    sentence = lambda: " ".join(rng.choice("red blue green hill lake stone bird fish").title() if i == 0 else f"w{rng.randint(0, 5000)}é" for i in range(rng.randint(1, 15))) + rng.choice(".!?")
    text = lambda n: rng.choice([" ", "\n", "\n\n  "]).join(sentence() for _ in range(n))
    shared = [text(9), text(2), "Yes.", text(12)]
    rows = [(1, None), (2, ""), (3, " \n"), (4, "Yes. Yes. Yes."), (5, "no end " * 3000)]
    for i in range(60):
        parts = [text(rng.randint(1, 6)), rng.choice(shared), text(3), rng.choice(shared)]
        rows.append((1000 - i, rng.choice(["\n", " "]).join(parts)))
    rows += [(None, rows[20][1]), (7, rows[20][1]), (8, rows[20][1].upper()), rows[30], (None, "x " + shared[0])]
    return [(d, t, "clash", "clash") for d, t in rows]


def _plain(rows):
    seen, units = {}, {}
    texts = sorted({(r[0] is None, r[0], r[1]) for r in rows if r[1]}, key=lambda r: (r[0], r[1] or 0))
    for _, doc, text in texts:
        at = 0
        for line in re.split(r"(\n)", text):
            for part in re.split(r"(?<=[.!?])(?=\s)", line):
                words = " ".join(part.lower().split())
                if words:
                    units.setdefault((doc, text), []).append((at, at + len(part), words, seen.setdefault(words, (doc, text, at)) != (doc, text, at)))
                at += len(part)
    out = {}
    for key, parts in units.items():
        run, spans = [], []
        for a, b, words, again in [*parts, (0, 0, "", False)]:
            if again:
                run.append((a, b))
            else:
                if run:
                    spans.append((run[0][0], run[-1][1]))
                run = []
        out[key] = spans
    return out


@pytest.mark.parametrize("common", [1, 60, 100_000])
def test_passages_match_a_plain_search(spark, rows, common, monkeypatch):
    monkeypatch.setattr(P, "COMMON", common)  # no sentence, a few or all of them are looked up in every task
    want = _plain(rows)
    got = P.without_repeats(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows) and sum(map(bool, want.values())) > 30
    for r in got:
        doc, text, *rest = r.document
        spans = want.get((doc, text), [])
        assert [tuple(x) for x in r.removed] == spans and rest == ["clash", "clash"]
        cuts = [0, *(x for span in spans for x in span), None]
        assert r.kept == (None if text is None else "".join(text[a:b] for a, b in zip(cuts[::2], cuts[1::2])))


def test_every_later_copy_goes_however_short(spark):
    # made-up texts: a menu line, a passage cut at both ends, sentences without spaces, and a short answer
    texts = [
        "Back to the top\nRed hills. Yes. The boat waits here. Nobody came today. Blue",
        "Back to the top\nGreen hills! A new one. boat waits here. Nobody came today. Bl",
        "Quite new. Yes. And more",
        "他昨天在河边看见一只白色的鸟。今天下雨。",
        "我们都很高兴。他昨天在河边看见一只白色的鸟。明天再来。",
    ]
    kept = {r.document.doc_id: r.kept for r in P.without_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    want = [texts[0], "\nGreen hills! A new one. boat waits here. Bl", "Quite new. And more", texts[3], "我们都很高兴。明天再来。"]
    assert [kept[i] for i in range(5)] == want


def test_no_documents(spark):
    assert P.repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0
