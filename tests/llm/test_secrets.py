"""Secret spans, owners and masks against plain Python. All credentials are made up for the test."""

import random
import re
from collections import defaultdict

import pytest

from ledgerloom.llm import secrets as S

SCHEMA = "doc_id long, text string, source string, n_chars long, kind string, content string"
OPAQUE = re.compile(r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{20,}")
ASSIGN = re.compile(r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)


def _found(text):
    """(start, kind, end, value) of every candidate."""
    out = [(m.start(), 0, m.end(), m[1]) for m in ASSIGN.finditer(text) if len(m[1]) >= 12]
    out += [(m.start(), 1, m.end(), m[0]) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    out += [(m.start(), 2, m.end(), m[0]) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    mixed = lambda v: re.search("[a-z]", v) and re.search("[A-Z]", v) and re.search("[0-9]", v)
    return sorted(out + [(m.start(), 3, m.end(), m[0]) for m in OPAQUE.finditer(text) if mixed(m[0])])


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    pick = lambda letters, n: "".join(rng.choices(letters, k=n))
    hexes, upper = "0123456789abcdef", "ABCDEFGHIJ0123456789"
    shared = [f'password = "{pick(hexes, 20)}"', "AKIA" + pick(upper, 16), "Zz9" + pick(upper + "abcxyz", 25)]
    texts = [None, "", "no secrets, 👍", "token=secret: " + pick(hexes, 12), "AKIA1 AKIA" + pick(upper, 14), pick(hexes, 16) * 300, "password=short API_KEY: 'abcdefghijkl' end"]
    texts += [" ".join(pick(hexes, 18) for _ in range(400)), "Token:" + "Aa1-" * 8, "passwd=" + "x" * 11, shared[1]]
    for i in range(60):
        own = [f"apikey={pick(hexes + upper, 14)}", "AKIA" + pick(upper, rng.randint(10, 18)), pick(hexes, rng.randint(12, 20)), "Qq1" + pick(upper + "abc", 20)]
        texts.append(rng.choice(["é ", "", "\n"]).join(rng.sample(["text", "ünd", " ", "more", *own, *shared[: i % 4]], 5)))
    made = [(i, t, None if i % 11 == 0 else f"s{i % 5}", len(t or ""), "clash", "clash") for i, t in enumerate(texts)]
    return [*made, made[15], made[15], (None, "secret: " + "k" * 20, "s1", None, None, None)]


def _expected(rows):
    owners = defaultdict(set)
    for _, text, source, *_ in rows:
        for *_, value in _found(text or ""):
            owners[value].add(source)
    return [[(a, k, b, len(owners[v]) <= 2) for a, k, b, v in _found(r[1] or "") if k < 3 or len(owners[v]) <= 2] for r in rows]


def test_report_matches_plain_python(spark, rows):
    got = S.secret_report(spark.createDataFrame(rows, SCHEMA)).collect()
    found = [(r.doc_id, [(s.start, s.kind, s.end, s.live) for s in r.secrets]) for r in got]
    want = _expected(rows)
    assert {live for spans in want for *_, live in spans} == {True, False}
    assert sorted(map(repr, found)) == sorted(repr((r[0], w)) for r, w in zip(rows, want))


def test_only_live_secrets_are_masked(spark, rows):
    masked = S.mask_live(spark.createDataFrame(rows, SCHEMA))
    want = []
    for row, spans in zip(rows, _expected(rows)):
        text, at, out = row[1], 0, []
        for a, b in sorted((a, b) for a, _, b, live in spans if live):
            if a >= at:
                out += [text[at:a], S.MASK]
            at = max(at, b)
        new = "".join([*out, text[at:]]) if out else text
        want.append((row[0], new, row[2], len(new) if out else row[3], *row[4:]))
    assert masked.columns == ["doc_id", "text", "source", "n_chars", "kind", "content"]
    assert sorted(map(repr, map(tuple, masked.collect()))) == sorted(map(repr, want))


def test_no_documents(spark):
    assert S.secret_report(spark.createDataFrame([], SCHEMA)).count() == 0
