"""Written token files against the tokenizer's own library, and the coder against exact round trips."""

import os
import random
from itertools import accumulate
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerloom.llm import token_files as K

SCHEMA = "doc_id long, text string, start string, ids string"


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], K.VOCABULARY))


@pytest.mark.parametrize("kinds,n", [(1, 1), (1, 5000), (3, 2), (500, 511), (40_000, 400_000)])
def test_blocks_decode_to_what_was_coded(kinds, n):
    rng = np.random.default_rng(n)
    names = np.sort(rng.choice(60_000, kinds, replace=False)).astype(np.int64)
    ids = names[(kinds * rng.random(n) ** 3).astype(int)]
    seen, counts = np.unique(ids, return_counts=True)
    coder = K.RangeCoder(seen, counts)
    block = coder.encode(ids.astype("<u2")) | {"n_ids": n}
    assert coder.decode(block).tolist() == ids.tolist()
    for a, b in ((n // 3, n // 2), (n - 1, n), (0, 0)):
        assert coder.decode(block, a, b).tolist() == ids[a:b].tolist()
    if n > 100_000:
        assert len(block["words"]) < 1.02 * n * -(counts / n * np.log2(counts / n)).sum() / 8
        assert len(block["sums"]) > 1


def test_a_changed_block_is_an_error():
    ids = np.arange(3000) % 7
    coder = K.RangeCoder(np.arange(7), np.full(7, 400))
    block = coder.encode(ids) | {"n_ids": 3000}
    words = bytearray(block["words"])
    words[40] ^= 1
    with pytest.raises(ValueError):
        coder.decode(block | {"words": bytes(words)})


def test_ids_equal_the_librarys(library):
    rng = random.Random(4)
    texts = [None, "", " ", "It's DON'T we'LL 1234 x2y ''s", "ＦＵＬＬ İstanbul ẞ ǅ é é 한국어 가 Å", "a<|endoftext|>b <|startoftext|>", "\x00\x1c\x1d\x85\xa0 x y", "x" * 5000]
    texts += [f"a{chr(c)}b {chr(c)} A{chr(c)}'s" for c in range(0x3000) if not 0xD800 <= c < 0xE000]
    texts += ["".join(rng.choices("aeiouAst' \n\t,.!?0123é漢🙂́", k=300)) for _ in range(200)]
    encoder = K.WordIds(library.to_str())
    for _ in range(2):
        got = [np.frombuffer(x, encoder.kind).tolist() for x in encoder.encode(texts)]
        assert got == [library.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_texts_without_words(library):
    encoder = K.WordIds(library.to_str())
    assert encoder.encode([]) == []
    assert encoder.encode(["", None, " \n "]) == [b"", b"", b""]


def test_new_words_are_encoded_many_at_a_time(library):
    class Counted:
        def __init__(self, tokenizer):
            self.tokenizer, self.texts = tokenizer, 0

        def encode(self, text, **options):
            self.texts += 1
            return self.tokenizer.encode(text, **options)

        def encode_batch_fast(self, texts, **options):
            self.texts += len(texts)
            return self.tokenizer.encode_batch_fast(texts, **options)

    text = " ".join(f"{a}{b}{c}é, {c}{a}." for a in "abcdefghij" for b in "klmnopqrst" for c in "uvwxyzabcd")
    encoder = K.WordIds(library.to_str())
    encoder.pairs = Counted(encoder.pairs)
    [ids] = encoder.encode([text])
    assert np.frombuffer(ids, encoder.kind).tolist() == library.encode(text, add_special_tokens=False).ids
    assert encoder.pairs.texts < 10


def _expected(library, rows):
    ids = [[*library.encode(t or "", add_special_tokens=False).ids, 2] for _, t in rows]
    starts = accumulate(map(len, ids), initial=0)
    return [(i, s, len(x), crc32(np.array(x, "<u4").tobytes())) for (i, _), s, x in zip(rows, starts, ids)]


def test_positions_of_the_whole_table(spark, odd, library):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted(map(tuple, K.token_positions(spark, odd).collect())) == _expected(library, sorted(docs, key=lambda r: r[0]))


def test_odd_rows_and_small_blocks(spark, scratch, library, monkeypatch):
    monkeypatch.setattr(K, "BLOCK_IDS", 50)
    rows = [(i * 7 % 101, "word " * (i % 40), "clash", "clash") for i in range(101)]
    rows += [(5, None, None, None), (None, "no id", None, None), (None, "no id", None, None), (200, "long " * 3000, None, None)]
    K.write_tokens(spark.createDataFrame(rows, SCHEMA).repartition(5), f"{scratch}/tokens")
    got = [(r.doc_id, r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in K.read_tokens(spark, f"{scratch}/tokens").collect()]
    got.sort(key=lambda r: r[1])
    assert [r[0] for r in got] == sorted((r[0] for r in rows), key=lambda i: -1 if i is None else i)
    assert [r[1] for r in got] == list(accumulate((len(r[2]) for r in got), initial=0))[:-1]
    want = sorted((repr(r[0]), [*library.encode(r[1] or "", add_special_tokens=False).ids, 2]) for r in rows)
    assert sorted((repr(r[0]), r[2]) for r in got) == want


def test_no_documents(spark, scratch):
    K.write_tokens(spark.createDataFrame([], SCHEMA), f"{scratch}/tokens")
    assert K.read_tokens(spark, f"{scratch}/tokens").count() == 0
