"""Token ids and decoded texts against the tokenizers library."""

import hashlib
import json
import os
import random

import pytest
from tokenizers import Tokenizer

from ledgerloom.llm import bpe


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    odd = [None, "", " ", "\n\n  x \t", "<|endoftext|>", "a  <|endoftext|>\n<|endoftext|", "don't I'LL we'd", "a" * 5000, "ab" * 3000, "   " * 700, "\u0085  é x\x1c\x1dy", "１२ ²³ ૧", "👩‍👩‍👧 ok"]
    letters = "aaeeiinnrsttthhoul  \n'.,1é中👍ß"
    odd += ["".join(rng.choices(letters, k=rng.randint(1, 400))) for _ in range(3000)]
    odd += ["".join(chr(c) for c in rng.sample([*range(1, 0xD800), *range(0xE000, 0x1F000)], 50)) for _ in range(1000)]
    return odd


def test_ids_and_text_match_the_library(spark, library, texts):
    vocabulary = bpe.read_vocabulary(spark).value
    for text in texts:
        want = library.encode(text or "", add_special_tokens=False).ids
        assert vocabulary.encode(text) == want, text
        assert vocabulary.decode(want) == library.decode(want, skip_special_tokens=False)


def test_rows_stay_as_they_are(spark, library, texts):
    some = [(None if i == 3 else i % 50, t, [i]) for i, t in enumerate(texts[:200])]
    docs = spark.createDataFrame(some, "doc_id long, text string, token_ids array<int>")
    got = sorted(map(repr, map(tuple, bpe.encoded(docs, bpe.read_vocabulary(spark)).collect())))
    assert got == sorted(repr((d, library.encode(t or "", add_special_tokens=False).ids)) for d, t, _ in some)
    back = docs.select("doc_id", bpe.decode(bpe.F.col("token_ids"), bpe.read_vocabulary(spark))).collect()
    assert [r[1] for r in back] == [library.decode([i], skip_special_tokens=False) for i in range(200)]
    assert bpe.encoded(docs.limit(0), bpe.read_vocabulary(spark)).count() == 0


def test_a_vocabulary_must_list_merges_in_order():
    with pytest.raises(ValueError):
        vocab = {c: i for i, c in enumerate(bpe.byte_letters())} | {"ab": 256, "abc": 257}
        merges = [["ab", "c"], ["a", "b"]]
        bpe.BytePairs(json.dumps({"added_tokens": [], "model": {"vocab": vocab, "merges": merges}}))


def test_digests_of_the_whole_table_match_the_library(spark, library, data_root):
    folder = os.path.join(data_root, "odd")
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    got = {r.doc_id: tuple(r)[1:] for r in bpe.token_digests(spark, folder).collect()}
    docs = spark.read.parquet(f"{folder}/documents.parquet").collect()
    assert len(got) == len(docs)
    for r in docs:
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        assert got[r.doc_id] == (len(ids), digest(",".join(map(str, ids))), digest(library.decode(ids, skip_special_tokens=False)))
