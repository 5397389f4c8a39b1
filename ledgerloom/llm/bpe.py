"""Byte-pair encoding by dynamic programming over prefixes, and decoding.

Every prefix of a word has exactly one encoding, so it has one last token. For
each prefix, an automaton over the vocabulary yields the tokens that the prefix
ends with; the one whose predecessor keeps apart from it is the last token, and
following these back-pointers from the end gives the ids. The work is linear in
the word's length, however long a word without a break is.

Two neighbouring tokens keep apart when no merge crosses their border. The parts
that touch the border are replayed from single bytes upwards, in merge order: a
crossing merge happens if its rank comes before those that consume either part,
and of equal ranks the leftmost goes first.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain

import ahocorasick
import pandas as pd
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers.pre_tokenizers import ByteLevel

from ledgerloom.sources.tables import read_table

#: Words as byte-level vocabularies cut them.
WORD = regex.compile(r"'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
VOCABULARY = "byte_bpe_50k.json"
#: Letters of alphabets that Unicode has left alone for long. Over these ``WORD`` cuts as the vocabulary's own library
#: does; whether newer characters are letters depends on the Unicode version, so that library cuts them itself.
SETTLED = re.compile(r"[\x00-\u052F\u1E00-\u206F\u20A0-\u20BF\u3000-\u30FF\u4E00-\u9FA5\uAC00-\uD7A3]*")
NEVER = 1 << 62
BATCH_ROWS = 500


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if printable, else one from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return [chr(b) if b in printable else chr(256 + others.index(b)) for b in range(256)]


def cut_words(text: str) -> list[str]:
    if SETTLED.fullmatch(text):
        return WORD.findall(text)
    return [text[a:b] for _, (a, b) in ByteLevel(add_prefix_space=False).pre_tokenize_str(text)]


class _Known(dict):
    """Answers of ``find`` by question, forgotten all at once when there are ``limit``, so that memory stays bounded."""

    def __init__(self, find: Callable, limit: int):
        self.find, self.limit = find, limit

    def __missing__(self, question):
        if len(self) >= self.limit:
            self.clear()
        self[question] = answer = self.find(question)
        return answer


class BytePairs:
    """A byte-level vocabulary in the JSON format of the ``tokenizers`` library."""

    def __init__(self, description: str):
        self.description = description
        told = json.loads(description)
        vocab = told["model"]["vocab"]
        letters = byte_letters()
        self.ranks: dict[tuple[int, int], int] = {}
        self.made = {vocab[c]: -1 for c in letters}
        #: Parts of each token that touch its right and its left end, from one byte to the whole, with the rank of the
        #: merge that takes each part up.
        self.right = {i: ((i, NEVER),) for i in self.made}
        self.left = dict(self.right)
        reached = {c: vocab[c] for c in letters}
        for rank, pair in enumerate(told["model"]["merges"]):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            left, right, whole = vocab[a], vocab[b], vocab[a + b]
            if whole in self.made or left not in self.made or right not in self.made:
                raise ValueError(f"merge {rank} remakes a token or uses one that no earlier merge makes")
            self.ranks[left, right] = self.made[whole] = rank
            self.right[whole] = (*self.right[right][:-1], (right, rank), (whole, NEVER))
            self.left[whole] = (*self.left[left][:-1], (left, rank), (whole, NEVER))
            if self.first_merge(left, right) == rank:
                reached[a + b] = whole
        byte_of = {c: b for b, c in enumerate(letters)}
        self.bytes = {i: bytes(map(byte_of.__getitem__, token)) for token, i in vocab.items() if i in self.made}
        self.suffixes = ahocorasick.Automaton()
        for i in reached.values():
            self.suffixes.add_word(self.bytes[i].decode("latin-1"), (i, len(self.bytes[i])))
        self.suffixes.make_automaton()
        self.added = {t["content"]: t["id"] for t in told["added_tokens"]}
        self.cut = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True)) or "(?!)") + ")")
        self.bytes |= {i: token.encode() for token, i in self.added.items()}
        self.keep_apart = _Known(lambda pair: self.first_merge(*pair) is None, 1 << 19)
        self.known_words = _Known(self.word_ids, 1 << 19)

    def __reduce__(self):
        return BytePairs, (self.description,)

    def first_merge(self, a: int, b: int) -> int | None:
        """Rank of the first merge across the border of two neighbouring tokens, if there is one."""
        ends, starts, ranks, i, j = self.right[a], self.left[b], self.ranks, 0, 0
        while True:
            (x, x_taken), (y, y_taken) = ends[i], starts[j]
            rank = ranks.get((x, y), NEVER)
            if rank < x_taken and rank <= y_taken:
                return rank
            if x_taken > y_taken:
                j += 1
            elif x_taken < NEVER:
                i += 1
            else:
                return None

    def word_ids(self, word: str) -> tuple[int, ...]:
        text = word.encode("utf-8", "replace").decode("latin-1")
        last = [-1] * len(text)  # the last token of the prefix that ends with each byte
        keep_apart = self.keep_apart
        for end, (token, length) in self.suffixes.iter(text):
            if last[end] < 0 and (length > end or keep_apart[last[end - length], token]):
                last[end] = token
        ids, at = [], len(text) - 1
        while at >= 0:
            ids.append(last[at])
            at -= len(self.bytes[last[at]])
        ids.reverse()
        return tuple(ids)

    def encode(self, text: str | None) -> list[int]:
        """Token ids of a whole text; added tokens in it stand for themselves."""
        ids: list[int] = []
        for i, part in enumerate(self.cut.split(text or "")):
            if i % 2:
                ids.append(self.added[part])
            else:
                known = self.known_words
                ids.extend(chain.from_iterable([known[w] if len(w) < 100 else self.word_ids(w) for w in cut_words(part)]))
        return ids

    def decode(self, ids: Iterable[int]) -> str:
        return b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace")


def read_vocabulary(spark: SparkSession, folder: str | None = None) -> Broadcast[BytePairs]:
    """The vocabulary of a tokenizer folder (by default the one that TOKENIZER_DIR names), read once and sent to the tasks."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(BytePairs(file.read()))


def decode(ids: Column, vocabulary: Broadcast[BytePairs]) -> Column:
    """The text of each list of token ids; null or no ids give the empty text."""

    @F.pandas_udf("string")
    def text(lists: pd.Series) -> pd.Series:
        return pd.Series([vocabulary.value.decode([] if x is None else x.tolist()) for x in lists], dtype="object")

    return text(ids)


def encoded(docs: DataFrame, vocabulary: Broadcast[BytePairs], keep: Sequence[str] = ("doc_id",), decode: bool = False) -> DataFrame:
    """The ``keep`` columns of every row of ``docs(text, ...)``, its ``token_ids``, and on demand the text ``decoded`` from them.

    A null or empty text has no tokens. Null ids and repeated rows pass through.
    Rows leave a task in small batches, so the ids of a large batch are never held at once.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = vocabulary.value
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_ROWS):
                part = batch.slice(at, BATCH_ROWS)
                ids = [pairs.encode(t) for t in part["text"].to_pylist()]
                columns = {c: part[f"kept_{c}"] for c in keep} | {"token_ids": pa.array(ids, pa.list_(pa.int32()))}
                if decode:
                    columns["decoded"] = pa.array([pairs.decode(x) for x in ids], pa.string())
                yield pa.RecordBatch.from_pydict(columns)

    schema = T.StructType([docs.schema[c] for c in keep]).add("token_ids", T.ArrayType(T.IntegerType()))
    schema = schema.add("decoded", "string") if decode else schema
    return docs.select("text", *[docs[c].alias(f"kept_{c}") for c in keep]).mapInArrow(run, schema)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the whole table: its token count, and digests of its ids and of the text decoded from them."""
    return encoded(read_table(spark, folder, "documents"), read_vocabulary(spark), decode=True).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
