"""Token ids of a corpus in compact files, entropy-coded in blocks that decode independently.

Words are encoded once and remembered. The ids of all documents give one table of
frequencies, shared by every block. A block holds whole documents in ascending order
and is coded by a static range asymmetric numeral system (Duda, 2013): neighbouring
ids go to interleaved lanes that share one stream of 32-bit words, so one array
operation codes or decodes an id of every lane. Checkpoints hold the lanes' states and
the place in the stream, hence readers may begin inside a block; a checksum covers the
ids between two checkpoints.

The files are Parquet: ``blocks`` has one row a block, in the order of the documents,
``frequencies`` the shared table. Spark thus commits, retries and splits them like any table.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from itertools import accumulate, pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerloom.llm.bpe import byte_letters
from ledgerloom.session import materialize, work_folder
from ledgerloom.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"
END = 2
#: Ids in a block (more only for a longer document), ids coded at once, and lines of them between two checkpoints.
BLOCK_IDS, LANES, CHECKPOINT = 1 << 18, 1024, 128
#: States stay between 2^31 and 2^63; a table has at least 2^16 slots, and 16 for each kind of id.
LOW, LEAST_BITS = np.uint64(1 << 31), 16
#: Texts of these letters need no normalisation but lower case, and are cut alike by every Unicode version.
SETTLED = {"\n", *map(chr, [*range(0x20, 0x7F), *range(0xA1, 0x2B0)])}
#: Words, and the line breaks between spans.
WORD = regex.compile(r"'(?:[stmd]|re|ve|ll)|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+|\n")
#: Words that the library encodes as one text, since each text costs as much as several words.
TOGETHER = 500
REMEMBERED = 1 << 26


class WordIds:
    """Ids of whole texts under a vocabulary that drops white space; what stands between two spaces is encoded once."""

    def __init__(self, description: str):
        self.description = description
        told = json.loads(description)
        self.whole = Tokenizer.from_str(description)
        self.whole.no_truncation()
        self.whole.no_padding()
        plain = {"normalizer": None, "pre_tokenizer": {"type": "WhitespaceSplit"}, "added_tokens": [], "truncation": None, "padding": None}
        self.pairs = Tokenizer.from_str(json.dumps(told | plain))
        starts = {t["content"][0] for t in told["added_tokens"]}
        self.settled = re.compile(f"[{re.escape(''.join(SETTLED - starts))}]*").fullmatch
        self.kind = np.dtype("<u2" if self.whole.get_vocab_size() <= 1 << 16 else "<u4")
        self.code = "H" if self.kind.itemsize == 2 else "I"
        self.letters = dict(enumerate(byte_letters()))
        self.words: dict[str, bytes] = {}
        self.spans: dict[str, bytes] = {}
        self.size = 0

    def __reduce__(self):
        return WordIds, (self.description,)

    def _spelled(self, word: str) -> str:
        return word if word.isascii() else word.encode().decode("latin-1").translate(self.letters)

    def _encode_words(self, words: list[str]) -> Iterator[bytes]:
        for at in range(0, len(words), TOGETHER):
            part = words[at : at + TOGETHER]
            found = self.pairs.encode(" ".join(map(self._spelled, part)), add_special_tokens=False)
            ids = array(self.code, found.ids).tobytes()
            ends = np.searchsorted(np.array(found.word_ids, dtype=np.int64), np.arange(len(part) + 1)) * self.kind.itemsize
            yield from (ids[a:b] for a, b in pairwise(ends.tolist()))

    def _encode_others(self, spans: list[str]) -> Iterator[bytes]:
        """The ids of spans that only the library itself may cut."""
        for at in range(0, len(spans), 10_000):
            for found in self.whole.encode_batch_fast(spans[at : at + 10_000], add_special_tokens=False):
                yield array(self.code, found.ids).tobytes()

    def _learn(self, spans: list[str]) -> None:
        self.size += sum(map(len, spans)) + 64 * len(spans)
        settled = list(filter(self.settled, spans))
        words = WORD.findall("\n".join([*settled, ""]).lower())
        new = list(set(words).difference(self.words, "\n"))
        self.words.update(zip(new, self._encode_words(new)))
        ids = list(map(self.words.get, words))  # null for a line break
        ends = [i for i, found in enumerate(ids) if found is None]
        self.spans.update(zip(settled, [b"".join(ids[a + 1 : b]) for a, b in pairwise([-1, *ends])]))
        if len(settled) < len(spans):
            others = list(set(spans).difference(settled))
            self.spans.update(zip(others, self._encode_others(others)))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text, ``kind`` each."""
        if self.size > REMEMBERED:  # letters and entries remembered, so memory stays bounded
            self.words, self.spans, self.size = {}, {}, 0
        cut = pc.split_pattern(pa.array([(t or "").replace("\n", " ") for t in texts], pa.large_string()), " ")
        places = cut.flatten().dictionary_encode()
        spans = places.dictionary.to_numpy(zero_copy_only=False).tolist()
        known = list(map(self.spans.get, spans))
        self._learn([span for span, ids in zip(spans, known) if ids is None])
        known = [self.spans[span] if ids is None else ids for span, ids in zip(spans, known)]
        _, starts, data = pa.array(known, pa.large_binary()).take(places.indices).buffers()
        ends = np.frombuffer(starts, dtype=np.int64)[cut.offsets.to_numpy()].tolist()
        return [data[a:b].to_pybytes() for a, b in pairwise(ends)]


class RangeCoder:
    """Codes ids by a table of their frequencies: ``n`` of each of ``ids``, every one at least once."""

    def __init__(self, ids: np.ndarray, n: np.ndarray):
        self.ids, self.n = ids, n
        self.place = np.zeros(int(ids.max(initial=0)) + 1, dtype=np.int32)
        self.place[ids] = np.arange(len(ids))
        self.bits = max(LEAST_BITS, len(ids).bit_length() + 4)
        slots = 1 << self.bits
        share = [1 + int(x) * (slots - len(ids)) // int(n.sum()) for x in n.tolist()]
        if share:
            share[int(n.argmax())] += slots - sum(share)
        self.share = np.array(share, dtype=np.uint64)
        self.start = np.cumsum(self.share) - self.share
        self.slot = np.repeat(np.arange(len(ids), dtype=np.int32), self.share.astype(np.int64))

    def __reduce__(self):
        return RangeCoder, (self.ids, self.n)

    def encode(self, ids: np.ndarray) -> dict:
        """A block of at least one id: ``words``, and of each checkpoint the lanes' ``states``, ``places`` in the words and ``sums``."""
        lanes = min(LANES, 1 + len(ids) // 64)
        lines = -(-len(ids) // lanes)
        coded = self.place[ids]
        coded = np.concatenate([coded, np.full(lines * lanes - len(ids), self.n.argmax())]).reshape(lines, lanes)
        share, start = self.share[coded], self.start[coded]
        full, bits = share << np.uint64(63 - self.bits), np.uint64(self.bits)
        state, written, points, size = np.full(lanes, LOW), [], [], 0
        for line in range(lines - 1, -1, -1):  # the last line first, since decoding undoes the steps from the last one on
            over = state >= full[line]
            written.append(state[over].astype("<u4"))
            size += len(written[-1])
            state = np.where(over, state >> np.uint64(32), state)
            whole = state // share[line]
            state = (whole << bits) + state - whole * share[line] + start[line]
            if line % CHECKPOINT == 0:
                points.insert(0, (state.astype("<u8").tobytes(), size))
        step = CHECKPOINT * lanes
        return {
            "lanes": lanes, "words": np.concatenate(written[::-1]).tobytes(),
            "states": b"".join(s for s, _ in points), "places": [size - later for _, later in points],
            "sums": [crc32(ids[a : a + step].astype("<u4").tobytes()) for a in range(0, len(ids), step)],
        }

    def decode(self, block: dict, first: int = 0, last: int | None = None) -> np.ndarray:
        """Ids ``first`` to ``last`` (exclusive) of a block, decoded from the checkpoint before; a wrong checksum is an error."""
        lanes, n = block["lanes"], block["n_ids"]
        last, step = n if last is None else last, CHECKPOINT * lanes
        words = np.frombuffer(block["words"], dtype="<u4").astype(np.uint64)
        states = np.frombuffer(block["states"], dtype="<u8").reshape(-1, lanes)
        mask, bits, out = np.uint64((1 << self.bits) - 1), np.uint64(self.bits), []
        for point in range(first // step, -(-last // step)):
            state, at, size = states[point], block["places"][point], min(step, n - point * step)
            coded = np.empty((-(-size // lanes), lanes), dtype=np.int32)
            for line in range(len(coded)):
                low = state & mask
                coded[line] = found = self.slot[low.astype(np.int64)]
                state = self.share[found] * (state >> bits) + low - self.start[found]
                short = np.flatnonzero(state < LOW)
                state[short] = state[short] << np.uint64(32) | words[at : at + len(short)]
                at += len(short)
            ids = self.ids[coded.ravel()[:size]].astype("<u4")
            if crc32(ids.tobytes()) != block["sums"][point]:
                raise ValueError(f"checksum {point} of a block of {n} ids is wrong")
            out.append(ids)
        skipped = first // step * step
        return np.concatenate([np.zeros(0, "<u4"), *out])[first - skipped : last - skipped]


BLOCK = "part int, before long, doc_ids array<long>, sizes array<long>, n_ids long, lanes int, words binary, places array<long>, states binary, sums array<long>"


def encoded_ids(docs: DataFrame, folder: str | None = None, end: int = END) -> tuple[DataFrame, np.dtype]:
    """(doc_id, ids) of every row of ``docs(doc_id, text, ...)``, the end id last, and the type of each id in the binary ``ids``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        encoder = WordIds(file.read())
    shared, kind = docs.sparkSession.sparkContext.broadcast(encoder), encoder.kind
    closing = np.array([end], dtype=kind).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                part = batch.slice(at, 2000)
                ids = [x + closing for x in shared.value.encode(part["text"].to_pylist())]
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids binary"), kind


def frequencies(rows: DataFrame, kind: np.dtype) -> DataFrame:
    """(id, n) of every id in ``rows(ids)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = np.bincount(np.frombuffer(b"".join(batch["ids"].to_pylist()), dtype=kind))
            seen = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(n[seen], pa.int64())], names=["id", "n"])

    return rows.select("ids").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def _coder(table: DataFrame) -> RangeCoder:
    """The coder of a table of frequencies, which has a row for each id of the vocabulary at most."""
    rows = table.orderBy("id").toPandas()
    return RangeCoder(rows["id"].to_numpy(dtype=np.int64), rows["n"].to_numpy(dtype=np.int64))


def write_tokens(docs: DataFrame, path: str, folder: str | None = None, end: int = END) -> None:
    """Encode ``docs(doc_id, text, ...)`` into files under ``path``, documents in ascending order of their id.

    ``folder`` holds the vocabulary (by default the one that TOKENIZER_DIR names). A null
    or empty text has the end id alone. Rows without an id come first, rows of equal id
    in the order of their ids' bytes; each repeated row is written. Other columns are ignored.
    """
    rows, kind = encoded_ids(docs, folder, end)
    rows = materialize(rows, "token-ids")
    frequencies(rows, kind).coalesce(1).write.parquet(f"{path}/frequencies")  # as many rows as the vocabulary, at most
    coder = docs.sparkSession.sparkContext.broadcast(_coder(docs.sparkSession.read.parquet(f"{path}/frequencies")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, names, ids, size, before = TaskContext.get().partitionId(), [], [], 0, 0

        def packed() -> pa.RecordBatch:
            told = {"part": part, "before": before, "doc_ids": names, "sizes": [len(x) // kind.itemsize for x in ids]}
            told |= {"n_ids": size // kind.itemsize} | coder.value.encode(np.frombuffer(b"".join(ids), dtype=kind))
            return pa.RecordBatch.from_pylist([told], schema)

        for batch in batches:
            for name, own in zip(batch["doc_id"].to_pylist(), batch["ids"].to_pylist()):
                names.append(name)
                ids.append(own)
                size += len(own)
                if size >= BLOCK_IDS * kind.itemsize:
                    yield packed()
                    names, ids, size, before = [], [], 0, before + size // kind.itemsize
        if names:
            yield packed()

    long = pa.list_(pa.int64())
    schema = pa.schema([
        ("part", pa.int32()), ("before", pa.int64()), ("doc_ids", long), ("sizes", long), ("n_ids", pa.int64()), ("lanes", pa.int32()),
        ("words", pa.binary()), ("places", long), ("states", pa.binary()), ("sums", long),
    ])
    order = ["doc_id", F.xxhash64("ids")]
    rows.repartitionByRange(*order).sortWithinPartitions("doc_id", "ids").mapInArrow(run, BLOCK).write.parquet(f"{path}/blocks")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, ids) of every document under ``path``; ``start`` counts the ids of all documents before it.

    ``ids`` is binary: little-endian unsigned integers of 32 bits, as training code maps them.
    """
    blocks = spark.read.schema(BLOCK).parquet(f"{path}/blocks")
    coder = spark.sparkContext.broadcast(_coder(spark.read.parquet(f"{path}/frequencies")))
    # one number for each task that wrote blocks
    sizes = blocks.groupBy("part").agg(F.sum("n_ids").alias("n")).orderBy("part").toPandas()
    shared = spark.sparkContext.broadcast(dict(zip(sizes["part"], np.cumsum(sizes["n"]) - sizes["n"])))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for told in batch.to_pylist():
                data = coder.value.decode(told).tobytes()
                ends = list(accumulate(told["sizes"], initial=0))
                first = shared.value[told["part"]] + told["before"]
                columns = [pa.array(told["doc_ids"], pa.int64()), pa.array([first + a for a in ends[:-1]], pa.int64())]
                columns.append(pa.array([data[4 * a : 4 * b] for a, b in zip(ends, ends[1:])], pa.binary()))
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "ids"])

    return blocks.mapInArrow(run, "doc_id long, start long, ids binary")


def token_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the whole table, as read back from the written files: where its ids start, how many there are, and their checksum."""
    path = work_folder(spark, "tokens")
    write_tokens(read_table(spark, folder, "documents"), path)
    return read_tokens(spark, path).select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
