"""From raw documents to token ids: the steps that make a training corpus, in order.

Each step takes what the one before kept and returns the columns of ``documents``;
the last returns the token ids. ``run`` writes every step's rows to the shared
folder and reads them back, so a lost executor costs part of one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.llm import bpe, decontaminate, line_quality, secrets, simhash
from ledgerloom.session import materialize
from ledgerloom.sources.tables import read_table


def reject_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive and boilerplate-only documents, and cut boilerplate lines out of the others."""
    return line_quality.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return decontaminate.without_passages(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask live-looking credentials inside the texts."""
    return secrets.mask_live(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document."""
    return bpe.encoded(docs, bpe.read_vocabulary(spark), ["doc_id", "lang", "source"])


STAGES = [
    ("quality_rules", reject_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("token_ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
