"""From raw documents to training tokens: filter, deduplicate, redact, mix, encode.

Each stage takes (spark, documents, tables folder) and returns a table that is written as
Parquet and read again as the documents of the next stage.  All stages but the last return the
columns of the documents they get.  Stages have no limits of their own: each works on
every row that its predecessor kept, and empty tables pass through all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakemask.llm import fertility, mixture, near_duplicates, secrets, word_bpe
from lakemask.llm.text import staged
from lakemask.session import ship_package


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Only documents that pass the quality rules."""
    ship_package(spark)
    return fertility.keep_good(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    ship_package(spark)
    return near_duplicates.keep_one(docs)


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets replaced by a mark."""
    ship_package(spark)
    return secrets.redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of their sources takes them."""
    ship_package(spark)
    return mixture.repeat_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    ship_package(spark)
    return word_bpe.encoded_documents(docs)


STAGES = [
    ("quality", quality),
    ("near_dedup", near_dedup),
    ("secrets", secret_scan),
    ("mix", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The result of all stages on the table ``documents`` in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name)
    return docs
