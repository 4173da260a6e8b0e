"""Token counts of a corpus through a cache keyed by content and tokenizer version."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from lakemask.llm import ledger
from lakemask.llm.text import library_tokenizer, rank_encoding, table, tokenizer_path


def tokenizer_version(path: str) -> str:
    """Digest of the tokenizer's file: another file, other counts."""
    with open(path, "rb") as f:
        return hashlib.sha256(f.read()).hexdigest()[:32]


def count_tokens(text: str, tokenizer: str, ranks: str | None, specials: tuple[str, ...]) -> int:
    """Tokens of ``text`` as the library gives them, without added special tokens.

    ``ranks`` names a rank file of the same vocabulary, whose encoder is several times
    faster and gives the same tokens.  It knows no special tokens, so texts that hold one
    go to the library.
    """
    if ranks and not any(special in text for special in specials):
        return len(rank_encoding(ranks).encode_to_numpy(text, disallowed_special=()))
    return len(library_tokenizer(tokenizer).encode(text, add_special_tokens=False).ids)


def with_token_counts(docs: DataFrame, tokenizer: str, ranks: str | None = None, text: str = "text",
                      cache: str | None = None, out: str = "n_tokens") -> DataFrame:
    """Add ``out``, the number of tokens of each whole text; null and empty texts have 0.

    ``cache`` is a folder that keeps counts between runs, so that only texts new to this
    tokenizer version are encoded.  Content is normalised only as far as no count can
    change: null becomes the empty text.
    """
    specials = tuple(t.content for t in library_tokenizer(tokenizer).get_added_tokens_decoder().values())

    @F.pandas_udf("bigint")
    def counts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(lambda t: count_tokens(t, tokenizer, ranks, specials)).astype("int64")

    schema = StructType([StructField("tokens", LongType())])
    found = ledger.resolve(docs, text, tokenizer_version(tokenizer),
                           lambda misses: misses.select("_blob", counts("_text").alias("tokens")),
                           schema, cache, "_counted")
    return found.withColumn(out, F.col("_counted.tokens")).drop("_counted")


def document_token_counts(spark: SparkSession, tables_dir: str, cache: str | None = None,
                          limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether its tokens exceed ``limit``."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    counted = with_token_counts(docs, tokenizer_path("byte_bpe_50k.json"), tokenizer_path("byte_bpe_50k.tiktoken"),
                                cache=cache)
    return counted.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
                          "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
