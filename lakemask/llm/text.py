"""Words, tables and tokenizer files shared by the corpus operators."""

from __future__ import annotations

import base64
import functools
import os
import re

from pyspark.sql import DataFrame, SparkSession

from lakemask.session import ship_package, shared_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Separators of ``str.split`` that are ordinary characters of a word here.
_OTHER_SPACE = re.compile(r"[\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")

# Split pattern that belongs to the rank files of the byte-level vocabularies.
RANK_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")


def words(text: str) -> list[str]:
    """Runs of characters other than space, tab, line feed, vertical tab, form feed and return."""
    return WORD.findall(text) if _OTHER_SPACE.search(text) else text.split()


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table of the corpus; workers get this package, since the operators run Python in tasks."""
    ship_package(spark)
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder of the shared checkpoint folder and read back.

    Cuts the lineage: a lost executor costs no recomputation of what lies before.
    """
    path = shared_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@functools.lru_cache(maxsize=4)
def rank_encoding(path: str):
    """Byte-level encoder of a rank file, loaded once per Python process."""
    import tiktoken

    with open(path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding("ranks", pat_str=RANK_PATTERN, mergeable_ranks=ranks, special_tokens={})


@functools.lru_cache(maxsize=4)
def piece_model(path: str):
    """Tokenizer of a ``.model`` file, loaded once per Python process."""
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=path)


@functools.lru_cache(maxsize=4)
def library_tokenizer(path: str):
    """Tokenizer of a ``.json`` file without truncation or padding, loaded once per process."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def release_tokenizers() -> None:
    """Forget the tokenizers that this process has loaded; they are loaded again when they are needed."""
    for loaded in (rank_encoding, piece_model, library_tokenizer):
        loaded.cache_clear()
