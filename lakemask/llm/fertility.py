"""Quality rules from tokenizer fertility.

Public vocabularies were fitted to ordinary text, so they spell ordinary text in few, varied
tokens.  Debris (symbol noise, shouted or garbled text, encodings gone wrong) needs more
tokens per character, falls back to single bytes, or repeats a few tokens.  Two vocabularies
encode the words of each text, joined by single spaces so that its layout does not count, and
each judges them by three measures against its band for the language, or for the script where
the language is unknown.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemask.llm.text import piece_model, rank_encoding, table, tokenizer_path, words

SYMBOLS = "#*$%&|<>"
SEPARATORS = " \t\n\x0b\x0c\r"
BLOCK = 65_536


class Band(NamedTuple):
    """Least and most characters per token, largest byte share, smallest token entropy in bits."""

    low: float
    high: float
    byte_share: float
    entropy: float


# By language code, then by script; one band for each of ``VOCABULARIES``.  The least characters per token and the
# entropy lie between clean prose (labelled texts, licences, manuals) and debris.  The other bounds are wide.
BANDS = {
    "en": (Band(1.88, 12.0, 0.10, 5.1), Band(1.6, 12.0, 0.10, 5.1)),
    "de": (Band(1.95, 12.0, 0.10, 5.1), Band(1.6, 12.0, 0.10, 5.1)),
    "fr": (Band(1.70, 12.0, 0.10, 5.1), Band(1.5, 12.0, 0.10, 5.1)),
    "es": (Band(1.79, 12.0, 0.10, 5.1), Band(1.5, 12.0, 0.10, 5.1)),
    "latin": (Band(1.65, 12.0, 0.15, 4.6), Band(1.3, 12.0, 0.15, 4.6)),
    "greek": (Band(0.8, 12.0, 0.60, 2.5), Band(0.6, 12.0, 0.60, 2.5)),
    "cyrillic": (Band(0.8, 12.0, 0.60, 2.5), Band(0.6, 12.0, 0.60, 2.5)),
    "cjk": (Band(0.3, 6.0, 0.95, 2.5), Band(0.3, 6.0, 0.98, 2.5)),
    "other": (Band(0.3, 12.0, 0.95, 2.5), Band(0.25, 12.0, 1.0, 2.5)),
}
# First code point of each range, and the script from there on.
SCRIPT_STARTS = ((0, "latin"), (0x370, "greek"), (0x400, "cyrillic"), (0x530, "other"), (0x1E00, "latin"),
                 (0x1F00, "greek"), (0x2000, "other"), (0x2E80, "cjk"), (0xD7B0, "other"), (0xF900, "cjk"),
                 (0xFB00, "other"), (0x20000, "cjk"), (0x323B0, "other"))
_STARTS = np.array([start for start, _ in SCRIPT_STARTS], np.uint32)

MEASURES = ("chars_per_token", "byte_share", "entropy")
VOCABULARIES = ("byte_bpe_multi_50k.tiktoken", "piece_bpe_32k.model")
COLUMNS = ("n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
           "chars_per_token array<double>, byte_share array<double>, entropy array<double>, script string, "
           "base_failed boolean, kept boolean")


def script_of(text: str) -> str:
    """Script of most characters above the ASCII range, or Latin when those are under half of the text."""
    if text.isascii():
        return "latin"
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    high = codes[codes >= 0x370]
    if 2 * len(high) < len(codes) - sum(map(text.count, SEPARATORS)):
        return "latin"
    spans = np.bincount(np.searchsorted(_STARTS, high, side="right") - 1, minlength=len(_STARTS))
    return SCRIPT_STARTS[int(spans.argmax())][1]


def repeated_words(tokens: list[str]) -> int:
    """Words that lie in a window of three words found at least twice; the first finding counts too."""
    if len(tokens) < 4:
        return 0
    hashes = np.fromiter(map(hash, tokens), np.int64, len(tokens))
    keys = np.sort((hashes[:-2] * 31 + hashes[1:-1]) * 1_000_003 + hashes[2:])
    if (keys[1:] != keys[:-1]).all():  # equal windows have equal keys, so none is repeated
        return 0
    index: dict[str, int] = {}
    ids = np.array([index.setdefault(w, len(index)) for w in tokens], np.int64)
    pairs = ids[:-1] * len(index) + ids[1:]
    if len(index) > 1_000_000:
        pairs = np.unique(pairs, return_inverse=True)[1]
    _, where, counts = np.unique(pairs[:-1] * len(index) + ids[2:], return_inverse=True, return_counts=True)
    twice = counts[where] > 1
    covered = np.zeros(len(ids), bool)
    for shift in range(3):
        covered[shift:len(ids) - 2 + shift] |= twice
    return int(covered.sum())


@functools.lru_cache(maxsize=4)
def _byte_tokens(path: str) -> np.ndarray:
    """Marks the tokens that hold no whole characters: the bytes a vocabulary falls back to."""
    if path.endswith(".model"):
        model = piece_model(path)
        return np.array([model.is_byte(token) for token in range(model.vocab_size())])
    encoding = rank_encoding(path)
    partial = np.zeros(encoding.n_vocab, bool)
    for token in range(encoding.n_vocab):
        try:
            encoding.decode_single_token_bytes(token).decode("utf-8")
        except UnicodeDecodeError:
            partial[token] = True
        except KeyError:
            pass
    return partial


def fertility(text: str, n_chars: int, vocabulary: str) -> tuple[float, float, float]:
    """Characters per token, share of byte tokens, and entropy of the tokens in bits.

    The entropy is that of order two: the negative logarithm of the chance that two tokens of the
    text are equal.  Unlike Shannon's it does not grow with the length of the text, and it is low
    when one token, such as the bar between menu items, is found everywhere, even if all others
    are varied.

    Long texts are encoded in blocks, which bounds memory and moves a measure by at most
    one token per block.
    """
    if vocabulary.endswith(".model"):
        encode = functools.partial(piece_model(vocabulary).encode, num_threads=1)
    else:
        encode = functools.partial(rank_encoding(vocabulary).encode_to_numpy, disallowed_special=())
    is_byte = _byte_tokens(vocabulary)
    if len(text) <= BLOCK:
        kinds, counts = np.unique(encode(text), return_counts=True)
    else:
        sums = np.zeros(len(is_byte), np.int64)
        for start in range(0, len(text), BLOCK):
            sums += np.bincount(encode(text[start:start + BLOCK]), minlength=len(sums))
        kinds = np.flatnonzero(sums)
        counts = sums[kinds]
    total = int(counts.sum())
    equal_pairs = int((counts * (counts - 1)).sum())
    return (n_chars / total, float(counts[is_byte[kinds]].sum() / total),
            float(np.log2(max(total * (total - 1), 1) / max(equal_pairs, 1))))


def judge(text: str | None, lang: str | None, vocabularies: Sequence[str], min_words: int = 50,
          max_repeat_percent: float = 50, bands: dict[str, tuple[Band, ...]] = BANDS) -> tuple:
    """Counts, measures and verdict of one text, in the order of ``COLUMNS``."""
    text = text or ""
    tokens = words(text)
    n_words = len(tokens)
    n_chars = len(text) - sum(map(text.count, SEPARATORS))
    lines = [line for line in text.split("\n") if line.strip(SEPARATORS)]
    repeats = repeated_words(tokens)
    failed = n_words < min_words or 100 * repeats > max_repeat_percent * n_words
    script = script_of(text)
    measures, good = [(None, None, None)] * len(vocabularies), False
    if n_words:
        joined = " ".join(tokens)
        measures = [fertility(joined, n_chars, path) for path in vocabularies]
        good = all(band.low <= chars <= band.high and byte_share <= band.byte_share and entropy >= band.entropy
                   for (chars, byte_share, entropy), band in zip(measures, bands.get(lang) or bands[script]))
    return (n_words, n_chars, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeats,
            *map(list, zip(*measures)), script, failed, good and not failed)


def measure(docs: DataFrame, text: str = "text", lang: str | None = "lang", vocabularies: Sequence[str] | None = None,
            min_words: int = 50, max_repeat_percent: float = 50, bands: dict[str, tuple[Band, ...]] = BANDS,
            out: str = "quality") -> DataFrame:
    """Add struct ``out`` with the fields of ``COLUMNS``; no row moves between tasks.

    ``vocabularies`` are files of public tokenizers, in the order of the bands of a language.
    A null or empty text has zero counts, null measures, and is not kept.  A null or unknown
    language is judged by the script of the text.  Repeated rows get equal verdicts.
    """
    paths = vocabularies or [tokenizer_path(name) for name in VOCABULARIES]

    @F.pandas_udf(COLUMNS)
    def verdicts(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        names = [part.split()[0] for part in COLUMNS.split(", ")]
        for texts, langs in batches:
            yield pd.DataFrame([judge(t, code, paths, min_words, max_repeat_percent, bands)
                                for t, code in zip(texts, langs)], columns=names)

    return docs.withColumn(out, verdicts(F.col(text), F.col(lang) if lang else F.lit(None).cast("string")))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, fertility measures and verdict of every document."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    q = measure(docs).select("doc_id", "quality.*")
    return q.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    "kept", *MEASURES, "script")


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents whose verdict is ``kept``, with their columns as they are; null and empty texts go."""
    return measure(docs, out="_quality").where("_quality.kept").drop("_quality")
