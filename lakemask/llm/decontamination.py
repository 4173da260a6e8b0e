"""Benchmark decontamination: documents are cleared of passages that also occur in test items.

Texts are compared as words: A-Z count as a-z, and ASCII characters other than letters and
digits separate words.  Every run of ``width`` words of an item is a window; an item of fewer
words is one window.  The windows, hashed, are sent to every task, which slides over the words of
whole texts; a window found by its hash is compared word by word before it counts.

The set sent to the tasks is bounded: a larger one is cut into parts, and the texts are read once
per part.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemask.llm.text import staged, table

WIDTH = 10
PART = 250_000  # windows in memory at once, some 50 MB per Python process
BLOCK = 1 << 20  # bytes of text that are searched together
SLICE = 1 << 16  # words hashed together

# Bytes of words as they are compared; all others become spaces.
_LOWER = bytes(c if chr(c).isdigit() or "a" <= chr(c) <= "z" else c + 32 if "A" <= chr(c) <= "Z" else 32
               for c in range(128)) + bytes(range(128, 256))
_BASE, _STEP = 0x9E3779B97F4A7C15, np.uint64(0xD6E8FEB86659FD93)
_VALUES = np.random.default_rng(7).integers(1, 2 ** 63, 256, dtype=np.uint64)


@functools.lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse, modulo 2^64."""
    up, down = np.full(n, _BASE, np.uint64), np.full(n, pow(_BASE, -1, 2 ** 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def _word_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of every word ``data[start:end]``, from running sums over the bytes."""
    found = []
    for at in range(0, len(start), SLICE):
        begin, stop = start[at:at + SLICE], end[at:at + SLICE]
        low, n = begin[0], int(stop[-1] - begin[0])
        up, down = _powers(1 << (n - 1).bit_length())
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_VALUES[data[low:low + n]] * up[:n], out=sums[1:])
        found.append((sums[stop - low] - sums[begin - low]) * down[begin - low])
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def _split(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes as compared, and where each word starts and ends."""
    data = np.frombuffer(text.translate(_LOWER), np.uint8)
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = data != 32
    edges = np.diff(inside)
    return data, np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


class Windows:
    """Windows (words joined by one space) with the items that hold them, ready to be searched for."""

    def __init__(self, items: dict[bytes, list[str]]):
        self.items = items
        self.hashes: dict[int, np.ndarray] = {}  # by number of words
        by_length: dict[int, list[bytes]] = {}
        for window in items:
            by_length.setdefault(window.count(b" ") + 1, []).append(window)
        for length, windows in by_length.items():
            hashes = _word_hashes(*_split(b" ".join(windows))).reshape(-1, length)
            total = hashes[:, 0]
            for i in range(1, length):
                total = total * _STEP + hashes[:, i]
            self.hashes[length] = np.unique(total)
        # One bit per window tells most windows of the texts apart from all of these.
        self.shift = np.uint64(64 - max(16, (len(items) * 16).bit_length()))
        self.maybe = {length: np.zeros(1 << int(64 - self.shift), bool) for length in self.hashes}
        for length, hashes in self.hashes.items():
            self.maybe[length][hashes >> self.shift] = True

    def find(self, text: bytes, document: np.ndarray, start: np.ndarray, end: np.ndarray,
             data: np.ndarray) -> Iterator[tuple[int, int, list[str]]]:
        """(first word, number of words, items) of every window that lies within one document."""
        words = _word_hashes(data, start, end)
        total = np.zeros(len(words), np.uint64)
        for length in range(1, max(self.hashes, default=0) + 1):
            if length > len(words):
                break
            total = total[:len(words) - length + 1] * _STEP + words[length - 1:]
            if length not in self.hashes:
                continue
            at = np.flatnonzero(self.maybe[length][total >> self.shift])
            at = at[document[at] == document[at + length - 1]]
            known = self.hashes[length]
            at = at[known[np.minimum(np.searchsorted(known, total[at]), len(known) - 1)] == total[at]]
            for i in at.tolist():
                window = b" ".join(text[start[i]:end[i + length - 1]].translate(_LOWER).split())
                if window in self.items:
                    yield i, length, self.items[window]


def _search(texts: list[bytes], earlier: list, windows: Windows) -> Iterator[dict]:
    """``n_words``, ``hits`` (first word and end, by turns) and ``items`` of each text, with those found earlier."""
    joined = b" ".join(texts)
    data, start, end = _split(joined)
    first_byte = np.cumsum([0] + [len(t) + 1 for t in texts])
    document = np.searchsorted(first_byte, start, "right") - 1
    first_word = np.searchsorted(document, np.arange(len(texts) + 1))
    covered = np.zeros(len(start) + 1, np.int64)
    items: dict[int, set[str]] = {}
    for i, before in enumerate(earlier):
        if before and before["hits"]:
            np.add.at(covered, first_word[i] + np.array(before["hits"][::2]), 1)
            np.add.at(covered, first_word[i] + np.array(before["hits"][1::2]), -1)
            items[i] = set(before["items"])
    for at, length, of in windows.find(joined, document, start, end, data):
        covered[at] += 1
        covered[at + length] -= 1
        items.setdefault(int(document[at]), set()).update(of)
    hit = np.cumsum(covered) > 0
    for i in range(len(texts)):
        low, high = int(first_word[i]), int(first_word[i + 1])
        hits = np.flatnonzero(np.diff(np.concatenate([[False], hit[low:high], [False]]))) if i in items else []
        yield {"n_words": high - low, "hits": [int(h) for h in hits], "items": sorted(items.get(i, ()))}


_FOUND = "n_words bigint, hits array<int>, items array<string>"
_FOUND_ARROW = pa.struct([("n_words", pa.int64()), ("hits", pa.list_(pa.int32())), ("items", pa.list_(pa.string()))])


def _blocks(texts: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    """Texts in turn, some ``BLOCK`` bytes at a time, with the place of the first."""
    first, some, size = 0, [], 0
    for i, text in enumerate(texts.cast(pa.large_binary())):
        value = text.as_py() or b""
        if some and size + len(value) > BLOCK:
            yield first, some
            first, some, size = i, [], 0
        some.append(value)
        size += len(value)
    if some:
        yield first, some


def _windows(benchmark: DataFrame, width: int, item_id: str, text: str) -> DataFrame:
    """Distinct (window, item) of all items; an item without an id still has its windows."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, value in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.large_binary())):
                words = (value.as_py() or b"").translate(_LOWER).split()
                last = max(len(words) - width, 0) + 1 if words else 0
                for at in range(0, last, SLICE):
                    found = [b" ".join(words[i:i + width]) for i in range(at, min(at + SLICE, last))]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(found, pa.binary()), pa.array([name] * len(found), pa.string())], ["window", "item"])

    rows = benchmark.select(F.col(item_id).cast("string"), F.col(text))
    return rows.mapInArrow(cut, "window binary, item string").distinct()


def passages(documents: DataFrame, benchmark: DataFrame, width: int = WIDTH, *, text: str = "text",
             item_id: str = "item_id", item_text: str = "text", out: str = "passages", part: int = PART) -> DataFrame:
    """``documents`` with a column ``out``: what each whole text shares with the items of ``benchmark``.

    It holds ``n_words``, ``hits`` (the first word of each shared passage and the word after its last,
    by turns) and ``items`` (ids of the items, as text).  A null text has no words.  Repeated
    documents are searched like any others; repeated items count once, and those without an id are
    searched for but not listed.  All other columns stay as they are, except one named ``out``.
    """
    spark = documents.sparkSession
    windows = staged(_windows(benchmark, width, item_id, item_text), "windows")
    parts = -(-windows.count() // part) or 1
    found, before = documents, F.lit(None).cast(f"struct<{_FOUND}>")
    for i in range(parts):
        items: dict[bytes, list[str]] = {}
        for row in windows.where(F.pmod(F.xxhash64("window", "item"), F.lit(parts)) == i).toLocalIterator():
            items.setdefault(bytes(row.window), []).extend([row.item] if row.item is not None else [])
        sent = spark.sparkContext.broadcast(Windows(items))

        def search(texts: pa.Array, earlier: pa.Array) -> pa.Array:
            rows = []
            for first, some in _blocks(texts):
                rows.extend(_search(some, earlier.slice(first, len(some)).to_pylist(), sent.value))
            return pa.array(rows, _FOUND_ARROW)

        found = found.withColumn(out, F.arrow_udf(search, _FOUND)(F.col(text), before))
        before = F.col(out)
        if i + 1 < parts:  # so that a task holds one part at a time
            found = staged(found, "passages")
    return found


def without_passages(text: Column, hits: Column) -> Column:
    """The text without the words of ``hits`` and what stands between them."""

    def cut(texts: pa.Array, hits: pa.Array) -> pa.Array:
        kept = []
        for value, words in zip(texts.cast(pa.large_binary()), hits.to_pylist()):
            value = value.as_py()
            if value is not None and words:
                _, start, end = _split(value)
                edges = [0] + [int(start[w] if i % 2 == 0 else end[w - 1]) for i, w in enumerate(words)] + [len(value)]
                value = b"".join(value[a:b] for a, b in zip(edges[::2], edges[1::2]))
            kept.append(None if value is None else value.decode("utf-8", "replace"))
        return pa.array(kept, pa.string())

    return F.arrow_udf(cut, "string")(text, hits)


def decontaminated(documents: DataFrame, benchmark: DataFrame, width: int = WIDTH, whole: bool = False) -> DataFrame:
    """``documents`` without the passages they share with ``benchmark``, or (``whole``) without such documents."""
    found = passages(documents, benchmark, width, out="_passages")
    hits = F.col("_passages.hits")
    if whole:
        return found.where(F.size(hits) == 0).drop("_passages")
    return found.withColumn("text", F.when(F.size(hits) == 0, F.col("text")).otherwise(
        without_passages(F.col("text"), hits))).drop("_passages")


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document occurs in the benchmark, and in which of its items."""
    found = passages(table(spark, tables_dir, "documents").select("doc_id", "text"), table(spark, tables_dir, "benchmark"))
    hits, items = F.col("passages.hits"), F.col("passages.items")
    ends = F.transform(hits, lambda h, i: F.when(i % 2 == 0, -h).otherwise(h).cast("bigint"))
    n_hit = F.aggregate(ends, F.lit(0).cast("bigint"), lambda total, h: total + h)
    return found.select(
        "doc_id", F.col("passages.n_words").alias("n_words"), n_hit.alias("n_hit"),
        F.size(items).cast("bigint").alias("n_items"), F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.size(hits) > 0).alias("contaminated"))
