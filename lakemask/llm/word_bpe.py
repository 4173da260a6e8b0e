"""BPE encoding and decoding with a compiled lexicon of frequent words.

Frequent words of the corpus are compiled once, with their ids, into a minimal acyclic
transducer that every task maps into memory.  Words outside it are merged by the
vocabulary's own rules, so the result is that of the tokenizer's library for every text.
"""

from __future__ import annotations

import functools
import hashlib
import heapq
import json
import os
import re
import struct
import tempfile
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakemask.llm.text import release_tokenizers, staged, table, tokenizer_path
from lakemask.llm.transducer import Transducer, compile_lexicon

MEMORY = 200_000  # words whose ids a task remembers before it starts anew
BLOCK = 500_000  # characters of the texts that are looked up together
PART = 4_000_000  # bytes of ids that a task hands over together
# Characters that Unicode composition leaves alone, whose lower case depends on no neighbour,
# and that are white space for ``str.split`` just where they are for the vocabulary.
_PLAIN = re.compile(r"[\x00-\x1b\x20-\u02ff\u2010-\u2027\u2030-\u205e]*")


@functools.lru_cache(maxsize=1)
def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(rest)) for b in range(256)]


class WordVocabulary:
    """Merge rules and tokens of a ``.json`` file with byte-level words and a mark at their end."""

    def __init__(self, path: str):
        import regex
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        vocab, self.end = model["vocab"], model["end_of_word_suffix"]
        self.first = [vocab.get(c) for c in byte_letters()]
        self.last = [vocab.get(c + self.end) for c in byte_letters()]
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        named = [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
        self.ranks = {(a, b): rank for rank, (a, b, _) in enumerate(named)}
        self.made = [made for _, _, made in named]
        # The same rules as sorted arrays, for many words at once.
        keys = np.array([a << 32 | b for a, b, _ in named], np.int64)
        self.by_key = np.argsort(keys)
        self.keys = keys[self.by_key]
        # Texts are only normalised by the library, which needs no tokens for it.
        bare = spec | {"model": model | {"vocab": {}, "merges": []}, "added_tokens": [], "post_processor": None}
        self.normalizer = Tokenizer.from_str(json.dumps(bare)).normalizer
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = re.compile("(" + "|".join(map(re.escape, sorted(self.specials, key=len, reverse=True))) + ")"
                                  if self.specials else r"(?!)")
        self.pieces = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        # The library joins tokens by spaces where the file names no decoder.
        self.spelling = {i: token for token, i in vocab.items()} | {i: token for token, i in self.specials.items()}

    def merge(self, word: bytes) -> list[int]:
        """Ids of one word: always the earliest merge rule, at its leftmost place."""
        ids = [self.first[b] for b in word[:-1]] + [self.last[word[-1]]]
        if len(ids) > 256:
            return self._merge_long(ids)
        rank_of, none = self.ranks.get, len(self.made)
        ranks = [rank_of(pair, none) for pair in zip(ids, ids[1:])]
        while ranks and (best := min(ranks)) < none:
            i = ranks.index(best)
            ids[i:i + 2] = [self.made[best]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank_of((ids[i - 1], ids[i]), none)
            if i < len(ranks):
                ranks[i] = rank_of((ids[i], ids[i + 1]), none)
        return ids

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of ids; the number of rules where none fits."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.by_key[at], len(self.made))

    def merge_all(self, words: list[bytes]) -> list[list[int]]:
        """Ids of many words; in each step, every word takes the merge that ``merge`` would take."""
        if not self.made:
            return [self.merge(word) for word in words]
        long = {i: self.merge(word) for i, word in enumerate(words) if len(word) > 64}
        found = [long.get(i) for i in range(len(words))]
        word = np.repeat(np.arange(len(words)), [0 if i in long else len(w) for i, w in enumerate(words)])
        data = np.frombuffer(b"".join(w for i, w in enumerate(words) if i not in long), np.uint8)
        ends = np.append(word[1:] != word[:-1], True)[:len(word)]
        ids = np.where(ends, np.array(self.last, np.int64)[data], np.array(self.first, np.int64)[data])
        none, made = len(self.made), np.array(self.made, np.int64)
        rank = np.append(np.where(ends[:-1], none, self._ranks(ids[:-1], ids[1:])), none)[:len(ids)]
        while len(ids):
            start = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            size = np.diff(np.append(start, len(ids)))
            best = np.repeat(np.minimum.reduceat(rank, start), size)
            done = best == none
            if done.any():
                flat, owner = ids[done].tolist(), word[done]
                cut = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
                for i, a, b in zip(owner[cut].tolist(), cut.tolist(), np.append(cut[1:], len(flat)).tolist()):
                    found[i] = flat[a:b]
                word, ids, rank, best = word[~done], ids[~done], rank[~done], best[~done]
                if not len(ids):
                    break
            at = np.flatnonzero(rank == best)
            at = at[np.append(True, word[at][1:] != word[at][:-1])]  # the leftmost of each word
            ids[at] = made[rank[at]]
            keep = np.ones(len(ids), bool)
            keep[at + 1] = False
            rank[at] = rank[at + 1]  # of no pair yet, but right at the end of a word
            word, ids, rank = word[keep], ids[keep], rank[keep]
            at = at - np.arange(len(at))
            for left in (at - 1, at):  # the pairs that changed
                left = left[(left >= 0) & (left + 1 < len(ids))]
                left = left[word[left] == word[left + 1]]
                rank[left] = self._ranks(ids[left], ids[left + 1])
        return found

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The same merges by a queue of pairs, whose time grows little faster than the word."""
        after, before = [*range(1, len(ids)), -1], [*range(-1, len(ids) - 1)]
        queue = [(self.ranks[pair], i, pair) for i, pair in enumerate(zip(ids, ids[1:])) if pair in self.ranks]
        heapq.heapify(queue)
        while queue:
            rank, i, pair = heapq.heappop(queue)
            j = after[i]
            if j < 0 or (ids[i], ids[j]) != pair:
                continue  # a neighbour was merged meanwhile
            ids[i], ids[j], after[i], after[j] = self.made[rank], -1, after[j], -1
            if after[i] >= 0:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b >= 0 and (ids[a], ids[b]) in self.ranks:
                    heapq.heappush(queue, (self.ranks[ids[a], ids[b]], a, (ids[a], ids[b])))
        return [i for i in ids if i >= 0]

    def chunks(self, text: str) -> list[str]:
        """Normalised runs without white space; no token reaches beyond one."""
        if _PLAIN.fullmatch(text):
            return text.lower().split()
        return self.pieces(self.normalizer.normalize_str(text))


class Encoder:
    """Encodes texts by the transducer, by remembered words, and by merging the rest.

    Without ``decodes`` it keeps and returns no decoded texts, which take more memory than the ids.
    """

    def __init__(self, vocabulary: str, lexicon: str, decodes: bool = True):
        self.decodes = decodes
        self.vocabulary = WordVocabulary(vocabulary)
        self.lexicon = Transducer(lexicon)
        self.forget()

    def forget(self) -> None:
        """Start with the special tokens alone; a space tells them from chunks of the same letters."""
        specials = self.vocabulary.specials
        # Of each chunk, its ids as 32-bit integers, and what they decode to.
        self.ids: dict[str, bytes] = {f" {token}": struct.pack("<I", i) for token, i in specials.items()}
        self.decoded: dict[str, str] = {f" {token}": token for token in specials}

    def learn(self, chunks: set[str]) -> None:
        """Remember the ids of ``chunks``; their words are looked up all at once."""
        if len(self.ids) + len(chunks) > MEMORY:
            self.forget()
        pieces = self.vocabulary.pieces
        new = {chunk: [chunk] if chunk.isascii() and chunk.isalpha() else pieces(chunk)
               for chunk in chunks if chunk not in self.ids}
        distinct = list({word for found in new.values() for word in found})
        spelled = [word.encode("utf-8") for word in distinct]
        ids = dict(zip(distinct, self.lexicon.lookup(spelled)))
        unseen = [(word, raw) for word, raw in zip(distinct, spelled) if ids[word] is None]
        ids.update(zip([word for word, _ in unseen], self.vocabulary.merge_all([raw for _, raw in unseen])))
        for chunk, found in new.items():
            made = ids[found[0]] if len(found) == 1 else [i for word in found for i in ids[word]]
            self.ids[chunk] = struct.pack(f"<{len(made)}I", *made)
            if self.decodes:
                self.decoded[chunk] = self.decode(made)

    def encode(self, texts: Iterable[str | None]) -> Iterator[tuple[bytes, str | None]]:
        """Ids of each text, as 32-bit integers, and what they decode to.

        Texts are taken in blocks, so that one look-up serves many words.
        """
        block, size = [], 0
        for text in texts:
            text = text or ""
            specials = self.vocabulary.specials
            block.append([[f" {part}"] if part in specials else self.vocabulary.chunks(part)
                          for part in self.vocabulary.special.split(text)])
            size += len(text)
            if size > BLOCK:
                yield from self._encode_block(block)
                block, size = [], 0
        yield from self._encode_block(block)

    def _encode_block(self, block: list[list[list[str]]]) -> Iterator[tuple[bytes, str | None]]:
        self.learn(set().union(*(chunks for parts in block for chunks in parts)))
        for parts in block:
            # All tokens are joined by spaces, those of one chunk like those of two.
            chunks = parts[0] if len(parts) == 1 else [chunk for part in parts for chunk in part]
            decoded = " ".join(map(self.decoded.__getitem__, chunks)) if self.decodes else None
            yield b"".join(map(self.ids.__getitem__, chunks)), decoded

    def decode(self, ids: list[int]) -> str:
        return " ".join(map(self.vocabulary.spelling.__getitem__, ids))


_latest: dict[tuple, Encoder] = {}


def _encoder(vocabulary: str, lexicon: str, decodes: bool = True) -> Encoder:
    """The encoder of this process, which keeps only the latest.

    Processes outlive their job, so what earlier jobs loaded for their texts goes before a new one is made.
    """
    key = vocabulary, lexicon, decodes
    if key not in _latest:
        _latest.clear()
        release_tokenizers()
        _latest[key] = Encoder(vocabulary, SparkFiles.get(lexicon), decodes)
    return _latest[key]


def frequent_words(docs: DataFrame, text: str = "text", size: int = 65_536) -> DataFrame:
    """The most frequent runs of letters over all texts: at most ``size``, and all that are as frequent as any of them.

    The least count is found from the number of words per count, so no task or driver sorts the words.
    """
    runs = F.explode(F.split(F.lower(text), r"[^\p{L}]+"))
    counted = staged(docs.select(runs.alias("word")).where("word != ''").groupBy("word").agg(F.count("*").alias("n"))
                     .where("n > 1"), "words")
    downwards = Window.orderBy(F.desc("n"))  # one row per count that occurs
    levels = counted.groupBy("n").agg(F.count("*").alias("words")).withColumn("upto", F.sum("words").over(downwards))
    least = levels.where(F.col("upto") <= size).agg(F.min("n")).first()[0]
    return counted.where(F.col("n") >= (least or 1 << 62)).select("word")


def ship_lexicon(docs: DataFrame, vocabulary: str, text: str = "text", size: int = 65_536) -> str:
    """Compile the frequent words of ``docs`` and send the file to every machine; returns its name.

    ``size`` bounds what the driver holds: one row per word of the lexicon.
    """
    rules = WordVocabulary(vocabulary)
    found = {row.word.encode("utf-8") for row in frequent_words(docs, text, size).collect() if len(row.word) < 64}
    name = f"lexicon-{uuid.uuid4().hex}.npy"
    path = os.path.join(tempfile.mkdtemp(prefix="lexicon-"), name)
    compile_lexicon({word: rules.merge(word) for word in found}, path)
    docs.sparkSession.sparkContext.addFile(path)
    return name


def _parts(encoded: Iterable[tuple[bytes, str | None]]) -> Iterator[pd.Series]:
    """Arrays of ids in series of about ``PART`` bytes, so that long texts do not add up in memory."""
    part, size = [], 0
    for ids, _ in encoded:
        part.append(np.frombuffer(ids, "<i4"))
        size += len(ids)
        if size > PART:
            yield pd.Series(part, dtype=object)
            part, size = [], 0
    if part:
        yield pd.Series(part, dtype=object)


def encode(docs: DataFrame, vocabulary: str, text: str = "text", lexicon_size: int = 65_536) -> Column:
    """Column of token ids of each whole text; null and empty texts have none.

    Special tokens that stand in a text are encoded as such; none are added.
    """
    lexicon = ship_lexicon(docs, vocabulary, text, lexicon_size)

    @F.pandas_udf("array<int>")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = _encoder(vocabulary, lexicon, False)
        for texts in batches:
            yield from _parts(encoder.encode(texts))

    return ids(text)


def encoded_documents(docs: DataFrame) -> DataFrame:
    """Ids of every document, ready for training: doc_id, source, n_tokens, ids."""
    made = docs.select("doc_id", "source", encode(docs, tokenizer_path("word_bpe_49k.json")).alias("ids"))
    return made.select("doc_id", "source", F.size("ids").cast("bigint").alias("n_tokens"), "ids")


def document_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of tokens, digest of the ids, and digest of the decoded text of every document."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    vocabulary = tokenizer_path("word_bpe_49k.json")
    lexicon = ship_lexicon(docs, vocabulary)

    @F.pandas_udf("n_tokens bigint, ids_sha256 string, decoded_sha256 string")
    def digests(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(vocabulary, lexicon)
        for texts in batches:
            rows = []
            for ids, decoded in encoder.encode(texts):
                rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded.encode("utf-8")).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", digests("text").alias("d")).select("doc_id", "d.*")
