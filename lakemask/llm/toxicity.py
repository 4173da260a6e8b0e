"""Toxicity by a string-kernel support vector machine.

Words are compared by the subsequences of three letters that they share.  Letters need not
be neighbours, but gaps cost weight, so an insult with inserted or dropped characters stays
close to itself.  The machine learns in the space that a set of landmark words spans
(Nystroem's method) and is trained on the words of labelled texts: a toxic text holds at
least one insulting word, a clean text none.  A text scores as its worst word does.

Since the kernel is a sum over subsequences, the trained machine folds into one table of
weights per subsequence, and a word costs the same to score with any number of landmarks.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemask.llm.text import table

DECAY = 0.5  # weight that each letter skipped leaves
REACH = 5  # most letters from the first to the last of a subsequence
START, END = 62, 63
FEATURES = 64 ** 3
MEMORY = 400_000  # words whose scores a task remembers before it starts anew
BLOCK = 1_000_000  # characters of the texts that are scored together
SPACED = re.compile(r"(?<!\S)(?:\S\s){3,}\S(?!\S)")

# Offsets of the second and third letter, and the weight.
SHAPES = [(j, k, DECAY ** (k - 2)) for k in range(2, REACH + 1) for j in range(1, k)]


def _letter_codes() -> np.ndarray:
    """Number from 1 to 61 of each character up to U+024F; 0 for characters that are passed over."""
    codes = np.zeros(0x251, np.int64)
    for c in range(0x250):
        letter = chr(c).lower()[0]
        if letter.isascii():
            letter = dict(zip("013457@$", "oieastas")).get(letter, letter)
            codes[c] = ord(letter) - 96 if "a" <= letter <= "z" else 0
        elif letter.isalpha():
            codes[c] = 27 + ord(letter) % 35
    codes[0x250] = 61  # stands for all later characters
    return codes


CODES = _letter_codes()
# Drops what the kernel passes over, so that spellings it cannot tell apart are one word.
PASSED_OVER = {c: None for c in range(0x250) if not CODES[c]}


def units(text: str) -> set[str]:
    """Distinct words of a text in lower case, and words spelled letter by letter with spaces between."""
    found = set(text.lower().split())
    found.update("".join(m.group().split()).lower() for m in SPACED.finditer(text))
    return found


def subsequences(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word, feature, weight) of every subsequence, so that the weights of a word have length 1."""
    n = len(words)
    letters = np.frombuffer("\n".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
    word = np.cumsum(letters == 10)
    codes = CODES[np.minimum(letters, 0x250)]
    keep = codes > 0
    word = np.concatenate([np.arange(n), word[keep], np.arange(n)])
    codes = np.concatenate([np.full(n, START), codes[keep], np.full(n, END)])
    order = np.argsort(word, kind="stable")
    word, codes = word[order], codes[order]
    parts = []
    for j, k, weight in SHAPES:
        if len(word) > k:
            i = np.flatnonzero(word[:-k] == word[k:])
            parts.append((word[i], (codes[i] * 64 + codes[i + j]) * 64 + codes[i + k], np.full(len(i), weight, np.float32)))
    if not parts:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.float32)
    rows, features, weights = (np.concatenate(x) for x in zip(*parts))
    length = np.sqrt(np.bincount(rows, weights.astype(float) ** 2, minlength=n))
    return rows, features, (weights / length[rows]).astype(np.float32)


class Model(NamedTuple):
    """Weight of each subsequence, and slope and offset that turn a text's worst word into a probability."""

    weights: np.ndarray
    slope: float
    offset: float

    def words(self, words: list[str]) -> np.ndarray:
        if not words:
            return np.zeros(0)
        rows, features, weights = subsequences(words)
        return np.bincount(rows, self.weights[features] * weights, minlength=len(words))

    def probability(self, worst: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * worst + self.offset, -30, 30)))


def _kernel(words: list[str], landmarks: list[str]) -> np.ndarray:
    """Kernel of every word with every landmark."""
    rows, features, weights = subsequences(landmarks)
    known, column = np.unique(features, return_inverse=True)
    spread = np.zeros((len(known) + 1, len(landmarks)), np.float32)
    spread += np.bincount(column * len(landmarks) + rows, weights, minlength=spread.size).reshape(spread.shape)
    out = np.zeros((len(words), len(landmarks)))
    for start in range(0, len(words), 500):
        rows, features, weights = subsequences(words[start:start + 500])
        at = np.searchsorted(known, features)
        at[known[np.minimum(at, len(known) - 1)] != features] = len(known)
        hit = np.flatnonzero(at < len(known))
        hit = hit[np.argsort(rows[hit], kind="stable")]
        if len(hit):
            present, first = np.unique(rows[hit], return_index=True)
            out[start + present] = np.add.reduceat(spread[at[hit]] * weights[hit][:, None], first, axis=0)
    return out


def _fit(points: np.ndarray, labels: np.ndarray, counts: np.ndarray, penalty: float) -> np.ndarray:
    """Linear support vector machine with squared hinge loss, by Newton steps.

    Examples weigh by ``counts``, and both classes have the same weight.
    """
    x = np.hstack([points, np.ones((len(points), 1))])
    y = np.where(labels, 1.0, -1.0)
    cost = counts * np.where(labels, 0.5 / counts[labels].sum(), 0.5 / counts[~labels].sum())
    loss = lambda w: (cost * np.maximum(0, 1 - y * (x @ w)) ** 2).sum() + penalty * (w @ w)
    w = np.zeros(x.shape[1])
    for _ in range(100):
        inside = y * (x @ w) < 1
        a = x[inside] * cost[inside][:, None]
        step = np.linalg.solve(a.T @ x[inside] + penalty * np.eye(len(w)), a.T @ y[inside]) - w
        length, before = 1.0, loss(w)
        while length > 1e-4 and loss(w + length * step) > before:
            length /= 2
        w = w + length * step
        if before - loss(w) <= 1e-7 * before:
            break
    return w


def _calibrate(worst: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve that gives both labels equal weight.

    The slope is held back a little, so that clear cases stay finite.
    """
    x = np.stack([worst, np.ones(len(worst))], 1)
    share = np.where(toxic, 0.5 / toxic.sum(), 0.5 / (~toxic).sum())[:, None] * len(worst)
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * share * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2),
                               (x * share).T @ (toxic - p) - 0.01 * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return max(float(w[0]), 1e-3), float(w[1])


def train(texts: list[str], toxic: list[bool], landmarks: int = 400, rounds: int = 5, penalty: float = 1e-6) -> Model:
    """Learn from labelled texts; every fifth text only sets the probabilities.

    At first, each toxic text points to the word whose subsequences are most typical of toxic
    texts.  The machine is then trained on these words against words of clean texts, and each
    text points to its worst word anew.  Without texts of both labels all scores are equal.
    """
    marks = np.array(toxic, bool)
    nothing = Model(np.zeros(FEATURES, np.float32), 0.0, float(np.log((marks.sum() + 0.5) / ((~marks).sum() + 0.5))))
    if marks.all() or not marks.any():
        return nothing
    index: dict[str, int] = {}
    members = [np.array([index.setdefault(w, len(index)) for w in sorted({u.translate(PASSED_OVER) for u in units(t) or {""}})])
               for t in texts]
    vocabulary = list(index)
    text_of, word_of = np.repeat(np.arange(len(texts)), [len(m) for m in members]), np.concatenate(members)
    starts = np.concatenate([[0], np.cumsum([len(m) for m in members])[:-1]])
    fitted = np.arange(len(texts)) % 5 != 4
    if not (marks & fitted).any() or not (~marks & fitted).any():
        fitted[:] = True

    def in_parts(weights: np.ndarray) -> np.ndarray:
        model = Model(weights, 1.0, 0.0)
        return np.concatenate([model.words(vocabulary[i:i + 20_000]) for i in range(0, len(vocabulary), 20_000)])

    # Texts of each label that hold a subsequence, counted by words that are typical of the label.
    seen = [np.bincount(word_of[(marks == label)[text_of] & fitted[text_of]], minlength=len(vocabulary)) for label in (False, True)]
    by_feature = [np.zeros(FEATURES), np.zeros(FEATURES)]
    for i in range(0, len(vocabulary), 20_000):
        rows, features, weights = subsequences(vocabulary[i:i + 20_000])
        for label in (0, 1):
            by_feature[label] += np.bincount(features, seen[label][i + rows] * weights, minlength=FEATURES)
    rate = [f / f.sum() for f in by_feature]
    few = 3 / by_feature[1].sum()
    scores = in_parts(np.log((rate[1] + few) / (rate[0] + few)).astype(np.float32))

    def worst_words() -> tuple[np.ndarray, np.ndarray]:
        """Index of each text's worst word, and its score."""
        order = np.lexsort((scores[word_of], text_of))
        last = np.append(starts[1:], len(order)) - 1
        return word_of[order][last], scores[word_of][order][last]

    clean_words = np.flatnonzero(seen[0] > 0)
    spread = clean_words[np.linspace(0, len(clean_words) - 1, min(len(clean_words), 4000)).astype(int)]
    hard = np.zeros(0, np.int64)
    table_ = np.zeros(FEATURES, np.float32)
    for _ in range(rounds):
        pointed, _ = worst_words()
        bad = np.unique(pointed[marks & fitted])
        bad = bad[seen[0][bad] <= 0.01 * seen[1][bad]]  # a word that clean texts hold is no insult
        if not len(bad):
            break
        hard = np.union1d(hard, clean_words[np.argsort(-scores[clean_words], kind="stable")[:2000]])
        good = np.setdiff1d(np.union1d(hard, spread), bad)
        by_use = bad[np.argsort(-seen[1][bad], kind="stable")]
        chosen = np.concatenate([by_use[:landmarks // 2], good[np.linspace(0, len(good) - 1, landmarks // 2).astype(int)]])
        marksmen = [vocabulary[i] for i in np.unique(chosen)]
        values, vectors = np.linalg.eigh(_kernel(marksmen, marksmen))
        kept = values > 1e-6 * values.max()
        whiten = vectors[:, kept] / np.sqrt(values[kept])
        examples = np.concatenate([bad, good])
        # An example is a word in a text, so a word counts as often as texts point to it or hold it.
        pointing = np.bincount(pointed[marks & fitted], minlength=len(vocabulary))
        counts = np.concatenate([pointing[bad], seen[0][good]]).astype(float)
        w = _fit(_kernel([vocabulary[i] for i in examples], marksmen) @ whiten, np.arange(len(examples)) < len(bad),
                 counts, penalty)
        rows, features, weights = subsequences(marksmen)
        table_ = np.bincount(features, (whiten @ w[:-1])[rows] * weights, minlength=FEATURES).astype(np.float32)
        scores = in_parts(table_)
    _, worst = worst_words()
    held = ~fitted if (~fitted & marks).sum() >= 5 else np.ones(len(texts), bool)
    return Model(table_, *_calibrate(worst[held], marks[held]))


def worst_of(texts: Iterable[str | None], model: Model, memory: dict[str, float]) -> Iterator[float]:
    """Score of the worst word of each text; texts without words have that of the empty word."""
    def scored(block: list[set[str]]) -> Iterator[float]:
        distinct = set().union(*block)
        if len(memory) + len(distinct) > MEMORY:
            memory.clear()
        new = [w for w in distinct if w not in memory]
        for i in range(0, len(new), 20_000):
            memory.update(zip(new[i:i + 20_000], model.words(new[i:i + 20_000]).tolist()))
        for found in block:
            yield max(map(memory.__getitem__, found))

    block, size = [], 0
    for text in texts:
        block.append(units(text or "") or {""})
        size += len(text or "")
        if size > BLOCK:
            yield from scored(block)
            block, size = [], 0
    if block:
        yield from scored(block)


def labelled_sample(docs: DataFrame, labels: DataFrame, usable: Column, per_label: int, longest: int) -> pd.DataFrame:
    """Texts and labels of at most ``per_label`` documents of each label, chosen by a digest of their id.

    Documents over ``longest`` characters are not chosen.  Both limits bound only what the model is
    fitted to, and with it the driver's memory.
    """
    known = labels.where(usable & F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = None
    for value in (0, 1):
        part = known.where(F.col("toxic") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label)
        chosen = part if chosen is None else chosen.unionByName(part)
    # At most two times ``per_label`` rows of two numbers.
    sample = docs.where(F.char_length("text") <= longest).join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic")
    return sample.toPandas().sort_values(["doc_id", "text"], ignore_index=True).drop_duplicates("doc_id")


def score(docs: DataFrame, model: Model, text: str = "text") -> Column:
    """Column with the probability that each whole text is toxic; null and empty texts get that of no words."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def probability(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        memory: dict[str, float] = {}
        for texts in batches:
            worst = np.fromiter(worst_of(texts, shared.value, memory), float, len(texts))
            yield pd.Series(shared.value.probability(worst))

    return probability(text)


def document_toxicity(spark: SparkSession, tables_dir: str, per_label: int = 3_000, longest: int = 20_000) -> DataFrame:
    """Toxicity of every document, learned from labels outside the held-out fifth."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    sample = labelled_sample(docs, table(spark, tables_dir, "labels"), ~held_out, per_label, longest)
    model = train(sample["text"].tolist(), (sample["toxic"] == 1).tolist())
    return docs.select("doc_id", held_out.alias("held_out"), score(docs, model).alias("score")) \
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
