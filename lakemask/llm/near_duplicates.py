"""Near-duplicate documents by ProbMinHash over weighted word shingles.

A text is the bag of its runs of five words.  Each shingle sends random arrivals to the
registers of a signature, the more often the greater its weight; a register keeps the
shingle that arrives first.  Two registers agree with the probability Jaccard similarity of
the texts.  Texts that agree in all registers of a band meet in a bucket and are compared
exactly.  Linked texts form classes.

Buckets are never paired in full.  Every text of a bucket is compared with a pivot; texts
that are in one class by then need no comparison, and further pivots serve only buckets that
still hold several classes, until none does.  So a large group of copies costs one comparison
per text, and no link is lost that could join two classes.  Later pivots meet only texts that
share enough shingles to be similar at all, so texts that resemble many others without being
linked to them make few pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakemask.llm.text import staged, table, words

WIDTH = 5
SIMILARITY = 0.8
BANDS = 32
ROWS = 7  # registers in a band; 0.8 similar texts share a band with probability 0.9995
PART = 100  # texts of a large bucket that meet its pivots in one task
OUTLINE = 32  # 64-bit words that outline a bag
BLOCK = 500_000  # characters of the texts that are signed together
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit numbers from 64-bit numbers (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(texts: list[str], width: int = WIDTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, shingle, weight) of each distinct shingle, by text and shingle; its weight is its number.

    A text of fewer words than ``width`` has one shingle of all of them; one without words has none.
    """
    # Padding stands for no word, since words hold no spaces.
    found = [w + [" "] * (width - len(w)) if w else w for w in map(words, texts)]
    flat = np.array([w for part in found for w in part], dtype=object)
    if not len(flat):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    hashes = pd.util.hash_array(flat, categorize=False)
    text = np.repeat(np.arange(len(found)), [len(w) for w in found])
    n = len(flat) - width + 1
    key = np.zeros(n, np.uint64)
    for i in range(width):
        key = _mixed(key + hashes[i:i + n] + _MIX)
    inside = text[:n] == text[width - 1:]
    text, key = text[:n][inside], key[inside] >> np.uint64(32)
    pairs, counts = np.unique(text.astype(np.uint64) << np.uint64(32) | key, return_counts=True)
    return (pairs >> np.uint64(32)).astype(np.int64), pairs & np.uint64(0xFFFFFFFF), counts


def signatures(n_texts: int, text: np.ndarray, shingle: np.ndarray, weight: np.ndarray, registers: int) -> np.ndarray:
    """ProbMinHash signature of each text: in each register, the shingle that arrives first.

    A shingle's arrivals are a Poisson process whose rate is its weight, each at a random
    register.  A shingle is done once its next arrival is later than all registers of its text.
    """
    first = np.full(n_texts * registers, np.inf)
    winner = np.zeros(n_texts * registers, np.uint64)
    time, seed = np.zeros(len(text)), _mixed(shingle + _MIX)
    while len(text):
        seed = _mixed(seed + _MIX)
        time = time - np.log(((seed >> np.uint64(11)).astype(float) + 1) / 2 ** 53) / weight
        place = text * registers + (_mixed(seed ^ _MIX) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(first, place, time)
        won = first[place] == time
        winner[place[won]] = shingle[won]
        on = time < first.reshape(n_texts, registers).max(axis=1)[text]
        text, shingle, weight, time, seed = text[on], shingle[on], weight[on], time[on], seed[on]
    return winner.reshape(n_texts, registers)


def probability_jaccard(a: np.ndarray, b: np.ndarray) -> float:
    """Similarity of two bags (sorted arrays with repeats): the chance that their registers agree.

    It is the Jaccard similarity where nothing repeats.
    """
    x, in_x = np.unique(a, return_counts=True)
    y, in_y = np.unique(b, return_counts=True)
    both, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    if len(x) == len(a) and len(y) == len(b):
        return len(both) / max(len(x) + len(y) - len(both), 1)
    only_x, only_y = in_x.sum() - in_x[i].sum(), in_y.sum() - in_y[j].sum()
    kinds, n = np.unique(np.stack([in_x[i], in_y[j]], 1), axis=0, return_counts=True)
    return float(sum(
        count / (np.maximum(kinds[:, 0] / p, kinds[:, 1] / q) @ n + only_x / p + only_y / q)
        for (p, q), count in zip(kinds, n)))


def _signed(texts: DataFrame, bands: int, rows: int) -> DataFrame:
    """(key, bag, kinds, bands) of texts (key, text) that have words.

    ``bag`` holds the 32-bit shingles with their repeats, ``kinds`` is the number of different
    ones, and ``bands`` has a bucket per band.
    """

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            cut = batch["text"].str.len().cumsum() // BLOCK
            for _, part in batch.groupby(cut):
                text, shingle, weight = shingles(part["text"].tolist())
                winner = signatures(len(part), text, shingle, weight, bands * rows)
                bucket = np.zeros((len(part), bands), np.uint64) + np.arange(bands, dtype=np.uint64)
                for i in range(rows):
                    bucket = _mixed(bucket + winner[:, i::rows] + _MIX)
                ends = np.cumsum(np.bincount(text, weight, minlength=len(part))).astype(int)
                bags = np.split(np.repeat(shingle.astype(np.uint32).view(np.int32), weight), ends[:-1])
                kinds = np.bincount(text, minlength=len(part))
                yield pd.DataFrame({"key": part["key"].to_numpy(), "bag": bags, "kinds": kinds,
                                    "bands": list(bucket.view(np.int64))})[kinds > 0]

    return texts.mapInPandas(blocks, "key bigint, bag array<int>, kinds int, bands array<bigint>")


def components(links: DataFrame) -> DataFrame:
    """(node, root) for the nodes of links (a, b); the root is the smallest node that links lead to.

    Each step ties the larger neighbours of every node to its smallest one, then the smaller
    ones, which leaves the classes as they are and flattens them quickly.
    """
    edges = staged(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        around = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = around.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        large = around.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b"))).distinct()
        new = staged(small, "links")
        # Flat: no root of one node is itself tied to another, and no node has two.
        n, nodes = new.agg(F.count("*"), F.count_distinct("a")).first()
        edges = new
        if n == nodes and new.select("b").distinct().join(new.select(F.col("a").alias("b")), "b", "left_semi").isEmpty():
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _outline(bag: pd.Series) -> pd.DataFrame:
    """Each bag as a set of bits, one per shingle modulo their number, and how many shingles share one."""
    sets = [np.unique(b) for b in bag]
    marked = np.zeros((len(sets), 64 * OUTLINE), bool)
    for row, shingles_of in zip(marked, sets):
        row[shingles_of % (64 * OUTLINE)] = True
    words = np.packbits(marked, axis=1).view(np.int64)
    return pd.DataFrame({"bits": list(words), "hidden": [len(s) for s in sets] - marked.sum(axis=1)})


def may_be_similar(similarity: float) -> Column:
    """Whether bags ``bag_a`` and ``bag_b`` share enough shingles; true for all pairs that are similar enough.

    With u and v, the shares of each bag that the other one lacks, their similarity is at most
    the mean of (1 - u) / (1 + u) and (1 - v) / (1 + v).  The common bits of their outlines bound the
    number of shared shingles from above, so most pairs need no look at the bags.
    """
    def enough(shared: Column) -> Column:
        u, v = ((F.col(f"kinds_{k}") - shared) / F.size(f"bag_{k}") for k in "ab")
        return (1 - u) / (1 + u) + (1 - v) / (1 + v) >= 2 * similarity - 1e-9

    bits_a, bits_b = F.col("outline_a.bits"), F.col("outline_b.bits")
    common = sum((F.bit_count(bits_a[i].bitwiseAND(bits_b[i])) for i in range(OUTLINE)), F.lit(0))
    at_most = F.least(common + F.least("outline_a.hidden", "outline_b.hidden"), "kinds_a", "kinds_b")
    # An array of one number, so that the shared shingles are counted once for both shares.
    return enough(at_most) & F.exists(F.array(F.size(F.array_intersect("bag_a", "bag_b"))), enough)


def _similar(similarity: float) -> Column:
    """Whether the bags ``bag_a`` and ``bag_b`` are similar enough."""

    @F.pandas_udf("double")
    def similar(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([probability_jaccard(x, y) for x, y in zip(a, b)], dtype=float)

    return similar("bag_a", "bag_b") >= similarity


def _relabel(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Join the classes (key, root) that ``links`` connect."""
    of = lambda k: labels.select(F.col("key").alias(k), F.col("root").alias(f"root_{k}"))
    tied = links.join(of("a"), "a").join(of("b"), "b").select(F.col("root_a").alias("a"), F.col("root_b").alias("b"))
    moved = components(tied).select(F.col("node").alias("root"), F.col("root").alias("_new"))
    return staged(labels.join(moved, "root", "left").select("key", F.coalesce("_new", "root").alias("root")), "labels")


def text_classes(texts: DataFrame, similarity: float = SIMILARITY, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """(key, root) of each text that is linked to another one; ``texts`` has key and text, and may repeat keys."""
    signed = staged(_signed(texts, bands, rows), "signatures")
    spread = signed.select("key", F.posexplode("bands").alias("band", "bucket"))
    members = spread.select("bucket", "key").distinct()
    shared = members.groupBy("bucket").agg(F.count("*").alias("n"), F.min("key").alias("pivot")).where("n > 1")
    members = staged(members.join(shared, "bucket").select("bucket", "key", "pivot"), "buckets")
    keys = members.select("key").distinct()
    outline = F.pandas_udf(_outline, "bits array<bigint>, hidden int")
    bags = staged(signed.select("key", "bag", "kinds", "bands").join(keys, "key", "left_semi").dropDuplicates(["key"]).withColumn("outline", outline("bag")), "bags")
    labels = staged(keys.select("key", F.col("key").alias("root")), "labels")

    # One comparison for each text first: most copies join their class by it.
    first = members.where("key != pivot").groupBy("key").agg(F.min("pivot").alias("b")).select(F.col("key").alias("a"), "b")
    bag_a, bag_b = (bags.select(F.col("key").alias(k), F.col("bag").alias(f"bag_{k}")) for k in "ab")
    links = first.join(bag_a, "a").join(bag_b, "b").where(_similar(similarity)).select("a", "b")
    labels = _relabel(labels, staged(links, "links"))
    members, pivots = members.select("bucket", "key"), 4
    while True:
        # Buckets that still hold several classes.
        placed = members.join(labels, "key")
        mixed = placed.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high"),
                                             F.ceil(F.count("*") / PART).alias("parts")).where("low != high")
        open_ones = staged(placed.join(mixed.select("bucket", "parts"), "bucket"), "buckets")
        if open_ones.isEmpty():
            return labels
        # Pivots come from the smallest classes of a bucket, so that few of them settle it.
        sizes = open_ones.groupBy("bucket", "root").agg(F.count("*").alias("n"))
        order = Window.partitionBy("bucket").orderBy("n", "root", "key")
        ranked = open_ones.join(sizes, ["bucket", "root"]).withColumn("place", F.row_number().over(order))
        chosen = staged(ranked.where(F.col("place") <= pivots).select("bucket", "parts", F.col("key").alias("b"), F.col("root").alias("of_b")), "pivots")
        # Large buckets are cut into parts, which meet the pivots in tasks of their own.
        each_part = chosen.withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)))
        parts = open_ones.select("bucket", F.pmod(F.xxhash64("key"), "parts").alias("part"), F.col("key").alias("a"), "root")
        of_a, of_b = (bags.select(F.col("key").alias(k), *[F.col(c).alias(f"{c}_{k}") for c in ("bag", "kinds", "bands", "outline")]) for k in "ab")
        # Two texts that share several buckets meet in the first of them only.  If that one holds a
        # single class by now, they are in it.
        meet_here = F.coalesce(*[F.when(F.col("bands_a")[i] == F.col("bands_b")[i], F.col("bands_a")[i])
                                 for i in range(bands)]) == F.col("bucket")
        links = (parts.join(of_a, "a").join(each_part.join(of_b, "b"), ["bucket", "part"])
                 .where((F.col("root") != F.col("of_b")) & meet_here & may_be_similar(similarity))
                 .where(_similar(similarity)).select("a", "b"))
        labels = _relabel(labels, staged(links, "links"))
        # A pivot has met all other classes that it had to meet in this bucket, so it can leave.
        members = open_ones.select("bucket", "key").join(chosen.select("bucket", F.col("b").alias("key")), ["bucket", "key"], "left_anti")
        pivots *= 8


def duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(doc_id, key, class_id) of every row: documents of a class are linked by similar or equal texts.

    ``class_id`` is the smallest doc_id of the class.  Null texts and texts without words are
    similar to nothing and form no class; nor do rows without an id give a class its id.
    """
    key = F.xxhash64("text")
    has_words = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    linked = text_classes(docs.where(has_words).select(key.alias("key"), "text"), similarity)
    rows = docs.select("doc_id", F.when(has_words, key).alias("key"))
    placed = staged(rows.join(linked, "key", "left").withColumn("root", F.coalesce("root", "key")), "classes")
    ids = placed.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("class_id"))
    return placed.join(ids, "root", "left").select("doc_id", "key", F.coalesce("class_id", "doc_id").alias("class_id"), "root")


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class of near-duplicates of every document."""
    return duplicate_classes(table(spark, tables_dir, "documents").select("doc_id", "text")).select("doc_id", "class_id")


def keep_one(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One document of each class, the one with the smallest doc_id, with its columns as they are."""
    classes = duplicate_classes(docs, similarity)
    kept = classes.where("root is not null").groupBy("root").agg(
        F.min(F.struct("doc_id", "key")).alias("kept")).select(F.col("kept.doc_id").alias("_id"), F.col("kept.key").alias("_key"))
    found = docs.withColumn("_of", F.xxhash64("text")).join(
        kept, (F.col("_of") == F.col("_key")) & F.col("doc_id").eqNullSafe(F.col("_id")))
    # Repeated rows have the same id and text.
    once = Window.partitionBy("_key", "_id").orderBy("_of")
    alone = docs.where(~F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False)))
    return found.withColumn("_n", F.row_number().over(once)).where("_n = 1").select(*docs.columns).unionByName(alone)
