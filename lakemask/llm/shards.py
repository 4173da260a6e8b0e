"""Contiguous shards with the smallest possible largest shard.

Atomic groups (documents with equal texts) stand in the order of a digest of their text.
The smallest capacity at which a greedy pass needs no more than the given number of shards
is found by binary search, and the order is cut there.  The search runs on sums over
segments of the digest range; only segments that hold a cut or a heavy group are split
further, so the driver sees a few thousand sums whatever the size of the corpus.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakemask.llm.text import staged, table

KEY_BITS = 60
FIRST_BITS = 12  # segments of the first look: 4,096
SPLIT_BITS = 8  # parts of a segment that is looked at again: 256


class Segment(NamedTuple):
    """Groups whose key is at least ``start`` and below ``start + 2**bits``; ``low`` and ``high`` are keys that occur."""

    start: int
    bits: int
    size: int
    low: int
    high: int

    @property
    def atomic(self) -> bool:
        return self.low == self.high


def greedy_cuts(ends: list[int], capacity: int, shards: int) -> list[int] | None:
    """Indexes at which shards end when each is filled up to ``capacity``, or None if ``shards`` do not do.

    ``ends`` are the running sums of the sizes in order.
    """
    cuts, done = [], 0
    while not cuts or cuts[-1] < len(ends):
        cut = bisect_right(ends, done + capacity)
        if len(cuts) == shards or cut == (cuts[-1] if cuts else 0):
            return None
        cuts.append(cut)
        done = ends[cut - 1]
    return cuts


def smallest_capacity(sizes: list[int], shards: int) -> int:
    """Least capacity at which ``sizes``, in order and undivided, fit into ``shards``."""
    ends = list(accumulate(sizes))
    low, high = max(max(sizes), -(-ends[-1] // shards)), ends[-1]
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if greedy_cuts(ends, middle, shards) else (middle + 1, high)
    return low


def _summed(groups: DataFrame, parents: list[Segment], bits: int) -> list[Segment]:
    """Segments of ``2**bits`` keys within ``parents``, which are equally wide, from one aggregation."""
    wide = parents[0].bits
    inside = F.shiftright("key", wide).isin([p.start >> wide for p in parents])
    part = F.shiftright("key", bits)
    rows = (groups.where(inside).groupBy(part.alias("part"))
            .agg(F.sum("size").alias("size"), F.min("key").alias("low"), F.max("key").alias("high")).collect())
    return [Segment(r.part << bits, bits, r.size, r.low, r.high) for r in rows]


def _unsettled(segments: list[Segment], shards: int) -> list[Segment]:
    """Segments that must be split before cuts can be exact: heavy ones first, then those a cut may fall into."""
    total = sum(s.size for s in segments)
    heavy = [s for s in segments if not s.atomic and s.size * (1 << FIRST_BITS) > 16 * total]
    if heavy:
        return heavy
    ends = list(accumulate(s.size for s in segments))
    low = max([-(-total // shards), *(s.size for s in segments if s.atomic)])
    high = smallest_capacity([s.size for s in segments], shards)
    found, first, last = set(), 0, 0
    for _ in range(shards):
        # Whatever capacity from low to high holds, this cut lies from the first to the last segment.
        a, b = bisect_right(ends, first + low), bisect_right(ends, last + high)
        found.update(range(a, min(b + 1, len(segments))))
        first, last = (ends[a - 1] if a else 0), min(last + high, total)
    return [segments[i] for i in sorted(found) if not segments[i].atomic]


def shard_bounds(groups: DataFrame, shards: int) -> list[int]:
    """Last key of every shard but the last one, for rows (key bigint below 2**60, size bigint).

    Rows of one key stay together.  An empty table has no bounds.
    """
    segments = _summed(groups, [Segment(0, KEY_BITS, 0, 0, 1)], KEY_BITS - FIRST_BITS)
    segments.sort()
    while segments and (open_ones := _unsettled(segments, shards)):
        for bits in sorted({s.bits for s in open_ones}):
            level = [s for s in open_ones if s.bits == bits]
            segments = [s for s in segments if s not in level]
            segments += _summed(groups, level, max(0, bits - SPLIT_BITS))
        segments.sort()
    if not segments:
        return []
    ends = list(accumulate(s.size for s in segments))
    cuts = greedy_cuts(ends, smallest_capacity([s.size for s in segments], shards), shards)
    return [segments[cut - 1].high for cut in cuts[:-1]]


def assign_shards(docs: DataFrame, shards: int, text: str = "text", lots: int = 1024) -> DataFrame:
    """Add size (UTF-8 bytes plus 1), text_crc32, shard and slot to the columns of ``docs`` but ``text``.

    Equal texts share a shard; a null text equals the empty one.  Slots count from 0 without gaps in each
    shard.  They are dealt by lot: rows are numbered within (shard, lot) and moved on by the
    counts of earlier lots, so no shard and no group of equal texts is sorted in one task.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    rest = [c for c in docs.columns if c != text]
    rows = staged(docs.select(
        F.struct(*rest).alias("row"), F.conv(F.substring(F.sha2(content, 256), 1, KEY_BITS // 4), 16, 10).cast("bigint").alias("key"),
        (F.octet_length(content).cast("bigint") + 1).alias("size"), F.crc32(content).alias("text_crc32"),
        F.pmod(F.xxhash64(*rest, content), F.lit(lots)).cast("int").alias("lot")), "shards")
    shard = F.lit(0)
    for bound in shard_bounds(rows, shards):
        shard = shard + (F.col("key") > bound).cast("int")
    placed = rows.withColumn("shard", shard)
    counts = placed.groupBy("shard", "lot").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("shard").orderBy("lot").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "lot", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    within = Window.partitionBy("shard", "lot").orderBy("key", "row")
    numbered = placed.withColumn("place", F.row_number().over(within) - 1)
    # One row per (shard, lot), so at most shards x lots rows are sent to every task.
    return numbered.join(F.broadcast(starts), ["shard", "lot"]).select(
        "row.*", "size", "text_crc32", "shard", (F.col("start") + F.col("place")).cast("bigint").alias("slot"))


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 8) -> DataFrame:
    """Shard and slot of every document, with shards near equal in bytes."""
    placed = assign_shards(table(spark, tables_dir, "documents").select("doc_id", "text"), shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
