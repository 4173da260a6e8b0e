"""Mixing sources to target weights by pivotal dependent rounding.

Each document should be taken a fractional number of times.  The whole part is taken for
certain; the rest is settled in pairs.  Two documents of a source exchange words at random
until one of them is taken or left, and the other goes on.  Words taken in a pair never
change in sum, so a source meets its target up to one last document, and no document is
favoured.  Pairs are settled within small groups first; the one open document of each
group goes to the next level of a reduction tree.
"""

from __future__ import annotations

import random
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from lakemask.llm.text import staged, table

FAN_IN = 1_000  # documents settled together


def word_count(text: str) -> Column:
    """Runs of characters other than space and the ASCII controls from tab to return; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Add ``target`` to one row per source (source, source_size).

    Sources in order of code points, null last, get ``weights`` in turn and share ``share``
    times all words.  No target exceeds ``most`` times its source; what is cut off goes to the
    others by weight.  Cutting a source at level x of words per weight leaves
    ``sum(min(most * size, weight * x))``, so sources are cut in order of size per weight.
    The windows hold one row per source.
    """
    everything = Window.partitionBy(F.lit(1))
    order = everything.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.row_number().over(order) - 1) % len(weights) + 1)
    ranked = sizes.withColumn("_w", weight).withColumn("_cap", F.col("source_size") * F.lit(float(most)))
    by_level = everything.orderBy(F.col("_cap") / F.col("_w"), F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_level.rowsBetween(0, Window.unboundedFollowing)
    total = F.sum("source_size").over(everything) * F.lit(float(share))
    # Level if exactly the sources before this one are cut.  The first that fits its own source is the
    # level of all; later ones fit as well, but they cut too many sources and are lower.
    level = (total - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))) / F.sum("_w").over(onwards)
    tried = ranked.withColumn("_level", level)
    fits = F.max(F.when(F.col("_level") * F.col("_w") <= F.col("_cap"), F.col("_level"))).over(everything)
    return tried.withColumn("target", F.coalesce(F.least(fits * F.col("_w"), F.col("_cap")), F.col("_cap"))) \
        .drop("_w", "_cap", "_level")


def settle(sizes: Sequence[int], parts: Sequence[float], seed: str) -> tuple[list[float], int | None]:
    """Settled parts (0 or 1) of each document but one, and the index of the one left open, if any.

    The sum of size times part stays the same, and each part keeps its expected value.
    """
    draw = random.Random(seed).random
    parts = list(parts)
    a = None
    for b, part in enumerate(parts):
        if part in (0.0, 1.0):
            continue
        if a is None:
            a = b
            continue
        gain = min((1 - parts[a]) * sizes[a], parts[b] * sizes[b])
        loss = min(parts[a] * sizes[a], (1 - parts[b]) * sizes[b])
        moved = gain if draw() * (gain + loss) < loss else -loss
        for i, change in ((a, moved), (b, -moved)):
            new = parts[i] + change / sizes[i]
            parts[i] = 0.0 if new < 1e-9 else 1.0 if new > 1 - 1e-9 else new
        if parts[a] in (0.0, 1.0):
            a = b if parts[b] not in (0.0, 1.0) else None
    return parts, a


def draw_copies(items: DataFrame, seed: int = 0) -> DataFrame:
    """Add ``copies`` (long) to rows with columns source, size, rate and key.

    ``rate`` is the expected number of copies and ``key`` a number that tells rows apart; rows with
    equal keys are told apart by size only.  Equal input gives equal copies, whatever the partitions.
    """
    whole = F.floor("rate")
    counts = items.groupBy("source").count().agg(F.max("count")).first()[0] or 0
    levels = 1
    while FAN_IN ** levels < counts:
        levels += 1
    schema = StructType([*items.schema, StructField("part", items.schema["rate"].dataType),
                         StructField("copies", LongType()), StructField("open", BooleanType())])
    rows = (items.withColumn("part", F.when(F.col("size") > 0, F.col("rate") - whole).otherwise(0.0))
            .withColumn("copies", whole.cast("bigint")).withColumn("open", F.lit(True)))
    settled = None
    for level in range(levels, 0, -1):
        last = level == 1

        def of_group(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
            group = group.sort_values(["size", "key"], ascending=[False, True], kind="stable", ignore_index=True)
            parts, left = settle(group["size"].tolist(), group["part"].tolist(), f"{seed} {last} {key}")
            if last and left is not None:  # no partner is left: the nearer end is taken
                parts[left], left = float(round(parts[left])), None
            group["open"] = False
            if left is not None:
                group.loc[left, "open"] = True
            group["part"] = parts
            group.loc[~group["open"], "copies"] += group["part"].round().astype("int64")
            return group[schema.fieldNames()]

        # Lots of about FAN_IN rows each; at the last level one lot per source.
        lots = F.lit(1)
        if not last:
            per_source = rows.groupBy(F.col("source").alias("_source")).agg(F.ceil(F.count("*") / FAN_IN).alias("_lots"))
            rows = rows.join(per_source, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
            lots = F.col("_lots")
        grouped = rows.groupBy("source", F.pmod(F.xxhash64("key", F.lit(level)), lots).alias("_lot"))
        done = staged(grouped.applyInPandas(of_group, schema), "mixture")
        ready = done.where("not open")
        settled = ready if settled is None else settled.unionByName(ready)
        rows = done.where("open")
    return settled.drop("part", "open")


def mix(items: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
        seed: int = 0) -> DataFrame:
    """Add source_size, target and copies to rows with columns source, size and key."""
    sources = staged(source_targets(items.groupBy("source").agg(F.sum("size").alias("source_size")),
                                    weights, share, most), "targets")
    known = sources.withColumnRenamed("source", "_source")
    # One row per source.
    joined = items.join(known, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    return draw_copies(joined.withColumn("rate", rate), seed).drop("rate")


def document_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources takes of every document, beside the target of its source."""
    docs = table(spark, tables_dir, "documents")
    items = docs.select("doc_id", "source", word_count("text").alias("size"), F.xxhash64("doc_id", "text").alias("key"))
    return mix(items).select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
                             "source", "copies")


def repeat_documents(docs: DataFrame) -> DataFrame:
    """The documents as often as the mix takes them, with their columns as they are."""
    key = F.xxhash64("doc_id", "text")
    items = docs.select("source", word_count("text").alias("size"), key.alias("key"))
    # Rows that are equal in these columns are taken alike.
    alike = items.groupBy("source", "key").agg(F.sum("size").alias("size"))
    copies = mix(alike).where("copies > 0").select(F.col("source").alias("_source"), F.col("key").alias("_key"), "copies")
    taken = docs.withColumn("_at", key).join(
        copies, (F.col("_at") == F.col("_key")) & F.col("source").eqNullSafe(F.col("_source")))
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(*docs.columns)
