"""Skew-safe numbering of rows within groups, and neighbour gaps within groups.

``row_number() OVER (PARTITION BY g ORDER BY k)`` sends a whole group to one task; when
one group holds a large share of all rows (a hot document, or one of a handful of
servers) that task becomes the job.  The helpers here number and pair rows without
ever holding one group in one task:

* range-partition by ``(g, k...)``, so a hot group is split over many partitions,
* count the rows of each (partition, group) piece and turn the counts into per-piece
  offsets with a window over the small count table,
* add the offset to each row's position inside its piece.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakemask.session import ensure_checkpoint_dir

def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)


def number_within_groups(df: DataFrame, group: str, order: list[str], out: str = "seq",
                         partitions: int | None = None) -> DataFrame:
    """Add ``out`` = 1, 2, ... within each ``group`` in ``order`` (which must be a total order)."""
    n = _partitions(df, partitions)
    keys = [group, *order]
    ranged = (df.repartitionByRange(n, *[F.col(c).asc_nulls_first() for c in keys])
                .sortWithinPartitions(*[F.col(c).asc_nulls_first() for c in keys])
                .withColumn("_pid", F.spark_partition_id())
                .withColumn("_rid", F.monotonically_increasing_id()))
    # Partition ids and row ids are read twice below (piece counts, and the join back).
    # Range bounds are sampled from shuffle output whose row order is not fixed, so a
    # recomputation could place rows differently; a reliable checkpoint in the cluster's
    # checkpoint folder fixes them once and also survives the loss of an executor.
    ensure_checkpoint_dir(df.sparkSession)
    ranged = ranged.checkpoint()
    pieces = ranged.groupBy("_pid", group).agg(F.min("_rid").alias("_first"), F.count("*").alias("_n"))
    w = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0))).drop("_n")
    # The offset table has one row per (partition, group) piece.  Adaptive execution
    # broadcasts it when its measured size is under the broadcast threshold and keeps the
    # shuffle join beyond it, so no size is assumed here.
    joined = ranged.join(offsets, ["_pid", group])
    return (joined.withColumn(out, (F.col("_offset") + F.col("_rid") - F.col("_first") + 1).cast("bigint"))
                  .drop("_pid", "_rid", "_first", "_offset"))


def neighbour_gaps(df: DataFrame, group: str, value: str, bucket: Column) -> DataFrame:
    """Every pair of neighbouring distinct ``value``s within ``group``: (group, start, end).

    Values are first split into ``bucket``s (for example the hour of a timestamp); gaps
    inside a bucket come from a window over (group, bucket), and the gap between two
    consecutive non-empty buckets from a window over the small per-bucket min/max table.
    """
    vals = df.select(group, F.col(value).alias("_v")).filter(F.col("_v").isNotNull()).distinct() \
        .withColumn("_b", bucket)
    w = Window.partitionBy(group, "_b").orderBy("_v")
    inner = (vals.withColumn("_prev", F.lag("_v").over(w))
                 .filter(F.col("_prev").isNotNull())
                 .select(group, F.col("_prev").alias("start"), F.col("_v").alias("end")))
    edges = vals.groupBy(group, "_b").agg(F.min("_v").alias("_lo"), F.max("_v").alias("_hi"))
    wb = Window.partitionBy(group).orderBy("_b")
    across = (edges.withColumn("_prev_hi", F.lag("_hi").over(wb))
                   .filter(F.col("_prev_hi").isNotNull())
                   .select(group, F.col("_prev_hi").alias("start"), F.col("_lo").alias("end")))
    return inner.unionByName(across)
