"""Exact top-k search by distributed selection on score histograms.

Every query is scored against every vector.  A first pass counts scores per query in wide
bins; the bin that holds the kth highest score is split into narrower bins, and so on until
the kth score itself is known.  A last pass keeps the vectors above it and, among those
equal to it, the smallest ids.  Vectors and queries are paired in blocks, dealt over a grid,
so a task holds two bounded blocks whatever the number of queries or vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakemask.llm.text import staged, table

BINS = 4096
BLOCK_QUERIES = 1024
BLOCK_VECTORS = 8192


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.int64) if len(column) else np.zeros((0, 0), np.int64)


def _scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products; by floating point where all sums stay exact, which is many times faster."""
    bound = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * queries.shape[1]
    if bound < 2 ** 53:
        return (queries.astype(float) @ vectors.T.astype(float)).astype(np.int64)
    return queries @ vectors.T


def _per_block(pairs, work: Callable, schema: str) -> DataFrame:
    """``work`` on the scores of every pair of blocks.

    It gets the queries (pandas), the vectors' ids, and the scores, without each query's own row.
    """

    def scored(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        found = []
        for dim, some in queries.groupby("dim"):
            others = vectors[vectors["dim"] == dim]
            if not len(others):
                continue
            points = _matrix(others["v"])
            for at in range(0, len(some), 128):  # bounds the score matrix
                few = some.iloc[at:at + 128].reset_index(drop=True)
                own = few["uid"].to_numpy()[:, None] == others["uid"].to_numpy()[None, :]
                found.append(work(few, others["vec_id"].to_numpy(), _scores(_matrix(few["v"]), points), ~own))
        names = [part.split()[0] for part in schema.split(", ")]
        return pd.concat(found) if found else pd.DataFrame({n: pd.Series(dtype="int64") for n in names})

    return pairs.applyInPandas(scored, schema)


def top_k(vectors: DataFrame, is_query: Column, k: int, row_id: str = "vec_id", vector: str = "v") -> DataFrame:
    """The ``k`` highest inner products of every query with all other rows.

    ``vectors`` has an id (long, not null) and an array of integers (long, no null inside).
    Returns query_id, rank from 1, vec_id and score.  Ties go to the smaller id.  A query with
    fewer than ``k`` other rows gets all of them.  Rows pair only with rows of their own length.
    A repeated row is a row of its own: it is found by its copies, and searches for itself.
    """
    rows = staged(vectors.select(F.col(row_id).alias("vec_id"), F.col(vector).alias("v"), F.size(vector).alias("dim"),
                                 is_query.alias("asks"), F.monotonically_increasing_id().alias("uid")), "vectors")
    n, n_queries = rows.agg(F.count("*"), F.count_if("asks")).first()
    groups, blocks = -(-n // BLOCK_VECTORS) or 1, -(-n_queries // BLOCK_QUERIES) or 1
    deal = lambda count: F.pmod(F.xxhash64("uid"), F.lit(count)).cast("int")
    each = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    candidates = rows.withColumn("group", deal(groups)).withColumn("block", each(blocks))
    queries = rows.where("asks").withColumn("block", deal(blocks))
    norms = rows.groupBy("dim").agg(F.max(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)).alias("norm"))

    def pairs(asked: DataFrame):
        return asked.withColumn("group", each(groups)).groupBy("block", "group").cogroup(
            candidates.groupBy("block", "group"))

    # No score leaves -bound to bound.  ``low`` is the least score still in question, ``width`` the
    # width of its range, ``above`` the number of scores known to lie higher.
    bound = F.ceil(F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)) * F.sqrt("norm")) + 1
    state = staged(queries.join(norms, "dim").withColumn("low", -bound.cast("bigint")).withColumn(
        "width", 2 * bound.cast("bigint") + 1).withColumn("above", F.lit(0).cast("bigint")).drop("norm"), "search")
    while (state.agg(F.max("width")).first()[0] or 1) > 1:

        def count(asked: pd.DataFrame, ids: np.ndarray, scores: np.ndarray, other: np.ndarray) -> pd.DataFrame:
            step = -(-asked["width"].to_numpy() // BINS)[:, None]
            places = (scores - asked["low"].to_numpy()[:, None]) // step
            places[~other | (places < 0) | (scores >= (asked["low"] + asked["width"]).to_numpy()[:, None])] = -1
            # The kth score of all is no lower than the kth of this block, so lower bins are not needed.
            top = np.sort(places, axis=1)[:, ::-1]
            edge = top[:, min(k, top.shape[1]) - 1]
            row, column = np.nonzero((places >= edge[:, None]) & (places >= 0))
            bins, n = np.unique(row * BINS + places[row, column], return_counts=True)
            return pd.DataFrame({"uid": asked["uid"].to_numpy()[bins // BINS], "bin": bins % BINS, "n": n})

        histogram = _per_block(pairs(state), count, "uid bigint, bin bigint, n bigint") \
            .groupBy("uid", "bin").agg(F.sum("n").alias("n"))
        down = Window.partitionBy("uid").orderBy(F.desc("bin"))
        reached = histogram.withColumn("upto", F.sum("n").over(down))
        want = state.select("uid", (F.lit(k) - F.col("above")).alias("want"))
        # The bin of the kth score; with fewer scores than k, the lowest bin that has any.
        cut = (reached.join(want, "uid").withColumn("_last", F.min("bin").over(Window.partitionBy("uid")))
               .where((F.col("upto") - F.col("n") < F.col("want")) & ((F.col("upto") >= F.col("want")) | (F.col("bin") == F.col("_last"))))
               .groupBy("uid").agg(F.max("bin").alias("bin"), F.max_by(F.col("upto") - F.col("n"), "bin").alias("higher")))
        step = F.ceil(F.col("width") / F.lit(BINS)).cast("bigint")
        low = F.col("low") + F.coalesce("bin", F.lit(0)) * step
        state = staged(state.join(cut, "uid", "left").select(
            "uid", "vec_id", "v", "dim", "asks", "block", low.alias("low"),
            F.when(F.col("bin").isNull(), 1).otherwise(F.least(step, F.col("low") + F.col("width") - low)).alias("width"),
            (F.col("above") + F.coalesce("higher", F.lit(0))).alias("above")), "search")

    def keep(asked: pd.DataFrame, ids: np.ndarray, scores: np.ndarray, other: np.ndarray) -> pd.DataFrame:
        row, column = np.nonzero((scores >= asked["low"].to_numpy()[:, None]) & other)
        found = pd.DataFrame({"uid": asked["uid"].to_numpy()[row], "query_id": asked["vec_id"].to_numpy()[row],
                              "vec_id": ids[column], "score": scores[row, column]})
        # Only the smallest ids among equal scores can win, so a block never returns more than k per query.
        return found.sort_values(["uid", "score", "vec_id"], ascending=[True, False, True]).groupby("uid").head(k)

    found = _per_block(pairs(state), keep, "uid bigint, query_id bigint, vec_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("uid").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` best matches of every 50th embedding among all others, by inner product of its 1/256 steps."""
    x = table(spark, tables_dir, "embeddings")
    usable = F.col("embedding").isNotNull() & F.col("vec_id").isNotNull() & F.forall(
        "embedding", lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) != float("inf")), F.lit(False)))
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * 256))
    return top_k(x.where(usable).select("vec_id", steps.alias("v")), F.col("vec_id") % 50 == 0, k)
