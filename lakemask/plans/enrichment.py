"""Using the enrichment results: stage once, split into outputs, and summarize the calls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemask.operators.enrich import FAILED, TIMEOUT


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write an enriched frame once and read it back.

    Every action on a frame produced by ``enrich`` calls the service again, so a job
    with two outputs (lake and dead letters) writes the enriched rows once to a staging
    folder and builds both outputs from it.  The staged copy also cuts the lineage: a
    lost executor never causes calls to be repeated for later stages.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def is_failed(call: str = "call"):
    return F.col(f"{call}.outcome").isin(FAILED, TIMEOUT)


def dead_letters(enriched: DataFrame, keys=("path", "line_no")) -> DataFrame:
    """Rows whose call failed or timed out, with the original (unmasked) document and the error."""
    extra = [F.col("line")] if "line" in enriched.columns else []
    return enriched.filter(is_failed()).select(
        *keys, F.col("call.outcome").alias("outcome"), F.col("call.status").alias("status"),
        F.col("call.attempts").alias("attempts"), F.col("payload.after").alias("document"),
        F.col("call.error").alias("error"), *extra)


def connector_counts(enriched: DataFrame) -> DataFrame:
    """Rows in and out of the call stage per connector and server name."""
    return enriched.groupBy(F.col("payload.source.connector").alias("connector"),
                            F.col("payload.source.name").alias("name")).agg(
        F.count("*").alias("rows_in"), F.count("payload.after").alias("sent"),
        F.count_if(is_failed()).alias("failed"), F.count_if(~is_failed()).alias("rows_out"))


def call_metrics(enriched: DataFrame, endpoint: str, method: str) -> DataFrame:
    """Rows, attempts, retries, scheduled backoff and attempt latency per endpoint, method and outcome."""
    c = F.col("call")
    per_outcome = enriched.groupBy(c["outcome"].alias("outcome")).agg(
        F.count("*").alias("rows"), F.sum(c["attempts"]).cast("bigint").alias("attempts"),
        F.count_if(c["attempts"] > 1).alias("retried_rows"),
        F.sum(c["backoff_ms"]).cast("bigint").alias("backoff_ms"))
    lat = (enriched.select(c["outcome"].alias("outcome"), F.explode(c["attempt_latencies_ms"]).alias("ms"))
                   .groupBy("outcome").agg(F.percentile_approx("ms", [0.5, 0.95], 10000).alias("p")))
    j = per_outcome.join(lat, "outcome", "left")
    return j.select(F.lit(endpoint).alias("endpoint"), F.lit(method).alias("method"), "outcome", "rows",
                    "attempts", "retried_rows", "backoff_ms",
                    F.col("p")[0].cast("bigint").alias("p50_latency_ms"),
                    F.col("p")[1].cast("bigint").alias("p95_latency_ms"))
