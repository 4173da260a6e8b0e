"""Jobs and checks on a written lake: quarantine view, dead-letter replay, hour-range
re-runs, reconciliation against the input, masking audit, file profile and compaction."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemask.functions.documents import bucket_of_parts, bucket_path, event_time, is_masked
from lakemask.operators import transports as tr
from lakemask.operators.sequence import number_within_groups
from lakemask.plans import backfill, letters
from lakemask.session import use_utc
from lakemask.sinks import lake
from lakemask.sources.landing import read_lines


def quarantined(spark: SparkSession, out: backfill.Outputs) -> DataFrame:
    """Every line kept out of the lake, with the stage and reason that kept it out."""
    rejects = backfill.read_rejects(spark, out.rejects)
    dead = letters.read(spark, out.dead_letters).select(
        "path", "line_no", F.lit("enrich").alias("stage"), F.col("outcome").alias("reason"), "line")
    return rejects.unionByName(dead)


def rerun_hours(spark: SparkSession, source_root: str, out: backfill.Outputs, transport: tr.Transport, url,
                start: str, end: str, **kw) -> None:
    """Re-run the backfill for the hours of event time that begin in ``[start, end)``, replacing only their buckets.

    Afterwards the buckets of the range hold the rows of this run and nothing else, and so do the dead
    letters of its events.  A rerun that was stopped has to be run again before letters are replayed.
    The lake of a stream is filed by processing time, so no range of its hours holds a range of
    event times; such a lake is refused before anything is read or written.
    """
    use_utc(spark)
    if lake.holds_stream(spark, out.lake):
        raise ValueError(f"{out.lake} is filed by processing time; rerun hours of a backfill's lake only")
    letters.finish(spark, out.lake, out.dead_letters)  # its rows would come on top of those of this run

    def in_range(hour: Column) -> Column:
        return (hour >= F.date_trunc("hour", F.lit(start).cast("timestamp"))) & (hour < F.lit(end).cast("timestamp"))

    def files() -> set[str]:
        return set(lake.read_lake(spark, out.lake).inputFiles())

    before = files() if lake.exists(spark, out.lake) else set()
    name = f"rerun-{uuid.uuid4().hex}"
    kw.setdefault("on_error", "quarantine")  # rows that fail again are dead letters like any other
    rerun = backfill.Outputs(out.lake, out.rejects, out.dead_letters)
    backfill.run_backfill(
        spark, source_root, rerun, transport, url, overwrite_buckets=True, name=name,
        event_filter=in_range(F.date_trunc("hour", event_time(F.col("payload.source.ts_ms")))), **kw)
    # Spark replaced the buckets that got rows.  Where old files are left, there were none.
    buckets = {tuple(level.split("=")[1] for level in f.split("/")[-5:-1]) for f in before & files()} if before else set()
    if buckets:
        nothing = lake.read_lake(spark, out.lake).select("schema", "payload").limit(0)
        stale = spark.createDataFrame(sorted(buckets), lake.BUCKETS).where(in_range(lake.bucket_hour()))
        for bucket in stale.select(bucket_of_parts()).collect():
            lake.replace_folder(nothing, os.path.join(out.lake, bucket[0]))
    letters.retire(spark, out.dead_letters, in_range, but=name)


def reconcile(spark: SparkSession, source_root: str, lake_root: str) -> DataFrame:
    """Per hour bucket: rows expected from accepted input versus records found in the lake."""
    use_utc(spark)
    acc = backfill.accepted_of(backfill.validated(read_lines(spark, source_root)))
    src = acc.groupBy(bucket_path(event_time(F.col("payload.source.ts_ms"))).alias("bucket")) \
        .agg(F.count("*").alias("source_rows"))
    found = lake.read_lake(spark, lake_root).groupBy(bucket_of_parts().alias("bucket")) \
        .agg(F.count("*").alias("lake_rows"))
    j = src.join(found, "bucket", "full_outer")
    s, l = F.coalesce("source_rows", F.lit(0)), F.coalesce("lake_rows", F.lit(0))
    return j.select("bucket", s.alias("source_rows"), l.alias("lake_rows"),
                    F.greatest(s - l, F.lit(0)).alias("missing"), F.greatest(l - s, F.lit(0)).alias("extra"))


def unmasked_check(lake_df: DataFrame) -> DataFrame:
    """Per source name: records, records with a document, and how many are masked tokens."""
    after = F.col("payload.after")
    out = lake_df.groupBy(F.col("payload.source.name").alias("name")).agg(
        F.count("*").alias("rows"), F.count(after).alias("with_after"),
        F.count_if(F.coalesce(is_masked(after), F.lit(False))).alias("masked"))
    return out.select("name", "rows", "with_after", "masked", (F.col("with_after") - F.col("masked")).alias("unmasked"))


def read_json_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every record line of a gzip JSON table, decompressed, as text."""
    return spark.read.option("lineSep", "\n").text(root).select(F.col("value").alias("json"))


def file_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per hour bucket of a lake: records, data files and the most records in one file."""
    df = lake.read_lake(spark, root).select(bucket_of_parts().alias("bucket"),
                                           F.col("_metadata.file_path").alias("file"))
    per_file = df.groupBy("bucket", "file").agg(F.count("*").alias("n"))
    return per_file.groupBy("bucket").agg(F.sum("n").cast("bigint").alias("rows"),
                                          F.count("*").alias("files"), F.max("n").alias("max_file_rows"))


def compact(spark: SparkSession, root: str, new_root: str, cutoff: str, records_per_file: int = 100_000) -> None:
    """Rewrite the closed hour buckets (hour ended before ``cutoff``) of ``root`` under ``new_root``.

    Records of each bucket are numbered (skew-safe) and cut into chunks of
    ``records_per_file``; each chunk is one shuffle key, so a bucket ends up in
    ceil(rows / records_per_file) files however large it is, and no task holds more
    than its chunks.  The original root is only read.
    """
    use_utc(spark)
    df = lake.read_lake(spark, root)
    closed = df.filter(lake.bucket_hour() + F.expr("INTERVAL 1 HOUR") <= F.lit(cutoff).cast("timestamp"))
    keyed = closed.withColumn("_bucket", bucket_of_parts()).withColumn("_key", F.monotonically_increasing_id())
    numbered = number_within_groups(keyed, "_bucket", ["_key"], out="_seq")
    chunked = numbered.withColumn("_chunk", F.floor((F.col("_seq") - 1) / records_per_file))
    lake.write_lake(chunked.repartition("_bucket", "_chunk"), new_root, mode="errorifexists",
                    max_records_per_file=records_per_file, rebalance=False)


AUDIT_SCHEMA = "connector STRING, name STRING, rows_in BIGINT, sent BIGINT, failed BIGINT, rows_out BIGINT"


def connector_audit(spark: SparkSession, out: backfill.Outputs) -> DataFrame:
    """Envelopes per connector and server before and after the service call, summed over the run."""
    df = spark.read.schema(AUDIT_SCHEMA).json(out.audit)
    return df.groupBy("connector", "name").agg(*[F.sum(c).cast("bigint").alias(c)
                                                 for c in ("rows_in", "sent", "failed", "rows_out")])
