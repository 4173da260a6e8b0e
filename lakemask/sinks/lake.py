"""The lake: gzip JSON lines under zero-padded ``year=/month=/day=/hour=`` folders.

Records are written by Spark's JSON source with ``compression=gzip`` at the best zlib
level, so part files end in ``.json.gz``, each is one complete gzip stream, and records
are separated by newlines (never run together).  Null fields are written out.  The
hour bucket comes from a clock column: processing time for the streaming job, event
time for backfills and checks.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakemask.functions import envelope
from lakemask.functions.documents import bucket_parts

BUCKETS = ["year", "month", "day", "hour"]
BATCH = "batch"  # one more folder level in the lake of a stream

JSON_OPTIONS = {
    "compression": "gzip",
    "ignoreNullFields": "false",
    "zlib.compress.level": "BEST_COMPRESSION",
}

LAKE_SCHEMA = T.StructType([
    T.StructField("schema", T.VariantType()),
    T.StructField("payload", envelope.PAYLOAD_STRUCT),
] + [T.StructField(b, T.StringType()) for b in BUCKETS])


def with_buckets(df: DataFrame, clock: Column) -> DataFrame:
    """Add the four bucket columns of ``clock`` (in the session zone)."""
    return df.select("*", *bucket_parts(clock))


def bucket_hour() -> Column:
    """The time at which the hour of a record's bucket begins."""
    return F.to_timestamp(F.concat_ws(" ", F.concat_ws("-", "year", "month", "day"), F.concat("hour", F.lit(":00:00"))))


def lake_records(df: DataFrame) -> DataFrame:
    """The envelope columns a lake record holds, plus its bucket columns."""
    return df.select("schema", "payload", *BUCKETS)


def is_streamed(lake: DataFrame) -> bool:
    """Whether a lake that was read has a folder level for micro-batches below the hours."""
    return BATCH in lake.columns


def holds_stream(spark: SparkSession, root: str) -> bool:
    """Whether ``root`` holds the lake of a stream; a lake that does not exist yet does not."""
    try:
        return is_streamed(read_lake(spark, root))
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return False


def _files(spark: SparkSession, *parts: str):
    """A path and the file system that holds it."""
    context = spark.sparkContext
    path = context._jvm.org.apache.hadoop.fs.Path(os.path.join(*parts))
    return path, path.getFileSystem(context._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    found, files = _files(spark, path)
    return files.exists(found)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Whether a write to ``folder`` was finished."""
    return exists(spark, os.path.join(folder, "_SUCCESS"))


def finished_batches(spark: SparkSession, checkpoint: str) -> int:
    """The last micro-batch that a stream has finished, by its checkpoint folder; -1 before the first."""
    folder, files = _files(spark, checkpoint, "commits")
    names = [f.getPath().getName() for f in files.listStatus(folder)] if files.exists(folder) else []
    return max([int(name) for name in names if name.isdigit()], default=-1)


def replace_folder(df: DataFrame, folder: str, max_records_per_file: int = 0) -> None:
    """Write ``folder`` anew, also where ``df`` is empty."""
    df.write.mode("overwrite").options(**JSON_OPTIONS).option("maxRecordsPerFile", max_records_per_file).json(folder)


def publish(spark: SparkSession, folder: str, root: str) -> None:
    """Move the data files below ``folder`` to the same places below ``root``, on the same file system.

    A call that was cut short can be repeated: it moves the files that are left.
    """
    source, files = _files(spark, folder)
    base = files.makeQualified(source).toUri()
    found, waiting = files.listFiles(source, True), []
    while found.hasNext():
        waiting.append(found.next().getPath())
    for path in waiting:
        if path.getName().startswith("_"):
            continue
        target, _ = _files(spark, root, base.relativize(path.toUri()).getPath())
        files.mkdirs(target.getParent())
        if not files.rename(path, target):
            raise OSError(f"cannot move {path} to {target}")


def write_lake(df: DataFrame, root: str, mode: str = "append", max_records_per_file: int | None = None,
               overwrite_buckets: bool = False, rebalance: bool = True, batch: str | None = None) -> None:
    """Write envelopes (with bucket columns) as gzip JSON lines partitioned by hour.

    ``overwrite_buckets`` replaces exactly the hour folders present in ``df`` and leaves
    every other bucket's files untouched (dynamic partition overwrite).  ``rebalance``
    shuffles records by bucket with Spark's rebalance hint: adaptive execution then
    splits crowded hours (the initial snapshot) and merges sparse ones, so files come
    out near the advisory partition size instead of one small file per task and hour.
    ``batch`` names the folder below the hours that a streamed lake needs.
    """
    records = lake_records(df)
    if rebalance:
        records = records.hint("rebalance", *BUCKETS)
    levels = BUCKETS
    if batch is not None:
        records, levels = records.withColumn(BATCH, F.lit(batch)), [*BUCKETS, BATCH]
    w = records.write.partitionBy(*levels).options(**JSON_OPTIONS)
    if max_records_per_file:
        w = w.option("maxRecordsPerFile", str(max_records_per_file))
    if overwrite_buckets:
        w = w.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        w = w.mode(mode)
    w.json(root)


def read_lake(spark: SparkSession, root: str) -> DataFrame:
    """Read a lake back with bucket values kept as zero-padded text."""
    return spark.read.schema(LAKE_SCHEMA).json(root)


def lake_rows(lake: DataFrame, *more: str) -> DataFrame:
    """The flat columns by which a lake is compared with its input, and ``more`` columns."""
    p, s = F.col("payload"), F.col("payload.source")
    return lake.select(*BUCKETS, s["name"].alias("server_name"), s["rs"].alias("rs"),
                       s["collection"].alias("collection"), p["op"].alias("op"),
                       s["ts_ms"].alias("source_ts_ms"), s["ord"].alias("ord"), p["ts_ms"].alias("ts_ms"),
                       s["snapshot"].alias("snapshot"), p["after"].alias("after"), p["patch"].alias("patch"),
                       p["filter"].alias("filter"), *more)


def write_table(df: DataFrame, root: str, mode: str = "append", partition_by: list[str] | None = None) -> None:
    """Side tables (rejects, dead letters) as gzip JSON lines."""
    w = df.write.mode(mode).options(**JSON_OPTIONS)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.json(root)
