"""Reading the landing folder: every line of every visible file, in batch or as a stream.

Spark's text source descends into subdirectories (``recursiveFileLookup``), skips
files and folders whose names start with ``.`` or ``_``, and decompresses ``.gz`` and
``.deflate`` files by extension.  Lines are split on ``\\n`` only, and one trailing
``\\r`` (CRLF files) is removed.  The source itself drops a byte-order mark at the start of a
file; marks elsewhere are part of the line.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakemask.functions.documents import is_visible
from lakemask.session import shared_dir, ship_package


def _strip(line: Column) -> Column:
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def _relative(spark: SparkSession, file_path: Column, root: str) -> Column:
    """The file's path below ``root``, which may be a plain path or a URI (percent-escapes decoded)."""
    context = spark.sparkContext
    folder = context._jvm.org.apache.hadoop.fs.Path(root)
    full = folder.getFileSystem(context._jsc.hadoopConfiguration()).makeQualified(folder).toUri().getPath()
    # A URI keeps '+' literally, while URL decoding would read it as a space.
    decoded = F.url_decode(F.replace(file_path, F.lit("+"), F.lit("%2B")))
    plain = F.regexp_replace(decoded, r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    return F.regexp_replace(plain, "^" + _quote(full.rstrip("/")) + "/", "")


def _quote(s: str) -> str:
    return re.sub(r"([\\.^$|?*+()\[\]{}])", r"\\\1", s)


def _reader(spark: SparkSession, stream: bool, **opts):
    r = spark.readStream if stream else spark.read
    r = r.option("recursiveFileLookup", "true").option("lineSep", "\n")
    for k, v in opts.items():
        r = r.option(k, v)
    return r


def _number_runs(batches):
    """Number lines within each run of equal (path, split) in scan order, across batches."""
    import numpy as np
    import pyarrow as pa

    last_key, last_no = None, 0
    for batch in batches:
        n = batch.num_rows
        if n == 0:
            continue
        paths = np.asarray(batch.column("path").to_pylist(), dtype=object)
        blocks = batch.column("_block").to_numpy(zero_copy_only=False)
        same = np.empty(n, dtype=bool)
        same[0] = last_key == (paths[0], blocks[0])
        same[1:] = (paths[1:] == paths[:-1]) & (blocks[1:] == blocks[:-1])
        idx = np.arange(n)
        # Index of the latest run start at or before each row; -1 while the row still
        # continues the run that the previous batch ended with.
        starts = np.maximum.accumulate(np.where(~same, idx, -1))
        local = np.where(starts < 0, last_no + idx + 1, idx - starts + 1)
        last_key, last_no = (paths[-1], blocks[-1]), int(local[-1])
        yield pa.RecordBatch.from_arrays(
            [batch.column("path"), batch.column("_block"),
             pa.array(local, pa.int64()), batch.column("line")],
            names=["path", "_block", "_local", "line"])


def _pack_small_files(spark: SparkSession) -> None:
    """Let a task list and read many small files, unless the session has settings of its own.

    By default Spark lists each file of a micro-batch in a task of its own and counts 4 MB for opening a
    file, so landing files of a few KB would mean more work for tasks than for lines.
    """
    for name, value in (("sources.parallelPartitionDiscovery.parallelism", 4 * spark.sparkContext.defaultParallelism),
                        ("files.openCostInBytes", 256 * 1024)):
        if spark.conf.get(f"spark.sql.{name}", None) is None:
            spark.conf.set(f"spark.sql.{name}", str(value))


def _least_split(spark: SparkSession) -> int:
    """Files of at most this many bytes are never cut into splits."""
    sizes = [spark.conf.get(f"spark.sql.files.{name}") for name in ("openCostInBytes", "maxPartitionBytes")]
    numbers = [re.fullmatch(r"(\d+)b?", size.strip().lower()) for size in sizes]
    return min(int(n[1]) for n in numbers) if all(numbers) else 0


def read_lines(spark: SparkSession, root: str, line_numbers: bool = True) -> DataFrame:
    """``path`` (relative to ``root``), ``line_no`` (1-based, optional) and ``line`` of visible files.

    Line numbers are exact and need no shuffle of the lines.  The text source reads a
    split's lines in order within one task, so each line is first numbered inside its
    (file, split) run by a vectorized pass over the path and split columns.  Where files
    were cut into several splits, the line counts of earlier splits are added from a small
    table with one row per later split.  It is written first, so that the planner knows its
    true size.  For it, files are scanned once more, but only those that Spark may cut: not
    compressed, and larger than the least size of a split.
    """
    if line_numbers and spark.conf.get("spark.sql.files.minPartitionNum", None) is None:
        # Both scans must cut files alike, also when executors come or go between them.
        spark.conf.set("spark.sql.files.minPartitionNum", str(spark.sparkContext.defaultParallelism))
    _pack_small_files(spark)
    raw = _reader(spark, False).text(root)
    df = raw.select(_relative(spark, F.col("_metadata.file_path"), root).alias("path"),
                    F.col("_metadata.file_block_start").alias("_block"),
                    _strip(F.col("value")).alias("line"))
    df = df.filter(is_visible(F.col("path")))
    if not line_numbers:
        return df.select("path", "line")
    ship_package(spark)
    local = df.mapInArrow(_number_runs, "path string, _block bigint, _local bigint, line string")
    name, size = F.col("_metadata.file_path"), F.col("_metadata.file_size")
    cut = raw.filter((size > _least_split(spark)) & ~name.endswith(".gz") & ~name.endswith(".deflate"))
    splits = cut.groupBy(_relative(spark, name, root).alias("path"), F.col("_metadata.file_block_start").alias("_block")) \
        .agg(F.count("*").alias("_n"))
    w = Window.partitionBy("path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    later = splits.withColumn("_offset", F.sum("_n").over(w)).filter(F.col("_block") > 0).drop("_n")
    folder = shared_dir(spark, "line-offsets")
    later.write.parquet(folder)
    offsets = spark.read.schema(later.schema).parquet(folder)
    numbered = local.join(offsets, ["path", "_block"], "left")
    return numbered.select("path", (F.coalesce("_offset", F.lit(0)) + F.col("_local")).alias("line_no"), "line")


def batch_bytes(spark: SparkSession) -> int:
    """Bytes of files that keep every core busy for one micro-batch."""
    return spark.sparkContext.defaultParallelism * 256 * 1024 * 1024


def stream_lines(spark: SparkSession, root: str, max_files_per_trigger: int | None = None,
                 max_file_age: str = "36500d", max_bytes_per_trigger: int | None = None) -> DataFrame:
    """The landing folder as a stream of ``path``, ``line``: each new file is read once.

    ``maxFileAge`` is set far out so that files arriving with modification times weeks
    in the past are still picked up; the source's log of seen files keeps a file from
    being read twice.  ``max_files_per_trigger`` or ``max_bytes_per_trigger`` bounds a micro-batch
    (backpressure).  Each micro-batch goes through the list of all files, so where files are many and
    small, bound the bytes (see ``batch_bytes``).
    """
    _pack_small_files(spark)
    opts = {"maxFileAge": max_file_age}
    if max_files_per_trigger:
        opts["maxFilesPerTrigger"] = str(max_files_per_trigger)
    if max_bytes_per_trigger:
        opts["maxBytesPerTrigger"] = str(max_bytes_per_trigger)
    raw = _reader(spark, True, **opts).text(root)
    df = raw.select(_relative(spark, F.col("_metadata.file_path"), root).alias("path"),
                    _strip(F.col("value")).alias("line"))
    return df.filter(is_visible(F.col("path")))
