"""Dead letters: rows whose call failed, kept with their original document until a replay masks them.

The table has one folder per writer: ``batch=<number>`` for each micro-batch of a stream and
``batch=<name>`` for each backfill.  A folder is only ever written as a whole, so a repeated
micro-batch replaces its letters, and rows that reached the lake leave the files, not just the
view of them.

``replay`` adds every row to the lake exactly once, wherever it is killed:

1. It writes the service's answers to a hidden folder beside the letters.  From then on, the
   replay is under way, and the next call of ``replay`` or ``finish`` completes it.
2. It writes the masked records to a hidden folder of the lake and moves the finished files to
   their hour buckets.  A file that was moved is gone from the hidden folder, so a repetition
   moves only the rest.
3. It writes the folders of the chosen letters anew, with those rows that failed again.
4. It empties the answers.
"""

from __future__ import annotations

import os
import uuid
from typing import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemask.functions import envelope
from lakemask.functions.documents import event_time
from lakemask.operators import transports as tr
from lakemask.operators.enrich import enrich
from lakemask.plans import enrichment
from lakemask.plans.envelopes import replace_document
from lakemask.session import remove_own, shared_dir, use_utc
from lakemask.sinks import lake

SCHEMA = ("path STRING, line_no BIGINT, outcome STRING, status INT, attempts INT, document STRING, error STRING, "
          "line STRING, source_ts_ms BIGINT, batch STRING")
COLUMNS = [c.split()[0] for c in SCHEMA.split(", ")]
ANSWERS = "_replay"


def of(enriched: DataFrame, *keys: str) -> DataFrame:
    """The dead letters among enriched envelopes (with ``path``, ``line_no``, ``line`` and ``keys``)."""
    source_ts_ms = F.col("payload.source.ts_ms").alias("source_ts_ms")
    return enrichment.dead_letters(enriched, ("path", "line_no", source_ts_ms, *keys))


def write(letters: DataFrame, root: str, batch: str | int) -> None:
    """Write the letters of one micro-batch or backfill; letters written before under its name go."""
    lake.replace_folder(letters, os.path.join(root, f"{lake.BATCH}={batch}"))


def read(spark: SparkSession, root: str) -> DataFrame:
    """All dead letters; none if the table was never written."""
    try:
        rows = spark.read.schema(SCHEMA).json(root)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], SCHEMA)
    return rows.where(F.col("outcome").isNotNull())  # a folder without letters holds one empty row


def _keep(root: str, kept: DataFrame, batches: DataFrame) -> None:
    """Write the folders of ``batches`` anew, with the letters ``kept``.

    Spark replaces the folders that get rows, so each gets an empty row where no letter is left.
    """
    blank = batches.select(lake.BATCH).distinct().join(kept.select(lake.BATCH).distinct(), lake.BATCH, "left_anti")
    rows = kept.select(*COLUMNS).unionByName(blank, allowMissingColumns=True)
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").options(**lake.JSON_OPTIONS)
         .partitionBy(lake.BATCH).json(root))


def retire(spark: SparkSession, root: str, in_range: Callable[[Column], Column], but: str) -> None:
    """Remove the letters of events whose hour is ``in_range``, except those written as ``but``."""
    gone = in_range(F.date_trunc("hour", event_time(F.col("source_ts_ms"))))
    letters = read(spark, root).where(F.col(lake.BATCH) != but)
    batches = letters.where(gone).select(lake.BATCH).distinct()
    copy = shared_dir(spark, "letters")  # a table cannot be read while it is replaced
    try:
        letters.join(batches, lake.BATCH).withColumn("gone", gone).write.parquet(copy)
        rows = spark.read.parquet(copy)
        if not rows.isEmpty():
            _keep(root, rows.where(~F.col("gone")), rows)
    finally:
        remove_own(spark, copy)


def finish(spark: SparkSession, lake_root: str, root: str, on_written: Callable[[], None] | None = None) -> int:
    """Complete the replay under way, if there is one, without calling the service; returns the rows it added."""
    answers = os.path.join(root, ANSWERS)
    if not lake.is_complete(spark, answers):
        return 0
    rows = spark.read.parquet(answers)
    first = rows.select("replay").first()
    if first is None:
        return 0
    good = rows.where(~enrichment.is_failed())
    n = good.count()
    if n:
        files = os.path.join(lake_root, f"_{first.replay}")
        if not lake.is_complete(spark, files):
            # Streams file by processing time, in a folder per batch; backfills by event time.
            streamed = lake.holds_stream(spark, lake_root)
            clock = F.current_timestamp() if streamed else event_time(F.col("payload.source.ts_ms"))
            lake.write_lake(lake.with_buckets(replace_document(good), clock), files, mode="overwrite",
                            batch=first.replay if streamed else None)
        lake.publish(spark, files, lake_root)
    if on_written:
        on_written()
    _keep(root, of(rows, lake.BATCH), rows)
    rows.limit(0).write.mode("overwrite").parquet(answers)
    return n


def replay(spark: SparkSession, lake_root: str, root: str, transport: tr.Transport, url, *,
           checkpoint: str | None = None, on_written: Callable[[], None] | None = None, **enrich_kw) -> int:
    """Send all dead letters again and add those that succeed to the lake; returns the rows added.

    Rows that fail again stay dead letters.  With the letters of a stream that may still run, name its
    ``checkpoint`` folder: a micro-batch that is not finished yet may be repeated, so its letters
    wait.  One replay at a time works on a table.  ``on_written`` is called when the records
    are in the lake and their letters are still there.
    """
    use_utc(spark)
    added = finish(spark, lake_root, root)
    dead = read(spark, root)
    if checkpoint:
        done = lake.finished_batches(spark, checkpoint)
        number = F.col(lake.BATCH).try_cast("bigint")
        dead = dead.where(number.isNull() | (number <= done))
    if dead.isEmpty():
        return added
    rows = dead.select("path", "line_no", "line", lake.BATCH)
    accepted = envelope.accepted(rows)
    answered = enrich(accepted, F.col("payload.after"), url, transport, context=("path", "line_no"),
                      **({"on_error": "quarantine"} | enrich_kw))
    answered.withColumn("replay", F.lit(f"replay-{uuid.uuid4().hex}")).write.mode("overwrite").parquet(os.path.join(root, ANSWERS))
    return added + finish(spark, lake_root, root, on_written)
