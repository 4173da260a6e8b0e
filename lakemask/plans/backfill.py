"""The batch masking job: landing folder in, hour-bucketed masked lake out.

Plan: scan every visible file (text source, recursive) -> number lines per file ->
validate and bind in one pass -> enrich (one ``mapInArrow`` stage; rejected lines ride
along uncalled) -> stage the rows once -> split into rejects, dead letters and lake
rows -> replace ``after`` -> write gzip JSON lines partitioned by the event hour.  Each
line is scanned and parsed once and each document sent once per run.  Failed calls go to the dead-letter table in
quarantine mode and fail the job in fail mode; a failed row never reaches the lake,
because it still holds the raw document.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemask.functions import envelope
from lakemask.functions.documents import event_time
from lakemask.operators import transports as tr
from lakemask.operators.enrich import Backoff, enrich
from lakemask.plans import enrichment, letters
from lakemask.plans.envelopes import replace_document
from lakemask.session import remove_own, shared_dir, use_utc
from lakemask.sinks import lake
from lakemask.sources.landing import read_lines


@dataclass(frozen=True)
class Outputs:
    lake: str
    rejects: str
    dead_letters: str
    audit: str | None = None
    calls: str | None = None  # how the call of each row went


def validated(lines: DataFrame) -> DataFrame:
    return envelope.validate(lines)


def rejects_of(v: DataFrame) -> DataFrame:
    """Lines kept out of the lake by validation, with their reason and original text."""
    return v.filter(F.col("reason").isNotNull()).select(
        "path", "line_no", F.lit("validate").alias("stage"), "reason", "line")


def accepted_of(v: DataFrame) -> DataFrame:
    return envelope.bind(v.filter(F.col("reason").isNull()).drop("reason"))


def mask_envelopes(acc: DataFrame, transport: tr.Transport, url, *, capacity=100, connect_timeout=60,
                   on_error="fail", virtual_clock=False, retry=Backoff()) -> DataFrame:
    return enrich(acc, F.col("payload.after"), url, transport, capacity=capacity,
                  connect_timeout=connect_timeout, on_error=on_error, context=("path", "line_no"),
                  virtual_clock=virtual_clock, retry=retry)


def lake_ready(enriched: DataFrame, clock=None) -> DataFrame:
    """Rows that may enter the lake (call ok or skipped), with after masked and bucket columns."""
    ok = enriched.filter(~enrichment.is_failed())
    masked = replace_document(ok)
    clock = clock if clock is not None else event_time(F.col("payload.source.ts_ms"))
    return lake.with_buckets(masked, clock)


def run_backfill(spark: SparkSession, source_root: str, out: Outputs, transport: tr.Transport, url,
                 *, on_error: str = "fail", event_filter=None, overwrite_buckets: bool = False,
                 max_records_per_file: int | None = None, name: str | None = None, **enrich_kw) -> None:
    """Mask every visible landing file into the lake at ``out.lake``.

    ``event_filter`` (a column over the bound envelope) restricts the run, for example
    to a range of event hours; with ``overwrite_buckets`` exactly the hour buckets the
    run writes are replaced and all others keep their files.  By default the first invalid line or
    failed call stops the run before anything is written; ``on_error="quarantine"`` keeps such rows
    in side tables.  ``name`` tells the dead letters of this run from those of others.
    """
    use_utc(spark)
    name = name or f"backfill-{uuid.uuid4().hex}"
    rows = envelope.bind(validated(read_lines(spark, source_root)))
    ok_line = F.col("reason").isNull()
    if event_filter is not None:
        rows = rows.filter(ok_line & event_filter)
    after = F.col("payload.after")
    enriched = enrich(rows, F.when(ok_line, after), url, transport, on_error=on_error,
                      send=ok_line & after.isNotNull(), context=("path", "line_no"), **enrich_kw)
    stage_dir = shared_dir(spark, "masking-stage")
    try:
        staged = enrichment.stage(enriched, stage_dir)
        rejects = rejects_of(staged)
        if on_error == "fail":
            bad = rejects.limit(1).collect()
            if bad:
                raise ValueError(f"invalid line {bad[0].path}:{bad[0].line_no}: {bad[0].reason}")
        elif event_filter is None:
            lake.write_table(rejects, out.rejects)
        acc = staged.filter(ok_line).drop("reason")
        if out.audit:
            lake.write_table(enrichment.connector_counts(acc), out.audit)
        if out.calls:
            elapsed = (F.col("call.latency_ms") + F.col("call.backoff_ms")).alias("elapsed_ms")
            lake.write_table(acc.select("path", "line_no", "call.outcome", "call.attempts", elapsed), out.calls)
        lake.write_lake(lake_ready(acc), out.lake, max_records_per_file=max_records_per_file,
                        overwrite_buckets=overwrite_buckets)
        if on_error == "quarantine":
            letters.write(letters.of(acc), out.dead_letters, name)
    finally:  # staged rows hold documents that are not masked
        remove_own(spark, stage_dir)


REJECT_SCHEMA = "path STRING, line_no BIGINT, stage STRING, reason STRING, line STRING"


def read_rejects(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(REJECT_SCHEMA).json(root)


def read_calls(spark: SparkSession, root: str) -> DataFrame:
    """Outcome, attempts and time in its slot of every accepted line."""
    return spark.read.schema("path STRING, line_no BIGINT, outcome STRING, attempts INT, elapsed_ms BIGINT").json(root)
