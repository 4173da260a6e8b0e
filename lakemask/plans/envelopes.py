"""Envelope stages as queries over the ``change_lines`` table.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame; the heavy lifting
is in ``lakemask.functions.envelope``.  None of them shuffles: validation, binding,
projection and serialization are narrow column expressions over the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemask import tables
from lakemask.functions import envelope
from lakemask.functions.documents import bucket_path, event_time, utf8_bytes
from lakemask.operators import transports as tr
from lakemask.operators.enrich import enrich
from lakemask.session import use_utc

DEFAULT_URL = "http://tokenizer.invalid/tokenize"


def envelope_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reject reason of every raw line (null when the line binds); no line is dropped."""
    return tables.validated_lines(spark, tables_dir).select("path", "line_no", "reason")


def envelope_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted lines bound to the typed envelope, flattened to comparable columns."""
    return envelope.flatten(tables.accepted_lines(spark, tables_dir))


def document_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The request body of each accepted line: ``payload.after`` and nothing else."""
    acc = tables.accepted_lines(spark, tables_dir)
    body = F.col("payload.after")
    return acc.select("path", "line_no", body.alias("body"),
                      utf8_bytes(body).cast("int").alias("body_bytes"),
                      body.isNotNull().alias("send"))


def replace_document(df: DataFrame, response_col: str = "call") -> DataFrame:
    """Overwrite ``payload.after`` with the service's answer; every other field is untouched.

    Rows that made no call keep their (null) document.  A row whose call failed has no answer, and
    replacing its document would lose it: such rows must be kept apart first, and raise an error here.
    """
    call = F.col(response_col)
    new_after = (F.when(call["outcome"] == "skipped", F.col("payload.after"))
                  .when(call["outcome"] == "ok", call["response"])
                  .otherwise(F.raise_error(F.lit("a document without an answer cannot be replaced"))))
    return df.withColumn("payload", F.col("payload").withField("after", new_after))


def mask(df: DataFrame, transport: tr.Transport, url: str = DEFAULT_URL, **enrich_kw) -> DataFrame:
    """Send each envelope's document to the service and keep the answer in ``call``."""
    return enrich(df, F.col("payload.after"), url, transport, **enrich_kw)


def document_replace(spark: SparkSession, tables_dir: str, transport: tr.Transport | None = None,
                     url: str = DEFAULT_URL) -> DataFrame:
    """Accepted lines with ``after`` replaced by the tokenizer's answer."""
    acc = tables.accepted_lines(spark, tables_dir)
    out = replace_document(mask(acc, transport or tr.LocalTokenizer(), url))
    flat = envelope.flatten(out)
    return flat.select("path", "line_no", "after", "op", "patch", "filter", "update_description",
                       "ts_ms", "ord", "source_ts_ms", "name")


def envelope_serialize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each accepted envelope as one line of compact JSON, null fields kept."""
    acc = tables.accepted_lines(spark, tables_dir)
    return acc.select("path", "line_no", envelope.serialize(acc).alias("json"))


def mask_documents_with_bucket(spark: SparkSession, tables_dir: str,
                               transport: tr.Transport | None = None,
                               url: str = DEFAULT_URL) -> DataFrame:
    """Mask every changed document and name the hourly bucket of its event time."""
    use_utc(spark)
    acc = tables.accepted_lines(spark, tables_dir, visible_only=True).filter(
        F.col("payload.after").isNotNull())
    masked = mask(acc.select("path", "line_no", "payload"), transport or tr.LocalTokenizer(), url)
    return masked.select(
        "path", "line_no", F.col("payload.op").alias("op"), F.col("payload.source.ord").alias("ord"),
        F.col("call.response").alias("masked"),
        bucket_path(event_time(F.col("payload.source.ts_ms"))).alias("bucket"),
    )
