"""Masking a lake after the fact: document content that patches and update descriptions carried into it.

Hour buckets with such content are rewritten in place.  Their masked records are first written to a
hidden folder of the lake; only when that is complete are the buckets replaced from it.  A run that
was stopped before is begun anew by the next one, and one that was stopped after is completed
from the folder, so no record is lost or doubled.  Masked text is left alone, so a repeated run
finds nothing to do.
"""

from __future__ import annotations

import os
from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemask.functions.documents import is_masked
from lakemask.operators import transports as tr
from lakemask.operators.enrich import SKIPPED, enrich
from lakemask.session import use_utc
from lakemask.sinks import lake

WORK = "_remask"
FIELDS = "updatedFields"


def _description() -> Column:
    """The update description as a map; null unless it is an object."""
    return F.try_variant_get(F.col("payload.updateDescription"), "$", "map<string,variant>")


def updated_fields() -> Column:
    """The text under ``updatedFields`` of a record's update description, else null."""
    value = F.try_variant_get(F.col("payload.updateDescription"), f"$.{FIELDS}", "variant")
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def _open(text: Column) -> Column:
    """Whether a text still has to be masked."""
    return F.coalesce(~is_masked(text), F.lit(False))


def _other_content() -> Column:
    """Whether ``updatedFields`` holds a value other than text or null."""
    value = F.try_variant_get(F.col("payload.updateDescription"), f"$.{FIELDS}", "variant")
    return F.coalesce(~F.schema_of_variant(value).isin("STRING", "VOID"), F.lit(False))


def _masked(records: DataFrame, transport: tr.Transport, url, **enrich_kw) -> DataFrame:
    """``records`` with every patch and every text of updated fields replaced by the service's answer."""
    patch, fields = F.col("payload.patch"), updated_fields()
    for text, name in ((patch, "_patch"), (fields, "_fields")):
        records = enrich(records, text, url, transport, send=_open(text), on_error="fail", **enrich_kw)
        answer = F.when(F.col("call.outcome") == SKIPPED, text).otherwise(F.col("call.response"))
        records = records.withColumn(name, answer).drop("call")
    description = _description()
    kept = F.map_filter(description, lambda key, _: key != FIELDS)
    value = F.coalesce(F.col("_fields").cast("variant"), F.parse_json(F.lit("null")))
    new = F.to_variant_object(F.map_concat(kept, F.create_map(F.lit(FIELDS), value)))
    has_fields = F.coalesce(F.array_contains(F.map_keys(description), FIELDS), F.lit(False))
    payload = F.col("payload").withField("patch", F.col("_patch")).withField(
        "updateDescription", F.when(has_fields, new).otherwise(F.col("payload.updateDescription")))
    return records.withColumn("payload", payload).drop("_patch", "_fields")


def remask(spark: SparkSession, root: str, transport: tr.Transport, url, *,
           on_ready: Callable[[], None] | None = None, **enrich_kw) -> None:
    """Mask patches and updated fields of the lake at ``root``, in place.

    Updated fields that are no text cannot be sent and become null.  ``filter`` stays, since it names
    the document.  A failed call ends the run before any bucket is touched.  Nothing else may
    write to these buckets meanwhile.  ``on_ready`` is called before the buckets are replaced.
    """
    use_utc(spark)
    records = lake.read_lake(spark, root)
    levels = [*lake.BUCKETS, lake.BATCH] if lake.is_streamed(records) else lake.BUCKETS
    work = os.path.join(root, WORK)
    if not lake.is_complete(spark, work) or spark.read.parquet(work).isEmpty():
        todo = records.where(_open(F.col("payload.patch")) | _open(updated_fields()) | _other_content())
        buckets = todo.select(*levels).distinct()
        _masked(records.join(buckets, levels, "left_semi"), transport, url, **enrich_kw).write.mode("overwrite").parquet(work)
    if on_ready:
        on_ready()
    ready = spark.read.parquet(work)
    if ready.isEmpty():
        return
    (ready.select("schema", "payload", *levels).hint("rebalance", *levels).write.mode("overwrite")
          .option("partitionOverwriteMode", "dynamic").options(**lake.JSON_OPTIONS).partitionBy(*levels).json(root))
    ready.limit(0).write.mode("overwrite").parquet(work)
