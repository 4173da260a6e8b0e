"""Reports over the landing data: source quality, events, documents and connectors.

Most reports start from the accepted lines of visible files, bound to the typed
envelope.  Grouping uses map-side partial aggregation, so the hot stock document and
the handful of servers never reach one task whole; where an order inside a group is
needed (document history, connector gaps) the skew-safe helpers of
``lakemask.operators.sequence`` are used instead of a window over the whole group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakemask import tables
from lakemask.functions import envelope
from lakemask.functions.documents import document_id, event_time, is_hidden, is_visible, utf8_bytes
from lakemask.operators.sequence import neighbour_gaps, number_within_groups
from lakemask.session import use_utc

LATE_MS = 3_600_000


def _parsed(spark: SparkSession, tables_dir: str, keep=("path", "line_no")) -> DataFrame:
    use_utc(spark)
    return tables.parsed_visible(spark, tables_dir, keep=keep)


def events_dedup_frame(parsed: DataFrame, documents: bool = True, **more: Column) -> DataFrame:
    """One row per source event (name, rs, source_ts_ms, ord), keeping the earliest copy.

    Only compact columns cross the shuffle: the document id and the token of the kept
    copy's document are computed before aggregating, never the document itself, and only
    with ``documents``.  ``more`` names further values to take from the kept copy.
    """
    of_document = {
        "doc_id": document_id(F.col("after"), F.col("filter")),
        "masked": F.when(F.col("after").isNotNull(), F.concat(F.lit("tok_"), F.sha2(F.col("after"), 256))),
    } if documents else {}
    of_document |= more
    compact = parsed.select("name", "rs", "source_ts_ms", "ord", "ts_ms", "path", "line_no", "op", "collection",
                            *[c.alias(k) for k, c in of_document.items()])
    keep = F.min(F.struct("ts_ms", "path", "line_no", "op", "collection", *of_document))
    return (compact.groupBy("name", "rs", "source_ts_ms", "ord")
                   .agg(keep.alias("k"), F.count("*").alias("copies"))
                   .select("name", "rs", "source_ts_ms", "ord", F.col("k.op").alias("op"),
                           F.col("k.collection").alias("collection"), F.col("k.ts_ms").alias("ts_ms"),
                           F.col("k.path").alias("path"), F.col("k.line_no").alias("line_no"), "copies",
                           *[F.col(f"k.{k}").alias(k) for k in of_document]))


def events_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Redelivered and re-emitted envelopes collapsed to one row per source event."""
    return events_dedup_frame(_parsed(spark, tables_dir), documents=False)


def op_mix_per_collection_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct change events per server, collection and event hour, split by operation."""
    ev = events_dedup_frame(_parsed(spark, tables_dir), documents=False)
    op = F.col("op")
    return ev.groupBy("name", "collection",
                      F.date_trunc("hour", event_time(F.col("source_ts_ms"))).alias("hour")).agg(
        F.count("*").alias("events"),
        F.count_if(op == "c").alias("creates"), F.count_if(op == "r").alias("reads"),
        F.count_if(op == "u").alias("updates"), F.count_if(op == "d").alias("deletes"),
        F.count_if(op.isNull() | ~op.isin("c", "r", "u", "d")).alias("other_ops"))


def _top_k(df: DataFrame, groups: list[str], order, k: int) -> DataFrame:
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)


def hot_documents_topk(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k most frequently changed documents per server and collection."""
    ev = events_dedup_frame(_parsed(spark, tables_dir)).filter(F.col("doc_id").isNotNull())
    counts = ev.groupBy("name", "collection", "doc_id").agg(F.count("*").alias("events"))
    top = _top_k(counts, ["name", "collection"], [F.col("events").desc(), F.col("doc_id").asc()], k)
    return top.select("name", "collection", "rank", "doc_id", "events")


def document_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its ordered sequence of masked changes.

    Numbering is skew-safe: the hot document's events are spread over many tasks.
    """
    ev = events_dedup_frame(_parsed(spark, tables_dir)).filter(F.col("doc_id").isNotNull())
    numbered = number_within_groups(ev, "doc_id", ["source_ts_ms", "ord", "name", "rs"])
    return numbered.select("doc_id", "seq", "op", "name", "collection", "source_ts_ms", "ord", "masked")


def current_state(events: DataFrame, span_ms: int = 60_000) -> DataFrame:
    """Fold the changes of each document (name, collection, doc_id) into its state after its last delete.

    ``events`` has those columns and op, source_ts_ms, ord, rs, masked (null without a document) and
    patched.  They are ordered by source_ts_ms, ord and rs, nulls first.  Documents whose last event is
    a delete are gone.

    The changes of a document are folded in two steps, first within spans of ``span_ms``, then over
    its spans, of which only those from the last delete on count.  So no task holds all changes of a
    document that changes all the time.
    """
    document = ["name", "collection", "doc_id"]
    at, deleted = F.struct("source_ts_ms", "ord", "rs"), F.col("op").eqNullSafe("d")
    first_span = F.lit(-2**63).cast("bigint")  # of events without a time
    within = Window.partitionBy(*document, "span")
    placed = (events.withColumn("span", F.coalesce(F.floor(F.col("source_ts_ms") / span_ms), first_span)).withColumn("at", at)
              .withColumn("cut", F.max(F.when(deleted, F.col("at"))).over(within))
              .withColumn("alive", F.col("cut").isNull() | (F.col("at") > F.col("cut")))
              .withColumn("full_at", F.max(F.when(F.col("alive") & F.col("masked").isNotNull(), F.col("at"))).over(within)))
    spans = placed.groupBy(*document, "span").agg(
        F.max(F.struct("at", "op")).alias("last"), F.max(deleted).alias("deleted"), F.count_if("alive").alias("events"),
        F.max(F.when(F.col("at") == F.col("full_at"), F.struct("at", "masked"))).alias("full"),
        F.count_if(F.col("alive") & F.col("patched") & (F.col("full_at").isNull() | (F.col("at") > F.col("full_at")))).alias("patches"))

    over = Window.partitionBy(*document)
    since = lambda found: F.coalesce(F.max(F.when(found, F.col("span"))).over(over), first_span)
    alive = spans.withColumn("since", since(F.col("deleted"))).where("span >= since").withColumn(
        "full_since", since(F.col("full").isNotNull()))
    folded = alive.groupBy(*document).agg(
        F.sum("events").alias("events"), F.max("full").alias("full"), F.max("last").alias("last"),
        F.sum(F.when(F.col("span") >= F.col("full_since"), F.col("patches")).otherwise(0)).alias("later_patches"))
    return folded.where(~F.col("last.op").eqNullSafe("d")).select(
        *document, "events", "full.masked", F.col("full.at.source_ts_ms").alias("full_ts_ms"), "later_patches",
        F.col("last.op").alias("last_op"), F.col("last.at.source_ts_ms").alias("last_ts_ms"))


def documents_current_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current masked version of every document that still exists, with the patches it does not hold yet."""
    events = events_dedup_frame(_parsed(spark, tables_dir), patched=F.col("patch").isNotNull())
    return current_state(events.where("doc_id is not null"))


def distinct_documents_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and approximate distinct documents (HyperLogLog++, 1% error) per server, collection and day."""
    p = _parsed(spark, tables_dir, keep=("path", "line_no"))
    return p.groupBy("name", "collection", F.to_date(event_time(F.col("source_ts_ms"))).alias("day")).agg(
        F.count("*").alias("lines"),
        F.approx_count_distinct(document_id(F.col("after"), F.col("filter")), 0.01).alias("documents"))


def capture_lag_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate percentiles of connector time minus event time per server and event day."""
    p = _parsed(spark, tables_dir).withColumn("lag_ms", F.col("ts_ms") - F.col("source_ts_ms"))
    out = p.groupBy("name", F.to_date(event_time(F.col("source_ts_ms"))).alias("event_day")).agg(
        F.count("*").alias("rows"), F.percentile_approx("lag_ms", [0.5, 0.95, 0.99], 10000).alias("p"))
    return out.select("name", "event_day", "rows", F.col("p")[0].alias("p50_ms"),
                      F.col("p")[1].alias("p95_ms"), F.col("p")[2].alias("p99_ms"))


def connector_gaps(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The k longest silences per capture server between neighbouring event times."""
    p = _parsed(spark, tables_dir).filter(F.col("name").isNotNull())
    gaps = neighbour_gaps(p, "name", "source_ts_ms", F.floor(F.col("_v") / 3_600_000))
    gaps = gaps.withColumn("gap_ms", F.col("end") - F.col("start"))
    top = _top_k(gaps, ["name"], [F.col("gap_ms").desc(), F.col("start").asc()], k)
    return top.select("name", "rank", F.col("start").alias("gap_start_ms"), F.col("end").alias("gap_end_ms"),
                      "gap_ms")


def connector_registry_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Servers, replica sets, databases and collections seen in envelopes against the registry."""
    p = _parsed(spark, tables_dir)
    seen = p.groupBy("name", "rs", "db", "collection").agg(F.count("*").alias("rows"))
    reg = tables.table(spark, tables_dir, "connectors").select(
        F.col("server_name"), F.col("replica_set"), F.col("db").alias("reg_db"), "collections")
    j = seen.join(reg, seen["name"] == reg["server_name"], "left")
    registered = F.col("server_name").isNotNull()
    consistent = (registered & F.coalesce(F.col("rs") == F.col("replica_set"), F.lit(False))
                  & F.coalesce(F.col("db") == F.col("reg_db"), F.lit(False))
                  & F.coalesce(F.array_contains("collections", F.col("collection")), F.lit(False)))
    return j.select("name", "rs", "db", "collection", "rows", registered.alias("registered"),
                    consistent.alias("consistent"))


def snapshot_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Initial and incremental snapshot progress per server and collection."""
    use_utc(spark)
    lines = tables.change_lines(spark, tables_dir).filter(is_visible(F.col("path")))
    v = envelope.validate(lines).filter(F.col("reason").isNull()).withColumn(
        "marker", F.try_variant_get(F.col(envelope.VARIANT_COL), "$.payload.source.snapshot", "string"))
    flat = envelope.flatten(envelope.bind(v.drop("reason")), keep=["path", "line_no", "marker"])
    snap = flat.filter(F.col("snapshot"))
    return snap.groupBy("name", "collection").agg(
        F.count("*").alias("snapshot_lines"),
        F.count_if(F.col("marker") == "incremental").alias("incremental_lines"),
        F.max(F.col("marker") == "last").alias("last_marker"),
        F.min("source_ts_ms").alias("first_ms"), F.max("source_ts_ms").alias("last_ms"))


def stream_late_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late change events reach the landing folder (file modification time minus event time)."""
    p = _parsed(spark, tables_dir)
    files = tables.table(spark, tables_dir, "source_files").select("path", "modified_at")
    j = p.join(files, "path", "left").withColumn(
        "lag_ms", F.unix_millis("modified_at") - F.col("source_ts_ms"))
    return j.groupBy("name", F.to_date(event_time(F.col("source_ts_ms"))).alias("event_day")).agg(
        F.count("*").alias("rows"), F.count_if(F.col("lag_ms") > LATE_MS).alias("late_rows"),
        F.max("lag_ms").alias("max_lag_ms"))


def document_size_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UTF-8 size of the documents sent to the service, per server and collection."""
    p = _parsed(spark, tables_dir).filter(F.col("after").isNotNull()) \
        .withColumn("size", utf8_bytes(F.col("after")).cast("bigint"))
    out = p.groupBy("name", "collection").agg(
        F.count("*").alias("docs"), F.min("size").alias("min_bytes"), F.max("size").alias("max_bytes"),
        F.avg("size").alias("mean_bytes"), F.percentile_approx("size", [0.5, 0.99], 10000).alias("p"))
    return out.select("name", "collection", "docs", "min_bytes", "max_bytes",
                      F.col("mean_bytes").cast("double").alias("mean_bytes"),
                      F.col("p")[0].alias("p50_bytes"), F.col("p")[1].alias("p99_bytes"))


def unmasked_content_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Envelopes whose patch, filter or update description reach the lake unmasked."""
    p = _parsed(spark, tables_dir)
    named = F.array(F.when(F.col("filter").isNotNull(), F.lit("filter")),
                    F.when(F.col("patch").isNotNull(), F.lit("patch")),
                    F.when(F.col("update_description").isNotNull(), F.lit("updateDescription")))
    fields = F.array_sort(F.filter(named, lambda x: x.isNotNull()))
    return (p.withColumn("fields", fields).filter(F.size("fields") > 0)
             .select("path", "line_no", "name", "collection", "op", "fields"))


def reject_reason_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected lines per reason, overall and in visible files."""
    v = tables.validated_lines(spark, tables_dir).filter(F.col("reason").isNotNull())
    return v.groupBy("reason").agg(F.count("*").alias("lines"), F.countDistinct("path").alias("files"),
                                   F.count_if(is_visible(F.col("path"))).alias("visible_lines"))


def unknown_field_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The unexpected keys that make envelopes fail binding, by level, with line and file counts."""
    v = tables.validated_lines(spark, tables_dir).filter(F.col("reason") == envelope.UNKNOWN_FIELD)
    keys = v.select("path", F.explode(envelope.unknown_keys(F.col(envelope.VARIANT_COL))).alias("k"))
    return keys.groupBy(F.col("k.level").alias("level"), F.col("k.key").alias("key")).agg(
        F.count("*").alias("lines"), F.countDistinct("path").alias("files"))


def source_file_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing file: hidden or not, line counts by validity, event-time range, arrival delay."""
    use_utc(spark)
    v = tables.validated_lines(spark, tables_dir)
    ts = F.when(F.col("reason").isNull(),
                envelope.integer(F.col(envelope.VARIANT_COL), "$.payload.source.ts_ms", "bigint"))
    per_file = v.groupBy("path").agg(
        F.count("*").alias("lines"),
        F.count_if(F.col("reason") == envelope.BLANK_LINE).alias("blank_lines"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected_lines"),
        F.count_if(F.col("reason").isNull()).alias("accepted_lines"),
        F.min(ts).alias("min_event_ms"), F.max(ts).alias("max_event_ms"))
    files = tables.table(spark, tables_dir, "source_files")
    j = files.join(per_file, "path", "left")
    return j.select(
        "path", is_hidden(F.col("path")).alias("hidden"), "codec",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("lines", "blank_lines", "rejected_lines", "accepted_lines")],
        "min_event_ms", "max_event_ms",
        (F.unix_millis("available_at") - F.unix_millis("modified_at")).alias("arrival_lag_ms"))


def call_trace_event_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Service load and failures attributed to servers and collections.

    Each attempt (``trace_id``, repeats removed) is matched to the change event it
    served by (server name, event time, ``source.ord``); attempts whose event is not in
    the landing data fall back to the collection of their document (server name and
    ``$oid``).  Both lookup sides hold one row per key, so the joins never multiply
    attempts; the hot document is one key on the small side, and adaptive execution
    splits its skewed partition on the large side.  Per (server, collection, match):
    attempts, requests and failed attempts; ``match`` is 'event', 'document' or null.
    """
    from lakemask.plans.traces import attempts

    ev = events_dedup_frame(_parsed(spark, tables_dir))
    by_event = ev.groupBy(F.col("name").alias("connector"), F.col("source_ts_ms"),
                          F.col("ord").alias("source_ord")).agg(F.min("collection").alias("event_collection"))
    by_doc = (ev.filter(F.col("doc_id").isNotNull())
                .groupBy(F.col("name").alias("connector"), "doc_id")
                .agg(F.min("collection").alias("doc_collection")))
    att = attempts(spark, tables_dir)
    j = (att.join(by_event, ["connector", "source_ts_ms", "source_ord"], "left")
            .join(by_doc, ["connector", "doc_id"], "left"))
    match = (F.when(F.col("event_collection").isNotNull(), F.lit("event"))
              .when(F.col("doc_collection").isNotNull(), F.lit("document")))
    ok = F.coalesce(F.col("status").between(200, 299), F.lit(False))
    return j.groupBy(F.col("connector").alias("name"),
                     F.coalesce("event_collection", "doc_collection").alias("collection"),
                     match.alias("match")).agg(
        F.count("*").alias("attempts"), F.countDistinct("request_id").alias("requests"),
        F.count_if(~ok).alias("failed_attempts"))
