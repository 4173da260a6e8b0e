"""Envelope reports against brute-force Python over the parsed lines, and the skew-safe helpers."""

from __future__ import annotations

import hashlib
import json
import math
import random
from collections import Counter, defaultdict
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from lakemask.operators.sequence import neighbour_gaps, number_within_groups
from lakemask.plans import descriptors, reports
from lakemask import tables
from tests import brute


@pytest.fixture(scope="module")
def parsed(spark, sf001):
    rows = tables.parsed_visible(spark, sf001).collect()
    return [r.asDict() for r in rows]


def _doc_id(after, filt):
    for text in (after, filt):
        if text is None:
            continue
        try:
            obj = json.loads(text)
        except ValueError:
            continue
        if isinstance(obj, dict) and isinstance(obj.get("_id"), dict) and "$oid" in obj["_id"]:
            v = obj["_id"]["$oid"]
            return v if isinstance(v, str) else json.dumps(v)
    return None


def _events(parsed):
    groups = defaultdict(list)
    for r in parsed:
        groups[(r["name"], r["rs"], r["source_ts_ms"], r["ord"])].append(r)
    out = {}
    for k, rs in groups.items():
        keep = min(rs, key=lambda r: (r["ts_ms"], r["path"], r["line_no"]))
        out[k] = dict(keep, copies=len(rs))
    return out


def test_events_dedup(spark, sf001, parsed):
    want = {k: (v["op"], v["collection"], v["ts_ms"], v["path"], v["line_no"], v["copies"])
            for k, v in _events(parsed).items()}
    got = {(r.name, r.rs, r.source_ts_ms, r.ord): (r.op, r.collection, r.ts_ms, r.path, r.line_no, r.copies)
           for r in reports.events_dedup(spark, sf001).collect()}
    assert got == want


def test_document_history_and_hot_documents(spark, sf001, parsed):
    ev = _events(parsed)
    per_doc = defaultdict(list)
    for (name, rs, ts, ord_), e in ev.items():
        d = _doc_id(e["after"], e["filter"])
        if d is not None:
            per_doc[d].append((ts, ord_, name or "", rs or "", e))
    want = {}
    for d, items in per_doc.items():
        for seq, (ts, ord_, _, _, e) in enumerate(sorted(items, key=lambda x: x[:4]), start=1):
            masked = None if e["after"] is None else "tok_" + hashlib.sha256(e["after"].encode()).hexdigest()
            want[(d, seq)] = (e["op"], e["name"], ts, ord_, masked)
    got = {(r.doc_id, r.seq): (r.op, r.name, r.source_ts_ms, r.ord, r.masked)
           for r in reports.document_history(spark, sf001).collect()}
    assert got == want
    hot = Counter()
    for d, items in per_doc.items():
        for *_, e in items:
            hot[(e["name"], e["collection"], d)] += 1
    top = reports.hot_documents_topk(spark, sf001).collect()
    by_group = defaultdict(list)
    for (name, coll, d), n in hot.items():
        by_group[(name, coll)].append((-n, d))
    for r in top:
        ranked = sorted(by_group[(r.name, r.collection)])
        assert (-ranked[r.rank - 1][0], ranked[r.rank - 1][1]) == (r.events, r.doc_id)


def _states(events):
    """Apply events (name, collection, doc_id, op, ts, ord, rs, masked, patched) one after another."""
    first = lambda v: (v is not None, v if v is not None else 0)
    state = {}
    for name, coll, doc, op, ts, ord_, rs, masked, patched in sorted(
            events, key=lambda e: (first(e[4]), first(e[5]), (e[6] is not None, e[6] or ""))):
        if op == "d":
            state.pop((name, coll, doc), None)
            continue
        n, full, full_ts, patches, *_ = state.get((name, coll, doc), (0, None, None, 0))
        full, full_ts, patches = (masked, ts, 0) if masked is not None else (full, full_ts, patches + patched)
        state[name, coll, doc] = (n + 1, full, full_ts, patches, op, ts)
    return state


def _as_states(df):
    return {tuple(r)[:3]: tuple(r)[3:] for r in df.collect()}


def test_documents_current_state(spark, sf001, parsed):
    events = [(name, e["collection"], _doc_id(e["after"], e["filter"]), e["op"], ts, ord_, rs,
               None if e["after"] is None else "tok_" + hashlib.sha256(e["after"].encode()).hexdigest(), e["patch"] is not None)
              for (name, rs, ts, ord_), e in _events(parsed).items()]
    want = _states(e for e in events if e[2] is not None)
    assert want and _as_states(reports.documents_current_state(spark, sf001)) == want


@pytest.mark.parametrize("span_ms", [1, 7, 1000])
def test_current_state_does_not_depend_on_spans(spark, span_ms):
    draw = random.Random(2)
    events = {(draw.choice(["a", None]), "c", draw.choice("xyz"), draw.choice([None, *range(-20, 60)]), draw.choice([None, 1, 2]), draw.choice([None, "r"]))
              for _ in range(300)}
    rows = [(n, c, d, draw.choice(["c", "u", "u", "u", None, "d"] if i % 5 == 0 else ["u", "c", None]), ts, o, rs,
             draw.choice([None, None, f"tok_{i}"]), draw.random() < 0.5) for i, (n, c, d, ts, o, rs) in enumerate(sorted(events, key=str))]
    df = spark.createDataFrame(rows, "name string, collection string, doc_id string, op string, source_ts_ms bigint, ord int, "
                                     "rs string, masked string, patched boolean")
    assert _as_states(reports.current_state(df, span_ms)) == _states(rows)
    assert reports.current_state(df.limit(0)).count() == 0


def test_connector_gaps(spark, sf001, parsed):
    times = defaultdict(set)
    for r in parsed:
        if r["name"] is not None:
            times[r["name"]].add(r["source_ts_ms"])
    want = {}
    for name, ts in times.items():
        ts = sorted(ts)
        gaps = sorted(((b - a, a, b) for a, b in zip(ts, ts[1:])), key=lambda g: (-g[0], g[1]))[:3]
        for rank, (g, a, b) in enumerate(gaps, start=1):
            want[(name, rank)] = (a, b, g)
    got = {(r.name, r.rank): (r.gap_start_ms, r.gap_end_ms, r.gap_ms) for r in reports.connector_gaps(spark, sf001).collect()}
    assert got == want


def test_numbering_splits_a_hot_group(spark):
    # One key holds most rows; numbering must still be complete and gap-free.
    rows = [("hot", i) for i in range(5000)] + [(f"k{i % 37}", i) for i in range(800)]
    df = spark.createDataFrame(rows, "g string, t long")
    out = number_within_groups(df, "g", ["t"], partitions=16).collect()
    seqs = defaultdict(list)
    for r in out:
        seqs[r.g].append((r.t, r.seq))
    for g, pairs in seqs.items():
        pairs.sort()
        assert [s for _, s in pairs] == list(range(1, len(pairs) + 1))
    gaps = neighbour_gaps(df, "g", "t", F.floor(F.col("_v") / 100)).collect()
    keys = {g for g, _ in rows}
    assert len(gaps) == sum(len({t for gg, t in rows if gg == k}) - 1 for k in keys)


def test_schema_fields_shape(spark, sf001):
    rows = descriptors.envelope_schema_fields(spark, sf001).collect()
    assert rows
    for r in rows:
        assert r.depth == r.path.count(".") + 1
        if "[]" in r.path.split("."):
            assert r.path.split(".")[r.path.split(".").index("[]") - 1]
    snap = [r for r in rows if r.path == "source.snapshot"]
    assert snap and snap[0].allowed == ["true", "last", "false", "incremental"] and snap[0].default_value == "false"
    versions = descriptors.schema_descriptor_versions(spark, sf001).collect()
    assert all(v.nodes > 0 and v.lines > 0 for v in versions)


def test_reject_summary_and_unknown_fields(spark, sf001):
    lines = tables.change_lines(spark, sf001).collect()
    c = Counter(brute.reason(r.line) for r in lines)
    got = {r.reason: r.lines for r in reports.reject_reason_summary(spark, sf001).collect()}
    assert got == {k: v for k, v in c.items() if k is not None}
    unknown = Counter()
    for r in lines:
        if brute.reason(r.line) == "unknown_field":
            obj = brute.parse(r.line)
            for k in set(obj) - brute.ENVELOPE:
                unknown[("envelope", k)] += 1
            p = obj.get("payload") if isinstance(obj.get("payload"), dict) else {}
            for k in set(p) - brute.PAYLOAD:
                unknown[("payload", k)] += 1
            s = p.get("source") if isinstance(p.get("source"), dict) else {}
            for k in set(s) - brute.SOURCE:
                unknown[("source", k)] += 1
    got = {(r.level, r.key): r.lines for r in reports.unknown_field_inventory(spark, sf001).collect()}
    assert got == dict(unknown)


def _day(ms):
    return datetime.fromtimestamp(ms / 1000, UTC).date()


def test_operations_per_hour(spark, sf001, parsed):
    want = defaultdict(Counter)
    for e in _events(parsed).values():
        hour = datetime.fromtimestamp(e["source_ts_ms"] // 3_600_000 * 3600, UTC).replace(tzinfo=None)
        want[(e["name"], e["collection"], hour)][e["op"] if e["op"] in ("c", "r", "u", "d") else "other"] += 1
    df = reports.op_mix_per_collection_hour(spark, sf001)
    assert "sha2" not in df._jdf.queryExecution().optimizedPlan().toString()
    rows = df.select("*", F.date_format("hour", "yyyy-MM-dd HH").alias("h")).collect()
    got = {(r.name, r.collection, r.h): (r.events, r.creates, r.reads, r.updates, r.deletes, r.other_ops) for r in rows}
    assert got == {(n, c, f"{h:%Y-%m-%d %H}"): (k.total(), k["c"], k["r"], k["u"], k["d"], k["other"])
                   for (n, c, h), k in want.items()}


def test_lag_and_late_rows(spark, sf001, parsed):
    modified = {r.path: r.ms for r in tables.table(spark, sf001, "source_files").select(
        "path", F.unix_millis("modified_at").alias("ms")).collect()}
    lags, late = defaultdict(list), defaultdict(list)
    for r in parsed:
        lags[(r["name"], _day(r["source_ts_ms"]))].append(r["ts_ms"] - r["source_ts_ms"])
        late[(r["name"], _day(r["source_ts_ms"]))].append(modified[r["path"]] - r["source_ts_ms"])
    got = {(r.name, r.event_day): (r.rows, r.late_rows, r.max_lag_ms) for r in reports.stream_late_rows(spark, sf001).collect()}
    assert got == {k: (len(v), sum(x > 3_600_000 for x in v), max(v)) for k, v in late.items()}
    rows = reports.capture_lag_percentiles(spark, sf001).collect()
    assert {(r.name, r.event_day): r.rows for r in rows} == {k: len(v) for k, v in lags.items()}
    for r in rows:
        ordered = sorted(lags[(r.name, r.event_day)])
        for q, value in ((0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)):
            assert value == ordered[max(math.ceil(q * len(ordered)) - 1, 0)]


def test_document_sizes(spark, sf001, parsed):
    sizes = defaultdict(list)
    for r in parsed:
        if r["after"] is not None:
            sizes[(r["name"], r["collection"])].append(len(r["after"].encode()))
    rows = reports.document_size_profile(spark, sf001).collect()
    assert {(r.name, r.collection): (r.docs, r.min_bytes, r.max_bytes) for r in rows} == {
        k: (len(v), min(v), max(v)) for k, v in sizes.items()}
    for r in rows:
        assert r.mean_bytes == pytest.approx(sum(sizes[(r.name, r.collection)]) / r.docs)


def test_unmasked_fields(spark, sf001, parsed):
    want = {}
    for r in parsed:
        held = [out for field, out in (("filter", "filter"), ("patch", "patch"), ("update_description", "updateDescription"))
                if r[field] is not None]
        if held:
            want[(r["path"], r["line_no"])] = held
    assert {(r.path, r.line_no): r.fields for r in reports.unmasked_content_audit(spark, sf001).collect()} == want


def test_registry(spark, sf001, parsed):
    registry = {r.server_name: r for r in tables.table(spark, sf001, "connectors").collect()}
    want = {}
    for key, n in Counter((r["name"], r["rs"], r["db"], r["collection"]) for r in parsed).items():
        entry = registry.get(key[0])
        want[key] = (n, entry is not None, entry is not None and (entry.replica_set, entry.db) == key[1:3]
                     and key[3] in (entry.collections or []))
    assert {(r.name, r.rs, r.db, r.collection): (r.rows, r.registered, r.consistent)
            for r in reports.connector_registry_check(spark, sf001).collect()} == want


def test_snapshots_and_files(spark, sf001):
    snapshots, files = defaultdict(list), defaultdict(Counter)
    times = defaultdict(list)
    for r in tables.change_lines(spark, sf001).collect():
        reason = brute.reason(r.line)
        files[r.path]["lines"] += 1
        files[r.path]["blank"] += reason == "blank_line"
        files[r.path]["rejected"] += reason is not None
        if reason is None:
            source = brute.parse(r.line)["payload"]["source"]
            event_ms = brute.integer(source.get("ts_ms"))
            times[r.path].append(event_ms)
            marker = {True: "true", False: "false"}.get(source.get("snapshot"), source.get("snapshot"))
            hidden = any(part.startswith((".", "_")) for part in r.path.split("/"))
            if marker in ("true", "last", "incremental") and not hidden:
                snapshots[(source.get("name"), source.get("collection"))].append((marker, event_ms))
    got = {(r.name, r.collection): (r.snapshot_lines, r.incremental_lines, r.last_marker, r.first_ms, r.last_ms)
           for r in reports.snapshot_progress(spark, sf001).collect()}
    assert got == {k: (len(v), sum(m == "incremental" for m, _ in v), any(m == "last" for m, _ in v),
                       min(t for _, t in v), max(t for _, t in v)) for k, v in snapshots.items()}
    for r in reports.source_file_profile(spark, sf001).collect():
        seen, ms = files[r.path], times[r.path]
        assert (r.lines, r.blank_lines, r.rejected_lines, r.accepted_lines) == (
            seen["lines"], seen["blank"], seen["rejected"], seen["lines"] - seen["rejected"])
        assert (r.min_event_ms, r.max_event_ms) == (min(ms, default=None), max(ms, default=None))
