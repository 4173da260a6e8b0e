"""Envelope validation, binding and serialization against a brute-force statement of the rules."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from lakemask.functions import envelope
from lakemask.plans import envelopes
from tests import brute


def _lines(spark, rows):
    return spark.createDataFrame([(f"f{i}.json", i + 1, r) for i, r in enumerate(rows)],
                                 "path string, line_no bigint, line string")


GOOD = ('{"schema":null,"payload":{"patch":null,"filter":null,"op":"c","updateDescription":null,'
        '"after":"{\\"_id\\":{\\"$oid\\":\\"a1\\"}}","source":{"ord":1,"rs":"rs0","h":null,'
        '"txnNumber":null,"stxnid":null,"collection":"c","version":"1","lsid":null,"sequence":null,'
        '"connector":"mongodb","name":"srv","tord":null,"ts_ms":1772323258567,"snapshot":"true",'
        '"db":"d"},"ts_ms":1772323258583,"transaction":null}}')


def _variant(change):
    obj = json.loads(GOOD)
    change(obj)
    return json.dumps(obj)


ODD_ROWS = [
    GOOD,
    "﻿" + GOOD,
    GOOD + "\r",
    GOOD + " trailing text",
    "",
    "   \t",
    GOOD[: len(GOOD) // 2],
    GOOD.replace('"', "'"),
    GOOD.replace('"op":"c"', '"op":"c","op":"u"'),
    "2026-03-01 00:00:00 INFO connector started",
    "[1,2]",
    _variant(lambda o: o["payload"].update(before=None)),
    _variant(lambda o: o.update(key="k")),
    _variant(lambda o: o["payload"]["source"].update(wallTime=5)),
    _variant(lambda o: o.update(payload=None)),
    _variant(lambda o: o.pop("payload")),
    _variant(lambda o: o["payload"].update(source=None)),
    _variant(lambda o: o["payload"]["source"].update(snapshot="maybe")),
    _variant(lambda o: o["payload"]["source"].update(snapshot="TRUE")),
    _variant(lambda o: o["payload"]["source"].update(snapshot="1")),
    _variant(lambda o: o["payload"]["source"].update(snapshot="last")),
    _variant(lambda o: o["payload"]["source"].update(snapshot="incremental")),
    _variant(lambda o: o["payload"]["source"].update(snapshot=False)),
    _variant(lambda o: o["payload"].update(after={"_id": 1})),
    _variant(lambda o: o["payload"].update(transaction={"id": "t", "total_order": 2})),
    _variant(lambda o: o["payload"].update(ts_ms="1772323258583")),
    _variant(lambda o: o["payload"].update(ts_ms=1772323258583.7)),
    _variant(lambda o: o["payload"]["source"].pop("ord")),
    _variant(lambda o: o["payload"]["source"].update(ord=2**31)),
    _variant(lambda o: o["payload"]["source"].update(ord="x")),
    _variant(lambda o: o["payload"]["source"].update(h=123456789012345678901)),
    _variant(lambda o: o["payload"]["source"].update(rs=["a"])),
    _variant(lambda o: o["payload"].update(op=5)),
    _variant(lambda o: o["payload"].update(after="not json {")),
    _variant(lambda o: o["payload"].update(after="")),
    _variant(lambda o: o.update(schema={"type": "struct", "fields": [], "name": "n"})),
    '{"schema":null,"payload":{"source":{"name":"x"}}} ',
    GOOD.replace('"op":"c"', '"op":"\\u00e9t\\u00e9 "'),
]


def test_reasons_match_rules_on_odd_rows(spark):
    got = {r.line_no: r.reason for r in envelope.validate(_lines(spark, ODD_ROWS)).collect()}
    want = {i + 1: brute.reason(r) for i, r in enumerate(ODD_ROWS)}
    assert got == want
    # A few rules stated outright as well.
    assert want[1] is None and want[2] is None and want[3] is None and want[4] is None
    assert want[5] == "blank_line" and want[7] == "malformed_json" and want[8] == "malformed_json"
    assert want[9] == "malformed_json" and want[12] == "unknown_field" and want[15] == "missing_payload"
    assert want[17] == "missing_source" and want[18] == "bad_type" and want[21] is None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reasons_match_rules_on_tables(spark, data_root, folder):
    path = os.path.join(data_root, folder, "change_lines.parquet")
    df = envelope.validate(spark.read.parquet(path)).select("line", "reason")
    mismatches = [(r.reason, brute.reason(r.line), r.line[:200]) for r in df.toLocalIterator()
                  if r.reason != brute.reason(r.line)]
    assert mismatches == []


def test_keys_are_listed_without_copying_values(spark):
    keys = envelope._keys(F.col("v"), "$")
    line = '{"a": 1, "b": [1, "x", {}], "c": {"d": 2}, "e": null, "f": "true"}'
    parsed = spark.createDataFrame([(line,)], "line string").select(F.try_parse_json("line").alias("v"))
    assert sorted(parsed.select(keys).first()[0]) == ["a", "b", "c", "e", "f"]
    assert "variant>" not in str(keys)


def test_fields_of_an_object_are_read_together(spark):
    shown = spark.conf.get("spark.sql.debug.maxToStringFields")
    spark.conf.set("spark.sql.debug.maxToStringFields", "1000")
    try:
        plan = envelope.accepted(_lines(spark, [GOOD]))._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.set("spark.sql.debug.maxToStringFields", shown)
    assert 0 < plan.count("variant_get(") < 60  # one for each field and each check would be twice as many


def test_whole_numbers_beyond_their_type_are_rejected(spark):
    rows = [_variant(lambda o: o["payload"]["source"].update(ord=n)) for n in (2**31 - 1, 2**31, -2**31, -2**31 - 1, 10**17)]
    rows += [_variant(lambda o: o["payload"].update(ts_ms=n)) for n in (2**63 - 1, 2**63, 10**17)]
    got = {r.line_no: r.reason for r in envelope.validate(_lines(spark, rows)).collect()}
    assert [got[i + 1] for i in range(8)] == [None, "bad_type", None, "bad_type", "bad_type", None, "bad_type", None]


def test_binding_coercions(spark):
    flat = {r.line_no: r for r in envelope.flatten(envelope.accepted(_lines(spark, ODD_ROWS))).collect()}
    assert flat[1].snapshot is True and flat[1].ord == 1 and flat[1].source_ts_ms == 1772323258567
    assert flat[21].snapshot is True and flat[23].snapshot is False
    assert flat[26].ts_ms == 1772323258583 and flat[27].ts_ms == 1772323258583
    assert flat[28].ord == 0
    assert flat[31].h == "123456789012345678901"
    assert flat[33].op == "5"
    assert flat[34].after == "not json {" and flat[35].after == ""
    assert json.loads(flat[25].transaction) == {"id": "t", "total_order": 2}
    assert flat[1].transaction is None and flat[1].update_description is None and flat[1].schema_json is None
    assert json.loads(flat[36].schema_json) == {"type": "struct", "fields": [], "name": "n"}
    assert flat[38].op == "été "
    assert flat[37].ord == 0 and flat[37].ts_ms == 0 and flat[37].snapshot is None and flat[37].after is None


def test_binding_matches_rules_on_table(spark, sf001):
    df = spark.read.parquet(os.path.join(sf001, "change_lines.parquet"))
    flat = envelope.flatten(envelope.accepted(df), keep=["path", "line_no", "line"])
    for r in flat.toLocalIterator():
        obj = brute.parse(r.line)
        p, s = obj["payload"], obj["payload"]["source"]
        assert r.after == (p.get("after") if not isinstance(p.get("after"), (int, float, bool)) else r.after)
        assert r.ord == brute.integer(s.get("ord"))
        assert r.ts_ms == brute.integer(p.get("ts_ms"))
        assert r.source_ts_ms == brute.integer(s.get("ts_ms"))
        assert r.snapshot == brute.snapshot(s.get("snapshot"))
        assert r.name == s.get("name") and r.collection == s.get("collection") and r.op == p.get("op")
        ud = p.get("updateDescription")
        assert (json.loads(r.update_description) if r.update_description else None) == ud
        sc = obj.get("schema")
        assert (json.loads(r.schema_json) if r.schema_json else None) == sc


def test_serialize_round_trip(spark):
    acc = envelope.accepted(_lines(spark, ODD_ROWS))
    ser = acc.select("path", "line_no", envelope.serialize(acc).alias("line"))
    for r in ser.collect():
        obj = json.loads(r.line)
        assert set(obj) == {"schema", "payload"} and "\n" not in r.line
        assert set(obj["payload"]) == brute.PAYLOAD and set(obj["payload"]["source"]) == brute.SOURCE
    again = envelope.flatten(envelope.accepted(ser)).orderBy("line_no").collect()
    first = envelope.flatten(acc).orderBy("line_no").collect()
    norm = lambda rows: [(r.asDict() | {"update_description": r.update_description and json.loads(r.update_description),
                                         "transaction": r.transaction and json.loads(r.transaction),
                                         "schema_json": r.schema_json and json.loads(r.schema_json)}) for r in rows]
    assert norm(again) == norm(first)


def test_document_extract_and_replace(spark, sf001):
    ext = envelopes.document_extract(spark, sf001)
    bad = ext.filter((F.col("send") != F.col("body").isNotNull())
                     | (F.col("body_bytes") != F.octet_length("body"))).count()
    assert bad == 0
    rep = envelopes.document_replace(spark, sf001)
    parsed = envelopes.envelope_parse(spark, sf001).alias("p")
    j = rep.alias("r").join(parsed, ["path", "line_no"])
    wrong = j.filter(~F.expr("r.after <=> if(p.after is null, null, concat('tok_', sha2(p.after, 256)))")
                     | ~F.expr("r.patch <=> p.patch and r.filter <=> p.filter and r.op <=> p.op"))
    assert wrong.count() == 0
    assert rep.count() == parsed.count()


def test_fractions_are_cut_and_far_times_have_a_bucket(spark):
    from lakemask.functions.documents import bucket_path, event_time

    payload = {"op": "c", "after": None, "source": {"ord": "5.9999999", "ts_ms": 2**63 - 1}, "ts_ms": "1e3"}
    df = spark.createDataFrame([(json.dumps({"schema": None, "payload": payload}),)], "line string")
    row = envelope.accepted(df).select(
        "payload.source.ord", "payload.ts_ms",
        bucket_path(event_time(F.col("payload.source.ts_ms"))).alias("bucket")).collect()
    assert [tuple(r) for r in row] == [(5, 1000, "year=9999/month=12/day=31/hour=23")]
