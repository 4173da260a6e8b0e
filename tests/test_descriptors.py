"""Field descriptors and the text of JSON numbers, on envelopes made up for the tests."""

from __future__ import annotations

import json

import pytest

from lakemask.functions import envelope
from lakemask.plans import descriptors


def _line(schema, ts: int = 1) -> str:
    return json.dumps({"schema": schema, "payload": {"source": {"ts_ms": ts}}})


def _nested(depth: int) -> dict:
    node = {"field": f"f{depth}", "type": "string"}
    for i in range(depth - 1, 0, -1):
        node = {"field": f"f{i}", "type": "struct", "fields": [node]}
    return {"name": "deep", "fields": [node]}


@pytest.fixture(scope="module")
def tables_dir(spark, tmp_path_factory):
    first = {"name": "x", "fields": [{"field": "a", "type": "int32"}, {"field": "b", "type": "array", "items": {
        "type": "struct", "fields": [{"field": "c", "parameters": {"allowed": "u, v"}, "default": "u", "version": 2}]}}]}
    second = {"fields": [{"field": "a", "type": "int64"}, {"field": "d", "optional": True}], "name": "x"}
    schemas = [({"name": "x"}, 5), (first, 7), (first, 3), (second, 9), (_nested(20), 1), (None, 1), ({"fields": [{}, None]}, 1)]
    folder = str(tmp_path_factory.mktemp("descriptors"))
    rows = [("a.json", i, _line(s, ts)) for i, (s, ts) in enumerate(schemas)]
    spark.createDataFrame(rows, "path string, line_no bigint, line string").write.parquet(f"{folder}/change_lines.parquet")
    return folder


def test_nodes_at_any_depth(spark, tables_dir):
    found = {(r.schema_name, r.path): r for r in descriptors.envelope_schema_fields(spark, tables_dir).collect()}
    deepest = found["deep", ".".join(f"f{i}" for i in range(1, 21))]
    assert deepest.depth == 20 and deepest.type == "string" and not deepest.optional and deepest.version == 0
    c = found["x", "b.[].c"]
    assert (c.depth, c.allowed, c.default_value, c.version) == (3, ["u", "v"], "u", 2)
    assert len(found) == 20 + 5 + 1


def test_variants_keep_their_name_without_fields(spark, tables_dir):
    rows = descriptors.schema_descriptor_versions(spark, tables_dir).where("schema_name = 'x'").orderBy("variant").collect()
    assert [tuple(r)[1:] for r in rows] == [(1, 4, 2, 3, 7), (2, 0, 1, 5, 5), (3, 2, 1, 9, 9)]


def test_drift_between_successive_variants(spark, tables_dir):
    rows = descriptors.schema_field_drift(spark, tables_dir).collect()
    assert sorted(map(tuple, rows)) == sorted(
        [("x", 1, 2, path, "removed") for path in ("a", "b", "b.[]", "b.[].c")] + [("x", 2, 3, path, "added") for path in "ad"])


@pytest.mark.parametrize("number", ["1.50", "1e3", "1000.0", "-0", "-0.0", "9" * 50, "12", "1234567890123456789"])
def test_numbers_in_text_fields_keep_their_text(spark, number):
    inside = json.dumps({"h": 1})
    line = f'{{"schema": {{"version": 1.50}}, "payload": {{"filter" : {number}, "after": {json.dumps(inside)}, "source": {{"h":{number},"tord":{number}}}}}}}'
    row = envelope.flatten(envelope.accepted(spark.createDataFrame([(line,)], "line string")), keep=[]).first()
    assert (row["filter"], row.h, row.tord, row.after, row.schema_json) == (number, number, number, inside, '{"version":1.5}')
