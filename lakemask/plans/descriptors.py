"""Field descriptors carried in envelopes: flattening, variants over time, and drift.

A descriptor is recursive (a field holds ``fields``; an array field holds an ``items``
object, which may hold ``fields`` again), so it travels as a variant.  Distinct
descriptors are few, so Spark finds them first (``to_json`` of a variant sorts keys, so two
descriptors equal as parsed JSON are one row).  Only they are walked, each in one go.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakemask import tables
from lakemask.functions import envelope
from lakemask.session import ship_package

NODE_COLUMNS = ["schema_name", "path", "depth", "type", "logical_name", "optional", "version",
                "default_value", "allowed"]


def _get(v: Column, path: str, typ: str) -> Column:
    return F.try_variant_get(v, path, typ)


def descriptor_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that parse as JSON objects and carry an object in ``schema``, with the descriptor text."""
    v = tables.validated_lines(spark, tables_dir).filter(
        ~F.col("reason").isin(envelope.BLANK_LINE, envelope.MALFORMED_JSON) | F.col("reason").isNull())
    env = F.col(envelope.VARIANT_COL)
    schema = _get(env, "$.schema", "variant")
    is_obj = _get(env, "$.schema", "map<string,variant>").isNotNull()
    # The event time counts only where it reads as an integer (a number or numeric text
    # without a fractional part).
    num = _get(env, "$.payload.source.ts_ms", "string").try_cast("decimal(38,6)")
    ts = F.when(num == F.floor(num), num.try_cast("bigint"))
    return v.filter(is_obj).select(F.to_json(schema).alias("descriptor"), ts.alias("ts_ms"))


def _step(value) -> str | None:
    return value if value is None or isinstance(value, str) else json.dumps(value, separators=(",", ":"))


def _nodes(descriptor: dict) -> Iterator[dict]:
    """Path, depth and own attributes (JSON text, without the nodes below it) of every node.

    Fields without a name add no step to the path.
    """
    waiting = deque([(None, 0, descriptor)])
    while waiting:
        path, depth, above = waiting.popleft()
        below = [(_step(f.get("field")) if isinstance(f, dict) else None, f) for f in _list(above.get("fields"))]
        if depth and above.get("items") is not None:
            below.append(("[]", above["items"]))
        for step, node in below:
            here = ".".join(s for s in (path, step) if s is not None) if depth else step
            own = {k: v for k, v in node.items() if k not in ("fields", "items")} if isinstance(node, dict) else None
            yield {"path": here, "depth": depth + 1, "node": json.dumps(own)}
            if isinstance(node, dict):
                waiting.append((here, depth + 1, node))


def _list(value) -> list:
    return value if isinstance(value, list) else []


def _flat(descriptors: pa.Array) -> pa.Array:
    kind = pa.list_(pa.struct([("path", pa.string()), ("depth", pa.int32()), ("node", pa.string())]))
    return pa.array([list(_nodes(json.loads(d))) for d in descriptors.to_pylist()], kind)


def _name(descriptor: str) -> Column:
    return _get(F.parse_json(descriptor), "$.name", "string")


def flatten_descriptors(descriptors: DataFrame) -> DataFrame:
    """One row per node of each distinct descriptor (column ``descriptor``, JSON text), to any depth."""
    ship_package(descriptors.sparkSession)
    flat = F.arrow_udf(_flat, "array<struct<path: string, depth: int, node: string>>")("descriptor")
    nodes = descriptors.select("descriptor", _name("descriptor").alias("schema_name"), F.inline(flat))
    n = F.col("n")
    allowed = _get(n, "$.parameters.allowed", "string")
    return nodes.withColumn("n", F.parse_json("node")).select(
        "descriptor", "schema_name", "path", "depth",
        _get(n, "$.type", "string").alias("type"), _get(n, "$.name", "string").alias("logical_name"),
        F.coalesce(_get(n, "$.optional", "boolean"), F.lit(False)).alias("optional"),
        F.coalesce(_get(n, "$.version", "int"), F.lit(0)).alias("version"),
        _get(n, "$.default", "string").alias("default_value"),
        F.when(allowed.isNotNull(), F.transform(F.split(allowed, ","), lambda x: F.trim(x))).alias("allowed"))


def _distinct_descriptors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct descriptors with their line counts and sighting range: one row per variant."""
    return descriptor_lines(spark, tables_dir).groupBy("descriptor").agg(
        F.count("*").alias("lines"), F.min("ts_ms").alias("first_seen_ms"), F.max("ts_ms").alias("last_seen_ms"))


def envelope_schema_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every node of every distinct descriptor, distinct over all columns."""
    nodes = flatten_descriptors(_distinct_descriptors(spark, tables_dir).select("descriptor"))
    return nodes.select(*NODE_COLUMNS).distinct()


def _variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct descriptors with their distinct nodes, numbered per schema name by first sighting."""
    seen = _distinct_descriptors(spark, tables_dir)
    nodes = flatten_descriptors(seen.select("descriptor")).groupBy("descriptor").agg(
        F.collect_set(F.struct(*NODE_COLUMNS)).alias("nodes"))
    v = seen.join(nodes, "descriptor", "left").withColumn("schema_name", _name("descriptor")).withColumn(
        "nodes", F.coalesce("nodes", F.array().cast(nodes.schema["nodes"].dataType)))
    w = Window.partitionBy("schema_name").orderBy(F.col("first_seen_ms").asc_nulls_last(), F.size("nodes"), "descriptor")
    return v.withColumn("variant", F.row_number().over(w)).withColumn("next_nodes", F.lead("nodes").over(w))


def schema_descriptor_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct descriptors per schema name, numbered by first sighting."""
    return _variants(spark, tables_dir).select(
        "schema_name", "variant", F.size("nodes").alias("nodes"), "lines", "first_seen_ms", "last_seen_ms")


def schema_field_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields added, removed or changed between successive descriptor variants of a schema."""
    pairs = _variants(spark, tables_dir).where(F.col("next_nodes").isNotNull())

    def side(nodes: str, old: bool) -> Column:
        return F.transform(nodes, lambda n: F.struct(F.lit(old).alias("old"), n.alias("n")))

    sides = F.explode(F.concat(side("nodes", True), side("next_nodes", False)))
    rows = pairs.select("schema_name", F.col("variant").alias("from_variant"), sides.alias("s")).select(
        "schema_name", "from_variant", "s.old", "s.n.path", F.to_json("s.n").alias("node"))
    found = rows.groupBy("schema_name", "from_variant", "path").agg(
        F.sort_array(F.collect_set(F.when(F.col("old"), F.col("node")))).alias("a"),
        F.sort_array(F.collect_set(F.when(~F.col("old"), F.col("node")))).alias("b"))
    change = (F.when(F.size("a") == 0, "added").when(F.size("b") == 0, "removed").when(F.col("a") != F.col("b"), "changed"))
    return found.withColumn("change", change).filter(F.col("change").isNotNull()).select(
        "schema_name", "from_variant", (F.col("from_variant") + 1).alias("to_variant"), "path", "change")
