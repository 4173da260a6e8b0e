"""Change envelopes: validation, binding to the typed envelope, and serialization.

A raw line is parsed once into a ``VARIANT`` with ``try_parse_json``.  Spark's variant
parser already has the acceptance rules the job needs: it rejects single-quoted JSON,
keys repeated within one object (at any depth) and ``NaN``, and ignores text after the
first complete value.  Every later check and every typed field is a cheap navigation
of that binary value, so the whole stage stays inside whole-stage code generation and
the line is never parsed twice.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Keys the envelope type knows, per level.  Keys are compared case-sensitively.
ENVELOPE_KEYS = ("schema", "payload")
PAYLOAD_KEYS = ("patch", "filter", "op", "updateDescription", "after", "source", "ts_ms", "transaction")
SOURCE_KEYS = (
    "ord", "rs", "h", "txnNumber", "stxnid", "collection", "version", "lsid",
    "sequence", "connector", "name", "tord", "ts_ms", "snapshot", "db",
)
# Fields bound as text; an object or array in one of them cannot be bound.
PAYLOAD_TEXT_FIELDS = ("patch", "filter", "op", "after")
SOURCE_TEXT_FIELDS = (
    "rs", "h", "txnNumber", "stxnid", "collection", "version", "lsid",
    "sequence", "connector", "name", "tord", "db",
)
# Snapshot markers: the descriptor's enum allows true, last, false and incremental.
SNAPSHOT_TRUE = ("true", "last", "incremental")
SNAPSHOT_FALSE = ("false",)

# Reject reasons, in the order they are tested.
BLANK_LINE = "blank_line"
MALFORMED_JSON = "malformed_json"
UNKNOWN_FIELD = "unknown_field"
MISSING_PAYLOAD = "missing_payload"
MISSING_SOURCE = "missing_source"
BAD_TYPE = "bad_type"
REASONS = (BLANK_LINE, MALFORMED_JSON, UNKNOWN_FIELD, MISSING_PAYLOAD, MISSING_SOURCE, BAD_TYPE)

_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1
_LONG_MIN, _LONG_MAX = -(2**63), 2**63 - 1
_NUM = "decimal(38,6)"
# Whole numbers that are sure to fit, so that they need no decimal.
_SHORT = {"int": r"^-?[0-9]{1,9}\z", "bigint": r"^-?[0-9]{1,18}\z"}

VARIANT_COL = "_envelope"
# The same line with the numbers of text fields in quotes, where a variant would change their text
# (fractions, exponents, very long integers, minus zero); null for nearly all lines.
EXACT_COL = "_exact"
_KEY = r'("(?:' + "|".join(dict.fromkeys(PAYLOAD_TEXT_FIELDS + SOURCE_TEXT_FIELDS)) + r')"\s*:\s*)'
_CHANGED = r"(?:-0\s*[,}]|-?\d{19}|-?\d+[.eE])"
_CHANGED_NUMBER = _KEY + _CHANGED
_ANY_CHANGED = r":\s*" + _CHANGED  # found much faster, and missing in most lines
_NUMBER = _KEY + r"(-?\d[\d.eE+-]*)"


def _vget(v: Column, path: str, typ: str) -> Column:
    return F.try_variant_get(v, path, typ)


# Casting to a one-field struct succeeds exactly for JSON objects and copies nothing
# of the object; extracting a sub-variant would copy the value and its key dictionary.
_PROBE = "struct<__probe:boolean>"


def _is_object(v: Column, path: str) -> Column:
    return _vget(v, path, _PROBE).isNotNull()


def _is_container(v: Column, path: str) -> Column:
    """The value at ``path`` is a JSON object or array (cheap for scalars)."""
    return _is_object(v, path) | _vget(v, path, "array<variant>").isNotNull()


def _text_or_json(v: Column, path: str) -> Column:
    """A scalar as text (objects and arrays as JSON text); null when absent or JSON null."""
    return _vget(v, path, "string")


def _present(v: Column, path: str) -> Column:
    """The key exists and is not JSON null."""
    return F.when(_is_object(v, path), F.lit(True)).otherwise(_text_or_json(v, path).isNotNull())


def _whole(text: Column) -> Column:
    """Numeric text as a decimal without its fraction; null when it is not numeric."""
    plain = F.when(text.contains("."), F.regexp_replace(text, r"^(\s*[+-]?\d+)\.\d*(\s*)$", "$1$2")).otherwise(text)
    return plain.try_cast(_NUM)


def clean_line(line: Column) -> Column:
    """Drop one leading UTF-8 byte-order mark and one trailing carriage return."""
    no_bom = F.when(line.startswith("\ufeff"), line.substr(F.lit(2), F.length(line))).otherwise(line)
    return F.when(no_bom.endswith("\r"), no_bom.substr(F.lit(1), F.length(no_bom) - 1)).otherwise(no_bom)


def _keys(v: Column, path: str) -> Column:
    # Only the keys are wanted: as variants the values would all be copied, as arrays most are null at once.
    return F.map_keys(_vget(v, path, "map<string,array<boolean>>"))


def _extra(keys: Column, allowed: tuple[str, ...]) -> Column:
    return F.array_except(F.coalesce(keys, F.array().cast("array<string>")), F.array(*[F.lit(k) for k in allowed]))


def unknown_keys(v: Column) -> Column:
    """Array of ``struct(level, key)`` for every key outside the envelope type."""
    def level(name: str, path: str, allowed: tuple[str, ...]) -> Column:
        return F.transform(_extra(_keys(v, path), allowed),
                           lambda k: F.struct(F.lit(name).alias("level"), k.alias("key")))

    return F.concat(
        level("envelope", "$", ENVELOPE_KEYS),
        level("payload", "$.payload", PAYLOAD_KEYS),
        level("source", "$.payload.source", SOURCE_KEYS),
    )


_TOP_KEYS, _PAYLOAD_KEYS, _SOURCE_KEYS, _OBJECTS = "_top_keys", "_payload_keys", "_source_keys", "_payload_objects"
# All fields that are bound as text or numbers, read as text in one pass over their object.
PAYLOAD_COL, SOURCE_COL = "_payload_texts", "_source_texts"
_PAYLOAD_FIELDS = (*PAYLOAD_TEXT_FIELDS, "ts_ms")
_SOURCE_FIELDS = (*SOURCE_TEXT_FIELDS, "ord", "ts_ms", "snapshot")


def _fields(v: Column, path: str, names: tuple[str, ...], typ: str = "string") -> Column:
    """The fields ``names`` of the object at ``path``; each is null where it has another type."""
    return _vget(v, path, "struct<" + ",".join(f"{name}:{typ}" for name in names) + ">")


def _bad_type(v: Column) -> Column:
    payload, source = F.col(PAYLOAD_COL), F.col(SOURCE_COL)
    # Arrays and objects read as text begin with a bracket, but so may text; then each field is looked at.
    brackets = F.concat_ws("\n", *[source[f] for f in SOURCE_TEXT_FIELDS]).rlike(r"(?m)^[\[{]")
    containers = functools.reduce(Column.__or__, [_is_container(v, f"$.payload.source.{f}") for f in SOURCE_TEXT_FIELDS])
    arrays = functools.reduce(Column.__or__, [_vget(v, f"$.payload.{f}", "array<variant>").isNotNull() for f in PAYLOAD_TEXT_FIELDS])
    checks = [payload.isNull(), source.isNull(), F.coalesce(*[F.col(_OBJECTS)[f] for f in PAYLOAD_TEXT_FIELDS]).isNotNull(),
              F.when(F.concat_ws("\n", *[payload[f].substr(1, 1) for f in PAYLOAD_TEXT_FIELDS]).contains("["), arrays),
              F.when(brackets, containers)]
    # A marker given as an object or array has JSON text, which is never an allowed marker.
    snap = source["snapshot"]
    checks.append(snap.isNotNull() & ~snap.isin(*SNAPSHOT_TRUE, *SNAPSHOT_FALSE))
    for text, typ, lo, hi in ((source["ord"], "int", _INT_MIN, _INT_MAX), (payload["ts_ms"], "bigint", _LONG_MIN, _LONG_MAX),
                              (source["ts_ms"], "bigint", _LONG_MIN, _LONG_MAX)):
        n = _whole(text).cast("decimal(38,0)")
        outside = n.isNull() | (n < F.lit(lo).cast("decimal(38,0)")) | (n > F.lit(hi).cast("decimal(38,0)"))
        checks.append(text.isNotNull() & ~text.rlike(_SHORT[typ]) & outside)
    return functools.reduce(Column.__or__, [F.coalesce(c, F.lit(False)) for c in checks])


def _reason(line: Column, v: Column) -> Column:
    """The first reason the line cannot be bound to the envelope type, or null."""
    unknown = functools.reduce(Column.__or__, [
        F.size(_extra(F.col(keys), allowed)) > 0
        for keys, allowed in ((_TOP_KEYS, ENVELOPE_KEYS), (_PAYLOAD_KEYS, PAYLOAD_KEYS), (_SOURCE_KEYS, SOURCE_KEYS))])
    return (
        F.when(line.rlike(r"^\s*$"), F.lit(BLANK_LINE))
        .when(F.col(_TOP_KEYS).isNull(), F.lit(MALFORMED_JSON))
        .when(unknown, F.lit(UNKNOWN_FIELD))
        .when(F.col(PAYLOAD_COL).isNull() & ~_present(v, "$.payload"), F.lit(MISSING_PAYLOAD))
        .when(F.col(SOURCE_COL).isNull() & ~_present(v, "$.payload.source"), F.lit(MISSING_SOURCE))
        .when(_bad_type(v), F.lit(BAD_TYPE))
    )


def validate(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``reason`` (null for lines that bind), the parsed variant ``_envelope`` and what ``bind`` needs.

    No row is dropped: callers split on ``reason`` and either quarantine or fail.
    """
    cleaned = clean_line(F.col(line_col))
    # The parse, the key lists and the fields are produced by one-element generators: filters on
    # ``reason`` are never pushed below a generator's output, whereas pushing them below
    # a plain projection would inline the parse into every reference to the variant
    # (dozens per line).  Each line is parsed once and each object is gone through few times.
    v = F.col(VARIANT_COL)
    exact = F.when(cleaned.rlike(_ANY_CHANGED) & cleaned.rlike(_CHANGED_NUMBER),
                   F.try_parse_json(F.regexp_replace(cleaned, _NUMBER, '$1"$2"')))
    parsed = df.select("*", F.inline(F.array(F.struct(F.try_parse_json(cleaned).alias(VARIANT_COL), exact.alias(EXACT_COL)))))
    texts = F.coalesce(F.col(EXACT_COL), v)
    read = parsed.select("*", F.inline(F.array(F.struct(
        _keys(v, "$").alias(_TOP_KEYS), _keys(v, "$.payload").alias(_PAYLOAD_KEYS),
        _keys(v, "$.payload.source").alias(_SOURCE_KEYS),
        _fields(v, "$.payload", PAYLOAD_TEXT_FIELDS, _PROBE).alias(_OBJECTS),
        _fields(texts, "$.payload", _PAYLOAD_FIELDS).alias(PAYLOAD_COL),
        _fields(texts, "$.payload.source", _SOURCE_FIELDS).alias(SOURCE_COL)))))
    return read.withColumn("reason", _reason(cleaned, v)).drop(_TOP_KEYS, _PAYLOAD_KEYS, _SOURCE_KEYS, _OBJECTS, EXACT_COL)


def _json_or_null(v: Column, path: str) -> Column:
    sub = _vget(v, path, "variant")
    return F.when(sub.isNotNull() & ~F.is_variant_null(sub), F.to_json(sub))


def _variant_or_null(v: Column, path: str) -> Column:
    sub = _vget(v, path, "variant")
    return F.when(sub.isNotNull() & ~F.is_variant_null(sub), sub)


def _integer(text: Column, typ: str) -> Column:
    number = F.when(text.rlike(_SHORT[typ]), text.try_cast(typ)).otherwise(_whole(text).try_cast(typ))
    return F.coalesce(number, F.lit(0).cast(typ))


def integer(v: Column, path: str, typ: str) -> Column:
    """Integers: absent or null give 0, numeric text is accepted, fractions cut toward zero."""
    return _integer(_vget(v, path, "string"), typ)


def _snapshot(marker: Column) -> Column:
    return (F.when(marker.isin(*SNAPSHOT_TRUE), F.lit(True))
             .when(marker.isin(*SNAPSHOT_FALSE), F.lit(False)))


SOURCE_STRUCT = T.StructType([
    T.StructField("ord", T.IntegerType()), T.StructField("rs", T.StringType()),
    T.StructField("h", T.StringType()), T.StructField("txnNumber", T.StringType()),
    T.StructField("stxnid", T.StringType()), T.StructField("collection", T.StringType()),
    T.StructField("version", T.StringType()), T.StructField("lsid", T.StringType()),
    T.StructField("sequence", T.StringType()), T.StructField("connector", T.StringType()),
    T.StructField("name", T.StringType()), T.StructField("tord", T.StringType()),
    T.StructField("ts_ms", T.LongType()), T.StructField("snapshot", T.BooleanType()),
    T.StructField("db", T.StringType()),
])
PAYLOAD_STRUCT = T.StructType([
    T.StructField("patch", T.StringType()), T.StructField("filter", T.StringType()),
    T.StructField("op", T.StringType()), T.StructField("updateDescription", T.VariantType()),
    T.StructField("after", T.StringType()), T.StructField("source", SOURCE_STRUCT),
    T.StructField("ts_ms", T.LongType()), T.StructField("transaction", T.VariantType()),
])


def source_struct() -> Column:
    source = F.col(SOURCE_COL)
    bound = {"ord": _integer(source["ord"], "int"), "ts_ms": _integer(source["ts_ms"], "bigint"),
             "snapshot": _snapshot(source["snapshot"])}
    return F.struct(*[bound.get(f.name, source[f.name]).alias(f.name) for f in SOURCE_STRUCT.fields])


def payload_struct(v: Column) -> Column:
    p, payload = "$.payload", F.col(PAYLOAD_COL)
    return F.struct(
        payload["patch"].alias("patch"),
        payload["filter"].alias("filter"),
        payload["op"].alias("op"),
        _variant_or_null(v, f"{p}.updateDescription").alias("updateDescription"),
        payload["after"].alias("after"),
        source_struct().alias("source"),
        _integer(payload["ts_ms"], "bigint").alias("ts_ms"),
        _variant_or_null(v, f"{p}.transaction").alias("transaction"),
    )


def bind(df: DataFrame) -> DataFrame:
    """Replace the parsed variant by the typed envelope columns ``schema`` and ``payload``.

    Applies the coercions of the envelope type: integers from numbers or numeric text,
    truncated toward zero, 0 when absent; snapshot markers to booleans; numbers in text
    fields to their text; JSON null in variant fields to SQL null.
    """
    v = F.col(VARIANT_COL)
    return (df.withColumn("schema", _variant_or_null(v, "$.schema"))
              .withColumn("payload", payload_struct(v))
              .drop(VARIANT_COL, PAYLOAD_COL, SOURCE_COL))


PARSED_COLUMNS = (
    "op", "after", "patch", "filter", "update_description", "transaction", "ts_ms", "ord",
    "rs", "h", "txn_number", "stxnid", "collection", "version", "lsid", "sequence",
    "connector", "name", "tord", "source_ts_ms", "snapshot", "db", "schema_json",
)


def flatten(df: DataFrame, keep: list[str] | tuple[str, ...] = ("path", "line_no")) -> DataFrame:
    """Flat, comparable columns of a bound envelope (variants as compact JSON text)."""
    p, s = F.col("payload"), F.col("payload.source")
    return df.select(
        *keep,
        p["op"].alias("op"), p["after"].alias("after"), p["patch"].alias("patch"),
        p["filter"].alias("filter"),
        F.to_json(p["updateDescription"]).alias("update_description"),
        F.to_json(p["transaction"]).alias("transaction"),
        p["ts_ms"].alias("ts_ms"), s["ord"].alias("ord"), s["rs"].alias("rs"), s["h"].alias("h"),
        s["txnNumber"].alias("txn_number"), s["stxnid"].alias("stxnid"),
        s["collection"].alias("collection"), s["version"].alias("version"),
        s["lsid"].alias("lsid"), s["sequence"].alias("sequence"),
        s["connector"].alias("connector"), s["name"].alias("name"), s["tord"].alias("tord"),
        s["ts_ms"].alias("source_ts_ms"), s["snapshot"].alias("snapshot"), s["db"].alias("db"),
        F.to_json(F.col("schema")).alias("schema_json"),
    )


def accepted(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Validate and bind, keeping only lines that bind (drops ``reason``)."""
    return bind(validate(df, line_col).filter(F.col("reason").isNull()).drop("reason"))


def serialize(df: DataFrame) -> Column:
    """One line of compact JSON per envelope, with every null field written out."""
    return F.to_json(F.struct(F.col("schema"), F.col("payload")), {"ignoreNullFields": "false"})
