"""Column expressions about documents, files and hour buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A path is hidden when any of its components starts with '.' or '_' (in-progress
# files, temporary folders), as file readers of the landing folder treat them.
_HIDDEN_COMPONENT = r"(^|/)[._]"

TOKEN_PREFIX = "tok_"
TOKEN_PATTERN = r"^tok_[0-9a-f]{64}\z"


def is_hidden(path: Column) -> Column:
    return path.rlike(_HIDDEN_COMPONENT)


def is_visible(path: Column) -> Column:
    return ~is_hidden(path)


def utf8_bytes(text: Column) -> Column:
    """Length of a string in UTF-8 bytes."""
    return F.octet_length(text)


def token_of(text: Column) -> Column:
    """The deterministic token of a text: 'tok_' + lowercase hex SHA-256 of its UTF-8 bytes."""
    return F.concat(F.lit(TOKEN_PREFIX), F.sha2(text, 256))


def is_masked(text: Column) -> Column:
    return text.rlike(TOKEN_PATTERN)


def _oid(doc: Column) -> Column:
    return F.try_variant_get(F.try_parse_json(doc), "$._id['$oid']", "string")


def document_id(after: Column, filter_: Column) -> Column:
    """The ``$oid`` under ``_id`` of the document, else of the filter; null when neither parses or has one."""
    return F.coalesce(_oid(after), _oid(filter_))


# First and last millisecond of the years 1 to 9999.
FIRST_MS, LAST_MS = -62_135_596_800_000, 253_402_300_799_999


def event_time(ts_ms: Column) -> Column:
    """Time of an event; one outside the years 1 to 9999 counts as the nearest end of that span."""
    return F.timestamp_millis(F.when(ts_ms < FIRST_MS, F.lit(FIRST_MS)).when(ts_ms > LAST_MS, F.lit(LAST_MS)).otherwise(ts_ms))


def bucket_parts(clock: Column) -> list[Column]:
    """Zero-padded ``year``, ``month``, ``day`` and ``hour`` text of a timestamp (session zone)."""
    return [
        F.date_format(clock, "yyyy").alias("year"),
        F.date_format(clock, "MM").alias("month"),
        F.date_format(clock, "dd").alias("day"),
        F.date_format(clock, "HH").alias("hour"),
    ]


def bucket_path(clock: Column) -> Column:
    """'year=YYYY/month=MM/day=DD/hour=HH' of a timestamp."""
    return F.date_format(clock, "'year='yyyy'/month='MM'/day='dd'/hour='HH")


def bucket_of_parts() -> Column:
    return F.concat(F.lit("year="), F.col("year"), F.lit("/month="), F.col("month"),
                    F.lit("/day="), F.col("day"), F.lit("/hour="), F.col("hour"))
