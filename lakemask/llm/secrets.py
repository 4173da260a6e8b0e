"""Secret scans over an incremental ledger of blobs.

Every version of a text is addressed by its content.  Only pairs of blob and rule version
that were never scanned are scanned; the findings are joined back to all rows (paths,
revisions, copies) that hold the blob.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from lakemask.llm import ledger
from lakemask.llm.text import table

# A BEGIN line, header lines such as "Proc-Type: 4,ENCRYPTED", lines of base64 characters and the END line, which a
# cut-off key lacks.  Line ends may be escaped, as in JSON.  Prose that names the BEGIN line is no key: its words are short.
_MARK = r"[A-Z ]{0,32}PRIVATE KEY(?: BLOCK)?-----"
_GAP = r"(?:\s|\\[nr])*+"
_BASE64 = "[A-Za-z0-9+/=]"
PRIVATE_KEY = (rf"-----BEGIN {_MARK}(?:{_GAP}[A-Za-z][A-Za-z0-9-]*+:(?:(?!\\[nr])[^\r\n])*+)*+(?:{_GAP}{_BASE64}{{16,}}+)++"
               rf"(?:(?:{_GAP}{_BASE64}++){{0,3}}{_GAP}-----END {_MARK}|\s*+(?=-----|\Z))?")

# Kind, pattern, group whose length is tested, least length.  The first three are the base rules.
RULES = (
    ("assign", r"(?ai:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
    ("private_key", PRIVATE_KEY, 0, 0),
    ("web_token", r"\beyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", 0, 0),
    ("service_token", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,}|AIza[A-Za-z0-9_-]{35})", 0, 0),
)
BASE = ("assign", "access", "hex")
SPANS = StructType([StructField("spans", ArrayType(StructType([
    StructField("start", IntegerType()), StructField("end", IntegerType()), StructField("kind", StringType())])))])


def rule_version(rules=RULES) -> str:
    return hashlib.sha256(repr(rules).encode()).hexdigest()[:32]


def scan(text: str, rules=RULES) -> list[tuple[int, int, str]]:
    """Spans (start, end, kind) in code points, by start and then by the order of the rules.

    The matches of a kind are leftmost and do not overlap; those that are too short are dropped.
    """
    found = [(m.start(), k, m.end(), kind) for k, (kind, pattern, group, least) in enumerate(rules)
             for m in re.finditer(pattern, text) if len(m.group(group)) >= least]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def find_secrets(rows: DataFrame, text: str = "text", rules=RULES, folder: str | None = None,
                 out: str = "spans") -> DataFrame:
    """Add ``out``: the array of secret spans (start, end, kind) in each whole text.

    ``rows`` may hold any number of versions of any path; null and empty texts have no spans.
    ``folder`` keeps the ledger between runs, so that a later run scans only new blobs, or all
    of them when ``rules`` change.
    """

    @F.pandas_udf(SPANS)
    def spans(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame({"spans": [[{"start": s, "end": e, "kind": k} for s, e, k in scan(t, rules)]
                                          for t in texts]})

    found = ledger.resolve(rows, text, rule_version(rules),
                           lambda blobs: blobs.select("_blob", spans("_text").alias("_s")).select("_blob", "_s.*"),
                           SPANS, folder, "_scanned")
    return found.withColumn(out, F.col("_scanned.spans")).drop("_scanned")


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Secrets of every document: counts per base kind, a digest of the base spans, and all spans."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_secrets(docs, folder=folder).drop("text")
    of_kind = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return found.select("doc_id", *[F.size(of_kind(k)).cast("bigint").alias(f"n_{k}") for k in BASE],
                        F.sha2(span_list(of_kind(*BASE)), 256).alias("base_sha256"),
                        span_list(F.col("spans")).alias("spans"))


def redact(docs: DataFrame, mark: str = "[secret]", folder: str | None = None) -> DataFrame:
    """Documents with every secret span replaced by ``mark`` and ``n_chars`` counted again.

    Overlapping spans are replaced as one.  Texts without secrets stay as they are.
    """

    def mask(text: str | None, found) -> str | None:
        if text is None:
            return None
        parts, done = [], 0
        for span in found:
            if span["start"] >= done:
                parts += [text[done:span["start"]], mark]
            done = max(done, span["end"])
        return "".join([*parts, text[done:]])

    @F.pandas_udf("string")
    def masked(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([mask(t, s) for t, s in zip(texts, spans)], dtype=object)

    found = find_secrets(docs, folder=folder, out="_spans")
    hit = F.size("_spans") > 0
    # Only texts with a secret are sent to Python.
    mended = found.withColumn("_masked", masked(F.when(hit, F.col("text")), F.when(hit, F.col("_spans"))))
    return mended.select(*[
        F.coalesce("_masked", "text").alias(c) if c == "text"
        else F.when(hit, F.char_length("_masked")).otherwise(F.col(c)).cast(docs.schema[c].dataType).alias(c)
        if c == "n_chars" else F.col(c) for c in docs.columns])
