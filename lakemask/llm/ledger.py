"""A ledger of results by content: work on each distinct text happens once per version.

The ledger is a folder of Parquet files under ``version=<digest>/run=<id>/``.  A row holds
the SHA-256 of a text and what was computed from it.  A run joins the digests of its rows
with the ledger, computes only distinct texts that it lacks, appends them, and joins the
results back to every row.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from lakemask.session import shared_dir

SETTING = "spark.lakemask.ledger"  # names the folder that keeps ledgers between runs


def _exists(df: DataFrame, path: str) -> bool:
    context = df.sparkSession.sparkContext
    folder = context._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(context._jsc.hadoopConfiguration()).exists(folder)


def resolve(rows: DataFrame, text: str, version: str, compute: Callable[[DataFrame], DataFrame],
            schema: StructType, folder: str | None = None, out: str = "found") -> DataFrame:
    """Add struct ``out`` (fields of ``schema``) computed from column ``text`` of ``rows``.

    ``compute`` takes distinct texts as (_blob, _text) and returns (_blob, fields of
    ``schema``).  A null text counts as empty.  ``version`` names whatever else the results
    depend on, such as rules or a vocabulary; another version starts its own ledger.
    Without ``folder`` the ledger lies in the folder that the session's setting ``SETTING`` names, or
    is a new one in the shared checkpoint folder.

    Every run writes a folder of its own, which appears once it is complete.  Two runs at the
    same time may both add a text; such repeated rows are equal and are read as one.
    """
    spark = rows.sparkSession
    folder = folder or spark.conf.get(SETTING, None) or shared_dir(spark, "ledger")
    ledger = f"{folder}/version={version}"
    stored = StructType([StructField("_blob", BinaryType()), *schema])
    content = F.coalesce(F.col(text), F.lit(""))
    keyed = rows.withColumn("_blob", F.unhex(F.sha2(content, 256)))

    texts = keyed.select("_blob", content.alias("_text"))
    if _exists(rows, ledger):
        known = spark.read.schema(stored).parquet(f"{ledger}/run=*")
        texts = texts.join(known.select("_blob").distinct(), "_blob", "left_anti")
    compute(texts.dropDuplicates(["_blob"])).write.parquet(f"{ledger}/run={uuid.uuid4().hex}")

    results = (spark.read.schema(stored).parquet(f"{ledger}/run=*").dropDuplicates(["_blob"])
               .select("_blob", F.struct(*schema.fieldNames()).alias(out)))
    return keyed.join(results, "_blob", "left").drop("_blob")
