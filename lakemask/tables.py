"""Loading the landing tables by name from a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemask.functions import envelope
from lakemask.functions.documents import is_visible


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def change_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "change_lines")


def validated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change line with its reject reason and parsed variant."""
    return envelope.validate(change_lines(spark, tables_dir))


def accepted_lines(spark: SparkSession, tables_dir: str, visible_only: bool = False) -> DataFrame:
    """Change lines that bind, as typed envelopes (``schema``, ``payload``) plus path and line_no."""
    df = change_lines(spark, tables_dir)
    if visible_only:
        df = df.filter(is_visible(F.col("path")))
    return envelope.accepted(df)


def parsed_visible(spark: SparkSession, tables_dir: str, keep=("path", "line_no")) -> DataFrame:
    """Flat parsed fields of accepted lines of visible files."""
    return envelope.flatten(accepted_lines(spark, tables_dir, visible_only=True), keep=list(keep))
