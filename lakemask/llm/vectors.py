"""Vectors in Arrow batches, and sums of arrays over all rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """Whether a vector is given and holds neither nulls nor values that are not finite."""
    return F.coalesce(F.forall(vector, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) != float("inf")), F.lit(False))),
                      F.lit(False))


def matrix(column: pa.Array) -> np.ndarray:
    """The arrays of a column, all of one length and without nulls, as rows."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1) if len(column) else values.reshape(0, 0)


def summed(rows: DataFrame, work: Callable[[pa.RecordBatch], np.ndarray], shape: tuple[int, ...], kind: str) -> np.ndarray:
    """The sum over all rows of the arrays that ``work`` gives for their batches.

    ``kind`` is ``bigint`` or ``double``.  Each task sends one array, and Spark adds them place by
    place, so no more than one array reaches the driver.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = work(batch)
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "part"])

    total = np.zeros(int(np.prod(shape)), np.int64 if kind == "bigint" else float)
    sums = rows.mapInArrow(add, f"place bigint, part {kind}").groupBy("place").agg(F.sum("part").alias("part"))
    for row in sums.collect():
        total[row.place] = row.part
    return total.reshape(shape)
