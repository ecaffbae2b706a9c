"""Vectors as whole numbers, so that results do not depend on rounding."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def whole_numbers(df: DataFrame, scale: int, vector: str) -> DataFrame:
    """``df`` with column ``v`` in place of ``vector``: each component x as floor(scale * x).

    Rows whose vector is null, or holds a null or non-finite component, are left
    out. So are vectors with components so large that a sum of products over the
    vector might not fit in a long (beyond 2**30 divided by the root of the length).
    """
    others = [f for f in df.schema if f.name != vector]
    rows = df.select(*(F.col(f"`{f.name}`") for f in others), F.col(f"`{vector}`").cast("array<double>").alias("v"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(len(others))
            sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
            owner = np.repeat(np.arange(len(lists)), sizes)
            values = lists.flatten().to_numpy(zero_copy_only=False) * scale
            fits = np.abs(values) <= (2.0**30 / np.sqrt(np.maximum(sizes, 1)))[owner]  # false for null and NaN
            whole = np.floor(np.where(fits, values, 0)).astype(np.int64)
            v = pa.ListArray.from_arrays(np.r_[0, np.cumsum(sizes)].astype(np.int32), whole)
            good = np.asarray(lists.is_valid()) & (np.bincount(owner[~fits], minlength=len(lists)) == 0)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], v], [*(f.name for f in others), "v"]).filter(pa.array(good))

    return rows.mapInArrow(run, ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in others), "v array<long>"]))


def matrix(column: pa.ListArray | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length, without nulls, as the rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.zeros((0, 0), np.int64)
