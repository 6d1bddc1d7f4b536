"""Sums of per-row NumPy statistics, computed per Arrow batch on the executors.

Each task reduces its rows to one vector (a Gram matrix, a gradient ...); the
per-task vectors are added by a Summarizer aggregate, so only one model-sized
vector reaches the driver however many rows there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corvid.session import ship_package


#: Groups in which the tasks' vectors are added before the last sum.
MERGE_GROUPS = 256


def column_to_numpy(col: pa.Array) -> np.ndarray:
    """A numeric or fixed-width list<double> Arrow column as a 1-D or 2-D float array."""
    if isinstance(col, pa.ChunkedArray):
        col = col.combine_chunks()
    if pa.types.is_list(col.type) or pa.types.is_large_list(col.type):
        n = len(col)
        flat = np.asarray(col.flatten().to_numpy(zero_copy_only=False), dtype=float)
        return flat.reshape(n, -1) if n else flat.reshape(0, 0)
    return np.asarray(col.to_numpy(zero_copy_only=False), dtype=float)


def batch_sums(df: DataFrame, columns: list[str], fn: Callable[..., np.ndarray], width: int) -> np.ndarray:
    """Sum ``fn(*numpy_columns)`` over all Arrow batches of ``df``.

    ``fn`` receives one NumPy array per column (2-D for array columns) and
    returns a 1-D vector of length ``width``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acc = None
        for batch in batches:
            if batch.num_rows == 0:
                continue
            arrays = [column_to_numpy(column) for column in batch.columns]
            part = np.asarray(fn(*arrays), dtype=float)
            acc = part if acc is None else acc + part
        if acc is not None:
            yield pa.RecordBatch.from_arrays([pa.array([acc.tolist()], pa.list_(pa.float64()))], names=["s"])

    ship_package(df.sparkSession)
    partial = df.select(*columns).mapInArrow(run, "s array<double>")
    # Merged in two levels, so that no task reads a vector from every other task.
    merged = partial.select(array_to_vector("s").alias("v"), (F.spark_partition_id() % MERGE_GROUPS).alias("part")) \
        .groupBy("part").agg(Summarizer.sum(F.col("v")).alias("v"))
    total = merged.select(Summarizer.sum(F.col("v")).alias("t")).first()
    if total is None or total["t"] is None:
        return np.zeros(width)
    return total["t"].toArray()
