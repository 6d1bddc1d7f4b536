"""Model weight matrices stored as (name, row, col, value) tables."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

MATRIX_SCHEMA = "name string, row int, col int, value double"


def matrices_frame(spark: SparkSession, matrices: dict[str, np.ndarray]) -> DataFrame:
    """Model-sized matrices as long-format rows with 1-based row and column numbers."""
    rows = [(name, r + 1, c + 1, float(m[r, c])) for name, m in matrices.items()
            for r in range(m.shape[0]) for c in range(m.shape[1])]
    return spark.createDataFrame(rows, MATRIX_SCHEMA)


def save_matrices(spark: SparkSession, matrices: dict[str, np.ndarray], path: str) -> None:
    matrices_frame(spark, matrices).write.partitionBy("name").mode("errorifexists").parquet(path)


def load_matrices(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select("name", "row", "col", "value")


def to_numpy(table: DataFrame, name: str) -> np.ndarray:
    rows = table.where(table.name == name).select("row", "col", "value").collect()
    shape = (max(r[0] for r in rows), max(r[1] for r in rows))
    out = np.zeros(shape)
    for r, c, v in rows:
        out[r - 1, c - 1] = v
    return out
