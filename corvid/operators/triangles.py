"""Least squares over growing prefixes of a table, from triangular factors.

The triangle of a table of rows (design..., label) has the same lengths and angles between its
columns as the table, whatever the number of rows, and the triangles of two tables combine into
that of both.  So the fit on every prefix needs only the triangle of the prefix before and one row.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corvid.functions.ordering import with_positions
from corvid.session import ship_package

#: Rows fitted by one task, unless that makes more than ``BLOCKS`` blocks.
BLOCK_ROWS = 1000
BLOCKS = 1000


def triangle(rows: np.ndarray) -> np.ndarray:
    """The triangular factor of ``rows``, with at most as many rows as columns."""
    return np.linalg.qr(rows, mode="r") if len(rows) else rows


def fit(factor: np.ndarray, lam: float = 0.0) -> np.ndarray:
    """The least-norm theta that minimizes the squared errors plus ``lam`` times the squares of all but its first entry."""
    design, label = factor[:, :-1], factor[:, -1]
    if lam:
        penalty = np.sqrt(lam) * np.eye(design.shape[1])[1:]
        design, label = np.vstack((design, penalty)), np.concatenate((label, np.zeros(len(penalty))))
    return np.linalg.lstsq(design, label, rcond=None)[0]


def half_mse(factor: np.ndarray, rows: int, theta: np.ndarray) -> float | None:
    """Half the mean squared error of ``theta`` over the table of ``factor``; None without rows."""
    return float(np.sum((factor @ np.append(theta, -1.0)) ** 2) / (2 * rows)) if rows else None


def table_triangle(rows: DataFrame, design: Column, label: Column, width: int) -> tuple[np.ndarray, int]:
    """(triangle, number of rows), combined from one triangle per task."""
    spark = rows.sparkSession
    ship_package(spark)

    def partial(batches):
        factor, n = np.zeros((0, width + 1)), 0
        for batch in batches:
            values = np.column_stack((np.array(batch["z"].tolist()).reshape(-1, width), batch["y"]))
            factor, n = triangle(np.vstack((factor, values))), n + len(values)
        yield pd.DataFrame({"factor": [factor.ravel()], "rows": [n]})

    def merged(group: pd.DataFrame) -> pd.DataFrame:
        factor = triangle(np.concatenate(group["factor"].to_list()).reshape(-1, width + 1))
        return pd.DataFrame({"factor": [factor.ravel()], "rows": [group["rows"].sum()]})

    schema = "factor array<double>, rows long"
    parts = rows.select(design.alias("z"), label.cast("double").alias("y")).mapInPandas(partial, schema)
    # Two levels keep the number of triangles small at each of them.
    found = parts.groupBy(F.spark_partition_id() % 256).applyInPandas(merged, schema).toPandas()
    if not len(found):
        return np.zeros((0, width + 1)), 0
    whole = merged(found)
    return whole["factor"][0].reshape(-1, width + 1), int(whole["rows"][0])


def prefix_errors(rows: DataFrame, order: str, design: Column, label: Column, width: int, judged: tuple[np.ndarray, int]) -> DataFrame:
    """(size, train_error, validation_error) of the fits on the first 1, 2, ... and all ``rows`` by ``order``.

    ``judged`` is the triangle and the size of the validation rows.  Each block of rows is fitted by
    a task of its own that starts from the triangle of all rows before the block.
    """
    ship_package(rows.sparkSession)
    placed = with_positions(rows.select(F.col(order), design.alias("z"), label.cast("double").alias("y")), order, "size")
    total = placed.count()
    length = max(BLOCK_ROWS, -(-total // BLOCKS))
    blocks = placed.withColumn("block", F.floor((F.col("size") - 1) / length))

    def values(group: pd.DataFrame) -> np.ndarray:
        return np.column_stack((np.array(group["z"].tolist()).reshape(-1, width), group["y"]))

    def whole(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"block": [group["block"].iloc[0]], "factor": [triangle(values(group)).ravel()]})

    before, factor = {}, np.zeros((0, width + 1))
    for block, found in sorted(map(tuple, blocks.groupBy("block").applyInPandas(whole, "block long, factor array<double>").collect())):
        before[block] = factor
        factor = triangle(np.vstack((factor, np.reshape(found, (-1, width + 1)))))

    def errors(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("size")
        factor, found = before[group["block"].iloc[0]], []
        for size, row in zip(group["size"], values(group)):
            factor = triangle(np.vstack((factor, row)))
            theta = fit(factor)
            found.append((size, half_mse(factor, size, theta), half_mse(*judged, theta)))
        return pd.DataFrame(found, columns=["size", "train_error", "validation_error"])

    return blocks.groupBy("block").applyInPandas(errors, "size long, train_error double, validation_error double")
