"""Feature preparation: row selection, scaling, polynomial expansions, one-hot targets, sampling."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from corvid.functions.joins import bounded_broadcast
from corvid.functions.ordering import with_positions
from corvid.functions.vectors import exact_width


def dataset_rows(points: DataFrame, dataset: str, width: int, split: str | None = None,
                 labelled: bool = False) -> DataFrame:
    """Rows of one data set whose features are exactly ``width`` non-null numbers."""
    cond = (F.col("dataset") == dataset) & exact_width(F.col("features"), width)
    if split is not None:
        cond = cond & (F.col("split") == split)
    if labelled:
        cond = cond & F.col("label").isNotNull()
    return points.where(cond)


@dataclass
class Scaler:
    """Per-feature means and sample deviations, kept to scale other splits alike."""

    mean: np.ndarray
    std: np.ndarray
    count: int

    def apply(self, features: Column) -> Column:
        """(x - mean) / std per position; 0 where the deviation is 0 or undefined."""
        mu = F.array(*[F.lit(float(v)) for v in self.mean])
        sd = F.array(*[F.lit(float(v)) for v in self.std])
        return F.transform(features, lambda x, i: F.when((sd[i] > 0) & ~F.isnan(sd[i]), (x - mu[i]) / sd[i]).otherwise(F.lit(0.0)))

    def apply_values(self, values: np.ndarray) -> np.ndarray:
        ok = self.std > 0
        out = np.zeros_like(values, dtype=float)
        out[..., ok] = (values[..., ok] - self.mean[ok]) / self.std[ok]
        return out

    def to_frame(self, spark) -> DataFrame:
        rows = [(i + 1, float(m), float(s)) for i, (m, s) in enumerate(zip(self.mean, self.std))]
        return spark.createDataFrame(rows, "feature int, mean double, std double")


def fit_scaler(df: DataFrame, features: str = "features", width: int | None = None) -> Scaler:
    """Means and sample standard deviations (divisor n - 1) of an array column.

    One Summarizer aggregate: per-task partial moments merged once, whatever
    the width of the array.  Without rows both are undefined (NaN) for ``width`` features,
    and every value is scaled to 0.
    """
    vec = df.select(array_to_vector(F.col(features)).alias("_v"))
    if width is not None and vec.isEmpty():
        return Scaler(np.full(width, np.nan), np.full(width, np.nan), 0)
    row = vec.select(Summarizer.metrics("mean", "variance", "count").summary(F.col("_v")).alias("s")).first()["s"]
    count = int(row["count"])
    if count == 0:
        raise ValueError("no rows to fit a scaler on")
    mean = row["mean"].toArray()
    var = row["variance"].toArray() if count > 1 else np.full_like(mean, np.nan)
    std = np.sqrt(np.where(np.isnan(var), 0.0, np.maximum(var, 0.0)))
    return Scaler(mean, std, count)


def one_hot(label: Column, classes: int) -> Column:
    """Ten 0/1 integers with a 1 at the 1-based position ``label``."""
    return F.array(*[(label.cast("int") == F.lit(c)).cast("int") for c in range(1, classes + 1)])


def sample_without_replacement(df: DataFrame, k: int, seed: int, key: str) -> DataFrame:
    """``k`` distinct rows, uniformly at random and reproducibly.

    Rows are ranked by a seeded 64-bit hash of their key (a random permutation
    that does not depend on partitioning), and the first ``k`` are kept with
    TakeOrderedAndProject: each task keeps only its own best ``k``.
    """
    h = F.xxhash64(F.lit(int(seed)), F.col(key))
    return df.withColumn("_h", h).orderBy("_h", key).limit(k).drop("_h")


def sample_with_replacement(df: DataFrame, k: int, seed: int, key: str) -> DataFrame:
    """``k`` rows drawn independently and uniformly, so that a row may come more than once.

    ``draw`` numbers them from 0.  Each draw picks a position in the order of ``key``,
    which must be unique for the result not to depend on partitioning.  An empty ``df``
    gives no rows.
    """
    total = df.count()
    draws = df.sparkSession.range(k if total else 0).select(
        F.col("id").alias("draw"), (F.pmod(F.xxhash64(F.lit(int(seed)), "id"), F.lit(max(total, 1))) + 1).alias("_at"))
    return with_positions(df, key, "_at").join(draws, "_at").drop("_at")


def sample_each_group(df: DataFrame, group: str, key: list[str], k: int, seed: int) -> DataFrame:
    """``k`` rows of every group, drawn independently and uniformly and numbered by ``draw`` from 1.

    Each draw picks a place in the order of the two columns of ``key``, which are unique in a
    group.  Places are counted per value of the first one, so that no task sorts a whole group.
    """
    line, at = key
    lines = df.groupBy(group, line).agg(F.count("*").alias("_n")).withColumn(
        "_before", F.sum("_n").over(Window.partitionBy(group).orderBy(line)) - F.col("_n"))
    sizes = lines.groupBy(group).agg(F.sum("_n").alias("_n"))
    draws = sizes.select(group, "_n", F.explode(F.sequence(F.lit(1), F.lit(k))).alias("draw")).select(
        group, "draw", F.pmod(F.xxhash64(F.lit(int(seed)), group, "draw"), F.col("_n")).alias("_place"))
    placed = df.withColumn("_at", F.row_number().over(Window.partitionBy(group, line).orderBy(at)) - 1) \
        .join(bounded_broadcast(lines.drop("_n")), [group, line]) \
        .withColumn("_place", F.col("_before") + F.col("_at")).drop("_before", "_at")
    return placed.join(bounded_broadcast(draws), [group, "_place"]).drop("_place")
