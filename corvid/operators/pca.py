"""Principal components of standardized features: X'X/m, eigen-decomposed on the driver.

The d x d Gram matrix is summed per Arrow batch on the executors; only it
(and the d means and deviations) reaches the driver.  Projections and
recoveries are per-batch matrix products, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corvid.functions.blocks import batch_sums, column_to_numpy
from corvid.functions.joins import bounded_broadcast
from corvid.operators.features import Scaler, fit_scaler
from corvid.session import ship_package


@dataclass
class PcaModel:
    scaler: Scaler
    eigenvalues: np.ndarray
    components: np.ndarray  # d x d, column j is component j+1


def orient(vectors: np.ndarray, tie: float = 1e-9) -> np.ndarray:
    """Sign each column so its entry of largest magnitude is positive (the first within ``tie``)."""
    out = vectors.copy()
    for j in range(out.shape[1]):
        col = out[:, j]
        mags = np.abs(col)
        first = int(np.argmax(mags >= mags.max() - tie))
        if col[first] < 0:
            out[:, j] = -col
    return out


def fit(df: DataFrame, features: str, d: int) -> PcaModel:
    """Standardize (sample deviation, 0 where it is 0), then eigenvectors of X'X/m, by
    descending eigenvalue."""
    scaler = fit_scaler(df, features)
    mean, std = scaler.mean, scaler.std

    def gram(x, mean=mean, std=std):
        z = np.zeros_like(x)
        ok = std > 0
        z[:, ok] = (x[:, ok] - mean[ok]) / std[ok]
        return (z.T @ z).ravel()

    g = batch_sums(df, [features], gram, d * d).reshape(d, d) / scaler.count
    vals, vecs = np.linalg.eigh((g + g.T) / 2)
    order = np.argsort(-vals, kind="stable")
    return PcaModel(scaler, vals[order], orient(vecs[:, order]))


def _map_rows(df: DataFrame, key: str, features: str, out_name: str, fn) -> DataFrame:
    ship_package(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows == 0:
                continue
            x = column_to_numpy(b.column(1))
            y = fn(x)
            flat = pa.array(y.ravel(), pa.float64())
            offsets = pa.array(np.arange(0, y.size + 1, y.shape[1], dtype=np.int32))
            yield pa.RecordBatch.from_arrays([b.column(0), pa.ListArray.from_arrays(offsets, flat)],
                                             names=[key, out_name])

    return df.select(key, features).mapInArrow(run, f"{key} long, {out_name} array<double>")


def project(df: DataFrame, model: PcaModel, k: int, key: str = "point_id", features: str = "features") -> DataFrame:
    """Standardized rows dotted with the first ``k`` components."""
    u = model.components[:, :k]
    return _map_rows(df, key, features, "projection", lambda x: model.scaler.apply_values(x) @ u)


def recover(df: DataFrame, model: PcaModel, k: int, key: str = "point_id", features: str = "features") -> DataFrame:
    """Projections onto ``k`` components mapped back to the standardized space."""
    u = model.components[:, :k]
    return _map_rows(df, key, features, "recovered", lambda x: (model.scaler.apply_values(x) @ u) @ u.T)


def fit_groups(df: DataFrame, group: str, features: list[str]) -> DataFrame:
    """(group, mean, std, components) of every group at once, as ``fit`` finds them for one table.

    One aggregate sums the moments of all groups; the small matrices are decomposed in the tasks.
    ``components`` lists the components one after another, the largest eigenvalue first.
    """
    ship_package(df.sparkSession)
    d = len(features)
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    moments = df.groupBy(group).agg(
        F.array(*[F.avg(c) for c in features]).alias("mean"),
        F.array(*[F.coalesce(F.stddev_samp(c), F.lit(0.0)) for c in features]).alias("std"),
        F.array(*[F.covar_pop(features[i], features[j]) for i, j in pairs]).alias("covariance"))

    def decompose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = []
            for std, upper in zip(b.column(2).to_pylist(), b.column(3).to_pylist()):
                cov, scale = np.zeros((d, d)), np.array([1 / s if s > 0 else 0.0 for s in std])
                for (i, j), value in zip(pairs, upper):
                    cov[i, j] = cov[j, i] = value * scale[i] * scale[j]
                vals, vecs = np.linalg.eigh(cov)
                found.append(orient(vecs[:, np.argsort(-vals, kind="stable")]).T.ravel().tolist())
            yield pa.RecordBatch.from_arrays([*b.columns[:3], pa.array(found, pa.list_(pa.float64()))],
                                             names=[group, "mean", "std", "components"])

    kind = df.schema[group].dataType.simpleString()
    return moments.mapInArrow(decompose, f"{group} {kind}, mean array<double>, std array<double>, components array<double>")


def project_groups(df: DataFrame, models: DataFrame, group: str, features: list[str], k: int) -> DataFrame:
    """``df`` with pc1 to pc``k``: its rows, standardized in their group, dotted with the group's components."""
    d = len(features)
    scaled = [F.when(F.get("std", F.lit(i)) > 0, (F.col(c) - F.get("mean", F.lit(i))) / F.get("std", F.lit(i))).otherwise(0.0)
              for i, c in enumerate(features)]
    products = {f"pc{j + 1}": sum((z * F.get("components", F.lit(j * d + i)) for i, z in enumerate(scaled)), F.lit(0.0))
                for j in range(k)}
    return df.join(bounded_broadcast(models), group).withColumns(products).drop("mean", "std", "components")
