"""Gaussian anomaly detection: per-feature and full-covariance normal fits, densities, and the F1-best cut-off."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class Gaussian:
    mean: list[float]
    variance: list[float]

    def log_density(self, x: Column) -> Column:
        """Sum over features of -ln(2 pi var)/2 - (x - mean)^2 / (2 var)."""
        total = F.lit(0.0)
        for i, (mu, var) in enumerate(zip(self.mean, self.variance)):
            total = total + F.lit(-0.5 * math.log(2 * math.pi * var)) - \
                (F.get(x, i) - F.lit(mu)) * (F.get(x, i) - F.lit(mu)) / F.lit(2.0 * var)
        return total

    def density(self, x: Column) -> Column:
        """Product of the per-feature normal densities."""
        total = F.lit(1.0)
        for i, (mu, var) in enumerate(zip(self.mean, self.variance)):
            total = total * (F.lit(1.0 / math.sqrt(2 * math.pi * var)) *
                             F.exp(-(F.get(x, i) - F.lit(mu)) * (F.get(x, i) - F.lit(mu)) / F.lit(2.0 * var)))
        return total


def fit(df: DataFrame, features: str, d: int) -> Gaussian:
    """Mean and population variance (divisor m) of each feature; a zero variance is an error."""
    f = F.col(features)
    row = df.agg(*[F.avg(F.get(f, i)).alias(f"m{i}") for i in range(d)],
                 *[F.var_pop(F.get(f, i)).alias(f"v{i}") for i in range(d)]).first()
    mean = [row[f"m{i}"] for i in range(d)]
    var = [row[f"v{i}"] for i in range(d)]
    if any(v is None for v in mean):
        raise ValueError("no rows to fit the Gaussian on")
    if any(v <= 0 for v in var):
        raise ValueError("a feature has zero variance; its density is undefined")
    return Gaussian([float(v) for v in mean], [float(v) for v in var])


@dataclass
class CorrelatedGaussian:
    """A normal distribution with full covariance, kept as the matrix that whitens its rows."""

    mean: np.ndarray
    whitening: np.ndarray

    def log_density(self, x: Column) -> Column:
        """ln of the density: rows are centred, whitened, and measured by their squared length."""
        d = len(self.mean)
        centred = [F.get(x, i) - F.lit(float(m)) for i, m in enumerate(self.mean)]
        total = F.lit(float(np.log(np.diag(self.whitening)).sum() - d / 2 * math.log(2 * math.pi)))
        for i in range(d):
            # The whitening matrix is lower triangular.
            z = sum((centred[j] * F.lit(float(self.whitening[i, j])) for j in range(i + 1)), F.lit(0.0))
            total = total - F.pow(z, F.lit(2.0)) / 2
        return total


def fit_correlated(df: DataFrame, features: str, d: int) -> CorrelatedGaussian | None:
    """Mean vector and d x d covariance (divisor m); None without rows or if the covariance is singular."""
    x = [F.get(F.col(features), i) for i in range(d)]
    pairs = [(i, j) for i in range(d) for j in range(i + 1)]
    row = df.agg(*[F.avg(v) for v in x], *[F.covar_pop(x[i], x[j]) for i, j in pairs]).first()
    if row[0] is None:
        return None
    covariance = np.zeros((d, d))
    for (i, j), value in zip(pairs, row[d:]):
        covariance[i, j] = covariance[j, i] = value
    # Scaled to unit variances, so that the features' units do not decide what is singular.
    scale = np.sqrt(np.diag(covariance))
    if (scale <= 0).any():
        return None
    correlation = covariance / np.outer(scale, scale)
    if np.linalg.matrix_rank(correlation, tol=1e-10, hermitian=True) < d:
        return None
    return CorrelatedGaussian(np.array(row[:d]), np.linalg.inv(np.linalg.cholesky(correlation)) / scale)


GRID_STEPS = 1000


def select_threshold(scored: DataFrame, density: str = "density", label: str = "label",
                     steps: int = GRID_STEPS) -> tuple[float, float]:
    """The cut-off among min + k*(max - min)/steps (k = 0..steps) with the best F1.

    Rows with density < epsilon are predicted anomalous.  Instead of rescanning
    for every cut-off, each row goes to the bucket of the first cut-off that
    flags it (checked against the exact cut-off value), positives and negatives
    are counted per bucket, and running sums over the steps+1 buckets give every
    cut-off's counts.  The first best defined F1 wins; none gives (0, 0).
    """
    lo_hi = scored.agg(F.min(density).alias("lo"), F.max(density).alias("hi")).first()
    if lo_hi["lo"] is None:
        return 0.0, 0.0
    lo, hi = float(lo_hi["lo"]), float(lo_hi["hi"])

    def eps(k: Column) -> Column:
        return F.lit(lo) + k * F.lit(hi - lo) / F.lit(float(steps))

    p = F.col(density)
    if hi > lo:
        guess = F.floor((p - F.lit(lo)) / F.lit((hi - lo) / steps)).cast("long") + 1
        guess = F.least(F.greatest(guess, F.lit(0)), F.lit(steps + 1))
        # First k with eps(k) > p, corrected by one step either way for rounding.
        first = F.when((guess - 1 >= 0) & (eps(guess - 1) > p), guess - 1) \
            .when((guess <= steps) & (eps(guess) <= p), guess + 1).otherwise(guess)
    else:
        first = F.lit(steps + 1)
    counts = scored.select(first.alias("b"), F.col(label).cast("double").alias("y")).groupBy("b").agg(
        F.sum(F.when(F.col("y") == 1, 1).otherwise(0)).alias("pos"),
        F.sum(F.when(F.col("y") == 1, 0).otherwise(1)).alias("neg")).collect()
    pos = [0] * (steps + 2)
    neg = [0] * (steps + 2)
    for r in counts:
        pos[int(r["b"])] += r["pos"]
        neg[int(r["b"])] += r["neg"]
    total_pos = sum(pos)
    best_eps, best_f1, tp, fp = 0.0, 0.0, 0, 0
    for k in range(steps + 1):
        tp += pos[k]
        fp += neg[k]
        if tp == 0:
            continue
        prec, rec = tp / (tp + fp), tp / total_pos
        f1 = 2 * prec * rec / (prec + rec)
        if f1 > best_f1:
            best_f1, best_eps = f1, lo + k * (hi - lo) / steps
    return best_eps, best_f1
