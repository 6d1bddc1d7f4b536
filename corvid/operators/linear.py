"""Linear and logistic models fitted from distributed moments.

One aggregate over the rows yields m, Z'Z, Z'y and y'y for a design ``Z`` (the
*moments*).  Every later step (descent recurrences, closed-form and ridge
solves, penalty grids, prefix curves) works on these d x d numbers on the
driver, so iterations never rescan the table.  Logistic fits use Newton steps,
each one aggregate of the gradient and Hessian.
"""

from __future__ import annotations

import warnings
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LinearSVC
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corvid.functions.blocks import batch_sums
from corvid.functions.vectors import sigmoid, softplus


@dataclass
class Moments:
    m: float
    ZtZ: np.ndarray
    Zty: np.ndarray
    yty: float

    def __add__(self, other: "Moments") -> "Moments":
        return Moments(self.m + other.m, self.ZtZ + other.ZtZ, self.Zty + other.Zty, self.yty + other.yty)

    def half_mse(self, theta: np.ndarray) -> float:
        """sum((Z theta - y)^2) / (2m)."""
        if self.m == 0:
            return float("nan")
        sse = theta @ self.ZtZ @ theta - 2 * theta @ self.Zty + self.yty
        return float(max(sse, 0.0) / (2 * self.m))

    def gradient(self, theta: np.ndarray) -> np.ndarray:
        return (self.ZtZ @ theta - self.Zty) / self.m


def _gram_exprs(z: Column, d: int, weight: Column | None = None) -> list[Column]:
    w = weight if weight is not None else F.lit(1.0)
    out = []
    for i in range(d):
        for j in range(i, d):
            out.append(F.sum(w * F.get(z, i) * F.get(z, j)))
    return out


def _unpack_sym(vals: list[float], d: int) -> np.ndarray:
    a = np.zeros((d, d))
    k = 0
    for i in range(d):
        for j in range(i, d):
            a[i, j] = a[j, i] = vals[k] or 0.0
            k += 1
    return a


def moments(df: DataFrame, design: Column, label: Column, d: int, group: Column | None = None):
    """Moments of ``design`` (an array of width d) and ``label``, in one aggregate.

    With ``group`` the moments are computed per group value and returned as a
    dict keyed by that value.
    """
    staged = df.select(design.alias("_z"), label.cast("double").alias("_y"),
                       *([group.alias("_g")] if group is not None else []))
    z, y = F.col("_z"), F.col("_y")
    exprs = [F.count(F.lit(1))] + _gram_exprs(z, d) + [F.sum(F.get(z, i) * y) for i in range(d)] + [F.sum(y * y)]
    exprs = [e.alias(f"c{k}") for k, e in enumerate(exprs)]
    ntri = d * (d + 1) // 2

    def build(vals) -> Moments:
        vals = list(vals)
        return Moments(float(vals[0]), _unpack_sym(vals[1:1 + ntri], d),
                       np.array([v or 0.0 for v in vals[1 + ntri:1 + ntri + d]]), float(vals[-1] or 0.0))

    if group is None:
        return build(staged.agg(*exprs).first())
    rows = staged.groupBy("_g").agg(*exprs).collect()
    return {r["_g"]: build(r[1:]) for r in rows}


def least_squares(mom: Moments, lam: float = 0.0, penalize_first: bool = False) -> np.ndarray:
    """Minimizer of sum((Z theta - y)^2)/(2m) + lam/(2m) * |theta[1:]|^2.

    Least-norm when the minimizer is not unique (an SVD-based solve).
    """
    a = mom.ZtZ.copy()
    pen = np.eye(a.shape[0]) * lam
    if not penalize_first:
        pen[0, 0] = 0.0
    a += pen
    theta, *_ = np.linalg.lstsq(a, mom.Zty, rcond=None)
    return theta


def descent(mom: Moments, alpha: float, steps: int, theta0: np.ndarray | None = None,
            tolerance: float | None = None):
    """Batch gradient descent theta := theta - alpha/m * Z'(Z theta - y).

    Runs ``steps`` steps, or stops earlier once the cost moves by at most
    ``tolerance`` in one step.  Returns the final theta and the history
    [(step, cost, theta)] after each step.
    """
    theta = np.zeros(mom.ZtZ.shape[0]) if theta0 is None else np.array(theta0, dtype=float)
    history = []
    last = mom.half_mse(theta)
    for step in range(1, steps + 1):
        theta = theta - alpha * mom.gradient(theta)
        cost = mom.half_mse(theta)
        history.append((step, cost, theta.copy()))
        if tolerance is not None and abs(last - cost) <= tolerance:
            break
        last = cost
    return theta, history


def linear_cost_gradient(df: DataFrame, design: Column, label: Column, theta, lam: float):
    """Regularized half mean squared error and its gradient (intercept unpenalized),
    computed from residuals in one aggregate."""
    th = [float(t) for t in theta]
    h = F.lit(0.0)
    for i, t in enumerate(th):
        h = h + F.get(design, i) * F.lit(t)
    r = h - label.cast("double")
    m = F.count(F.lit(1)).cast("double")
    pen = sum(t * t for t in th[1:])
    cost = F.sum(r * r) / (F.lit(2.0) * m) + F.lit(lam * pen / 2.0) / m
    grads = []
    for i, t in enumerate(th):
        g = F.sum(r * F.get(design, i)) / m
        if i > 0:
            g = g + F.lit(lam * t) / m
        grads.append(g)
    return df.agg(cost.alias("cost"), *[g.alias(f"grad{i}") for i, g in enumerate(grads)])


def logistic_cost_gradient(df: DataFrame, design: Column, label: Column, theta, lam: float = 0.0):
    """Mean log loss in softplus form (no overflow when p rounds to 0 or 1), plus
    lam/(2m) * |theta[1:]|^2, and its gradient."""
    th = [float(t) for t in theta]
    z = F.lit(0.0)
    for i, t in enumerate(th):
        z = z + F.get(design, i) * F.lit(t)
    y = label.cast("double")
    m = F.count(F.lit(1)).cast("double")
    pen = sum(t * t for t in th[1:])
    cost = F.sum(softplus(z) - y * z) / m + F.lit(lam * pen / 2.0) / m
    p = sigmoid(z)
    grads = []
    for i, t in enumerate(th):
        g = F.sum((p - y) * F.get(design, i)) / m
        if i > 0:
            g = g + F.lit(lam * t) / m
        grads.append(g)
    return df.agg(cost.alias("cost"), F.array(*grads).alias("grad"))


def logistic_newton(df: DataFrame, design: Column, label: Column, d: int, lam: float = 0.0,
                    max_iter: int = 100, tol: float = 1e-12) -> np.ndarray:
    """Minimize mean log loss + lam/(2m) |theta[1:]|^2 by Newton's method.

    Each step is one pass computing cost, gradient and Hessian (d x d) from
    per-batch NumPy sums, so it suits designs up to a few hundred columns.  The
    loss is convex; a step is halved only when it would raise the cost.
    """
    data = df.select(design.alias("_z"), label.cast("double").alias("_y")).persist()
    try:
        m = float(data.count())
        if m == 0:
            raise ValueError("no rows to fit")
        pen = np.eye(d) * lam
        pen[0, 0] = 0.0

        def evaluate(th):
            def stats(z, y, th=th):
                s = z @ th
                p = 1.0 / (1.0 + np.exp(-s))
                loss = np.sum(np.maximum(s, 0) + np.log1p(np.exp(-np.abs(s))) - y * s)
                w = p * (1 - p)
                return np.concatenate([[loss], z.T @ (p - y), ((z * w[:, None]).T @ z).ravel()])

            vals = batch_sums(data, ["_z", "_y"], stats, 1 + d + d * d)
            cost = vals[0] / m + lam / (2 * m) * float(th[1:] @ th[1:])
            grad = vals[1:1 + d] / m + pen @ th / m
            hess = vals[1 + d:].reshape(d, d) / m + pen / m
            return cost, grad, hess

        theta = np.zeros(d)
        cost, grad, hess = evaluate(theta)
        for _ in range(max_iter):
            step, *_ = np.linalg.lstsq(hess, grad, rcond=None)
            t = 1.0
            while True:
                cand = theta - t * step
                c2, g2, h2 = evaluate(cand)
                if c2 <= cost + 1e-15 * abs(cost) or t < 1e-8:
                    break
                t /= 2
            done = abs(cost - c2) <= tol * max(1.0, abs(cost)) and np.max(np.abs(t * step)) < 1e-10
            theta, cost, grad, hess = cand, c2, g2, h2
            if done or np.max(np.abs(grad)) < 1e-13:
                break
        return theta
    finally:
        data.unpersist()


SVM_SMOOTHING = (1.0, 1e-1, 1e-2, 1e-3, 1e-4, 1e-5, 1e-6, 1e-8, 1e-10)


def svm_primal(df: DataFrame, design: Column, label01: Column, d: int, c: float,
               smoothing=SVM_SMOOTHING, max_steps: int = 200) -> np.ndarray:
    """Soft-margin linear SVM: minimize C * sum(max(0, 1 - y (theta . z))) + |theta[1:]|^2 / 2.

    ``design`` starts with the intercept column (unpenalized); labels 1/0 become
    +1/-1.  The hinge is replaced by a Huber-smoothed hinge whose quadratic zone
    (width h) shrinks towards 0, each level warm-started from the last
    (Chapelle, "Training a support vector machine in the primal", 2007).  The
    intercept has no curvature once few rows sit in the quadratic zone, so
    every step tries a ladder of damped Newton steps (H + mu I) and of pure
    intercept moves, and keeps the best.  All candidates are scored in one pass
    of per-batch NumPy sums, so a step costs one Spark job.
    """
    data = df.select(design.alias("_z"), (label01.cast("double") * 2 - 1).alias("_y")).persist()
    width = 1 + d + d * d
    pen = np.eye(d)
    pen[0, 0] = 0.0
    mus = [0.0] + [10.0 ** k for k in range(-10, 9)]
    nudges = [s * 10.0 ** k for k in range(-12, 2) for s in (-1.0, 1.0)]
    try:
        def evaluate(thetas: np.ndarray, h: float):
            def stats(z, y, thetas=thetas, h=h):
                out = []
                for th in thetas:
                    zeta = 1 - y * (z @ th)
                    quad = (zeta > 0) & (zeta <= h)
                    lin = zeta > h
                    loss = np.sum(zeta[quad] ** 2) / (2 * h) + np.sum(zeta[lin] - h / 2)
                    dl = np.where(quad, zeta / h, 0.0) + lin
                    zq = z[quad]
                    out.append(np.concatenate([[loss], -(z * (dl * y)[:, None]).sum(0), ((zq.T @ zq) / h).ravel()]))
                return np.concatenate(out)

            v = batch_sums(data, ["_z", "_y"], stats, len(thetas) * width).reshape(len(thetas), width)
            res = []
            for th, row in zip(thetas, v):
                res.append((c * row[0] + 0.5 * th @ pen @ th, c * row[1:1 + d] + pen @ th,
                            c * row[1 + d:].reshape(d, d) + pen))
            return res

        theta = np.zeros(d)
        for h in smoothing:
            f, g, hm = evaluate(theta[None, :], h)[0]
            for _ in range(max_steps):
                cands = []
                for mu in mus:
                    try:
                        cands.append(theta - np.linalg.solve(hm + mu * np.eye(d), g))
                    except np.linalg.LinAlgError:
                        continue
                for step in nudges:
                    e = np.zeros(d)
                    e[0] = step
                    cands.append(theta + e)
                cands = np.array(cands)
                res = evaluate(cands, h)
                best = int(np.argmin([r[0] for r in res]))
                if res[best][0] >= f - 1e-15 * abs(f):
                    break
                theta = cands[best]
                f, g, hm = res[best]
        return theta
    finally:
        data.unpersist()


#: Rows of an iterative fit that are worth a task of their own.
ROWS_PER_TASK = 500
#: More tasks for each core gain nothing, and each reports to the driver in every iteration.
TASKS_PER_CORE = 2


def settled_svm(rows: DataFrame, c: float, count: int, features: str, tolerance: float = 1e-5, max_iterations: int = 2000):
    """MLlib's linear SVM for C * sum(hinge) + |w|^2/2 over ``count`` rows (``features``, label).

    Iterates until a step lowers the objective by less than ``tolerance`` of it, and warns if
    ``max_iterations`` come first.  The penalty is on the raw scale: regParam = 1/(C count).
    """
    svm = LinearSVC(featuresCol=features, labelCol="label", regParam=1.0 / (c * count), standardization=False,
                    maxIter=max_iterations, tol=tolerance, fitIntercept=True)
    # Every iteration is a job, so few rows are kept in few tasks, and many rows in no more than the cores need.
    cores = rows.sparkSession.sparkContext.defaultParallelism
    model = svm.fit(rows.coalesce(min(count // ROWS_PER_TASK + 1, TASKS_PER_CORE * cores)))
    if model.summary().totalIterations >= max_iterations:
        warnings.warn(f"the SVM had not settled after {max_iterations} iterations")
    return model
