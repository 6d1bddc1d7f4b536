"""A one-hidden-layer sigmoid network: forward pass, cost and backpropagated gradient.

Each pass over the rows is one Spark job: every Arrow batch computes its share
of the cost and gradient with NumPy, and the per-task sums are added by one
aggregate.  Only the weights (about 10k numbers for 400-25-10) travel between
the driver and the executors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from corvid.functions.blocks import batch_sums, column_to_numpy
from corvid.session import ship_package


def _sigmoid(z):
    return 1.0 / (1.0 + np.exp(-z))


def unpack(params: np.ndarray, n_in: int, n_hidden: int, n_out: int):
    t1 = params[: n_hidden * (n_in + 1)].reshape(n_hidden, n_in + 1)
    t2 = params[n_hidden * (n_in + 1):].reshape(n_out, n_hidden + 1)
    return t1, t2


def cost_gradient(df: DataFrame, t1: np.ndarray, t2: np.ndarray, lam: float, features: str = "features",
                  label: str = "label"):
    """Mean summed binary cross-entropy of the outputs against one-hot labels (1-based),
    plus lam/(2m) times the squared non-bias weights, and its exact gradient."""
    n_out = t2.shape[0]
    size1, size2 = t1.size, t2.size

    def stats(x, y, t1=t1, t2=t2):
        n = x.shape[0]
        a1 = np.hstack([np.ones((n, 1)), x])
        a2 = _sigmoid(a1 @ t1.T)
        a2b = np.hstack([np.ones((n, 1)), a2])
        a3 = _sigmoid(a2b @ t2.T)
        yk = (y.astype(int)[:, None] == np.arange(1, n_out + 1)[None, :]).astype(float)
        eps = 1e-300
        loss = -np.sum(yk * np.log(np.maximum(a3, eps)) + (1 - yk) * np.log(np.maximum(1 - a3, eps)))
        d3 = a3 - yk
        d2 = (d3 @ t2)[:, 1:] * a2 * (1 - a2)
        g1 = d2.T @ a1
        g2 = d3.T @ a2b
        return np.concatenate([[loss, n], g1.ravel(), g2.ravel()])

    vals = batch_sums(df.select(features, label), [features, label], stats, 2 + size1 + size2)
    m = vals[1]
    if m == 0:
        raise ValueError("no rows")
    reg1, reg2 = t1.copy(), t2.copy()
    reg1[:, 0] = 0.0
    reg2[:, 0] = 0.0
    cost = vals[0] / m + lam / (2 * m) * (np.sum(reg1 ** 2) + np.sum(reg2 ** 2))
    g1 = vals[2:2 + size1].reshape(t1.shape) / m + lam / m * reg1
    g2 = vals[2 + size1:].reshape(t2.shape) / m + lam / m * reg2
    return float(cost), g1, g2


def predict(df: DataFrame, t1: np.ndarray, t2: np.ndarray, key: str = "point_id",
            features: str = "features") -> DataFrame:
    """(key, prediction): 1-based index of the strongest output, the lowest on ties."""
    ship_package(df.sparkSession)
    bc = df.sparkSession.sparkContext.broadcast((t1, t2))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w1, w2 = bc.value
        for b in batches:
            if b.num_rows == 0:
                continue
            x = column_to_numpy(b.column(1))
            n = x.shape[0]
            h = _sigmoid(np.hstack([np.ones((n, 1)), x]) @ w1.T)
            o = _sigmoid(np.hstack([np.ones((n, 1)), h]) @ w2.T)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(np.argmax(o, axis=1).astype(np.int32) + 1)],
                                             names=[key, "prediction"])

    return df.select(key, features).mapInArrow(run, f"{key} long, prediction int")


def lbfgs(fun, x0: np.ndarray, max_iter: int, memory: int = 10, tol: float = 1e-10):
    """Limited-memory BFGS with a backtracking (Armijo) line search.

    ``fun(x)`` returns (value, gradient).  Each evaluation is one distributed
    pass; the driver keeps only ``memory`` pairs of parameter-sized vectors.
    """
    x = x0.astype(float).copy()
    f, g = fun(x)
    s_hist, y_hist = [], []
    for _ in range(max_iter):
        q = g.copy()
        alphas = []
        for s, y in reversed(list(zip(s_hist, y_hist))):
            a = (s @ q) / (y @ s)
            alphas.append(a)
            q -= a * y
        if s_hist:
            q *= (s_hist[-1] @ y_hist[-1]) / (y_hist[-1] @ y_hist[-1])
        for (s, y), a in zip(zip(s_hist, y_hist), reversed(alphas)):
            b = (y @ q) / (y @ s)
            q += s * (a - b)
        d = -q
        if g @ d >= 0:
            d = -g
            s_hist, y_hist = [], []
        step = 1.0 if s_hist else min(1.0, 1.0 / max(np.abs(g).sum(), 1e-12))
        while True:
            xn = x + step * d
            fn, gn = fun(xn)
            if fn <= f + 1e-4 * step * (g @ d) or step < 1e-12:
                break
            step *= 0.5
        s, y = xn - x, gn - g
        if s @ y > 1e-12:
            s_hist.append(s)
            y_hist.append(y)
            if len(s_hist) > memory:
                s_hist.pop(0)
                y_hist.pop(0)
        done = abs(f - fn) <= tol * max(1.0, abs(f))
        x, f, g = xn, fn, gn
        if done:
            break
    return x, f
