"""Fits on every prefix of the dam rows against NumPy, and scaling without training rows."""

from __future__ import annotations

import numpy as np

from corvid.operators import triangles
from corvid.plans import regression


def dam_rows(spark, tables, split):
    rows = [r for r in spark.read.parquet(f"{tables}/points.parquet").where("dataset = 'dam'").orderBy("point_id").collect()
            if r["split"] == split and r["label"] is not None and len(r["features"]) == 1 and r["features"][0] is not None]
    return np.array([r["features"][0] for r in rows]), np.array([r["label"] for r in rows])


def test_bias_and_variance_of_every_size(spark, sf001, monkeypatch):
    monkeypatch.setattr(triangles, "BLOCK_ROWS", 7)
    (x, y), (vx, vy), (tx, ty) = (dam_rows(spark, sf001, split) for split in ("train", "validation", "test"))
    powers = lambda v: np.column_stack([v ** k for k in range(1, 9)])
    mean, deviation = powers(x).mean(axis=0), powers(x).std(axis=0, ddof=1)
    designs = {"linear": lambda v: np.column_stack((np.ones(len(v)), v)),
               "degree8": lambda v: np.column_stack((np.ones(len(v)), (powers(v) - mean) / deviation))}
    error = lambda z, label, theta: np.sum((z @ theta - label) ** 2) / (2 * len(label))
    found = {tuple(r[:4]): tuple(r[4:]) for r in regression.dam_bias_variance(spark, sf001).collect()}
    assert len(found) == 2 * len(x) + len(regression.LAMBDAS) + 1
    for model, design in designs.items():
        for size in range(1, len(x) + 1):
            z = design(x[:size])
            theta = np.linalg.lstsq(z, y[:size], rcond=None)[0]
            got = found["learning", model, size, 0.0]
            assert np.allclose(got[:2], (error(z, y[:size], theta), error(design(vx), vy, theta)), rtol=1e-3, atol=2e-6) and got[2] is None
    best = None
    for lam in regression.LAMBDAS:
        z = designs["degree8"](x)
        penalty = np.sqrt(lam) * np.eye(9)[1:]
        theta = np.linalg.lstsq(np.vstack((z, penalty)), np.concatenate((y, np.zeros(8))), rcond=None)[0]
        want = error(z, y, theta), error(designs["degree8"](vx), vy, theta)
        assert np.allclose(found["validation", "degree8", len(x), lam][:2], want, rtol=1e-5, atol=2e-6)
        best = min(best or (np.inf,), (want[1], lam, error(designs["degree8"](tx), ty, theta)))
    assert abs(found["test", "degree8", len(x), best[1]][2] - best[2]) < 2e-6 + 1e-5 * best[2]


def test_standardize_without_training_rows(spark, tmp_path):
    rows = [(1, "clinic", "test", None, [1.0] * 8, 0.0)]
    spark.createDataFrame(rows, "point_id long, dataset string, split string, name string, features array<double>, label double") \
        .write.parquet(f"{tmp_path}/points.parquet")
    assert regression.standardize(spark, str(tmp_path)).first()["features"] == [0.0] * 8
