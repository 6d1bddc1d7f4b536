"""Fitted and sampled jobs against independent NumPy formulas over the same rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from corvid.operators import features as FT
from corvid.plans import links as L
from corvid.plans import regression as R
from corvid.plans import unsupervised as U


def _points(spark, root, dataset, width, split=None, labelled=False):
    """(ids, features, labels) of the well-formed rows of one data set, by point_id."""
    df = spark.read.parquet(f"{root}/points.parquet").where(F.col("dataset") == dataset)
    rows = [r for r in df.orderBy("point_id").collect()
            if r.features is not None and len(r.features) == width and None not in r.features
            and split in (None, r.split) and not (labelled and r.label is None)]
    return (np.array([r.point_id for r in rows]), np.array([r.features for r in rows], float).reshape(-1, width),
            np.array([np.nan if r.label is None else r.label for r in rows]))


@pytest.fixture(scope="module")
def dam(spark, sf0001):
    """Splits of the dam rows with scaled powers, and the scaling."""
    splits = {s: _points(spark, sf0001, "dam", 1, s, True) for s in ("train", "validation")}
    powers = splits["train"][1] ** np.arange(1, 9)
    mean, std = powers.mean(0), powers.std(0, ddof=1)

    def design(x):
        return np.hstack([np.ones((len(x), 1)), (x ** np.arange(1, 9) - mean) / std])

    return splits, design


def _ridge(z, y, lam):
    return np.linalg.lstsq(z.T @ z + lam * np.diag([0.0] + [1.0] * (z.shape[1] - 1)), z.T @ y, rcond=None)[0]


def _half_mse(z, y, theta):
    return ((z @ theta - y) ** 2).mean() / 2


def test_ridge_fit_and_prediction(spark, sf0001, dam):
    splits, design = dam
    _, x, y = splits["train"]
    theta = _ridge(design(x), y, 1.0)
    got = [r.theta for r in R.ridge_fit(spark, sf0001).orderBy("term").collect()]
    assert np.allclose(got, theta, rtol=1e-6)
    ids, every, _ = _points(spark, sf0001, "dam", 1)
    scored = {r.point_id: r.prediction for r in R.linear_predict(spark, sf0001).collect()}
    assert set(scored) == set(ids.tolist())
    assert np.allclose([scored[i] for i in ids.tolist()], design(every) @ theta, rtol=1e-6)


def test_learning_and_validation_curves(spark, sf0001, dam):
    splits, design = dam
    (_, x, y), (_, xv, yv) = splits["train"], splits["validation"]
    line, line_v = np.hstack([np.ones_like(x), x]), np.hstack([np.ones_like(xv), xv])
    curve = R.learning_curve(spark, sf0001).orderBy("size").collect()
    assert curve[-1]["size"] == len(x)
    for r in curve:
        n = r["size"]
        theta = np.linalg.lstsq(line[:n], y[:n], rcond=None)[0]
        assert np.isclose(r.train_error, _half_mse(line[:n], y[:n], theta), atol=1e-6)
        assert np.isclose(r.validation_error, _half_mse(line_v, yv, theta), rtol=1e-6)
    for r in R.validation_curve(spark, sf0001).where("lambda >= 0.01").collect():
        theta = _ridge(design(x), y, r["lambda"])
        assert np.isclose(r.train_error, _half_mse(design(x), y, theta), rtol=1e-5)
        assert np.isclose(r.validation_error, _half_mse(design(xv), yv, theta), rtol=1e-5)


def test_least_squares_on_raw_features(spark, sf0001):
    _, x, y = _points(spark, sf0001, "housing", 2, labelled=True)
    theta = np.linalg.lstsq(np.hstack([np.ones((len(x), 1)), x]), y, rcond=None)[0]
    got = [r.theta for r in R.linear_least_squares(spark, sf0001).orderBy("term").collect()]
    assert np.allclose(got, theta, rtol=1e-5)


def test_samples(spark, sf0001):
    ids, _, _ = _points(spark, sf0001, "digits", 400)
    picked = [r.point_id for r in R.sample_rows(spark, sf0001).collect()]
    assert len(set(picked)) == len(picked) == min(100, len(ids))
    assert picked == [r.point_id for r in R.sample_rows(spark, sf0001).collect()]
    starts = U.kmeans_init(spark, sf0001).collect()
    assert len({r.point_id for r in starts}) == 3 and {r.cluster for r in starts} == {1, 2, 3}


def test_sample_with_replacement(spark):
    df = spark.range(5).withColumn("value", F.col("id") * 10)
    rows = FT.sample_with_replacement(df, 2000, 1, "id").collect()
    assert sorted(r.draw for r in rows) == list(range(2000)) and all(r.value == r.id * 10 for r in rows)
    counts = np.bincount([r.id for r in rows], minlength=5)
    assert np.all(np.abs(counts - 400) < 100)
    again = FT.sample_with_replacement(df.repartition(7), 2000, 1, "id").collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, rows))
    assert FT.sample_with_replacement(df.limit(0), 3, 1, "id").count() == 0


def test_malformed_lines_are_set_aside(spark, sf0001, tmp_path):
    expected = L.parsed_links(spark, sf0001).malformed.count()
    for job in (L.orphan_pages, L.top_popular_links):
        job(spark, sf0001, malformed_out=str(tmp_path / job.__name__))
        assert spark.read.parquet(str(tmp_path / job.__name__)).count() == expected


def test_image_job_leaves_no_cache(spark, sf0001):
    before = spark.sparkContext._jsc.getPersistentRDDs().size()
    U.image_compression(spark, sf0001).count()
    assert spark.sparkContext._jsc.getPersistentRDDs().size() <= before
