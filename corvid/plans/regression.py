"""Regression, feature-preparation and logistic jobs over the ``points`` table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.functions.ordering import with_positions
from corvid.functions.vectors import monomials, powers, sigmoid
from corvid.operators import features as FT
from corvid.operators import linear as LN
from corvid.operators import triangles as TR
from corvid.tables import read_table

DAM_DEGREE = 8


def _points(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "points")


def _rows(spark, root, dataset, width, split=None, labelled=False) -> DataFrame:
    return FT.dataset_rows(_points(spark, root), dataset, width, split, labelled)


def _intercept(arr) -> F.Column:
    return F.concat(F.array(F.lit(1.0)), arr)


# ---------------------------------------------------------------- features


def power_features(spark: SparkSession, root: str, degree: int = DAM_DEGREE) -> DataFrame:
    """The dam water level expanded to its powers 1..degree."""
    return _rows(spark, root, "dam", 1).select("point_id", powers(F.get(F.col("features"), 0), degree).alias("features"))


def cross_features(spark: SparkSession, root: str, degree: int = 6) -> DataFrame:
    """All monomials of the two microchip results up to ``degree``, constant first."""
    f = F.col("features")
    return _rows(spark, root, "microchips", 2).select("point_id", monomials(F.get(f, 0), F.get(f, 1), degree).alias("features"))


def assemble_features(spark: SparkSession, root: str) -> DataFrame:
    """Digit design rows: intercept plus 400 pixels, and a one-hot target over ten classes."""
    rows = _rows(spark, root, "digits", 400).where(F.col("label").between(1, 10))
    return rows.select("point_id", "split", _intercept(F.col("features")).alias("features"),
                       FT.one_hot(F.col("label"), 10).alias("target"))


def standardize(spark: SparkSession, root: str) -> DataFrame:
    """Clinic measures z-scored with the training split's means and sample deviations."""
    rows = _rows(spark, root, "clinic", 8)
    scaler = FT.fit_scaler(rows.where(F.col("split") == "train"), width=8)
    return rows.select("point_id", "split", scaler.apply(F.col("features")).alias("features"))


def standardize_statistics(spark: SparkSession, root: str) -> DataFrame:
    """The clinic training means and sample deviations used by ``standardize``, kept for later scoring."""
    rows = _rows(spark, root, "clinic", 8)
    return FT.fit_scaler(rows.where(F.col("split") == "train"), width=8).to_frame(spark)


def sample_rows(spark: SparkSession, root: str, k: int = 100, seed: int = 0) -> DataFrame:
    """``k`` distinct digit rows drawn uniformly without replacement, from a seed."""
    pop = _points(spark, root).where(F.col("dataset") == "digits").select("point_id", "features", "label")
    return FT.sample_without_replacement(pop, k, seed, "point_id")


# ---------------------------------------------------------------- linear regression


def _dam_design(spark, root):
    """Scaled powers of the dam level with an intercept, scaled by training statistics."""
    train = _rows(spark, root, "dam", 1, "train", labelled=True)
    scaler = FT.fit_scaler(train.select(powers(F.get(F.col("features"), 0), DAM_DEGREE).alias("features")), width=DAM_DEGREE)
    design = _intercept(scaler.apply(powers(F.get(F.col("features"), 0), DAM_DEGREE)))
    return scaler, design


def linear_cost_gradient(spark: SparkSession, root: str, theta=(1.0, 1.0), lam: float = 1.0) -> DataFrame:
    """Regularized cost and gradient of a straight line on the dam training rows."""
    rows = _rows(spark, root, "dam", 1, "train", labelled=True)
    out = LN.linear_cost_gradient(rows, _intercept(F.col("features")), F.col("label"), theta, lam)
    return out.select("cost", "grad0", "grad1")


def cost_surface(spark: SparkSession, root: str, size: int = 100) -> DataFrame:
    """Cost of the profit line over a size x size grid of intercept and slope.

    The rows are summarized once into moments; the grid is a distributed range
    whose cost is a closed-form expression of those moments.
    """
    rows = _rows(spark, root, "profit", 1, labelled=True)
    mom = LN.moments(rows, _intercept(F.col("features")), F.col("label"), 2)
    grid = spark.range(size * size).select((F.col("id") / size).cast("int").alias("i"),
                                           (F.col("id") % size).cast("int").alias("j"))
    t0 = F.lit(-10.0) + F.lit(20.0) * F.col("i") / F.lit(size - 1.0)
    t1 = F.lit(-1.0) + F.lit(5.0) * F.col("j") / F.lit(size - 1.0)
    a, b = mom.ZtZ, mom.Zty
    sse = (t0 * t0 * F.lit(a[0, 0]) + F.lit(2.0) * t0 * t1 * F.lit(a[0, 1]) + t1 * t1 * F.lit(a[1, 1])
           - F.lit(2.0) * (t0 * F.lit(b[0]) + t1 * F.lit(b[1])) + F.lit(mom.yty))
    return grid.select("i", "j", t0.alias("theta0"), t1.alias("theta1"),
                       (sse / F.lit(2.0 * mom.m)).alias("cost"))


def profit_descent(spark: SparkSession, root: str, steps: int = 1500, alpha: float = 0.01) -> DataFrame:
    """Batch gradient descent on the profit line; cost and theta after every step."""
    rows = _rows(spark, root, "profit", 1, labelled=True)
    mom = LN.moments(rows, _intercept(F.col("features")), F.col("label"), 2)
    _, history = LN.descent(mom, alpha, steps)
    data = [(s, float(c), float(t[0]), float(t[1])) for s, c, t in history]
    return spark.createDataFrame(data, "step int, cost double, theta0 double, theta1 double")


def housing_price(spark: SparkSession, root: str, area: float = 1650.0, bedrooms: float = 3.0,
                  steps: int = 50, alpha: float = 0.6) -> DataFrame:
    """Price of one house by scaled gradient descent and by the normal equation."""
    rows = _rows(spark, root, "housing", 2, labelled=True)
    scaler = FT.fit_scaler(rows)
    scaled = LN.moments(rows, _intercept(scaler.apply(F.col("features"))), F.col("label"), 3)
    theta_d, _ = LN.descent(scaled, alpha, steps)
    query = np.concatenate([[1.0], scaler.apply_values(np.array([area, bedrooms]))])
    raw = LN.moments(rows, _intercept(F.col("features")), F.col("label"), 3)
    theta_n = LN.least_squares(raw)
    data = [("descent", float(query @ theta_d)),
            ("normal_equation", float(np.array([1.0, area, bedrooms]) @ theta_n))]
    return spark.createDataFrame(data, "method string, price double")


def housing_descent(spark: SparkSession, root: str, steps: int = 50, alpha: float = 0.6,
                    tolerance: float | None = None) -> DataFrame:
    """Cost and theta after every step of the scaled housing descent (optionally stopping
    once the cost moves by at most ``tolerance``)."""
    rows = _rows(spark, root, "housing", 2, labelled=True)
    scaler = FT.fit_scaler(rows)
    scaled = LN.moments(rows, _intercept(scaler.apply(F.col("features"))), F.col("label"), 3)
    _, history = LN.descent(scaled, alpha, steps, tolerance=tolerance)
    data = [(s, float(c), [float(v) for v in t]) for s, c, t in history]
    return spark.createDataFrame(data, "step int, cost double, theta array<double>")


def linear_least_squares(spark: SparkSession, root: str) -> DataFrame:
    """Closed-form least squares of house price on area and bedrooms (least-norm if singular)."""
    rows = _rows(spark, root, "housing", 2, labelled=True)
    theta = LN.least_squares(LN.moments(rows, _intercept(F.col("features")), F.col("label"), 3))
    return spark.createDataFrame([(i, float(t)) for i, t in enumerate(theta)], "term int, theta double")


def ridge_fit(spark: SparkSession, root: str, lam: float = 1.0) -> DataFrame:
    """Exact ridge fit of dam outflow on scaled powers 1..8 of the water level."""
    theta, _ = _ridge(spark, root, lam)
    return spark.createDataFrame([(i, float(t)) for i, t in enumerate(theta)], "term int, theta double")


def ridge_model(spark: SparkSession, root: str, lam: float = 1.0) -> DataFrame:
    """The ridge model with its scaling: theta per term and the training mean and deviation
    of each power (term 0 is the intercept and has no scaling)."""
    scaler, design = _dam_design(spark, root)
    theta, _ = _ridge(spark, root, lam)
    rows = [(0, float(theta[0]), None, None)] + [
        (k, float(theta[k]), float(scaler.mean[k - 1]), float(scaler.std[k - 1])) for k in range(1, len(theta))]
    return spark.createDataFrame(rows, "term int, theta double, mean double, std double")


def _ridge(spark, root, lam):
    scaler, design = _dam_design(spark, root)
    train = _rows(spark, root, "dam", 1, "train", labelled=True)
    return LN.least_squares(LN.moments(train, design, F.col("label"), DAM_DEGREE + 1), lam), design


def linear_predict(spark: SparkSession, root: str, lam: float = 1.0) -> DataFrame:
    """Every dam row scored by the ridge model after the training expansion and scaling."""
    theta, design = _ridge(spark, root, lam)
    pred = F.lit(0.0)
    for i, t in enumerate(theta):
        pred = pred + F.get(design, i) * F.lit(float(t))
    return _rows(spark, root, "dam", 1).select("point_id", "split", pred.alias("prediction"))


def _prefix_sizes(m: int) -> list[int]:
    sizes, n = [], 1
    while n < m:
        sizes.append(n)
        n *= 2
    return sizes + [m] if m > 0 else []


def _curve(spark, root, design, d, lam=0.0):
    """Train/validation errors of fits on growing prefixes (by point_id) of the training rows."""
    train = _rows(spark, root, "dam", 1, "train", labelled=True)
    val = _rows(spark, root, "dam", 1, "validation", labelled=True)
    ranked = with_positions(train, "point_id")
    m = ranked.count()
    sizes = _prefix_sizes(m)
    # Bucket b holds the rows with sizes[b-1] < position <= sizes[b].
    bucket = F.lit(0)
    for k, s in enumerate(sizes[:-1]):
        bucket = F.when(F.col("position") > F.lit(s), F.lit(k + 1)).otherwise(bucket)
    per_bucket = LN.moments(ranked, design, F.col("label"), d, group=bucket)
    vmom = LN.moments(val, design, F.col("label"), d)
    out, acc = [], None
    for k, s in enumerate(sizes):
        part = per_bucket.get(k)
        if part is not None:
            acc = part if acc is None else acc + part
        theta = LN.least_squares(acc, lam)
        out.append((s, acc.half_mse(theta), vmom.half_mse(theta)))
    return out


def learning_curve(spark: SparkSession, root: str) -> DataFrame:
    """Errors of straight-line fits on prefixes of 1, 2, 4, ... and all training rows."""
    rows = _curve(spark, root, _intercept(F.col("features")), 2)
    return spark.createDataFrame(rows, "size bigint, train_error double, validation_error double")


LAMBDAS = [0.0, 0.001, 0.003, 0.01, 0.03, 0.1, 0.3, 1.0, 3.0, 10.0]


def validation_curve(spark: SparkSession, root: str, lambdas=tuple(LAMBDAS)) -> DataFrame:
    """Unpenalized train and validation error of degree-8 fits for each lambda."""
    _, design = _dam_design(spark, root)
    by_split = LN.moments(_rows(spark, root, "dam", 1, labelled=True), design, F.col("label"),
                          DAM_DEGREE + 1, group=F.col("split"))
    train, val = by_split["train"], by_split.get("validation")
    out = []
    for lam in lambdas:
        theta = LN.least_squares(train, lam)
        out.append((float(lam), train.half_mse(theta), val.half_mse(theta) if val else None))
    return spark.createDataFrame(out, "lambda double, train_error double, validation_error double")


def dam_bias_variance(spark: SparkSession, root: str) -> DataFrame:
    """Bias and variance of straight-line and degree-8 fits of the dam data, one row per fit.

    ``learning``: both models on the first 1, 2, ... and all training rows by point_id, without a
    penalty.  ``validation``: the degree-8 model on all training rows for each lambda.  ``test``: the
    same at the lambda with the lowest validation error (the smallest if tied), with its test error.
    """
    by_split = {split: _rows(spark, root, "dam", 1, split, labelled=True) for split in ("train", "validation", "test")}
    _, powers_design = _dam_design(spark, root)
    models = {"linear": (_intercept(F.col("features")), 2), "degree8": (powers_design, DAM_DEGREE + 1)}
    curves, factors = [], {}
    for model, (design, width) in models.items():
        factors = {split: TR.table_triangle(rows, design, F.col("label"), width) for split, rows in by_split.items()}
        curve = TR.prefix_errors(by_split["train"], "point_id", design, F.col("label"), width, factors["validation"])
        curves.append(curve.select(F.lit("learning").alias("study"), F.lit(model).alias("model"), "size", F.lit(0.0).alias("lambda"),
                                   "train_error", "validation_error", F.lit(None).cast("double").alias("test_error")))
    (train, size), fits = factors["train"], []
    for lam in LAMBDAS if size else []:
        theta = TR.fit(train, lam)
        errors = [TR.half_mse(*factors[split], theta) for split in ("train", "validation", "test")]
        fits.append((lam, *(None if e is None else round(e, 6) for e in errors)))
    rows = [("validation", "degree8", size, lam, fitted, judged, None) for lam, fitted, judged, _ in fits]
    judged = [f for f in fits if f[2] is not None]
    if judged:
        rows.append(("test", "degree8", size, *min(judged, key=lambda f: (f[2], f[0]))))
    single = spark.createDataFrame(rows, "study string, model string, size long, lambda double, train_error double, "
                                         "validation_error double, test_error double")
    table = curves[0].unionByName(curves[1]).unionByName(single)
    return table.withColumns({c: F.round(c, 6) for c in ("train_error", "validation_error", "test_error")})


# ---------------------------------------------------------------- logistic regression

ADMIT_THETA = (-25.16, 0.206, 0.201)


def logistic_cost_gradient(spark: SparkSession, root: str, theta=(-24.0, 0.2, 0.2)) -> DataFrame:
    rows = _rows(spark, root, "admissions", 2, labelled=True)
    return LN.logistic_cost_gradient(rows, _intercept(F.col("features")), F.col("label"), theta)


def _admit_prob(theta=ADMIT_THETA):
    f = F.col("features")
    return sigmoid(F.lit(theta[0]) + F.lit(theta[1]) * F.get(f, 0) + F.lit(theta[2]) * F.get(f, 1))


def logistic_predict(spark: SparkSession, root: str, theta=ADMIT_THETA) -> DataFrame:
    p = _admit_prob(theta)
    return _rows(spark, root, "admissions", 2).select(
        "point_id", p.alias("probability"), (p >= 0.5).cast("int").alias("prediction"))


def accuracy(spark: SparkSession, root: str, theta=ADMIT_THETA) -> DataFrame:
    rows = _rows(spark, root, "admissions", 2, labelled=True)
    hit = ((_admit_prob(theta) >= 0.5).cast("double") == F.col("label")).cast("double")
    return rows.agg((F.avg(hit) * 100).alias("accuracy_pct"), (F.lit(1.0) - F.avg(hit)).alias("error_rate"))


def admissions_logistic(spark: SparkSession, root: str) -> DataFrame:
    """Unregularized logistic fit of admission on two exam scores."""
    rows = _rows(spark, root, "admissions", 2, labelled=True)
    theta = LN.logistic_newton(rows, _intercept(F.col("features")), F.col("label"), 3)
    prob = float(1 / (1 + np.exp(-(theta @ np.array([1.0, 45.0, 85.0])))))
    hit = ((_admit_prob(theta) >= 0.5).cast("double") == F.col("label")).cast("double")
    acc = rows.agg(F.avg(hit)).first()[0]
    data = [("theta0", float(theta[0])), ("theta1", float(theta[1])), ("theta2", float(theta[2])),
            ("prob_45_85", prob), ("train_accuracy", float(acc) if acc is not None else None)]
    return spark.createDataFrame(data, "name string, value double")


def microchip_logistic(spark: SparkSession, root: str, lam: float = 1.0) -> DataFrame:
    """Regularized logistic fit on the 28 degree-6 monomials of two test results."""
    rows = _rows(spark, root, "microchips", 2, labelled=True)
    f = F.col("features")
    theta = LN.logistic_newton(rows, monomials(F.get(f, 0), F.get(f, 1), 6), F.col("label"), 28, lam)
    return spark.createDataFrame([(i + 1, float(t)) for i, t in enumerate(theta)], "term int, theta double")


def _sql_rows(dataset: str, width: int, extra: str = "") -> str:
    """Rows of one data set whose features are exactly ``width`` non-null numbers."""
    return (f"SELECT * FROM points WHERE dataset = '{dataset}' AND len(features) = {width} "
            f"AND list_bool_and(list_transform(features, lambda v: v IS NOT NULL)) {extra}")


POWER_FEATURES_SQL = f"""
SELECT point_id, list_transform(range(1, 9), lambda p: pow(features[1], p)) AS features
FROM ({_sql_rows('dam', 1)})
"""

CROSS_FEATURES_SQL = f"""
SELECT point_id, flatten(list_transform(range(0, 7), lambda i: list_transform(range(0, i + 1),
         lambda j: pow(features[1], i - j) * pow(features[2], j)))) AS features
FROM ({_sql_rows('microchips', 2)})
"""

ASSEMBLE_FEATURES_SQL = f"""
SELECT point_id, split, list_concat([1.0], features) AS features,
       list_transform(range(1, 11), lambda c: CAST(c = CAST(label AS INTEGER) AS INTEGER)) AS target
FROM ({_sql_rows('digits', 400, 'AND label BETWEEN 1 AND 10')})
"""

STANDARDIZE_SQL = f"""
WITH r AS ({_sql_rows('clinic', 8)}),
u AS (SELECT generate_subscripts(features, 1) AS k, unnest(features) AS x FROM r WHERE split = 'train'),
s AS (SELECT k, avg(x) AS mu, stddev_samp(x) AS sd FROM u GROUP BY k),
e AS (SELECT point_id, split, generate_subscripts(features, 1) AS k, unnest(features) AS x FROM r)
SELECT point_id, split, list(CASE WHEN sd > 0 THEN (x - mu) / sd ELSE 0.0 END ORDER BY k) AS features
FROM e JOIN s USING (k) GROUP BY point_id, split
"""

LINEAR_COST_GRADIENT_SQL = f"""
WITH r AS (SELECT features[1] AS x, label AS y, 1.0 + features[1] - label AS e
           FROM ({_sql_rows('dam', 1, "AND split = 'train' AND label IS NOT NULL")}))
SELECT sum(e * e) / (2 * count(*)) + 1.0 / (2 * count(*)) AS cost,
       sum(e) / count(*) AS grad0, sum(e * x) / count(*) + 1.0 / count(*) AS grad1
FROM r
"""

COST_SURFACE_SQL = f"""
WITH r AS (SELECT features[1] AS x, label AS y FROM ({_sql_rows('profit', 1, 'AND label IS NOT NULL')})),
g AS (SELECT CAST(i AS INTEGER) AS i, CAST(j AS INTEGER) AS j, -10 + 20 * i / 99.0 AS t0, -1 + 5 * j / 99.0 AS t1
      FROM range(0, 100) a(i), range(0, 100) b(j))
SELECT i, j, t0 AS theta0, t1 AS theta1, sum((t0 + t1 * x - y) * (t0 + t1 * x - y)) / (2 * count(*)) AS cost
FROM g, r GROUP BY i, j, t0, t1
"""

PROFIT_DESCENT_SQL = f"""
WITH RECURSIVE m AS (
  SELECT count(*) * 1.0 AS n, sum(features[1]) AS sx, sum(features[1] * features[1]) AS sxx,
         sum(label) AS sy, sum(features[1] * label) AS sxy, sum(label * label) AS syy
  FROM ({_sql_rows('profit', 1, 'AND label IS NOT NULL')})
),
d(step, t0, t1) AS (
  SELECT 0, 0.0::DOUBLE, 0.0::DOUBLE
  UNION ALL
  SELECT step + 1,
         t0 - 0.01 / n * (n * t0 + sx * t1 - sy),
         t1 - 0.01 / n * (sx * t0 + sxx * t1 - sxy)
  FROM d, m WHERE step < 1500
)
SELECT CAST(step AS INTEGER) AS step,
       (t0 * t0 * n + 2 * t0 * t1 * sx + t1 * t1 * sxx - 2 * (t0 * sy + t1 * sxy) + syy) / (2 * n) AS cost,
       t0 AS theta0, t1 AS theta1
FROM d, m WHERE step > 0
"""

LOGISTIC_COST_GRADIENT_SQL = f"""
WITH r AS (SELECT features[1] AS a, features[2] AS b, label AS y, -24 + 0.2 * features[1] + 0.2 * features[2] AS z
           FROM ({_sql_rows('admissions', 2, 'AND label IS NOT NULL')})),
p AS (SELECT *, 1 / (1 + exp(-z)) AS p FROM r)
SELECT avg(greatest(z, 0) + ln(1 + exp(-abs(z))) - y * z) AS cost,
       [avg(p - y), avg((p - y) * a), avg((p - y) * b)] AS grad
FROM p
"""

LOGISTIC_PREDICT_SQL = f"""
WITH p AS (SELECT point_id, 1 / (1 + exp(-(-25.16 + 0.206 * features[1] + 0.201 * features[2]))) AS probability
           FROM ({_sql_rows('admissions', 2)}))
SELECT point_id, probability, CAST(probability >= 0.5 AS INTEGER) AS prediction FROM p
"""

ACCURACY_SQL = f"""
WITH p AS (SELECT label, CAST(1 / (1 + exp(-(-25.16 + 0.206 * features[1] + 0.201 * features[2]))) >= 0.5 AS DOUBLE) AS pred
           FROM ({_sql_rows('admissions', 2, 'AND label IS NOT NULL')}))
SELECT 100 * avg(CAST(pred = label AS DOUBLE)) AS accuracy_pct, 1 - avg(CAST(pred = label AS DOUBLE)) AS error_rate FROM p
"""

HOUSING_DESCENT_SQL = f"""
WITH RECURSIVE r AS ({_sql_rows('housing', 2, 'AND label IS NOT NULL')}),
s AS (SELECT avg(features[1]) AS m1, stddev_samp(features[1]) AS s1,
             avg(features[2]) AS m2, stddev_samp(features[2]) AS s2 FROM r),
z AS (SELECT CASE WHEN s1 > 0 THEN (features[1] - m1) / s1 ELSE 0 END AS a,
             CASE WHEN s2 > 0 THEN (features[2] - m2) / s2 ELSE 0 END AS b, label AS y FROM r, s),
m AS (SELECT count(*) * 1.0 AS n, sum(a) AS sa, sum(b) AS sb, sum(a * a) AS saa, sum(a * b) AS sab,
             sum(b * b) AS sbb, sum(y) AS sy, sum(a * y) AS say, sum(b * y) AS sby, sum(y * y) AS syy FROM z),
d(step, t0, t1, t2) AS (
  SELECT 0, 0.0::DOUBLE, 0.0::DOUBLE, 0.0::DOUBLE
  UNION ALL
  SELECT step + 1,
         t0 - 0.6 / n * (n * t0 + sa * t1 + sb * t2 - sy),
         t1 - 0.6 / n * (sa * t0 + saa * t1 + sab * t2 - say),
         t2 - 0.6 / n * (sb * t0 + sab * t1 + sbb * t2 - sby)
  FROM d, m WHERE step < 50
)
SELECT CAST(step AS INTEGER) AS step,
       (n * t0 * t0 + saa * t1 * t1 + sbb * t2 * t2 + 2 * (sa * t0 * t1 + sb * t0 * t2 + sab * t1 * t2)
        - 2 * (sy * t0 + say * t1 + sby * t2) + syy) / (2 * n) AS cost,
       [t0, t1, t2] AS theta
FROM d, m WHERE step > 0
"""
