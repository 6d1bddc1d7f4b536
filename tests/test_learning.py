"""Numeric checks of the learning operators against NumPy, brute force and invariants."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from corvid.functions.vectors import monomials
from corvid.operators import anomaly as AN
from corvid.operators import clustering as KM
from corvid.operators import linear as LN
from corvid.operators import network as NN
from corvid.operators import pca as PC
from corvid.operators import recommend as RC
from corvid.plans import unsupervised


def _frame(spark, x, y):
    rows = [(i, [float(v) for v in xi], float(yi)) for i, (xi, yi) in enumerate(zip(x, y))]
    return spark.createDataFrame(rows, "point_id long, features array<double>, label double")


def test_cross_features_example(spark):
    df = spark.createDataFrame([([2.0, 3.0],)], "f array<double>")
    got = df.select(monomials(F.get(F.col("f"), 0), F.get(F.col("f"), 1), 2)).first()[0]
    assert got == [1.0, 2.0, 3.0, 4.0, 6.0, 9.0]


def test_logistic_cost_at_zero_is_ln2_and_newton_matches_numpy(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(200, 2))
    y = (x @ [1.5, -2.0] + 0.3 + rng.normal(size=200) > 0).astype(float)
    df = _frame(spark, x, y)
    design = F.concat(F.array(F.lit(1.0)), F.col("features"))
    row = LN.logistic_cost_gradient(df, design, F.col("label"), [0, 0, 0]).first()
    assert abs(row.cost - math.log(2)) < 1e-12
    lam = 1.0
    theta = LN.logistic_newton(df, design, F.col("label"), 3, lam)
    z = np.hstack([np.ones((200, 1)), x])
    th = np.zeros(3)
    for _ in range(50):
        p = 1 / (1 + np.exp(-z @ th))
        g = z.T @ (p - y) / 200 + lam / 200 * np.r_[0, th[1:]]
        h = (z * (p * (1 - p))[:, None]).T @ z / 200 + lam / 200 * np.diag([0, 1, 1])
        th -= np.linalg.solve(h, g)
    assert np.allclose(theta, th, atol=1e-8)


def test_ridge_and_least_norm_solves(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(50, 2))
    y = x @ [2.0, -1.0] + 0.5
    df = _frame(spark, x, y)
    mom = LN.moments(df, F.concat(F.array(F.lit(1.0)), F.col("features")), F.col("label"), 3)
    assert np.allclose(LN.least_squares(mom), [0.5, 2.0, -1.0])
    one = LN.moments(df.limit(1), F.concat(F.array(F.lit(1.0)), F.col("features")), F.col("label"), 3)
    theta = LN.least_squares(one)
    z = np.r_[1.0, np.array(df.limit(1).first().features)]
    assert np.allclose(theta, z * one.Zty[0] / (z @ z) / z[0])


def test_network_gradient_matches_finite_differences(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(16, 2))
    y = rng.integers(1, 5, size=16)
    df = _frame(spark, x, y)
    t1, t2 = rng.normal(size=(4, 3)) * 0.5, rng.normal(size=(4, 5)) * 0.5
    cost, g1, g2 = NN.cost_gradient(df, t1, t2, 1.5)
    eps = 1e-5

    def local(a, b):
        n = len(x)
        h = 1 / (1 + np.exp(-(np.hstack([np.ones((n, 1)), x]) @ a.T)))
        o = 1 / (1 + np.exp(-(np.hstack([np.ones((n, 1)), h]) @ b.T)))
        yk = (y[:, None] == np.arange(1, 5)[None, :]).astype(float)
        reg = (a[:, 1:] ** 2).sum() + (b[:, 1:] ** 2).sum()
        return -(yk * np.log(o) + (1 - yk) * np.log(1 - o)).sum() / n + 1.5 / (2 * n) * reg

    assert abs(cost - local(t1, t2)) < 1e-10
    for (i, j) in [(0, 0), (2, 1), (3, 2)]:
        d = np.zeros_like(t1)
        d[i, j] = eps
        assert abs((local(t1 + d, t2) - local(t1 - d, t2)) / (2 * eps) - g1[i, j]) < 1e-8
        d2 = np.zeros_like(t2)
        d2[i, j] = eps
        assert abs((local(t1, t2 + d2) - local(t1, t2 - d2)) / (2 * eps) - g2[i, j]) < 1e-8


def test_select_threshold_matches_brute_force(spark):
    rng = np.random.default_rng(4)
    p = np.concatenate([rng.uniform(0, 1e-3, 20), rng.uniform(0, 1, 200)])
    y = np.r_[np.ones(20), np.zeros(200)]
    y[rng.integers(0, 220, 15)] = 1
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(p, y)], "density double, label double")
    eps, f1 = AN.select_threshold(df)
    best_e, best = 0.0, 0.0
    lo, hi = p.min(), p.max()
    for k in range(1001):
        e = lo + k * (hi - lo) / 1000
        pred = p < e
        tp, fp, fn = (pred & (y == 1)).sum(), (pred & (y == 0)).sum(), (~pred & (y == 1)).sum()
        if tp == 0:
            continue
        prec, rec = tp / (tp + fp), tp / (tp + fn)
        f = 2 * prec * rec / (prec + rec)
        if f > best:
            best, best_e = f, e
    assert eps == best_e and abs(f1 - best) < 1e-12


def test_correlated_density_matches_numpy(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(60, 3)) @ np.array([[1.0, 0.8, 0.0], [0.0, 0.5, 2.0], [0.0, 0.0, 1e-3]]) + 4
    df = _frame(spark, x, np.zeros(60))
    g = AN.fit_correlated(df, "features", 3)
    got = [r[0] for r in df.orderBy("point_id").select(g.log_density(F.col("features"))).collect()]
    off, covariance = x - x.mean(axis=0), np.cov(x.T, bias=True)
    distance = np.einsum("ni,ij,nj->n", off, np.linalg.inv(covariance), off)
    want = -0.5 * (distance + np.linalg.slogdet(covariance)[1] + 3 * math.log(2 * math.pi))
    assert np.allclose(got, want, atol=1e-6)
    # As many distinct rows as features span no volume.
    assert AN.fit_correlated(df.where("point_id < 3"), "features", 3) is None
    assert AN.fit_correlated(df.where("false"), "features", 3) is None


def test_correlated_anomalies_report_their_cutoff(spark, sf001, tmp_path):
    out = str(tmp_path / "cutoff")
    found = unsupervised.correlated_anomalies(spark, sf001, out)
    cutoff = spark.read.parquet(out).first()
    assert 0 < cutoff["f1"] <= 1
    wrong = found.where(F.col("anomaly") != (F.exp("log_density") < cutoff["epsilon"])).count()
    assert wrong == 0 and found.where("anomaly").count() > 0


def test_kmeans_update_keeps_empty_cluster(spark):
    df = _frame(spark, [[0.0, 0.0], [1.0, 0.0], [10.0, 10.0]], [0, 0, 0])
    cents = [[0.0, 0.0], [10.0, 10.0], [100.0, 100.0]]
    new, counts = KM.update(df, "features", KM.nearest(F.col("features"), cents), cents)
    assert new == [[0.5, 0.0], [10.0, 10.0], [100.0, 100.0]] and counts == [2, 1, 0]


def test_pca_full_rank_round_trip(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(60, 4)) @ rng.normal(size=(4, 4))
    df = _frame(spark, x, np.zeros(60))
    model = PC.fit(df, "features", 4)
    rec = {r.point_id: r.recovered for r in PC.recover(df, model, 4).collect()}
    z = model.scaler.apply_values(x)
    assert all(np.allclose(rec[i], z[i], atol=1e-9) for i in range(60))
    assert np.all(np.diff(model.eigenvalues) <= 1e-12)


def test_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(6)
    users = spark.createDataFrame([(u, rng.normal(size=3).tolist()) for u in range(20)], "user_id long, factors array<double>")
    ids = np.arange(100, 140, dtype=np.int64)
    fac = rng.normal(size=(40, 3))
    bias = np.round(rng.normal(size=40), 1)
    fac[5] = fac[6]
    bias[5] = bias[6]
    items = spark.createDataFrame([(int(i), f.tolist(), float(b)) for i, f, b in zip(ids, fac, bias)],
                                  "item_id long, factors array<double>, bias double")
    got = RC.top_k(users, items, 5).where(F.col("rank") <= 5).collect()
    old_block = RC.ITEM_BLOCK
    RC.ITEM_BLOCK = 7
    try:
        blocked = RC.top_k(users, items, 5).where(F.col("rank") <= 5).collect()
    finally:
        RC.ITEM_BLOCK = old_block
    assert sorted(map(tuple, got)) == sorted(map(tuple, blocked))
    ufac = {r.user_id: np.array(r.factors) for r in users.collect()}
    for u, t in ufac.items():
        s = fac @ t + bias
        order = sorted(range(40), key=lambda i: (-s[i], ids[i]))[:5]
        mine = sorted((r.rank, r.item_id) for r in got if r.user_id == u)
        assert [i for _, i in mine] == [int(ids[i]) for i in order]


def test_als_lowers_objective(spark):
    rng = np.random.default_rng(7)
    rows = [(int(u), int(i), float(rng.integers(1, 6))) for u in range(30) for i in range(15) if rng.random() < 0.4]
    obs = spark.createDataFrame(rows, "user_id long, item_id long, rating double")
    centred = RC.center(obs)
    items, users = RC.fit_factors(centred, rank=3, lam=1.0)
    zero_obj = 0.5 * centred.agg(F.sum(F.col("centered") ** 2)).first()[0]
    assert RC.objective(centred, items, users, 1.0, rank=3) < zero_obj


def _svm_dual_reference(z, y, c, iters=20000):
    """Maximal-violating-pair coordinate ascent on the SVM dual (a small brute-force reference)."""
    k = z[:, 1:] @ z[:, 1:].T
    q = k * np.outer(y, y)
    a = np.zeros(len(y))
    for _ in range(iters):
        grad = 1 - q @ a
        up = ((y > 0) & (a < c)) | ((y < 0) & (a > 0))
        lo = ((y > 0) & (a > 0)) | ((y < 0) & (a < c))
        v = y * grad
        i = np.where(up)[0][np.argmax(v[up])]
        j = np.where(lo)[0][np.argmin(v[lo])]
        if v[i] - v[j] < 1e-13:
            break
        t = (v[i] - v[j]) / max(k[i, i] + k[j, j] - 2 * k[i, j], 1e-15)
        t = min(t, (c - a[i]) if y[i] > 0 else a[i], a[j] if y[j] > 0 else (c - a[j]))
        a[i] += y[i] * t
        a[j] -= y[j] * t
    return (a * y) @ z[:, 1:]


def test_svm_primal_matches_dual(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(60, 2)) * [3.0, 1.0]
    y01 = (x @ [1.0, -2.0] + rng.normal(size=60) > 0.5).astype(float)
    df = _frame(spark, x, y01)
    theta = LN.svm_primal(df, F.concat(F.array(F.lit(1.0)), F.col("features")), F.col("label"), 3, 1.0)
    z = np.hstack([np.ones((60, 1)), x])
    w = _svm_dual_reference(z, y01 * 2 - 1, 1.0)
    assert np.allclose(theta[1:], w, atol=1e-6)


def test_image_compression_laws(spark, sf0001):
    from corvid.plans import unsupervised

    out = unsupervised.image_compression(spark, sf0001).toPandas()
    px = spark.read.parquet(f"{sf0001}/image_pixels.parquet").dropDuplicates(["image_id", "y", "x"]).toPandas()
    merged = out.merge(px, on=["image_id", "y", "x"], suffixes=("_out", "_in"))
    assert len(out) == len(px) == len(merged)
    for _, g in merged.groupby("image_id"):
        colours = g[["red_out", "green_out", "blue_out"]].drop_duplicates().to_numpy()
        assert len(colours) <= 16
        own = g[["red_in", "green_in", "blue_in"]].to_numpy() / 255.0
        d = ((own[:, None, :] - colours[None, :, :]) ** 2).sum(-1)
        got = ((own - g[["red_out", "green_out", "blue_out"]].to_numpy()) ** 2).sum(-1)
        assert np.all(got <= d.min(axis=1) + 1e-12)


def test_car_clusters_laws(spark, sf001):
    from collections import Counter

    from corvid.plans import unsupervised

    rows = unsupervised.car_clusters(spark, sf001).collect()
    cars = spark.read.parquet(f"{sf001}/points.parquet").where("dataset = 'cars'").toPandas()
    cars = cars[cars.features.map(lambda f: len(f) == 11 and all(v == v for v in f))]
    assert len(rows) <= 4
    listed = Counter(n for r in rows for n in r.names)
    assert listed == Counter(cars.name)
    assert all(list(r.names) == sorted(r.names) for r in rows)
    assert len({r.cluster for r in rows}) == len(rows)


def test_lloyd_rounds_never_raise_the_objective(spark, sf001):
    from corvid.plans import unsupervised

    hist = unsupervised.kmeans_history(spark, sf001).toPandas()
    pts = spark.read.parquet(f"{sf001}/points.parquet").where("dataset = 'servers'").toPandas()
    x = np.vstack([f for f in pts.features if len(f) == 2 and all(v == v for v in f)])

    def objective(cents):
        return ((x[:, None, :] - cents[None, :, :]) ** 2).sum(-1).min(1).sum()

    values = [objective(np.vstack(g.sort_values("cluster").centroid.values)) for _, g in hist.groupby("round")]
    assert all(b <= a + 1e-9 for a, b in zip(values, values[1:]))


def test_pca_fit_orthonormal_and_signed(spark, sf001):
    from corvid.plans import unsupervised

    rows = sorted(unsupervised.pca_fit(spark, sf001).collect(), key=lambda r: r.component)
    u = np.array([r.vector for r in rows]).T
    assert np.allclose(u.T @ u, np.eye(u.shape[1]), atol=1e-9)
    assert all(a >= b - 1e-12 for a, b in zip([r.eigenvalue for r in rows], [r.eigenvalue for r in rows][1:]))
    for j in range(u.shape[1]):
        col = u[:, j]
        first = int(np.argmax(np.abs(col) >= np.abs(col).max() - 1e-9))
        assert col[first] > 0
