"""The factor fit: both ways of placing the items agree, with one hot item and one hot user."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from corvid.operators import recommend


def test_copied_and_joined_items_agree(spark, monkeypatch):
    pick = np.random.default_rng(2)
    cells = {(u, i): float(pick.normal()) for u in range(60) for i in range(25) if i == 3 or u == 5 or pick.random() < 0.15}
    centred = spark.createDataFrame([(*k, v) for k, v in cells.items()], "user_id long, item_id long, centered double")
    monkeypatch.setattr(recommend, "RATINGS_AT_ONCE", 30)
    copied = recommend.fit_factors(centred, rank=3, lam=1.0)
    monkeypatch.setattr(recommend, "BROADCAST_BYTES", 0)
    joined = recommend.fit_factors(centred, rank=3, lam=1.0)
    for ours, theirs, key in zip(copied, joined, ("item_id", "user_id")):
        a, b = ({r[key]: r["factors"] for r in side.collect()} for side in (ours, theirs))
        assert a.keys() == b.keys() and all(np.allclose(a[k], b[k], atol=1e-6) for k in a)
    cost = recommend.objective(centred, *copied, 1.0, rank=3)
    assert cost < 0.5 * centred.agg(F.sum(F.col("centered") ** 2)).first()[0]


def test_a_sweep_solves_items_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(recommend, "ITEMS_SOLVED", 2)
    pick = np.random.default_rng(4)
    seen = pick.random((30, 7)) < 0.4
    seen[np.arange(30), np.arange(30) % 7] = True
    values, items = pick.normal(size=seen.shape), pick.normal(size=(7, 3))
    lists = spark.createDataFrame([(np.flatnonzero(s).tolist(), v[s].tolist()) for s, v in zip(seen, values)],
                                  "places array<int>, values array<double>")

    def solved(other, mask, wanted):
        return np.array([np.linalg.solve(other[m].T @ other[m] + 2 * np.eye(3), other[m].T @ w[m]) for m, w in zip(mask, wanted)])

    users = solved(items, seen, values)
    found, gain, penalty = recommend._solved_items(lists, items, 2.0)
    want = solved(users, seen.T, values.T)
    assert np.allclose(found, want)
    assert np.isclose(penalty, (users ** 2).sum()) and np.isclose(gain, (want * ((values * seen).T @ users)).sum())


def test_split_ratings_take_tasks_by_their_size(spark):
    """A fit reads its training ratings many times, so a few of them are not spread over all shuffle partitions."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "100")
    try:
        ratings = spark.range(60).selectExpr("id % 10 AS user_id", "id div 10 AS item_id", "1.0 + id % 5 AS rating", "timestamp_seconds(id) AS rated_at")
        train, held_out = recommend.split_latest(ratings, spark.range(6).toDF("item_id"))
        assert (train.count(), held_out.count()) == (50, 10)
        assert train.rdd.getNumPartitions() < 20 and held_out.rdd.getNumPartitions() < 20
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
