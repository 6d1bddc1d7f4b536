"""K-means: nearest-centroid assignment, centroid update, seeded Lloyd rounds, and
per-group (per-image) k-means run for all groups at once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from corvid.functions.joins import bounded_broadcast
from corvid.functions.vectors import sq_distance
from corvid.session import checkpointed


def nearest(features: Column, centroids: Sequence[Sequence[float]]) -> Column:
    """1-based number of the nearest centroid (Euclidean), the lowest number on ties.

    The smallest (distance, number) struct wins, so ties go to the lower number;
    the centroids are literals, so no join or shuffle is needed.
    """
    cands = [F.struct(sq_distance(features, c).alias("d"), F.lit(k + 1).alias("k"))
             for k, c in enumerate(centroids)]
    return F.array_min(F.array(*cands))["k"].cast("int")


def update(points: DataFrame, features: str, cluster: Column, centroids: Sequence[Sequence[float]]):
    """New centroids (means of members) and member counts; an empty cluster keeps its centroid."""
    d = len(centroids[0])
    f = F.col(features)
    rows = points.select(cluster.alias("cluster"), f.alias("_f")).groupBy("cluster").agg(
        F.count(F.lit(1)).alias("members"), *[F.avg(F.get(F.col("_f"), i)).alias(f"m{i}") for i in range(d)]).collect()
    found = {r["cluster"]: r for r in rows}
    new, counts = [], []
    for k, c in enumerate(centroids, start=1):
        r = found.get(k)
        if r is None:
            new.append([float(v) for v in c])
            counts.append(0)
        else:
            new.append([float(r[f"m{i}"]) for i in range(d)])
            counts.append(int(r["members"]))
    return new, counts


def lloyd(points: DataFrame, features: str, start: Sequence[Sequence[float]], rounds: int):
    """``rounds`` assign-and-update steps; returns the final centroids and every round's centroids.

    Each round is one aggregate over the (cached) points; only the K centroids
    travel to the driver.
    """
    cached = points.select(features).persist()
    try:
        cents = [list(map(float, c)) for c in start]
        history = [(0, k + 1, list(c)) for k, c in enumerate(cents)]
        for r in range(1, rounds + 1):
            cents, _ = update(cached, features, nearest(F.col(features), cents), cents)
            history += [(r, k + 1, list(c)) for k, c in enumerate(cents)]
        return cents, history
    finally:
        cached.unpersist()


def grouped_kmeans(points: DataFrame, group: str, features: list[str], k: int, rounds: int, seed: int):
    """K-means inside every group at once (e.g. every image), as plain joins and aggregates.

    Start: up to ``k`` distinct feature vectors per group, chosen by a seeded
    hash order.  Each round joins points to their group's centroid list (at most
    ``k`` entries per group), picks the nearest, and averages per (group,
    cluster); an empty cluster keeps its centroid.  Returns the final centroid
    table (group, cluster, features...).
    """
    points = points.persist()
    distinct = points.select(group, *features).distinct()
    h = F.xxhash64(F.lit(int(seed)), F.col(group), *[F.col(c) for c in features])
    w = Window.partitionBy(group).orderBy(h, *features)
    cents = distinct.select(group, *features, F.row_number().over(w).alias("cluster")) \
        .where(F.col("cluster") <= k)
    cents = checkpointed(cents)
    # Centroid lists hold one row per group; decide once whether they can be broadcast.
    small = cents.select(group).distinct().limit(GROUP_BROADCAST_LIMIT + 1).count() <= GROUP_BROADCAST_LIMIT
    # Caches of uncut rounds are materialized by the next checkpoint, then released.
    pending = []
    for r in range(1, rounds + 1):
        assigned = assign_in_group(points, cents, group, features, small)
        means = assigned.groupBy(group, "cluster").agg(*[F.avg(c).alias(c) for c in features])
        nxt = cents.alias("o").join(means.alias("n"), [group, "cluster"], "left").select(
            group, "cluster", *[F.coalesce(F.col(f"n.{c}"), F.col(f"o.{c}")).alias(c) for c in features])
        # Centroid tables are small; cache each round, cut lineage every third and at the end.
        if r % 3 == 0 or r == rounds:
            cents = checkpointed(nxt)
            for df in pending:
                df.unpersist()
            pending = []
        else:
            cents = nxt.persist()
            pending.append(cents)
    points.unpersist()
    return cents


GROUP_BROADCAST_LIMIT = 200_000


def assign_in_group(points: DataFrame, cents: DataFrame, group: str, features: list[str],
                    broadcast: bool | None = None) -> DataFrame:
    """Add ``cluster``, the nearest centroid of the point's own group (lowest number on ties),
    and ``centroid``, a struct of its features.

    ``broadcast``: whether the per-group centroid lists (at most k entries each)
    are small enough to copy to every task; checked here when not given.
    """
    lists = cents.groupBy(group).agg(F.collect_list(F.struct("cluster", *features)).alias("_c"))
    if broadcast is None:
        lists = bounded_broadcast(lists, GROUP_BROADCAST_LIMIT)
    elif broadcast:
        lists = F.broadcast(lists)

    def dist(c):
        total = F.lit(0.0)
        for f in features:
            total = total + (c[f] - F.col(f)) * (c[f] - F.col(f))
        return F.struct(total.alias("d"), c["cluster"].alias("k"), F.struct(*[c[f].alias(f) for f in features]).alias("c"))

    found = points.join(lists, group).withColumn("_n", F.array_min(F.transform("_c", dist)))
    return found.withColumns({"cluster": F.col("_n.k"), "centroid": F.col("_n.c")}).drop("_c", "_n")


def seeded_pick(df: DataFrame, k: int, seed: int, key: str) -> DataFrame:
    """``k`` distinct rows by a seeded hash order, numbered 1..k in that order."""
    h = F.xxhash64(F.lit(int(seed)), F.col(key))
    top = df.withColumn("_h", h).orderBy("_h", key).limit(k)
    w = Window.orderBy("_h", key)
    return top.withColumn("cluster", F.row_number().over(w).cast("int")).drop("_h")

