"""Iterative jobs: long chains, released caches and bounded memory."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from corvid.operators import graph, recommend
from corvid.plans import unsupervised
from corvid.sources.adjacency import parse_adjacency


def cached(spark) -> int:
    return spark.sparkContext._jsc.getPersistentRDDs().size()


def test_distances_along_a_chain(spark):
    n = graph.MERGE_EVERY + 4
    edges = spark.range(1, n).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    before = cached(spark)
    found = graph.shortest_paths(spark.range(1, n + 2).toDF("page_id"), edges, 1).collect()
    assert {r[0]: r[1] for r in found} == {i: i - 1 for i in range(1, n + 1)} | {n + 1: None}
    assert cached(spark) == before


def test_components_around_a_hub_release_their_caches(spark):
    edges = spark.range(2, 3000).select(F.col("id").alias("src"), F.when(F.col("id") % 3 == 0, 1)
                                        .otherwise(F.col("id") - F.col("id") % 3).cast("long").alias("dst"))
    before = cached(spark)
    found = graph.connected_components(spark.range(1, 3000).toDF("page_id"), edges).collect()
    label = {r[0]: r[1] for r in found}
    assert label == {i: 0 if i == 2 else 1 for i in range(1, 3000)}
    assert cached(spark) == before


def test_top_items_do_not_depend_on_how_many_users_are_scored_at_once(spark, monkeypatch):
    rng = np.random.default_rng(3)
    factors = rng.integers(-2, 3, (60, 3)).astype(float)
    items = spark.createDataFrame([(i, f.tolist(), 0.0) for i, f in enumerate(factors)], "item_id long, factors array<double>, bias double")
    users = spark.createDataFrame([(u, f.tolist()) for u, f in enumerate(factors[:25])], "user_id long, factors array<double>")
    want = {(u, int(i), r + 1) for u, f in enumerate(factors[:25])
            for r, i in enumerate(np.argsort(-(factors @ f), kind="stable")[:5])}
    monkeypatch.setattr(recommend, "SCORES_AT_ONCE", 130)
    found = recommend.top_k(users, items, 5).collect()
    assert {(r["user_id"], r["item_id"], r["rank"]) for r in found} == want


def test_users_are_scored_in_many_tasks(spark):
    items = spark.createDataFrame([(i, [float(i)], 0.0) for i in range(9)], "item_id long, factors array<double>, bias double")
    users = spark.range(100).coalesce(1).select(F.col("id").alias("user_id"), F.array(F.lit(1.0)).alias("factors"))
    assert recommend.top_k(users, items, 2).select(F.spark_partition_id()).distinct().count() == 8


def test_a_carriage_return_makes_a_line_malformed(spark):
    parsed = parse_adjacency(spark.createDataFrame([(1, "5: 6\r"), (2, "5: 7")], "line_id long, value string"))
    assert [r["dst"] for r in parsed.targets.collect()] == [7]
    assert [r["line_id"] for r in parsed.malformed.collect()] == [1]


def test_every_car_is_in_a_cluster_also_without_a_name(spark, odd):
    cars = spark.read.parquet(f"{odd}/points.parquet").where("dataset = 'cars' AND size(features) = 11") \
        .where(F.forall("features", lambda x: x.isNotNull())).count()
    assert sum(len(r["names"]) for r in unsupervised.car_clusters(spark, odd).collect()) == cars


def test_components_of_few_links_take_few_tasks(spark):
    """The links kept between rounds get tasks by their size, not one for every shuffle partition."""
    before, context = spark.conf.get("spark.sql.shuffle.partitions"), spark.sparkContext
    spark.conf.set("spark.sql.shuffle.partitions", "100")
    context.setJobGroup("few-links", "connected components of a chain")
    try:
        pages = spark.range(20).withColumnRenamed("id", "page_id")
        links = spark.range(19).selectExpr("id AS src", "id + 1 AS dst")
        assert {r["component"] for r in graph.connected_components(pages, links).collect()} == {0}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = {s for job in tracker.getJobIdsForGroup("few-links") for s in tracker.getJobInfo(job).stageIds}
    ran = [tracker.getStageInfo(s) for s in stages]
    assert 0 < sum(info.numCompletedTasks for info in ran if info) < 500
