"""Quality laws of the fitted models on the sf0.01 tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from corvid.operators import recommend as RC
from corvid.plans import email as E
from corvid.plans import ratings as R


def _acc(pred, truth):
    joined = pred.join(truth, "point_id").where(F.col("label").isNotNull())
    return joined.agg(F.avg((F.col("prediction").cast("double") == F.col("label")).cast("double"))).first()[0]


def _points(spark, root, dataset, split):
    return spark.read.parquet(f"{root}/points.parquet").where(
        (F.col("dataset") == dataset) & (F.col("split") == split)).select("point_id", "label")


def test_spam_filter_beats_majority(spark, sf001):
    acc = {r.split: r.accuracy for r in E.spam_accuracy(spark, sf001).collect()}
    emails = spark.read.parquet(f"{sf001}/emails.parquet")
    train = emails.where((F.col("split") == "train") & F.col("is_spam").isNotNull() & F.col("body").isNotNull())
    majority = train.groupBy("is_spam").count().orderBy(F.desc("count")).first()["is_spam"]
    test = emails.where((F.col("split") == "test") & F.col("is_spam").isNotNull() & F.col("body").isNotNull())
    base = test.agg(F.avg((F.col("is_spam") == majority).cast("double"))).first()[0]
    assert acc["test"] > base


def test_factors_lower_objective_and_error(spark, sf001):
    observed = R._observed(spark, sf001)
    centred = RC.center(observed)
    items, users = RC.fit_factors(centred, 10, 10.0, tolerance=0.02)
    zero = 0.5 * centred.agg(F.sum(F.col("centered") ** 2)).first()[0]
    assert RC.objective(centred, items, users, 10.0) < zero
    x = items.withColumnRenamed("factors", "x")
    t = users.withColumnRenamed("factors", "t")
    err = centred.join(x, "item_id").join(t, "user_id").select(
        (F.aggregate(F.zip_with("x", "t", lambda a, b: a * b), F.lit(0.0), lambda s, v: s + v)
         - F.col("centered")).alias("e"))
    assert err.agg(F.avg(F.col("e") ** 2)).first()[0] < centred.agg(F.avg(F.col("centered") ** 2)).first()[0]
