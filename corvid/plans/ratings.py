"""Recommendation jobs over ``ratings`` and ``item_titles``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from corvid.functions.joins import bounded_broadcast
from corvid.operators import recommend as RC
from corvid.operators import similar
from corvid.tables import read_table

RANK = 10
NEW_USER = 0
# The new user's ratings: item id -> rating.
NEW_USER_RATINGS = {1: 4.0, 7: 3.0, 12: 5.0, 23: 2.0, 31: 4.0, 44: 5.0, 58: 1.0}


def _observed(spark, root) -> DataFrame:
    return RC.observed_ratings(read_table(spark, root, "ratings"), read_table(spark, root, "item_titles"))


def center_ratings(spark: SparkSession, root: str) -> DataFrame:
    return RC.center(_observed(spark, root))


def new_user_rows(spark: SparkSession, root: str, ratings: dict[int, float] = NEW_USER_RATINGS,
                  user_id: int = NEW_USER) -> DataFrame:
    """The new user's non-zero ratings of known items, as rating-table rows."""
    stamp = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
    rows = spark.createDataFrame([(user_id, i, float(r), stamp) for i, r in ratings.items()],
                                 "user_id bigint, item_id bigint, rating double, rated_at timestamp")
    titles = read_table(spark, root, "item_titles").select("item_id")
    return rows.where(F.col("rating") != 0).join(bounded_broadcast(titles.distinct()), "item_id", "left_semi") \
        .select("user_id", "item_id", "rating", "rated_at")


def ratings_with_new_user(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The rating table with the new user's rows appended (existing rows unchanged)."""
    table = read_table(spark, root, "ratings").unionByName(new_user_rows(spark, root))
    if out is not None:
        table.write.mode("errorifexists").parquet(out)
    return table


def add_user_ratings(spark: SparkSession, root: str) -> DataFrame:
    """The new user's added ratings listed with item titles."""
    titles = read_table(spark, root, "item_titles").select("item_id", "title")
    return new_user_rows(spark, root).join(titles, "item_id").select("item_id", "title", "rating")


def _formula_tables(spark, root, observed):
    items = read_table(spark, root, "item_titles").select("item_id").distinct() \
        .select("item_id", RC.formula_factors(F.col("item_id"), RANK, "item").alias("factors"))
    users = observed.select("user_id").distinct() \
        .select("user_id", RC.formula_factors(F.col("user_id"), RANK, "user").alias("factors"))
    return items, users


def factor_cost_gradient(spark: SparkSession, root: str, lam: float = 1.5) -> DataFrame:
    """Cost and gradients at the fixed test factors, one row per item and per user."""
    observed = _observed(spark, root)
    items, users = _formula_tables(spark, root, observed)
    cost, gi, gu = RC.cost_gradient(observed, items, users, lam, RANK)
    return gi.select(F.lit("item").alias("kind"), F.col("item_id").alias("id"), "gradient") \
        .unionByName(gu.select(F.lit("user").alias("kind"), F.col("user_id").alias("id"), "gradient")) \
        .withColumn("cost", F.lit(float(cost)))


def _with_titles(spark, root, top: DataFrame) -> DataFrame:
    titles = bounded_broadcast(read_table(spark, root, "item_titles").select("item_id", "title"))
    return top.join(titles, "item_id").select("user_id", "rank", "item_id", "title", "score")


def recommend(spark: SparkSession, root: str, k: int = 10, exclude_rated: bool = False) -> DataFrame:
    """Every user's top ``k`` items at the fixed test factors, score plus item mean, with titles.

    With ``exclude_rated`` the user's rated items are left out: each user keeps
    k + (their rating count) candidates, the rated ones are anti-joined away
    and the rest re-ranked.
    """
    observed = _observed(spark, root)
    means = RC.item_means(observed)
    cands = means.select("item_id", RC.formula_factors(F.col("item_id"), RANK, "item").alias("factors"),
                         F.col("item_mean").alias("bias"))
    ufac = RC.formula_factors(F.col("user_id"), RANK, "user")
    if not exclude_rated:
        users = observed.select("user_id").distinct()
        top = RC.top_k(users, cands, k, ufac).where(F.col("rank") <= k)
        return _with_titles(spark, root, top)
    users = observed.groupBy("user_id").agg(F.count(F.lit(1)).alias("rated"))
    top = RC.top_k(users, cands, k, ufac, extra="rated").drop("rank")
    top = top.join(observed.select("user_id", "item_id"), ["user_id", "item_id"], "left_anti")
    w = Window.partitionBy("user_id").orderBy(F.col("score").desc(), F.col("item_id"))
    top = top.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return _with_titles(spark, root, top)


def factor_fit(spark: SparkSession, root: str, lam: float = 10.0, seed: int = 0,
               out: str | None = None) -> DataFrame:
    """Rank-10 item and user factors learned from mean-centred observed ratings."""
    centred = RC.center(_observed(spark, root))
    items, users = RC.fit_factors(centred, RANK, lam, seed)
    table = items.select(F.lit("item").alias("kind"), F.col("item_id").alias("id"), "factors") \
        .unionByName(users.select(F.lit("user").alias("kind"), F.col("user_id").alias("id"), "factors"))
    if out is not None:
        table.write.mode("errorifexists").parquet(out)
    return table


def movie_recommendations(spark: SparkSession, root: str, k: int = 10, lam: float = 10.0,
                          seed: int = 0) -> DataFrame:
    """Learn factors from centred ratings, then each user's top ``k`` items (score + item mean)."""
    centred = RC.center(_observed(spark, root))
    items, users = RC.fit_factors(centred, RANK, lam, seed)
    means = RC.item_means(centred.select("user_id", "item_id", "rating"))
    cands = items.join(means, "item_id").select("item_id", "factors", F.col("item_mean").alias("bias"))
    top = RC.top_k(users, cands, k).where(F.col("rank") <= k)
    return _with_titles(spark, root, top)


def recommender_holdout(spark: SparkSession, root: str, lam: float = 10.0, seed: int = 0) -> DataFrame:
    """Errors of the learned factors and of plain item means on each user's latest rating.

    Means and factors are learned from the other ratings.  Without a rating to score both
    errors are null.
    """
    train, held_out = RC.split_latest(read_table(spark, root, "ratings"), read_table(spark, root, "item_titles"))
    if held_out.isEmpty():
        return spark.createDataFrame([(0, None, None)], "scored long, item_mean_rmse double, factor_rmse double")
    items, users = RC.fit_factors(RC.center(train), RANK, lam, seed)
    return RC.prediction_errors(held_out, RC.item_means(train), items, users)


OBSERVED_SQL = """
SELECT user_id, item_id, arg_max(rating, (rated_at, rating)) AS rating
FROM ratings WHERE rating BETWEEN 1 AND 5 AND item_id IN (SELECT item_id FROM item_titles)
GROUP BY user_id, item_id
"""

CENTER_RATINGS_SQL = f"""
WITH o AS ({OBSERVED_SQL}), m AS (SELECT item_id, avg(rating) AS item_mean FROM o GROUP BY item_id)
SELECT user_id, item_id, rating, item_mean, rating - item_mean AS centered FROM o JOIN m USING (item_id)
"""

ADD_USER_RATINGS_SQL = """
WITH n(item_id, rating) AS (VALUES (1, 4.0), (7, 3.0), (12, 5.0), (23, 2.0), (31, 4.0), (44, 5.0), (58, 1.0))
SELECT CAST(n.item_id AS BIGINT) AS item_id, t.title, CAST(n.rating AS DOUBLE) AS rating
FROM n JOIN item_titles t ON t.item_id = n.item_id WHERE n.rating <> 0
"""

RECOMMEND_SQL = f"""
WITH o AS ({OBSERVED_SQL}),
m AS (SELECT item_id, avg(rating) AS item_mean FROM o GROUP BY item_id),
u AS (SELECT DISTINCT user_id FROM o),
s AS (
  SELECT u.user_id, m.item_id, m.item_mean + list_sum(list_transform(range(1, 11),
           lambda k: sin(m.item_id + k) / 4 * cos((u.user_id % 1000) + k) / 4)) AS score
  FROM u CROSS JOIN m
),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS rank FROM s)
SELECT r.user_id, CAST(r.rank AS INTEGER) AS rank, r.item_id, t.title, r.score
FROM r JOIN item_titles t USING (item_id) WHERE r.rank <= 10
"""

FACTOR_COST_GRADIENT_SQL = f"""
WITH o AS ({OBSERVED_SQL}),
xf AS (SELECT item_id, list_transform(range(1, 11), lambda k: sin(item_id + k) / 4) AS x
       FROM (SELECT DISTINCT item_id FROM item_titles)),
tf AS (SELECT user_id, list_transform(range(1, 11), lambda k: cos((user_id % 1000) + k) / 4) AS t
       FROM (SELECT DISTINCT user_id FROM o)),
cells AS (SELECT o.user_id, o.item_id, x, t, list_dot_product(x, t) - rating AS e
          FROM o JOIN xf USING (item_id) JOIN tf USING (user_id)),
cost AS (SELECT 0.5 * (SELECT coalesce(sum(e * e), 0) FROM cells)
              + 0.75 * ((SELECT sum(list_dot_product(x, x)) FROM xf) + (SELECT sum(list_dot_product(t, t)) FROM tf)) AS cost),
gi AS (SELECT item_id, k, sum(e * t[k]) AS s FROM cells, range(1, 11) r(k) GROUP BY item_id, k),
gu AS (SELECT user_id, k, sum(e * x[k]) AS s FROM cells, range(1, 11) r(k) GROUP BY user_id, k),
items AS (SELECT 'item' AS kind, xf.item_id AS id, list(coalesce(gi.s, 0) + 1.5 * x[r.k] ORDER BY r.k) AS gradient
          FROM xf CROSS JOIN range(1, 11) r(k) LEFT JOIN gi ON gi.item_id = xf.item_id AND gi.k = r.k
          GROUP BY xf.item_id),
users AS (SELECT 'user' AS kind, tf.user_id AS id, list(coalesce(gu.s, 0) + 1.5 * t[r.k] ORDER BY r.k) AS gradient
          FROM tf CROSS JOIN range(1, 11) r(k) LEFT JOIN gu ON gu.user_id = tf.user_id AND gu.k = r.k
          GROUP BY tf.user_id)
SELECT kind, id, gradient, cost FROM (SELECT * FROM items UNION ALL SELECT * FROM users), cost
"""


SIMILAR_ITEMS_SQL = """
WITH observed AS (
    SELECT user_id, item_id, rating FROM ratings WHERE rating BETWEEN 1 AND 5 AND item_id IN (SELECT item_id FROM item_titles)
    QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_at DESC, rating DESC) = 1
), centered AS (
    SELECT user_id, item_id, rating - avg(rating) OVER (PARTITION BY item_id) AS c FROM observed
), norms AS (SELECT item_id, sqrt(sum(c * c)) AS norm FROM centered GROUP BY item_id HAVING sum(c * c) > 1e-12),
pairs AS (
    SELECT a.item_id, b.item_id AS similar_id, round(sum(a.c * b.c) / (any_value(n.norm) * any_value(m.norm)), 6) AS similarity
    FROM centered a JOIN centered b ON a.user_id = b.user_id AND a.item_id <> b.item_id
    JOIN norms n ON n.item_id = a.item_id JOIN norms m ON m.item_id = b.item_id GROUP BY a.item_id, b.item_id
), ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY item_id ORDER BY similarity DESC, similar_id) AS INTEGER) AS rank
    FROM pairs WHERE similarity > 0
)
SELECT r.item_id, r.rank, r.similar_id, t.title, r.similarity FROM ranked r JOIN item_titles t ON t.item_id = r.similar_id WHERE rank <= 10
"""


def similar_items(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` movies that the same users rate most alike, for every movie, with titles."""
    centered = RC.center(_observed(spark, root)).select("user_id", "item_id", F.col("centered").alias("value"))
    titles = read_table(spark, root, "item_titles").select(F.col("item_id").alias("similar_id"), "title")
    return similar.similar_items(centered, k).join(titles, "similar_id").select("item_id", "rank", "similar_id", "title", "similarity")
