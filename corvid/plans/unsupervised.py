"""Clustering, PCA and anomaly jobs over ``points`` and ``image_pixels``."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.functions.vectors import lit_array
from corvid.operators import anomaly as AN
from corvid.operators import clustering as KM
from corvid.operators import features as FT
from corvid.operators import pca as PC
from corvid.session import scratch_path
from corvid.session import checkpointed
from corvid.tables import read_table

SERVER_CENTROIDS = [[5.0, 25.0], [4.0, 20.0], [10.0, 30.0]]


def _rows(spark, root, dataset, width, split=None, labelled=False) -> DataFrame:
    return FT.dataset_rows(read_table(spark, root, "points"), dataset, width, split, labelled)


# ---------------------------------------------------------------- k-means


def kmeans_init(spark: SparkSession, root: str, k: int = 3, seed: int = 0) -> DataFrame:
    """``k`` distinct server rows chosen at random (seeded) as starting centroids."""
    rows = _rows(spark, root, "servers", 2).select("point_id", "features")
    return KM.seeded_pick(rows, k, seed, "point_id").select(
        "cluster", "point_id", F.col("features").alias("centroid"))


def kmeans_assign(spark: SparkSession, root: str) -> DataFrame:
    rows = _rows(spark, root, "servers", 2)
    return rows.select("point_id", KM.nearest(F.col("features"), SERVER_CENTROIDS).alias("cluster"))


def kmeans_update(spark: SparkSession, root: str) -> DataFrame:
    rows = _rows(spark, root, "servers", 2)
    cents, counts = KM.update(rows, "features", KM.nearest(F.col("features"), SERVER_CENTROIDS), SERVER_CENTROIDS)
    data = [(k + 1, counts[k], cents[k]) for k in range(len(cents))]
    return spark.createDataFrame(data, "cluster int, members bigint, centroid array<double>")


def kmeans_lloyd(spark: SparkSession, root: str, rounds: int = 10) -> DataFrame:
    """Ten Lloyd rounds from the given centroids, then a final assignment."""
    rows = _rows(spark, root, "servers", 2)
    cents, _history = KM.lloyd(rows, "features", SERVER_CENTROIDS, rounds)
    cluster = KM.nearest(F.col("features"), cents)
    table = F.array(*[lit_array(c) for c in cents])
    return rows.select("point_id", cluster.alias("cluster")).select(
        "point_id", "cluster", F.element_at(table, F.col("cluster")).alias("centroid"))


def kmeans_history(spark: SparkSession, root: str, rounds: int = 10) -> DataFrame:
    """The centroids after every round of ``kmeans_lloyd`` (round 0 is the start)."""
    rows = _rows(spark, root, "servers", 2)
    _, history = KM.lloyd(rows, "features", SERVER_CENTROIDS, rounds)
    return spark.createDataFrame(history, "round int, cluster int, centroid array<double>")


def car_clusters(spark: SparkSession, root: str, k: int = 4, seed: int = 0, out: str | None = None) -> DataFrame:
    """Cars clustered by their eleven raw measures (k-means, random start), names per cluster."""
    cars = _rows(spark, root, "cars", 11).select("name", array_to_vector("features").alias("fv"))
    model = KMeans(k=k, initMode="random", maxIter=100, seed=seed, tol=0.0, featuresCol="fv").fit(cars)
    members = model.transform(cars).select(F.col("prediction").cast("int").alias("cluster"), "name")
    grouped = members.groupBy("cluster").agg(F.sort_array(F.collect_list(F.struct("name"))).alias("rows")) \
        .select("cluster", F.col("rows.name").alias("names"))
    if out is not None:
        members.select(F.concat_ws("\t", F.col("cluster").cast("string"), "name")).write.text(out)
    return grouped


COLOURS = ["r", "g", "b"]


def _pixels(spark: SparkSession, root: str) -> DataFrame:
    """Distinct pixels (image_id, y, x) with their colours from 0 to 1."""
    rgb = [(F.col(c) / 255.0).alias(c[0]) for c in ("red", "green", "blue")]
    return checkpointed(read_table(spark, root, "image_pixels").dropDuplicates(["image_id", "y", "x"]).select("image_id", "y", "x", *rgb))


def image_compression(spark: SparkSession, root: str, colours: int = 16, rounds: int = 10, seed: int = 0) -> DataFrame:
    """Each image reduced to ``colours`` colours by its own k-means; every pixel replaced
    by its cluster's colour."""
    px = _pixels(spark, root)
    cents = KM.grouped_kmeans(px, "image_id", COLOURS, colours, rounds, seed)
    return KM.assign_in_group(px, cents, "image_id", COLOURS).select(
        "image_id", "y", "x", F.col("centroid.r").alias("red"), F.col("centroid.g").alias("green"),
        F.col("centroid.b").alias("blue"))


def pixel_scatter(spark: SparkSession, root: str, draws: int = 1000, colours: int = 16, rounds: int = 10, seed: int = 0) -> DataFrame:
    """``draws`` random pixels of each image on the plane of its two main colour components.

    Pixels are drawn with replacement; ``cluster`` is their colour's cluster in ``image_compression``.
    """
    px = _pixels(spark, root)
    cents = KM.grouped_kmeans(px, "image_id", COLOURS, colours, rounds, seed)
    drawn = FT.sample_each_group(px, "image_id", ["y", "x"], draws, seed)
    placed = PC.project_groups(drawn, PC.fit_groups(px, "image_id", COLOURS), "image_id", COLOURS, 2)
    return KM.assign_in_group(placed, cents, "image_id", COLOURS).select(
        "image_id", "draw", "y", "x", "pc1", "pc2", F.col("cluster").cast("int").alias("cluster"))


# ---------------------------------------------------------------- PCA


def _server_pca(spark, root):
    rows = _rows(spark, root, "servers_wide", 11)
    return rows, PC.fit(rows, "features", 11)


def pca_fit(spark: SparkSession, root: str) -> DataFrame:
    _, model = _server_pca(spark, root)
    data = [(j + 1, float(model.eigenvalues[j]), [float(v) for v in model.components[:, j]]) for j in range(11)]
    return spark.createDataFrame(data, "component int, eigenvalue double, vector array<double>")


def pca_project(spark: SparkSession, root: str, k: int = 2) -> DataFrame:
    rows, model = _server_pca(spark, root)
    return PC.project(rows, model, k)


def pca_recover(spark: SparkSession, root: str, k: int = 2) -> DataFrame:
    rows, model = _server_pca(spark, root)
    return PC.recover(rows, model, k)


def pca_reduce(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """Standardized digit images projected onto their first ``k`` principal components."""
    rows = _rows(spark, root, "digits", 400)
    model = PC.fit(rows, "features", 400)
    return PC.project(rows, model, k)


# ---------------------------------------------------------------- anomalies


def _wide_gaussian(spark, root):
    return AN.fit(_rows(spark, root, "servers_wide", 11, "train"), "features", 11)


def gaussian_fit(spark: SparkSession, root: str) -> DataFrame:
    g = _wide_gaussian(spark, root)
    data = [(i + 1, m, v) for i, (m, v) in enumerate(zip(g.mean, g.variance))]
    return spark.createDataFrame(data, "feature int, mean double, variance double")


def gaussian_density(spark: SparkSession, root: str) -> DataFrame:
    g = _wide_gaussian(spark, root)
    return _rows(spark, root, "servers_wide", 11).select(
        "point_id", "split", g.log_density(F.col("features")).alias("log_density"))


def _threshold(spark, root, dataset, width):
    g = AN.fit(_rows(spark, root, dataset, width, "train"), "features", width)
    val = _rows(spark, root, dataset, width, "validation", labelled=True).select(
        g.density(F.col("features")).alias("density"), "label")
    eps, f1 = AN.select_threshold(val)
    train = _rows(spark, root, dataset, width, "train").select("point_id", g.density(F.col("features")).alias("density"))
    return eps, f1, train.where(F.col("density") < F.lit(eps))


def select_threshold(spark: SparkSession, root: str) -> DataFrame:
    eps, f1, flagged = _threshold(spark, root, "servers_wide", 11)
    return spark.createDataFrame([(eps, f1, flagged.count())], "epsilon double, f1 double, outliers bigint")


def _report_cutoff(spark: SparkSession, eps: float, f1: float, path: str | None) -> None:
    """Write the chosen cut-off and its F1 as a table of one row."""
    spark.createDataFrame([(eps, f1)], "epsilon double, f1 double").write.parquet(path or scratch_path(spark, "anomaly-cutoff"))


def server_anomalies(spark: SparkSession, root: str, cutoff_out: str | None = None) -> DataFrame:
    """Training servers whose density falls below the F1-best validation cut-off.

    The cut-off and its F1 are written to ``cutoff_out``, by default below the checkpoint folder.
    """
    eps, f1, flagged = _threshold(spark, root, "servers", 2)
    _report_cutoff(spark, eps, f1, cutoff_out)
    return flagged.select("point_id", "density")


def correlated_anomalies(spark: SparkSession, root: str, cutoff_out: str | None = None) -> DataFrame:
    """Servers whose eleven metrics are unlikely together, by a normal distribution with full covariance.

    Fitted on the training rows; the cut-off is the F1-best one on labelled validation rows
    and is written like that of ``server_anomalies``.  With a singular covariance,
    ``log_density`` and ``anomaly`` are null and no cut-off is written.
    """
    rows = _rows(spark, root, "servers_wide", 11)
    g = AN.fit_correlated(_rows(spark, root, "servers_wide", 11, "train"), "features", 11)
    if g is None:
        return rows.select("point_id", "split", F.lit(None).cast("double").alias("log_density"),
                           F.lit(None).cast("boolean").alias("anomaly"))
    log_density = g.log_density(F.col("features"))
    eps, f1 = AN.select_threshold(_rows(spark, root, "servers_wide", 11, "validation", labelled=True)
                                  .select(F.exp(log_density).alias("density"), "label"))
    _report_cutoff(spark, eps, f1, cutoff_out)
    return rows.select("point_id", "split", log_density.alias("log_density")) \
        .withColumn("anomaly", F.exp("log_density") < F.lit(eps))


KMEANS_ASSIGN_SQL = """
SELECT point_id, CAST(CASE
  WHEN d1 <= d2 AND d1 <= d3 THEN 1 WHEN d2 <= d3 THEN 2 ELSE 3 END AS INTEGER) AS cluster
FROM (
  SELECT point_id,
    (features[1] - 5) * (features[1] - 5) + (features[2] - 25) * (features[2] - 25) AS d1,
    (features[1] - 4) * (features[1] - 4) + (features[2] - 20) * (features[2] - 20) AS d2,
    (features[1] - 10) * (features[1] - 10) + (features[2] - 30) * (features[2] - 30) AS d3
  FROM points WHERE dataset = 'servers' AND len(features) = 2
    AND features[1] IS NOT NULL AND features[2] IS NOT NULL
)
"""

KMEANS_UPDATE_SQL = f"""
WITH a AS ({KMEANS_ASSIGN_SQL}),
j AS (SELECT a.cluster, p.features FROM a JOIN points p USING (point_id)),
c(cluster, cx, cy) AS (VALUES (1, 5.0, 25.0), (2, 4.0, 20.0), (3, 10.0, 30.0))
SELECT c.cluster, CAST(count(j.cluster) AS BIGINT) AS members,
  CASE WHEN count(j.cluster) = 0 THEN [c.cx, c.cy] ELSE [avg(j.features[1]), avg(j.features[2])] END AS centroid
FROM c LEFT JOIN j ON j.cluster = c.cluster GROUP BY c.cluster, c.cx, c.cy
"""

GAUSSIAN_FIT_SQL = """
WITH r AS (SELECT features FROM points WHERE dataset = 'servers_wide' AND split = 'train' AND len(features) = 11
           AND list_bool_and(list_transform(features, lambda x: x IS NOT NULL))),
u AS (SELECT CAST(generate_subscripts(features, 1) AS INTEGER) AS feature, unnest(features) AS x FROM r)
SELECT feature, avg(x) AS mean, var_pop(x) AS variance FROM u GROUP BY feature
"""

GAUSSIAN_DENSITY_SQL = f"""
WITH g AS ({GAUSSIAN_FIT_SQL}),
r AS (SELECT point_id, split, features FROM points WHERE dataset = 'servers_wide' AND len(features) = 11
      AND list_bool_and(list_transform(features, lambda x: x IS NOT NULL))),
u AS (SELECT point_id, split, CAST(generate_subscripts(features, 1) AS INTEGER) AS feature, unnest(features) AS x FROM r)
SELECT point_id, split, sum(-ln(2 * pi() * variance) / 2 - (x - mean) * (x - mean) / (2 * variance)) AS log_density
FROM u JOIN g USING (feature) GROUP BY point_id, split
"""


def _sql_rows(dataset: str, width: int, extra: str = "") -> str:
    return (f"SELECT * FROM points WHERE dataset = '{dataset}' AND len(features) = {width} "
            f"AND list_bool_and(list_transform(features, lambda v: v IS NOT NULL)) {extra}")


KMEANS_LLOYD_SQL = f"""
WITH RECURSIVE r AS (SELECT point_id, features[1] AS x, features[2] AS y FROM ({_sql_rows('servers', 2)})),
c(round, p1x, p1y, p2x, p2y, p3x, p3y) AS (
  SELECT 0, 5.0::DOUBLE, 25.0::DOUBLE, 4.0::DOUBLE, 20.0::DOUBLE, 10.0::DOUBLE, 30.0::DOUBLE
  UNION ALL
  SELECT round + 1,
    coalesce(avg(x) FILTER (WHERE k = 1), any_value(p1x)), coalesce(avg(y) FILTER (WHERE k = 1), any_value(p1y)),
    coalesce(avg(x) FILTER (WHERE k = 2), any_value(p2x)), coalesce(avg(y) FILTER (WHERE k = 2), any_value(p2y)),
    coalesce(avg(x) FILTER (WHERE k = 3), any_value(p3x)), coalesce(avg(y) FILTER (WHERE k = 3), any_value(p3y))
  FROM (
    SELECT c.*, r.x, r.y,
      CASE WHEN (x - p1x) * (x - p1x) + (y - p1y) * (y - p1y) <= (x - p2x) * (x - p2x) + (y - p2y) * (y - p2y)
                AND (x - p1x) * (x - p1x) + (y - p1y) * (y - p1y) <= (x - p3x) * (x - p3x) + (y - p3y) * (y - p3y) THEN 1
           WHEN (x - p2x) * (x - p2x) + (y - p2y) * (y - p2y) <= (x - p3x) * (x - p3x) + (y - p3y) * (y - p3y) THEN 2
           ELSE 3 END AS k
    FROM c, r WHERE c.round < 10
  ) GROUP BY round
),
f AS (SELECT * FROM c WHERE round = 10),
a AS (
  SELECT point_id, f.*,
    CASE WHEN (x - p1x) * (x - p1x) + (y - p1y) * (y - p1y) <= (x - p2x) * (x - p2x) + (y - p2y) * (y - p2y)
              AND (x - p1x) * (x - p1x) + (y - p1y) * (y - p1y) <= (x - p3x) * (x - p3x) + (y - p3y) * (y - p3y) THEN 1
         WHEN (x - p2x) * (x - p2x) + (y - p2y) * (y - p2y) <= (x - p3x) * (x - p3x) + (y - p3y) * (y - p3y) THEN 2
         ELSE 3 END AS k
  FROM r, f
)
SELECT point_id, CAST(k AS INTEGER) AS cluster,
  CASE k WHEN 1 THEN [p1x, p1y] WHEN 2 THEN [p2x, p2y] ELSE [p3x, p3y] END AS centroid
FROM a
"""


def _threshold_sql(dataset: str, width: int) -> str:
    return f"""
WITH tr AS ({_sql_rows(dataset, width, "AND split = 'train'")}),
g AS (SELECT k, avg(v) AS mu, var_pop(v) AS var
      FROM (SELECT generate_subscripts(features, 1) AS k, unnest(features) AS v FROM tr) GROUP BY k),
rows_ AS (SELECT point_id, split, label, generate_subscripts(features, 1) AS k, unnest(features) AS v
          FROM ({_sql_rows(dataset, width)})),
dens AS (SELECT point_id, split, any_value(label) AS label,
                product(1 / sqrt(2 * pi() * var) * exp(-(v - mu) * (v - mu) / (2 * var))) AS p
         FROM rows_ JOIN g USING (k) GROUP BY point_id, split),
val AS (SELECT p, label FROM dens WHERE split = 'validation' AND label IS NOT NULL),
lohi AS (SELECT min(p) AS lo, max(p) AS hi FROM val),
eps AS (SELECT k, lo + k * (hi - lo) / 1000 AS e FROM lohi, range(0, 1001) r(k)),
cnt AS (SELECT k, e, sum(CASE WHEN p < e AND label = 1 THEN 1 ELSE 0 END) AS tp,
               sum(CASE WHEN p < e AND label <> 1 THEN 1 ELSE 0 END) AS fp,
               sum(CASE WHEN p >= e AND label = 1 THEN 1 ELSE 0 END) AS fn
        FROM eps, val GROUP BY k, e),
f AS (SELECT k, e, 2.0 * (tp / (tp + fp)) * (tp / (tp + fn)) / ((tp / (tp + fp)) + (tp / (tp + fn))) AS f1
      FROM cnt WHERE tp > 0),
best AS (SELECT e, f1 FROM f ORDER BY f1 DESC, k LIMIT 1),
chosen AS (SELECT coalesce((SELECT e FROM best), 0.0) AS epsilon, coalesce((SELECT f1 FROM best), 0.0) AS f1)
"""


SELECT_THRESHOLD_SQL = _threshold_sql("servers_wide", 11) + """
SELECT epsilon, f1, (SELECT count(*) FROM dens WHERE split = 'train' AND p < epsilon) AS outliers FROM chosen
"""

SERVER_ANOMALIES_SQL = _threshold_sql("servers", 2) + """
SELECT point_id, p AS density FROM dens, chosen WHERE split = 'train' AND p < epsilon
"""
