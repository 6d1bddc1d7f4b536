"""Pixel draws against NumPy, the recommender's held-out errors, word pairs, and hubs of a graph."""

from __future__ import annotations

import numpy as np

from corvid.operators import graph
from corvid.operators.features import sample_each_group
from corvid.operators.pca import orient
from corvid.plans import ratings, titles, unsupervised
from tests.oracle import assert_same, duck


def test_pixel_scatter_matches_numpy(spark, sf0001):
    rows = unsupervised.pixel_scatter(spark, sf0001).toPandas()
    pixels = duck(sf0001).execute("SELECT DISTINCT ON (image_id, y, x) image_id, y, x, red, green, blue FROM image_pixels").df()
    assert set(rows["image_id"]) == set(pixels["image_id"])
    for image, drawn in rows.groupby("image_id"):
        assert sorted(drawn["draw"]) == list(range(1, 1001)) and drawn["cluster"].between(1, 16).all()
        own = pixels[pixels["image_id"] == image].set_index(["y", "x"])[["red", "green", "blue"]].astype(float)
        std = own.std(ddof=1).replace(0.0, np.inf).fillna(np.inf)
        z = (own - own.mean()) / std
        vals, vecs = np.linalg.eigh(z.T.to_numpy() @ z.to_numpy() / len(z))
        want = z.to_numpy() @ orient(vecs[:, np.argsort(-vals)])[:, :2]
        at = own.index.get_indexer(list(zip(drawn["y"], drawn["x"])))
        assert (at >= 0).all() and np.abs(want[at] - drawn[["pc1", "pc2"]].to_numpy()).max() < 1e-6
        colours = drawn.assign(colour=[tuple(c) for c in own.to_numpy()[at]])
        assert (colours.groupby("colour")["cluster"].nunique() == 1).all()


def test_draws_are_uniform_and_repeatable(spark):
    # Group 1 has three lines of unequal length, group 2 one row.
    rows = [(1, 0, x) for x in range(5)] + [(1, 1, 7)] + [(1, 4, x) for x in range(0, 8, 2)] + [(2, 3, 3)]
    df = spark.createDataFrame(rows, "g long, y int, x int")
    draw = lambda table: sorted(tuple(r) for r in sample_each_group(table, "g", ["y", "x"], 5000, 3).select("g", "draw", "y", "x").collect())
    found = draw(df)
    assert found == draw(df.repartition(5)) and len(found) == 10_000
    counts = {}
    for g, _, y, x in found:
        counts[g, y, x] = counts.get((g, y, x), 0) + 1
    assert counts.pop((2, 3, 3)) == 5000 and len(counts) == 10 and all(400 < n < 600 for n in counts.values())
    assert sample_each_group(df.limit(0), "g", ["y", "x"], 5, 3).count() == 0


def test_recommender_beats_item_means_on_unseen_ratings(spark, sf001):
    found = ratings.recommender_holdout(spark, sf001).first()
    want = duck(sf001).execute(f"""
        WITH o AS (SELECT user_id, item_id, arg_max(rating, (rated_at, rating)) AS rating, max(rated_at) AS rated_at FROM ratings
                   WHERE rating BETWEEN 1 AND 5 AND item_id IN (SELECT item_id FROM item_titles) GROUP BY ALL),
        n AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rated_at DESC, item_id DESC) = 1
                        AND count(*) OVER (PARTITION BY user_id) > 1 AS held FROM o),
        m AS (SELECT item_id, avg(rating) AS mean FROM n WHERE NOT held GROUP BY item_id)
        SELECT count(*), sqrt(avg((rating - mean) ** 2)) FROM n JOIN m USING (item_id) WHERE held""").fetchone()
    assert found["scored"] == want[0] and abs(found["item_mean_rmse"] - want[1]) < 1e-9
    assert found["factor_rmse"] < found["item_mean_rmse"]


def test_title_word_pairs_match_sql(spark, sf001, odd):
    for tables in (sf001, odd):
        assert_same(titles.title_word_pairs(spark, tables), tables, titles.TITLE_WORD_PAIRS_SQL)


def test_components_with_split_hubs(spark, monkeypatch):
    monkeypatch.setattr(graph, "HUB_LINKS", 20)
    # Page 500 has a third of all links; a chain, a ring and a lone page have none to it.
    edges = [(500, i) for i in range(100, 200)] + [(i, i + 1) for i in range(200, 300)] + [(i, i + 1) for i in range(10, 90)] + [(90, 10), (7, 7)]
    edges += [(199, 200), (500, 600), (600, 601)]
    pages = spark.createDataFrame([(p,) for p in {p for e in edges for p in e} | {1}], "page_id long")
    found = graph.connected_components(pages, spark.createDataFrame(edges, "src long, dst long"))
    want = {p: 100 if p >= 100 else 10 if p >= 10 else p for p in [r[0] for r in pages.collect()]}
    assert {r["page_id"]: r["component"] for r in found.collect()} == want


def test_a_round_of_components_reads_its_links_few_times(spark):
    links = spark.range(10).selectExpr("id AS u", "id + 1 AS v")
    plan = graph._small_star(graph._large_star(links))._jdf.queryExecution().analyzed().toString()
    assert plan.count("Range (") <= 4 and plan.count("Join ") <= 3
