"""Page ranks against a direct solve, and similar items against all pairs, with hot keys."""

from __future__ import annotations

import numpy as np

from corvid.operators import similar
from corvid.operators.graph import page_rank
from corvid.operators.similar import similar_items
from corvid.plans import links, ratings
from tests.oracle import assert_same


def solved_ranks(pages, edges, damping=0.85):
    """The ranks from the linear system that defines them."""
    at = {page: i for i, page in enumerate(pages)}
    n = len(pages)
    moves = np.zeros((n, n))
    for src, dst in edges:
        moves[at[dst], at[src]] += 1
    out = moves.sum(axis=0)
    moves[:, out == 0] = 1 / n
    moves[:, out > 0] /= out[out > 0]
    return dict(zip(pages, np.linalg.solve(np.eye(n) - damping * moves, np.full(n, (1 - damping) / n))))


def test_page_rank_matches_a_direct_solve(spark, sf0001):
    parsed = links.parsed_links(spark, sf0001)
    pages, edges = [r[0] for r in parsed.vertices.collect()], [tuple(r) for r in parsed.edges.collect()]
    found = {r["page_id"]: r["rank"] for r in links.page_rank(spark, sf0001).collect()}
    want = solved_ranks(pages, edges)
    assert found.keys() == want.keys() and abs(sum(found.values()) - 1) < 1e-9
    assert all(abs(found[page] / want[page] - 1) < 1e-6 for page in pages)


def test_page_rank_with_a_hub_and_odd_links(spark):
    # A third of all links leave page 1; repeats, self-links, pages without links and a page on its own.
    edges = [(1, i % 90) for i in range(200)] + [(i, 1) for i in range(2, 90)] + [(5, 5), (5, 5), (95, 96), (96, 95)] * 10
    pages = [*range(98)]
    found = page_rank(spark.createDataFrame([(p,) for p in pages], "page_id long"), spark.createDataFrame(edges, "src long, dst long"))
    want = solved_ranks(pages, edges)
    rows = {r["page_id"]: r["rank"] for r in found.collect()}
    assert len(rows) == 98 and all(abs(rows[p] / want[p] - 1) < 1e-6 for p in pages)
    nothing = spark.createDataFrame([], "page_id long"), spark.createDataFrame([], "src long, dst long")
    assert page_rank(*nothing).count() == 0


def test_similar_items_match_sql(spark, sf0001, odd):
    for tables in (sf0001, odd):
        assert_same(ratings.similar_items(spark, tables), tables, ratings.SIMILAR_ITEMS_SQL)


def test_similar_items_over_several_blocks(spark, monkeypatch):
    # One user has a third of all values and every item; item 500 has only zeros.
    pick = np.random.default_rng(3)
    rows = {(0, i): float(pick.normal()) for i in range(90)}
    rows |= {(int(u), int(i)): float(v) for u, i, v in zip(pick.integers(1, 40, 180), pick.integers(0, 90, 180), pick.normal(size=180))}
    rows[1, 500] = 0.0
    monkeypatch.setattr("corvid.operators.similar.BLOCK", 1024)
    found = similar_items(spark.createDataFrame([(*k, v) for k, v in rows.items()], "user_id long, item_id long, value double"), 5)
    dense = np.zeros((40, 90))
    for (user, item), value in rows.items():
        if item < 90:
            dense[user, item] = value
    cosine = np.round((dense.T @ dense) / np.outer(*[np.linalg.norm(dense, axis=0)] * 2), 6)
    np.fill_diagonal(cosine, 0)
    want = {(i, rank + 1, int(j)) for i in range(90) for rank, j in enumerate(np.lexsort((np.arange(90), -cosine[i]))[:5]) if cosine[i, j] > 0}
    assert {(r["item_id"], r["rank"], r["similar_id"]) for r in found.collect()} == want


def test_page_rank_copies_no_weights_to_all_tasks(spark, monkeypatch):
    def copied(side):
        raise AssertionError("the weights pass through the driver")

    monkeypatch.setattr("corvid.operators.graph.F.broadcast", copied)
    found = page_rank(spark.range(3).toDF("page_id"), spark.createDataFrame([(0, 1), (1, 0), (2, 0)], "src long, dst long"))
    want = solved_ranks([0, 1, 2], [(0, 1), (1, 0), (2, 0)])
    assert all(abs(r["rank"] / want[r["page_id"]] - 1) < 1e-6 for r in found.collect())


def test_pairs_of_similar_items_get_tasks_by_their_size(spark, monkeypatch):
    monkeypatch.setattr(similar, "TASK_BYTES", 120)
    lists = spark.createDataFrame([(u, b, [0, 1], [1.0, 1.0]) for u in range(40) for b in range(4)],
                                  "user_id long, block long, places array<int>, values array<double>")
    # Each of the 320 values is in five lists of pairs.
    assert similar._tasks(lists, 8) == 160
    assert similar._tasks(lists.where("user_id < 20"), 8) == 80
    assert similar._tasks(lists.limit(0), 8) == 8
