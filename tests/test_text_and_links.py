"""Small hand-built cases for tokenizers, top-N rules, link jobs and graph loops."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from corvid.functions.porter import stem
from corvid.functions.text import normalize_email, stream_words, title_tokens
from corvid.operators import graph as G
from corvid.operators import links as L
from corvid.operators import words as W
from corvid.sources.adjacency import parse_adjacency


def test_title_tokens(spark):
    df = spark.createDataFrame([("The_Movie (film):  Part-2\tÉTÉ",), (None,), ("   ",)], "value string")
    got = [r[0] for r in df.select(title_tokens(F.col("value"))).collect()]
    assert got == [["the", "movie", "film", "part", "2", "été"], [], []]


def test_stream_split_example(spark):
    df = spark.createDataFrame([("well-known x(y)z 4u",), ("a|b 3 !c",)], "value string")
    got = [r[0] for r in df.select(stream_words(F.col("value"))).collect()]
    assert got == [["well-known", "x", "y", "z", "u"], ["a|b", "c"]]


def test_email_normalization(spark):
    df = spark.createDataFrame([("Pay $100 to a@b.com <b>now</b> http://x.org/y?z tab\tfused",)], "body string")
    got = df.select(normalize_email(F.col("body"))).first()[0]
    assert got == ["pay", "dollarnumber", "to", "emailaddr", "now", "httpaddr", "tabfused"]


def test_porter_examples():
    words = ["caresses", "ponies", "cats", "meetings", "is", "conformabli", "analogi", "ies", "generalization"]
    assert [stem(w) for w in words] == ["caress", "poni", "cat", "meet", "is", "conform", "analog", "i", "gener"]


def test_top_n_ties_go_to_larger_key(spark):
    counts = spark.createDataFrame([("a", 2), ("b", 2), ("c", 5)], "word string, count long")
    assert [r.word for r in W.top_n(counts, 2).collect()] == ["c", "b"]


def test_top_n_statistics_divides_by_requested_n(spark):
    top = spark.createDataFrame([("x", 7), ("y", 4), ("z", 2)], "word string, count long")

    def as_dict(df):
        return {r.stat: r.value for r in df.collect()}

    assert as_dict(W.top_n_statistics(top, 3)) == {"mean": 4, "sum": 13, "min": 2, "max": 7, "var": 4}
    assert as_dict(W.top_n_statistics(top, 5)) == {"mean": 2, "sum": 13, "min": 2, "max": 7, "var": 5}
    assert W.top_n_statistics(top.limit(0), 5).count() == 0


def test_approx_top_words_within_error(spark):
    rng = random.Random(7)
    words = [f"w{int(rng.paretovariate(1.2))}" for _ in range(40_000)]
    df = spark.createDataFrame([(w,) for w in words], "word string").repartition(6)
    exact = Counter(words)
    e = 0.01 * len(words)
    got = {r.word: r.estimate for r in W.approx_top_words(df, 10, 0.01).collect()}
    c10 = sorted(exact.values(), reverse=True)[9]
    for w, est in got.items():
        assert abs(est - exact[w]) <= e
        assert exact[w] >= c10 - 2 * e
    for w, c in exact.items():
        if c > c10 + 2 * e:
            assert w in got


def _lines(spark, rows):
    return spark.createDataFrame(list(enumerate(rows, start=1)), "line_id long, value string")


def test_parse_and_orphans(spark):
    parsed = parse_adjacency(_lines(spark, ["1: 2", "2:", "3: 3", "4: 9", "5 x 7", None, "  ", "99999999999999999999: 1"]))
    assert sorted(r.line_id for r in parsed.malformed.collect()) == [5, 8]
    orphans = sorted(r.page_id for r in L.orphan_pages(parsed.pages, parsed.edges).collect())
    assert orphans == [1, 4]


def test_league_rank_ties_share(spark):
    edges = spark.createDataFrame([(0, t) for t, n in {"a": 4, "b": 4, "c": 3, "d": 1}.items()
                                   for _ in range(n)], "src long, dst string")
    ids = {"a": 10, "b": 11, "c": 12, "d": 13, "e": 14}
    edges = edges.select("src", F.create_map(*[x for k, v in ids.items() for x in (F.lit(k), F.lit(v))])[F.col("dst")]
                         .alias("dst"))
    leagues = spark.createDataFrame([(1, v) for v in ids.values()] + [(1, 10)], "league_id int, page_id long")
    got = {r.page_id: r.rank for r in L.league_rank(edges, leagues).collect()}
    assert got == {13: 0, 12: 1, 10: 2, 11: 2}


def test_components_on_long_chain_and_example(spark):
    n = 300
    chain = [(i + 1, i) for i in range(1, n)]
    extra = [(0, 2), (0, 5), (1, 3), (4, 6), (7, 8), (9, 7)]
    edges = spark.createDataFrame([(a + 1000, b + 1000) for a, b in chain] + extra, "src long, dst long")
    verts = edges.select(F.col("src").alias("page_id")).union(edges.select("dst")).union(
        spark.createDataFrame([(5000,)], "page_id long")).distinct()
    got = {r.page_id: r.component for r in G.connected_components(verts, edges).collect()}
    assert all(got[i + 1000] == 1001 for i in range(1, n + 1))
    assert got[5000] == 5000
    assert {got[v] for v in (0, 2, 5)} == {0} and {got[v] for v in (7, 8, 9)} == {7}


def test_shortest_paths_directed(spark):
    edges = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (3, 4), (5, 1), (2, 2)], "src long, dst long")
    verts = spark.createDataFrame([(i,) for i in range(1, 7)], "page_id long")
    got = {r.page_id: r.distance for r in G.shortest_paths(verts, edges, 1).collect()}
    assert got == {1: 0, 2: 1, 3: 2, 4: 3, 5: None, 6: None}


def test_approx_top_words_on_title_table(spark, sf001):
    from corvid.plans import titles

    exact = {r.word: r["count"] for r in titles.title_count(spark, sf001).collect()}
    total = sum(exact.values())
    e = 0.001 * total
    got = {r.word: r.estimate for r in titles.approx_top_words(spark, sf001).collect()}
    c10 = sorted(exact.values(), reverse=True)[9]
    assert len(got) == min(10, len(exact))
    assert all(abs(est - exact[w]) <= e and exact[w] >= c10 - 2 * e for w, est in got.items())
    assert all(w in got for w, c in exact.items() if c > c10 + 2 * e)


def _py_email_tokens(body):
    """Plain-Python statement of the email normalization, for comparison."""
    import re

    if body is None:
        return []
    t = body.lower()
    t = re.sub(r"<[^<>]+>", " ", t)
    t = re.sub(r"[0-9]+", "number", t)
    t = re.sub(r"(http|https)://[^\s]*", "httpaddr", t, flags=re.ASCII)
    t = re.sub(r"[^\s]+@[^\s]+", "emailaddr", t, flags=re.ASCII)
    t = re.sub(r"[$]+", "dollar", t)
    parts = re.split(r"[ \n\r@$/#.\-:&*+=\[\]?!(){},'\">_<;%]", t)
    return [q for q in (re.sub(r"[^a-zA-Z0-9]", "", p) for p in parts) if q]


def test_vocab_encode_matches_brute_force(spark, sf001):
    import pyarrow.parquet as pq

    from corvid.plans import email

    emails = pq.read_table(f"{sf001}/emails.parquet").to_pandas()
    vocab = pq.read_table(f"{sf001}/vocab.parquet").to_pandas()
    ids = dict(zip(vocab.stem, vocab.word_id))
    want = {int(e): [int(ids[stem(t)]) for t in _py_email_tokens(b) if stem(t) in ids]
            for e, b in zip(emails.email_id, emails.body)}
    got = {r.email_id: list(r.word_ids) for r in email.vocab_encode(spark, sf001).collect()}
    assert got == want


def test_hot_keys_counted_exactly(spark):
    """One page receives a third of all links and one word a third of all tokens."""
    rng = random.Random(11)
    links = [(rng.randrange(1, 500), 7 if i % 3 == 0 else rng.randrange(1, 500)) for i in range(30_000)]
    edges = spark.createDataFrame(links, "src long, dst long").repartition(8)
    got = {r.page_id: r.in_links for r in L.in_degree(edges).collect()}
    assert got == dict(Counter(d for _, d in links))
    words = ["hot" if i % 3 == 0 else f"w{rng.randrange(300)}" for i in range(30_000)]
    df = spark.createDataFrame([(w,) for w in words], "word string").repartition(8)
    assert {r.word: r["count"] for r in W.word_count(df).collect()} == dict(Counter(words))
    assert W.top_n(W.word_count(df), 1).first().word == "hot"


def test_shortest_paths_without_source_vertex(spark):
    edges = spark.createDataFrame([(2, 3), (3, 4)], "src long, dst long")
    verts = spark.createDataFrame([(2,), (3,), (4,)], "page_id long")
    assert {r.page_id: r.distance for r in G.shortest_paths(verts, edges, 1).collect()} == {2: None, 3: None, 4: None}


def test_results_do_not_depend_on_partitioning(spark):
    rng = random.Random(5)
    # Made-up title lines for the test.
    lines = [(i, " ".join(rng.choice(["Alpha", "beta", "the", "Gamma_delta", "x(y)"]) for _ in range(6)))
             for i in range(2000)]
    stops = spark.createDataFrame([("the",)], "word string")
    results = []
    for parts in (1, 7, 13):
        df = spark.createDataFrame(lines, "line_id long, value string").repartition(parts)
        words = df.select(F.explode(title_tokens(F.col("value"))).alias("word"))
        results.append(sorted(tuple(r) for r in W.word_count(W.drop_stop_words(words, stops)).collect()))
    assert results[0] == results[1] == results[2]
