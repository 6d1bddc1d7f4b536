"""Link analytics over an edge multiset (src, dst)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from corvid.functions.joins import bounded_broadcast


def in_degree(edges: DataFrame) -> DataFrame:
    """Links into each page.  Hub pages are summed map-side before the shuffle,
    so a page holding a third of all links still costs one row per task."""
    return edges.groupBy(F.col("dst").alias("page_id")).agg(F.count(F.lit(1)).alias("in_links"))


def top_linked(edges: DataFrame, n: int) -> DataFrame:
    """The ``n`` most linked pages, ties going to the larger page id."""
    return in_degree(edges).orderBy(F.col("in_links").desc(), F.col("page_id").desc()).limit(n)


def orphan_pages(pages: DataFrame, edges: DataFrame) -> DataFrame:
    """Pages with a line of their own that no link points to (a self-link counts).

    Targets are deduplicated first (a partial aggregate), which also removes hub
    skew before the anti join's shuffle.
    """
    targets = edges.select(F.col("dst").alias("_t")).distinct()
    return pages.join(targets, F.col("page_id") == F.col("_t"), "left_anti")


def league_rank(edges: DataFrame, leagues: DataFrame) -> DataFrame:
    """Rank each league member by the number of members with strictly fewer in-links.

    Only links into league members are counted: the (small, size-checked) member
    list filters the edges before aggregation.  Members without in-links are
    left out; ties share a rank; the least linked get 0.
    """
    members = leagues.select("league_id", "page_id").distinct()
    member_ids = bounded_broadcast(members.select(F.col("page_id").alias("_m")).distinct())
    degrees = in_degree(edges.join(member_ids, F.col("dst") == F.col("_m"), "left_semi"))
    ranked = members.join(degrees, "page_id")
    w = Window.partitionBy("league_id").orderBy("in_links")
    return ranked.select("league_id", "page_id", (F.rank().over(w) - 1).cast("long").alias("rank"))
