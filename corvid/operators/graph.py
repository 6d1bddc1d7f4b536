"""Iterative graph jobs: connected components and single-source hop distances.

Each round is a few joins and aggregates.  The state is checkpointed to the
cluster's checkpoint folder every round, so plans stay short and a lost
executor recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corvid.session import checkpointed

# Breadth-first rounds between merges of the reached pages into one table.
MERGE_EVERY = 16
# Steps of a page rank between two checkpoints.
STEPS_PER_CUT = 12
# A page with more neighbours is a hub, whose links are not gathered in one task.
HUB_LINKS = 1_000_000


def _both_ways(edges: DataFrame) -> DataFrame:
    """Both directions of every non-self link (repeats kept).

    One reading of the links gives both: a union would double the plan with every use.
    """
    src, dst = F.col("src"), F.col("dst")
    ways = F.array(F.struct(src.alias("u"), dst.alias("v")), F.struct(dst.alias("u"), src.alias("v")))
    return edges.where(src != dst).select(F.explode(ways).alias("way")).select("way.u", "way.v")


def _undirected(edges: DataFrame) -> DataFrame:
    """Both directions of every non-self link, deduplicated."""
    return _both_ways(edges).distinct()


def _hubs(adj: DataFrame, links: int) -> DataFrame | None:
    """The pages with over ``HUB_LINKS`` of the ``links`` rows, at most one for that many; None if none can be."""
    if links <= HUB_LINKS:
        return None
    return checkpointed(adj.groupBy("u").count().where(F.col("count") > HUB_LINKS).select("u"), cache=False)


def _with_lowest(adj: DataFrame, low: DataFrame, hubs: DataFrame | None) -> DataFrame:
    """Every link with ``m`` of its page u.  That of the few hubs is copied to their links, wherever these are."""
    if hubs is None:
        return adj.join(low, "u")
    hubs = F.broadcast(hubs)
    return adj.join(F.broadcast(low.join(hubs, "u", "left_semi")), "u") \
        .unionByName(adj.join(hubs, "u", "left_anti").join(low, "u"))


def _large_star(adj: DataFrame, hubs: DataFrame | None = None) -> DataFrame:
    """Connect every larger neighbour of u to the smallest node of u's neighbourhood."""
    low = adj.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    out = _with_lowest(adj, low, hubs).where(F.col("v") > F.col("u")).select(F.col("v").alias("a"), F.col("m").alias("b"))
    # Repeats are harmless to the small star that follows (min and join), which
    # deduplicates its own output, so this side skips a distinct.
    return _both_ways(out.select(F.col("a").alias("src"), F.col("b").alias("dst")))


def _small_star(adj: DataFrame, hubs: DataFrame | None = None) -> DataFrame:
    """Connect u and its smaller neighbours to the smallest of them.

    Every link is rewritten from its larger end, so links to larger neighbours
    are produced by those neighbours' own stars.
    """
    down = adj.where(F.col("v") < F.col("u"))
    low = down.groupBy("u").agg(F.min("v").alias("m"))
    # The link to the smallest neighbour itself becomes that of u.
    end = F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v"))
    return _undirected(_with_lowest(down, low, hubs).select(end.alias("src"), F.col("m").alias("dst")))


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each vertex with the smallest vertex id of its (undirected) component.

    Alternates large-star and small-star rounds (Kiveris et al., "Connected
    components in MapReduce and beyond", 2014), which converges in O(log^2 n)
    rounds even on long chains, unlike label propagation whose round count is the
    graph diameter.  At the fixed point every component is a star around its
    smallest id.  A vertex without links is its own component.  Every star has a hub, so
    the links of hubs are spread over all tasks.  The links kept after each round get tasks
    by their size, since every task of every round takes memory of the driver.
    """
    adj = checkpointed(_undirected(edges), cache=False)
    size, changed = adj.count(), True
    while changed:
        # A round reads the previous state more than once, so each is checkpointed.
        # A page has no more links after a large star than before it, so its hubs serve both.
        hubs = _hubs(adj, size)
        after = checkpointed(_small_star(_large_star(adj, hubs), hubs), cache=False)
        new_size = after.count()
        # Both are duplicate-free, so equal sizes plus inclusion means no change.
        changed = new_size != size or after.join(adj, ["u", "v"], "left_anti").limit(1).count() > 0
        adj, size = after, new_size
    labels = adj.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("component"))
    return vertices.select("page_id").join(labels, F.col("page_id") == F.col("u"), "left") \
        .select("page_id", F.coalesce(F.col("component"), F.col("page_id")).alias("component"))


def shortest_paths(vertices: DataFrame, edges: DataFrame, source: int) -> DataFrame:
    """Hop distance along directed links from ``source``; null when unreachable.

    Breadth-first, until a round reaches no new page.  The deduplicated links are cached
    in their partitioning by source page, so a round shuffles only its frontier.  Each
    frontier is checkpointed, and every MERGE_EVERY rounds the pages reached so far
    become one table, so that plans stay short on long chains.
    """
    spark = edges.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    links = edges.select("src", "dst").distinct().repartition(parts, "src").persist()
    frontier = checkpointed(vertices.where(F.col("page_id") == F.lit(source)).select(
        "page_id", F.lit(0).cast("long").alias("distance")))
    reached, depth = frontier, 0
    while not frontier.isEmpty():
        depth += 1
        step = frontier.select("page_id").repartition(parts, "page_id") \
            .join(links, F.col("page_id") == F.col("src")).select(F.col("dst").alias("page_id")).distinct()
        frontier = checkpointed(step.join(reached.select("page_id"), "page_id", "left_anti").select(
            "page_id", F.lit(depth).cast("long").alias("distance")))
        reached = reached.union(frontier)
        if depth % MERGE_EVERY == 0:
            reached = checkpointed(reached.coalesce(parts))
    links.unpersist()
    return vertices.select("page_id").join(reached, "page_id", "left").select("page_id", "distance")


def page_rank(vertices: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-8) -> DataFrame:
    """(page_id, rank): the share of time that a surfer spends on each page.

    The surfer follows one of a page's links (repeats count), or jumps to any page: always
    from a page without links, else with probability 1 - ``damping``.  Jumps reach all pages
    alike, so the ranks are proportional to the weight of pages that each have 1 of their own
    and receive the damped share of every page that links to them.  The received weights are
    worked out again from the last ones until they rise by less than ``tolerance`` in all.
    """
    n_links = edges.groupBy("src").agg(F.count("*").alias("links"))
    shares = checkpointed(edges.groupBy("src", "dst").agg(F.count("*").alias("n")).join(n_links, "src")
                          .select("src", "dst", (F.lit(damping) * F.col("n") / F.col("links")).alias("share")))
    pages = checkpointed(vertices.select("page_id"))
    n_pages, before, total = pages.count(), -1.0, 0.0
    # The links stay in the tasks of their source pages, to which each step sends the weights.
    # Copying the weights to all tasks instead would pass them through the driver in every step.
    parts = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    links = shares.repartition(parts, "src").sortWithinPartitions("src").persist()
    received = shares.select(F.col("dst").alias("page_id"), F.lit(0.0).alias("weight")).limit(0)
    while total - before > tolerance * (n_pages + total):
        for _ in range(STEPS_PER_CUT):
            sent = links.join(received.hint("merge"), F.col("src") == F.col("page_id"), "left")
            received = sent.groupBy(F.col("dst").alias("page_id")).agg(F.sum(F.col("share") * (1 + F.coalesce("weight", F.lit(0.0)))).alias("weight"))
        received = checkpointed(received)
        before, total = total, received.agg(F.coalesce(F.sum("weight"), F.lit(0.0))).first()[0]
    links.unpersist()
    return pages.join(received, "page_id", "left") \
        .select("page_id", ((1 + F.coalesce("weight", F.lit(0.0))) / F.lit(n_pages + total)).alias("rank"))
