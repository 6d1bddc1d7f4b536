"""Link jobs over the adjacency-line table: parsing, in-degree, orphans, top links,
league ranks, connected components and hop distances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.operators import graph as G
from corvid.operators import links as L
from corvid.sources.adjacency import ParsedAdjacency, parse_adjacency
from corvid.sources.text import write_key_values
from corvid.tables import read_table

TOP_N = 10
SOURCE_PAGE = 1


def parsed_links(spark: SparkSession, root: str, malformed_out: str | None = None) -> ParsedAdjacency:
    """The parsed link table; its malformed lines are written aside when a folder is given."""
    parsed = parse_adjacency(read_table(spark, root, "link_lines"))
    if malformed_out is not None:
        parsed.malformed.write.parquet(malformed_out)
    return parsed


def read_adjacency(spark: SparkSession, root: str, malformed_out: str | None = None) -> DataFrame:
    """Edge rows (line_id, pos, src, dst); malformed lines optionally written aside."""
    return parsed_links(spark, root, malformed_out).targets


def in_degree(spark: SparkSession, root: str) -> DataFrame:
    return L.in_degree(parsed_links(spark, root).edges)


def orphan_pages(spark: SparkSession, root: str, out: str | None = None,
                 malformed_out: str | None = None) -> DataFrame:
    parsed = parsed_links(spark, root, malformed_out)
    orphans = L.orphan_pages(parsed.pages, parsed.edges)
    if out is not None:
        orphans.select(F.col("page_id").cast("string")).write.text(out)
    return orphans


def top_popular_links(spark: SparkSession, root: str, n: int = TOP_N, malformed_out: str | None = None) -> DataFrame:
    return L.top_linked(parsed_links(spark, root, malformed_out).edges, n)


def popularity_league(spark: SparkSession, root: str) -> DataFrame:
    return L.league_rank(parsed_links(spark, root).edges, read_table(spark, root, "leagues"))


def connected_components(spark: SparkSession, root: str, out: str | None = None,
                         malformed_out: str | None = None) -> DataFrame:
    parsed = parsed_links(spark, root, malformed_out)
    labels = G.connected_components(parsed.vertices, parsed.edges)
    if out is not None:
        write_key_values(labels, out, "page_id", "component")
    return labels


def shortest_paths(spark: SparkSession, root: str, source: int = SOURCE_PAGE, out: str | None = None) -> DataFrame:
    parsed = parsed_links(spark, root)
    dist = G.shortest_paths(parsed.vertices, parsed.edges, source)
    if out is not None:
        write_key_values(dist, out, "page_id", "distance")
    return dist


# Valid adjacency lines in SQL: tokens split at runs of spaces, tabs and colons;
# every token must be a decimal integer that fits a signed 64-bit integer.
LINK_TOKENS_SQL = r"""
WITH t AS (
  SELECT line_id, list_filter(regexp_split_to_array(value, '[ \t:]+'), lambda x: x <> '') AS toks
  FROM link_lines WHERE value IS NOT NULL
),
ok AS (
  SELECT line_id, list_transform(toks, lambda x: CASE WHEN regexp_full_match(x, '[0-9]+')
                                              THEN TRY_CAST(x AS BIGINT) END) AS ids
  FROM t WHERE len(toks) > 0
)
SELECT line_id, ids FROM ok WHERE list_bool_and(list_transform(ids, lambda x: x IS NOT NULL))
"""

LINK_EDGES_SQL = f"""
SELECT line_id, CAST(p - 1 AS INTEGER) AS pos, ids[1] AS src, ids[p] AS dst
FROM ({LINK_TOKENS_SQL}) v, range(2, len(ids) + 1) r(p)
"""

READ_ADJACENCY_SQL = f"""
SELECT * FROM ({LINK_EDGES_SQL})
UNION ALL
SELECT line_id, CAST(NULL AS INTEGER), ids[1], CAST(NULL AS BIGINT) FROM ({LINK_TOKENS_SQL}) WHERE len(ids) = 1
"""

IN_DEGREE_SQL = f"""
SELECT dst AS page_id, CAST(count(*) AS BIGINT) AS in_links FROM ({LINK_EDGES_SQL}) GROUP BY dst
"""

ORPHAN_PAGES_SQL = f"""
SELECT DISTINCT ids[1] AS page_id FROM ({LINK_TOKENS_SQL})
WHERE ids[1] NOT IN (SELECT dst FROM ({LINK_EDGES_SQL}))
"""

TOP_POPULAR_LINKS_SQL = f"""
SELECT page_id, in_links FROM ({IN_DEGREE_SQL}) ORDER BY in_links DESC, page_id DESC LIMIT {TOP_N}
"""

POPULARITY_LEAGUE_SQL = f"""
WITH m AS (SELECT DISTINCT league_id, page_id FROM leagues),
d AS ({IN_DEGREE_SQL}),
r AS (SELECT m.league_id, m.page_id, d.in_links FROM m JOIN d USING (page_id))
SELECT league_id, page_id, CAST(rank() OVER (PARTITION BY league_id ORDER BY in_links) - 1 AS BIGINT) AS rank
FROM r
"""

SHORTEST_PATHS_SQL = f"""
WITH RECURSIVE e AS (SELECT DISTINCT src, dst FROM ({LINK_EDGES_SQL})),
v AS (SELECT ids[1] AS page_id FROM ({LINK_TOKENS_SQL}) UNION SELECT dst FROM e),
bfs(page_id, distance) USING KEY (page_id) AS (
  SELECT page_id, 0 FROM v WHERE page_id = {SOURCE_PAGE}
  UNION
  SELECT e.dst, min(bfs.distance) + 1 FROM bfs JOIN e ON e.src = bfs.page_id
  WHERE e.dst NOT IN (SELECT page_id FROM recurring.bfs)
  GROUP BY e.dst
)
SELECT v.page_id, CAST(b.distance AS BIGINT) AS distance FROM v LEFT JOIN bfs b USING (page_id)
"""

CONNECTED_COMPONENTS_SQL = f"""
WITH RECURSIVE d AS (SELECT DISTINCT src, dst FROM ({LINK_EDGES_SQL}) WHERE src <> dst),
e AS (SELECT src AS u, dst AS v FROM d UNION SELECT dst, src FROM d),
v AS (SELECT ids[1] AS page_id FROM ({LINK_TOKENS_SQL}) UNION SELECT dst FROM ({LINK_EDGES_SQL})),
cc(page_id, component) USING KEY (page_id) AS (
  SELECT page_id, page_id FROM v
  UNION
  SELECT e.v, min(c.component) FROM cc c JOIN e ON e.u = c.page_id JOIN recurring.cc r ON r.page_id = e.v
  GROUP BY e.v, r.component HAVING min(c.component) < r.component
)
SELECT page_id, component FROM cc
"""


def page_rank(spark: SparkSession, root: str, malformed_out: str | None = None) -> DataFrame:
    """The rank of every page by the links that lead to it, directly and through other pages."""
    parsed = parsed_links(spark, root, malformed_out)
    return G.page_rank(parsed.vertices, parsed.edges)
