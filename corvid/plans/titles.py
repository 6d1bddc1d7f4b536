"""Title word jobs: tokenize, count, top-N, top-N statistics and an approximate top-N."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from corvid.functions.text import title_tokens
from corvid.operators import words as W
from corvid.sources.text import write_key_values
from corvid.tables import read_table

TOP_N = 10


def _title_words(spark: SparkSession, root: str) -> DataFrame:
    lines = read_table(spark, root, "title_lines").select("value")
    words = lines.select(F.explode(title_tokens(F.col("value"))).alias("word"))
    return W.drop_stop_words(words, read_table(spark, root, "stop_words"))


def tokenize(spark: SparkSession, root: str) -> DataFrame:
    """One row per kept title token: line_id, position among kept tokens, word."""
    lines = read_table(spark, root, "title_lines").select("line_id", "value")
    return W.kept_tokens(lines, title_tokens(F.col("value")), read_table(spark, root, "stop_words"), "line_id")


def title_count(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Occurrences of every non-stop title word; optionally written as ``word<TAB>count`` text."""
    counts = W.word_count(_title_words(spark, root))
    if out is not None:
        write_key_values(counts, out, "word", "count")
    return counts


def top_titles(spark: SparkSession, root: str, n: int = TOP_N) -> DataFrame:
    """The ``n`` most frequent non-stop title words in descending count order."""
    return W.top_n(title_count(spark, root), n)


def top_title_statistics(spark: SparkSession, root: str, n: int = TOP_N) -> DataFrame:
    """Integer mean, sum, min, max and variance of the top-``n`` title word counts."""
    return W.top_n_statistics(top_titles(spark, root, n), n)


def approx_top_words(spark: SparkSession, root: str, n: int = TOP_N,
                     relative_error: float = 0.001) -> DataFrame:
    """Approximate top-``n`` title words from one bounded-memory pass."""
    return W.approx_top_words(_title_words(spark, root), n, relative_error)


def title_word_pairs(spark: SparkSession, root: str, n: int = TOP_N) -> DataFrame:
    """The ``n`` pairs of neighbouring title words that most exceed chance, stop words left out."""
    pairs = W.pair_strength(W.word_pairs(tokenize(spark, root), "line_id")).where("count > expected") \
        .withColumn("strength", F.round("strength", 6))
    order = [F.col(c).desc() for c in ("strength", "first_word", "next_word")]
    return pairs.orderBy(*order).limit(n).select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                                                 "first_word", "next_word", "count", "strength")


# Title words in SQL: split the lower-cased line at runs of whitespace and the
# delimiter characters _,;.:!?"'()[]{}-/&*@# and drop stop words as stored.
TITLE_WORDS_SQL = r"""
WITH toks AS (
  SELECT unnest(regexp_split_to_array(lower(value), '[\s_,;.:!?"''()\[\]{}\-/&*@#]+')) AS word
  FROM title_lines
)
SELECT word FROM toks
WHERE word <> '' AND word NOT IN (SELECT word FROM stop_words WHERE word IS NOT NULL)
"""

TITLE_COUNT_SQL = f"""
SELECT word, CAST(count(*) AS BIGINT) AS count FROM ({TITLE_WORDS_SQL}) GROUP BY word
"""

TOP_TITLES_SQL = f"""
SELECT word, count FROM ({TITLE_COUNT_SQL}) ORDER BY count DESC, word DESC LIMIT {TOP_N}
"""

TOP_TITLE_STATISTICS_SQL = f"""
WITH top AS ({TOP_TITLES_SQL}),
s AS (SELECT sum(count) AS total, min(count) AS lo, max(count) AS hi, count(*) AS rows FROM top),
m AS (SELECT total // {TOP_N} AS mean, total, lo, hi FROM s WHERE rows > 0),
v AS (SELECT CAST(sum((count - m.mean) * (count - m.mean)) // {TOP_N} AS BIGINT) AS var FROM top, m)
SELECT 'mean' AS stat, CAST(mean AS BIGINT) AS value FROM m
UNION ALL SELECT 'sum', CAST(total AS BIGINT) FROM m
UNION ALL SELECT 'min', CAST(lo AS BIGINT) FROM m
UNION ALL SELECT 'max', CAST(hi AS BIGINT) FROM m
UNION ALL SELECT 'var', var FROM v, m
"""

TOKENIZE_SQL = r"""
WITH stops AS (SELECT coalesce(list(word), []) AS sw FROM stop_words WHERE word IS NOT NULL),
parts AS (
  SELECT line_id,
         list_filter(regexp_split_to_array(lower(value), '[\s_,;.:!?"''()\[\]{}\-/&*@#]+'), lambda t: t <> '') AS toks
  FROM title_lines
),
kept AS (
  SELECT line_id, list_filter(toks, lambda t: NOT list_contains(sw, t)) AS toks FROM parts, stops
)
SELECT line_id, CAST(p AS INTEGER) AS pos, toks[p] AS word
FROM kept, range(1, len(toks) + 1) r(p)
"""


TITLE_WORD_PAIRS_SQL = f"""
WITH pairs AS (
    SELECT a.word AS first_word, b.word AS next_word, count(*) AS count
    FROM ({TOKENIZE_SQL}) a JOIN ({TOKENIZE_SQL}) b ON a.line_id = b.line_id AND b.pos = a.pos + 1 GROUP BY ALL
), sums AS (
    SELECT *, CAST(count AS DOUBLE) AS o, CAST(sum(count) OVER (PARTITION BY first_word) AS DOUBLE) AS r,
        CAST(sum(count) OVER (PARTITION BY next_word) AS DOUBLE) AS c, CAST(sum(count) OVER () AS DOUBLE) AS m FROM pairs
), cells AS (
    SELECT first_word, next_word, count, o > r * c / m AS more,
        unnest([o, r - o, c - o, m - r - c + o]) AS seen, unnest([r * c, r * (m - c), (m - r) * c, (m - r) * (m - c)]) / m AS expected
    FROM sums
), strengths AS (
    SELECT first_word, next_word, count, round(2 * sum(CASE WHEN seen > 0 THEN seen * ln(seen / expected) ELSE 0 END), 6) AS strength
    FROM cells WHERE more GROUP BY ALL
)
SELECT CAST(row_number() OVER (ORDER BY strength DESC, first_word DESC, next_word DESC) AS INTEGER) AS rank, *
FROM strengths QUALIFY rank <= {TOP_N}
"""
