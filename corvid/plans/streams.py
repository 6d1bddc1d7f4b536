"""Sentence-stream jobs: each runs its streaming query over the whole stream table
(available-now trigger) and returns the resulting table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.session import scratch_path
from corvid.streaming import words as S
from corvid.tables import read_table, table_path

TOP_N = 10
#: Size of the files that one batch of a stream takes.
BATCH_BYTES = 128 << 20


def _stream(spark: SparkSession, root: str) -> DataFrame:
    schema = read_table(spark, root, "stream_lines").schema
    path = table_path(root, "stream_lines")
    # A glob keeps the file source happy when the table is a single file.
    glob = os.path.join(os.path.dirname(path), "[" + os.path.basename(path)[0] + "]" + os.path.basename(path)[1:])
    return S.file_stream(spark, glob, schema, max_bytes_per_trigger=BATCH_BYTES)


def stream_split(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or scratch_path(spark, "stream-split")
    S.start_split(spark, _stream(spark, root), out).awaitTermination()
    return spark.read.parquet(os.path.join(out, "data")).select("msg_id", "pos", "word")


def stream_raw_word_count(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or scratch_path(spark, "stream-raw-count")
    S.start_word_count(spark, _stream(spark, root), out, normalize=False).awaitTermination()
    return S.current_counts(spark, out)


def stream_normalized_word_count(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or scratch_path(spark, "stream-count")
    S.start_word_count(spark, _stream(spark, root), out, normalize=True,
                       stop_words=read_table(spark, root, "stop_words")).awaitTermination()
    return S.current_counts(spark, out)


def stream_top_words(spark: SparkSession, root: str, n: int = TOP_N, out: str | None = None) -> DataFrame:
    out = out or scratch_path(spark, "stream-top")
    S.start_word_count(spark, _stream(spark, root), out, normalize=True,
                       stop_words=read_table(spark, root, "stop_words"), top_n=n).awaitTermination()
    return S.current_top(spark, out)


def stream_daily_words(spark: SparkSession, root: str, n: int = TOP_N, out: str | None = None) -> DataFrame:
    """The top words of each day on which messages were sent, late ones counted in their own day."""
    out = out or scratch_path(spark, "stream-daily")
    S.start_daily_top(spark, _stream(spark, root), out, stop_words=read_table(spark, root, "stop_words"), top_n=n).awaitTermination()
    return S.daily_top(spark, out)


# Stream words in SQL: first delivery per msg_id, split at runs of whitespace,
# digits and ~`!@#$%^&*()+=_:;'",.<>?/\[]{} (hyphen and | stay in words).
STREAM_WORDS_SQL = r"""
WITH m AS (SELECT msg_id, any_value(value) AS value FROM stream_lines GROUP BY msg_id),
s AS (SELECT msg_id, list_filter(regexp_split_to_array(value, '[\s0-9~`!@#$%^&*()+=_:;''",.<>?/\\\[\]{}]+'),
                                  lambda w: w <> '') AS ws FROM m)
SELECT msg_id, CAST(p AS INTEGER) AS pos, ws[p] AS word FROM s, range(1, len(ws) + 1) r(p)
"""

STREAM_SPLIT_SQL = STREAM_WORDS_SQL

STREAM_RAW_WORD_COUNT_SQL = f"""
SELECT word, CAST(count(*) AS BIGINT) AS count FROM ({STREAM_WORDS_SQL}) GROUP BY word
"""

STREAM_NORMALIZED_WORD_COUNT_SQL = f"""
SELECT lower(word) AS word, CAST(count(*) AS BIGINT) AS count FROM ({STREAM_WORDS_SQL})
WHERE lower(word) NOT IN (SELECT word FROM stop_words WHERE word IS NOT NULL) GROUP BY lower(word)
"""

STREAM_TOP_WORDS_SQL = f"""
SELECT word, count FROM ({STREAM_NORMALIZED_WORD_COUNT_SQL}) ORDER BY count DESC, word DESC LIMIT {TOP_N}
"""

STREAM_DAILY_WORDS_SQL = f"""
WITH sent AS (SELECT msg_id, CAST(any_value(sent_at) AT TIME ZONE 'UTC' AS DATE) AS day FROM stream_lines GROUP BY msg_id),
counts AS (
    SELECT day, lower(word) AS word, CAST(count(*) AS BIGINT) AS count FROM ({STREAM_WORDS_SQL}) JOIN sent USING (msg_id)
    WHERE lower(word) NOT IN (SELECT word FROM stop_words WHERE word IS NOT NULL) GROUP BY day, lower(word)
)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY count DESC, word DESC) AS INTEGER) AS rank, word, count
FROM counts QUALIFY rank <= {TOP_N}
"""
