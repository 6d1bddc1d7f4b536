"""Exact deduplication of texts that differ in white space only.

Copies are combined in three steps, each of which compares the full content and not
only its digest: inside a map task, inside a salted digest group, and over the salts of
a digest.  A text that a third of all rows share thus reaches the last step as at most
``SALTS`` rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.llm.storage import keyed, stored, without
from corvid.tables import read_table

SALTS = 32
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def content(text: Column) -> Column:
    """The text without white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def duplicate_groups(docs: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """One row per row of ``docs``: (doc_id, keep_id, group_size, kept, digest).

    Of equal texts the one with the most code points before white space is deleted
    stays, then the smallest doc_id.  Null texts equal empty ones.  Rows that repeat a
    doc_id and its text count in ``group_size`` and share one decision.  A row without a
    doc_id ranks after those of the same length; where it wins, ``keep_id`` is null.
    Other columns are not read.  Texts whose digests collide stay apart.
    """
    texts = docs.select(
        "doc_id", F.length(F.coalesce("text", F.lit(""))).alias("length"), content(F.col("text")).alias("content")
    ).withColumn("digest", digest(F.col("content")))
    best = F.max(F.struct("length", F.bitwise_not("doc_id").alias("not_id"))).alias("best")
    # Spark combines the rows of a map task before it shuffles them: the local step.
    salted = texts.withColumn("salt", F.spark_partition_id() % SALTS) \
        .groupBy("digest", "content", "salt").agg(best, F.count("*").alias("rows"))
    groups = stored(
        salted.groupBy("digest", "content").agg(F.max("best").alias("best"), F.sum("rows").alias("group_size"))
        .select("digest", F.bitwise_not("best.not_id").alias("keep_id"), "group_size"), "text-groups")

    collided = groups.groupBy("digest").count().where("count > 1").select("digest")
    members = texts.select("doc_id", "digest")
    if collided.isEmpty():
        found = members.join(groups, "digest")
    else:
        apart = groups.join(collided, "digest", "left_semi")
        contents = texts.select(F.col("doc_id").alias("keep_id"), "digest", "content").distinct()
        known = apart.join(contents, ["keep_id", "digest"])
        found = members.join(groups.join(collided, "digest", "left_anti"), "digest").unionByName(
            texts.join(known, ["digest", "content"]).select("digest", "doc_id", "keep_id", "group_size"))
    return found.select("doc_id", "keep_id", "group_size",
                        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")


def deduplicate(docs: DataFrame) -> DataFrame:
    """One row of each text, the one that ``duplicate_groups`` ranks first; all columns stay.

    Of rows that repeat a doc_id and its text one stays.
    """
    rows = keyed(docs)
    texts = rows.select("key", F.col("row.doc_id").alias("doc_id"), F.length(F.coalesce("row.text", F.lit(""))).alias("length"),
                        content(F.col("row.text")).alias("content")).withColumn("digest", sha256(F.col("content")))
    rank = F.struct("length", F.bitwise_not("doc_id").alias("not_id"), F.bitwise_not("key").alias("not_key"))
    salted = texts.withColumn("salt", F.spark_partition_id() % SALTS) \
        .groupBy("digest", "content", "salt").agg(F.max(rank).alias("best"))
    kept = salted.groupBy("digest", "content").agg(F.max("best").alias("best")).select(F.bitwise_not("best.not_key").alias("key"))
    return without(rows, rows.select("key").join(kept, "key", "left_anti"))


DUPLICATE_REPORT_SQL = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS length,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
), ranked AS (
    SELECT doc_id, content, first_value(doc_id) OVER w AS keep_id, count(*) OVER (PARTITION BY content) AS group_size
    FROM texts WINDOW w AS (PARTITION BY content ORDER BY length DESC, doc_id)
)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, sha256(content) AS text_sha256
FROM ranked
"""


def duplicate_report(spark: SparkSession, tables: str) -> DataFrame:
    """The duplicate group of every document, with the SHA-256 of its text without white space."""
    return duplicate_groups(read_table(spark, tables, "documents")).withColumnRenamed("digest", "text_sha256")
