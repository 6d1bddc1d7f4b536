"""Random order over all records, dealt to shards of equal row counts.

Two passes: a seeded hash scatters the records into buckets that fit a task's memory;
then each bucket is shuffled by itself (Spark's ``shuffle`` is the Fisher-Yates method).
The buckets in sequence give every record its place in the whole order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from corvid.tables import read_table

BUCKET_BYTES = 16 << 20
#: Buckets whose row counts one task adds up.
BLOCK = 4096


def record_bytes(text: Column) -> Column:
    """UTF-8 bytes of the text (null: none) and 16 for the record around it."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 16).cast("long")


def _bucket_starts(sizes: DataFrame) -> DataFrame:
    """The number of records before each bucket, as running sums in two levels."""
    block = (F.col("bucket") / BLOCK).cast("int")
    blocks = sizes.groupBy(block.alias("block")).agg(F.sum("rows").alias("in_block")) \
        .withColumn("before_block", F.sum("in_block").over(W.orderBy("block")) - F.col("in_block"))
    within = sizes.withColumn("block", block).withColumn(
        "before", F.sum("rows").over(W.partitionBy("block").orderBy("bucket")) - F.col("rows"))
    return within.join(blocks, "block").select("bucket", (F.col("before") + F.col("before_block")).alias("start"))


def shuffled_shards(docs: DataFrame, shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Every row of ``docs`` as (record struct, shard int, slot long), in shuffled order.

    Shards hold the same number of rows, or one more; slots count from 0 without gaps.
    The same rows and seed give the same buckets.  Nulls are values like others, rows
    that are equal in all columns each get a place of their own (and share a bucket),
    and an empty table gives no rows.  The columns of ``docs`` stay inside ``record``,
    so none can clash; map columns cannot be hashed and are not taken.
    """
    total = docs.agg(F.count("*").alias("rows"), F.sum(record_bytes(F.col("text"))).alias("bytes")).first()
    buckets = max(1, -(-(total["bytes"] or 0) // bucket_bytes))
    order = F.xxhash64(F.lit(seed), *[docs[c] for c in docs.columns])
    scattered = docs.select(F.struct("*").alias("record"), order.alias("order")) \
        .withColumn("bucket", F.pmod(F.col("order"), F.lit(buckets)).cast("int"))
    starts = _bucket_starts(scattered.groupBy("bucket").agg(F.count("*").alias("rows")))
    # The starts are broadcast: 16 bytes for each 16 MB of records.
    # Sorted first, so that a task that runs again shuffles the same list.
    placed = scattered.repartitionById(buckets, "bucket").sortWithinPartitions("bucket", "order") \
        .groupBy("bucket").agg(F.collect_list("record").alias("records")) \
        .join(F.broadcast(starts), "bucket") \
        .select("start", F.posexplode(F.shuffle("records", seed)).alias("at", "record")) \
        .select("record", (F.col("start") + F.col("at")).alias("place"))
    each, longer = divmod(total["rows"], shards)
    place, head = F.col("place"), longer * (each + 1)
    shard = F.when(place < head, F.floor(place / (each + 1))).otherwise(longer + F.floor((place - head) / max(each, 1)))
    first = F.col("shard") * each + F.least(F.col("shard"), F.lit(longer))
    return placed.withColumn("shard", shard.cast("int")).select("record", "shard", (place - first).alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the records as one folder per shard, each in slot order."""
    sharded.select("record.*", "shard", "slot").sortWithinPartitions("shard", "slot") \
        .write.partitionBy("shard").parquet(path)


def shard_report(spark: SparkSession, tables: str, shards: int = 40) -> DataFrame:
    """The shard and slot of every document, with the size and checksum of its text."""
    text = F.col("record.text")
    return shuffled_shards(read_table(spark, tables, "documents"), shards).select(
        F.col("record.doc_id").alias("doc_id"), record_bytes(text).alias("size"),
        F.crc32(F.coalesce(text, F.lit(""))).alias("text_crc32"), F.lit("rows").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
