"""Consecutive 1-based positions of rows in a global order, without a single-partition window."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_positions(df: DataFrame, order_col: str, name: str = "position", partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1-based rank of each row by ``order_col`` (ties broken arbitrarily).

    A range-partitioned sort spreads the rows; each task numbers its own rows;
    the per-partition counts (one number per partition) give each partition's
    offset.  Unlike ``row_number()`` over an unpartitioned window, no single
    task ever holds all rows.  The result is persisted so the numbering is
    computed once.
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    sorted_df = df.repartitionByRange(n, order_col).sortWithinPartitions(order_col) \
        .withColumn("_mid", F.monotonically_increasing_id())
    staged = sorted_df.select("*", F.shiftright("_mid", 33).alias("_part"),
                              F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)).alias("_idx")).persist()
    counts = sorted(staged.groupBy("_part").count().collect())
    offsets, total = {}, 0
    for r in counts:
        offsets[r["_part"]] = total
        total += r["count"]
    offset_map = F.create_map(*[x for p, o in offsets.items() for x in (F.lit(p), F.lit(o))]) if offsets \
        else F.create_map().cast("map<bigint,bigint>")
    return staged.withColumn(name, (offset_map[F.col("_part")] + F.col("_idx") + 1).cast("long")) \
        .drop("_mid", "_part", "_idx")
