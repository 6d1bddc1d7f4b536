"""Similar items: the strongest cosines between the columns of a sparse user-by-item table.

The products of all columns are summed in dense squares of ``BLOCK`` x ``BLOCK`` items.  A
user's values are cut into one list per block of items, and only these lists are paired, so
that a user with very many items costs few rows, spread over the tasks of all squares.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from corvid.functions.joins import bounded_broadcast
from corvid.functions.ordering import with_positions
from corvid.session import checkpointed, ship_package

#: Items on each side of a square: its sums take 8 MB.
BLOCK = 1024
#: Bytes of paired lists that are worth a task of their own.
TASK_BYTES = 32 << 20


def _squares(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the products of each square's lists; the rows arrive sorted by square."""
    def summed(key: tuple[int, int], square: np.ndarray) -> pa.RecordBatch:
        left, right = np.nonzero(square)
        return pa.RecordBatch.from_arrays([pa.array(key[0] * BLOCK + left), pa.array(key[1] * BLOCK + right), pa.array(square[left, right])],
                                          ["a", "b", "product"])

    now, square = None, None
    for batch in rows:
        keys = zip(batch.column("left").to_pylist(), batch.column("right").to_pylist())
        lists = [batch.column(name) for name in ("left_places", "left_values", "right_places", "right_values")]
        for row, key in enumerate(keys):
            if key != now:
                if now is not None:
                    yield summed(now, square)
                now, square = key, np.zeros((BLOCK, BLOCK))
            places, values, others, weights = (column[row].values.to_numpy(zero_copy_only=False) for column in lists)
            # A user has each item once, so no place repeats within a list.
            square[np.ix_(places, others)] += np.outer(values, weights)
    if now is not None:
        yield summed(now, square)


def _tasks(lists: DataFrame, least: int) -> int:
    """Tasks for the pairs of ``lists``: more of them on more pairs, so that what one task reads does not grow."""
    per_user = lists.groupBy("user_id").agg(F.sum(F.size("places")).alias("n"), F.count("*").alias("blocks"))
    # A list is paired with those of all its user's blocks and with itself, at 12 bytes a value.
    paired = per_user.agg(F.sum(12 * F.col("n") * (F.col("blocks") + 1))).first()[0] or 0
    return max(least, -(-paired // TASK_BYTES))


def similar_items(values: DataFrame, k: int) -> DataFrame:
    """(item_id, rank, similar_id, similarity): each item's ``k`` most similar others.

    ``values`` holds one row (user_id, item_id, value) per user and item.  The similarity of two
    items is the cosine of their columns, rounded to 6 decimals; only those above 0 count, and
    ties go to the lower id.  Items whose values are all 0 are similar to none.
    """
    spark = values.sparkSession
    ship_package(spark)
    norms = values.groupBy("item_id").agg(F.sqrt(F.sum(F.col("value") * F.col("value"))).alias("norm")).where("norm > 0")
    items = checkpointed(with_positions(norms, "item_id", "place"))
    place = F.col("place") - 1
    lists = values.where("value != 0").join(bounded_broadcast(items), "item_id").groupBy("user_id", F.floor(place / BLOCK).alias("block")).agg(
        F.collect_list(F.struct((place % BLOCK).cast("int").alias("place"), (F.col("value") / F.col("norm")).alias("value"))).alias("found")) \
        .select("user_id", "block", F.col("found.place").alias("places"), F.col("found.value").alias("values"))
    lists = checkpointed(lists)
    left, right = lists.toDF("user_id", "left", "left_places", "left_values"), lists.toDF("user_id", "right", "right_places", "right_values")
    pairs = left.join(right, "user_id").where("left <= right")

    parts = _tasks(lists, int(spark.conf.get("spark.sql.shuffle.partitions")))
    squares = max(1, (items.count() // BLOCK + 1) * (items.count() // BLOCK + 2) // 2)
    # With few squares, each is summed in several parts.
    share = F.pmod(F.xxhash64("user_id"), F.lit(-(-parts // squares)))
    sums = pairs.withColumn("share", share).repartition(parts, "left", "right", "share").sortWithinPartitions("left", "right") \
        .select("left", "right", "left_places", "left_values", "right_places", "right_values") \
        .mapInArrow(_squares, "a long, b long, product double")
    total = sums.where("a < b").repartition(parts, "a", "b").groupBy("a", "b").agg(F.round(F.sum("product"), 6).alias("similarity")).where("similarity > 0")
    both = total.select(F.explode(F.array(F.struct(F.col("a").alias("place"), F.col("b").alias("other")),
                                          F.struct(F.col("b").alias("place"), F.col("a").alias("other")))).alias("pair"), "similarity").select("pair.*", "similarity")
    # Places rise with the ids, so ties are decided before the ids are looked up.
    order = W.partitionBy("place").orderBy(F.col("similarity").desc(), "other")
    best = both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    ids = items.select("item_id", place.alias("place"))
    named = best.join(bounded_broadcast(ids), "place").join(
        bounded_broadcast(ids.select(F.col("item_id").alias("similar_id"), F.col("place").alias("other"))), "other")
    return named.select("item_id", "rank", "similar_id", "similarity")
