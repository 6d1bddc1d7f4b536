"""Intermediate tables in the shared folder that the session names for checkpoints."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corvid.functions.joins import bounded_broadcast
from corvid.session import scratch_path


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and read it back.

    Readers of the result neither recompute ``df`` nor depend on an executor
    that may be lost, and see exactly one version of its rows.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keyed(docs: DataFrame) -> DataFrame:
    """(key long, row struct) for every row of ``docs``, stored once.

    The key is unique also where doc_ids are null or repeat, and as it is stored, all
    readers see the same one.
    """
    return stored(docs.select(F.monotonically_increasing_id().alias("key"), F.struct("*").alias("row")), "keyed-rows")


def without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of ``keyed`` documents whose key is not in ``dropped.key``.

    The dropped keys are copied to every task if they are few enough, so that the documents
    themselves are neither shuffled nor sorted.
    """
    return rows.join(bounded_broadcast(stored(dropped, "dropped-keys")), "key", "left_anti").select("row.*")
