"""A wide-column table kept as cells: (row_key, family, qualifier, value, version, put_id).

Families are declared when the table is created; puts to other families are
rejected.  Cells are stored in Parquet partitioned by family, so a scan of one
family reads only that family's folder.  A cell's current value comes from its
winning put: the highest version, equal versions going to the larger put_id.
"""

from __future__ import annotations

import json
import os
import uuid
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window
from pyspark.sql.types import LongType, StringType, StructField, StructType

PUT_SCHEMA = StructType([
    StructField("put_id", LongType()), StructField("row_key", StringType()),
    StructField("family", StringType()), StructField("qualifier", StringType()),
    StructField("value", StringType()), StructField("version", LongType()),
])
PUT_COLUMNS = [f.name for f in PUT_SCHEMA.fields]
CELL_KEY = ["row_key", "family", "qualifier"]


def split_puts(puts: DataFrame, families: list[str]) -> tuple[DataFrame, DataFrame]:
    """Accepted puts (family declared, compared exactly) and rejected ones with a reason."""
    declared = F.col("family").isin(*families)
    accepted = puts.where(declared).select(*PUT_COLUMNS)
    rejected = puts.where(~declared | F.col("family").isNull()).select(
        *PUT_COLUMNS, F.lit("family not declared").alias("reason"))
    return accepted, rejected


def winning_puts(puts: DataFrame) -> DataFrame:
    """The winning put of every cell: highest version, then larger put_id.

    ``max(struct(version, put_id, value))`` is one partial-then-final aggregate;
    a hot row key only contributes one partial row per cell and task.
    """
    best = puts.groupBy(*CELL_KEY).agg(F.max(F.struct("version", "put_id", "value")).alias("w"))
    return best.select(*CELL_KEY, F.col("w.value").alias("value"), F.col("w.version").alias("version"),
                       F.col("w.put_id").alias("put_id"))


@dataclass
class CellTable:
    """A cell table at ``path`` with its declared families."""

    spark: SparkSession
    path: str
    families: list[str]

    @property
    def puts_path(self) -> str:
        return os.path.join(self.path, "puts")

    @property
    def rejected_path(self) -> str:
        return os.path.join(self.path, "rejected")

    @classmethod
    def create(cls, spark: SparkSession, path: str, families: list[str]) -> "CellTable":
        """Create the table: an empty put log partitioned by family, and its schema."""
        table = cls(spark, path, list(families))
        spark.createDataFrame([], PUT_SCHEMA).write.partitionBy("family").mode("errorifexists") \
            .parquet(table.puts_path)
        spark.createDataFrame([(json.dumps({"families": table.families}),)], "meta string") \
            .write.mode("errorifexists").text(os.path.join(path, "_table"))
        return table

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "CellTable":
        meta = spark.read.text(os.path.join(path, "_table")).first()[0]
        return cls(spark, path, json.loads(meta)["families"])

    def puts(self) -> DataFrame:
        return self.spark.read.schema(PUT_SCHEMA).parquet(self.puts_path).select(*PUT_COLUMNS)

    def put(self, puts: DataFrame) -> DataFrame:
        """Append accepted puts not stored yet (put_id identifies a put); set rejected
        puts aside.  Returns the accepted new puts.  Loading the same puts again
        adds nothing."""
        accepted, rejected = split_puts(puts, self.families)
        fresh = accepted.join(self.puts().select("put_id"), "put_id", "left_anti").dropDuplicates(["put_id"])
        fresh = fresh.select(*PUT_COLUMNS)
        fresh.write.partitionBy("family").mode("append").parquet(self.puts_path)
        if _has_table(self.spark, self.rejected_path):
            rejected = rejected.join(self.spark.read.parquet(self.rejected_path).select("put_id"), "put_id",
                                     "left_anti")
        rejected.dropDuplicates(["put_id"]).write.mode("append").parquet(self.rejected_path)
        return fresh

    def scan(self, family: str, qualifier: str) -> DataFrame:
        """Current value of ``family:qualifier`` for every row that has it, by row key.

        The family filter prunes partitions; the qualifier filter is pushed into
        the Parquet scan."""
        cells = self.puts().where((F.col("family") == family) & (F.col("qualifier") == qualifier))
        return winning_puts(cells).select("row_key", "value").orderBy("row_key")

    def current(self) -> DataFrame:
        """Every cell with its winning put."""
        return winning_puts(self.puts())

    def rows(self) -> DataFrame:
        """One row per row key with a map per family (null where the row has no cell there)."""
        return rows_view(self.current(), self.families)


def rows_view(cells: DataFrame, families: list[str]) -> DataFrame:
    """Group current cells by row key into one qualifier->value map per family.

    A row holds one entry per distinct qualifier, so each group is bounded by
    the number of qualifiers in use, not by the number of puts to the row.
    """
    aggs = []
    for fam in families:
        entries = F.collect_list(F.when(F.col("family") == fam, F.struct("qualifier", "value")))
        aggs.append(entries.alias(fam))
    grouped = cells.groupBy("row_key").agg(*aggs)
    return grouped.select("row_key", *[
        F.when(F.size(fam) > 0, F.map_from_entries(fam)).alias(fam) for fam in families])


# Puts of one cell with ids in the same range of this length are compared in one task.
PUTS_AT_ONCE = 1_000_000


def cell_bucket(buckets: int):
    return F.pmod(F.xxhash64(F.col("row_key")), F.lit(buckets)).cast("int")


def _files(spark: SparkSession, path: str):
    """The Hadoop file system of ``path``, and its function from a string to a path."""
    new_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return new_path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), new_path


def _has_table(spark: SparkSession, path: str) -> bool:
    files, new_path = _files(spark, path)
    return files.exists(new_path(os.path.join(path, "_SUCCESS")))


@dataclass
class Commit:
    """What the current-cell table consists of after a merge.

    ``cells`` names the folder that holds each bucket, ``changes`` those with the changes of
    ordered merges, and ``applied`` the last put of these.
    """

    number: int
    buckets: int
    cells: dict[str, str] = field(default_factory=dict)
    changes: list[str] = field(default_factory=list)
    applied: int | None = None


def last_commit(spark: SparkSession, path: str) -> Commit | None:
    """The newest commit of the table at ``path``, or None if it has none."""
    files, new_path = _files(spark, path)
    folder = new_path(os.path.join(path, "commits"))
    if not files.exists(folder):
        return None
    names = [status.getPath().getName() for status in files.listStatus(folder)]
    newest = max((name for name in names if name.endswith(".json")), default=None)
    return newest and Commit(**json.loads(spark.read.text(os.path.join(path, "commits", newest), wholetext=True).first()[0]))


def publish(spark: SparkSession, path: str, commit: Commit) -> None:
    """Make ``commit`` the table's newest, by one rename; until then readers see the one before.

    One merge at a time may write a table; a second one that ends later fails.
    """
    files, new_path = _files(spark, path)
    name = f"{commit.number:012d}.json"
    staged, final = (new_path(os.path.join(path, folder, name)) for folder in (f"staged-{uuid.uuid4().hex}", "commits"))
    out = files.create(staged, False)
    out.write(bytearray(json.dumps(asdict(commit)).encode()))
    out.close()
    files.mkdirs(final.getParent())
    if files.exists(final) or not files.rename(staged, final):
        raise RuntimeError(f"another merge has written commit {commit.number} of {path}")


def _bucket_rows(spark: SparkSession, path: str, cells: dict[str, str]) -> DataFrame:
    """The current cells in some buckets."""
    folders = [os.path.join(path, "cells", folder, f"bucket={bucket}") for bucket, folder in cells.items()]
    if not folders:
        return spark.createDataFrame([], PUT_SCHEMA)
    return spark.read.schema(PUT_SCHEMA).parquet(*folders)


def _merged(spark: SparkSession, path: str, before: Commit, accepted: DataFrame) -> tuple[Commit, DataFrame]:
    """Write the buckets that ``accepted`` touches anew; the commit to publish, and their old cells."""
    bucket = cell_bucket(before.buckets)
    touched = {str(r[0]) for r in accepted.select(bucket).distinct().collect()}
    old = _bucket_rows(spark, path, {b: f for b, f in before.cells.items() if b in touched})
    after, folder = replace(before, number=before.number + 1), uuid.uuid4().hex
    if touched:
        # Small buckets share a writer, and a large one has several.
        winning_puts(accepted.unionByName(old)).withColumn("bucket", bucket).hint("rebalance", F.col("bucket")) \
            .write.partitionBy("bucket").parquet(os.path.join(path, "cells", folder))
        after.cells = before.cells | dict.fromkeys(touched, folder)
    return after, old


def _opened(spark: SparkSession, path: str, buckets: int | None) -> Commit:
    return last_commit(spark, path) or Commit(-1, buckets or int(spark.conf.get("spark.sql.shuffle.partitions")))


def upsert_cells(spark: SparkSession, current_path: str, puts: DataFrame, families: list[str],
                 buckets: int | None = None) -> str:
    """Merge a batch of puts into the current-cell table at ``current_path``.

    The table is divided by a hash bucket of the row key (``buckets`` counts for a new table;
    by default the session's shuffle partitions).  A merge reads only the buckets the batch
    touches, takes the winner of every cell among old and new puts, and writes just those
    buckets anew, so its cost follows the batch, not the table.  Then one commit names
    the new folders: a merge that stops before it changes nothing.  Merging is
    order-insensitive and idempotent: a cell's winner depends only on the set of puts.
    """
    accepted, _ = split_puts(puts, families)
    after, _ = _merged(spark, current_path, _opened(spark, current_path, buckets), accepted)
    publish(spark, current_path, after)
    return current_path


def read_current(spark: SparkSession, current_path: str) -> DataFrame:
    """The current cells: one row per (row_key, family, qualifier) with its winning put."""
    commit = last_commit(spark, current_path)
    return _bucket_rows(spark, current_path, commit.cells if commit else {})


def put_changes(accepted: DataFrame, current: DataFrame) -> DataFrame:
    """What every put does to its cell when all are applied in put_id order to ``current``.

    Adds ``change`` (insert, update, or stale for a version older than the cell's) and
    ``old_value``, the cell's value before.  A cell's puts are compared in ranges of ids,
    so that a cell with very many puts is spread.
    """
    put, span = F.struct("version", "put_id", "value"), F.floor(F.col("put_id") / PUTS_AT_ONCE)
    earlier = lambda *keys, by: Window.partitionBy(*keys).orderBy(by).rowsBetween(Window.unboundedPreceding, -1)
    # The current cells come before all ranges.
    best = accepted.groupBy(*CELL_KEY, span.alias("span")).agg(F.max(put).alias("best")) \
        .unionByName(current.select(*CELL_KEY, F.lit(None).cast("long").alias("span"), put.alias("best")))
    before = best.withColumn("before", F.max("best").over(earlier(*CELL_KEY, by=F.col("span").asc_nulls_first()))).drop("best")
    old = F.greatest("before", F.max(put).over(earlier(*CELL_KEY, "span", by="put_id")))
    found = accepted.withColumn("span", span).join(before, [*CELL_KEY, "span"]).withColumn("old", old)
    change = F.when(F.col("old").isNull(), "insert").when(F.col("version") >= F.col("old.version"), "update").otherwise("stale")
    return found.select(*PUT_COLUMNS, change.alias("change"), F.col("old.value").alias("old_value"))


def apply_in_order(spark: SparkSession, path: str, puts: DataFrame, families: list[str], buckets: int | None = None) -> None:
    """Merge the next puts of a log into the current-cell table and keep what each one did.

    Batches come in the order of put_id.  Puts up to the last one applied are skipped, so a
    batch that is sent again changes nothing.  Cells and changes appear in one commit.
    """
    before = _opened(spark, path, buckets)
    fresh = puts if before.applied is None else puts.where(F.col("put_id") > before.applied)
    last = fresh.agg(F.max("put_id")).first()[0]
    if last is None:
        return
    accepted, rejected = split_puts(fresh, families)
    after, old = _merged(spark, path, before, accepted)
    nothing = F.lit(None).cast("string")
    folder = os.path.join("changes", uuid.uuid4().hex)
    put_changes(accepted, old).unionByName(rejected.drop("reason").withColumns({"change": F.lit("rejected"), "old_value": nothing})) \
        .write.parquet(os.path.join(path, folder))
    publish(spark, path, replace(after, changes=[*before.changes, folder], applied=last))


def read_changes(spark: SparkSession, path: str) -> DataFrame:
    """Every put applied in order, with its ``change`` and ``old_value``."""
    schema = StructType([*PUT_SCHEMA.fields, StructField("change", StringType()), StructField("old_value", StringType())])
    commit = last_commit(spark, path)
    if not commit or not commit.changes:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[os.path.join(path, folder) for folder in commit.changes])
