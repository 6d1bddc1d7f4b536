"""Wide-column jobs over the put log: load, single-column scan, row view, upsert."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from corvid.session import scratch_path
from corvid.sources.cells import (
    CellTable, apply_in_order, read_changes, read_current, rows_view, split_puts, upsert_cells, winning_puts,
)
from corvid.tables import read_table

FAMILIES = ["personal", "professional"]


def supertable_load(spark: SparkSession, root: str, table_path: str | None = None) -> DataFrame:
    """Create the table with its two families and store every put to a declared family."""
    path = table_path or scratch_path(spark, "supertable")
    table = CellTable.create(spark, path, FAMILIES)
    table.put(read_table(spark, root, "cell_puts"))
    return table.puts()


def supertable_scan(spark: SparkSession, root: str, family: str = "personal", qualifier: str = "hero",
                    table_path: str | None = None) -> DataFrame:
    """Current value of one column for every row that has it, in row-key order.

    Scans the stored table at ``table_path``, of which only the family's folder is read; without
    one, the puts are loaded into a new table first.
    """
    if table_path is None:
        table_path = scratch_path(spark, "supertable")
        supertable_load(spark, root, table_path)
    return CellTable.open(spark, table_path).scan(family, qualifier)


def supertable_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every row with its current cells, one map per family."""
    accepted, _ = split_puts(read_table(spark, root, "cell_puts"), FAMILIES)
    return rows_view(winning_puts(accepted), FAMILIES)


def supertable_upsert(spark: SparkSession, root: str, current_path: str | None = None) -> DataFrame:
    """Merge the put log into a current-cell table; merging it again would change nothing."""
    path = current_path or scratch_path(spark, "current-cells")
    puts = read_table(spark, root, "cell_puts")
    upsert_cells(spark, path, puts, FAMILIES)
    return read_current(spark, path).select("row_key", "family", "qualifier", "value", "version", "put_id")


def supertable_history(spark: SparkSession, root: str) -> DataFrame:
    """Every value that each cell has held, and the versions from and until which it was current.

    Of puts with equal version the largest put id counts; ``valid_to`` is null for current cells.
    """
    accepted, _ = split_puts(read_table(spark, root, "cell_puts"), FAMILIES)
    cell = ["row_key", "family", "qualifier"]
    # Rewrites of one version are combined before the shuffle by cell.
    versions = accepted.groupBy(*cell, "version").agg(F.max(F.struct("put_id", "value")).alias("put"))
    later = F.lead("version").over(Window.partitionBy(*cell).orderBy("version"))
    return versions.select(*cell, F.col("version").alias("valid_from"), later.alias("valid_to"), "put.value", "put.put_id")


def supertable_changes(spark: SparkSession, root: str, batch_puts: int = 100_000_000, table_path: str | None = None) -> DataFrame:
    """Merge the put log in the order written, and list what every put did to its cell.

    The log is merged in batches of about ``batch_puts`` puts, each of them whole or not at all.
    """
    path = table_path or scratch_path(spark, "changed-cells")
    puts = read_table(spark, root, "cell_puts")
    batches = -(-puts.count() // batch_puts)
    ends = puts.approxQuantile("put_id", [i / batches for i in range(1, batches)], 0.1 / batches) if batches > 1 else []
    for low, high in zip([None, *ends], [*ends, None]):
        batch = puts if low is None else puts.where(F.col("put_id") > low)
        apply_in_order(spark, path, batch if high is None else batch.where(F.col("put_id") <= high), FAMILIES)
    return read_changes(spark, path).select("put_id", "row_key", "family", "qualifier", "version", "value", "change", "old_value")


ACCEPTED_PUTS_SQL = """
SELECT put_id, row_key, family, qualifier, value, version FROM cell_puts
WHERE family IN ('personal', 'professional')
"""

SUPERTABLE_LOAD_SQL = ACCEPTED_PUTS_SQL

SUPERTABLE_UPSERT_SQL = f"""
SELECT row_key, family, qualifier, value, version, put_id FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC, put_id DESC) AS rn
  FROM ({ACCEPTED_PUTS_SQL})
) WHERE rn = 1
"""

SUPERTABLE_HISTORY_SQL = f"""
SELECT row_key, family, qualifier, version AS valid_from,
  lead(version) OVER (PARTITION BY row_key, family, qualifier ORDER BY version) AS valid_to, value, put_id
FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier, version ORDER BY put_id DESC) AS rn
  FROM ({ACCEPTED_PUTS_SQL})
) WHERE rn = 1
"""

SUPERTABLE_SCAN_SQL = f"""
SELECT row_key, value FROM ({SUPERTABLE_UPSERT_SQL})
WHERE family = 'personal' AND qualifier = 'hero' ORDER BY row_key
"""

SUPERTABLE_ROWS_SQL = f"""
SELECT row_key,
  CASE WHEN count(*) FILTER (WHERE family = 'personal') > 0 THEN
    map_from_entries(list({{'k': qualifier, 'v': value}}) FILTER (WHERE family = 'personal')) END AS personal,
  CASE WHEN count(*) FILTER (WHERE family = 'professional') > 0 THEN
    map_from_entries(list({{'k': qualifier, 'v': value}}) FILTER (WHERE family = 'professional')) END AS professional
FROM ({SUPERTABLE_UPSERT_SQL}) GROUP BY row_key
"""

SUPERTABLE_CHANGES_SQL = """
WITH seen AS (
    SELECT *, family IN ('personal', 'professional') AS declared, count(*) OVER earlier AS puts, max(version) OVER earlier AS newest,
        arg_max_null(value, (version, put_id)) OVER earlier AS before
    FROM cell_puts
    WINDOW earlier AS (PARTITION BY row_key, family, qualifier ORDER BY put_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT put_id, row_key, family, qualifier, version, value,
    CASE WHEN NOT declared THEN 'rejected' WHEN puts = 0 THEN 'insert' WHEN version >= newest THEN 'update' ELSE 'stale' END AS change,
    CASE WHEN declared THEN before END AS old_value
FROM seen
"""
