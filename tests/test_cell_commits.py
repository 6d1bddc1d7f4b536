"""The current-cell table changes by whole commits, in order and without repeats."""

from __future__ import annotations

import pytest

from corvid.plans import cells
from corvid.sources import cells as store
from tests.oracle import assert_same, rows_of_spark

SCHEMA = "put_id long, row_key string, family string, qualifier string, value string, version long"
FAMILIES = ["personal", "professional"]


def test_changes_match_sql(spark, sf001, odd, tmp_dir, monkeypatch):
    assert_same(cells.supertable_changes(spark, odd), odd, cells.SUPERTABLE_CHANGES_SQL)
    # Several batches, and several ranges of ids in each.
    monkeypatch.setattr(store, "PUTS_AT_ONCE", 700)
    size = spark.read.parquet(f"{sf001}/cell_puts.parquet").count() // 3 + 1
    assert_same(cells.supertable_changes(spark, sf001, size, f"{tmp_dir}/t"), sf001, cells.SUPERTABLE_CHANGES_SQL)
    assert len(store.last_commit(spark, f"{tmp_dir}/t").changes) == 3
    now = store.read_current(spark, f"{tmp_dir}/t").select("row_key", "family", "qualifier", "value", "version", "put_id")
    assert_same(now, sf001, cells.SUPERTABLE_UPSERT_SQL)


def test_a_stopped_merge_leaves_the_old_table(spark, tmp_dir, monkeypatch):
    puts = spark.createDataFrame([(i, f"r{i % 9}", "personal", "hero", f"v{i}", i) for i in range(60)], SCHEMA)
    first, second = puts.where("put_id < 40"), puts.where("put_id >= 40")
    store.apply_in_order(spark, tmp_dir, first, FAMILIES, buckets=4)
    cells_before, changes_before = (rows_of_spark(read(spark, tmp_dir)) for read in (store.read_current, store.read_changes))
    store.apply_in_order(spark, tmp_dir, first, FAMILIES)
    assert store.last_commit(spark, tmp_dir).number == 0

    def stop(*_):
        raise OSError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(store, "publish", stop)
        with pytest.raises(OSError):
            store.apply_in_order(spark, tmp_dir, second, FAMILIES)
    assert rows_of_spark(store.read_current(spark, tmp_dir)) == cells_before
    assert rows_of_spark(store.read_changes(spark, tmp_dir)) == changes_before
    stale = store.last_commit(spark, tmp_dir)
    store.apply_in_order(spark, tmp_dir, puts, FAMILIES)
    assert store.read_changes(spark, tmp_dir).count() == 60
    assert {r["value"] for r in store.read_current(spark, tmp_dir).collect()} == {f"v{i}" for i in range(51, 60)}
    with pytest.raises(RuntimeError):
        store.publish(spark, tmp_dir, store.replace(stale, number=1))
