"""Jobs that keep more than they return: the digit network's tables, and a scan of one family's folder."""

from __future__ import annotations

import os

from corvid.plans import cells
from tests.oracle import assert_same


def test_scan_reads_one_family(spark, sf0001, tmp_dir):
    path = os.path.join(tmp_dir, "table")
    cells.supertable_load(spark, sf0001, path)
    found = cells.supertable_scan(spark, sf0001, table_path=path)
    assert_same(found, sf0001, cells.SUPERTABLE_SCAN_SQL)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(family" in plan and "(family" in plan.split("PartitionFilters", 1)[1]
