"""Small files of a stream share a batch, so that a job's time follows its rows and not its files."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from corvid.plans import streams


@pytest.mark.parametrize("job", [
    "stream_daily_words",
    "stream_normalized_word_count",
    "stream_raw_word_count",
    "stream_top_words",
    "stream_split",
])
def test_small_files_share_a_batch(spark, tmp_dir, job):
    # Made-up messages for the test, one to a file.
    rows = [(i, "f", dt.datetime(2026, 1, 1), "owl fox") for i in range(4)]
    for row in rows:
        spark.createDataFrame([row], "msg_id long, feed string, sent_at timestamp, value string").coalesce(1) \
            .write.mode("append").parquet(os.path.join(tmp_dir, "stream_lines.parquet"))
    spark.createDataFrame([("the",)], "word string").write.parquet(os.path.join(tmp_dir, "stop_words.parquet"))
    out = os.path.join(tmp_dir, "out")
    found = getattr(streams, job)(spark, tmp_dir, out=out).collect()
    assert sum(r["count"] if "count" in r else 1 for r in found) == 8
    batches = [name for name in os.listdir(os.path.join(out, "_checkpoint", "commits")) if name.isdigit()]
    assert len(batches) == 1
