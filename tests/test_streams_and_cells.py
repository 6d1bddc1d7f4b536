"""Stream totals equal batch totals across several files and a stop/restart; cell merges
are order-insensitive and idempotent."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from corvid.sources.cells import read_current, upsert_cells
from corvid.streaming import words as S


def _write_parts(spark, rows, folder, parts):
    schema = "msg_id long, feed string, sent_at timestamp, value string"
    for k in range(parts):
        chunk = [r for j, r in enumerate(rows) if j % parts == k]
        spark.createDataFrame(chunk, schema).coalesce(1).write.parquet(os.path.join(folder, f"part{k}"))


def test_stream_count_survives_restart(spark, tmp_dir):
    import datetime as dt

    t = dt.datetime(2026, 1, 1)
    # Made-up sentences for the test, with a repeated delivery (msg 2) and a null value.
    rows = [(1, "f", t, "Hello world-wide, hello!"), (2, "f", t, "A b|c 3d"), (3, "f", t, None),
            (2, "f", t, "A b|c 3d"), (4, "f", t, "the World and THE world")]
    src = os.path.join(tmp_dir, "src")
    _write_parts(spark, rows, src, 2)
    schema = spark.read.parquet(os.path.join(src, "part0")).schema
    out = os.path.join(tmp_dir, "out")
    stream = S.file_stream(spark, os.path.join(src, "*"), schema)
    S.start_word_count(spark, stream, out, normalize=True, stop_words=["the", "and"], top_n=3).awaitTermination()
    assert S.current_counts(spark, out).where(F.col("word") == "world").first()["count"] == 2
    # More files arrive; the restarted query counts only the new messages.
    more = [(5, "f", t, "world peace"), (1, "f", t, "Hello world-wide, hello!")]
    spark.createDataFrame(more, schema).coalesce(1).write.parquet(os.path.join(src, "part9"))
    stream = S.file_stream(spark, os.path.join(src, "*"), schema)
    S.start_word_count(spark, stream, out, normalize=True, stop_words=["the", "and"], top_n=3).awaitTermination()
    got = {r.word: r["count"] for r in S.current_counts(spark, out).collect()}
    assert got == {"hello": 2, "world-wide": 1, "a": 1, "b|c": 1, "d": 1, "world": 3, "peace": 1}
    top = [(r.word, r["count"]) for r in S.current_top(spark, out).orderBy(F.desc("count"), F.desc("word")).collect()]
    assert top == [("world", 3), ("hello", 2), ("world-wide", 1)]


def test_totals_survive_compaction_and_restart(spark, tmp_dir):
    import datetime as dt

    t = dt.datetime(2026, 1, 1)
    # Made-up messages for the test; one file is one batch.
    rows = [(i, "f", t, "a b" if i % 2 else "a") for i in range(6)]
    src, out = os.path.join(tmp_dir, "src"), os.path.join(tmp_dir, "out")
    _write_parts(spark, rows[:5], src, 5)
    schema = spark.read.parquet(os.path.join(src, "part0")).schema
    for _ in range(2):
        stream = S.file_stream(spark, os.path.join(src, "*"), schema)
        S.start_word_count(spark, stream, out, normalize=False, top_n=1, compact_every=2).awaitTermination()
        spark.createDataFrame(rows[5:], schema).coalesce(1).write.mode("ignore").parquet(os.path.join(src, "part5"))
    assert len(S._list_batches(spark, S.WordCountSink(out).totals)) == 3
    assert {r.word: r["count"] for r in S.current_counts(spark, out).collect()} == {"a": 6, "b": 3}
    assert [tuple(r) for r in S.current_top(spark, out).collect()] == [("a", 6)]


def test_upsert_order_insensitive_and_idempotent(spark, tmp_dir):
    schema = "put_id long, row_key string, family string, qualifier string, value string, version long"
    puts = [(1, "r1", "personal", "hero", "a", 5), (2, "r1", "personal", "hero", "b", 5),
            (3, "r1", "personal", "hero", "c", 4), (4, "r2", "Personal", "hero", "x", 9),
            (5, "r2", "professional", "", None, 1)]
    df = spark.createDataFrame(puts, schema)
    a, b = os.path.join(tmp_dir, "a"), os.path.join(tmp_dir, "b")
    upsert_cells(spark, a, df, ["personal", "professional"])
    upsert_cells(spark, b, df.where(F.col("put_id") >= 3), ["personal", "professional"])
    upsert_cells(spark, b, df.where(F.col("put_id") < 3), ["personal", "professional"])
    upsert_cells(spark, b, df, ["personal", "professional"])
    def rows(p):
        return sorted(tuple(r) for r in read_current(spark, p).select(
            "row_key", "family", "qualifier", "value", "version", "put_id").collect())
    assert rows(a) == rows(b) == [("r1", "personal", "hero", "b", 5, 2), ("r2", "professional", "", None, 1, 5)]


def test_cell_table_put_scan_rows(spark, tmp_dir):
    from corvid.sources.cells import CellTable

    schema = "put_id long, row_key string, family string, qualifier string, value string, version long"
    puts = spark.createDataFrame([
        (1, "r1", "personal", "hero", "a", 1), (2, "r1", "personal", "hero", "b", 2),
        (3, "r1", "professional", "xp", "10", 1), (4, "r2", "misc", "hero", "x", 1),
        (5, "r2", " personal", "hero", "y", 1), (6, "r3", "personal", "", None, 1)], schema)
    table = CellTable.create(spark, os.path.join(tmp_dir, "t"), ["personal", "professional"])
    table.put(puts)
    table.put(puts)
    assert sorted(r.put_id for r in table.puts().collect()) == [1, 2, 3, 6]
    rejected = spark.read.parquet(table.rejected_path)
    assert sorted(r.put_id for r in rejected.collect()) == [4, 5]
    assert [tuple(r) for r in table.scan("personal", "hero").collect()] == [("r1", "b")]
    rows = {r.row_key: (r.personal, r.professional) for r in table.rows().collect()}
    assert rows == {"r1": ({"hero": "b"}, {"xp": "10"}), "r3": ({"": None}, None)}
    reopened = CellTable.open(spark, table.path)
    assert reopened.families == ["personal", "professional"]
