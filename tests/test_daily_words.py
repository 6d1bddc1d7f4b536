"""Daily top words: SQL, arrival order, late messages and a restart."""

from __future__ import annotations

import datetime as dt
import os

from corvid.plans import streams
from corvid.streaming import words as S
from tests.oracle import assert_same

SCHEMA = "msg_id long, feed string, sent_at timestamp, value string"


def report(spark, out):
    return sorted((str(r["day"]), r["rank"], r["word"], r["count"]) for r in S.daily_top(spark, out).collect())


def run(spark, source, out, rows, part):
    """Let one more file arrive and run the stream until it is read."""
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(os.path.join(source, part))
    stream = S.file_stream(spark, os.path.join(source, "*"), spark.read.parquet(os.path.join(source, part)).schema)
    S.start_daily_top(spark, stream, out, stop_words=["the"], top_n=2).awaitTermination()


def test_matches_sql(spark, sf0001):
    assert_same(streams.stream_daily_words(spark, sf0001), sf0001, streams.STREAM_DAILY_WORDS_SQL)


def test_late_messages_correct_their_day_after_a_restart(spark, tmp_dir):
    utc = lambda day, hour: dt.datetime(2026, 1, day, hour, tzinfo=dt.timezone.utc)
    # Made-up sentences: message 2 is delivered twice, message 5 arrives a day late.
    first = [(1, "f", utc(1, 23), "the owl owl fox"), (2, "f", utc(2, 0), "Elk elk ant"), (2, "f", utc(2, 0), "Elk elk ant"), (3, "f", utc(2, 9), None)]
    second = [(4, "f", utc(3, 1), "ant"), (5, "f", utc(1, 5), "fox fox emu"), (1, "f", utc(1, 23), "the owl owl fox")]
    source, out = os.path.join(tmp_dir, "source"), os.path.join(tmp_dir, "out")
    run(spark, source, out, first, "a")
    assert report(spark, out) == [("2026-01-01", 1, "owl", 2), ("2026-01-01", 2, "fox", 1), ("2026-01-02", 1, "elk", 2), ("2026-01-02", 2, "ant", 1)]
    run(spark, source, out, second, "b")
    want = [("2026-01-01", 1, "fox", 3), ("2026-01-01", 2, "owl", 2), ("2026-01-02", 1, "elk", 2), ("2026-01-02", 2, "ant", 1), ("2026-01-03", 1, "ant", 1)]
    assert report(spark, out) == want
    # The other order of arrival gives the same report.
    source, out = os.path.join(tmp_dir, "source2"), os.path.join(tmp_dir, "out2")
    run(spark, source, out, second, "a")
    run(spark, source, out, first, "b")
    assert report(spark, out) == want
