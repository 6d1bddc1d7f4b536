"""Running word counts and a running top-N over a sentence stream.

Plan: file stream source -> drop repeated deliveries by msg_id (state) ->
explode words -> running count per word (state) -> ``foreachBatch`` sink.

The sink writes each micro-batch's changed counts to ``updates/batch_id=N`` and
the running top N to ``top/batch_id=N``, overwriting that batch's folder.  A
batch replayed after a failure therefore rewrites the same rows, and the
checkpoint makes a restarted query resume where it stopped without counting
any message twice.  Every ``COMPACT_EVERY`` batches the counts so far are written to
``totals/batch_id=N``, so that readers open a bounded number of folders.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from corvid.functions.joins import bounded_broadcast
from corvid.functions.text import stream_words


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


#: Batches between two tables of all counts so far.
COMPACT_EVERY = 100


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large streaming state (every message id, every word) in RocksDB on
    local disk instead of executor heap, unless the session already chose."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def file_stream(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int = 1,
                fmt: str = "parquet", max_bytes_per_trigger: int | None = None) -> DataFrame:
    """A rate-bounded stream over files arriving at ``path`` (a folder, file or glob).

    A batch takes ``max_files_per_trigger`` files or, if ``max_bytes_per_trigger`` is given, files
    of about that size in all: many small files then cost no batch each.
    """
    rate = ("maxBytesPerTrigger", max_bytes_per_trigger) if max_bytes_per_trigger else ("maxFilesPerTrigger", max_files_per_trigger)
    reader = spark.readStream.schema(schema).format(fmt).option(*rate)
    if any(ch in path for ch in "*?[") or not path.endswith("/"):
        reader = reader.option("basePath", os.path.dirname(path.rstrip("/")))
    return reader.load(path)


def distinct_messages(stream: DataFrame, id_col: str = "msg_id", horizon: str | None = None,
                      time_col: str = "sent_at") -> DataFrame:
    """Keep the first delivery of each message id.

    Without ``horizon`` every id seen stays in state (exact for any delay between
    copies).  With a horizon such as ``"12 hours"`` the state is bounded by a
    watermark on ``time_col``; copies later than that are no longer caught.
    """
    if horizon is None:
        return stream.dropDuplicates([id_col])
    return stream.withWatermark(time_col, horizon).dropDuplicatesWithinWatermark([id_col])


def split_words(messages: DataFrame, value_col: str = "value", id_col: str = "msg_id") -> DataFrame:
    """One row per word: msg_id, 1-based position, word (case kept)."""
    return messages.select(id_col, F.posexplode(stream_words(F.col(value_col))).alias("_p", "word")) \
        .select(id_col, (F.col("_p") + 1).cast("int").alias("pos"), "word")


def normalize_words(words: DataFrame, stop_words: "list[str] | DataFrame | None", keep: Sequence[str] = ()) -> DataFrame:
    """Lower-case words and drop those equal to a stop word as stored; columns in ``keep`` stay.

    A stop list given as a DataFrame (column ``word``) is anti-joined as a
    static side (broadcast when its size allows); a short Python list is inlined.
    """
    lowered = words.select(*keep, F.lower(F.col("word")).alias("word"))
    if stop_words is None:
        return lowered
    if isinstance(stop_words, DataFrame):
        stops = stop_words.select(F.col("word").alias("_stop")).where(F.col("_stop").isNotNull()).distinct()
        return lowered.join(bounded_broadcast(stops), F.col("word") == F.col("_stop"), "left_anti")
    if stop_words:
        lowered = lowered.where(~F.col("word").isin(*stop_words))
    return lowered


@dataclass
class WordCountSink:
    """Folder layout of a running word count (and optional top N)."""

    root: str

    @property
    def updates(self) -> str:
        return os.path.join(self.root, "updates")

    @property
    def totals(self) -> str:
        return os.path.join(self.root, "totals")

    @property
    def top(self) -> str:
        return os.path.join(self.root, "top")

    @property
    def checkpoint(self) -> str:
        return os.path.join(self.root, "_checkpoint")


def _batch_writer(spark: SparkSession, sink: WordCountSink, top_n: int | None, compact_every: int):
    def write(batch: DataFrame, batch_id: int) -> None:
        written = os.path.join(sink.updates, f"batch_id={batch_id}")
        batch.select("word", F.col("count").cast("long").alias("count")).write.mode("overwrite").parquet(written)
        if (batch_id + 1) % compact_every == 0:
            _counts(spark, sink, batch_id).write.mode("overwrite").parquet(
                os.path.join(sink.totals, f"batch_id={batch_id}"))
        if top_n is None:
            return
        # Read back what was written: using the batch again would run it again.
        changed = spark.read.schema(COUNTS).parquet(written)
        # Counts only rise, so the last top N plus this batch's changed words
        # always contain the new top N.
        pool = changed
        prev = _latest_top(spark, sink, before=batch_id)
        if prev is not None:
            pool = pool.unionByName(spark.read.parquet(prev).select("word", "count"))
        top = pool.groupBy("word").agg(F.max("count").alias("count")) \
            .orderBy(F.col("count").desc(), F.col("word").desc()).limit(top_n)
        top.coalesce(1).write.mode("overwrite").parquet(os.path.join(sink.top, f"batch_id={batch_id}"))

    return write


def _list_batches(spark: SparkSession, path: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    out = []
    for st in fs.listStatus(hpath):
        name = st.getPath().getName()
        if name.startswith("batch_id=") and fs.exists(jvm.org.apache.hadoop.fs.Path(
                os.path.join(path, name, "_SUCCESS"))):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


COUNTS = "word string, count long"


def _counts(spark: SparkSession, sink: WordCountSink, through: int | None = None) -> DataFrame:
    """The count of every word after batch ``through`` (default: the last), from the latest
    totals before it and the updates since; a count never decreases."""
    totals = [b for b in _list_batches(spark, sink.totals) if through is None or b < through]
    since = totals[-1] if totals else -1
    paths = [os.path.join(sink.totals, f"batch_id={b}") for b in totals[-1:]]
    paths += [os.path.join(sink.updates, f"batch_id={b}") for b in _list_batches(spark, sink.updates)
              if b > since and (through is None or b <= through)]
    if not paths:
        return spark.createDataFrame([], COUNTS)
    return spark.read.schema(COUNTS).parquet(*paths).groupBy("word").agg(F.max("count").alias("count"))


def _latest_top(spark: SparkSession, sink: WordCountSink, before: int | None = None) -> str | None:
    ids = [b for b in _list_batches(spark, sink.top) if before is None or b < before]
    return os.path.join(sink.top, f"batch_id={ids[-1]}") if ids else None


def start_word_count(spark: SparkSession, stream: DataFrame, sink_root: str, *, normalize: bool,
                     stop_words: "list[str] | DataFrame | None" = None, top_n: int | None = None,
                     dedup_horizon: str | None = None, available_now: bool = True,
                     processing_time: str | None = None, compact_every: int = COMPACT_EVERY):
    """Start the running count; returns the StreamingQuery."""
    use_rocksdb_state(spark)
    sink = WordCountSink(sink_root)
    words = split_words(distinct_messages(stream, horizon=dedup_horizon)).select("word")
    if normalize:
        words = normalize_words(words, stop_words)
    counts = words.groupBy("word").count()
    writer = counts.writeStream.outputMode("update").option("checkpointLocation", sink.checkpoint) \
        .foreachBatch(_batch_writer(spark, sink, top_n, compact_every))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "10 seconds")
    return writer.start()


def current_counts(spark: SparkSession, sink_root: str) -> DataFrame:
    """Latest count of every word."""
    return _counts(spark, WordCountSink(sink_root))


def current_top(spark: SparkSession, sink_root: str) -> DataFrame:
    """The top N reported after the last completed batch."""
    last = _latest_top(spark, WordCountSink(sink_root))
    if last is None:
        return spark.createDataFrame([], "word string, count long")
    return spark.read.parquet(last).select("word", "count")


DAILY = "day date, word string, count long"


def _daily_writer(spark: SparkSession, sink: WordCountSink, top_n: int):
    def write(batch: DataFrame, batch_id: int) -> None:
        written = os.path.join(sink.updates, f"batch_id={batch_id}")
        batch.select("day", "word", "count").write.mode("overwrite").parquet(written)
        # Counts only rise, so a day's last top N and its changed words hold its new top N.  Days
        # without a change keep their rows.
        pool = spark.read.schema(DAILY).parquet(written)
        last = _latest_top(spark, sink, before=batch_id)
        if last is not None:
            pool = pool.unionByName(spark.read.schema(DAILY).parquet(last))
        order = Window.partitionBy("day").orderBy(F.col("count").desc(), F.col("word").desc())
        pool.groupBy("day", "word").agg(F.max("count").alias("count")).withColumn("rank", F.row_number().over(order)) \
            .where(F.col("rank") <= top_n).write.mode("overwrite").parquet(os.path.join(sink.top, f"batch_id={batch_id}"))

    return write


def start_daily_top(spark: SparkSession, stream: DataFrame, sink_root: str, *, stop_words: "list[str] | DataFrame | None" = None,
                    top_n: int = 10, dedup_horizon: str | None = None, available_now: bool = True,
                    processing_time: str = "10 seconds"):
    """Start a running top ``top_n`` of every UTC day's words; returns the StreamingQuery.

    A message counts for the day on which it was sent.  All days stay open: a late message
    corrects the report of its own day, whenever it arrives.
    """
    use_rocksdb_state(spark)
    sink = WordCountSink(sink_root)
    day = F.date_from_unix_date(F.floor(F.unix_seconds("sent_at") / 86_400).cast("int"))
    words = distinct_messages(stream, horizon=dedup_horizon).select(day.alias("day"), F.explode(stream_words(F.col("value"))).alias("word"))
    counts = normalize_words(words, stop_words, keep=["day"]).groupBy("day", "word").count()
    writer = counts.writeStream.outputMode("update").option("checkpointLocation", sink.checkpoint) \
        .foreachBatch(_daily_writer(spark, sink, top_n))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)).start()


def daily_top(spark: SparkSession, sink_root: str) -> DataFrame:
    """(day, rank, word, count) after the last completed batch; days without words are absent."""
    last = _latest_top(spark, WordCountSink(sink_root))
    if last is None:
        return spark.createDataFrame([], "day date, rank int, word string, count long")
    return spark.read.parquet(last).select("day", "rank", "word", "count")


def start_split(spark: SparkSession, stream: DataFrame, out: str, dedup_horizon: str | None = None,
                available_now: bool = True):
    """Append (msg_id, pos, word) rows of distinct messages to Parquet at ``out``.

    The file sink commits each batch once through its own log, so replays and
    restarts neither lose nor repeat rows."""
    use_rocksdb_state(spark)
    rows = split_words(distinct_messages(stream, horizon=dedup_horizon))
    writer = rows.writeStream.format("parquet").outputMode("append") \
        .option("checkpointLocation", os.path.join(out, "_checkpoint")).option("path", os.path.join(out, "data"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
