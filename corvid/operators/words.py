"""Word tokenizing, counting and top-N reports over text lines."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from corvid.functions.joins import bounded_broadcast
from corvid.session import checkpointed, ship_package


def drop_stop_words(words: DataFrame, stop_words: DataFrame, word_col: str = "word",
                    stop_col: str = "word") -> DataFrame:
    """Remove rows whose word equals a stop word exactly as stored.

    The stop list is deduplicated and broadcast when small, so the anti join runs
    map-side with no shuffle of the (large) token side.
    """
    stops = stop_words.select(F.col(stop_col).alias("_stop")).where(F.col("_stop").isNotNull()).distinct()
    return words.join(bounded_broadcast(stops), F.col(word_col) == F.col("_stop"), "left_anti")


def explode_tokens(lines: DataFrame, tokens: Column, keep: list[str]) -> DataFrame:
    """One row per token with its 1-based position in the line."""
    return lines.select(*keep, F.posexplode(tokens).alias("_pos0", "word")).select(
        *keep, (F.col("_pos0") + 1).cast("int").alias("pos"), "word")


# Stop lists up to this size are inlined into the plan as a literal array.
INLINE_STOP_LIMIT = 1000


def kept_tokens(lines: DataFrame, tokens: Column, stop_words: DataFrame, id_col: str) -> DataFrame:
    """Tokens of each line minus stop words, numbered by position among kept tokens.

    A short stop list is inlined and filtered inside each line's array, so no
    join, shuffle or per-line regrouping is needed.  A long list is anti-joined
    and positions are renumbered per line with a window.
    """
    sample = stop_words.select("word").where(F.col("word").isNotNull()).distinct() \
        .limit(INLINE_STOP_LIMIT + 1).collect()
    if len(sample) <= INLINE_STOP_LIMIT:
        stop_arr = F.array(*[F.lit(r[0]) for r in sample]) if sample else F.array().cast("array<string>")
        kept = F.filter(tokens, lambda t: ~F.array_contains(stop_arr, t))
        return explode_tokens(lines, kept, [id_col])
    from pyspark.sql.window import Window

    exploded = explode_tokens(lines, tokens, [id_col]).withColumnRenamed("pos", "_raw_pos")
    kept_rows = drop_stop_words(exploded, stop_words)
    w = Window.partitionBy(id_col).orderBy("_raw_pos")
    return kept_rows.select(id_col, F.row_number().over(w).cast("int").alias("pos"), "word")


def word_count(words: DataFrame, word_col: str = "word") -> DataFrame:
    """Occurrences of each distinct word; partial aggregation runs before the shuffle,
    so a very frequent word costs one row per task, not one per occurrence."""
    return words.groupBy(F.col(word_col).alias("word")).agg(F.count(F.lit(1)).alias("count"))


def top_n(counts: DataFrame, n: int, count_col: str = "count", key_col: str = "word") -> DataFrame:
    """The ``n`` rows with the highest count, ties going to the larger key.

    ``orderBy(...).limit(n)`` plans as TakeOrderedAndProject: every task keeps its
    own best ``n`` and only those reach the final merge.
    """
    return counts.orderBy(F.col(count_col).desc(), F.col(key_col).desc()).limit(n)


def top_n_statistics(top: DataFrame, n: int, count_col: str = "count") -> DataFrame:
    """Integer mean, sum, min, max and variance of the top-``n`` counts.

    mean = sum div n and var = (sum of squared distances from that mean) div n,
    where n is the requested size even when fewer rows exist.  No rows in, no
    rows out.
    """
    c = F.col(count_col).cast("long")
    agg = top.agg(F.sum(c).alias("sum"), F.min(c).alias("min"), F.max(c).alias("max"),
                  F.count(F.lit(1)).alias("rows"), F.collect_list(c).alias("counts"))
    mean = F.expr(f"sum div {int(n)}")
    stats = agg.where(F.col("rows") > 0).select(
        mean.alias("mean"), "sum", "min", "max",
        F.aggregate("counts", F.lit(0).cast("long"),
                    lambda acc, x: acc + (x - mean) * (x - mean)).alias("sq"))
    return stats.select(F.explode(F.array(
        F.struct(F.lit("mean").alias("stat"), F.col("mean").alias("value")),
        F.struct(F.lit("sum").alias("stat"), F.col("sum").alias("value")),
        F.struct(F.lit("min").alias("stat"), F.col("min").alias("value")),
        F.struct(F.lit("max").alias("stat"), F.col("max").alias("value")),
        F.struct(F.lit("var").alias("stat"), F.expr(f"sq div {int(n)}").alias("value")),
    )).alias("s")).select(F.col("s.stat").alias("stat"), F.col("s.value").cast("long").alias("value"))


def _misra_gries_partition(capacity: int):
    """Per-partition Misra-Gries summary over Arrow batches of words.

    Memory per task is bounded by ``capacity`` counters plus one batch.  The
    emitted (word, count) rows undercount each word by at most
    (words seen by the task) / (capacity + 1).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary: dict[str, int] = {}
        for batch in batches:
            col = batch.column(0)
            if len(col) == 0:
                continue
            vc = pa.compute.value_counts(col.drop_null())
            for word, cnt in zip(vc.field("values").to_pylist(), vc.field("counts").to_pylist()):
                summary[word] = summary.get(word, 0) + cnt
            if len(summary) > capacity:
                cut = sorted(summary.values(), reverse=True)[capacity]
                summary = {w: c - cut for w, c in summary.items() if c > cut}
        if summary:
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(summary.keys()), pa.string()), pa.array(list(summary.values()), pa.int64())],
                names=["word", "count"])

    return run


def approx_top_words(words: DataFrame, n: int = 10, relative_error: float = 0.001,
                     word_col: str = "word") -> DataFrame:
    """Approximate top-``n`` words in one pass with bounded memory per task.

    Each task keeps a Misra-Gries summary with k = ceil(1/relative_error) + 1
    counters.  Summaries are merged by summing counts per word and subtracting
    the (k+1)-th largest sum, which is again a valid summary (Agarwal et al.,
    "Mergeable summaries", 2012).  Every estimate lies in [c - e, c] with
    e = relative_error * (total words), so the top-``n`` by estimate contains
    every word more than 2e above the n-th true count.
    """
    import math

    capacity = int(math.ceil(1.0 / relative_error)) + 1
    ship_package(words.sparkSession)
    summaries = words.select(F.col(word_col).alias("word")).mapInArrow(
        _misra_gries_partition(capacity), "word string, count long")
    merged = summaries.groupBy("word").agg(F.sum("count").alias("total"))
    merged = checkpointed(merged)
    # The (k+1)-th largest merged count: one number brought to the driver.
    tops = merged.orderBy(F.col("total").desc()).limit(capacity + 1) \
        .agg(F.count(F.lit(1)).alias("rows"), F.min("total").alias("low")).first()
    cut = int(tops["low"]) if tops["rows"] > capacity else 0
    estimates = merged.select("word", (F.col("total") - F.lit(cut)).alias("estimate"))
    return estimates.where(F.col("estimate") > 0).orderBy(
        F.col("estimate").desc(), F.col("word").desc()).limit(n)


def word_pairs(words: DataFrame, id_col: str) -> DataFrame:
    """(first_word, next_word, count) of words that follow each other in ``words`` (id, pos, word)."""
    after = F.lead("word").over(Window.partitionBy(id_col).orderBy("pos"))
    return words.select(F.col("word").alias("first_word"), after.alias("next_word")).where("next_word IS NOT NULL") \
        .groupBy("first_word", "next_word").agg(F.count("*").alias("count"))


def pair_strength(pairs: DataFrame) -> DataFrame:
    """``pairs`` with ``expected``, their count by chance, and ``strength``, the log-likelihood ratio of independence.

    Both come from a pair's 2 x 2 table: the first word is the pair's or another, and so is the next.
    """
    pairs = checkpointed(pairs)
    total = F.lit(float(pairs.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]))
    firsts = pairs.groupBy("first_word").agg(F.sum("count").cast("double").alias("_row"))
    nexts = pairs.groupBy("next_word").agg(F.sum("count").cast("double").alias("_col"))
    both, row, col = F.col("count").cast("double"), F.col("_row"), F.col("_col")

    def part(seen: Column, in_row: Column, in_col: Column) -> Column:
        return F.when(seen > 0, seen * F.ln(seen * total / (in_row * in_col))).otherwise(0.0)

    ratio = part(both, row, col) + part(row - both, row, total - col) + part(col - both, total - row, col) \
        + part(total - row - col + both, total - row, total - col)
    return pairs.join(bounded_broadcast(firsts), "first_word").join(bounded_broadcast(nexts), "next_word").select(
        "first_word", "next_word", "count", (row * col / total).alias("expected"), (2 * ratio).alias("strength"))
