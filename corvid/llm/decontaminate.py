"""Benchmark decontamination with a positional inverted index.

The index holds a posting (term, doc_id, position) for every occurrence of a benchmark
word in the corpus.  A passage can only occur where its rarest words do, so only their
posting lists are read.  Each posting, less the word's place in the benchmark item,
gives the shift at which the item would lie over the document; where the lists agree on
a shift, the words are compared one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from corvid.functions.joins import bounded_broadcast
from corvid.llm.storage import keyed, stored, without
from corvid.tables import read_table

#: Runs of digits, ASCII letters and all characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WINDOW_WORDS = 10
#: Of each window, the posting lists of this many rarest words are intersected.
RAREST = 2
#: Words by which the parts of a proximity match may have moved against each other.
SLACK = 5


def words(text: Column) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def benchmark_passages(benchmark: DataFrame) -> DataFrame:
    """The distinct word sequences of the items: (passage long, item_ids, item_words)."""
    return benchmark.select("item_id", F.transform(words(F.col("text")), ascii_lower).alias("item_words")) \
        .where(F.size("item_words") > 0).groupBy("item_words").agg(F.collect_set("item_id").alias("item_ids")) \
        .select(F.xxhash64("item_words").alias("passage"), "item_ids", "item_words")


def positional_index(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Postings (term, doc_id, position) of ``terms.term`` in the texts, stored by term.

    Terms are compared in lower case, also beyond ASCII, so a list may hold a few more
    places than a case-exact one; phrases are compared exactly later.
    """
    tokens = docs.select("doc_id", F.posexplode(words(F.col("text"))).alias("position", "word"))
    postings = tokens.withColumn("term", F.lower("word")).join(bounded_broadcast(terms), "term")
    return stored(postings.select("term", "doc_id", "position").sortWithinPartitions("term"), "postings")


def rarest_words(passages: DataFrame, frequencies: DataFrame, window: int) -> DataFrame:
    """The places (passage, at, term) whose posting lists cover every window's rarest words."""
    places = passages.select("passage", F.size("item_words").alias("size"), F.posexplode("item_words").alias("at", "word")) \
        .withColumn("term", F.lower("word")).join(frequencies, "term", "left").na.fill(0, ["frequency"])
    last = F.greatest(F.lit(0), F.col("size") - window)
    first = F.greatest(F.lit(0), F.col("at") - window + 1)
    in_windows = places.withColumn("window", F.explode(F.sequence(first, F.least(F.col("at"), last))))
    rank = F.row_number().over(W.partitionBy("passage", "window").orderBy("frequency", "at"))
    return in_windows.withColumn("rank", rank).where(F.col("rank") <= RAREST).select("passage", "size", "at", "term").distinct()


def shifted_postings(postings: DataFrame, places: DataFrame) -> DataFrame:
    """(doc_id, passage, shift) for each posting of a rare word, with the passage's number of them."""
    counted = places.withColumn("places", F.count("*").over(W.partitionBy("passage")))
    return postings.join(bounded_broadcast(counted), "term") \
        .select("doc_id", "passage", "size", "places", (F.col("position") - F.col("at")).alias("shift"))


def phrase_candidates(shifted: DataFrame) -> DataFrame:
    """The shifts on which enough posting lists agree for a whole window to lie there."""
    return shifted.groupBy("doc_id", "passage", "shift", "size").count() \
        .where(F.col("count") >= F.least(F.col("size"), F.lit(RAREST))).select("doc_id", "passage", "shift")


def proximity_matches(shifted: DataFrame, slack: int = SLACK) -> DataFrame:
    """(doc_id, passage) where over half of a passage's rare words lie in order, up to ``slack`` words moved."""
    near = W.partitionBy("doc_id", "passage").orderBy("shift").rangeBetween(-slack, 0)
    return shifted.withColumn("near", F.count("*").over(near)).where(F.col("near") * 2 > F.col("places")) \
        .select("doc_id", "passage").distinct()


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, only_candidates: bool = False) -> DataFrame:
    """For every row of ``docs``: (doc_id, n_words, n_hit, item_ids, near_items).

    ``n_hit`` counts the document's words inside any run of ``window`` words that it shares
    with a benchmark item (a shorter item counts as a whole); ``item_ids`` lists those items
    as sorted strings, and ``near_items`` counts the passages found by proximity.  Null and
    empty texts have no words, on either side.  Items of equal words are all listed, items
    without an id hit but are not listed.  Rows without a doc_id get no hits; rows that
    repeat a doc_id are each compared.  With ``only_candidates``, rows are left out that hold
    no candidate for a hit.
    """
    passages = stored(benchmark_passages(benchmark), "passages")
    terms = passages.select(F.explode(F.transform("item_words", F.lower)).alias("term")).distinct()
    postings = positional_index(docs, terms)
    frequencies = postings.groupBy("term").agg(F.count("*").alias("frequency"))
    shifted = stored(shifted_postings(postings, rarest_words(passages, frequencies, window)), "shifted-postings")

    found = phrase_candidates(shifted).join(passages, "passage").groupBy(F.col("doc_id").alias("found_in")) \
        .agg(F.collect_set(F.struct("shift", "item_ids", "item_words")).alias("candidates"))
    if only_candidates:
        found = stored(found, "candidates")
        docs = docs.join(bounded_broadcast(found.select(F.col("found_in").alias("doc_id"))), "doc_id", "left_semi")
    near = proximity_matches(shifted).groupBy(F.col("doc_id").alias("near_in")).agg(F.count("*").alias("near_items"))
    texts = docs.select("doc_id", "text").join(found, F.col("doc_id") == F.col("found_in"), "left") \
        .select("doc_id", words(F.col("text")).alias("words"), "candidates")

    def matches(candidate: Column) -> Column:
        """The spans of the document's words that windows of the candidate cover."""
        item, shift = candidate["item_words"], candidate["shift"]
        length = F.least(F.size(item), F.lit(window))
        first = F.greatest(F.lit(0), -shift)
        last = F.least(F.size(item), F.size("words") - shift) - length
        starts = F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))
        same = F.filter(starts, lambda at: F.transform(F.slice("words", at + shift + 1, length), ascii_lower)
                        == F.slice(item, at + 1, length))
        return F.struct(candidate["item_ids"].alias("item_ids"), F.transform(same, lambda at: F.struct(
            (at + shift).alias("start"), (at + shift + length).alias("end"))).alias("spans"))

    hits = F.filter(F.transform(F.coalesce("candidates", F.array()), matches), lambda m: F.size(m["spans"]) > 0)
    compared = texts.select("doc_id", F.size("words").cast("long").alias("n_words"), hits.alias("hits"))

    def cover(seen: Column, span: Column) -> Column:
        new = F.greatest(F.lit(0), span["end"] - F.greatest(span["start"], seen["end"]))
        return F.struct((seen["n"] + new).alias("n"), F.greatest(seen["end"], span["end"]).alias("end"))

    spans = F.array_sort(F.flatten(F.col("hits.spans")))
    covered = F.aggregate(spans, F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end")), cover, lambda s: s["n"])
    item_ids = F.array_sort(F.array_distinct(F.flatten(F.col("hits.item_ids"))).cast("array<string>"))
    return compared.select("doc_id", "n_words", covered.alias("n_hit"), item_ids.alias("item_ids")) \
        .join(near, F.col("doc_id") == F.col("near_in"), "left").drop("near_in").na.fill(0, ["near_items"])


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` without the rows that share a window of words with the benchmark; all columns stay."""
    rows = keyed(docs)
    found = contamination(rows.select(F.col("key").alias("doc_id"), F.col("row.text").alias("text")), benchmark, window, True)
    # A filter on hits that are not yet stored would be worked out again for each of its parts.
    hits = stored(found.select(F.col("doc_id").alias("key"), "n_hit"), "benchmark-hits")
    return without(rows, hits.where("n_hit > 0").select("key"))


def contamination_report(spark: SparkSession, tables: str) -> DataFrame:
    """The benchmark words and items found in every document."""
    found = contamination(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "near_items")
