"""Email text to vocabulary features: normalized tokens, a stem table, word ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corvid.functions.joins import bounded_broadcast
from corvid.functions.porter import stem_column
from corvid.functions.text import normalize_email
from corvid.session import checkpointed, ship_package


def normalized_tokens(docs: DataFrame, id_col: str, body_col: str) -> DataFrame:
    """(id, tokens): the normalized token array of every document, empty for a null body."""
    return docs.select(id_col, normalize_email(F.col(body_col)).alias("tokens"))


def stem_table(tokens: DataFrame) -> DataFrame:
    """(word, stem) for every distinct token.

    The stemmer runs once per distinct word (a small vocabulary even for a huge
    corpus) in Arrow batches, not once per occurrence.
    """
    ship_package(tokens.sparkSession)
    words = tokens.select(F.explode("tokens").alias("word")).distinct()
    return words.select("word", stem_column(F.col("word")).alias("stem"))


def vocabulary_words(tokens: DataFrame, vocab: DataFrame) -> DataFrame:
    """(word, word_id) for every distinct token whose stem is in the vocabulary."""
    ids = vocab.select("stem", "word_id").where("word_id IS NOT NULL")
    return checkpointed(stem_table(tokens).join(bounded_broadcast(ids), "stem").select("word", "word_id"))


def encode(tokens: DataFrame, vocab: DataFrame, id_col: str) -> DataFrame:
    """(id, word_ids): stems mapped to 1-based vocabulary ids in token order with repeats.

    Tokens look up their ids in a (size-checked, broadcast) table of known words, so
    frequent words are not gathered in one task; only known ids and their places are
    then grouped per document.  A document with no known word gets an empty array.
    """
    words = bounded_broadcast(vocabulary_words(tokens, vocab))
    placed = tokens.select(id_col, F.posexplode_outer("tokens").alias("pos", "word")).join(words, "word", "left")
    known = F.when(F.col("word_id").isNotNull(), F.struct("pos", "word_id"))
    return placed.groupBy(id_col).agg(F.array_sort(F.collect_list(known)).alias("_p")) \
        .select(id_col, F.col("_p.word_id").alias("word_ids"))
