"""From raw documents to training tokens, stage by stage.

Each stage takes the documents that the one before it kept, as a table written to
Parquet, and returns those that it keeps itself; the last one returns their tokens.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from corvid.llm import bpe, decontaminate, exact_dedup, language_id, simhash
from corvid.llm.storage import stored
from corvid.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are in none of the languages that the documents are labelled with."""
    return language_id.drop_unidentified(docs, language_id.fit_on_documents(docs))


def no_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of the texts that differ in white space only."""
    return exact_dedup.deduplicate(docs)


def no_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def no_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontaminate.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The BPE token ids of every document that is left, and the text decoded from them."""
    return bpe.encode_texts(docs, bpe.read_tokenizer(os.environ["TOKENIZER_DIR"]))


STAGES = [
    ("language", known_language),
    ("exact dedup", no_copies),
    ("near dedup", no_near_copies),
    ("decontamination", no_benchmark_text),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table of documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
