"""Language identification by the nearest of several centroids per language.

A text becomes a normalised TF-IDF vector of hashed character bigrams and trigrams.  Each
language is described by a few centroids, clustered from a sample of labelled texts; the
centroid with the highest cosine names the language.  A text that lies farther from it
than every labelled text of at least about its length is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.functions.joins import bounded_broadcast
from corvid.session import ship_package
from corvid.tables import read_table

DIMENSIONS = 4096
#: Labelled texts per language that the centroids are fitted on, about.
SAMPLE_PER_LANGUAGE = 1000
CENTROIDS = 4
ROUNDS = 10
#: How much farther than the farthest labelled text a text may lie.
MARGIN = 1.1
#: The limit where fewer than ``ENOUGH_TEXTS`` labelled texts are as short as a text: single words of
#: a known language lie up to 0.86 from its centroids, texts in another script over 0.94.
WIDE_LIMIT = 0.9
ENOUGH_TEXTS = 20
#: Texts are told apart by the power of two that their number of n-grams reaches.
LENGTHS = 64
#: Characters counted at once, so that memory does not grow with the text.
BLOCK = 1 << 20
UNKNOWN = "und"

_LETTERS: list[np.ndarray] = []


def _letters() -> np.ndarray:
    """Which code points are letters; built once per process."""
    if not _LETTERS:
        _LETTERS.append(np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000))
    return _LETTERS[0]


def ngram_counts(text: str) -> np.ndarray:
    """Counts of the hashed letter bigrams and trigrams; other characters part the words."""
    counts = np.zeros(DIMENSIONS, np.int64)
    for at in range(0, len(text), BLOCK):
        codes = np.frombuffer(text[at:at + BLOCK].lower().encode("utf-32-le", "surrogatepass"), np.uint32)
        letter = _letters()[codes]
        if not letter.any():
            continue
        codes = np.where(letter, codes, 32)[letter | np.concatenate(([True], letter[:-1]))]
        codes = np.concatenate(([32], codes, [32])).astype(np.uint32)
        pairs = codes[:-1] * np.uint32(2654435761) + codes[1:] * np.uint32(40503)
        triples = pairs[:-1] * np.uint32(31) + codes[2:] * np.uint32(2246822519)
        counts += np.bincount(np.concatenate((pairs, triples)) >> np.uint32(20), minlength=DIMENSIONS)
    return counts


def unit(vectors: np.ndarray) -> np.ndarray:
    length = np.linalg.norm(vectors, axis=-1, keepdims=True)
    return vectors / np.where(length == 0, 1, length)


def length_class(counts: np.ndarray) -> int:
    return int(counts.sum()).bit_length()


class Model(NamedTuple):
    """Weights of the n-grams, the centroids with their languages, and for each length the distance beyond which texts are rejected."""

    weights: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    limits: np.ndarray

    def vector(self, counts: np.ndarray) -> np.ndarray:
        return unit(np.log1p(counts) * self.weights)

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """(language, cosine, rejected); ties go to the language first in order."""
        counts = ngram_counts(text or "")
        if not counts.any() or not self.languages:
            return UNKNOWN, 0.0, True
        cosines = self.centroids @ self.vector(counts)
        best = int(np.argmax(cosines))
        score = float(np.clip(cosines[best], 0, 1))
        return self.languages[best], score, bool(1 - score > self.limits[length_class(counts)])


def document_weights(texts: DataFrame) -> np.ndarray:
    """Inverse document frequencies of the hashed n-grams over all of ``texts.text``."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(DIMENSIONS + 1, np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                seen[:-1] += ngram_counts(text or "") > 0
                seen[-1] += 1
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(seen))), pa.array(seen)], ["place", "texts"])

    sums = texts.select("text").mapInArrow(partial, "place long, texts long").groupBy("place").agg(F.sum("texts").alias("n"))
    found = np.zeros(DIMENSIONS + 1)
    for row in sums.collect():
        found[row["place"]] = row["n"]
    return np.log((1 + found[-1]) / (1 + found[:-1])) + 1


def cluster(vectors: np.ndarray, count: int) -> np.ndarray:
    """Spherical k-means from spread-out starts: unit centroids."""
    centroids = unit(vectors.mean(axis=0, keepdims=True))
    while len(centroids) < min(count, len(vectors)):
        centroids = np.vstack((centroids, vectors[np.argmin((vectors @ centroids.T).max(axis=1))]))
    for _ in range(ROUNDS):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        centroids = unit(np.stack([vectors[nearest == i].sum(axis=0) if (nearest == i).any() else c
                                   for i, c in enumerate(centroids)]))
    return centroids


def distance_limits(texts: DataFrame, model: Model) -> np.ndarray:
    """For each length, how far a text may lie from the nearest centroid.

    Longer texts lie nearer.  So the limit is the greatest distance of any of ``texts.text``
    that is at least half as long, and a little more; texts without a letter do not count.
    """
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        most, seen = np.zeros(LENGTHS), np.zeros(LENGTHS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                language, score, _ = shared.value.predict(text.as_py())
                if language != UNKNOWN:
                    length = length_class(ngram_counts(text.as_py()))
                    most[length] = max(most[length], 1 - score)
                    seen[length] += 1
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(LENGTHS)), pa.array(most), pa.array(seen)], ["length", "distance", "texts"])

    found = texts.select("text").mapInArrow(partial, "length long, distance double, texts long") \
        .groupBy("length").agg(F.max("distance").alias("distance"), F.sum("texts").alias("texts")).collect()
    most, seen = np.zeros(LENGTHS), np.zeros(LENGTHS, np.int64)
    for row in found:
        most[row["length"]], seen[row["length"]] = row["distance"], row["texts"]
    longer = np.maximum.accumulate(most[::-1])[::-1]
    limits = np.concatenate((longer[:1], longer[:-1])) * MARGIN
    # No limit is narrower than that of the last length with enough texts beyond it.
    beyond = np.cumsum(seen[::-1])[::-1] >= ENOUGH_TEXTS
    limits = np.maximum(limits, limits[beyond].min(initial=WIDE_LIMIT))
    return np.where(np.cumsum(seen) < ENOUGH_TEXTS, np.maximum(limits, WIDE_LIMIT), limits)


def fit(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE, centroids: int = CENTROIDS) -> Model:
    """Fit on ``labelled`` (doc_id, text, lang), where rows without a language or a letter are left out.

    The n-grams are weighted over all rows; the centroids come from about
    ``per_language`` texts of each language, picked by a hash of the doc_id.  The same limits
    hold for all centroids and cover every labelled text, so that a centroid of few texts,
    as in a rare language, rejects no more than others.  Rows that repeat count again.
    """
    spark = labelled.sparkSession
    ship_package(spark)
    labelled = labelled.where("lang IS NOT NULL")
    weights = document_weights(labelled)
    counts = labelled.groupBy("lang").agg(F.count("*").alias("texts"))
    picked = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) * F.col("texts") < per_language * 1_000_000
    sample = labelled.join(bounded_broadcast(counts), "lang").where(picked).select("lang", "text")
    blank = Model(weights, [], np.empty(0), np.full(LENGTHS, WIDE_LIMIT))

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = [blank.vector(ngram_counts(t or "")).astype(np.float32) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(grams, pa.list_(pa.float32()))], ["lang", "vector"])

    def clusters(group: pd.DataFrame) -> pd.DataFrame:
        rows = np.stack(group["vector"].to_list())
        rows = rows[rows.any(axis=1)]
        if not len(rows):
            return pd.DataFrame({"lang": [], "centroid": []})
        return pd.DataFrame({"lang": group["lang"].iloc[0], "centroid": list(cluster(rows, centroids))})

    found = sample.mapInArrow(vectors, "lang string, vector array<float>").groupBy("lang") \
        .applyInPandas(clusters, "lang string, centroid array<float>").collect()
    found.sort(key=lambda r: r["lang"])
    model = Model(weights, [r["lang"] for r in found], np.array([r["centroid"] for r in found], np.float32), blank.limits)
    return model._replace(limits=distance_limits(labelled, model))


def identify(text: Column, model: Model, spark: SparkSession) -> Column:
    """struct(lang_pred, score, rejected) of a text column.

    A text that is null or has no letter is ``und``, score 0 and rejected, as is every text
    if the model has learned no language.
    """
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang_pred", "score", "rejected"])

    return F.pandas_udf(predict, "lang_pred string, score double, rejected boolean")(text)


def held_out(doc_id: Column) -> Column:
    """A quarter of all documents, from which nothing is learned."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def fit_on_documents(docs: DataFrame) -> Model:
    return fit(docs.where(~held_out(F.col("doc_id"))).select("doc_id", "text", "lang"))


def drop_unidentified(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` without the rows whose text is rejected; all columns stay."""
    rows = docs.select(F.struct("*").alias("row"), identify(docs["text"], model, docs.sparkSession).alias("found"))
    return rows.where("NOT found.rejected").select("row.*")


def language_report(spark: SparkSession, tables: str) -> DataFrame:
    """The predicted language of every document, and whether it was held out from the fit."""
    docs = read_table(spark, tables, "documents")
    found = identify(F.col("text"), fit_on_documents(docs), spark)
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), found.alias("found")) \
        .select("doc_id", "held_out", "found.*")
