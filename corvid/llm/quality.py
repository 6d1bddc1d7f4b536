"""Text quality by gradient-boosted trees over document statistics.

A text becomes a row of plain statistics: lengths, shares of kinds of characters, and how
often words and lines repeat.  The trees are grown on histograms of these values, and are
kept as flat arrays: the children of node i are 2i + 1 and 2i + 2, so that a batch of texts
walks down all trees at once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.functions.joins import bounded_broadcast
from corvid.session import ship_package
from corvid.tables import read_table

#: Labelled texts that the trees are grown on, about.
SAMPLE = 20_000
TREES = 80
DEPTH = 4
BINS = 64
LEARNING_RATE = 0.15
#: Least sum of second derivatives in a leaf, and the penalty on leaf values.
LEAF_WEIGHT = 2.0
PENALTY = 1.0
#: A score from which on a text counts as good.
GOOD = 0.3
#: Characters looked at together, so that memory does not grow with the text.
BLOCK = 1 << 20

STATISTICS = [
    "characters", "words", "lines", "word_length", "line_length", "upper", "lower", "digit", "space", "mark", "beyond_ascii",
    "distinct_words", "top_word", "repeated_word", "repeated_line", "short_words", "words_with_mark", "words_without_letter",
    "distinct_characters", "entropy",
]


def statistics(text: str | None) -> list[float]:
    """The values of ``STATISTICS`` for one text; null counts as empty, whose values are all 0."""
    if not text:
        return [0.0] * len(STATISTICS)
    codes = np.zeros(128, np.int64)
    beyond = upper = lower = 0
    for at in range(0, len(text), BLOCK):
        part = np.frombuffer(text[at:at + BLOCK].encode("utf-32-le", "surrogatepass"), np.uint32)
        codes += np.bincount(part[part < 128], minlength=128)
        beyond += int((part >= 128).sum())
        if beyond:
            others = Counter(text[at:at + BLOCK]) if (part >= 128).any() else {}
            upper += sum(n for c, n in others.items() if c > "\x7f" and c.isupper())
            lower += sum(n for c, n in others.items() if c > "\x7f" and c.islower())
    size = len(text)
    words, lines = text.split(), text.split("\n")
    found, line_counts = Counter(words), Counter(lines)
    n = max(len(words), 1)
    upper, lower = upper + int(codes[65:91].sum()), lower + int(codes[97:123].sum())
    digit, space = int(codes[48:58].sum()), int(codes[9:14].sum() + codes[32])
    mark = int(codes[33:127].sum()) - int(codes[65:91].sum() + codes[97:123].sum()) - digit
    share = np.append(codes, beyond)[np.append(codes, beyond) > 0] / size
    repeated = sum(a == b for a, b in zip(words, words[1:]))
    return [
        np.log1p(size), np.log1p(len(words)), np.log1p(len(lines)), (size - space) / n, np.log1p(size / len(lines)),
        upper / size, lower / size, digit / size, space / size, mark / size, beyond / size,
        len(found) / n, max(found.values(), default=0) / n, repeated / n, 1 - len(line_counts) / len(lines),
        sum(k for w, k in found.items() if len(w) < 4) / n,
        sum(k for w, k in found.items() if not w[-1].isalnum()) / n,
        sum(k for w, k in found.items() if not any(map(str.isalpha, w))) / n,
        len(share) / 129, float(-(share * np.log(share)).sum()),
    ]


class Trees(NamedTuple):
    """Complete binary trees, one per row: the statistic and threshold of each inner node, and the values of the leaves."""

    start: float
    statistic: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def margin(self, rows: np.ndarray) -> np.ndarray:
        """The log odds of label 1 for each row of statistics."""
        node = np.zeros((len(rows), len(self.statistic)), np.int64)
        tree, row = np.arange(len(self.statistic)), np.arange(len(rows))[:, None]
        inner = self.statistic.shape[1]
        while len(tree) and len(rows) and node[0, 0] < inner:
            node = 2 * node + 1 + (rows[row, self.statistic[tree, node]] > self.threshold[tree, node])
        return self.start + self.leaf[tree, node - inner].sum(axis=1)

    def score(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.margin(rows)))


def _best_split(g: np.ndarray, h: np.ndarray) -> tuple[int, int] | None:
    """(statistic, last bin that goes left) with the greatest gain, from histograms of the derivatives."""
    left_g, left_h = g.cumsum(axis=1)[:, :-1], h.cumsum(axis=1)[:, :-1]
    total_g, total_h = g[0].sum(), h[0].sum()
    right_g, right_h = total_g - left_g, total_h - left_h
    gain = left_g ** 2 / (left_h + PENALTY) + right_g ** 2 / (right_h + PENALTY) - total_g ** 2 / (total_h + PENALTY)
    gain[(left_h < LEAF_WEIGHT) | (right_h < LEAF_WEIGHT)] = 0
    best = int(gain.argmax())
    return divmod(best, gain.shape[1]) if gain.flat[best] > 1e-9 else None


def grow(rows: np.ndarray, labels: np.ndarray, trees: int = TREES, depth: int = DEPTH) -> Trees:
    """Boosted trees for ``labels`` (0 or 1).  Without rows every score is 0.5."""
    inner = 2 ** depth - 1
    if not len(rows):
        return Trees(0.0, np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, inner + 1)))
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    start = float(np.log(share / (1 - share)))
    edges = np.quantile(rows, np.linspace(0, 1, BINS + 1)[1:-1], axis=0)
    width = rows.shape[1]
    # A value equal to an edge lies in the bin below it, as a value equal to a threshold goes left.
    binned = np.stack([np.searchsorted(edges[:, i], rows[:, i], side="left") for i in range(width)], axis=1)
    places = binned + np.arange(width) * BINS
    statistic, threshold = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
    leaf = np.zeros((trees, inner + 1))
    margin = np.full(len(rows), start)
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-margin))
        gradient, curvature = labels - chance, chance * (1 - chance)
        node = np.zeros(len(rows), np.int64)
        for here in range(inner):
            mine = np.flatnonzero(node == here)
            histogram = lambda v: np.bincount(places[mine].ravel(), np.repeat(v[mine], width), width * BINS).reshape(width, BINS)
            split = _best_split(histogram(gradient), histogram(curvature)) if len(mine) else None
            right = np.zeros(len(mine), bool)
            if split:
                statistic[tree, here], threshold[tree, here] = split[0], edges[split[1], split[0]]
                right = binned[mine, split[0]] > split[1]
            node[mine] = 2 * here + 1 + right
        ends = node - inner
        total = lambda v: np.bincount(ends, v, inner + 1)
        leaf[tree] = LEARNING_RATE * total(gradient) / (total(curvature) + PENALTY)
        margin += leaf[tree][ends]
    return Trees(start, statistic, threshold, leaf)


def document_statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, statistics array<double>) for every row of ``docs``."""
    ship_package(docs.sparkSession)

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            found = [statistics(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.float64()))], ["doc_id", "statistics"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(batches, "doc_id long, statistics array<double>")


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Trees:
    """Grow trees on about ``sample`` texts of ``docs`` that ``labels`` (doc_id, quality) marks.

    Rows whose quality is neither 0 nor 1 teach nothing.  An id that repeats counts once, with
    its greatest quality and one of its texts.  The sample is picked by a hash of the id, and
    only its statistics leave the tasks.
    """
    marked = labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    count = max(marked.count(), 1)
    picked = marked.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < sample * 1_000_000 / count)
    texts = docs.select("doc_id", "text").join(bounded_broadcast(picked.select("doc_id")), "doc_id", "left_semi")
    known = document_statistics(texts).groupBy("doc_id").agg(F.max("statistics").alias("statistics"))
    rows = known.join(bounded_broadcast(picked), "doc_id").orderBy("doc_id").select("statistics", "quality").collect()
    values = np.array([r["statistics"] for r in rows]).reshape(-1, len(STATISTICS))
    return grow(values, np.array([r["quality"] for r in rows], float))


def score_quality(docs: DataFrame, model: Trees) -> DataFrame:
    """(doc_id, score) for every row of ``docs``, between 0 and 1, higher for better texts.

    Null and empty texts are scored by their statistics, which are all 0.  Rows that repeat
    are each scored; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            values = np.array([statistics(text.as_py()) for text in batch.column(1)]).reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(shared.value.score(values))], ["doc_id", "score"])

    ship_package(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(batches, "doc_id long, score double")


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, whose labels are never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def quality_report(spark: SparkSession, tables: str) -> DataFrame:
    """The quality score of every document, and whether its label was held out from the fit."""
    docs, labels = read_table(spark, tables, "documents"), read_table(spark, tables, "labels")
    model = fit(docs, labels.where(~held_out(F.col("doc_id"))))
    return score_quality(docs, model).select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
                                             (F.col("score") >= GOOD).cast("int").alias("predicted"))
