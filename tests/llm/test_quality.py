"""The quality classifier: its trees against a walk by hand, and its accuracy on held-out labels."""

import os

import numpy as np
import pytest

from corvid.llm import quality


def test_trees_score_as_a_walk_by_hand():
    rows = np.random.default_rng(1).normal(size=(400, len(quality.STATISTICS))).round(1)
    labels = (rows[:, 2] + rows[:, 5] ** 2 > 1).astype(float)
    model = quality.grow(rows, labels, trees=20, depth=3)

    def walk(row):
        margin = model.start
        for statistic, threshold, leaf in zip(model.statistic, model.threshold, model.leaf):
            node = 0
            while node < len(statistic):
                node = 2 * node + (2 if row[statistic[node]] > threshold[node] else 1)
            margin += leaf[node - len(statistic)]
        return 1 / (1 + np.exp(-margin))

    score = model.score(rows)
    assert np.allclose(score, [walk(row) for row in rows])
    assert ((score > 0.5) == labels).mean() > 0.95


def test_statistics_do_not_depend_on_blocks(monkeypatch):
    text = "Éa b B1 ... é\nB1 b\nB1 b\n" * 40
    whole = quality.statistics(text)
    monkeypatch.setattr(quality, "BLOCK", 7)
    assert np.allclose(quality.statistics(text), whole)
    assert quality.statistics(None) == quality.statistics("") == [0.0] * len(quality.STATISTICS)


def test_held_out_labels(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scored = quality.quality_report(spark, tables)
    marked = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "quality")
    rows = scored.where("held_out").join(marked, "doc_id").collect()
    assert len(rows) > 500
    assert np.mean([row["predicted"] == row["quality"] for row in rows]) > 0.97


def test_odd_rows(spark):
    # Made-up rows: no text, no id, a repeated id, a very long text, and labels that teach nothing.
    texts = [(1, None), (2, ""), (None, "words without an id"), (3, "good words here"), (3, "good words here"), (4, "### " * 100_000)]
    docs = spark.createDataFrame([(i, t, "x", 0.5) for i, t in texts], "doc_id long, text string, statistics string, score double")
    labels = spark.createDataFrame([(3, 1), (3, 1), (4, 0), (1, None), (None, 1), (9, 1)], "doc_id long, quality int")
    found = quality.score_quality(docs, quality.fit(docs, labels)).collect()
    assert len(found) == len(texts) and all(0 <= row["score"] <= 1 for row in found)
    assert [row["score"] for row in found if row["doc_id"] in (1, 2)] == pytest.approx([found[0]["score"]] * 2)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    none = quality.fit(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert quality.score_quality(docs, none).count() == 0
    one = spark.createDataFrame([(1, "text")], "doc_id long, text string")
    assert quality.score_quality(one, none).first()["score"] == 0.5
