"""Email features against plain Python over the same mails."""

from __future__ import annotations

from pyspark.sql import functions as F

from corvid.functions.porter import stem
from corvid.operators import documents as D
from corvid.plans import email as E


def _expected(spark, root):
    ids = {r.stem: r.word_id for r in spark.read.parquet(f"{root}/vocab.parquet").collect()}
    return {r.email_id: [ids[stem(t)] for t in r.tokens if stem(t) in ids] for r in E.normalize_text(spark, root).collect()}


def test_vocabulary_ids_and_binary_features(spark, sf0001):
    expected = _expected(spark, sf0001)
    assert any(expected.values())
    assert {r.email_id: r.word_ids for r in E.vocab_encode(spark, sf0001).collect()} == expected
    binary = {r.email_id: r.word_ids for r in E.binary_features(spark, sf0001).collect()}
    assert binary == {k: sorted(set(v)) for k, v in expected.items()}


def test_stem_corpus(spark, sf0001):
    words = {t for r in E.normalize_text(spark, sf0001).collect() for t in r.tokens}
    assert {r.word: r.stem for r in E.stem_corpus(spark, sf0001).collect()} == {w: stem(w) for w in words}


def test_tokens_are_not_shuffled_by_word_and_stems_are_made_once(spark):
    mails = spark.createDataFrame([(1, ["the", "meetings", "the"]), (2, []), (3, ["unknown"])], "email_id long, tokens array<string>")
    vocab = spark.createDataFrame([("the", 7), ("meet", 4)], "stem string, word_id int")
    encoded = D.encode(mails, vocab, "email_id")
    assert {r.email_id: r.word_ids for r in encoded.collect()} == {1: [7, 4, 7], 2: [], 3: []}
    plan = encoded._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(word" not in plan
    known = D.stem_table(mails).where(F.col("stem").isNotNull())
    assert known._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1


def test_top_predictors_are_the_largest_weights(spark, sf0001):
    top = E.top_predictors(spark, sf0001, 5).orderBy("rank").collect()
    assert [r["rank"] for r in top] == [1, 2, 3, 4, 5]
    assert [r.weight for r in top] == sorted((r.weight for r in top), reverse=True)


def test_tasks_of_the_spam_fit_do_not_grow_with_the_mail(spark, monkeypatch):
    from pyspark.ml.linalg import Vectors

    from corvid.operators import linear

    parts = []

    class Fit(linear.LinearSVC):
        def fit(self, rows):
            parts.append(rows.rdd.getNumPartitions())
            return super().fit(rows)

    monkeypatch.setattr(linear, "LinearSVC", Fit)
    monkeypatch.setattr(linear, "ROWS_PER_TASK", 1)
    rows = [(Vectors.dense(float(i % 2), 1.0), float(i % 2)) for i in range(100)]
    model = linear.settled_svm(spark.createDataFrame(rows, ["fv", "label"]).repartition(100), 1.0, 100, "fv")
    assert parts == [linear.TASKS_PER_CORE * spark.sparkContext.defaultParallelism]
    assert model.coefficients[0] > 0
