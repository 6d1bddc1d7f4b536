"""Email jobs: normalization, stemming, vocabulary encoding, binary features and the
linear-SVM spam filter."""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.operators import documents as D
from corvid.operators.linear import settled_svm
from corvid.session import checkpointed
from corvid.tables import read_table

SPAM_C = 0.1


def _tokens(spark, root) -> DataFrame:
    return D.normalized_tokens(read_table(spark, root, "emails"), "email_id", "body")


def normalize_text(spark: SparkSession, root: str) -> DataFrame:
    return _tokens(spark, root)


def stem_corpus(spark: SparkSession, root: str) -> DataFrame:
    return D.stem_table(_tokens(spark, root))


def vocab_encode(spark: SparkSession, root: str) -> DataFrame:
    return D.encode(_tokens(spark, root), read_table(spark, root, "vocab"), "email_id")


def binary_features(spark: SparkSession, root: str) -> DataFrame:
    enc = vocab_encode(spark, root)
    return enc.select("email_id", F.array_sort(F.array_distinct("word_ids")).alias("word_ids"))


def _vocab_ids(spark, root) -> list[int]:
    rows = read_table(spark, root, "vocab").select("word_id").where("word_id IS NOT NULL").distinct()
    return [r["word_id"] for r in rows.orderBy("word_id").collect()]


def spam_model(spark: SparkSession, root: str, c: float = SPAM_C):
    """Fit the linear SVM on binary vocabulary features of labelled training mail.

    Returns (model, featurized emails, vocabulary ids in the order of the weights).  The objective
    C * sum(hinge) + |w|^2/2 equals LinearSVC's mean hinge + regParam/2 |w|^2
    with regParam = 1 / (C m), features unstandardized.
    """
    emails = read_table(spark, root, "emails").where(F.col("body").isNotNull())
    tokens = D.normalized_tokens(emails, "email_id", "body")
    encoded = D.encode(tokens, read_table(spark, root, "vocab"), "email_id") \
        .withColumn("words", F.col("word_ids").cast("array<string>"))
    vocab = _vocab_ids(spark, root)
    featurizer = CountVectorizerModel.from_vocabulary([str(i) for i in vocab], inputCol="words", outputCol="fv", binary=True)
    feats = checkpointed(featurizer.transform(encoded).select("email_id", "fv")
                         .join(emails.select("email_id", "split", "is_spam"), "email_id"))
    train = feats.where((F.col("split") == "train") & F.col("is_spam").isNotNull()) \
        .select("fv", F.col("is_spam").cast("double").alias("label"))
    m = train.count()
    return settled_svm(train, c, m, "fv"), feats, vocab


def spam_filter(spark: SparkSession, root: str) -> DataFrame:
    """Spam labels for test and new mail: 1 when the decision value is at least 0."""
    model, feats, _ = spam_model(spark, root)
    scored = model.transform(feats.where(F.col("split").isin("test", "new")))
    margin = F.get(vector_to_array(F.col("rawPrediction")), 1)
    return scored.select("email_id", "split", (margin >= 0).cast("int").alias("prediction"))


def spam_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Training and test accuracy of the spam filter."""
    model, feats, _ = spam_model(spark, root)
    scored = model.transform(feats.where(F.col("is_spam").isNotNull() & F.col("split").isin("train", "test")))
    margin = F.get(vector_to_array(F.col("rawPrediction")), 1)
    hit = ((margin >= 0).cast("int") == F.col("is_spam")).cast("double")
    return scored.groupBy("split").agg(F.avg(hit).alias("accuracy"), F.count(F.lit(1)).alias("rows"))


def spam_weights(spark: SparkSession, root: str) -> DataFrame:
    """The model's weight for every vocabulary entry."""
    model, _, vocab = spam_model(spark, root)
    weights = model.coefficients.toArray()
    voc = read_table(spark, root, "vocab").select("word_id", "stem")
    rows = [(i, float(w)) for i, w in zip(vocab, weights)]
    return voc.join(spark.createDataFrame(rows, "word_id int, weight double"), "word_id") \
        .select("stem", "word_id", "weight")


def top_predictors(spark: SparkSession, root: str, n: int = 15) -> DataFrame:
    """The ``n`` vocabulary words with the largest weights, by descending weight."""
    from pyspark.sql.window import Window

    top = spam_weights(spark, root).orderBy(F.col("weight").desc(), F.col("word_id")).limit(n)
    w = Window.orderBy(F.col("weight").desc(), F.col("word_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "word_id", "stem", "weight")


EMAIL_TOKENS_SQL = r"""
WITH s1 AS (SELECT email_id, regexp_replace(lower(body), '<[^<>]+>', ' ', 'g') AS t FROM emails),
s2 AS (SELECT email_id, regexp_replace(t, '[0-9]+', 'number', 'g') AS t FROM s1),
s3 AS (SELECT email_id, regexp_replace(t, '(http|https)://[^\s]*', 'httpaddr', 'g') AS t FROM s2),
s4 AS (SELECT email_id, regexp_replace(t, '[^\s]*@[^\s]*', 'emailaddr', 'g') AS t FROM s3),
s5 AS (SELECT email_id, regexp_replace(t, '[$]+', 'dollar', 'g') AS t FROM s4)
SELECT email_id, coalesce(list_filter(list_transform(
    regexp_split_to_array(t, '[ \n\r@$/#.\-:&*+=\[\]?!(){},''">_<;%]'),
    lambda p: regexp_replace(p, '[^a-zA-Z0-9]', '', 'g')), lambda p: p <> ''), []) AS tokens
FROM s5
"""

NORMALIZE_TEXT_SQL = EMAIL_TOKENS_SQL
