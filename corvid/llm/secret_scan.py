"""Secret scans with a trigram index.

From each rule's pattern follows which trigrams a match must hold.  The index lists the
documents of those trigrams; only documents in all lists of an alternative are searched
with the pattern.  A rule without mandatory trigrams searches every document.
"""

from __future__ import annotations

import itertools
from re import _constants as op
from re import _parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from corvid.functions.joins import bounded_broadcast
from corvid.llm.storage import stored
from corvid.tables import read_table


class Rule(NamedTuple):
    kind: str
    pattern: str
    #: The group whose length counts, and its least length.
    group: int = 0
    characters: int = 0


#: Matches that are too short are dropped after the search, where they would hide later ones.
BASE_RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
#: Public key formats beside the base rules.
MORE_RULES = (
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("private", r"-----BEGIN (?:[A-Z]+ )?PRIVATE KEY-----"),
)


def mandatory_trigrams(pattern: str) -> list[frozenset[str]]:
    """The alternatives of a pattern, each as the lower-case trigrams that all its matches hold.

    Empty if some match needs no trigram.
    """
    def runs(items) -> list[tuple[str, ...]]:
        """The literal runs of each alternative; an unknown character ends a run."""
        found = [("",)]
        for code, value in items:
            if code is op.LITERAL:
                parts = [(chr(value),)]
            elif code is op.SUBPATTERN:
                parts = runs(value[-1])
            elif code is op.BRANCH:
                parts = [r for branch in value[1] for r in runs(branch)]
            elif code is op.MAX_REPEAT and value[:2] == (0, 1):
                parts = [("",), *runs(value[2])]
            elif code is op.MAX_REPEAT and value[0] > 0:
                parts = [(*r, "") for r in runs(value[2])]
            else:
                parts = [("", "")]
            found = [(*a[:-1], a[-1] + b[0], *b[1:]) for a, b in itertools.product(found, parts)]
        return found

    sets = [frozenset(r[i:i + 3].lower() for r in alternative for i in range(len(r) - 2))
            for alternative in runs(_parser.parse(pattern))]
    return list(dict.fromkeys(sets)) if all(sets) else []


def trigram_index(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """Postings (trigram, doc_id): the documents that hold each of the given trigrams."""
    low = F.lower("text")
    present = F.array_compact(F.array(*[F.when(F.contains(low, F.lit(t)), F.lit(t)) for t in trigrams]))
    return stored(docs.select("doc_id", F.explode(present).alias("trigram")), "trigrams")


def candidates(spark: SparkSession, index: DataFrame, queries: dict[str, list[frozenset[str]]]) -> DataFrame:
    """(doc_id, kind) where a document is in the posting lists of all trigrams of an alternative."""
    wanted = spark.createDataFrame(
        [(kind, i, len(q), t) for kind, found in queries.items() for i, q in enumerate(found) for t in sorted(q)],
        "kind string, alternative int, needed int, trigram string")
    return index.distinct().join(F.broadcast(wanted), "trigram").groupBy("doc_id", "kind", "alternative", "needed").count() \
        .where("count = needed").select("doc_id", "kind").distinct()


def matches(texts: DataFrame, rule: Rule) -> DataFrame:
    """The rule's matches in ``texts`` (doc_id, text) as (doc_id, kind, start, end).

    Leftmost and non-overlapping; offsets count code points, the end is exclusive.
    """
    text, pattern = F.coalesce("text", F.lit("")), rule.pattern
    gaps = F.transform(F.split(text, pattern), F.length)
    whole = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.length)
    counted = whole if not rule.group else F.transform(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(rule.group)), F.length)
    rows = texts.select("doc_id", F.monotonically_increasing_id().alias("row"), gaps.alias("gaps"), whole.alias("whole"), counted.alias("counted")) \
        .where(F.size("whole") > 0) \
        .select("doc_id", "row", F.posexplode(F.arrays_zip("gaps", "whole", "counted")).alias("at", "match"))
    so_far = W.partitionBy("row").orderBy("at").rowsBetween(W.unboundedPreceding, 0)
    end = F.sum(F.col("match.gaps") + F.coalesce("match.whole", F.lit(0))).over(so_far)
    return rows.withColumn("end", end).where(F.col("match.counted") >= rule.characters) \
        .select("doc_id", F.lit(rule.kind).alias("kind"), (F.col("end") - F.col("match.whole")).alias("start"), "end")


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """The distinct secrets (doc_id, kind, start, end) in all texts.

    Null and empty texts hold none.  Rows that repeat are found once.  In rows without a
    doc_id only the rules without mandatory trigrams are searched, as the index cannot
    name the others.  Other columns are not read.
    """
    queries = {r.kind: mandatory_trigrams(r.pattern) for r in rules}
    trigrams = sorted({t for found in queries.values() for q in found for t in q})
    named = stored(candidates(docs.sparkSession, trigram_index(docs, trigrams), queries), "secret-candidates")
    found = None
    for rule in rules:
        texts = docs.select("doc_id", "text")
        if queries[rule.kind]:
            ids = named.where(F.col("kind") == rule.kind).select("doc_id")
            texts = texts.join(bounded_broadcast(ids), "doc_id", "left_semi")
        one = matches(texts, rule)
        found = one if found is None else found.unionByName(one)
    return found.distinct()


def secret_report(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    docs = read_table(spark, tables, "documents")
    rules = BASE_RULES + MORE_RULES
    order = F.array_position(F.array(*[F.lit(r.kind) for r in rules]), F.col("kind"))
    base = [r.kind for r in BASE_RULES]
    spans = find_secrets(docs, rules).groupBy(F.col("doc_id").alias("found_in")).agg(
        *[F.count_if(F.col("kind") == k).alias(f"n_{k}") for k in base],
        F.array_sort(F.collect_list(F.struct("start", order.alias("order"), "kind", "end"))).alias("spans"))

    def joined(found: Column) -> Column:
        return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    every = F.coalesce("spans", F.array())
    return docs.select("doc_id").join(spans, F.col("doc_id") == F.col("found_in"), "left").select(
        "doc_id", *[F.coalesce(f"n_{k}", F.lit(0)).cast("long").alias(f"n_{k}") for k in base],
        F.sha2(joined(F.filter(every, lambda s: s["order"] <= len(base))), 256).alias("base_sha256"),
        joined(every).alias("spans"))
