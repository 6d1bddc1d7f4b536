"""Adjacency-list text (``SRC: T1 T2 ...``) to edge tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tokens of an adjacency line are separated by runs of spaces, tabs and colons.
ADJACENCY_SPLIT = r"[ \t:]+"


@dataclass
class ParsedAdjacency:
    """``targets``: one row per target (line_id, pos, src, dst), plus one row with
    null pos/dst for a valid line without targets.  ``malformed``: rejected lines
    with their line_id, text and reason."""

    targets: DataFrame
    malformed: DataFrame

    @property
    def edges(self) -> DataFrame:
        """Links as a multiset of (src, dst): repeats and self-links kept."""
        return self.targets.where(F.col("dst").isNotNull()).select("src", "dst")

    @property
    def pages(self) -> DataFrame:
        """Distinct pages that have a line of their own."""
        return self.targets.select(F.col("src").alias("page_id")).distinct()

    @property
    def vertices(self) -> DataFrame:
        """Distinct page ids seen anywhere in valid lines (as page or target)."""
        e = self.targets
        return e.select(F.col("src").alias("page_id")).union(
            e.where(F.col("dst").isNotNull()).select(F.col("dst").alias("page_id"))).distinct()


def parse_adjacency(lines: DataFrame, id_col: str = "line_id", value_col: str = "value") -> ParsedAdjacency:
    """Parse adjacency lines without leaving the JVM.

    Null and blank lines are skipped.  A line whose tokens are not all decimal
    integers in 0..2^63-1 is malformed: it yields no edges and goes to the side
    table with a reason.
    """
    toks = F.filter(F.split(F.col(value_col), ADJACENCY_SPLIT, -1), lambda t: t != F.lit(""))
    staged = lines.select(F.col(id_col).alias("line_id"), F.col(value_col).alias("value")) \
        .where(F.col("value").isNotNull()).withColumn("_toks", toks).where(F.size("_toks") > 0) \
        .withColumn("_ids", F.transform("_toks", lambda t: F.when(t.rlike(r"\A[0-9]+\z"), t.try_cast("bigint")))) \
        .withColumn("_ok", F.forall("_ids", lambda x: x.isNotNull()))
    good = staged.where(F.col("_ok"))
    targets = good.select(
        "line_id", F.col("_ids")[0].alias("src"),
        F.posexplode_outer(F.slice("_ids", 2, F.greatest(F.size("_ids") - 1, F.lit(0)))).alias("_p", "dst"),
    ).select("line_id", (F.col("_p") + 1).cast("int").alias("pos"), "src", "dst")
    malformed = staged.where(~F.col("_ok")).select(
        "line_id", "value", F.lit("token is not a page id in 0..2^63-1").alias("reason"))
    return ParsedAdjacency(targets, malformed)
