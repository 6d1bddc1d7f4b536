"""Headerless numeric CSV point files: an optional quoted name first, an optional label last."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType


def read_points(spark: SparkSession, path: str, n_features: int, name_first: bool = False,
                label_last: bool = False) -> DataFrame:
    """(name, features array<double>, label) rows; name or label null when the file has none.

    A declared schema avoids inference; quoted names lose their quotes; an empty
    label field reads as null.
    """
    fields = ([StructField("name", StringType())] if name_first else []) + \
        [StructField(f"f{i}", DoubleType()) for i in range(n_features)] + \
        ([StructField("label", DoubleType())] if label_last else [])
    df = spark.read.schema(StructType(fields)).option("header", "false").option("quote", '"').csv(path)
    name = F.col("name") if name_first else F.lit(None).cast("string")
    label = F.col("label") if label_last else F.lit(None).cast("double")
    return df.select(name.alias("name"), F.array(*[F.col(f"f{i}") for i in range(n_features)]).alias("features"),
                     label.alias("label"))
