"""Vector tables partitioned by source label, written and read back bit for bit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

VECTOR_SCHEMA = T.StructType(
    [
        T.StructField("vec_id", T.LongType()),
        T.StructField("embedding", T.ArrayType(T.FloatType())),
        T.StructField("label", T.IntegerType()),
    ]
)


def write_vector_table(vectors: DataFrame, path: str, label: str = "label") -> None:
    """One folder per label value; float32 values are stored as they are."""
    vectors.write.mode("overwrite").partitionBy(label).parquet(path)


def read_vector_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a label-partitioned vector folder with its declared schema (so the
    partition column keeps its integer type, NULL labels included)."""
    return spark.read.schema(VECTOR_SCHEMA).parquet(path).select(
        "vec_id", "embedding", F.col("label").cast("int").alias("label")
    )
