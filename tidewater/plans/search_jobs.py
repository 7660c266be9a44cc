"""Vector jobs: each takes (spark, folder of raw tables) and returns its result DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import search as se
from tidewater.session import table_path
from tidewater.sources.tables import read_table
from tidewater.sources.vectors import read_vector_table, write_vector_table


def vector_search(spark: SparkSession, root: str) -> DataFrame:
    """Exact cosine top-5 neighbours of every vector among all the others."""
    return se.top_k_neighbours(read_table(spark, root, "embeddings"), 5)


def vector_search_label_filter(spark: SparkSession, root: str) -> DataFrame:
    """Top-5 neighbours with the query's own label, cut-then-filter and filter-first."""
    return se.label_filtered_search(read_table(spark, root, "embeddings"), 5, 10)


def vector_table_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Write the vectors partitioned by label and read the folder back."""
    path = table_path(spark, "vectors_by_label")
    write_vector_table(read_table(spark, root, "embeddings"), path)
    return read_vector_table(spark, path)
