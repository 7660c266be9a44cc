"""Prepare a document corpus for training: classify, clean, deduplicate and pack.

Every stage takes ``(spark, docs, folder)`` and works on all that the stage
before it kept.  Stages return the columns of ``documents`` with ``text`` and
``n_chars`` as they are then; the last returns packed token sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import free_name, read_table, stored
from tidewater.llm.labelled import fold
from tidewater.llm.line_templates import drop_recurring_lines
from tidewater.llm.near_duplicates import near_duplicate_components
from tidewater.llm.packing import pack_documents
from tidewater.llm.quality_model import score_quality, train_quality_model
from tidewater.llm.repeats import keep_unrepeated
from tidewater.llm.tokens import tokenizer_file

MIN_QUALITY = 0.3


def with_text(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns, with ``n_chars`` counted anew."""
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(*columns)


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    source, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = train_quality_model(source, labels, fold(F.col("doc_id"), 5) != 0)
    score = free_name(docs, "score")
    return score_quality(docs, model, score).where(F.col(score) >= MIN_QUALITY).select(*docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines whose template recurs."""
    return with_text(drop_recurring_lines(docs), docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id."""
    row = free_name(docs, "row")
    rows = docs.withColumn(row, F.struct("doc_id", F.xxhash64("text").alias("text")))  # ids may repeat
    groups = near_duplicate_components(rows, id_col=row)
    first = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias(row))
    kept = rows.join(first.distinct(), row, "left_semi").dropDuplicates([row])
    return kept.select(*docs.columns)


def drop_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that occur twice."""
    return with_text(keep_unrepeated(docs), docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents in sequences for training."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_boilerplate),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", drop_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``, each written and read again by the next."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), "corpus-stage")
    return STAGES[-1][1](spark, docs, folder)
