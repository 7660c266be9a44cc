"""Bounded samples of labelled documents for models that are fitted on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """A stable fold number from the id; null for a null id."""
    return F.crc32(F.encode(doc_id.cast("string"), "UTF-8")) % folds


def training_sample(docs: DataFrame, labels: DataFrame, label: str, use: Column, per_class: int) -> DataFrame:
    """``doc_id``, ``text`` and ``y`` of labelled documents, at most ``per_class``
    of each label, picked by a hash of the id.

    ``use`` says which labels may be read.  An id labelled twice counts once,
    with its larger label; null labels and ids without a document are left out.
    """
    known = labels.where(use & F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    known = known.groupBy("doc_id").agg(F.max(label).cast("int").alias("y"))
    picked = [known.where(F.col("y") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for y in (0, 1)]
    return docs.join(F.broadcast(picked[0].unionByName(picked[1])), "doc_id").dropDuplicates(["doc_id"])


def class_sizes(labels: DataFrame, label: str, use: Column) -> tuple[int, int]:
    """Number of usable labels that are 0 and 1."""
    row = labels.where(use).agg(F.count_if(F.col(label) == 0), F.count_if(F.col(label) == 1)).first()
    return row[0], row[1]
