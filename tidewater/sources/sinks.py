"""Writers for job outputs: whole-table replacement and metric rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as Parquet at ``path``, replacing earlier output whole, and
    return the table as read back (so later stages start from the written
    rows, not from a re-run of the plan)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def metric_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot every non-key column into ``(keys..., metric, value)`` rows with
    a double value; timestamps become epoch seconds."""
    keys = list(keys)
    values = []
    for field in df.schema.fields:
        if field.name in keys:
            continue
        c = F.col(field.name)
        if field.dataType.typeName() in ("timestamp", "timestamp_ntz"):
            c = F.unix_micros(c.cast("timestamp")) / 1e6
        elif field.dataType.typeName() == "boolean":
            c = c.cast("int")
        values.append(c.cast("double").alias(field.name))
    wide = df.select(*keys, *values)
    return wide.unpivot(keys, [v for v in wide.columns if v not in keys], "metric", "value")


def write_metrics(df: DataFrame, keys: Sequence[str], path: str) -> DataFrame:
    """Persist ``df`` as metric rows (see :func:`metric_rows`)."""
    return write_table(metric_rows(df, keys), path)
