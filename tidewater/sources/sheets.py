"""Spreadsheet CSV exports, and CSV copies of tables with nested columns.

A sheet export has a junk first line, the header on the next line, a blank
first column, quoted fields with commas and doubled quotes; empty, 'NA' and
'N/A' cells are missing.  The reader does not rely on line numbers (a split
file has none): it reads every line positionally and drops the header line
and lines with no value in any named column, which covers the junk line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MISSING = ["", "NA", "N/A"]
_BLANK = "_blank"


def read_sheet_csv(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Rows of a sheet export with the given column names, all strings."""
    schema = T.StructType([T.StructField(_BLANK, T.StringType())] + [T.StructField(c, T.StringType()) for c in columns])
    raw = (
        spark.read.schema(schema)
        .option("escape", '"')
        .option("multiLine", True)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    cells = [F.when(F.trim(F.col(c)).isin(*MISSING), None).otherwise(F.col(c)).alias(c) for c in columns]
    values = raw.select(*cells)
    is_header = F.coalesce(F.col(columns[0]) == columns[0], F.lit(False)) & F.coalesce(
        F.col(columns[-1]) == columns[-1], F.lit(False))
    has_value = F.greatest(*[F.col(c).isNotNull() for c in columns])
    return values.where(~is_header & has_value)


def write_sheet_csv(df: DataFrame, path: str, title: str = "Sheet export") -> None:
    """Write ``df`` (string columns) in the export layout: a title line, the
    header line, a blank first column, every field quoted.  The title and
    header are one small file of the folder; the rows are written as they
    are partitioned, with no sort."""
    cols = df.columns

    def quoted(c):
        return F.concat(F.lit('"'), F.regexp_replace(F.coalesce(F.col(c), F.lit("")), '"', '""'), F.lit('"'))

    head = df.sparkSession.createDataFrame([(title + "\n," + ",".join(f'"{c}"' for c in cols),)], "value string")
    head.coalesce(1).write.mode("overwrite").text(path)
    body = df.select(F.concat_ws(",", F.lit(""), *[quoted(c) for c in cols]).alias("value"))
    body.write.mode("append").text(path)


def write_csv_nested(df: DataFrame, path: str) -> None:
    """CSV copy of ``df``: nested columns (arrays, maps, structs) as JSON text."""
    out = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            out.append(F.to_json(F.col(f.name)).alias(f.name))
        else:
            out.append(F.col(f.name))
    df.select(*out).write.mode("overwrite").option("header", True).option("escape", '"').csv(path)


def read_csv_nested(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a :func:`write_csv_nested` copy back to ``schema``; malformed
    nested text becomes an empty array (other nested types NULL)."""
    text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    raw = spark.read.schema(text).option("header", True).option("escape", '"').option("multiLine", True).csv(path)
    out = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            parsed = F.from_json(c, f.dataType, {"allowSingleQuotes": "true"})
            if isinstance(f.dataType, T.ArrayType):
                parsed = F.coalesce(parsed, F.array().cast(f.dataType))
            out.append(parsed.alias(f.name))
        else:
            out.append(c.cast(f.dataType).alias(f.name))
    return raw.select(*out)
