"""Declared schemas of the raw tables and a reader that applies them.

Reading with a declared schema (instead of trusting the file footer) makes a
drifted export fail loudly at scan time and lets Catalyst prune columns and
push filters into the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.session import configure

_S = T.StringType()
_TS = T.TimestampType()
_ADDRESS = T.StructType([T.StructField(n, _S) for n in ("street", "city", "state", "zipCode", "country")])


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


_READINGS = _struct(("series_id", _S), ("ts", _TS), ("value", T.DoubleType()), ("seq", T.LongType()))
SCHEMAS: dict[str, T.StructType] = {
    "farm_output": _READINGS,
    "farm_history": _READINGS,
    "sensor_frames": _struct(
        ("device_id", _S), ("seq", T.LongType()), ("ts", _TS), ("kind", _S), ("b0", T.IntegerType()),
        ("b1", T.IntegerType()), ("ok", T.BooleanType()), ("flash_ok", T.BooleanType()), ("gateway_id", _S),
        ("received_at", _TS),
    ),
    "log_dumps": _struct(
        ("dump_id", T.LongType()), ("device_id", _S), ("dumped_at", _TS), ("uptime_hours", T.LongType()),
        ("layout", _S), ("content", T.BinaryType()),
    ),
    "lab_strengths": _struct(
        ("test_id", T.LongType()), ("mix_id", _S), ("device_id", _S), ("age_hours", T.LongType()),
        ("strength_mpa", T.DoubleType()), ("tested_at", _TS),
    ),
    "dev_projects": _struct(*[(c, _S) for c in (
        "DeveloperID", "ProjectID", "DeveloperName", "AlternateNames", "Country", "ProjectType", "Status",
        "Hectares", "EstimatedAnnualCredits", "LandTenure", "FPICStatus", "PrimaryContactName",
        "PrimaryContactEmail", "LastContactSnippet", "DocumentsNotes")]),
    "fund_investors": _struct(*[(c, _S) for c in (
        "InvestorID", "FundName", "RegionFocus", "TicketSizeCurrency", "TicketSizeMin", "TicketSizeMax",
        "SectorFocus", "PreferredStructures", "Restrictions", "PrimaryContactName", "PrimaryContactEmail",
        "InvestmentMandateText", "PriorInteractions", "Notes")]),
    "mail_messages": _struct(*[(c, _S) for c in ("EmailID", "Date", "From", "To", "Cc", "Subject", "Body")]),
    "meeting_transcripts": _struct(("TranscriptID", _S), ("TranscriptText", _S)),
    "products": _struct(
        ("id", _S), ("name", _S), ("description", _S), ("category", _S), ("subcategory", _S), ("brand", _S),
        ("sku", _S), ("image", _S), ("price", T.DecimalType(18, 2)), ("originalPrice", T.DecimalType(18, 2)),
        ("stock", T.IntegerType()), ("discount", T.DecimalType(5, 2)), ("rating", T.DoubleType()),
        ("reviewCount", T.IntegerType()), ("featured", T.BooleanType()), ("onSale", T.BooleanType()),
        ("images", T.ArrayType(_S)), ("features", T.ArrayType(_S)),
        ("specifications", T.MapType(_S, _S)), ("createdAt", _TS), ("updatedAt", _TS),
    ),
    "catalog_changes": _struct(
        ("id", _S), ("seq", T.LongType()), ("op", _S), ("name", _S), ("description", _S), ("category", _S),
        ("price", T.DecimalType(18, 2)), ("originalPrice", T.DecimalType(18, 2)), ("stock", T.IntegerType()),
        ("discount", T.DecimalType(5, 2)), ("featured", T.BooleanType()), ("onSale", T.BooleanType()),
        ("changedAt", _TS),
    ),
    "shop_users": _struct(
        ("id", _S), ("username", _S), ("email", _S), ("role", _S), ("phone", _S), ("address", _ADDRESS),
        ("cart", T.ArrayType(_struct(("product", _S), ("quantity", T.IntegerType())))),
        ("orderCount", T.IntegerType()), ("totalSpent", T.DecimalType(18, 2)), ("createdAt", _TS),
        ("updatedAt", _TS),
    ),
    "shop_orders": _struct(
        ("id", _S), ("orderNumber", _S), ("user", _S),
        ("items", T.ArrayType(_struct(
            ("product", _S), ("quantity", T.IntegerType()), ("price", T.DecimalType(18, 2)), ("name", _S),
            ("image", _S)))),
        ("totalAmount", T.DecimalType(18, 2)), ("shippingAddress", _ADDRESS), ("billingAddress", _ADDRESS),
        ("paymentMethod", _S), ("paymentStatus", _S), ("orderStatus", _S), ("trackingNumber", _S),
        ("notes", _S), ("createdAt", _TS), ("updatedAt", _TS),
    ),
    "events": _struct(
        ("event_id", T.LongType()), ("ts", T.TimestampNTZType()), ("user_id", T.LongType()),
        ("event_type", _S), ("value", T.DoubleType()), ("props", _S),
    ),
    "embeddings": _struct(("vec_id", T.LongType()), ("embedding", T.ArrayType(T.FloatType())), ("label", T.IntegerType())),
    "conversations": _struct(("conv_id", T.LongType()), ("turn", T.LongType()), ("role", _S), ("text", _S)),
}


def table_file(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read raw table ``name`` from folder ``root`` with its declared schema.

    ``events.ts`` is stored without a zone; it is read as such and taken as a
    UTC wall clock (the session zone is UTC) so every table shares one
    timestamp type.
    """
    configure(spark)
    schema = SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    df = reader.parquet(table_file(root, name))
    if name == "events":
        df = df.withColumn("ts", F.col("ts").cast(T.TimestampType()))
    return df
