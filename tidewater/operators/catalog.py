"""Catalog change log: inserts, partial updates and deletes applied to a snapshot.

Only the last insert-or-delete of an id decides whether it exists; updates
after it overlay their non-null values, column by column.  That makes the
merge a pair of aggregations per id instead of an ordered replay, and it is
idempotent: re-applying changes at or below the applied watermark is a no-op.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.ordering import nearest_known

VALUE_COLUMNS = ["name", "description", "category", "price", "originalPrice", "stock", "discount", "featured", "onSale"]
SEQ_BUCKET = 4096


def distinct_changes(changes: DataFrame) -> DataFrame:
    """One row per seq (replayed changes are copies)."""
    cols = [c for c in changes.columns if c != "seq"]
    return changes.groupBy("seq").agg(*[F.any_value(c).alias(c) for c in cols])


def _events(state: DataFrame, changes: DataFrame) -> DataFrame:
    """The state rows as inserts ordered before every change, then the changes."""
    base = state.select(
        "id",
        F.lit(None).cast("long").alias("seq"),
        F.lit(0).alias("_phase"),
        F.lit("insert").alias("op"),
        *VALUE_COLUMNS,
        F.col("last_seq").alias("_prior_seq"),
    )
    log = changes.select(
        "id", "seq", F.lit(1).alias("_phase"), "op", *VALUE_COLUMNS, F.lit(None).cast("long").alias("_prior_seq")
    )
    return base.unionByName(log)


def merge_changes(state: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply ``changes`` (id, seq, op, value columns) to ``state`` (id, value
    columns, last_seq).  Returns the ids present afterwards with their values
    and ``last_seq``, the seq of the last change applied to them."""
    ev = _events(state, changes)
    order = F.struct(F.col("_phase"), F.coalesce(F.col("seq"), F.lit(-1)).alias("s"))
    boundary = ev.where(F.col("op").isin("insert", "delete")).groupBy("id").agg(
        F.max(F.struct(order.alias("o"), F.col("op"), F.col("seq"), F.col("_prior_seq"), *VALUE_COLUMNS)).alias("_b")
    )
    live = boundary.where(F.col("_b.op") == "insert").select(
        "id",
        F.col("_b.o").alias("_bo"),
        F.coalesce(F.col("_b.seq"), F.col("_b._prior_seq")).alias("_bseq"),
        *[F.col(f"_b.{c}").alias(f"_b_{c}") for c in VALUE_COLUMNS],
    )
    later = ev.where(F.col("op") == "update").join(live.select("id", "_bo"), on="id").where(order > F.col("_bo"))
    overlay = later.groupBy("id").agg(
        F.max("seq").alias("_useq"),
        *[F.max(F.when(F.col(c).isNotNull(), F.struct(F.col("seq"), F.col(c).alias("v")))).alias(f"_u_{c}")
          for c in VALUE_COLUMNS],
    )
    out = live.join(overlay, on="id", how="left")
    return out.select(
        "id",
        *[F.coalesce(F.col(f"_u_{c}.v"), F.col(f"_b_{c}")).alias(c) for c in VALUE_COLUMNS],
        F.coalesce(F.col("_useq"), F.col("_bseq")).alias("last_seq"),
    )


def absent_hits(state: DataFrame, changes: DataFrame) -> DataFrame:
    """Updates and deletes that found their id absent (and so changed nothing)."""
    ev = _events(state, changes).withColumn("_o", F.coalesce(F.col("seq"), F.lit(-1)))
    ev = ev.withColumn("_b", F.floor(F.col("_o") / SEQ_BUCKET)).withColumn(
        "_boundary", F.when(F.col("op").isin("insert", "delete"), F.col("op"))
    )
    prev = nearest_known(ev, ["id"], "_o", "_boundary", "_b", "_before", inclusive=False)
    present: Column = F.coalesce(F.col("_before") == "insert", F.lit(False))
    return prev.where((F.col("_phase") == 1) & F.col("op").isin("update", "delete") & ~present).select("id", "seq", "op")


def snapshot_state(products: DataFrame) -> DataFrame:
    """The catalog snapshot as merge state (no change applied yet)."""
    return products.select("id", *VALUE_COLUMNS, F.lit(None).cast("long").alias("last_seq"))
