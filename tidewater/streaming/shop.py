"""Streaming shop jobs: running customer totals, in-order stock allocation and live carts."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidewater.streaming.common import KeyedTable, append_batch, read_appended

TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("user", T.StringType()),
        T.StructField("n_orders", T.LongType()),
        T.StructField("total_spent", T.DecimalType(28, 2)),
        T.StructField("last_order_at", T.TimestampType()),
    ]
)


def run_customer_totals(spark: SparkSession, orders: DataFrame, home: str) -> DataFrame:
    """Running order count, total spent and last order time per customer.

    Each order id counts once (replayed orders are dropped by keyed state).
    The aggregate state lives in the checkpoint; every micro-batch upserts
    the customers it changed into a table keyed by user.
    """
    totals = (
        orders.where(F.col("user").isNotNull())
        .dropDuplicates(["id"])
        .groupBy("user")
        .agg(
            F.count(F.lit(1)).alias("n_orders"),
            F.sum("totalAmount").cast(T.DecimalType(28, 2)).alias("total_spent"),
            F.max("createdAt").alias("last_order_at"),
        )
    )
    table = KeyedTable(spark, f"{home}/totals", ["user"])
    q = (
        totals.writeStream.outputMode("update")
        .foreachBatch(lambda b, i: table.upsert(b, i))
        .option("checkpointLocation", f"{home}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    cur = table.current()
    return cur if cur is not None else spark.createDataFrame([], TOTALS_SCHEMA)


LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("product", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("accepted", T.BooleanType()),
        T.StructField("remaining_after", T.LongType()),
    ]
)
STOCK_STATE = T.StructType([T.StructField("remaining", T.LongType())])


def _allocate(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    lines = pd.concat(list(batches), ignore_index=True).sort_values(["createdAt", "order_id", "position"])
    remaining = int(state.get[0]) if state.exists else int(lines["start"].iloc[0])
    accepted, after = [], []
    for q in lines["quantity"]:
        ok = q is not None and not pd.isna(q) and 1 <= q <= remaining
        if ok:
            remaining -= int(q)
        accepted.append(bool(ok))
        after.append(remaining)
    state.update((remaining,))
    yield pd.DataFrame(
        {
            "order_id": lines["order_id"].to_numpy(),
            "position": lines["position"].to_numpy(),
            "product": lines["product"].to_numpy(),
            "quantity": lines["quantity"].to_numpy(),
            "accepted": accepted,
            "remaining_after": after,
        }
    )


def run_inventory_ledger(spark: SparkSession, orders: DataFrame, products: DataFrame, home: str) -> DataFrame:
    """Allocate stock to order lines as orders stream in (createdAt order).

    Remaining stock per product is keyed state in the checkpoint, so a resumed
    run continues from the last committed batch and never allocates a line
    twice.  Each batch's decisions go to a folder per batch id.
    """
    stock = products.select(
        F.col("id").alias("product"), F.greatest(F.coalesce(F.col("stock"), F.lit(0)), F.lit(0)).cast("long").alias("start")
    )
    lines = orders.select(
        F.col("id").alias("order_id"), "createdAt", F.posexplode("items").alias("position", "it")
    ).select(
        "order_id", "createdAt", F.col("position").cast("int"), F.col("it.product").alias("product"),
        F.col("it.quantity").alias("quantity"),
    )
    known = lines.where(F.col("product").isNotNull()).join(stock, on="product", how="left").withColumn(
        "start", F.coalesce(F.col("start"), F.lit(0).cast("long"))
    )
    decided = known.groupBy("product").applyInPandasWithState(
        _allocate, LEDGER_SCHEMA, STOCK_STATE, "append", GroupStateTimeout.NoTimeout
    )
    orphans = lines.where(F.col("product").isNull()).select(
        "order_id", "position", "product", "quantity", F.lit(False).alias("accepted"),
        F.lit(0).cast("long").alias("remaining_after"),
    )
    out_dir = f"{home}/lines"
    q1 = (
        decided.writeStream.foreachBatch(lambda b, i: append_batch(b, i, out_dir))
        .option("checkpointLocation", f"{home}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q1.awaitTermination()
    orphan_dir = f"{home}/orphans"
    q2 = (
        orphans.writeStream.foreachBatch(lambda b, i: append_batch(b, i, orphan_dir))
        .option("checkpointLocation", f"{home}/checkpoint_orphans")
        .trigger(availableNow=True)
        .start()
    )
    q2.awaitTermination()
    return read_appended(spark, out_dir, LEDGER_SCHEMA).unionByName(read_appended(spark, orphan_dir, LEDGER_SCHEMA))


CART_LINES = T.ArrayType(T.StructType([T.StructField("product", T.StringType()), T.StructField("quantity", T.LongType())]))
CART_EVENT = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("at_ms", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("product", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("stock", T.LongType()),
    ]
)
CART_STATE = T.StructType(
    [
        T.StructField("lines", CART_LINES),
        T.StructField("events", T.LongType()),
        T.StructField("refused", T.LongType()),
        T.StructField("waiting", T.ArrayType(CART_EVENT)),
    ]
)
CART_SCHEMA = T.StructType(
    [
        T.StructField("user", T.StringType()),
        T.StructField("cart", CART_LINES),
        T.StructField("n_events", T.LongType()),
        T.StructField("n_refused", T.LongType()),
    ]
)


def fold_cart(lines: dict, op: str, product, quantity, stock) -> bool:
    """Apply one cart event to ``lines`` (product -> quantity); returns False
    when the store refuses it.  add accumulates (default 1) within stock and
    needs a known product; set needs an existing line and 1 <= qty <= stock;
    remove drops a line; clear and checkout empty the cart."""
    if op in ("clear", "checkout"):
        lines.clear()
        return True
    if op == "remove":
        lines.pop(product, None)
        return True
    known = stock is not None
    level = int(stock) if known else 0
    if op == "add":
        qty = 1 if quantity is None else int(quantity)
        new = lines.get(product, 0) + qty
        if not known or qty < 1 or new > level:
            return False
        lines[product] = new
        return True
    if op == "set":
        if product not in lines or quantity is None or not 1 <= int(quantity) <= level:
            return False
        lines[product] = int(quantity)
        return True
    return False


def _cart_user(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Fold one user's events in ``seq`` order.  Events newer than the
    watermark stay in the state, so that one arriving later can still take
    its place among them; the cart returned includes them."""
    saved, n, refused, waiting = state.get if state.exists else ([], 0, 0, [])
    lines = {r[0]: int(r[1]) for r in saved or []}
    held = [tuple(e) for e in waiting or []]
    for batch in batches:
        # Pandas holds integers with gaps as floats, which an integer field of the state would lose.
        for event in batch[CART_EVENT.names].itertuples(index=False, name=None):
            held.append(tuple(None if pd.isna(v) else v if isinstance(v, str) else int(v) for v in event))
    held.sort(key=lambda e: (e[0] is None, e[0] or 0))  # events without a number come last
    settled = 0
    while settled < len(held) and held[settled][1] <= state.getCurrentWatermarkMs():
        refused += not fold_cart(lines, *held[settled][2:])
        settled += 1
    n, held = n + settled, held[settled:]
    state.update((list(lines.items()), n, refused, held))
    for event in held:
        refused += not fold_cart(lines, *event[2:])
    yield pd.DataFrame({"user": [key[0]], "cart": [list(lines.items())], "n_events": [n + len(held)], "n_refused": [refused]})


def run_cart_state(spark: SparkSession, events: DataFrame, products: DataFrame, home: str, allowance: str = "1 hour") -> DataFrame:
    """Live cart per user from a cart event stream (``user, seq, at, op,
    product, quantity``) checked against catalog stock; the latest cart of
    each user is upserted into a keyed table every micro-batch.

    Events count in ``seq`` order even if they arrive in another, as long as
    they come no more than ``allowance`` of event time (``at``) behind the
    newest; a later one, or one without a time, is applied after those already
    settled."""
    stock = products.select(F.col("id").alias("product"), F.coalesce(F.col("stock"), F.lit(0)).cast("long").alias("stock"))
    joined = events.withWatermark("at", allowance).join(stock, on="product", how="left").select(
        "user", "at", "seq", F.coalesce(F.unix_millis("at"), F.lit(0)).alias("at_ms"), "op", "product", F.col("quantity").cast("long").alias("quantity"), "stock"
    )
    carts = joined.groupBy("user").applyInPandasWithState(
        _cart_user, CART_SCHEMA, CART_STATE, "update", GroupStateTimeout.NoTimeout
    )
    table = KeyedTable(spark, f"{home}/carts", ["user"])
    q = (
        carts.writeStream.outputMode("update")
        .foreachBatch(lambda b, i: table.upsert(b, i))
        .option("checkpointLocation", f"{home}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    cur = table.current()
    return cur if cur is not None else spark.createDataFrame([], CART_SCHEMA)
