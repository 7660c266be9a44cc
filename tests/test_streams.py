"""Streams against their batch forms, including a stop and restart in the
middle of the input (the input is cut into files by arrival time)."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from support import assert_same_rows, duck_query
from tidewater.operators import commerce as cm
from tidewater.operators import telemetry as tm
from tidewater.plans import stream_sql
from tidewater.sources.tables import read_table
from tidewater.streaming import shop, telemetry
from tidewater.streaming.common import KeyedTable, table_stream


def _split(df, order_col, parts, folder, name):
    """Write ``df`` as ``parts`` files in ``order_col`` order under folder/name."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    target = os.path.join(folder, name)
    for p in range(1, parts + 1):
        ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, "staging", f"{p:03d}"))
    os.makedirs(target, exist_ok=True)
    return target


def _publish(folder, name, p):
    """Move staged part ``p`` into the streamed folder (as a new file)."""
    src = os.path.join(folder, "staging", f"{p:03d}")
    for f in os.listdir(src):
        if f.endswith(".parquet"):
            os.rename(os.path.join(src, f), os.path.join(folder, name, f"{p:03d}-{f}"))


def test_maturity_stream_with_restart_equals_batch(spark, sf001):
    frames = read_table(spark, sf001, "sensor_frames")
    work = tempfile.mkdtemp(prefix="stream-")
    _split(frames, "received_at", 4, work, "sensor_frames")
    home = os.path.join(work, "home")
    for p in (1, 2):
        _publish(work, "sensor_frames", p)
    telemetry.run_maturity_stream(spark, table_stream(spark, work, "sensor_frames", max_files=1), home)
    for p in (3, 4):
        _publish(work, "sensor_frames", p)
    got = telemetry.run_maturity_stream(spark, table_stream(spark, work, "sensor_frames", max_files=1), home)
    want = tm.maturity_curves(tm.decode_frames(frames))
    assert got.count() == want.count()
    assert_same_rows(got.toPandas(), want.toPandas(), ["device_id", "session", "hour"], rel=1e-9, abs_tol=1e-9)


def test_hourly_stream_equals_batch_rule(spark, sf001):
    frames = read_table(spark, sf001, "sensor_frames")
    work = tempfile.mkdtemp(prefix="stream-")
    _split(frames, "received_at", 3, work, "sensor_frames")
    home = os.path.join(work, "home")
    for p in (1, 2, 3):
        _publish(work, "sensor_frames", p)
    got = telemetry.run_hourly_stream(spark, table_stream(spark, work, "sensor_frames", max_files=1), home)
    want = duck_query(sf001, stream_sql.HOURLY_TEMPERATURE_STREAM_SQL)
    assert_same_rows(got.toPandas(), want, ["device_id", "window_start"], rel=1e-9, abs_tol=1e-9)


def test_a_late_copy_of_a_frame_that_was_on_time_is_not_reported(spark):
    # Made-up frames: 1 is on time and repeated late, 2 arrives late twice, 3 is on time.
    rows = [(1, "10:10"), (1, "15:00"), (2, "14:00"), (2, "16:00"), (3, "12:59")]
    frames = spark.createDataFrame(
        [("d", seq, "tick", "2024-05-01 10:05:00", f"2024-05-01 {at}:00") for seq, at in rows],
        "device_id string, seq long, kind string, ts string, received_at string",
    )
    frames = frames.select(
        "device_id", "seq", "kind", F.col("ts").cast("timestamp"), F.col("received_at").cast("timestamp"),
        F.lit(True).alias("ok"), F.lit(1).alias("b0"), F.lit(64).alias("b1"),
    )
    work = tempfile.mkdtemp(prefix="stream-")
    frames.repartition(3, "received_at").write.parquet(os.path.join(work, "in"))
    home = os.path.join(work, "home")
    stream = spark.readStream.schema(frames.schema).option("maxFilesPerTrigger", 1).parquet(os.path.join(work, "in"))
    hours = telemetry.run_hourly_stream(spark, stream, home).collect()
    assert [h.n for h in hours] == [2]
    assert [r.late_frames for r in spark.read.parquet(f"{home}/late_report").collect()] == [1]


def test_customer_totals_stream_equals_batch(spark, sf001):
    orders = read_table(spark, sf001, "shop_orders")
    work = tempfile.mkdtemp(prefix="stream-")
    _split(orders, "createdAt", 3, work, "shop_orders")
    home = os.path.join(work, "home")
    _publish(work, "shop_orders", 1)
    shop.run_customer_totals(spark, table_stream(spark, work, "shop_orders", max_files=1), home)
    for p in (2, 3):
        _publish(work, "shop_orders", p)
    got = shop.run_customer_totals(spark, table_stream(spark, work, "shop_orders", max_files=1), home)
    want = duck_query(sf001, stream_sql.CUSTOMER_TOTALS_STREAM_SQL)
    assert_same_rows(got.toPandas(), want, ["user"])


def test_ledger_stream_with_restart_equals_batch(spark, sf001):
    orders = read_table(spark, sf001, "shop_orders")
    products = read_table(spark, sf001, "products")
    work = tempfile.mkdtemp(prefix="stream-")
    _split(orders, "createdAt", 4, work, "shop_orders")
    home = os.path.join(work, "home")
    for p in (1, 2):
        _publish(work, "shop_orders", p)
    shop.run_inventory_ledger(spark, table_stream(spark, work, "shop_orders", max_files=1), products, home)
    for p in (3, 4):
        _publish(work, "shop_orders", p)
    got = shop.run_inventory_ledger(spark, table_stream(spark, work, "shop_orders", max_files=1), products, home)
    want = cm.allocate_stock(cm.order_items(orders), products, ["createdAt", "order_id", "position"])
    assert_same_rows(got.toPandas(), want.toPandas(), ["order_id", "position"])
    assert got.where(F.col("remaining_after") < 0).count() == 0


def test_health_stream_with_restart_equals_batch(spark, sf001):
    frames = read_table(spark, sf001, "sensor_frames")
    work = tempfile.mkdtemp(prefix="stream-")
    _split(frames, "received_at", 4, work, "sensor_frames")
    home = os.path.join(work, "home")
    for p in (1, 2):
        _publish(work, "sensor_frames", p)
    telemetry.run_health_stream(spark, table_stream(spark, work, "sensor_frames", max_files=1), home)
    for p in (3, 4):
        _publish(work, "sensor_frames", p)
    got = telemetry.run_health_stream(spark, table_stream(spark, work, "sensor_frames", max_files=1), home)
    want = tm.health_transitions(tm.decode_frames(frames))
    assert got.count() > 0
    assert_same_rows(got.toPandas(), want.toPandas(), ["device_id", "component", "seq"])


def test_a_batch_rewrites_only_the_parts_of_its_keys(spark):
    home = tempfile.mkdtemp(prefix="tidewater-test-")
    table = KeyedTable(spark, home, ["user"], parts=8)
    table.upsert(spark.range(200).select(F.col("id").cast("string").alias("user"), F.lit(0).alias("n")), 0)
    before = set(table.current().inputFiles())
    one = spark.createDataFrame([("7", 1)], "user string, n int")
    for _ in range(2):  # the second time as a retry after a failure
        KeyedTable(spark, home, ["user"]).upsert(one, 1)
        after = set(table.current().inputFiles())
        assert len(before) == 8 and len(before - after) == 1 and len(after - before) == 1
        assert {r.user: r.n for r in table.current().collect()} == {str(i): int(i == 7) for i in range(200)}


def test_shuffled_cart_events_give_the_carts_of_ordered_ones(spark):
    rnd = random.Random(5)
    start = dt.datetime(2024, 1, 1)
    ops = ["add", "add", "add", "set", "remove", "checkout"]
    # Shop events made up for this test, one a minute; each arrives up to 50 minutes late.
    events = [
        (rnd.choice("abc"), i, start + dt.timedelta(minutes=i), rnd.choice(ops), rnd.choice("pqr"), rnd.randint(1, 4)) for i in range(400)
    ]
    stock = {"p": 6, "q": 3}
    want = {}
    for user, _, _, op, product, quantity in events:
        lines, counts = want.setdefault(user, ({}, [0, 0]))
        counts[0] += 1
        counts[1] += not shop.fold_cart(lines, op, product, quantity, stock.get(product))
    arrived = sorted(events, key=lambda e: e[1] + rnd.randint(0, 50))
    assert arrived != events
    home = tempfile.mkdtemp(prefix="tidewater-test-")
    kind = "user string, seq long, at timestamp, op string, product string, quantity long"
    source = spark.readStream.schema(kind).option("maxFilesPerTrigger", 1).parquet(f"{home}/in/*")
    products = spark.createDataFrame(list(stock.items()), "id string, stock int")
    for part in range(5):
        spark.createDataFrame(arrived[part * 80 : part * 80 + 80], kind).coalesce(1).write.parquet(f"{home}/in/{part}")
        if part in (2, 4):  # stopped and started again in between
            carts = shop.run_cart_state(spark, source, products, f"{home}/out").collect()
    got = {r.user: ({x.product: x.quantity for x in r.cart}, [r.n_events, r.n_refused]) for r in carts}
    assert got == want
