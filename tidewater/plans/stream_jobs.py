"""Streaming jobs: each takes (spark, folder of raw tables), runs its stream
over what is available (resuming from its checkpoint) and returns the
resulting table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.session import input_tag
from tidewater.sources.tables import read_table
from tidewater.streaming import shop, telemetry
from tidewater.streaming.common import stream_home, table_stream


def maturity_stream(spark: SparkSession, root: str) -> DataFrame:
    """Maturity curves kept up to date from the frame stream."""
    frames = table_stream(spark, root, "sensor_frames")
    return telemetry.run_maturity_stream(spark, frames, stream_home(spark, "maturity", input_tag(root)))


def hourly_temperature_stream(spark: SparkSession, root: str) -> DataFrame:
    """Event-time hourly temperature and maturity increment with a 2 h allowance."""
    frames = table_stream(spark, root, "sensor_frames")
    return telemetry.run_hourly_stream(spark, frames, stream_home(spark, "hourly", input_tag(root)))


def customer_totals_stream(spark: SparkSession, root: str) -> DataFrame:
    """Running order count and spend per customer from the order stream."""
    orders = table_stream(spark, root, "shop_orders")
    return shop.run_customer_totals(spark, orders, stream_home(spark, "customer_totals", input_tag(root)))


def inventory_ledger_stream(spark: SparkSession, root: str) -> DataFrame:
    """The stock ledger maintained from the order stream."""
    orders = table_stream(spark, root, "shop_orders")
    products = read_table(spark, root, "products")
    return shop.run_inventory_ledger(spark, orders, products, stream_home(spark, "ledger", input_tag(root)))


def health_stream(spark: SparkSession, root: str) -> DataFrame:
    """Live sensor and flash disconnect/reconnect alerts from the frame stream."""
    frames = table_stream(spark, root, "sensor_frames")
    return telemetry.run_health_stream(spark, frames, stream_home(spark, "health", input_tag(root)))
