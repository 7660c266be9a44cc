"""Small cases worked out by hand; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidewater.operators import commerce as cm
from tidewater.operators import telemetry as tm
from tidewater.plans import series_jobs


def cart(spark, price, discount):
    users = spark.createDataFrame([("u", [("p", 1)])], "id string, cart array<struct<product: string, quantity: int>>")
    product = [("p", "Saw", Decimal(price), Decimal(discount), True, 5)]
    kind = "id string, name string, price decimal(18,2), discount decimal(5,2), onSale boolean, stock int"
    return users, spark.createDataFrame(product, kind)


def test_tax_is_rounded_once(spark):
    row = cm.price_carts(*cart(spark, "1.21", "1.86")).first()
    assert (row.subtotal, row.tax) == (Decimal("1.19"), Decimal("0.09"))  # 0.0949995 before rounding


def test_order_total_is_exact(spark):
    assert cm.build_orders(*cart(spark, "10.01", "12.34")).first().totalAmount == Decimal("59.47674728")


def hourly(values):
    return [("s", dt.datetime(2022, 1, 1) + dt.timedelta(hours=i), float(v)) for i, v in enumerate(values)]


def test_the_copy_that_arrived_first_counts_whole(spark):
    at = dt.datetime(2024, 1, 1)
    kind = (
        "device_id string, seq long, received_at timestamp, gateway_id string, ts timestamp, kind string, "
        "b0 int, b1 int, ok boolean, flash_ok boolean"
    )
    copies = [
        ("d", 1, at + dt.timedelta(minutes=m), g, at, "tick", b, b, ok, not ok) for m, g, b, ok in ((5, "a", 1, True), (1, "b", 9, False))
    ]
    row = tm.distinct_frames(spark.createDataFrame(copies, kind)).first()
    assert (row.gateway_id, row.b0, row.b1, row.ok, row.flash_ok) == ("b", 9, 9, False, True)


def test_user_rules(spark):
    kind = (
        "id string, username string, email string, role string, "
        "cart array<struct<product: string, quantity: int>>, orderCount int, totalSpent decimal(18,2)"
    )
    rows = [
        ("1", "ann", " Ann@x.org", "user", [("p", None)], None, None),
        ("2", "ann ", "ann@x.org", None, [("p", 0)], 2, None),
        ("3", "bo", None, "Admin", None, 0, None),
        ("3", "bo", None, "Admin", None, 0, None),
        ("4", " ", "", "admin", [], 0, None),
    ]
    users = spark.createDataFrame(rows, kind)
    got = {r.id: r.violations for r in cm.validate_users(users).collect()}
    assert got == {
        "1": ["username_duplicate", "email_duplicate"],
        "2": ["role_enum", "cart_quantity_min", "username_duplicate", "email_duplicate"],
        "3": ["email_required", "username_short", "role_enum"],
        "4": ["username_required", "email_required"],
    }
    clean = cm.normalize_users(users)
    first = clean.where("id = '1'").first()
    assert (first.username, first.email, first.orderCount, first.cart[0].quantity) == ("ann", "ann@x.org", 0, 1)
    assert cm.normalize_users(clean).exceptAll(clean).isEmpty() and clean.count() == 4


@pytest.fixture(scope="module")
def farm(tmp_path_factory):
    """A series with training years and one that starts after them."""
    rng, rows = np.random.default_rng(4), []
    for series, start in (("long", "2019-06-01"), ("late", "2021-06-01")):
        ts = pd.date_range(start, "2022-12-31 23:00", freq="h", tz="UTC")
        value = np.zeros(len(ts))
        for i in range(1, len(ts)):
            value[i] = 0.8 * value[i - 1] + rng.normal(0, 0.05)
        rows.append(pd.DataFrame({"series_id": series, "ts": ts, "value": np.clip(value + 0.5, 0, 1)}))
    folder = tmp_path_factory.mktemp("farm")
    frame = pd.concat(rows).astype({"ts": "datetime64[us, UTC]"})
    frame.to_parquet(folder / "farm_output.parquet", index=False)
    return str(folder)


def test_models_use_training_years_only(spark, farm):
    models = {r.series_id: r for r in series_jobs.arima_hourly_models(spark, farm).collect()}
    assert (models["late"].n_train, models["late"].p, models["late"].aic) == (0, None, None)
    assert models["long"].n_train == (dt.date(2021, 1, 1) - dt.date(2019, 6, 1)).days * 24
    assert 0.05**2 * 0.9 < models["long"].sigma2 < 0.05**2 * 2  # daily means chose the order, not the hours
    scores = {r.series_id: r for r in series_jobs.arima_one_step_backtest(spark, farm).collect()}
    seasons = series_jobs.arima_errors_by_season(spark, farm)
    assert scores["late"].mae is None and seasons.where(F.col("series_id") == "late").isEmpty()
    assert seasons.agg(F.sum("n")).first()[0] == scores["long"].n and seasons.count() == 4
