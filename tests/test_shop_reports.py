"""The sales report and the import of exported documents, on made-up shop rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from support import assert_same_rows, duck_query
from pyspark.sql import functions as F

from tidewater.plans import shop_reports as reports
from tidewater.session import table_path
from tidewater.sources.tables import SCHEMAS


def rows_of(spark, table, rows):
    """Rows given by column name; all other columns are null."""
    names = SCHEMAS[table].names
    return spark.createDataFrame([tuple(row.get(n) for n in names) for row in rows], SCHEMAS[table])


def item(product, quantity, price):
    return (product, quantity, None if price is None else Decimal(price), None, None)


def test_sales_of_paid_orders_by_month_and_category(spark):
    june, july = dt.datetime(2024, 6, 30, 23, 59), dt.datetime(2024, 7, 1)
    orders = rows_of(spark, "shop_orders", [
        {"id": "1", "user": "a", "createdAt": june, "paymentStatus": "completed",
         "items": [item("saw", 2, "10.50"), item("saw", 1, "9.00"), item("gone", 1, "5.00")]},
        {"id": "2", "user": "a", "createdAt": june, "paymentStatus": "completed", "items": [item("axe", None, "7.00")]},
        {"id": "3", "user": None, "createdAt": july, "paymentStatus": "completed", "items": [item("axe", 3, None)]},
        {"id": "4", "user": "b", "createdAt": june, "paymentStatus": "pending", "items": [item("saw", 9, "1.00")]},
        {"id": "5", "user": "b", "createdAt": june, "paymentStatus": "completed", "items": []},
    ])
    products = rows_of(spark, "products", [{"id": "saw", "category": "Tools"}, {"id": "axe", "category": "Tools"}])
    found = {(r.month.month, r.category): tuple(r)[2:] for r in reports.category_sales(orders, products).collect()}
    assert found == {
        (6, "Tools"): (2, 1, 3, Decimal("30.00")),
        (6, None): (1, 1, 1, Decimal("5.00")),
        (7, "Tools"): (1, 0, 3, Decimal("0.00")),
    }


def test_sales_equal_sql(spark, sf001):
    found = reports.monthly_category_sales(spark, sf001).toPandas()
    assert_same_rows(found, duck_query(sf001, reports.MONTHLY_CATEGORY_SALES_SQL), ["month", "category"])


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("shop"))
    good = {"name": " Saw ", "description": "cuts", "price": Decimal("5.00"), "category": "Tools"}
    tables = {
        "products": [{"id": "1", **good, "brand": "Acme"}, {"id": "2", **good, "price": Decimal("-1.00")}],
        "shop_users": [
            {"id": "u", "username": "anna", "email": " Anna@x.org", "role": "user", "cart": []},
            {"id": "u", "username": "anna", "email": " Anna@x.org", "role": "user", "cart": []},
            {"id": "v", "username": "al", "email": "al@x.org", "role": "user", "cart": []},
        ],
        "shop_orders": [],
    }
    for name, rows in tables.items():
        rows_of(spark, name, rows).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_every_document_is_stored_or_quarantined(spark, shop):
    for _ in range(2):  # a rerun leaves the same tables
        counts = {r.collection: tuple(r)[1:] for r in reports.shop_import_run(spark, shop).collect()}
        assert counts == {"products": (2, 1, 1), "users": (2, 1, 1), "orders": (0, 0, 0)}
        product = spark.read.parquet(table_path(spark, "import/products")).first()
        assert (product.id, product.name, product.stock, product.brand) == ("1", "Saw", 0, "Acme")
        user = spark.read.parquet(table_path(spark, "import/users")).first()
        assert (user.id, user.email, user.orderCount) == ("u", "anna@x.org", 0)
        bad = spark.read.parquet(table_path(spark, "import/products_quarantine")).select("id", F.col("violations")).first()
        assert tuple(bad) == ("2", ["price_negative"])
