"""Shop jobs over whole collections: the monthly sales report and the import of exported documents."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import commerce as cm
from tidewater.session import table_path
from tidewater.sources.sinks import write_table
from tidewater.sources.tables import read_table


def category_sales(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Orders, customers, units and revenue per month and product category of paid orders.

    Revenue is what was charged for the items, without shipping and tax; a
    missing price or quantity counts as 0.  Items of products that are gone
    or have no category form a row of their own.
    """
    quantity = F.coalesce("item.quantity", F.lit(0))
    items = orders.where(F.col("paymentStatus") == "completed").select(
        "id",
        "user",
        F.trunc("createdAt", "month").alias("month"),
        F.explode("items").alias("item"),
    ).select(
        "id", "user", "month", F.col("item.product").alias("product"), quantity.alias("units"),
        (F.coalesce("item.price", F.lit(0).cast("decimal(18,2)")) * quantity).alias("revenue"),
    )
    categories = products.select(F.col("id").alias("product"), "category")
    # One row per order and category first, so that customers are the only thing left to tell apart.
    per_order = items.join(categories, "product", "left").groupBy("month", "category", "id").agg(
        F.first("user").alias("user"), F.sum("units").alias("units"), F.sum("revenue").alias("revenue")
    )
    return per_order.groupBy("month", "category").agg(
        F.count("*").alias("n_orders"),
        F.count_distinct("user").alias("n_customers"),
        F.sum("units").alias("units"),
        F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
    )


def monthly_category_sales(spark: SparkSession, root: str) -> DataFrame:
    """The shop's sales report by month and category."""
    return category_sales(read_table(spark, root, "shop_orders"), read_table(spark, root, "products"))


def shop_import_run(spark: SparkSession, root: str) -> DataFrame:
    """Import the exported collections: documents that keep the shop's rules are
    stored with declared defaults applied, all others go to quarantine with
    their violations.  Returns the counts per collection.  Every table is
    replaced whole, so a rerun on the same input leaves the same tables."""
    collections = {
        "products": ("products", cm.validate_products, cm.normalize_documents),
        "users": ("shop_users", cm.validate_users, cm.normalize_users),
        "orders": ("shop_orders", cm.validate_orders, cm.normalize_orders),
    }
    counts = []
    for name, (table, validate, normalize) in collections.items():
        documents = read_table(spark, root, table).dropDuplicates(["id"])
        checked = write_table(validate(documents).select("id", "violations", "valid"), table_path(spark, f"import/{name}_checks"))
        good = documents.join(checked.where("valid"), "id", "left_semi")
        rest = [c for c in documents.columns if c not in normalize(documents).columns]
        write_table(normalize(good, rest), table_path(spark, f"import/{name}"))
        write_table(documents.join(checked.where("not valid").drop("valid"), "id"), table_path(spark, f"import/{name}_quarantine"))
        counts.append(checked.agg(
            F.lit(name).alias("collection"),
            F.count("*").alias("n_documents"),
            F.count_if("valid").alias("n_valid"),
            F.count_if(~F.col("valid")).alias("n_quarantined"),
        ))
    return reduce(DataFrame.unionByName, counts)


MONTHLY_CATEGORY_SALES_SQL = """
WITH items AS (
    SELECT o.id, o."user", date_trunc('month', o.createdAt)::DATE AS month, UNNEST(o.items) AS item
    FROM shop_orders o WHERE o.paymentStatus = 'completed'
)
SELECT month, p.category, COUNT(DISTINCT items.id) AS n_orders, COUNT(DISTINCT items."user") AS n_customers,
       SUM(COALESCE(item.quantity, 0))::BIGINT AS units,
       SUM(COALESCE(item.price, 0)::DECIMAL(18,2) * COALESCE(item.quantity, 0))::DECIMAL(38,2) AS revenue
FROM items LEFT JOIN products p ON p.id = item.product
GROUP BY ALL
"""
