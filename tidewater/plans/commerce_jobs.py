"""Online-shop jobs: each takes (spark, folder of raw tables) and returns its
result DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import catalog as cg
from tidewater.operators import commerce as cm
from tidewater.session import input_tag, path_exists, table_path
from tidewater.sources.sinks import write_table
from tidewater.sources.tables import read_table


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def sale_prices(spark: SparkSession, root: str) -> DataFrame:
    """Current selling price of every product."""
    p = _t(spark, root, "products")
    return cm.with_sale_price(p).select("id", "price", "sale_price")


def stock_status(spark: SparkSession, root: str) -> DataFrame:
    """Stock band and low-stock alert of every product."""
    p = _t(spark, root, "products")
    band, alert = cm.stock_band(F.col("stock"))
    return p.select("id", "stock", band.alias("band"), alert.alias("alert"))


def price_user_carts(spark: SparkSession, root: str) -> DataFrame:
    """Every saved cart priced with subtotal, shipping, tax and total."""
    return cm.price_carts(_t(spark, root, "shop_users"), _t(spark, root, "products"))


def build_orders_from_carts(spark: SparkSession, root: str) -> DataFrame:
    """Every non-empty cart as an accepted or rejected order."""
    return cm.build_orders(_t(spark, root, "shop_users"), _t(spark, root, "products"))


def assign_business_keys(spark: SparkSession, root: str) -> DataFrame:
    """Repeatable business keys for orders and SKU-less products."""
    return cm.business_keys(_t(spark, root, "shop_orders"), _t(spark, root, "products"))


def catalog_search(spark: SparkSession, root: str) -> DataFrame:
    """Storefront searches: a text pattern, a category sale shelf and a featured category."""
    return cm.search_catalog(
        _t(spark, root, "products"),
        {
            "text_pro": cm.text_pattern(["name", "description", "category", "brand"], "pro"),
            "garden_sale": (F.col("category") == "Garden") & F.col("onSale") & (F.col("discount") > 0),
            "featured_tools": (F.col("category") == "Tools") & F.col("featured"),
        },
    )


def product_text_search(spark: SparkSession, root: str) -> DataFrame:
    """Admin literal substring search over name, description, brand and SKU."""
    return cm.literal_search(
        _t(spark, root, "products"), ["name", "description", "brand", "sku"], ["heavy-duty", "½-inch", "co."]
    )


def category_product_counts(spark: SparkSession, root: str) -> DataFrame:
    """Product count of every store category, zeros included."""
    return cm.category_counts(_t(spark, root, "products"))


def customer_order_counts(spark: SparkSession, root: str) -> DataFrame:
    """Order count of every registered user, zeros included."""
    return cm.order_counts(_t(spark, root, "shop_users"), _t(spark, root, "shop_orders"))


def enrich_order_items(spark: SparkSession, root: str) -> DataFrame:
    """Order items with customer display fields and product details."""
    return cm.enrich_items(_t(spark, root, "shop_orders"), _t(spark, root, "shop_users"), _t(spark, root, "products"))


def lookup_order_products(spark: SparkSession, root: str) -> DataFrame:
    """Products referenced by orders, flagged when gone from the catalog."""
    return cm.lookup_products(_t(spark, root, "shop_orders"), _t(spark, root, "products"))


def newest_orders_per_user(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's five newest orders."""
    return cm.newest_orders(_t(spark, root, "shop_orders"))


def normalize_catalog_documents(spark: SparkSession, root: str) -> DataFrame:
    """Product documents with schema defaults applied and names trimmed."""
    return cm.normalize_documents(_t(spark, root, "products"))


def normalize_user_documents(spark: SparkSession, root: str) -> DataFrame:
    """User accounts with schema defaults applied, names and emails trimmed."""
    return cm.normalize_users(_t(spark, root, "shop_users"))


def normalize_order_documents(spark: SparkSession, root: str) -> DataFrame:
    """Orders with default statuses and the billing address filled in."""
    return cm.normalize_orders(_t(spark, root, "shop_orders"))


def orders_for_viewers(spark: SparkSession, root: str) -> DataFrame:
    """Order history per viewer: own orders, or every order for admins."""
    return cm.orders_for_viewers(_t(spark, root, "shop_orders"), _t(spark, root, "shop_users"))


def paginate_catalog(spark: SparkSession, root: str, page_no: int = 3, size: int = 12) -> DataFrame:
    """Page 3 of the catalog (12 per page), newest first."""
    return cm.page(_t(spark, root, "products"), page_no, size)


def storefront_shelves(spark: SparkSession, root: str) -> DataFrame:
    """First eight featured and first eight on-sale products."""
    return cm.shelves(_t(spark, root, "products"))


def screen_registrations(spark: SparkSession, root: str) -> DataFrame:
    """Registrations screened for taken emails and usernames and short names."""
    return cm.screen_registrations(_t(spark, root, "shop_users"))


def store_kpis(spark: SparkSession, root: str) -> DataFrame:
    """The one-row store dashboard."""
    return cm.store_kpis(_t(spark, root, "shop_orders"), _t(spark, root, "products"), _t(spark, root, "shop_users"))


def validate_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Schema checks of every product; valid rows to the clean catalog, the
    rest with their violations to quarantine."""
    checked = cm.validate_products(_t(spark, root, "products")).checkpoint(eager=True)
    product_cols = [c for c in checked.columns if c not in ("_n", "violations", "valid")]
    write_table(checked.where("valid").select(*product_cols), table_path(spark, "catalog_clean"))
    write_table(checked.where("NOT valid").select(*product_cols, "violations"), table_path(spark, "catalog_quarantine"))
    return checked.select("id", "violations", "valid")


def validate_orders(spark: SparkSession, root: str) -> DataFrame:
    """Schema checks of every order; invalid orders quarantined with their violations."""
    checked = cm.validate_orders(_t(spark, root, "shop_orders")).checkpoint(eager=True)
    order_cols = [c for c in checked.columns if c not in ("_n", "violations", "valid")]
    write_table(checked.where("NOT valid").select(*order_cols, "violations"), table_path(spark, "order_quarantine"))
    return checked.select("id", "violations", "valid")


def validate_users(spark: SparkSession, root: str) -> DataFrame:
    """Schema checks of every account; invalid ones quarantined with their violations."""
    path = table_path(spark, "user_checks")
    checked = write_table(cm.validate_users(_t(spark, root, "shop_users")), path)
    write_table(checked.where("NOT valid").drop("valid"), table_path(spark, "user_quarantine"))
    return checked.select("id", "violations", "valid")


def merge_catalog_changes(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the change log into the catalog table, resumably.

    The catalog table lives in versions named by the last applied seq; a
    pointer row records the current version.  A run applies only changes
    above that watermark, so a rerun (or a resume after a stop) applies
    nothing twice.  Changes that hit absent ids are counted per version.
    """
    base = table_path(spark, f"catalog_merge/{input_tag(root)}")
    pointer = f"{base}/_applied"
    changes = cg.distinct_changes(_t(spark, root, "catalog_changes"))
    if path_exists(spark, pointer):
        mark = spark.read.parquet(pointer).first()
        state = spark.read.parquet(mark["path"])
        pending = changes.where(F.col("seq") > mark["seq"])
    else:
        state = cg.snapshot_state(_t(spark, root, "products"))
        pending = changes
    pending = pending.checkpoint(eager=True)
    top = pending.agg(F.max("seq")).first()[0]
    if top is None:
        return state
    merged = cg.merge_changes(state, pending)
    path = f"{base}/v={top}"
    out = write_table(merged, path)
    hits = cg.absent_hits(state, pending).groupBy().agg(F.count(F.lit(1)).alias("absent_hits"))
    write_table(hits.withColumn("seq", F.lit(top)), f"{base}/absent_hits/v={top}")
    spark.createDataFrame([(top, path)], "seq long, path string").write.mode("overwrite").parquet(pointer)
    return out


def inventory_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Stock allocated to order lines in (createdAt, order id, position) order per product."""
    lines = cm.order_items(_t(spark, root, "shop_orders"))
    return cm.allocate_stock(lines, _t(spark, root, "products"), ["createdAt", "order_id", "position"])
