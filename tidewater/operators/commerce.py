"""Online-shop jobs over catalog, user, cart and order exports.

Money stays in decimals end to end.  Per-user and per-product rules that
read like loops in a request handler are written as joins and aggregates;
the one truly sequential rule (stock allocation) is parallelised by
composing per-chunk stock maps (see :func:`allocate_stock`).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.text import strip_space
from tidewater.operators.ordering import with_positions

# The store's eight product categories, as spelled in the catalog.
CATEGORIES = ["Tools", "Electrical", "Plumbing", "Paint", "Hardware", "Safety", "Garden", "Building Materials"]
# Allowed values of the order enums.
PAYMENT_METHODS = ["credit_card", "debit_card", "paypal", "cash_on_delivery", "upi"]
PAYMENT_STATUSES = ["pending", "completed", "failed", "refunded"]
ORDER_STATUSES = ["pending", "confirmed", "processing", "shipped", "delivered", "cancelled"]
# Cart pricing: free shipping strictly above this subtotal, else a flat fee; tax rate.
FREE_SHIPPING_ABOVE = 500
SHIPPING_FEE = 50
TAX_RATE = "0.08"
PLACEHOLDER_IMAGE = "/images/placeholder.jpg"

MONEY = T.DecimalType(18, 2)


def sale_price(price: Column, discount: Column, on_sale: Column) -> Column:
    """``price * (1 - discount / 100)`` when on sale with a positive discount,
    else ``price``; exact decimal, scale 6."""
    cut = price * (F.lit(1) - discount / F.lit(100))
    return F.when(on_sale & (discount > 0), cut).otherwise(price).cast(T.DecimalType(24, 6))


def with_sale_price(products: DataFrame) -> DataFrame:
    return products.withColumn("sale_price", sale_price(F.col("price"), F.col("discount"), F.col("onSale")))


def stock_band(stock: Column) -> tuple[Column, Column]:
    """(band, alert) of a stock level, NULL counted as 0: active above 10, low
    above 0, else out; the alert fires strictly between 0 and 10."""
    s = F.coalesce(stock, F.lit(0))
    band = F.when(s > 10, "active").when(s > 0, "low").otherwise("out")
    return band, (s > 0) & (s < 10)


def distinct_users(users: DataFrame) -> DataFrame:
    """One row per user id (repeated rows are copies of each other)."""
    cols = [c for c in users.columns if c != "id"]
    if not cols:
        return users.select("id").distinct()
    return users.groupBy("id").agg(*[F.any_value(c).alias(c) for c in cols])


def cart_lines(users: DataFrame) -> DataFrame:
    """One row per saved cart entry: user_id, pos (0-based), product, quantity."""
    return distinct_users(users.select("id", "cart")).select(
        F.col("id").alias("user_id"), F.posexplode("cart").alias("pos", "entry")
    ).select("user_id", "pos", F.col("entry.product").alias("product"), F.col("entry.quantity").alias("quantity"))


def cart_totals(subtotal: Column) -> tuple[Column, Column, Column]:
    """(shipping, tax, total) of an unrounded subtotal, all exact."""
    # Thirty digits leave room for the two more decimals that the tax brings.
    subtotal = subtotal.cast(T.DecimalType(30, 6))
    shipping = F.when(subtotal > FREE_SHIPPING_ABOVE, F.lit(0)).otherwise(F.lit(SHIPPING_FEE)).cast(MONEY)
    tax = subtotal * F.lit(TAX_RATE).cast(T.DecimalType(3, 2))
    return shipping, tax, subtotal + shipping + tax


def price_carts(users: DataFrame, products: DataFrame) -> DataFrame:
    """Every user's cart priced at current sale prices.  Lines of unknown or
    unpriced products are dropped; subtotal, tax and total are rounded half up
    to cents only at the end."""
    priced = with_sale_price(products).where(F.col("price").isNotNull()).select(
        F.col("id").alias("product"), "sale_price"
    )
    lines = cart_lines(users).join(priced, on="product", how="inner")
    per_user = lines.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.coalesce(F.col("quantity"), F.lit(0))).alias("n_units"),
        F.sum(F.col("sale_price") * F.col("quantity")).alias("_sub"),
    )
    everyone = distinct_users(users.select("id")).select(F.col("id").alias("user_id"))
    sub = F.coalesce(F.col("_sub"), F.lit(0).cast(T.DecimalType(38, 6)))
    shipping, tax, total = cart_totals(sub)
    return everyone.join(per_user, on="user_id", how="left").select(
        "user_id",
        F.coalesce(F.col("n_lines"), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.col("n_units"), F.lit(0)).cast("long").alias("n_units"),
        F.round(sub, 2).cast(MONEY).alias("subtotal"),
        shipping.alias("shipping"),
        F.round(tax, 2).cast(MONEY).alias("tax"),
        F.round(total, 2).cast(MONEY).alias("total"),
    )


ORDER_ITEM = T.StructType(
    [
        T.StructField("product", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("price", T.DecimalType(24, 6)),
        T.StructField("name", T.StringType()),
    ]
)


def build_orders(users: DataFrame, products: DataFrame) -> DataFrame:
    """Each non-empty cart as an order, accepted or rejected whole against the
    stock snapshot (nothing is consumed across carts).  The first failing
    reason wins: unknown_product, bad_quantity, insufficient_stock.  Accepted
    orders snapshot names and sale prices; their total is exact."""
    catalog = with_sale_price(products).select(
        F.col("id").alias("product"), "sale_price", "name", F.coalesce(F.col("stock"), F.lit(0)).alias("_stock"),
        F.col("price").isNotNull().alias("_priced"),
    )
    lines = cart_lines(users).join(catalog, on="product", how="left")
    per_product = lines.groupBy("user_id", "product").agg(
        F.sum("quantity").alias("_q"), F.first("_stock").alias("_stock")
    )
    short = per_product.groupBy("user_id").agg(F.max(F.col("_q") > F.col("_stock")).alias("_short"))
    item = F.struct(
        F.col("pos"), F.col("product"), F.col("quantity"), F.col("sale_price").alias("price"), F.col("name")
    )
    orders = lines.groupBy("user_id").agg(
        F.max(~F.coalesce(F.col("_priced"), F.lit(False))).alias("_unknown"),
        F.max(F.coalesce(F.col("quantity") < 1, F.lit(True))).alias("_badq"),
        F.sort_array(F.collect_list(item)).alias("_items"),
        F.sum(F.col("sale_price") * F.col("quantity")).alias("_sub"),
    ).join(short, on="user_id", how="left")
    reason = (
        F.when(F.col("_unknown"), "unknown_product")
        .when(F.col("_badq"), "bad_quantity")
        .when(F.coalesce(F.col("_short"), F.lit(False)), "insufficient_stock")
    )
    _, tax, total = cart_totals(F.col("_sub"))
    ok = reason.isNull()
    items = F.transform("_items", lambda x: F.struct(
        x["product"].alias("product"), x["quantity"].alias("quantity"), x["price"].alias("price"),
        x["name"].alias("name"),
    ))
    return orders.select(
        "user_id",
        ok.alias("accepted"),
        reason.alias("reason"),
        F.when(ok, items).cast(T.ArrayType(ORDER_ITEM)).alias("items"),
        F.when(ok, total).cast(T.DecimalType(30, 8)).alias("totalAmount"),
        F.when(ok, F.lit("completed")).alias("paymentStatus"),
        F.when(ok, F.lit("confirmed")).alias("orderStatus"),
    )


def business_keys(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Repeatable unique keys: ``ORD-<ms>-<id>`` for orders; the SKU, else
    ``SKU-<ms>-<id>``, for products (ms: whole milliseconds of createdAt)."""
    ms = F.unix_millis("createdAt").cast("string")
    o = orders.select(F.lit("order").alias("entity"), "id", F.concat(F.lit("ORD-"), ms, F.lit("-"), F.col("id")).alias("key"))
    p = products.select(
        F.lit("product").alias("entity"),
        "id",
        F.coalesce(F.col("sku"), F.concat(F.lit("SKU-"), ms, F.lit("-"), F.col("id"))).alias("key"),
    )
    return o.unionByName(p)


def search_catalog(products: DataFrame, requests: dict[str, Column]) -> DataFrame:
    """Rows matching each named request predicate: request, id, name, category."""
    parts = [
        products.where(pred).select(F.lit(name).alias("request"), "id", "name", "category")
        for name, pred in requests.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def text_pattern(cols: Sequence[str], pattern: str) -> Column:
    """Case-insensitive regular expression found in any of ``cols`` (NULL never matches)."""
    hits = [F.coalesce(F.col(c).rlike(f"(?i){pattern}"), F.lit(False)) for c in cols]
    out = hits[0]
    for h in hits[1:]:
        out = out | h
    return out


def literal_search(products: DataFrame, cols: Sequence[str], terms: Sequence[str]) -> DataFrame:
    """Products whose lower-cased ``cols`` contain a lower-cased term as a
    literal substring; one row per (term, id)."""
    t = F.explode(F.array(*[F.lit(x) for x in terms])).alias("term")
    rows = products.select("id", *cols, t)
    hit = None
    for c in cols:
        h = F.coalesce(F.contains(F.lower(F.col(c)), F.lower(F.col("term"))), F.lit(False))
        hit = h if hit is None else hit | h
    return rows.where(hit).select("term", "id")


def category_counts(products: DataFrame, categories: Sequence[str] = CATEGORIES) -> DataFrame:
    """Every listed category with its exact-match product count, zeros included."""
    spark = products.sparkSession
    cats = spark.createDataFrame([(c,) for c in categories], "category string")
    counts = products.where(F.col("category").isin(*categories)).groupBy("category").agg(
        F.count(F.lit(1)).alias("n_products")
    )
    return F.broadcast(cats).join(counts, on="category", how="left").select(
        "category", F.coalesce(F.col("n_products"), F.lit(0)).cast("long").alias("n_products")
    )


def order_counts(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Every user id with its number of orders, zero included."""
    ids = users.select(F.col("id").alias("user_id")).distinct()
    counts = orders.where(F.col("user").isNotNull()).groupBy(F.col("user").alias("user_id")).agg(
        F.count(F.lit(1)).alias("n_orders")
    )
    return ids.join(counts, on="user_id", how="left").select(
        "user_id", F.coalesce(F.col("n_orders"), F.lit(0)).cast("long").alias("n_orders")
    )


def order_items(orders: DataFrame) -> DataFrame:
    """One row per order item: order_id, position (0-based), item fields, createdAt."""
    return orders.select(
        F.col("id").alias("order_id"), "user", "createdAt", F.posexplode("items").alias("position", "it")
    ).select(
        "order_id", "user", "createdAt", F.col("position").cast("int"), F.col("it.product").alias("product"),
        F.col("it.quantity").alias("quantity"), F.col("it.price").alias("price"),
    )


def enrich_items(orders: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    """Order items with customer display fields and current product details;
    the display name falls back username -> email -> 'Guest'."""
    people = distinct_users(users.select("id", "username", "email")).select(
        F.col("id").alias("user"), "username", "email"
    )
    goods = products.select(F.col("id").alias("product"), F.col("name").alias("product_name"), "category")
    display = (
        F.when(~_blank("username"), F.col("username"))
        .when(~_blank("email"), F.col("email"))
        .otherwise("Guest")
    )
    return (
        order_items(orders)
        .join(people, on="user", how="left")
        .join(goods, on="product", how="left")
        .select(
            "order_id", "position", "user", "username", "email", display.alias("display_name"), "product",
            "product_name", "category", "quantity", "price",
        )
    )


def lookup_products(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Every product referenced by an order item, whether the catalog still has it."""
    refs = order_items(orders).where(F.col("product").isNotNull()).groupBy("product").agg(
        F.count(F.lit(1)).alias("n_lines")
    )
    cat = products.select(F.col("id").alias("product"), "name", "price", F.lit(True).alias("_found"))
    return refs.join(cat, on="product", how="left").select(
        "product", F.coalesce(F.col("_found"), F.lit(False)).alias("found"), "name", "price", "n_lines"
    )


def newest_orders(orders: DataFrame, n: int = 5) -> DataFrame:
    """Each customer's ``n`` newest orders (createdAt desc, then id).  Spark
    keeps only the top ``n`` per user in each map task before shuffling."""
    w = Window.partitionBy("user").orderBy(F.col("createdAt").desc(), F.col("id").asc())
    return (
        orders.where(F.col("user").isNotNull())
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("user", F.col("rank").cast("int"), F.col("id").alias("order_id"), "createdAt", "totalAmount", "orderStatus")
    )


def normalize_documents(products: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Declared document defaults applied, names trimmed of outer whitespace.
    Columns named in ``also`` are kept as they are, here and below."""
    return products.select(
        "id",
        strip_space(F.col("name")).alias("name"),
        F.coalesce(F.col("image"), F.lit(PLACEHOLDER_IMAGE)).alias("image"),
        F.coalesce(F.col("stock"), F.lit(0)).alias("stock"),
        F.coalesce(F.col("discount"), F.lit(0).cast(T.DecimalType(5, 2))).alias("discount"),
        F.coalesce(F.col("rating"), F.lit(0.0)).alias("rating"),
        F.coalesce(F.col("reviewCount"), F.lit(0)).alias("reviewCount"),
        F.coalesce(F.col("featured"), F.lit(False)).alias("featured"),
        F.coalesce(F.col("onSale"), F.lit(False)).alias("onSale"),
        *also,
    )


def normalize_users(users: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """One row per account with declared defaults applied: names and emails
    trimmed, emails in lower case, role 'user', counts 0 and cart quantities 1."""
    cart = F.transform(
        "cart",
        lambda line: F.struct(
            line["product"].alias("product"), F.coalesce(line["quantity"], F.lit(1)).alias("quantity")
        ),
    )
    return distinct_users(users.select("id", "username", "email", "role", "orderCount", "totalSpent", "cart", *also)).select(
        "id",
        strip_space(F.col("username")).alias("username"),
        F.lower(strip_space(F.col("email"))).alias("email"),
        F.coalesce(F.col("role"), F.lit("user")).alias("role"),
        F.coalesce(F.col("orderCount"), F.lit(0)).alias("orderCount"),
        F.coalesce(F.col("totalSpent"), F.lit(0).cast(MONEY)).alias("totalSpent"),
        cart.alias("cart"),
        *also,
    )


def normalize_orders(orders: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Orders with open statuses 'pending' and a missing billing address taken from the shipping address."""
    return orders.select(
        "id",
        "orderNumber",
        "user",
        "totalAmount",
        F.coalesce(F.col("paymentStatus"), F.lit("pending")).alias("paymentStatus"),
        F.coalesce(F.col("orderStatus"), F.lit("pending")).alias("orderStatus"),
        "shippingAddress",
        F.coalesce("billingAddress", "shippingAddress").alias("billingAddress"),
        *also,
    )


def validate_users(users: DataFrame) -> DataFrame:
    """Account schema violations per user, in rule order; valid when none.
    Everyone who shares a username or an email is marked."""
    rows = distinct_users(users.select("id", "username", "email", "role", "cart")).select(
        "id", strip_space(F.col("username")).alias("username"), F.lower(strip_space(F.col("email"))).alias("email"),
        "role", "cart",
    )
    # Only values that occur twice are joined, so accounts without one never meet on an empty key.
    for c in ("username", "email"):
        twice = rows.where(F.length(c) > 0).groupBy(c).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
        shared = rows.select("id", c).join(twice, on=c).select("id", F.lit(True).alias(f"_{c}_twice"))
        rows = rows.join(shared, on="id", how="left")
    checks = [
        ("username_required", _blank("username")),
        ("email_required", _blank("email")),
        ("username_short", ~_blank("username") & (F.length("username") < 3)),
        ("role_enum", ~F.coalesce(F.col("role").isin("user", "admin"), F.lit(False))),
        ("cart_quantity_min", F.exists("cart", lambda line: line["quantity"] < 1)),
        ("username_duplicate", F.col("_username_twice")),
        ("email_duplicate", F.col("_email_twice")),
    ]
    return _violations(rows, checks).drop("_username_twice", "_email_twice")


def orders_for_viewers(orders: DataFrame, users: DataFrame, salt: int = 64) -> DataFrame:
    """Order history per viewer, newest first: customers see their own orders,
    admins see all.  Ranks come from distributed sorts (per user, and once
    globally for admins), and the admin fan-out is an equi-join on a salted
    'all orders' scope so no single task receives every (admin, order) pair."""
    people = distinct_users(users.select("id", "role"))
    order_cols = [F.col("createdAt").desc(), F.col("id").asc()]
    own = with_positions(orders.where(F.col("user").isNotNull()).select("id", "user", "createdAt"), ["user"], order_cols)
    customers = people.where(~F.coalesce(F.col("role") == "admin", F.lit(False))).select(F.col("id").alias("user"))
    mine = customers.join(own, on="user").select(
        F.col("user").alias("viewer_id"), F.col("id").alias("order_id"), "createdAt", (F.col("pos") + 1).alias("rank")
    )
    everything = with_positions(
        orders.select("id", "createdAt", F.lit(0).alias("_scope")), ["_scope"], order_cols
    ).withColumn("_salt", F.pmod(F.xxhash64("id"), F.lit(salt)))
    admins = people.where(F.col("role") == "admin").select(
        F.col("id").alias("viewer_id"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(salt - 1).cast("long"))).alias("_salt")
    )
    theirs = admins.join(everything, on="_salt").select(
        "viewer_id", F.col("id").alias("order_id"), "createdAt", (F.col("pos") + 1).alias("rank")
    )
    return mine.unionByName(theirs).select("viewer_id", "order_id", "createdAt", F.col("rank").cast("long"))


def page(products: DataFrame, page_no: int = 3, size: int = 12) -> DataFrame:
    """One catalog page, newest first (then id); with the total row count and
    number of pages.  Only the first ``page_no * size`` rows are ever sorted
    (a top-k), and the total is a scalar subquery."""
    total = products.select(F.count(F.lit(1))).scalar()
    top = products.orderBy(F.col("createdAt").desc(), F.col("id").asc()).limit(page_no * size)
    w = Window.orderBy(F.col("createdAt").desc(), F.col("id").asc())
    return (
        top.withColumn("position", F.row_number().over(w).cast("long"))
        .where(F.col("position") > (page_no - 1) * size)
        .select(
            "position", "id", "createdAt", total.alias("total"), F.ceil(total / F.lit(size)).cast("long").alias("pages")
        )
    )


def shelves(products: DataFrame, n: int = 8) -> DataFrame:
    """First ``n`` featured and first ``n`` on-sale products by id."""
    tagged = products.select(
        "id",
        "name",
        F.explode(
            F.filter(
                F.array(
                    F.when(F.coalesce(F.col("featured"), F.lit(False)), F.lit("featured")),
                    F.when(F.coalesce(F.col("onSale"), F.lit(False)) & (F.col("discount") > 0), F.lit("sale")),
                ),
                lambda x: x.isNotNull(),
            )
        ).alias("shelf"),
    )
    w = Window.partitionBy("shelf").orderBy("id")
    return tagged.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n).select(
        "shelf", F.col("rank").cast("int"), "id", "name"
    )


def screen_registrations(users: DataFrame) -> DataFrame:
    """Registrations in (createdAt, id) order; reasons email_taken,
    username_taken and username_short; earlier rows count whether or not they
    were accepted.  Each key's first claimant is found by aggregation, so a
    popular address never sends all its rows through one window."""
    regs = distinct_users(users.select("id", "username", "email", "createdAt")).select(
        "id",
        "createdAt",
        F.lower(strip_space(F.col("email"))).alias("_email"),
        strip_space(F.col("username")).alias("_user"),
    )
    me = F.struct("createdAt", "id")
    first_email = regs.where(F.col("_email").isNotNull()).groupBy("_email").agg(F.min(me).alias("_fe"))
    first_user = regs.where(F.col("_user").isNotNull()).groupBy("_user").agg(F.min(me).alias("_fu"))
    joined = regs.join(first_email, on="_email", how="left").join(first_user, on="_user", how="left")
    reasons = F.filter(
        F.array(
            F.when(F.col("_fe").isNotNull() & (F.col("_fe") != me), F.lit("email_taken")),
            F.when(F.col("_fu").isNotNull() & (F.col("_fu") != me), F.lit("username_taken")),
            F.when(F.length("_user") < 3, F.lit("username_short")),
        ),
        lambda x: x.isNotNull(),
    )
    return joined.select("id", (F.size(reasons) == 0).alias("accepted"), reasons.alias("reasons"))


def store_kpis(orders: DataFrame, products: DataFrame, users: DataFrame) -> DataFrame:
    """One dashboard row: counts and both revenues (completed payments; all orders)."""
    zero = F.lit(0).cast(T.DecimalType(28, 2))
    o = orders.agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.count_if(F.col("orderStatus") == "pending").alias("n_pending"),
        F.coalesce(F.sum(F.when(F.col("paymentStatus") == "completed", F.col("totalAmount"))), zero)
        .cast(T.DecimalType(28, 2)).alias("completed_revenue"),
        F.coalesce(F.sum("totalAmount"), zero).cast(T.DecimalType(28, 2)).alias("all_revenue"),
    )
    n_products = products.select(F.count_distinct("id")).scalar()
    n_users = users.select(F.count_distinct("id")).scalar()
    return o.select(
        n_products.alias("n_products"), n_users.alias("n_users"), "n_orders", "n_pending", "completed_revenue",
        "all_revenue",
    )


def _blank(c: str) -> Column:
    return F.col(c).isNull() | (strip_space(F.col(c)) == "")


def validate_products(products: DataFrame) -> DataFrame:
    """Schema rule violations per product, in rule order; valid when none."""
    dup = products.where(F.col("sku").isNotNull()).groupBy("sku").agg(F.count(F.lit(1)).alias("_n"))
    rows = products.join(dup, on="sku", how="left")
    checks = [
        ("name_required", _blank("name")),
        ("description_required", _blank("description")),
        ("price_required", F.col("price").isNull()),
        ("category_required", _blank("category")),
        ("price_negative", F.col("price") < 0),
        ("original_price_negative", F.col("originalPrice") < 0),
        ("stock_negative", F.col("stock") < 0),
        ("discount_range", (F.col("discount") < 0) | (F.col("discount") > 100)),
        ("rating_range", (F.col("rating") < 0) | (F.col("rating") > 5)),
        ("category_enum", ~_blank("category") & ~F.col("category").isin(*CATEGORIES)),
        ("sku_duplicate", F.col("_n") > 1),
    ]
    return _violations(rows, checks)


def _violations(rows: DataFrame, checks: list[tuple[str, Column]]) -> DataFrame:
    v = F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks]),
        lambda x: x.isNotNull(),
    )
    return rows.withColumn("violations", v).withColumn("valid", F.size("violations") == 0)


def validate_orders(orders: DataFrame) -> DataFrame:
    """Order schema violations per order, in rule order; valid when none."""
    dup = orders.groupBy("orderNumber").agg(F.count(F.lit(1)).alias("_n"))
    rows = orders.join(dup, on="orderNumber", how="left")
    checks = [
        ("quantity_min", F.exists("items", lambda i: F.coalesce(i["quantity"] < 1, F.lit(True)))),
        ("amount_negative", (F.col("totalAmount") < 0) | F.exists("items", lambda i: i["price"] < 0)),
        ("payment_method_enum", ~F.coalesce(F.col("paymentMethod").isin(*PAYMENT_METHODS), F.lit(False))),
        ("payment_status_enum", ~F.coalesce(F.col("paymentStatus").isin(*PAYMENT_STATUSES), F.lit(False))),
        ("order_status_enum", ~F.coalesce(F.col("orderStatus").isin(*ORDER_STATUSES), F.lit(False))),
        ("order_number_duplicate", F.col("_n") > 1),
    ]
    return _violations(rows, checks)


def apply_toggles(products: DataFrame, toggles: DataFrame, sale_discount: int = 20) -> DataFrame:
    """Flip ``featured`` / ``onSale`` once per toggle row ``(id, flag)``.

    Only parity matters for the flags.  The discount becomes ``sale_discount``
    the first time a toggle switches the sale on while the discount is NULL or
    0, and is never reset: with the sale initially off that needs one onSale
    toggle, with it on two.  So no ordering of toggles is needed at all.
    """
    counts = toggles.groupBy("id").agg(
        F.count_if(F.col("flag") == "featured").alias("_nf"),
        F.count_if(F.col("flag") == "onSale").alias("_ns"),
    )
    rows = products.join(counts, on="id", how="left").select(
        "id",
        F.coalesce(F.col("featured"), F.lit(False)).alias("_f0"),
        F.coalesce(F.col("onSale"), F.lit(False)).alias("_s0"),
        "discount",
        F.coalesce(F.col("_nf"), F.lit(0)).alias("_nf"),
        F.coalesce(F.col("_ns"), F.lit(0)).alias("_ns"),
    )
    turned_on = F.when(F.col("_s0"), F.col("_ns") >= 2).otherwise(F.col("_ns") >= 1)
    no_discount = F.col("discount").isNull() | (F.col("discount") == 0)
    return rows.select(
        "id",
        (F.col("_f0") != ((F.col("_nf") % 2) == 1)).alias("featured"),
        (F.col("_s0") != ((F.col("_ns") % 2) == 1)).alias("onSale"),
        F.when(turned_on & no_discount, F.lit(sale_discount).cast(T.DecimalType(5, 2)))
        .otherwise(F.col("discount"))
        .alias("discount"),
        (F.col("_nf") + F.col("_ns")).cast("long").alias("n_toggles"),
    )


# ---------------------------------------------------------------- stock allocation

LEDGER_FAN_IN = 256
_FOLD_LINES = 1 << 20

_MAP_SCHEMA = "product string, idx long, cap long, total long, m array<long>"
_LEDGER_OUT = "order_id string, position int, product string, quantity int, accepted boolean, remaining_after long"


def _stock_map(quantities: np.ndarray, cap: int) -> tuple[np.ndarray, int]:
    """Where each starting stock 0..cap ends after a run of lines.

    Only lines with ``1 <= q <= cap`` can ever be accepted.  From a stock of
    at least their total every one of them is accepted, so the table stops at
    ``min(cap, total)`` and beyond it the map is ``s - total``."""
    q = quantities[(quantities >= 1) & (quantities <= cap)]
    total = int(q.sum())
    state = np.arange(min(cap, total) + 1, dtype=np.int64)
    for v in q.tolist():
        state = np.where(state >= v, state - v, state)
    return state, total


def _at(m: np.ndarray, total: int, s: np.ndarray) -> np.ndarray:
    """Evaluate a stock map (table ``m``, then ``s - total``) at stocks ``s``."""
    s = np.asarray(s, dtype=np.int64)
    return np.where(s < len(m), m[np.minimum(s, len(m) - 1)], s - total)


def _then(m: np.ndarray, total: int, nxt: np.ndarray, nxt_total: int, cap: int) -> tuple[np.ndarray, int]:
    """The map of one run of lines followed by another."""
    n = min(cap + 1, max(len(m), total + len(nxt)))
    return _at(nxt, nxt_total, _at(m, total, np.arange(n, dtype=np.int64))), total + nxt_total


class _RunMap:
    """Stock map of a run of lines fed in pieces; quantities are buffered and
    folded into the map every ``_FOLD_LINES`` lines."""

    def __init__(self, product: str, cap: int):
        self.product, self.cap = product, cap
        self.m, self.total = np.zeros(1, dtype=np.int64), 0
        self.buf: list[np.ndarray] = []
        self.n = 0

    def add(self, q: np.ndarray) -> None:
        self.buf.append(q)
        self.n += len(q)
        if self.n >= _FOLD_LINES:
            self._fold()

    def _fold(self) -> None:
        if self.buf:
            sub, sub_total = _stock_map(np.concatenate(self.buf), self.cap)
            self.m, self.total = _then(self.m, self.total, sub, sub_total, self.cap)
            self.buf, self.n = [], 0

    def row(self, idx: int) -> tuple:
        self._fold()
        return (self.product, idx, self.cap, self.total, self.m.tolist())


def _runs(keys: np.ndarray) -> list[tuple[int, int]]:
    """[begin, end) index ranges of equal consecutive keys."""
    if len(keys) == 0:
        return []
    cut = np.flatnonzero(keys[1:] != keys[:-1]) + 1
    bounds = np.concatenate([[0], cut, [len(keys)]])
    return list(zip(bounds[:-1].tolist(), bounds[1:].tolist()))


def _boundary_maps(batches):
    """Stock maps of the first and the last product run of one sorted
    partition: the only runs whose product may continue in a neighbour."""
    first = last = None
    pid = None
    for pdf in batches:
        if pdf.empty:
            continue
        pid = int(pdf["_pid"].iloc[0])
        products = pdf["product"].to_numpy()
        q = pdf["quantity"].fillna(0).to_numpy(dtype=np.int64)
        caps = pdf["start"].to_numpy(dtype=np.int64)
        for b, e in _runs(products):
            if last is None or products[b] != last.product:
                if last is not None and last is not first:
                    last = None
                last = _RunMap(products[b], int(caps[b]))
                if first is None:
                    first = last
            last.add(q[b:e])
    if first is None:
        return
    rows = [first.row(pid)] if last is first else [first.row(pid), last.row(pid)]
    yield pd.DataFrame(rows, columns=["product", "idx", "cap", "total", "m"])


def _compose_block(pdf: pd.DataFrame) -> pd.DataFrame:
    """Compose consecutive stock maps of one product (in ``idx`` order) into one."""
    pdf = pdf.sort_values("idx")
    cap = int(pdf["cap"].iloc[0])
    m, total = np.zeros(1, dtype=np.int64), 0
    for child, child_total in zip(pdf["m"], pdf["total"]):
        m, total = _then(m, total, np.asarray(child, dtype=np.int64), int(child_total), cap)
    return pd.DataFrame(
        {"product": [pdf["product"].iloc[0]], "idx": [int(pdf["parent"].iloc[0])], "cap": [cap],
         "total": [total], "m": [m.tolist()]}
    )


def _child_starts(pdf: pd.DataFrame) -> pd.DataFrame:
    """Starting stock of each child map of one block, from the block's start."""
    pdf = pdf.sort_values("idx")
    r = int(pdf["block_start"].iloc[0])
    starts = []
    for child, child_total in zip(pdf["m"], pdf["total"]):
        starts.append(r)
        r = int(_at(np.asarray(child, dtype=np.int64), int(child_total), np.array([r]))[0])
    return pd.DataFrame({"product": pdf["product"].to_numpy(), "idx": pdf["idx"].to_numpy(), "start": starts})


def _replay_partition(batches):
    """Replay the product runs of one sorted partition in order, each from
    its starting stock: the catalog stock, or the carried stock where the run
    continues one from an earlier partition."""
    current, r = None, 0
    for pdf in batches:
        if pdf.empty:
            continue
        q = pdf["quantity"].fillna(0).to_numpy(dtype=np.int64).tolist()
        begin = np.where(pdf["carried"].isna(), pdf["start"], pdf["carried"]).astype(np.int64)
        keys = pdf["_pid"].astype(str).to_numpy() + "/" + pdf["product"].to_numpy().astype(str)
        accepted = np.zeros(len(q), dtype=bool)
        after = np.zeros(len(q), dtype=np.int64)
        for b, e in _runs(keys):
            if keys[b] != current:
                current, r = keys[b], int(begin[b])
            for i in range(b, e):
                if 1 <= q[i] <= r:
                    r -= q[i]
                    accepted[i] = True
                after[i] = r
        yield pd.DataFrame(
            {"order_id": pdf["order_id"], "position": pdf["position"], "product": pdf["product"],
             "quantity": pdf["quantity"], "accepted": accepted, "remaining_after": after}
        )


def allocate_stock(lines: DataFrame, products: DataFrame, order: Sequence[str],
                   fan_in: int = LEDGER_FAN_IN) -> DataFrame:
    """Greedy in-order stock allocation per product.

    A line is accepted when ``1 <= quantity <= remaining`` and then takes its
    quantity; a rejected line leaves stock unchanged, so a later smaller line
    may still succeed.  That rule is not a running sum, but the effect of a
    run of lines is a map from "stock before" to "stock after" on 0..stock,
    and such maps compose.

    The lines are sorted by (product, order) once (range partitioned, so a
    hot product spreads over many partitions) and checkpointed.  A product
    run that lies inside one partition is replayed there from the catalog
    stock.  Only the first and last run of each partition can continue in a
    neighbour; their maps (at most two per partition) are composed in blocks
    of ``fan_in`` partitions, level by level, to give each continuing run its
    starting stock.  Then every partition is replayed in one streaming pass.

    ``lines`` needs order_id, position, product, quantity and the ``order``
    columns.  Returns order_id, position, product, quantity, accepted,
    remaining_after.  A product listed twice in the catalog counts with its
    largest stock.
    """
    stock = products.where(F.col("id").isNotNull()).groupBy(F.col("id").alias("product")).agg(
        F.max(F.greatest(F.coalesce(F.col("stock"), F.lit(0)), F.lit(0))).cast("long").alias("start")
    )
    columns = list(dict.fromkeys(["product", "order_id", "position", "quantity", *order]))
    known = (
        lines.where(F.col("product").isNotNull())
        .select(*columns)
        .join(stock, on="product", how="left")
        .withColumn("start", F.coalesce(F.col("start"), F.lit(0).cast("long")))
    )
    ordered = (
        known.orderBy("product", *order)
        .withColumn("_pid", F.spark_partition_id().cast("long"))
        .checkpoint(eager=True)
    )
    n_parts = ordered.rdd.getNumPartitions()

    maps = ordered.select("product", "_pid", "quantity", "start").mapInPandas(_boundary_maps, _MAP_SCHEMA)
    spanning = maps.groupBy("product").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("product")
    level = maps.join(spanning, on="product", how="left_semi").checkpoint(eager=True)

    levels = [level]
    width = 1
    while width < n_parts:
        width *= fan_in
        level = (
            level.withColumn("parent", F.floor(F.col("idx") / fan_in).cast("long"))
            .groupBy("product", "parent")
            .applyInPandas(_compose_block, _MAP_SCHEMA)
        )
        levels.append(level)

    starts = levels[-1].join(stock, on="product").select("product", "idx", "start")
    for child in reversed(levels[:-1]):
        starts = (
            child.withColumn("parent", F.floor(F.col("idx") / fan_in).cast("long"))
            .join(starts.select("product", F.col("idx").alias("parent"), F.col("start").alias("block_start")),
                  on=["product", "parent"])
            .groupBy("product", "parent")
            .applyInPandas(_child_starts, "product string, idx long, start long")
        )
    carried = starts.select("product", F.col("idx").alias("_pid"), F.col("start").alias("carried")).checkpoint(
        eager=True
    )

    # At most two carried rows per sorted partition: the number of partitions bounds the table.
    staged = ordered.select("_pid", *columns, "start").join(
        F.broadcast(carried), on=["product", "_pid"], how="left"
    )
    replayed = staged.sortWithinPartitions("_pid", "product", *order).mapInPandas(_replay_partition, _LEDGER_OUT)

    no_product = lines.where(F.col("product").isNull()).select(
        "order_id", "position", "product", "quantity", F.lit(False).alias("accepted"),
        F.lit(0).cast("long").alias("remaining_after"),
    )
    return replayed.unionByName(no_product)


def reconcile_carts(local: DataFrame, server: DataFrame) -> DataFrame:
    """Merge browser-local cart lines with saved server cart lines (both
    ``user_id, pos, product, quantity``): a user with a non-empty server cart
    gets it whole; otherwise the local cart is kept.  An anti-join, so no
    user's lines are ever compared pairwise."""
    has_server = server.select("user_id").distinct()
    kept_local = local.join(has_server, on="user_id", how="left_anti")
    return server.select("user_id", "pos", "product", "quantity", F.lit("server").alias("source")).unionByName(
        kept_local.select("user_id", "pos", "product", "quantity", F.lit("local").alias("source"))
    )
