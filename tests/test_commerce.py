"""Shop jobs against SQL statements of their results, and sequential Python
replays for the order-dependent ones (change merge, stock allocation)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from support import assert_same_rows, data_dir, duck_query
from tidewater.operators import catalog as cg
from tidewater.operators import commerce as cm
from tidewater.plans import commerce_jobs as cj
from tidewater.plans import commerce_sql as q

CASES = [
    (cj.sale_prices, q.SALE_PRICES_SQL, ["id"]),
    (cj.stock_status, q.STOCK_STATUS_SQL, ["id"]),
    (cj.price_user_carts, q.PRICE_USER_CARTS_SQL, ["user_id"]),
    (cj.assign_business_keys, q.ASSIGN_BUSINESS_KEYS_SQL, ["entity", "id"]),
    (cj.catalog_search, q.CATALOG_SEARCH_SQL, ["request", "id"]),
    (cj.product_text_search, q.PRODUCT_TEXT_SEARCH_SQL, ["term", "id"]),
    (cj.category_product_counts, q.CATEGORY_PRODUCT_COUNTS_SQL, ["category"]),
    (cj.customer_order_counts, q.CUSTOMER_ORDER_COUNTS_SQL, ["user_id"]),
    (cj.enrich_order_items, q.ENRICH_ORDER_ITEMS_SQL, ["order_id", "position"]),
    (cj.lookup_order_products, q.LOOKUP_ORDER_PRODUCTS_SQL, ["product"]),
    (cj.newest_orders_per_user, q.NEWEST_ORDERS_PER_USER_SQL, ["user", "rank"]),
    (cj.normalize_catalog_documents, q.NORMALIZE_CATALOG_DOCUMENTS_SQL, ["id"]),
    (cj.orders_for_viewers, q.ORDERS_FOR_VIEWERS_SQL, ["viewer_id", "order_id"]),
    (cj.paginate_catalog, q.PAGINATE_CATALOG_SQL, ["position"]),
    (cj.storefront_shelves, q.STOREFRONT_SHELVES_SQL, ["shelf", "rank"]),
    (cj.screen_registrations, q.SCREEN_REGISTRATIONS_SQL, ["id"]),
    (cj.store_kpis, q.STORE_KPIS_SQL, ["n_orders"]),
    (cj.validate_catalog, q.VALIDATE_CATALOG_SQL, ["id"]),
    (cj.validate_orders, q.VALIDATE_ORDERS_SQL, ["id"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_shop_job_matches_sql(spark, sf001, job, sql, keys):
    assert_same_rows(job(spark, sf001).toPandas(), duck_query(sf001, sql), keys)


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_shop_jobs_on_odd_and_small_tables(spark, scale, job, sql, keys):
    root = data_dir(scale)
    assert_same_rows(job(spark, root).toPandas(), duck_query(root, sql), keys)


def test_cart_totals_examples(spark):
    df = spark.createDataFrame([(Decimal("0"),), (Decimal("500"),), (Decimal("500.01"),)], "s decimal(38,6)")
    shipping, tax, total = cm.cart_totals(F.col("s"))
    got = [r[0] for r in df.select(F.round(total, 2)).collect()]
    assert got == [Decimal("50.00"), Decimal("590.00"), Decimal("540.01")]


def test_stock_band_examples(spark):
    df = spark.createDataFrame([(0,), (9,), (10,), (11,), (None,)], "stock int")
    band, alert = cm.stock_band(F.col("stock"))
    got = [(r[0], r[1]) for r in df.select(band, alert).collect()]
    assert got == [("out", False), ("low", True), ("low", False), ("active", False), ("out", False)]


def test_toggle_parity_and_sticky_discount(spark):
    products = spark.createDataFrame(
        [("a", False, False, Decimal("0")), ("b", None, True, None), ("c", True, False, Decimal("5"))],
        "id string, featured boolean, onSale boolean, discount decimal(5,2)",
    )
    toggles = spark.createDataFrame(
        [("a", 1, "onSale"), ("a", 2, "onSale"), ("b", 3, "onSale"), ("c", 4, "featured"), ("c", 5, "onSale")],
        "id string, seq long, flag string",
    )
    got = {r.id: (r.featured, r.onSale, r.discount, r.n_toggles) for r in cm.apply_toggles(products, toggles).collect()}
    assert got["a"] == (False, False, Decimal("20.00"), 2)
    assert got["b"] == (False, False, None, 1)
    assert got["c"] == (False, True, Decimal("5.00"), 2)


def replay_changes(products, changes):
    """Apply the change log one change at a time (the brute-force form)."""
    cols = cg.VALUE_COLUMNS
    state = {r["id"]: {**{c: r[c] for c in cols}, "last_seq": None} for r in products}
    seen = set()
    for ch in sorted(changes, key=lambda r: r["seq"]):
        if ch["seq"] in seen:
            continue
        seen.add(ch["seq"])
        i = ch["id"]
        if ch["op"] == "insert":
            state[i] = {**{c: ch[c] for c in cols}, "last_seq": ch["seq"]}
        elif ch["op"] == "update" and i in state:
            for c in cols:
                if ch[c] is not None:
                    state[i][c] = ch[c]
            state[i]["last_seq"] = ch["seq"]
        elif ch["op"] == "delete" and i in state:
            del state[i]
    return state


def _rows(df):
    return [r.asDict() for r in df.collect()]


def test_merge_equals_sequential_replay_and_is_idempotent(spark, sf001):
    from tidewater.sources.tables import read_table

    products = read_table(spark, sf001, "products")
    changes = read_table(spark, sf001, "catalog_changes")
    expected = replay_changes(_rows(products), _rows(changes))
    got = {r["id"]: r for r in _rows(cj.merge_catalog_changes(spark, sf001))}
    assert set(got) == set(expected)
    for i, want in expected.items():
        assert {k: got[i][k] for k in want} == want
    again = {r["id"]: r for r in _rows(cj.merge_catalog_changes(spark, sf001))}
    assert again == got
    # applying the log in two consecutive batches gives the same catalog
    dc = cg.distinct_changes(changes)
    mid = dc.agg(F.percentile_approx("seq", 0.5)).first()[0]
    half = cg.merge_changes(cg.snapshot_state(products), dc.where(F.col("seq") <= mid))
    whole = cg.merge_changes(half, dc.where(F.col("seq") > mid))
    assert {r["id"]: r for r in _rows(whole)} == got


def allocate_sequentially(lines, stock):
    remaining = {p: max(s or 0, 0) for p, s in stock.items()}
    out = {}
    for ln in sorted(lines, key=lambda r: (r["createdAt"], r["order_id"], r["position"])):
        p, qty = ln["product"], ln["quantity"]
        r = remaining.get(p, 0) if p is not None else 0
        ok = qty is not None and 1 <= qty <= r
        if ok:
            r -= qty
        if p is not None:
            remaining[p] = r
        out[(ln["order_id"], ln["position"])] = (ok, r)
    return out


@pytest.fixture
def many_partitions(spark):
    """Sort into many partitions (no coalescing) so products span partitions."""
    keys = ["spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled"]
    saved = {k: spark.conf.get(k) for k in keys}
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield spark
    for k, v in saved.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("fan_in", [256, 2])
def test_stock_allocation_equals_sequential(many_partitions, sf001, fan_in):
    from tidewater.sources.tables import read_table

    spark = many_partitions
    orders = read_table(spark, sf001, "shop_orders")
    products = read_table(spark, sf001, "products")
    lines = cm.order_items(orders)
    got = cm.allocate_stock(lines, products, ["createdAt", "order_id", "position"], fan_in=fan_in)
    rows = {(r.order_id, r.position): (r.accepted, r.remaining_after) for r in got.collect()}
    want = allocate_sequentially(_rows(lines), {r.id: r.stock for r in products.collect()})
    assert rows == want
    assert min(v[1] for v in rows.values()) >= 0


def test_hot_product_over_many_partitions(many_partitions):
    import random

    spark = many_partitions
    rnd = random.Random(7)
    t = dt.datetime(2025, 1, 1)
    rows = [(f"o{i:05d}", 0, "hot" if i % 10 else f"p{i % 7}", rnd.choice([0, 1, 2, 3, 5, 8, 40, None]),
             t + dt.timedelta(minutes=i)) for i in range(6000)]
    lines = spark.createDataFrame(rows, "order_id string, position int, product string, quantity int, createdAt timestamp")
    products = spark.createDataFrame([("hot", 9000), ("p0", 3), ("p3", None), ("p5", -2)], "id string, stock int")
    got = cm.allocate_stock(lines, products, ["createdAt", "order_id", "position"], fan_in=2)
    got_rows = {(r.order_id, r.position): (r.accepted, r.remaining_after) for r in got.collect()}
    want = allocate_sequentially(
        [dict(order_id=o, position=p, product=pr, quantity=q, createdAt=c) for o, p, pr, q, c in rows],
        {"hot": 9000, "p0": 3, "p3": None, "p5": -2},
    )
    assert got_rows == want
    assert sum(ok for ok, _ in got_rows.values()) > 100


def test_stock_maps_compose():
    import numpy as np

    rnd = np.random.default_rng(3)
    q1, q2 = rnd.integers(-1, 9, 50), rnd.integers(-1, 9, 70)
    cap = 120
    m1, t1 = cm._stock_map(q1, cap)
    m2, t2 = cm._stock_map(q2, cap)
    m, t = cm._then(m1, t1, m2, t2, cap)
    whole, tw = cm._stock_map(np.concatenate([q1, q2]), cap)
    s = np.arange(cap + 1)
    assert (cm._at(m, t, s) == cm._at(whole, tw, s)).all()


def test_allocation_example(spark):
    t = dt.datetime(2025, 1, 1)
    lines = spark.createDataFrame(
        [("o1", 0, "p", 3, t), ("o2", 0, "p", 4, t + dt.timedelta(1)), ("o3", 0, "p", 2, t + dt.timedelta(2))],
        "order_id string, position int, product string, quantity int, createdAt timestamp",
    )
    products = spark.createDataFrame([("p", 5)], "id string, stock int")
    got = cm.allocate_stock(lines, products, ["createdAt", "order_id", "position"]).orderBy("order_id").collect()
    assert [(r.accepted, r.remaining_after) for r in got] == [(True, 2), (False, 2), (True, 0)]


def test_build_orders_rules(spark, sf001):
    from tidewater.sources.tables import read_table

    users = {r["id"]: r for r in _rows(read_table(spark, sf001, "shop_users"))}
    products = {r["id"]: r for r in _rows(read_table(spark, sf001, "products"))}
    got = {r.user_id: r for r in cj.build_orders_from_carts(spark, sf001).collect()}
    assert set(got) == {u for u, r in users.items() if r["cart"]}
    for uid, r in got.items():
        cart = users[uid]["cart"]
        known = all(e["product"] in products and products[e["product"]]["price"] is not None for e in cart)
        qty_ok = all(e["quantity"] is not None and e["quantity"] >= 1 for e in cart)
        sums = {}
        for e in cart:
            sums[e["product"]] = sums.get(e["product"], 0) + e["quantity"]
        stock_ok = all(v <= (products[p]["stock"] or 0) for p, v in sums.items()) if known else True
        want = None if known and qty_ok and stock_ok else (
            "unknown_product" if not known else "bad_quantity" if not qty_ok else "insufficient_stock")
        assert r.reason == want
        if want is None:
            assert [i.product for i in r.items] == [e["product"] for e in cart]
            sub = Decimal(0)
            for e in cart:
                p = products[e["product"]]
                price = p["price"] * (1 - p["discount"] / 100) if p["onSale"] and (p["discount"] or 0) > 0 else p["price"]
                sub += price * e["quantity"]
            total = sub + (0 if sub > 500 else 50) + sub * Decimal("0.08")
            assert r.totalAmount == total.quantize(Decimal("0.00000001"))
