"""Reference SQL (DuckDB dialect) stating what the shop jobs return, over the
raw tables registered as views under their names."""

# Outer whitespace as the jobs define it: ASCII space classes plus the
# Unicode spaces that show up in exports.
_WS = r"[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]"


def _strip(col: str) -> str:
    return f"regexp_replace({col}, '^{_WS}+|{_WS}+$', '', 'g')"


_SALE = "CASE WHEN onSale AND discount > 0 THEN price * (100 - discount) * 0.01 ELSE price END"

SALE_PRICES_SQL = f"SELECT id, price, CAST({_SALE} AS DECIMAL(24,6)) AS sale_price FROM products"

STOCK_STATUS_SQL = """
SELECT id, stock,
       CASE WHEN coalesce(stock, 0) > 10 THEN 'active' WHEN coalesce(stock, 0) > 0 THEN 'low' ELSE 'out' END AS band,
       coalesce(stock, 0) > 0 AND coalesce(stock, 0) < 10 AS alert
FROM products
"""

PRICE_USER_CARTS_SQL = f"""
WITH u AS (SELECT id, any_value(cart) AS cart FROM shop_users GROUP BY id),
p AS (SELECT id, {_SALE} AS sp FROM products WHERE price IS NOT NULL),
l AS (SELECT user_id, e.product AS product, e.quantity AS quantity
      FROM (SELECT id AS user_id, unnest(cart) AS e FROM u)),
a AS (SELECT user_id, count(*) AS n_lines, sum(coalesce(quantity, 0)) AS n_units, sum(sp * quantity) AS sub
      FROM l JOIN p ON p.id = l.product GROUP BY user_id),
t AS (SELECT u.id AS user_id, coalesce(n_lines, 0) AS n_lines, coalesce(n_units, 0) AS n_units,
             coalesce(sub, 0) AS sub FROM u LEFT JOIN a ON a.user_id = u.id)
SELECT user_id, n_lines::BIGINT AS n_lines, n_units::BIGINT AS n_units,
       round(sub, 2)::DECIMAL(18,2) AS subtotal,
       (CASE WHEN sub > 500 THEN 0 ELSE 50 END)::DECIMAL(18,2) AS shipping,
       round(sub * 0.08, 2)::DECIMAL(18,2) AS tax,
       round(sub + sub * 0.08 + CASE WHEN sub > 500 THEN 0 ELSE 50 END, 2)::DECIMAL(18,2) AS total
FROM t
"""

ASSIGN_BUSINESS_KEYS_SQL = """
SELECT 'order' AS entity, id, 'ORD-' || (epoch_us(createdAt) // 1000)::VARCHAR || '-' || id AS key FROM shop_orders
UNION ALL
SELECT 'product', id, coalesce(sku, 'SKU-' || (epoch_us(createdAt) // 1000)::VARCHAR || '-' || id) FROM products
"""

CATALOG_SEARCH_SQL = """
SELECT 'text_pro' AS request, id, name, category FROM products
WHERE coalesce(regexp_matches(name, 'pro', 'i'), false) OR coalesce(regexp_matches(description, 'pro', 'i'), false)
   OR coalesce(regexp_matches(category, 'pro', 'i'), false) OR coalesce(regexp_matches(brand, 'pro', 'i'), false)
UNION ALL
SELECT 'garden_sale', id, name, category FROM products WHERE category = 'Garden' AND onSale AND discount > 0
UNION ALL
SELECT 'featured_tools', id, name, category FROM products WHERE category = 'Tools' AND featured
"""

PRODUCT_TEXT_SEARCH_SQL = """
SELECT t.term, p.id FROM products p, (VALUES ('heavy-duty'), ('½-inch'), ('co.')) AS t(term)
WHERE coalesce(contains(lower(p.name), t.term), false) OR coalesce(contains(lower(p.description), t.term), false)
   OR coalesce(contains(lower(p.brand), t.term), false) OR coalesce(contains(lower(p.sku), t.term), false)
"""

CATEGORY_PRODUCT_COUNTS_SQL = """
SELECT c.category, (SELECT count(*) FROM products p WHERE p.category = c.category) AS n_products
FROM (VALUES ('Tools'), ('Electrical'), ('Plumbing'), ('Paint'), ('Hardware'), ('Safety'), ('Garden'),
             ('Building Materials')) AS c(category)
"""

CUSTOMER_ORDER_COUNTS_SQL = """
SELECT u.id AS user_id, (SELECT count(*) FROM shop_orders o WHERE o."user" = u.id) AS n_orders
FROM (SELECT DISTINCT id FROM shop_users) u
"""

ENRICH_ORDER_ITEMS_SQL = f"""
WITH it AS (
  SELECT id AS order_id, "user", unnest(items) AS it, unnest(range(0, len(items))) AS position FROM shop_orders
),
u AS (SELECT id, any_value(username) AS username, any_value(email) AS email FROM shop_users GROUP BY id)
SELECT order_id, position::INT AS position, it."user", u.username, u.email,
       CASE WHEN coalesce({_strip('u.username')}, '') <> '' THEN u.username
            WHEN coalesce({_strip('u.email')}, '') <> '' THEN u.email ELSE 'Guest' END AS display_name,
       (it.it).product AS product, p.name AS product_name, p.category,
       (it.it).quantity AS quantity, (it.it).price AS price
FROM it LEFT JOIN u ON u.id = it."user" LEFT JOIN products p ON p.id = (it.it).product
"""

LOOKUP_ORDER_PRODUCTS_SQL = """
WITH r AS (SELECT it.product AS product, count(*) AS n_lines
           FROM (SELECT unnest(items) AS it FROM shop_orders) WHERE it.product IS NOT NULL GROUP BY 1)
SELECT r.product, p.id IS NOT NULL AS found, p.name, p.price, r.n_lines FROM r LEFT JOIN products p ON p.id = r.product
"""

NEWEST_ORDERS_PER_USER_SQL = """
SELECT "user", rank, order_id, createdAt::TIMESTAMP AS createdAt, totalAmount, orderStatus FROM (
  SELECT "user", row_number() OVER (PARTITION BY "user" ORDER BY createdAt DESC, id)::INT AS rank,
         id AS order_id, createdAt, totalAmount, orderStatus
  FROM shop_orders WHERE "user" IS NOT NULL
) WHERE rank <= 5
"""

NORMALIZE_CATALOG_DOCUMENTS_SQL = f"""
SELECT id, {_strip('name')} AS name, coalesce(image, '/images/placeholder.jpg') AS image,
       coalesce(stock, 0) AS stock, coalesce(discount, 0)::DECIMAL(5,2) AS discount, coalesce(rating, 0) AS rating,
       coalesce(reviewCount, 0) AS reviewCount, coalesce(featured, false) AS featured,
       coalesce(onSale, false) AS onSale
FROM products
"""

ORDERS_FOR_VIEWERS_SQL = """
WITH v AS (SELECT id, any_value(role) AS role FROM shop_users GROUP BY id),
vis AS (
  SELECT v.id AS viewer_id, o.id AS order_id, o.createdAt
  FROM v JOIN shop_orders o ON v.role = 'admin' OR o."user" = v.id
)
SELECT viewer_id, order_id, createdAt::TIMESTAMP AS createdAt,
       row_number() OVER (PARTITION BY viewer_id ORDER BY createdAt DESC, order_id) AS rank
FROM vis
"""

PAGINATE_CATALOG_SQL = """
SELECT position, id, createdAt::TIMESTAMP AS createdAt, total, pages FROM (
  SELECT row_number() OVER (ORDER BY createdAt DESC, id) AS position, id, createdAt,
         count(*) OVER () AS total, ceil(count(*) OVER () / 12)::BIGINT AS pages
  FROM products
) WHERE position BETWEEN 25 AND 36
"""

STOREFRONT_SHELVES_SQL = """
SELECT shelf, rank, id, name FROM (
  SELECT 'featured' AS shelf, row_number() OVER (ORDER BY id)::INT AS rank, id, name FROM products WHERE featured
  UNION ALL
  SELECT 'sale', row_number() OVER (ORDER BY id)::INT, id, name FROM products WHERE onSale AND discount > 0
) WHERE rank <= 8
"""

SCREEN_REGISTRATIONS_SQL = f"""
WITH r AS (
  SELECT id, any_value(createdAt) AS createdAt, lower({_strip('any_value(email)')}) AS e,
         {_strip('any_value(username)')} AS u
  FROM shop_users GROUP BY id
),
f AS (
  SELECT id, u,
    e IS NOT NULL AND count(*) OVER (PARTITION BY e ORDER BY createdAt, id
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > 0 AS et,
    u IS NOT NULL AND count(*) OVER (PARTITION BY u ORDER BY createdAt, id
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > 0 AS ut
  FROM r
)
SELECT id, len(reasons) = 0 AS accepted, reasons FROM (
  SELECT id, list_filter([CASE WHEN et THEN 'email_taken' END, CASE WHEN ut THEN 'username_taken' END,
                          CASE WHEN length(u) < 3 THEN 'username_short' END], lambda x: x IS NOT NULL) AS reasons
  FROM f
)
"""

STORE_KPIS_SQL = """
SELECT (SELECT count(DISTINCT id) FROM products) AS n_products,
       (SELECT count(DISTINCT id) FROM shop_users) AS n_users,
       count(*) AS n_orders, count(*) FILTER (WHERE orderStatus = 'pending') AS n_pending,
       coalesce(sum(totalAmount) FILTER (WHERE paymentStatus = 'completed'), 0)::DECIMAL(28,2) AS completed_revenue,
       coalesce(sum(totalAmount), 0)::DECIMAL(28,2) AS all_revenue
FROM shop_orders
"""

VALIDATE_CATALOG_SQL = f"""
WITH d AS (SELECT sku, count(*) AS n FROM products WHERE sku IS NOT NULL GROUP BY sku),
c AS (
  SELECT p.id, list_filter([
    CASE WHEN p.name IS NULL OR {_strip('p.name')} = '' THEN 'name_required' END,
    CASE WHEN p.description IS NULL OR {_strip('p.description')} = '' THEN 'description_required' END,
    CASE WHEN p.price IS NULL THEN 'price_required' END,
    CASE WHEN p.category IS NULL OR {_strip('p.category')} = '' THEN 'category_required' END,
    CASE WHEN p.price < 0 THEN 'price_negative' END,
    CASE WHEN p.originalPrice < 0 THEN 'original_price_negative' END,
    CASE WHEN p.stock < 0 THEN 'stock_negative' END,
    CASE WHEN p.discount < 0 OR p.discount > 100 THEN 'discount_range' END,
    CASE WHEN p.rating < 0 OR p.rating > 5 THEN 'rating_range' END,
    CASE WHEN p.category IS NOT NULL AND {_strip('p.category')} <> '' AND p.category NOT IN
      ('Tools', 'Electrical', 'Plumbing', 'Paint', 'Hardware', 'Safety', 'Garden', 'Building Materials')
      THEN 'category_enum' END,
    CASE WHEN d.n > 1 THEN 'sku_duplicate' END], lambda x: x IS NOT NULL) AS violations
  FROM products p LEFT JOIN d ON d.sku = p.sku
)
SELECT id, violations, len(violations) = 0 AS valid FROM c
"""

VALIDATE_ORDERS_SQL = """
WITH d AS (SELECT orderNumber, count(*) AS n FROM shop_orders GROUP BY orderNumber),
c AS (
  SELECT o.id, list_filter([
    CASE WHEN len(list_filter(o.items, lambda i: i.quantity IS NULL OR i.quantity < 1)) > 0 THEN 'quantity_min' END,
    CASE WHEN o.totalAmount < 0 OR len(list_filter(o.items, lambda i: i.price < 0)) > 0 THEN 'amount_negative' END,
    CASE WHEN o.paymentMethod IS NULL OR o.paymentMethod NOT IN
      ('credit_card', 'debit_card', 'paypal', 'cash_on_delivery', 'upi') THEN 'payment_method_enum' END,
    CASE WHEN o.paymentStatus IS NULL OR o.paymentStatus NOT IN ('pending', 'completed', 'failed', 'refunded')
      THEN 'payment_status_enum' END,
    CASE WHEN o.orderStatus IS NULL OR o.orderStatus NOT IN
      ('pending', 'confirmed', 'processing', 'shipped', 'delivered', 'cancelled') THEN 'order_status_enum' END,
    CASE WHEN d.n > 1 THEN 'order_number_duplicate' END], lambda x: x IS NOT NULL) AS violations
  FROM shop_orders o LEFT JOIN d ON d.orderNumber IS NOT DISTINCT FROM o.orderNumber
)
SELECT id, violations, len(violations) = 0 AS valid FROM c
"""
