"""Reference SQL (DuckDB dialect) for the final state of the streaming jobs."""

HOURLY_TEMPERATURE_STREAM_SQL = """
WITH f AS (
  SELECT device_id, seq, min(received_at)::TIMESTAMP AS r, any_value(ts)::TIMESTAMP AS ts,
         any_value(kind) AS kind, any_value(ok) AS ok, any_value(b0) AS b0, any_value(b1) AS b1
  FROM sensor_frames GROUP BY 1, 2),
t AS (SELECT device_id, date_trunc('hour', ts) AS w, r,
             (CASE WHEN b0 * 16 + b1 // 16 >= 2048 THEN b0 * 16 + b1 // 16 - 4096
                   ELSE b0 * 16 + b1 // 16 END) * 0.0625 AS temp
      FROM f WHERE kind = 'tick' AND ok AND b0 IS NOT NULL AND b1 IS NOT NULL)
SELECT device_id, w AS window_start, count(*) AS n, avg(temp) AS mean_temp, greatest(avg(temp) + 10, 0) AS increment
FROM t WHERE r <= w + INTERVAL 3 HOUR GROUP BY 1, 2
"""

CUSTOMER_TOTALS_STREAM_SQL = """
SELECT "user", count(*) AS n_orders, sum(totalAmount)::DECIMAL(28,2) AS total_spent,
       max(createdAt)::TIMESTAMP AS last_order_at
FROM shop_orders WHERE "user" IS NOT NULL GROUP BY 1
"""
