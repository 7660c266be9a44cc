"""Reference SQL (DuckDB dialect) stating what the series jobs return.

Each constant is a whole query over the raw tables registered as views under
their names.  They are written the direct way (whole-series windows, self
joins) and serve as independent checks of the Spark jobs.
"""

# Cleaned readings on the hourly grid, forward/back filled and clipped.
REPAIRED_CTE = """
kept AS (
  SELECT series_id, ts, value FROM (
    SELECT series_id, ts::TIMESTAMP AS ts, CASE WHEN isnan(value) THEN NULL ELSE value END AS value,
           row_number() OVER (PARTITION BY series_id, ts ORDER BY seq) AS rn
    FROM farm_output
    WHERE ts::TIMESTAMP = date_trunc('hour', ts::TIMESTAMP)
  ) WHERE rn = 1
),
bounds AS (SELECT series_id, min(ts) AS lo, max(ts) AS hi FROM kept GROUP BY series_id),
grid AS (
  SELECT b.series_id, g.ts FROM bounds b,
  LATERAL (SELECT unnest(generate_series(b.lo, b.hi, INTERVAL 1 HOUR)) AS ts) g
),
joined AS (
  SELECT g.series_id, g.ts, k.value FROM grid g LEFT JOIN kept k USING (series_id, ts)
),
filled AS (
  SELECT series_id, ts, value AS raw_value,
         coalesce(
           last_value(value IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY ts
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           first_value(value IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY ts
             ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS v
  FROM joined
),
repaired AS (
  SELECT series_id, ts,
         CASE WHEN v < 0 THEN 0.0 WHEN v > 1 THEN 1.0 ELSE v END AS value,
         raw_value IS NULL AS filled,
         coalesce(v < 0 OR v > 1, false) AS clipped
  FROM filled
)
"""

REPAIRED_SERIES_SQL = f"WITH {REPAIRED_CTE} SELECT series_id, ts, value, filled, clipped FROM repaired"

RAW_QUALITY_PROFILE_SQL = """
SELECT series_id, count(*) AS n_rows,
       count(*) FILTER (WHERE value IS NULL OR isnan(value)) AS n_missing,
       100.0 * count(*) FILTER (WHERE value IS NULL OR isnan(value)) / count(*) AS missing_pct,
       count(*) FILTER (WHERE value = 0) AS n_zero,
       100.0 * count(*) FILTER (WHERE value = 0) / count(*) AS zero_pct,
       min(value) FILTER (WHERE NOT isnan(value)) AS min_value,
       max(value) FILTER (WHERE NOT isnan(value)) AS max_value,
       min(ts)::TIMESTAMP AS first_ts, max(ts)::TIMESTAMP AS last_ts
FROM farm_output GROUP BY series_id
"""

DESCRIBE_REPAIRED_SERIES_SQL = f"""
WITH {REPAIRED_CTE}
SELECT series_id, count(value) AS n,
       min(ts) FILTER (WHERE value IS NOT NULL) AS first_ts,
       max(ts) FILTER (WHERE value IS NOT NULL) AS last_ts,
       count(DISTINCT year(ts)) FILTER (WHERE value IS NOT NULL) AS n_years,
       avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
       quantile_cont(value, 0.75) AS q3, max(value) AS max
FROM repaired GROUP BY series_id
"""

DAILY_MEANS_SQL = f"""
WITH {REPAIRED_CTE}
SELECT series_id, ts::DATE AS day, count(*) AS n, avg(value) AS mean_value
FROM repaired WHERE value IS NOT NULL GROUP BY 1, 2
"""

CALENDAR_PROFILE_SQL = f"""
WITH {REPAIRED_CTE}
SELECT series_id, 'year' AS grain, year(ts)::INT AS bucket, count(*) AS n, avg(value) AS mean_value
FROM repaired WHERE value IS NOT NULL GROUP BY 1, 3
UNION ALL
SELECT series_id, 'month', month(ts)::INT, count(*), avg(value)
FROM repaired WHERE value IS NOT NULL GROUP BY 1, 3
UNION ALL
SELECT series_id, 'hour', hour(ts)::INT, count(*), avg(value)
FROM repaired WHERE value IS NOT NULL GROUP BY 1, 3
"""

WEEKLY_PROFILE_SQL = f"""
WITH {REPAIRED_CTE}
SELECT series_id, hour(ts)::INT AS hour,
       avg(value) FILTER (WHERE isodow(ts) = 1) AS d0, avg(value) FILTER (WHERE isodow(ts) = 2) AS d1,
       avg(value) FILTER (WHERE isodow(ts) = 3) AS d2, avg(value) FILTER (WHERE isodow(ts) = 4) AS d3,
       avg(value) FILTER (WHERE isodow(ts) = 5) AS d4, avg(value) FILTER (WHERE isodow(ts) = 6) AS d5,
       avg(value) FILTER (WHERE isodow(ts) = 7) AS d6
FROM repaired WHERE value IS NOT NULL GROUP BY 1, 2
"""

PEAK_HOURS_SQL = f"""
WITH {REPAIRED_CTE},
means AS (SELECT series_id, hour(ts)::INT AS hour, avg(value) AS mean_value
          FROM repaired WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT series_id, rank, hour, mean_value FROM (
  SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY mean_value DESC, hour)::INT AS rank FROM means
) WHERE rank <= 5
"""

MISSING_HOURS_SQL = """
WITH ids AS (SELECT DISTINCT series_id FROM farm_output),
grid AS (SELECT series_id, unnest(generate_series(TIMESTAMP '2022-01-01 00:00', TIMESTAMP '2022-12-31 23:00',
                                                  INTERVAL 1 HOUR)) AS ts FROM ids)
SELECT series_id, ts FROM grid
WHERE NOT EXISTS (SELECT 1 FROM farm_output f WHERE f.series_id = grid.series_id AND f.ts::TIMESTAMP = grid.ts)
"""

INTERPOLATE_GAPS_SQL = """
WITH kept AS (
  SELECT series_id, ts, value FROM (
    SELECT series_id, ts::TIMESTAMP AS ts, CASE WHEN isnan(value) THEN NULL ELSE value END AS value,
           row_number() OVER (PARTITION BY series_id, ts ORDER BY seq) AS rn
    FROM farm_output WHERE ts::TIMESTAMP = date_trunc('hour', ts::TIMESTAMP)
  ) WHERE rn = 1
),
bounds AS (SELECT series_id, min(ts) AS lo, max(ts) AS hi FROM kept GROUP BY series_id),
grid AS (SELECT b.series_id, g.ts FROM bounds b,
         LATERAL (SELECT unnest(generate_series(b.lo, b.hi, INTERVAL 1 HOUR)) AS ts) g),
j AS (
  SELECT g.series_id, g.ts, k.value,
         row_number() OVER (PARTITION BY g.series_id ORDER BY g.ts) AS pos
  FROM grid g LEFT JOIN kept k USING (series_id, ts)
),
n AS (
  SELECT *,
    last_value(CASE WHEN value IS NOT NULL THEN pos END IGNORE NULLS) OVER w1 AS p0,
    last_value(value IGNORE NULLS) OVER w1 AS v0,
    first_value(CASE WHEN value IS NOT NULL THEN pos END IGNORE NULLS) OVER w2 AS p1,
    first_value(value IGNORE NULLS) OVER w2 AS v1
  FROM j
  WINDOW w1 AS (PARTITION BY series_id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         w2 AS (PARTITION BY series_id ORDER BY pos ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT series_id, ts,
  CASE WHEN value IS NOT NULL THEN value
       WHEN v0 IS NULL THEN v1
       WHEN v1 IS NULL THEN v0
       ELSE v0 + (v1 - v0) * (pos - p0) / (p1 - p0) END AS value,
  value IS NULL AS filled
FROM n
"""

# Persistence pairs by row position inside each period, the direct way.
PERSISTENCE_CTE = f"""
{REPAIRED_CTE},
periods(period, lo, hi) AS (VALUES
  ('2022', TIMESTAMP '2022-01-01', TIMESTAMP '2023-01-01'),
  ('2022Q1', TIMESTAMP '2022-01-01', TIMESTAMP '2022-04-01'),
  ('2022Q2', TIMESTAMP '2022-04-01', TIMESTAMP '2022-07-01'),
  ('2022Q3', TIMESTAMP '2022-07-01', TIMESTAMP '2022-10-01'),
  ('2022Q4', TIMESTAMP '2022-10-01', TIMESTAMP '2023-01-01')),
horizons(horizon) AS (VALUES (1), (3), (6), (12), (24)),
inperiod AS (
  SELECT r.series_id, p.period, r.ts, r.value,
         row_number() OVER (PARTITION BY r.series_id, p.period ORDER BY r.ts) AS i
  FROM repaired r JOIN periods p ON r.ts >= p.lo AND r.ts < p.hi
  WHERE r.value IS NOT NULL
),
pairs AS (
  SELECT a.series_id, a.period, h.horizon, a.ts, a.value AS actual, f.value AS forecast
  FROM inperiod a CROSS JOIN horizons h
  JOIN inperiod f ON f.series_id = a.series_id AND f.period = a.period AND f.i = a.i - h.horizon
)
"""

METRICS_SELECT = """
count(*) AS n, avg(abs(actual - forecast)) AS mae, sqrt(avg((actual - forecast) ^ 2)) AS rmse,
100 * avg(abs(actual - forecast) / greatest(abs(actual), 2.22e-16)) AS mape,
CASE WHEN var_pop(actual) * count(*) = 0 THEN NULL
     ELSE 1 - sum((actual - forecast) ^ 2) / (var_pop(actual) * count(*)) END AS r2,
avg(actual - forecast) AS mean_error
"""

PERSISTENCE_BACKTEST_SQL = f"""
WITH {PERSISTENCE_CTE}
SELECT series_id, period, horizon::INT AS horizon, {METRICS_SELECT}
FROM pairs GROUP BY 1, 2, 3
"""

PERSISTENCE_ERRORS_BY_SEGMENT_SQL = f"""
WITH {PERSISTENCE_CTE},
h1 AS (SELECT * FROM pairs WHERE period = '2022' AND horizon = 1),
seg AS (
  SELECT series_id, 'hour' AS segmentation, hour(ts)::VARCHAR AS segment, actual, forecast FROM h1
  UNION ALL SELECT series_id, 'month', month(ts)::VARCHAR, actual, forecast FROM h1
  UNION ALL SELECT series_id, 'quarter', quarter(ts)::VARCHAR, actual, forecast FROM h1
  UNION ALL SELECT series_id, 'season',
    CASE WHEN month(ts) IN (12, 1, 2) THEN 'winter' WHEN month(ts) IN (3, 4, 5) THEN 'spring'
         WHEN month(ts) IN (6, 7, 8) THEN 'summer' ELSE 'fall' END, actual, forecast FROM h1
)
SELECT series_id, segmentation, segment, {METRICS_SELECT} FROM seg GROUP BY 1, 2, 3
"""

FORECAST_ERROR_HISTOGRAM_SQL = f"""
WITH {PERSISTENCE_CTE},
e AS (SELECT series_id, actual - forecast AS e FROM pairs WHERE period = '2022' AND horizon = 1),
b AS (SELECT series_id, min(e) AS lo, max(e) AS hi, (max(e) - min(e)) / 50 AS w FROM e GROUP BY 1),
bins AS (SELECT series_id, lo, w, unnest(range(1, 51)) AS bin FROM b)
SELECT bins.series_id, bin::INT AS bin, lo + (bin - 1) * w AS lower, lo + bin * w AS upper,
       (SELECT count(*) FROM e JOIN b USING (series_id)
        WHERE e.series_id = bins.series_id AND (
          (b.w = 0 AND bins.bin = 1)
          OR (b.w > 0 AND e.e >= b.lo + (bins.bin - 1) * b.w
              AND (e.e < b.lo + bins.bin * b.w OR (bins.bin = 50 AND e.e = b.hi))))) AS count
FROM bins
"""

VALUE_AUTOCORRELATION_SQL = f"""
WITH {REPAIRED_CTE},
x AS (SELECT series_id, value, row_number() OVER (PARTITION BY series_id ORDER BY ts) AS t
      FROM repaired WHERE value IS NOT NULL),
m AS (SELECT series_id, avg(value) AS m, count(*) AS n, sum(value * value) - count(*) * avg(value) ^ 2 AS s0_raw
      FROM x GROUP BY 1),
s0 AS (SELECT x.series_id, sum((value - m) ^ 2) AS s0 FROM x JOIN m USING (series_id) GROUP BY 1),
lags AS (SELECT unnest(range(1, 41)) AS k),
r AS (
  SELECT a.series_id, k, sum((a.value - m.m) * (b.value - m.m)) / any_value(s0.s0) AS acf
  FROM x a JOIN m USING (series_id) JOIN s0 USING (series_id) CROSS JOIN lags
  JOIN x b ON b.series_id = a.series_id AND b.t = a.t - k
  WHERE s0.s0 > 0
  GROUP BY 1, 2
)
SELECT r.series_id, k::INT AS lag, acf,
       1.96 * sqrt((1 + 2 * coalesce(sum(acf * acf) OVER (PARTITION BY r.series_id ORDER BY k
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) / m.n) AS band
FROM r JOIN m USING (series_id) WHERE k < m.n
"""
