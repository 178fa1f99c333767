-- Per target month (second to last panel month, all present) and product: valid pairs, additions and
-- additions per thousand valid pairs (0 without valid pairs).
, months AS (
  SELECT ncodpers, CAST(date_trunc('month', fecha_dato) AS DATE) AS month, [{FLAG_LIST}] AS f FROM (
    SELECT *, row_number() OVER (PARTITION BY ncodpers, date_trunc('month', fecha_dato) ORDER BY fecha_dato DESC) AS rk FROM panel
  ) WHERE rk = 1
),
item_rows AS (
  SELECT b.month AS target_month, i - 1 AS item_idx, a.f[i] AS a, b.f[i] AS b
  FROM months a JOIN months b ON a.ncodpers = b.ncodpers AND b.month = CAST(a.month + INTERVAL 1 MONTH AS DATE), range(1, 25) r(i)
),
bounds AS (
  SELECT min(month) AS lo, max(month) AS hi FROM months
),
spine AS (
  SELECT CAST(unnest(generate_series(CAST(lo AS TIMESTAMP) + INTERVAL 1 MONTH, CAST(hi AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE) AS target_month
  FROM bounds
),
per_item AS (
  SELECT target_month, item_idx, count(*) FILTER (WHERE a IS NOT NULL AND b IS NOT NULL) AS n_valid, count(*) FILTER (WHERE a = 0 AND b = 1) AS n_added
  FROM item_rows GROUP BY target_month, item_idx
)
SELECT s.target_month, CAST(p.item_idx AS INTEGER) AS item_idx,
  CAST(coalesce(v.n_valid, 0) AS BIGINT) AS valid_pairs,
  CAST(coalesce(v.n_added, 0) AS BIGINT) AS additions,
  CASE WHEN coalesce(v.n_valid, 0) > 0 THEN 1000.0 * v.n_added / v.n_valid ELSE 0.0 END AS additions_per_1000
FROM spine s CROSS JOIN products p
LEFT JOIN per_item v ON v.target_month = s.target_month AND v.item_idx = p.item_idx
