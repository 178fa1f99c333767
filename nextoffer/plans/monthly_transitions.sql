-- Per target month (second to last panel month, all present): pairs, complete pairs, additions in
-- complete pairs, removals under per-product validity, additions per thousand complete pairs.
, months AS (
  SELECT ncodpers, CAST(date_trunc('month', fecha_dato) AS DATE) AS month, [{FLAG_LIST}] AS f FROM (
    SELECT *, row_number() OVER (PARTITION BY ncodpers, date_trunc('month', fecha_dato) ORDER BY fecha_dato DESC) AS rk FROM panel
  ) WHERE rk = 1
),
pairs AS (
  SELECT a.ncodpers, b.month AS target_month, a.f AS fa, b.f AS fb,
    list_bool_and(list_transform(list_concat(a.f, b.f), lambda x: x IS NOT NULL)) AS complete
  FROM months a JOIN months b ON a.ncodpers = b.ncodpers AND b.month = CAST(a.month + INTERVAL 1 MONTH AS DATE)
),
item_rows AS (
  SELECT target_month, complete, fa[i] AS a, fb[i] AS b FROM pairs, range(1, 25) r(i)
),
bounds AS (
  SELECT min(month) AS lo, max(month) AS hi FROM months
),
spine AS (
  SELECT CAST(unnest(generate_series(CAST(lo AS TIMESTAMP) + INTERVAL 1 MONTH, CAST(hi AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE) AS target_month
  FROM bounds
),
per_month AS (
  SELECT target_month, count(*) AS n_pairs, count(*) FILTER (WHERE complete) AS n_complete FROM pairs GROUP BY target_month
),
per_item AS (
  SELECT target_month, count(*) FILTER (WHERE complete AND a = 0 AND b = 1) AS n_added, count(*) FILTER (WHERE a = 1 AND b = 0) AS n_removed
  FROM item_rows GROUP BY target_month
)
SELECT s.target_month,
  CAST(coalesce(p.n_pairs, 0) AS BIGINT) AS pairs,
  CAST(coalesce(p.n_complete, 0) AS BIGINT) AS complete_pairs,
  CAST(coalesce(i.n_added, 0) AS BIGINT) AS additions,
  CAST(coalesce(i.n_removed, 0) AS BIGINT) AS removals,
  CASE WHEN coalesce(p.n_complete, 0) > 0 THEN 1000.0 * coalesce(i.n_added, 0) / p.n_complete END AS additions_per_1000
FROM spine s
LEFT JOIN per_month p ON p.target_month = s.target_month
LEFT JOIN per_item i ON i.target_month = s.target_month
