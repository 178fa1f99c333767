-- Adjacent customer months (each month represented by its latest row): pair counts, additions under
-- per-product and complete-pair validity, per-pair additions over complete pairs, removals.
, months AS (
  SELECT ncodpers, date_trunc('month', fecha_dato) AS month, [{FLAG_LIST}] AS f FROM (
    SELECT *, row_number() OVER (PARTITION BY ncodpers, date_trunc('month', fecha_dato) ORDER BY fecha_dato DESC) AS rk FROM panel
  ) WHERE rk = 1
),
pairs AS (
  SELECT a.ncodpers, b.month AS target_month, a.f AS fa, b.f AS fb,
    list_bool_and(list_transform(list_concat(a.f, b.f), lambda x: x IS NOT NULL)) AS complete
  FROM months a JOIN months b ON a.ncodpers = b.ncodpers AND b.month = a.month + INTERVAL 1 MONTH
),
item_rows AS (
  SELECT ncodpers, target_month, complete, fa[i] AS a, fb[i] AS b FROM pairs, range(1, 25) r(i)
),
per_pair AS (
  SELECT ncodpers, target_month, complete, sum(CASE WHEN a = 0 AND b = 1 THEN 1 ELSE 0 END) AS added
  FROM item_rows GROUP BY ncodpers, target_month, complete
)
SELECT
  (SELECT CAST(count(*) AS BIGINT) FROM pairs) AS adjacent_pairs,
  (SELECT CAST(count(*) AS BIGINT) FROM pairs WHERE complete) AS complete_pairs,
  (SELECT CAST(count(*) AS BIGINT) FROM item_rows WHERE a = 0 AND b = 1) AS additions_valid,
  (SELECT CAST(count(*) AS BIGINT) FROM item_rows WHERE complete AND a = 0 AND b = 1) AS additions_complete,
  (SELECT avg(CASE WHEN added > 0 THEN 1.0 ELSE 0.0 END) FROM per_pair WHERE complete) AS share_with_addition,
  (SELECT avg(added) FROM per_pair WHERE complete) AS mean_additions,
  (SELECT CAST(max(added) AS INTEGER) FROM per_pair WHERE complete) AS max_additions,
  (SELECT CAST(count(*) AS BIGINT) FROM item_rows WHERE a = 1 AND b = 0) AS removals_valid
