-- Smoothed acquisition rate per product over training pairs (complete adjacent months before 2016-04).
, complete AS (
  SELECT ncodpers, date_trunc('month', fecha_dato) AS period, [{FLAG_LIST}] AS f FROM panel WHERE {ALL_KNOWN}
),
pairs AS (
  SELECT a.ncodpers, a.period, list_transform(list_zip(b.f, a.f), lambda z: greatest(z[1] - z[2], 0)) AS targets
  FROM complete a JOIN complete b ON a.ncodpers = b.ncodpers AND b.period = a.period + INTERVAL 1 MONTH
  WHERE a.period < DATE '2016-04-01'
)
SELECT CAST(i - 1 AS INTEGER) AS item_idx, p.product, CAST(sum(targets[i]) AS BIGINT) AS events, CAST(count(*) AS BIGINT) AS pairs,
  (sum(targets[i]) + 1.0) / (count(*) + 2.0) AS prior
FROM pairs, range(1, 25) r(i), products p WHERE p.item_idx = i - 1
GROUP BY i, p.product
