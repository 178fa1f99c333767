-- Acquisitions and rates per product in train and validation pairs (all 24 products listed).
, complete AS (
  SELECT ncodpers, date_trunc('month', fecha_dato) AS period, [{FLAG_LIST}] AS f FROM panel WHERE {ALL_KNOWN}
),
pairs AS (
  SELECT list_transform(list_zip(b.f, a.f), lambda z: greatest(z[1] - z[2], 0)) AS targets,
    CASE WHEN a.period < DATE '2016-04-01' THEN 'train' ELSE 'validation' END AS split
  FROM complete a JOIN complete b ON a.ncodpers = b.ncodpers AND b.period = a.period + INTERVAL 1 MONTH
  WHERE a.period <= DATE '2016-04-01'
),
per_split AS (
  SELECT split, i, sum(targets[i]) AS events, count(*) AS n FROM pairs, range(1, 25) r(i) GROUP BY split, i
)
SELECT CAST(p.item_idx AS INTEGER) AS item_idx, p.product,
  CAST(t.events AS BIGINT) AS train_events, t.events / t.n AS train_rate,
  CAST(v.events AS BIGINT) AS validation_events, v.events / v.n AS validation_rate
FROM products p
LEFT JOIN per_split t ON t.split = 'train' AND t.i = p.item_idx + 1
LEFT JOIN per_split v ON v.split = 'validation' AND v.i = p.item_idx + 1
