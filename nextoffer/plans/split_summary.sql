-- Pairs of complete adjacent months per split (train before 2016-04, validation on it): counts, range, additions.
, complete AS (
  SELECT ncodpers, date_trunc('month', fecha_dato) AS period, [{FLAG_LIST}] AS f FROM panel WHERE {ALL_KNOWN}
),
pairs AS (
  SELECT a.ncodpers, a.period, list_sum(list_transform(list_zip(b.f, a.f), lambda z: greatest(z[1] - z[2], 0))) AS n_added,
    CASE WHEN a.period < DATE '2016-04-01' THEN 'train' ELSE 'validation' END AS split
  FROM complete a JOIN complete b ON a.ncodpers = b.ncodpers AND b.period = a.period + INTERVAL 1 MONTH
  WHERE a.period <= DATE '2016-04-01'
)
SELECT split, CAST(count(*) AS BIGINT) AS pairs, CAST(count(DISTINCT ncodpers) AS BIGINT) AS customers,
  CAST(min(period) AS DATE) AS first_period, CAST(max(period) AS DATE) AS last_period,
  CAST(sum(n_added) AS BIGINT) AS additions, avg(CASE WHEN n_added > 0 THEN 1.0 ELSE 0.0 END) AS purchase_share
FROM pairs GROUP BY split
