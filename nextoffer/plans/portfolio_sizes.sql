-- Number of products held by complete final-month customers: customers and share per size.
, final AS (
  SELECT * FROM panel WHERE fecha_dato = (SELECT max(fecha_dato) FROM panel)
),
complete AS (
  SELECT list_sum([{FLAG_LIST}]) AS n FROM final WHERE {ALL_KNOWN}
)
SELECT CAST(n AS INTEGER) AS n_products, CAST(count(*) AS BIGINT) AS customers,
  count(*) / (SELECT count(*) FROM complete) AS share,
  (SELECT count(*) FROM complete) / (SELECT count(*) FROM final) AS complete_share
FROM complete GROUP BY n
