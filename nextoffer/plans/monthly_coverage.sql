SELECT fecha_dato, rows, customers,
  100.0 * (rows - lag(rows) OVER (ORDER BY fecha_dato)) / lag(rows) OVER (ORDER BY fecha_dato) AS row_growth_pct
FROM (SELECT fecha_dato, count(*) AS rows, count(DISTINCT ncodpers) AS customers FROM lines GROUP BY fecha_dato)
