SELECT count(*) AS rows, 48 AS columns, count(DISTINCT ncodpers) AS customers,
  CAST(count(DISTINCT fecha_dato) AS INTEGER) AS dates, min(fecha_dato) AS first_date, max(fecha_dato) AS last_date,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT ncodpers, fecha_dato FROM lines)) AS surplus_rows
FROM lines
