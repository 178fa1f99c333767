SELECT CAST(year(fecha_alta) AS INTEGER) AS signup_year, count(*) AS customers
FROM (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY ncodpers ORDER BY fecha_dato DESC, line_no DESC) AS rn FROM lines) WHERE rn = 1)
WHERE fecha_alta IS NOT NULL GROUP BY 1
