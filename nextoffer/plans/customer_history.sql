SELECT ncodpers, CAST(count(DISTINCT fecha_dato) AS INTEGER) AS n_dates, min(fecha_dato) AS first_date, max(fecha_dato) AS last_date,
  CAST((year(max(fecha_dato)) * 12 + month(max(fecha_dato))) - (year(min(fecha_dato)) * 12 + month(min(fecha_dato))) + 1 AS INTEGER) AS span_months,
  CAST((year(max(fecha_dato)) * 12 + month(max(fecha_dato))) - (year(min(fecha_dato)) * 12 + month(min(fecha_dato))) + 1
    - count(DISTINCT year(fecha_dato) * 12 + month(fecha_dato)) AS INTEGER) AS missing_months
FROM lines GROUP BY ncodpers
