-- Non-null count, missing percentage, distinct dates and range of the three date columns (cleaned lines).
SELECT 'fecha_dato' AS column_name, CAST(count(fecha_dato) AS BIGINT) AS non_null,
  100.0 * (count(*) - count(fecha_dato)) / count(*) AS missing_pct, CAST(count(DISTINCT fecha_dato) AS BIGINT) AS distinct_dates,
  min(fecha_dato) AS min_date, max(fecha_dato) AS max_date
FROM lines
UNION ALL
SELECT 'fecha_alta', CAST(count(fecha_alta) AS BIGINT), 100.0 * (count(*) - count(fecha_alta)) / count(*),
  CAST(count(DISTINCT fecha_alta) AS BIGINT), min(fecha_alta), max(fecha_alta)
FROM lines
UNION ALL
SELECT 'ult_fec_cli_1t', CAST(count(ult_fec_cli_1t) AS BIGINT), 100.0 * (count(*) - count(ult_fec_cli_1t)) / count(*),
  CAST(count(DISTINCT ult_fec_cli_1t) AS BIGINT), min(ult_fec_cli_1t), max(ult_fec_cli_1t)
FROM lines
