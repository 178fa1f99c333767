-- Cleaned snapshot lines (every line with a valid key and date, repeated lines kept),
-- written for DuckDB over the raw table customer_snapshots.
WITH t AS (
  SELECT line_no,
    {TRIMMED}
  FROM customer_snapshots
),
cleaned_lines AS (
  SELECT line_no,
    CASE WHEN regexp_full_match(ncodpers, '-?[0-9]+') THEN TRY_CAST(ncodpers AS BIGINT) END AS ncodpers,
    CASE WHEN regexp_full_match(fecha_dato, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(fecha_dato AS DATE) END AS fecha_dato,
    {NUMBERS},
    {TEXTS},
    {FLAGS},
    CASE WHEN regexp_full_match(fecha_alta, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(fecha_alta AS DATE) END AS fecha_alta,
    CASE WHEN regexp_full_match(ult_fec_cli_1t, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(ult_fec_cli_1t AS DATE) END AS ult_fec_cli_1t,
    conyuemp
  FROM t
),
lines AS (
  SELECT * FROM cleaned_lines WHERE ncodpers IS NOT NULL AND fecha_dato IS NOT NULL
),
panel AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ncodpers, fecha_dato ORDER BY line_no DESC) AS rn FROM lines
  ) WHERE rn = 1
)
