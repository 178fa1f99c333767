-- Ownership rate of each product per snapshot date over known flags (cleaned lines, repeats kept).
, long AS (
  SELECT fecha_dato, CAST(i - 1 AS INTEGER) AS item_idx, [{FLAG_LIST}][i] AS flag FROM lines, range(1, 25) r(i)
)
SELECT fecha_dato, item_idx, CAST(count(flag) AS BIGINT) AS known, avg(flag) AS prevalence
FROM long GROUP BY fecha_dato, item_idx
