-- Missing share per snapshot date of the 22 profile columns that are null on at least one line.
, per_date AS (
  SELECT fecha_dato, count(*) AS n_rows, {PROFILE_NULLS} FROM lines GROUP BY fecha_dato
),
long AS (
  UNPIVOT per_date ON {PROFILE_COLUMNS} INTO NAME column_name VALUE nulls
)
SELECT column_name, fecha_dato, nulls / n_rows AS missing_share
FROM long
WHERE column_name IN (SELECT column_name FROM long GROUP BY column_name HAVING sum(nulls) > 0)
