SELECT
  CAST(count(*) FILTER (WHERE ind_nuevo = 1 AND antiguedad > 6) AS BIGINT) AS new_with_tenure_over_6,
  CAST(count(*) FILTER (WHERE ind_nuevo = 0 AND antiguedad BETWEEN 0 AND 6) AS BIGINT) AS not_new_with_tenure_0_6,
  CAST(count(*) FILTER (WHERE (pais_residencia = 'ES') <> (indresi = 'S')) AS BIGINT) AS country_residence_mismatch,
  CAST(count(DISTINCT tipodom) AS BIGINT) AS tipodom_distinct
FROM lines
