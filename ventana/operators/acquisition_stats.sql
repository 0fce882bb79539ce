-- Summary of the first 24 months of the acquisition trend (DuckDB dialect).
WITH f AS (
  SELECT cliente, MIN(fecha) AS t FROM invoice_ledger
  WHERE trim(cliente) <> '' AND length(trim(fecha)) >= 7 GROUP BY cliente
), m AS (
  SELECT CASE
           WHEN regexp_matches(t, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN substr(t, 1, 7)
           WHEN regexp_matches(t, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
             THEN right(t, 4) || '-' || lpad(split_part(t, '/', 2), 2, '0')
           WHEN regexp_matches(t, '[0-9]{4}') THEN regexp_extract(t, '([0-9]{4})', 1) || '-01'
           ELSE '2024-01' END AS mes
  FROM f
), trend AS (
  SELECT mes, COUNT(*) AS n FROM m WHERE regexp_matches(mes, '^[0-9]{4}-[0-9]{2}$')
  GROUP BY mes ORDER BY mes LIMIT 24
), a AS (
  SELECT COALESCE(SUM(n), 0) AS total, COUNT(*) AS k, COALESCE(MAX(n), 0) AS mx FROM trend
)
SELECT CAST(total AS BIGINT) AS total_clientes, CAST(k AS BIGINT) AS periodos_analizados,
       CASE WHEN (k) = 0 THEN 0.0 ELSE CAST((CAST((total) * 10000 AS HUGEINT) * 20 + CAST((k) * 10000 AS HUGEINT)) // (2 * CAST((k) * 10000 AS HUGEINT)) AS DOUBLE) / 10 END AS promedio_mensual, CAST(mx AS BIGINT) AS max_clientes_mes,
       (SELECT MIN(mes) FROM trend WHERE n = a.mx) AS mejor_mes
FROM a
