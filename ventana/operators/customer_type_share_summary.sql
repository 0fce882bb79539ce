-- Summary of the segment share report with five shown segments (DuckDB dialect).
WITH g AS (
  SELECT CASE WHEN trim(tipo_cliente) <> '' THEN trim(tipo_cliente) ELSE 'Sin categoría' END AS k,
         ROUND(SUM(CASE WHEN venta > 0 THEN venta ELSE 0 END), 2) AS s2, ROUND(SUM(CASE WHEN mb > 0 THEN mb ELSE 0 END), 2) AS m2
  FROM invoice_ledger
  WHERE trim(cliente) <> '' AND venta IS NOT NULL
  GROUP BY 1
  HAVING SUM(CASE WHEN venta > 0 THEN venta ELSE 0 END) > 0
), a AS (
  SELECT COUNT(*) AS t, COALESCE(SUM(s2), 0) AS v, COALESCE(SUM(m2), 0) AS m FROM g
)
SELECT CAST(t AS BIGINT) AS total_tipos, CAST(v AS DOUBLE) AS total_ventas, CAST(m AS DOUBLE) AS total_mb,
       CASE WHEN (v) = 0 THEN 0.0 ELSE CAST((CAST((m) * 10000 AS HUGEINT) * 2000 + CAST((v) * 10000 AS HUGEINT)) // (2 * CAST((v) * 10000 AS HUGEINT)) AS DOUBLE) / 10 END AS margen_general,
       CAST(LEAST(t, 5) AS BIGINT) AS showing_top, CAST(GREATEST(t - 5, 0) AS BIGINT) AS grouped_as_others
FROM a
