-- Net sales and margin per supplier and category, with shares (DuckDB dialect).
WITH g AS (
  SELECT proveedor, categoria, COUNT(*) AS lineas, COALESCE(SUM(venta), 0) AS s, COALESCE(SUM(mb), 0) AS g
  FROM invoice_ledger
  GROUP BY proveedor, categoria
  HAVING COALESCE(SUM(venta), 0) > 0
), t AS (SELECT *, SUM(s) OVER () AS total FROM g)
SELECT COALESCE(proveedor, 'Sin proveedor') AS proveedor, COALESCE(categoria, 'Sin categoría') AS categoria,
       CAST(lineas AS BIGINT) AS lineas, CAST(ROUND(s, 2) AS DOUBLE) AS ventas_netas,
       CAST(ROUND(g, 2) AS DOUBLE) AS margen_neto,
       CASE WHEN (s) = 0 THEN 0.0 ELSE sign(CAST((g) * 10000 AS HUGEINT)) * CAST((abs(CAST((g) * 10000 AS HUGEINT)) * 20000 + CAST((s) * 10000 AS HUGEINT)) // (2 * CAST((s) * 10000 AS HUGEINT)) AS DOUBLE) / 100 END AS margen_porcentaje,
       CASE WHEN (total) = 0 THEN 0.0 ELSE CAST((CAST((s) * 10000 AS HUGEINT) * 20000 + CAST((total) * 10000 AS HUGEINT)) // (2 * CAST((total) * 10000 AS HUGEINT)) AS DOUBLE) / 100 END AS participacion
FROM t
ORDER BY s DESC, t.proveedor ASC NULLS LAST, t.categoria ASC NULLS LAST
