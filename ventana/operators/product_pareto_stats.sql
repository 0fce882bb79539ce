-- Pareto summary over the leading 200 products (DuckDB dialect).
WITH g AS (
  SELECT articulo, categoria, COALESCE(SUM(venta), 0) AS total_ventas
  FROM invoice_ledger
  WHERE articulo IS NOT NULL AND articulo <> ''
  GROUP BY articulo, categoria
  HAVING COALESCE(SUM(venta), 0) > 0
), r AS (
  SELECT *, ROW_NUMBER() OVER (ORDER BY total_ventas DESC, articulo ASC NULLS LAST, categoria ASC NULLS LAST) AS ranking,
         SUM(total_ventas) OVER (ORDER BY total_ventas DESC, articulo ASC NULLS LAST, categoria ASC NULLS LAST
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running,
         SUM(total_ventas) OVER () AS tv, COUNT(*) OVER () AS n
  FROM g
), c AS (
  SELECT *, CASE WHEN (tv) = 0 THEN 0.0 ELSE CAST((CAST((running) * 10000 AS HUGEINT) * 20000 + CAST((tv) * 10000 AS HUGEINT)) // (2 * CAST((tv) * 10000 AS HUGEINT)) AS DOUBLE) / 100 END AS cum FROM r WHERE ranking <= 200
), a AS (
  SELECT COALESCE(MAX(n), 0) AS total, COUNT(*) FILTER (WHERE cum <= 80) AS top80 FROM c
)
SELECT CAST(total AS BIGINT) AS total_productos, CAST(top80 AS BIGINT) AS productos_top_80,
       CASE WHEN (total) = 0 THEN 0.0 ELSE CAST((CAST((top80) * 10000 AS HUGEINT) * 2000 + CAST((total) * 10000 AS HUGEINT)) // (2 * CAST((total) * 10000 AS HUGEINT)) AS DOUBLE) / 10 END AS porcentaje_productos_top_80,
       top80 <= total * 0.3 AS cumple_regla_80_20
FROM a
