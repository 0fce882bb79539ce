-- Pareto classes for every product with positive net sales (DuckDB dialect).
WITH g AS (
  SELECT articulo, categoria, COALESCE(SUM(venta), 0) AS total_ventas, COALESCE(SUM(cantidad), 0) AS total_cantidad,
         COALESCE(SUM(mb), 0) AS total_margen
  FROM invoice_ledger
  WHERE articulo IS NOT NULL AND articulo <> ''
  GROUP BY articulo, categoria
  HAVING COALESCE(SUM(venta), 0) > 0
), r AS (
  SELECT g.*,
         ROW_NUMBER() OVER (ORDER BY total_ventas DESC, articulo ASC NULLS LAST, categoria ASC NULLS LAST) AS ranking,
         SUM(total_ventas) OVER (ORDER BY total_ventas DESC, articulo ASC NULLS LAST, categoria ASC NULLS LAST
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running,
         SUM(total_ventas) OVER () AS tv, COUNT(*) OVER () AS n
  FROM g
), c AS (
  SELECT *, CASE WHEN (tv) = 0 THEN 0.0 ELSE CAST((CAST((running) * 10000 AS HUGEINT) * 20000 + CAST((tv) * 10000 AS HUGEINT)) // (2 * CAST((tv) * 10000 AS HUGEINT)) AS DOUBLE) / 100 END AS cum FROM r
)
SELECT CAST(ranking AS BIGINT) AS ranking, articulo AS producto, COALESCE(categoria, 'Sin categoría') AS categoria,
       total_ventas, total_cantidad, total_margen,
       CASE WHEN (tv) = 0 THEN 0.0 ELSE CAST((CAST((total_ventas) * 10000 AS HUGEINT) * 20000 + CAST((tv) * 10000 AS HUGEINT)) // (2 * CAST((tv) * 10000 AS HUGEINT)) AS DOUBLE) / 100 END AS participacion_individual, cum AS participacion_acumulada,
       CAST(n AS BIGINT) AS total_productos,
       CASE WHEN cum <= 80 THEN 'Top 80%' WHEN cum <= 95 THEN 'Medio 15%' ELSE 'Bottom 5%' END AS categoria_pareto,
       cum <= 80 AS es_top_80
FROM c
ORDER BY ranking
