-- Pareto classes of products by net sales, leading 200 products (DuckDB dialect).
WITH g AS (
  SELECT articulo, categoria,
         COALESCE(SUM(venta), 0) AS total_ventas,
         COALESCE(SUM(cantidad), 0) AS total_cantidad,
         COALESCE(SUM(mb), 0) AS total_margen
  FROM invoice_ledger
  WHERE articulo IS NOT NULL AND articulo <> ''
  GROUP BY articulo, categoria
  HAVING COALESCE(SUM(venta), 0) > 0
), t AS (
  SELECT SUM(total_ventas) AS tv, COUNT(*) AS n FROM g
), r AS (
  SELECT g.*,
         ROW_NUMBER() OVER (ORDER BY total_ventas DESC, articulo ASC NULLS LAST, categoria ASC NULLS LAST) AS ranking,
         SUM(total_ventas) OVER (ORDER BY total_ventas DESC, articulo ASC NULLS LAST, categoria ASC NULLS LAST
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running
  FROM g
), c AS (
  SELECT r.*, t.tv, t.n,
         CAST((2 * CAST(r.running * 10000 AS HUGEINT) * 100 * 100 + CAST(t.tv * 10000 AS HUGEINT))
              // (2 * CAST(t.tv * 10000 AS HUGEINT)) AS DOUBLE) / 100 AS cum,
         CAST((2 * CAST(r.total_ventas * 10000 AS HUGEINT) * 100 * 100 + CAST(t.tv * 10000 AS HUGEINT))
              // (2 * CAST(t.tv * 10000 AS HUGEINT)) AS DOUBLE) / 100 AS ind
  FROM r CROSS JOIN t
)
SELECT CAST(ranking AS BIGINT) AS ranking, articulo AS producto,
       COALESCE(categoria, 'Sin categoría') AS categoria,
       total_ventas, total_cantidad, total_margen,
       ind AS participacion_individual, cum AS participacion_acumulada,
       CAST(n AS BIGINT) AS total_productos,
       CASE WHEN cum <= 80 THEN 'Top 80%' WHEN cum <= 95 THEN 'Medio 15%' ELSE 'Bottom 5%' END AS categoria_pareto,
       cum <= 80 AS es_top_80
FROM c
WHERE ranking <= 200
ORDER BY ranking
