-- Every customer with positive credit-free sales ranked within industry segment (DuckDB dialect).
WITH g AS (
  SELECT cliente, tipo_cliente, SUM(CASE WHEN venta > 0 THEN venta ELSE 0 END) AS s, SUM(CASE WHEN mb > 0 THEN mb ELSE 0 END) AS g, COUNT(*) AS n,
         COUNT(DISTINCT factura) AS f, MIN(fecha) AS primera_compra, MAX(fecha) AS ultima_compra
  FROM invoice_ledger
  WHERE trim(cliente) <> '' AND venta IS NOT NULL
  GROUP BY cliente, tipo_cliente
  HAVING SUM(CASE WHEN venta > 0 THEN venta ELSE 0 END) > 0
), t AS (
  SELECT *,
         ROW_NUMBER() OVER (ORDER BY s DESC, cliente ASC NULLS LAST, tipo_cliente ASC NULLS LAST) AS ranking,
         SUM(s) OVER (ORDER BY s DESC, cliente ASC NULLS LAST, tipo_cliente ASC NULLS LAST
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running,
         SUM(s) OVER () AS total
  FROM g
)
SELECT CAST(ranking AS BIGINT) AS ranking, cliente, COALESCE(tipo_cliente, 'Sin categoría') AS tipo_cliente,
       CAST(n AS BIGINT) AS num_transacciones, CAST(f AS BIGINT) AS num_facturas,
       CAST(ROUND(s, 2) AS DOUBLE) AS total_ventas, CAST(ROUND(g, 2) AS DOUBLE) AS total_mb,
       CASE WHEN (s) = 0 THEN 0.0 ELSE CAST((CAST((g) * 10000 AS HUGEINT) * 2000 + CAST((s) * 10000 AS HUGEINT)) // (2 * CAST((s) * 10000 AS HUGEINT)) AS DOUBLE) / 10 END AS rentabilidad_porcentaje,
       primera_compra, ultima_compra,
       CASE WHEN (total) = 0 THEN 0.0 ELSE CAST((CAST((s) * 10000 AS HUGEINT) * 20000 + CAST((total) * 10000 AS HUGEINT)) // (2 * CAST((total) * 10000 AS HUGEINT)) AS DOUBLE) / 100 END AS participacion,
       CASE WHEN (total) = 0 THEN 0.0 ELSE CAST((CAST((running) * 10000 AS HUGEINT) * 20000 + CAST((total) * 10000 AS HUGEINT)) // (2 * CAST((total) * 10000 AS HUGEINT)) AS DOUBLE) / 100 END AS participacion_acumulada
FROM t
ORDER BY ranking
