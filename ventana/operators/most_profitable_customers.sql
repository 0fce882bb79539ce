-- Customers by credit-free sales with margin and profitability, top 15 (DuckDB dialect).
WITH g AS (
  SELECT cliente, tipo_de_cliente, COUNT(*) AS n,
         SUM(CASE WHEN venta > 0 THEN venta ELSE 0 END) AS s,
         SUM(CASE WHEN mb > 0 THEN mb ELSE 0 END) AS g
  FROM invoice_ledger
  WHERE trim(cliente) <> '' AND venta IS NOT NULL
  GROUP BY cliente, tipo_de_cliente
  HAVING SUM(CASE WHEN venta > 0 THEN venta ELSE 0 END) > 0
)
SELECT cliente, COALESCE(tipo_de_cliente, 'Sin tipo') AS tipo_cliente,
       CAST(n AS BIGINT) AS num_transacciones,
       CAST(ROUND(s, 2) AS DOUBLE) AS total_ventas,
       CAST(ROUND(g, 2) AS DOUBLE) AS total_mb,
       CAST((CAST(g * 10000 AS HUGEINT) * 100 * 100 * 2 + CAST(s * 10000 AS HUGEINT))
            // (2 * CAST(s * 10000 AS HUGEINT)) AS DOUBLE) / 100 AS rentabilidad_porcentaje
FROM g
ORDER BY s DESC, cliente ASC NULLS LAST, g.tipo_de_cliente ASC NULLS LAST
LIMIT 15
