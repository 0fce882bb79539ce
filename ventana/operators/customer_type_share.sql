-- Share of credit-free sales by trimmed industry segment (DuckDB dialect).
WITH g AS (
  SELECT CASE WHEN trim(tipo_cliente) <> '' THEN trim(tipo_cliente) ELSE 'Sin categoría' END AS tipo_cliente,
         COUNT(DISTINCT cliente) AS num_clientes,
         COUNT(*) AS n,
         SUM(CASE WHEN venta > 0 THEN venta ELSE 0 END) AS s,
         SUM(CASE WHEN mb > 0 THEN mb ELSE 0 END) AS g
  FROM invoice_ledger
  WHERE trim(cliente) <> '' AND venta IS NOT NULL
  GROUP BY 1
  HAVING SUM(CASE WHEN venta > 0 THEN venta ELSE 0 END) > 0
), r AS (
  SELECT *, ROUND(s, 2) AS s2, SUM(ROUND(s, 2)) OVER () AS total FROM g
)
SELECT tipo_cliente, CAST(num_clientes AS BIGINT) AS num_clientes, CAST(n AS BIGINT) AS num_transacciones,
       CAST(s2 AS DOUBLE) AS total_ventas,
       CAST((CAST(s * 10000 AS HUGEINT) * 100 * 2 + n * 10000) // (2 * n * 10000) AS DOUBLE) / 100 AS venta_promedio,
       CAST(ROUND(g, 2) AS DOUBLE) AS total_mb,
       CAST((CAST(s2 * 100 AS HUGEINT) * 100 * 10 * 2 + CAST(total * 100 AS HUGEINT))
            // (2 * CAST(total * 100 AS HUGEINT)) AS DOUBLE) / 10 AS porcentaje
FROM r
ORDER BY s2 DESC, tipo_cliente ASC
