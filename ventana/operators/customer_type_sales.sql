-- Sales by customer type with credit notes as zero, top 10 (DuckDB dialect).
WITH g AS (
  SELECT tipo_de_cliente,
         COUNT(DISTINCT cliente) AS num_clientes,
         COUNT(*) AS num_transacciones,
         SUM(CASE WHEN venta > 0 THEN venta ELSE 0 END) AS s
  FROM invoice_ledger
  WHERE trim(cliente) <> ''
  GROUP BY tipo_de_cliente
  HAVING SUM(CASE WHEN venta > 0 THEN venta ELSE 0 END) > 0
)
SELECT COALESCE(tipo_de_cliente, 'Sin tipo') AS tipo_cliente,
       CAST(num_clientes AS BIGINT) AS num_clientes,
       CAST(num_transacciones AS BIGINT) AS num_transacciones,
       CAST(ROUND(s, 2) AS DOUBLE) AS total_ventas
FROM g
ORDER BY total_ventas DESC, g.tipo_de_cliente ASC NULLS LAST
LIMIT 10
