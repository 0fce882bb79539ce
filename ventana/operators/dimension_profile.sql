-- Profile of the two customer-type columns (DuckDB dialect).
WITH u AS (
  SELECT 'tipo_cliente' AS dimension, tipo_cliente AS value, cliente, venta FROM invoice_ledger
  UNION ALL
  SELECT 'tipo_de_cliente', tipo_de_cliente, cliente, venta FROM invoice_ledger
)
SELECT dimension, value, CAST(COUNT(*) AS BIGINT) AS registros,
       CAST(COUNT(DISTINCT cliente) AS BIGINT) AS clientes_unicos,
       CAST(ROUND(COALESCE(SUM(CASE WHEN venta > 0 THEN venta ELSE 0 END), 0), 2) AS DOUBLE) AS total_ventas
FROM u
WHERE trim(value) <> ''
GROUP BY dimension, value
ORDER BY dimension, total_ventas DESC, value
