-- The five customer types with the highest sales, the rest folded into 'Otros' (DuckDB dialect).
WITH g AS (
  SELECT tipo_de_cliente AS t, COUNT(DISTINCT cliente) AS c, COUNT(*) AS n, ROUND(SUM(GREATEST(COALESCE(venta, 0), 0)), 2) AS s
  FROM invoice_ledger WHERE trim(cliente) <> '' GROUP BY 1 HAVING SUM(GREATEST(COALESCE(venta, 0), 0)) > 0
), r AS (SELECT *, ROW_NUMBER() OVER (ORDER BY s DESC, t ASC NULLS LAST) AS k FROM g),
f AS (
  SELECT LEAST(k, 6) AS k, MAX(CASE WHEN k > 5 THEN 'Otros' ELSE COALESCE(t, 'Sin tipo') END) AS t,
         SUM(c) AS c, SUM(n) AS n, SUM(s) AS s, COUNT_IF(k > 5) AS folded
  FROM r GROUP BY 1
)
SELECT CAST(k AS INTEGER) AS rank, t AS tipo_cliente, CAST(c AS BIGINT) AS num_clientes, CAST(n AS BIGINT) AS num_transacciones,
       CAST(s AS DOUBLE) AS total_ventas, CAST(ROUND(CAST(100 * s / SUM(s) OVER () AS DECIMAL(20, 8)), 1) AS DOUBLE) AS porcentaje,
       k > 5 AS is_others, CAST(folded AS INTEGER) AS otros_count
FROM f ORDER BY k
