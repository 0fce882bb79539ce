-- Segments by product category and customer type, top 20 by signed sales (DuckDB dialect).
WITH g AS (
  SELECT categoria, tipo_de_cliente,
         COUNT(DISTINCT cliente) AS cantidad_clientes,
         CAST(COALESCE(ROUND(SUM(venta), 2), 0) AS DOUBLE) AS total_ventas
  FROM invoice_ledger
  WHERE cliente IS NOT NULL AND cliente <> ''
  GROUP BY categoria, tipo_de_cliente
)
SELECT COALESCE(categoria, 'Sin categoría') AS categoria,
       COALESCE(tipo_de_cliente, 'Sin tipo') AS tipo_cliente,
       CAST(cantidad_clientes AS BIGINT) AS cantidad_clientes,
       total_ventas
FROM g
ORDER BY total_ventas DESC, g.categoria ASC NULLS LAST, g.tipo_de_cliente ASC NULLS LAST
LIMIT 20
