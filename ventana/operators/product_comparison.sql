-- Top products per category and supplier with distinct invoices and customers (DuckDB dialect).
WITH g AS (
  SELECT articulo, categoria, proveedor, SUM(venta) AS s, SUM(mb) AS m, SUM(cantidad) AS q,
         COUNT(DISTINCT factura) AS nf, COUNT(DISTINCT cliente) AS nc
  FROM invoice_ledger
  WHERE trim(articulo) <> '' AND articulo <> 'N/A' AND venta > 0
  GROUP BY articulo, categoria, proveedor
  HAVING SUM(venta) > 100
)
SELECT articulo AS producto,
       COALESCE(categoria, 'Sin categoría') AS categoria,
       COALESCE(proveedor, 'Sin proveedor') AS proveedor,
       CAST(ROUND(s, 2) AS DOUBLE) AS total_ventas,
       CAST(COALESCE(ROUND(m, 2), 0) AS DOUBLE) AS total_margen,
       CAST(COALESCE(ROUND(q, 2), 0) AS DOUBLE) AS cantidad_total,
       CAST(nf AS BIGINT) AS num_facturas,
       CAST(nc AS BIGINT) AS num_clientes
FROM g
ORDER BY s DESC, articulo ASC NULLS LAST, g.categoria ASC NULLS LAST, g.proveedor ASC NULLS LAST
LIMIT 10
