-- Customer profiles by customer, type, rep, category, code and supplier, top 50 (DuckDB dialect).
WITH g AS (
  SELECT cliente, tipo_de_cliente, comercial, categoria, codigo, proveedor,
         COUNT(*) AS n, COUNT(DISTINCT factura) AS nf, COALESCE(SUM(cantidad), 0) AS q,
         ROUND(COALESCE(SUM(CASE WHEN venta > 0 THEN venta ELSE 0 END), 0), 2) AS v, ROUND(COALESCE(SUM(CASE WHEN costo > 0 THEN costo ELSE 0 END), 0), 2) AS c,
         ROUND(COALESCE(SUM(CASE WHEN mb > 0 THEN mb ELSE 0 END), 0), 2) AS m, MIN(fecha) AS primera_compra, MAX(fecha) AS ultima_compra
  FROM invoice_ledger
  WHERE trim(cliente) <> ''
  GROUP BY cliente, tipo_de_cliente, comercial, categoria, codigo, proveedor
  HAVING ROUND(COALESCE(SUM(CASE WHEN venta > 0 THEN venta ELSE 0 END), 0), 2) > 0
), r AS (
  SELECT *, ROW_NUMBER() OVER (ORDER BY v DESC, cliente ASC NULLS LAST, tipo_de_cliente ASC NULLS LAST,
           comercial ASC NULLS LAST, categoria ASC NULLS LAST, codigo ASC NULLS LAST, proveedor ASC NULLS LAST) AS rank
  FROM g
)
SELECT CAST(rank AS INTEGER) AS rank, cliente, COALESCE(tipo_de_cliente, 'Sin tipo') AS tipo_de_cliente,
       COALESCE(comercial, 'Sin asignar') AS comercial, COALESCE(categoria, 'Sin categoría') AS categoria,
       COALESCE(codigo, 'Sin código') AS codigo_cliente, COALESCE(proveedor, 'Sin proveedor') AS proveedor,
       CAST(n AS BIGINT) AS num_transacciones, CAST(nf AS BIGINT) AS num_facturas, q AS cantidad_total,
       CAST(v AS DOUBLE) AS venta_total, CAST(c AS DOUBLE) AS costo_total, CAST(m AS DOUBLE) AS mb_total,
       primera_compra, ultima_compra
FROM r
WHERE rank <= 50
ORDER BY rank
