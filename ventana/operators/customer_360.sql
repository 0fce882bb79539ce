-- One profile row per customer name (DuckDB dialect).
WITH g AS (
  SELECT cliente, COUNT(*) AS lineas, COUNT(DISTINCT factura) AS facturas, COUNT(DISTINCT fecha) AS dias_compra,
         COUNT(DISTINCT CASE WHEN trim(articulo) <> '' THEN articulo END) AS productos,
         COALESCE(SUM(venta), 0) AS net,
         COALESCE(SUM(CASE WHEN venta > 0 THEN venta ELSE 0 END), 0) AS s,
         COALESCE(SUM(CASE WHEN mb > 0 THEN mb ELSE 0 END), 0) AS g,
         MIN(CASE WHEN fecha <> '' THEN fecha END) AS primera_compra,
         MAX(CASE WHEN fecha <> '' THEN fecha END) AS ultima_compra,
         COUNT(*) FILTER (WHERE venta < 0) AS notas_credito
  FROM invoice_ledger
  WHERE trim(cliente) <> ''
  GROUP BY cliente
)
SELECT cliente, CAST(lineas AS BIGINT) AS lineas, CAST(facturas AS BIGINT) AS facturas,
       CAST(dias_compra AS BIGINT) AS dias_compra, CAST(productos AS BIGINT) AS productos,
       CAST(net AS DOUBLE) AS ventas_netas, CAST(s AS DOUBLE) AS ventas, CAST(g AS DOUBLE) AS margen,
       CASE WHEN s = 0 THEN 0.0 ELSE CAST((CAST(g * 10000 AS HUGEINT) * 100 * 100 * 2 + CAST(s * 10000 AS HUGEINT))
            // (2 * CAST(s * 10000 AS HUGEINT)) AS DOUBLE) / 100 END AS rentabilidad,
       primera_compra, ultima_compra, CAST(notas_credito AS BIGINT) AS notas_credito
FROM g
ORDER BY cliente
