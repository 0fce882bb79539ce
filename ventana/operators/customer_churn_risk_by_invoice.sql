-- Purchase rhythm per customer over invoices (DuckDB dialect).
WITH s AS (
  SELECT cliente, factura, CAST(try_strptime(trim(fecha), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%d', '%Y/%m/%d %H:%M:%S', '%Y/%m/%d %H:%M', '%Y/%m/%d', '%d/%m/%Y %H:%M:%S', '%d/%m/%Y %H:%M', '%d/%m/%Y', '%m/%d/%Y %H:%M:%S', '%m/%d/%Y %H:%M', '%m/%d/%Y']) AS DATE) AS d
  FROM invoice_ledger WHERE venta > 0 AND trim(cliente) <> '' AND trim(factura) <> ''
), i AS (SELECT cliente, factura, MIN(d) AS d FROM s WHERE d IS NOT NULL GROUP BY ALL),
g AS (SELECT cliente, COUNT(*) AS n, MIN(d) AS a, MAX(d) AS z FROM i GROUP BY cliente),
r AS (SELECT *, CASE WHEN n > 1 THEN (z - a) / (n - 1) END AS gap, (SELECT MAX(z) FROM g) - z AS w FROM g)
SELECT cliente, n AS facturas, a AS primera_factura, z AS ultima_factura, gap AS dias_entre_facturas, CAST(w AS INTEGER) AS dias_sin_compra,
       CASE WHEN gap IS NULL THEN 'Sin historial' WHEN w > gap * 2 THEN 'Alto' WHEN w > gap THEN 'Medio' ELSE 'Bajo' END AS riesgo
FROM r
