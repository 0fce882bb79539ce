-- Monthly sales and invoices of the six best-selling products (DuckDB dialect).
WITH base AS (
  SELECT * FROM invoice_ledger WHERE trim(articulo) <> '' AND fecha IS NOT NULL AND venta > 0
), top AS (
  SELECT articulo FROM base GROUP BY articulo ORDER BY SUM(venta) DESC, articulo ASC LIMIT 6
)
SELECT articulo AS producto, CASE WHEN regexp_matches(fecha, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN substr(fecha, 1, 7)
            WHEN regexp_matches(fecha, '^[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN substr(fecha, 7, 4) || '-' || substr(fecha, 4, 2)
            ELSE '2024-01' END AS mes,
       SUM(venta) AS ventas_mes, CAST(COUNT(DISTINCT factura) AS BIGINT) AS facturas_mes
FROM base
WHERE articulo IN (SELECT articulo FROM top)
GROUP BY 1, 2
ORDER BY mes ASC, ventas_mes DESC, producto ASC
