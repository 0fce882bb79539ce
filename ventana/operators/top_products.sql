-- Best-selling products over positive sale lines, top 6 (DuckDB dialect).
SELECT articulo AS producto,
       SUM(venta) AS total_ventas,
       COALESCE(SUM(mb), 0) AS total_margen,
       CAST(COUNT(*) AS BIGINT) AS cantidad,
       AVG(CAST(venta AS DOUBLE)) AS promedio_venta
FROM invoice_ledger
WHERE articulo IS NOT NULL AND venta > 0
GROUP BY articulo
ORDER BY total_ventas DESC, producto ASC
LIMIT 6
