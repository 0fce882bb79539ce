-- First page of the unfiltered ledger search with the match count (DuckDB dialect).
SELECT id, cliente, factura, fecha, CASE WHEN venta <> 0 THEN venta END AS venta, comercial, categoria, proveedor,
       articulo, CASE WHEN cantidad <> 0 THEN cantidad END AS cantidad, um,
       CAST((SELECT COUNT(*) FROM invoice_ledger) AS BIGINT) AS total_count
FROM invoice_ledger
ORDER BY id
LIMIT 100
