-- First three ledger rows naming a customer, with the row count (DuckDB dialect).
SELECT id, fecha, cliente, factura, articulo, venta, mb,
       CAST((SELECT COUNT(*) FROM invoice_ledger) AS BIGINT) AS total_count
FROM invoice_ledger
WHERE cliente IS NOT NULL
ORDER BY id
LIMIT 3
