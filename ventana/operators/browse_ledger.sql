-- First page of 100 ledger rows in id order with the row count (DuckDB dialect).
SELECT id, client_name, client_type, executive, product, value,
       CASE WHEN date IS NULL THEN NULL
            WHEN microsecond(date) % 1000000 = 0 THEN strftime(date, '%Y-%m-%dT%H:%M:%S')
            ELSE strftime(date, '%Y-%m-%dT%H:%M:%S.%f') END AS date,
       description, cliente, factura, CASE WHEN venta <> 0 THEN venta END AS venta, fecha, comercial, categoria,
       CAST((SELECT COUNT(*) FROM invoice_ledger) AS BIGINT) AS total_count
FROM invoice_ledger
ORDER BY id
LIMIT 100
