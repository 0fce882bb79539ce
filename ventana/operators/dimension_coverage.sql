-- Coverage of the industry-segment column (DuckDB dialect).
SELECT CAST(COUNT(*) AS BIGINT) AS total_rows,
       CAST(COUNT(DISTINCT tipo_cliente) AS BIGINT) AS distinct_tipos,
       CAST(COUNT(tipo_cliente) AS BIGINT) AS non_null_tipos,
       CAST(COUNT(venta) AS BIGINT) AS non_null_ventas
FROM invoice_ledger
