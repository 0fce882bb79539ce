-- Landing counters over the load-time copy columns (DuckDB dialect).
SELECT CAST(COUNT(*) AS BIGINT) AS total_records,
       CAST(COUNT(DISTINCT client_name) AS BIGINT) AS unique_clients,
       CAST(COUNT(DISTINCT product) AS BIGINT) AS unique_products,
       CAST(COALESCE(ROUND(SUM(CAST(value AS DECIMAL(20,4))), 2), 0) AS DOUBLE) AS total_value
FROM invoice_ledger
