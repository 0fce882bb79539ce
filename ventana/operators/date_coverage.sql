-- Sale-date coverage on rows naming a customer (DuckDB dialect).
SELECT CAST(COUNT(*) AS BIGINT) AS total_clientes,
       CAST(COUNT(DISTINCT fecha) AS BIGINT) AS fechas_unicas,
       MIN(fecha) AS fecha_min,
       MAX(fecha) AS fecha_max,
       CAST(COUNT(*) FILTER (WHERE fecha IS NOT NULL AND fecha <> '') AS BIGINT) AS fechas_validas
FROM invoice_ledger
WHERE trim(cliente) <> ''
