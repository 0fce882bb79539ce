-- Date texts with the most ledger rows, top 10 (DuckDB dialect).
SELECT fecha, CAST(COUNT(*) AS BIGINT) AS registros
FROM invoice_ledger
WHERE fecha IS NOT NULL AND fecha <> ''
GROUP BY fecha
ORDER BY registros DESC, fecha ASC
LIMIT 10
