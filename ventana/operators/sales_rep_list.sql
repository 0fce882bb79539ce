-- Distinct sales reps without blanks and placeholders (DuckDB dialect).
SELECT DISTINCT comercial
FROM invoice_ledger
WHERE trim(comercial) <> '' AND comercial NOT IN ('N/A', 'Sin asignar', 'null', 'NULL')
ORDER BY comercial
