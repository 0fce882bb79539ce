-- Customers with the highest credit-free sales, top 3 (DuckDB dialect).
SELECT cliente, CAST(ROUND(SUM(CASE WHEN venta > 0 THEN venta ELSE 0 END), 2) AS DOUBLE) AS total_venta
FROM invoice_ledger
WHERE trim(cliente) <> ''
GROUP BY cliente
ORDER BY total_venta DESC, cliente ASC
LIMIT 3
