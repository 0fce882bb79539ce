-- Rows, non-null rows and stored type of cliente, venta and mb (DuckDB dialect).
WITH a AS (
  SELECT COUNT(*) AS n, COUNT(cliente) AS c, COUNT(venta) AS v, COUNT(mb) AS m FROM invoice_ledger
)
SELECT 'cliente' AS column_name, CAST(n AS BIGINT) AS total_rows, CAST(c AS BIGINT) AS non_null,
       'string' AS data_type, true AS nullable FROM a
UNION ALL
SELECT 'venta', CAST(n AS BIGINT), CAST(v AS BIGINT), 'decimal(15,4)', true FROM a
UNION ALL
SELECT 'mb', CAST(n AS BIGINT), CAST(m AS BIGINT), 'decimal(15,4)', true FROM a
