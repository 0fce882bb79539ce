-- New customers per month of their earliest date text, first 24 months (DuckDB dialect).
WITH f AS (
  SELECT cliente, MIN(fecha) AS t
  FROM invoice_ledger
  WHERE trim(cliente) <> '' AND length(trim(fecha)) >= 7
  GROUP BY cliente
), m AS (
  SELECT CASE
           WHEN regexp_matches(t, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN substr(t, 1, 7)
           WHEN regexp_matches(t, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
             THEN right(t, 4) || '-' || lpad(split_part(t, '/', 2), 2, '0')
           WHEN regexp_matches(t, '[0-9]{4}') THEN regexp_extract(t, '([0-9]{4})', 1) || '-01'
           ELSE '2024-01' END AS mes
  FROM f
)
SELECT mes, CAST(COUNT(*) AS BIGINT) AS nuevos_clientes
FROM m
WHERE regexp_matches(mes, '^[0-9]{4}-[0-9]{2}$')
GROUP BY mes
ORDER BY mes
LIMIT 24
