-- Customers with the earliest first-purchase date texts, with month probes (DuckDB dialect).
WITH g AS (
  SELECT cliente, MIN(fecha) AS primera_compra, COUNT(*) AS total_registros
  FROM invoice_ledger
  WHERE cliente IS NOT NULL AND fecha IS NOT NULL
  GROUP BY cliente
  ORDER BY primera_compra, cliente
  LIMIT 10
)
SELECT cliente, primera_compra, CAST(total_registros AS BIGINT) AS total_registros,
       substr(primera_compra, 1, 7) AS first7,
       CASE WHEN contains(primera_compra, '-')
            THEN split_part(primera_compra, '-', 1) || '-' || split_part(primera_compra, '-', 2) END AS dash_parts,
       CASE WHEN contains(primera_compra, '/')
            THEN split_part(primera_compra, '/', 1) || '/' || split_part(primera_compra, '/', 2) END AS slash_parts
FROM g
ORDER BY primera_compra, cliente
