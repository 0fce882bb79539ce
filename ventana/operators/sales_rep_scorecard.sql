-- Headline figures per trimmed sales rep (DuckDB dialect).
WITH r AS (
  SELECT trim(comercial) AS rep, * FROM invoice_ledger
  WHERE trim(comercial) <> '' AND trim(comercial) NOT IN ('N/A', 'Sin asignar', 'null', 'NULL')
), g AS (
  SELECT rep, COUNT(*) AS n,
         COUNT(DISTINCT CASE WHEN trim(cliente) <> '' THEN cliente END) AS uc,
         COUNT(DISTINCT CASE WHEN trim(factura) <> '' THEN factura END) AS ui,
         COALESCE(SUM(CASE WHEN venta > 0 THEN venta ELSE 0 END), 0) AS s,
         COALESCE(SUM(CASE WHEN mb > 0 THEN mb ELSE 0 END), 0) AS g
  FROM r GROUP BY rep
)
SELECT rep AS comercial, CAST(n AS BIGINT) AS total_records, CAST(uc AS BIGINT) AS unique_clients,
       CAST(ui AS BIGINT) AS unique_invoices, CAST(ROUND(s, 2) AS DOUBLE) AS total_sales,
       CAST(ROUND(g, 2) AS DOUBLE) AS total_margin,
       CASE WHEN s = 0 THEN 0.0 ELSE CAST((CAST(g * 10000 AS HUGEINT) * 100 * 100 * 2 + CAST(s * 10000 AS HUGEINT))
            // (2 * CAST(s * 10000 AS HUGEINT)) AS DOUBLE) / 100 END AS average_margin_percentage
FROM g
ORDER BY comercial
