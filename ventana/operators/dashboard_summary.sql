-- Headline figures of the whole ledger (DuckDB dialect).
WITH a AS (
  SELECT COUNT(*) AS total_records,
         COUNT(DISTINCT CASE WHEN trim(cliente) <> '' THEN cliente END) AS unique_clients,
         COUNT(DISTINCT CASE WHEN trim(factura) <> '' THEN factura END) AS unique_invoices,
         COUNT(DISTINCT CASE WHEN trim(articulo) <> '' THEN articulo END) AS unique_products,
         COALESCE(SUM(CASE WHEN venta > 0 THEN venta ELSE 0 END), 0) AS s,
         COALESCE(SUM(CASE WHEN mb > 0 THEN mb ELSE 0 END), 0) AS g
  FROM invoice_ledger
), h AS (
  SELECT *, CAST(s * 10000 AS HUGEINT) AS si, CAST(g * 10000 AS HUGEINT) AS gi FROM a
)
SELECT CAST(total_records AS BIGINT) AS total_records,
       CAST(unique_clients AS BIGINT) AS unique_clients,
       CAST(unique_invoices AS BIGINT) AS unique_invoices,
       CAST(unique_products AS BIGINT) AS unique_products,
       CAST(ROUND(s, 2) AS DOUBLE) AS total_sales,
       CAST(ROUND(g, 2) AS DOUBLE) AS total_margin,
       CASE WHEN si = 0 THEN 0.0 ELSE CAST((gi * 100 * 100 * 2 + si) // (2 * si) AS DOUBLE) / 100 END
         AS average_margin_percentage,
       CASE WHEN unique_invoices = 0 THEN 0.0
            ELSE CAST((si * 100 * 2 + unique_invoices * 10000) // (2 * unique_invoices * 10000) AS DOUBLE) / 100 END
         AS average_transaction_value,
       CASE WHEN unique_clients = 0 THEN 0.0
            ELSE CAST((si * 100 * 2 + unique_clients * 10000) // (2 * unique_clients * 10000) AS DOUBLE) / 100 END
         AS average_sales_per_client
FROM h
