-- Totals and averages over the top 10 customer ranking (DuckDB dialect).
WITH g AS (
  SELECT cliente, tipo_cliente, SUM(CASE WHEN venta > 0 THEN venta ELSE 0 END) AS s, SUM(CASE WHEN mb > 0 THEN mb ELSE 0 END) AS g, COUNT(*) AS n,
         COUNT(DISTINCT factura) AS f
  FROM invoice_ledger
  WHERE trim(cliente) <> '' AND venta IS NOT NULL
  GROUP BY cliente, tipo_cliente
  HAVING SUM(CASE WHEN venta > 0 THEN venta ELSE 0 END) > 0
), t AS (
  SELECT * FROM g ORDER BY s DESC, cliente ASC NULLS LAST, tipo_cliente ASC NULLS LAST LIMIT 10
), r AS (
  SELECT ROUND(s, 2) AS s2, ROUND(g, 2) AS g2, n, f,
         CAST(CASE WHEN (s) = 0 THEN 0.0 ELSE CAST((CAST((g) * 10000 AS HUGEINT) * 2000 + CAST((s) * 10000 AS HUGEINT)) // (2 * CAST((s) * 10000 AS HUGEINT)) AS DOUBLE) / 10 END AS DECIMAL(20, 1)) AS rent
  FROM t
), a AS (
  SELECT COUNT(*) AS k, COALESCE(SUM(s2), 0) AS v, COALESCE(SUM(g2), 0) AS m,
         COALESCE(SUM(n), 0) AS tn, COALESCE(SUM(f), 0) AS tf, COALESCE(SUM(rent), 0) AS rs
  FROM r
)
SELECT CAST(k AS BIGINT) AS clientes_analizados, CAST(v AS DOUBLE) AS total_ventas_top,
       CAST(m AS DOUBLE) AS total_mb_top, CAST(tn AS BIGINT) AS total_transacciones_top,
       CAST(tf AS BIGINT) AS total_facturas_top,
       CASE WHEN (v) = 0 THEN 0.0 ELSE CAST((CAST((m) * 10000 AS HUGEINT) * 2000 + CAST((v) * 10000 AS HUGEINT)) // (2 * CAST((v) * 10000 AS HUGEINT)) AS DOUBLE) / 10 END AS margen_promedio_top,
       CASE WHEN (k) = 0 THEN 0.0 ELSE CAST((CAST((v) * 10000 AS HUGEINT) * 200 + CAST((k) * 10000 AS HUGEINT)) // (2 * CAST((k) * 10000 AS HUGEINT)) AS DOUBLE) / 100 END AS venta_promedio_cliente,
       CASE WHEN (k) = 0 THEN 0.0 ELSE CAST((CAST((tn) * 10000 AS HUGEINT) * 20 + CAST((k) * 10000 AS HUGEINT)) // (2 * CAST((k) * 10000 AS HUGEINT)) AS DOUBLE) / 10 END AS transacciones_promedio_cliente,
       CASE WHEN (k) = 0 THEN 0.0 ELSE CAST((CAST((rs) * 10000 AS HUGEINT) * 20 + CAST((k) * 10000 AS HUGEINT)) // (2 * CAST((k) * 10000 AS HUGEINT)) AS DOUBLE) / 10 END AS rentabilidad_media
FROM a
