-- Top 10 customers by credit-free sales within industry segment (DuckDB dialect).
WITH g AS (
  SELECT cliente, tipo_cliente, SUM(CASE WHEN venta > 0 THEN venta ELSE 0 END) AS s, SUM(CASE WHEN mb > 0 THEN mb ELSE 0 END) AS g, COUNT(*) AS n,
         COUNT(DISTINCT factura) AS f, MIN(fecha) AS primera_compra, MAX(fecha) AS ultima_compra
  FROM invoice_ledger
  WHERE trim(cliente) <> '' AND venta IS NOT NULL
  GROUP BY cliente, tipo_cliente
  HAVING SUM(CASE WHEN venta > 0 THEN venta ELSE 0 END) > 0
), t AS (
  SELECT *, ROW_NUMBER() OVER (ORDER BY s DESC, cliente ASC NULLS LAST, tipo_cliente ASC NULLS LAST) AS ranking
  FROM g ORDER BY ranking LIMIT 10
), x AS (
  SELECT *, ROUND(s, 2) AS s2, SUM(ROUND(s, 2)) OVER () AS tt FROM t
)
SELECT CAST(ranking AS INTEGER) AS ranking, cliente, COALESCE(tipo_cliente, 'Sin categoría') AS tipo_cliente,
       CAST(n AS BIGINT) AS num_transacciones, CAST(f AS BIGINT) AS num_facturas,
       CAST(s2 AS DOUBLE) AS total_ventas, CAST(ROUND(g, 2) AS DOUBLE) AS total_mb,
       CASE WHEN (n) = 0 THEN 0.0 ELSE CAST((CAST((s) * 10000 AS HUGEINT) * 200 + CAST((n) * 10000 AS HUGEINT)) // (2 * CAST((n) * 10000 AS HUGEINT)) AS DOUBLE) / 100 END AS venta_promedio_transaccion,
       CASE WHEN (s) = 0 THEN 0.0 ELSE CAST((CAST((g) * 10000 AS HUGEINT) * 2000 + CAST((s) * 10000 AS HUGEINT)) // (2 * CAST((s) * 10000 AS HUGEINT)) AS DOUBLE) / 10 END AS rentabilidad_porcentaje,
       primera_compra, ultima_compra,
       CASE WHEN (tt) = 0 THEN 0.0 ELSE CAST((CAST((s2) * 10000 AS HUGEINT) * 2000 + CAST((tt) * 10000 AS HUGEINT)) // (2 * CAST((tt) * 10000 AS HUGEINT)) AS DOUBLE) / 10 END AS participacion_en_top,
       CASE WHEN ranking <= 3 THEN '🥇 Top Tier' WHEN ranking <= 6 THEN '🥈 Premium' ELSE '🥉 Importante' END
         AS categoria_cliente,
       CASE WHEN (GREATEST(n, 1)) = 0 THEN 0.0 ELSE CAST((CAST((f) * 10000 AS HUGEINT) * 200 + CAST((GREATEST(n, 1)) * 10000 AS HUGEINT)) // (2 * CAST((GREATEST(n, 1)) * 10000 AS HUGEINT)) AS DOUBLE) / 100 END AS frecuencia_compra,
       CASE WHEN (GREATEST(f, 1)) = 0 THEN 0.0 ELSE CAST((CAST((s2) * 10000 AS HUGEINT) * 200 + CAST((GREATEST(f, 1)) * 10000 AS HUGEINT)) // (2 * CAST((GREATEST(f, 1)) * 10000 AS HUGEINT)) AS DOUBLE) / 100 END AS valor_promedio_factura
FROM x
ORDER BY ranking
