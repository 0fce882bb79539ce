-- Top five segments by credit-free sales, the rest folded into 'Otros' (DuckDB dialect).
WITH g AS (
  SELECT CASE WHEN trim(tipo_cliente) <> '' THEN trim(tipo_cliente) ELSE 'Sin categoría' END AS tipo_cliente,
         COUNT(DISTINCT cliente) AS nc, COUNT(*) AS n, SUM(CASE WHEN venta > 0 THEN venta ELSE 0 END) AS s, SUM(CASE WHEN mb > 0 THEN mb ELSE 0 END) AS g
  FROM invoice_ledger
  WHERE trim(cliente) <> '' AND venta IS NOT NULL
  GROUP BY 1
  HAVING SUM(CASE WHEN venta > 0 THEN venta ELSE 0 END) > 0
), r AS (
  SELECT *, ROUND(s, 2) AS s2, ROUND(g, 2) AS m2, ROW_NUMBER() OVER (ORDER BY ROUND(s, 2) DESC, tipo_cliente) AS rank,
         SUM(ROUND(s, 2)) OVER () AS total
  FROM g
), kept AS (
  SELECT CAST(rank AS INTEGER) AS rank, tipo_cliente, CAST(nc AS BIGINT) AS num_clientes,
         CAST(n AS BIGINT) AS num_transacciones, CAST(s2 AS DOUBLE) AS total_ventas,
         CASE WHEN (n) = 0 THEN 0.0 ELSE CAST((CAST((s) * 10000 AS HUGEINT) * 200 + CAST((n) * 10000 AS HUGEINT)) // (2 * CAST((n) * 10000 AS HUGEINT)) AS DOUBLE) / 100 END AS venta_promedio, CAST(m2 AS DOUBLE) AS total_mb,
         CASE WHEN (total) = 0 THEN 0.0 ELSE CAST((CAST((s2) * 10000 AS HUGEINT) * 2000 + CAST((total) * 10000 AS HUGEINT)) // (2 * CAST((total) * 10000 AS HUGEINT)) AS DOUBLE) / 10 END AS porcentaje, false AS is_others, 0 AS otros_count,
         CAST([] AS VARCHAR[]) AS otros_detail
  FROM r WHERE rank <= 5
), folded AS (
  SELECT COUNT(*) AS k, SUM(nc) AS nc, SUM(n) AS n, SUM(s2) AS fs, SUM(m2) AS fm, MAX(total) AS total,
         list(tipo_cliente ORDER BY rank) AS names
  FROM r WHERE rank > 5
)
SELECT * FROM kept
UNION ALL
SELECT 6, 'Otros', CAST(nc AS BIGINT), CAST(n AS BIGINT), CAST(fs AS DOUBLE), CASE WHEN (k) = 0 THEN 0.0 ELSE CAST((CAST((fs) * 10000 AS HUGEINT) * 200 + CAST((k) * 10000 AS HUGEINT)) // (2 * CAST((k) * 10000 AS HUGEINT)) AS DOUBLE) / 100 END, CAST(fm AS DOUBLE),
       CASE WHEN (total) = 0 THEN 0.0 ELSE CAST((CAST((fs) * 10000 AS HUGEINT) * 2000 + CAST((total) * 10000 AS HUGEINT)) // (2 * CAST((total) * 10000 AS HUGEINT)) AS DOUBLE) / 10 END, true, CAST(k AS INTEGER), names
FROM folded WHERE k > 0
ORDER BY rank
