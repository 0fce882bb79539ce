-- Speed bands among the top 10 rotation rows (DuckDB dialect).
WITH g AS (
  SELECT articulo, categoria, proveedor, SUM(venta) AS s,
         COUNT(DISTINCT factura) AS nf, COUNT(DISTINCT cliente) AS nc,
         COUNT(DISTINCT CASE WHEN fecha <> '' THEN substr(fecha, 1, 7) END) AS m
  FROM invoice_ledger
  WHERE articulo IS NOT NULL AND articulo <> '' AND cantidad > 0 AND venta > 0
  GROUP BY articulo, categoria, proveedor
  HAVING SUM(venta) > 500
), v AS (
  SELECT *, CAST(CASE WHEN (m) = 0 THEN 0.0 ELSE CAST((CAST((nf) * 10000 AS HUGEINT) * 200 + CAST((m) * 10000 AS HUGEINT)) // (2 * CAST((m) * 10000 AS HUGEINT)) AS DOUBLE) / 100 END AS DECIMAL(20, 2)) * 0.6 + CAST(CASE WHEN (m) = 0 THEN 0.0 ELSE CAST((CAST((nc) * 10000 AS HUGEINT) * 200 + CAST((m) * 10000 AS HUGEINT)) // (2 * CAST((m) * 10000 AS HUGEINT)) AS DOUBLE) / 100 END AS DECIMAL(20, 2)) * 0.4 AS vel
  FROM g
), t AS (
  SELECT *, ROUND(vel, 2) AS v2,
         CASE WHEN vel >= 6 THEN 'Rápida' WHEN vel >= 3 THEN 'Media' ELSE 'Lenta' END AS band,
         ROW_NUMBER() OVER (ORDER BY ROUND(vel, 2) DESC, ROUND(s, 0) DESC, articulo ASC NULLS LAST,
                            categoria ASC NULLS LAST, proveedor ASC NULLS LAST) AS rank
  FROM v WHERE ROUND(vel, 2) > 0
), k AS (SELECT * FROM t WHERE rank <= 10), a AS (
  SELECT COUNT(*) AS n, COUNT(*) FILTER (WHERE band = 'Rápida') AS r, COUNT(*) FILTER (WHERE band = 'Media') AS me,
         COUNT(*) FILTER (WHERE band = 'Lenta') AS l, COALESCE(SUM(v2), 0) AS vs
  FROM k
)
SELECT CAST(n AS BIGINT) AS total_productos, CAST(r AS BIGINT) AS productos_rapidos, CAST(me AS BIGINT) AS productos_medios,
       CAST(l AS BIGINT) AS productos_lentos,
       CASE WHEN (n) = 0 THEN 0.0 ELSE CAST((CAST((r) * 10000 AS HUGEINT) * 2000 + CAST((n) * 10000 AS HUGEINT)) // (2 * CAST((n) * 10000 AS HUGEINT)) AS DOUBLE) / 10 END AS rapida_pct, CASE WHEN (n) = 0 THEN 0.0 ELSE CAST((CAST((me) * 10000 AS HUGEINT) * 2000 + CAST((n) * 10000 AS HUGEINT)) // (2 * CAST((n) * 10000 AS HUGEINT)) AS DOUBLE) / 10 END AS media_pct, CASE WHEN (n) = 0 THEN 0.0 ELSE CAST((CAST((l) * 10000 AS HUGEINT) * 2000 + CAST((n) * 10000 AS HUGEINT)) // (2 * CAST((n) * 10000 AS HUGEINT)) AS DOUBLE) / 10 END AS lenta_pct,
       CASE WHEN (n) = 0 THEN 0.0 ELSE CAST((CAST((vs) * 10000 AS HUGEINT) * 200 + CAST((n) * 10000 AS HUGEINT)) // (2 * CAST((n) * 10000 AS HUGEINT)) AS DOUBLE) / 100 END AS velocidad_promedio,
       (SELECT articulo FROM k WHERE rank = 1) AS producto_mas_rapido
FROM a
