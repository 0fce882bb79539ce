-- Product rotation speed, top 10 (DuckDB dialect).
WITH g AS (
  SELECT articulo, categoria, proveedor, SUM(venta) AS s, SUM(cantidad) AS q,
         COUNT(DISTINCT factura) AS nf, COUNT(DISTINCT cliente) AS nc,
         COUNT(DISTINCT CASE WHEN fecha <> '' THEN substr(fecha, 1, 7) END) AS m,
         COUNT(DISTINCT CASE WHEN fecha <> '' THEN substr(fecha, 1, 10) END) AS d
  FROM invoice_ledger
  WHERE articulo IS NOT NULL AND articulo <> '' AND cantidad > 0 AND venta > 0
  GROUP BY articulo, categoria, proveedor
  HAVING SUM(venta) > 500
), r AS (
  SELECT *,
         CAST(CASE WHEN (m) = 0 THEN 0.0 ELSE CAST((CAST((nf) * 10000 AS HUGEINT) * 200 + CAST((m) * 10000 AS HUGEINT)) // (2 * CAST((m) * 10000 AS HUGEINT)) AS DOUBLE) / 100 END AS DECIMAL(20, 2)) AS rr,
         CAST(CASE WHEN (m) = 0 THEN 0.0 ELSE CAST((CAST((nc) * 10000 AS HUGEINT) * 200 + CAST((m) * 10000 AS HUGEINT)) // (2 * CAST((m) * 10000 AS HUGEINT)) AS DOUBLE) / 100 END AS DECIMAL(20, 2)) AS cc,
         CAST(CASE WHEN (d) = 0 THEN 0.0 ELSE CAST((CAST((nf) * 10000 AS HUGEINT) * 6000 + CAST((d) * 10000 AS HUGEINT)) // (2 * CAST((d) * 10000 AS HUGEINT)) AS DOUBLE) / 100 END AS DECIMAL(20, 2)) AS fm
  FROM g
), v AS (
  SELECT *, rr * 0.6 + cc * 0.4 AS vel,
         rr * 0.4 + cc * 0.3 + LEAST(fm * 0.1, 1) * 0.3 AS sc
  FROM r
)
SELECT articulo AS producto, COALESCE(categoria, 'Sin categoría') AS categoria,
       COALESCE(proveedor, 'Sin proveedor') AS proveedor,
       CAST(nf AS BIGINT) AS total_facturas, CAST(nc AS BIGINT) AS clientes_unicos, CAST(m AS BIGINT) AS meses_activos,
       CAST(ROUND(q, 0) AS BIGINT) AS cantidad_total, CAST(ROUND(s, 0) AS BIGINT) AS ventas_totales,
       CAST(rr AS DOUBLE) AS rotacion_por_mes, CAST(cc AS DOUBLE) AS clientes_por_mes, CAST(fm AS DOUBLE) AS frecuencia_mensual,
       CASE WHEN (GREATEST(nf, 1)) = 0 THEN 0.0 ELSE CAST((CAST((s) * 10000 AS HUGEINT) * 200 + CAST((GREATEST(nf, 1)) * 10000 AS HUGEINT)) // (2 * CAST((GREATEST(nf, 1)) * 10000 AS HUGEINT)) AS DOUBLE) / 100 END AS venta_promedio_transaccion,
       CAST(ROUND(vel, 2) AS DOUBLE) AS velocidad_rotacion,
       CASE WHEN vel >= 6 THEN 'Rápida' WHEN vel >= 3 THEN 'Media' ELSE 'Lenta' END AS categoria_rotacion,
       CAST(ROUND(sc, 2) AS DOUBLE) AS score_eficiencia
FROM v
WHERE ROUND(vel, 2) > 0
ORDER BY ROUND(vel, 2) DESC, ROUND(s, 0) DESC, articulo ASC NULLS LAST, v.categoria ASC NULLS LAST, v.proveedor ASC NULLS LAST
LIMIT 10
