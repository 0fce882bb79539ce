-- Credit notes per customer and the share of gross sales they reverse (DuckDB dialect).
WITH g AS (
  SELECT cliente, COUNT(*) FILTER (WHERE venta < 0) AS lineas_nc,
         COUNT(DISTINCT CASE WHEN venta < 0 THEN factura END) AS documentos_nc,
         COALESCE(SUM(CASE WHEN venta < 0 THEN -venta END), 0) AS rev,
         COALESCE(SUM(CASE WHEN venta > 0 THEN venta ELSE 0 END), 0) AS s
  FROM invoice_ledger
  WHERE trim(cliente) <> ''
  GROUP BY cliente
  HAVING COUNT(*) FILTER (WHERE venta < 0) > 0
)
SELECT cliente, CAST(lineas_nc AS BIGINT) AS lineas_nc, CAST(documentos_nc AS BIGINT) AS documentos_nc,
       CAST(ROUND(rev, 2) AS DOUBLE) AS monto_revertido, CAST(ROUND(s, 2) AS DOUBLE) AS ventas_brutas,
       CASE WHEN (s) = 0 THEN 0.0 ELSE CAST((CAST((rev) * 10000 AS HUGEINT) * 20000 + CAST((s) * 10000 AS HUGEINT)) // (2 * CAST((s) * 10000 AS HUGEINT)) AS DOUBLE) / 100 END AS porcentaje_revertido
FROM g
ORDER BY monto_revertido DESC, cliente ASC
