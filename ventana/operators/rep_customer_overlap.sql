-- Customers of several sales reps, with each rep's share of the sales (DuckDB dialect).
WITH l AS (
  SELECT cliente, CASE WHEN trim(comercial) NOT IN ('', 'N/A', 'Sin asignar', 'null', 'NULL') THEN trim(comercial) END AS r,
         GREATEST(COALESCE(venta, 0), 0) AS v
  FROM invoice_ledger WHERE trim(cliente) <> ''
), t AS (SELECT cliente, SUM(v) AS v, COUNT(DISTINCT r) AS n FROM l GROUP BY cliente)
SELECT l.cliente, r AS comercial, CAST(t.n AS INTEGER) AS num_comerciales, COUNT(*) AS lineas, CAST(SUM(l.v) AS DOUBLE) AS ventas,
       CASE WHEN t.v > 0 THEN 100 * CAST(SUM(l.v) AS DOUBLE) / CAST(t.v AS DOUBLE) ELSE 0 END AS participacion
FROM l JOIN t USING (cliente) WHERE r IS NOT NULL AND t.n > 1 GROUP BY l.cliente, r, t.n, t.v
