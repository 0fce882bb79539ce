-- Customers of each first-purchase month who buy in the months after it (DuckDB dialect).
WITH s AS (
  SELECT upper(trim(cliente)) AS c, venta, try_strptime(trim(fecha), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%d', '%Y/%m/%d %H:%M:%S', '%Y/%m/%d %H:%M', '%Y/%m/%d', '%d/%m/%Y %H:%M:%S', '%d/%m/%Y %H:%M', '%d/%m/%Y', '%m/%d/%Y %H:%M:%S', '%m/%d/%Y %H:%M', '%m/%d/%Y']) AS d
  FROM invoice_ledger WHERE venta > 0 AND trim(cliente) <> ''
), m AS (SELECT c, year(d) * 12 + month(d) - 1 AS m, SUM(venta) AS v FROM s WHERE d IS NOT NULL GROUP BY 1, 2),
f AS (SELECT c, MIN(m) AS f FROM m GROUP BY c),
n AS (SELECT f, COUNT(*) AS n FROM f GROUP BY f)
SELECT printf('%04d-%02d', f.f // 12, f.f % 12 + 1) AS cohorte, CAST(m.m - f.f AS INTEGER) AS mes_n, n.n AS clientes,
       COUNT(*) AS activos, COUNT(*) / n.n AS retencion, CAST(SUM(v) AS DOUBLE) AS ventas
FROM m JOIN f USING (c) JOIN n ON n.f = f.f GROUP BY f.f, m.m - f.f, n.n ORDER BY 1, 2
