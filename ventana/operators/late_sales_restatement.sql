-- Sales of each month as known after each later month of loading (DuckDB dialect).
WITH s AS (
  SELECT strftime(try_strptime(trim(fecha), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%d', '%Y/%m/%d %H:%M:%S', '%Y/%m/%d %H:%M', '%Y/%m/%d', '%d/%m/%Y %H:%M:%S', '%d/%m/%Y %H:%M', '%d/%m/%Y', '%m/%d/%Y %H:%M:%S', '%m/%d/%Y %H:%M', '%m/%d/%Y']), '%Y-%m') AS mes_venta,
         strftime(uploaded_at, '%Y-%m') AS mes_carga, COALESCE(venta, 0) AS v
  FROM invoice_ledger
), g AS (SELECT mes_venta, mes_carga, COUNT(*) AS lineas, SUM(v) AS v FROM s WHERE mes_venta IS NOT NULL GROUP BY ALL),
k AS (
  SELECT *, SUM(v) OVER (PARTITION BY mes_venta) AS total,
         SUM(v) OVER (PARTITION BY mes_venta ORDER BY mes_carga NULLS FIRST ROWS UNBOUNDED PRECEDING) AS known
  FROM g
)
SELECT mes_venta, mes_carga, lineas, CAST(v AS DOUBLE) AS ventas, CAST(known AS DOUBLE) AS ventas_conocidas,
       CASE WHEN total = 0 THEN 0.0 ELSE 100 * CAST(known AS DOUBLE) / CAST(total AS DOUBLE) END AS porcentaje
FROM k ORDER BY mes_venta, mes_carga NULLS FIRST
