-- Sales per trimmed sales rep and sale month of the date text (DuckDB dialect).
SELECT trim(comercial) AS comercial, strftime(date, '%Y-%m') AS mes,
       CAST(COUNT(*) AS BIGINT) AS lineas, CAST(COUNT(DISTINCT factura) AS BIGINT) AS facturas,
       CAST(ROUND(COALESCE(SUM(venta), 0), 2) AS DOUBLE) AS ventas_netas,
       CAST(ROUND(COALESCE(SUM(CASE WHEN venta > 0 THEN venta ELSE 0 END), 0), 2) AS DOUBLE) AS ventas,
       CAST(ROUND(COALESCE(SUM(CASE WHEN mb > 0 THEN mb ELSE 0 END), 0), 2) AS DOUBLE) AS margen
FROM (SELECT * EXCLUDE (date), try_strptime(trim(fecha), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%d', '%Y/%m/%d %H:%M:%S', '%Y/%m/%d %H:%M', '%Y/%m/%d', '%m/%d/%Y %H:%M:%S', '%m/%d/%Y %H:%M', '%m/%d/%Y', '%d/%m/%Y %H:%M:%S', '%d/%m/%Y %H:%M', '%d/%m/%Y']) AS date FROM invoice_ledger)
WHERE trim(comercial) <> '' AND trim(comercial) NOT IN ('N/A', 'Sin asignar', 'null', 'NULL') AND date IS NOT NULL
GROUP BY 1, 2
ORDER BY comercial, mes
