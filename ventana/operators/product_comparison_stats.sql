-- Summary of the first 8 rows of the product comparison (DuckDB dialect).
WITH g AS (
  SELECT articulo, categoria, proveedor, SUM(venta) AS s, SUM(mb) AS m
  FROM invoice_ledger
  WHERE trim(articulo) <> '' AND articulo <> 'N/A' AND venta > 0
  GROUP BY articulo, categoria, proveedor
  HAVING SUM(venta) > 100
), r AS (
  SELECT articulo, ROUND(s, 2) AS v, COALESCE(ROUND(m, 2), 0) AS mm,
         ROW_NUMBER() OVER (ORDER BY s DESC, articulo ASC NULLS LAST, categoria ASC NULLS LAST,
                            proveedor ASC NULLS LAST) AS rank
  FROM g
), t AS (SELECT * FROM r WHERE rank <= 8)
SELECT CAST(COUNT(*) AS BIGINT) AS productos, CAST(COALESCE(SUM(v), 0) AS DOUBLE) AS total_ventas,
       CAST(COALESCE(SUM(mm), 0) AS DOUBLE) AS total_margen,
       (SELECT articulo FROM t WHERE rank = 1) AS mejor_producto,
       COALESCE(ROUND(AVG(CAST(mm AS DOUBLE) / CAST(v AS DOUBLE)) * 100, 1), 0.0) AS margen_promedio
FROM t
