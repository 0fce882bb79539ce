-- Month-by-product sales matrix of the six best-selling products (DuckDB dialect).
WITH base AS (
  SELECT * FROM invoice_ledger WHERE trim(articulo) <> '' AND fecha IS NOT NULL AND venta > 0
), top AS (
  SELECT articulo, ROW_NUMBER() OVER (ORDER BY SUM(venta) DESC, articulo ASC) AS pos
  FROM base GROUP BY articulo ORDER BY pos LIMIT 6
), cells AS (
  SELECT CASE WHEN regexp_matches(fecha, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN substr(fecha, 1, 7)
            WHEN regexp_matches(fecha, '^[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN substr(fecha, 7, 4) || '-' || substr(fecha, 4, 2)
            ELSE '2024-01' END AS mes, top.pos, SUM(venta) AS v
  FROM base JOIN top USING (articulo)
  GROUP BY 1, 2
)
SELECT mes,
       CAST(SUM(CASE WHEN pos = 1 THEN v END) AS DOUBLE) AS p1,
       CAST(SUM(CASE WHEN pos = 2 THEN v END) AS DOUBLE) AS p2,
       CAST(SUM(CASE WHEN pos = 3 THEN v END) AS DOUBLE) AS p3,
       CAST(SUM(CASE WHEN pos = 4 THEN v END) AS DOUBLE) AS p4,
       CAST(SUM(CASE WHEN pos = 5 THEN v END) AS DOUBLE) AS p5,
       CAST(SUM(CASE WHEN pos = 6 THEN v END) AS DOUBLE) AS p6,
       (SELECT list(articulo ORDER BY pos) FROM top) AS names_by_position
FROM cells
GROUP BY mes
ORDER BY mes
