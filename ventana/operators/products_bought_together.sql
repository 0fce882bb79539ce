-- Products sold on the same invoices (DuckDB dialect).
WITH i AS (
  SELECT DISTINCT factura, articulo FROM invoice_ledger
  WHERE venta > 0 AND trim(factura) <> '' AND trim(articulo) <> '' AND articulo <> 'N/A'
), p AS (SELECT articulo, COUNT(*) AS n FROM i GROUP BY articulo),
t AS (SELECT COUNT(DISTINCT factura) AS n FROM i),
j AS (
  SELECT a.articulo AS x, b.articulo AS y, COUNT(*) AS n
  FROM i a JOIN i b ON a.factura = b.factura AND a.articulo < b.articulo GROUP BY 1, 2
)
SELECT x AS producto_a, y AS producto_b, a.n AS facturas_a, b.n AS facturas_b, j.n AS facturas_juntas,
       j.n / a.n AS confianza_a_b, j.n / b.n AS confianza_b_a, j.n * t.n / (a.n * b.n) AS lift
FROM j JOIN p a ON a.articulo = x JOIN p b ON b.articulo = y, t
