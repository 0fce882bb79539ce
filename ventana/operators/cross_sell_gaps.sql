-- Super-categories each customer lacks, by what buyers of its own also buy (DuckDB dialect).
WITH g AS (
  SELECT DISTINCT upper(trim(cliente)) AS c, upper(trim(supercategoria)) AS s FROM invoice_ledger
  WHERE venta > 0 AND trim(cliente) <> '' AND trim(supercategoria) <> ''
), n AS (SELECT s, COUNT(*) AS n FROM g GROUP BY s),
pair AS (SELECT a.s AS b, b.s AS m, COUNT(*) AS n FROM g a JOIN g b ON a.c = b.c AND a.s <> b.s GROUP BY 1, 2),
missing AS (SELECT q.c, n.s AS m FROM (SELECT DISTINCT c FROM g) q, n WHERE NOT EXISTS (SELECT 1 FROM g WHERE g.c = q.c AND g.s = n.s)),
share AS (
  SELECT missing.c, missing.m, g.s AS b, COALESCE(pair.n, 0) / n.n AS share
  FROM missing JOIN g ON g.c = missing.c JOIN n ON n.s = g.s LEFT JOIN pair ON pair.b = g.s AND pair.m = missing.m
), best AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY c, m ORDER BY share DESC, b) AS k FROM share)
SELECT c AS cliente, m AS supercategoria, CAST(ROW_NUMBER() OVER (PARTITION BY c ORDER BY share DESC, m) AS INTEGER) AS rank,
       share AS afinidad, b AS por_categoria
FROM best WHERE k = 1
