-- The last 12 of the first 24 acquisition months with moving average and growth (DuckDB dialect).
WITH f AS (
  SELECT cliente, MIN(fecha) AS t FROM invoice_ledger
  WHERE trim(cliente) <> '' AND length(trim(fecha)) >= 7 GROUP BY cliente
), m AS (
  SELECT CASE
           WHEN regexp_matches(t, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN substr(t, 1, 7)
           WHEN regexp_matches(t, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
             THEN right(t, 4) || '-' || lpad(split_part(t, '/', 2), 2, '0')
           WHEN regexp_matches(t, '[0-9]{4}') THEN regexp_extract(t, '([0-9]{4})', 1) || '-01'
           ELSE '2024-01' END AS mes
  FROM f
), trend AS (
  SELECT mes, COUNT(*) AS n FROM m WHERE regexp_matches(mes, '^[0-9]{4}-[0-9]{2}$')
  GROUP BY mes ORDER BY mes LIMIT 24
), last12 AS (
  SELECT * FROM trend ORDER BY mes DESC LIMIT 12
), w AS (
  SELECT mes, n, ROW_NUMBER() OVER (ORDER BY mes) AS rn,
         SUM(n) OVER (ORDER BY mes ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS s3,
         LAG(n) OVER (ORDER BY mes) AS prev
  FROM last12
)
SELECT mes, CAST(n AS BIGINT) AS nuevos_clientes,
       CAST(CASE WHEN rn <= 2 THEN n ELSE (2 * s3 + 3) // 6 END AS BIGINT) AS promedio_movil,
       CASE WHEN prev IS NULL THEN 0.0 ELSE CASE WHEN (prev) = 0 THEN 0.0 ELSE sign(CAST((n - prev) * 10000 AS HUGEINT)) * CAST((abs(CAST((n - prev) * 10000 AS HUGEINT)) * 2000 + CAST((prev) * 10000 AS HUGEINT)) // (2 * CAST((prev) * 10000 AS HUGEINT)) AS DOUBLE) / 10 END END AS crecimiento
FROM w
ORDER BY mes
