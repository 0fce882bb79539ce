-- Fallback rule score of every ledger line (DuckDB dialect).
WITH x AS (
  SELECT id, COALESCE(venta, 0) AS v, COALESCE(mb, 0) AS m, COALESCE(cliente, 'Unknown') AS name
  FROM invoice_ledger
), p AS (
  SELECT id, LEAST(GREATEST(
           3000
           + CASE WHEN v > 50000 THEN 2500 WHEN v > 20000 THEN 1500 WHEN v > 5000 THEN 1000 ELSE 0 END
           + CASE WHEN v > 0 AND m > 0 THEN
               CASE WHEN m > v * 0.30 THEN 2000 WHEN m > v * 0.15 THEN 1000 ELSE 0 END ELSE 0 END
           + CAST(('0x' || substr(md5(name), 1, 8))::BIGINT % 1001 - 500 AS INTEGER),
         500), 9500) AS bp
  FROM x
)
SELECT id, bp / 10000.0 AS probability,
       CASE WHEN bp >= 5000 THEN 1 ELSE 0 END AS prediction,
       CASE WHEN bp >= 5000 THEN 'Sí' ELSE 'No' END AS recommendation,
       CASE WHEN bp >= 7000 THEN 'Alta' WHEN bp >= 5000 THEN 'Media' ELSE 'Baja' END AS priority
FROM p
ORDER BY id
