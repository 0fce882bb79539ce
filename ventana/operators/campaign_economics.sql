-- Campaign economics of contacting every rule-predicted positive (DuckDB dialect).
WITH s AS (
  SELECT CASE upper(trim(cruce)) WHEN 'SI' THEN 1 WHEN 'NO' THEN 0 END AS y,
         LEAST(GREATEST(
           3000
           + CASE WHEN COALESCE(venta, 0) > 10000 THEN 2500 WHEN COALESCE(venta, 0) > 5000 THEN 1500 WHEN COALESCE(venta, 0) > 1000 THEN 1000 ELSE 0 END
           + CASE WHEN COALESCE(venta, 0) > 0 AND COALESCE(mb, 0) > 0 THEN
               CASE WHEN COALESCE(mb, 0) > COALESCE(venta, 0) * 0.30 THEN 2000 WHEN COALESCE(mb, 0) > COALESCE(venta, 0) * 0.15 THEN 1000 ELSE 0 END ELSE 0 END
           + CASE WHEN contains(upper(COALESCE(tipo_de_cliente, 'Unknown')), 'EMPRESA') THEN 1500 WHEN contains(upper(COALESCE(tipo_de_cliente, 'Unknown')), 'GOBIERNO') THEN 2000
                  WHEN contains(upper(COALESCE(tipo_de_cliente, 'Unknown')), 'PARTICULAR') THEN 500 ELSE 0 END
           + CASE WHEN contains(upper(COALESCE(categoria, 'Unknown')), 'ELECTRICO') THEN 1000 WHEN contains(upper(COALESCE(categoria, 'Unknown')), 'MECANICO') THEN 800
                  WHEN contains(upper(COALESCE(categoria, 'Unknown')), 'HERRAMIENTA') THEN 1200 ELSE 0 END
           + CAST(('0x' || substr(md5(COALESCE(cliente, 'Unknown')), 1, 8))::BIGINT % 1001 - 500 AS INTEGER),
         500), 9500) AS bp
  FROM invoice_ledger
), c AS (
  SELECT COUNT(*) FILTER (WHERE bp >= 5000 AND y = 1) AS tp, COUNT(*) FILTER (WHERE bp >= 5000 AND y = 0) AS fp
  FROM s WHERE y IS NOT NULL
)
SELECT CAST(tp + fp AS BIGINT) AS contacted, CAST(tp * 50 AS DOUBLE) AS revenue, CAST((tp + fp) * 5 AS DOUBLE) AS costs,
       CAST(tp * 50 - (tp + fp) * 5 AS DOUBLE) AS profit,
       CASE WHEN ((tp + fp) * 5) = 0 THEN 0.0 ELSE sign(CAST((tp * 50 - (tp + fp) * 5) * 10000 AS HUGEINT)) * CAST((abs(CAST((tp * 50 - (tp + fp) * 5) * 10000 AS HUGEINT)) * 20000 + CAST(((tp + fp) * 5) * 10000 AS HUGEINT)) // (2 * CAST(((tp + fp) * 5) * 10000 AS HUGEINT)) AS DOUBLE) / 100 END AS roi_percentage
FROM c
