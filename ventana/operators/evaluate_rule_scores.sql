-- Rule scorer against the stored cross-sell flag (DuckDB dialect).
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
), l AS (
  SELECT * FROM s WHERE y IS NOT NULL
), c AS (
  SELECT COUNT(*) FILTER (WHERE bp < 5000 AND y = 0) AS tn, COUNT(*) FILTER (WHERE bp >= 5000 AND y = 0) AS fp,
         COUNT(*) FILTER (WHERE bp < 5000 AND y = 1) AS fn, COUNT(*) FILTER (WHERE bp >= 5000 AND y = 1) AS tp
  FROM l
), auc AS (
  SELECT SUM(p0.w * q0.w * CASE WHEN p0.bp > q0.bp THEN 1.0 WHEN p0.bp = q0.bp THEN 0.5 ELSE 0.0 END) AS wins,
         (SELECT COUNT(*) FROM l WHERE y = 1) AS np, (SELECT COUNT(*) FROM l WHERE y = 0) AS nn
  FROM (SELECT bp, COUNT(*) AS w FROM l WHERE y = 1 GROUP BY bp) p0
  CROSS JOIN (SELECT bp, COUNT(*) AS w FROM l WHERE y = 0 GROUP BY bp) q0
)
SELECT CAST(tn AS BIGINT) AS tn, CAST(fp AS BIGINT) AS fp, CAST(fn AS BIGINT) AS fn, CAST(tp AS BIGINT) AS tp,
       CASE WHEN tn + fp + fn + tp = 0 THEN 0.0 ELSE 100.0 * (tp + tn) / (tn + fp + fn + tp) END AS accuracy,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE 100.0 * tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE 100.0 * tp / (tp + fn) END AS recall,
       CASE WHEN tp = 0 THEN 0.0
            ELSE 2.0 * (100.0 * tp / (tp + fp)) * (100.0 * tp / (tp + fn))
                 / ((100.0 * tp / (tp + fp)) + (100.0 * tp / (tp + fn))) END AS f1,
       CASE WHEN np * nn = 0 THEN 0.0 ELSE 100.0 * wins / (np * nn) END AS roc_auc
FROM c CROSS JOIN auc
