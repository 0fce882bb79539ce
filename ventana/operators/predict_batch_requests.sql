-- Answers to the batch prediction requests (DuckDB dialect).
WITH req AS (
  SELECT request_id, ledger_ids, COALESCE(threshold, 0.5) AS thr, COALESCE(row_limit, 100) AS lim
  FROM score_requests WHERE endpoint = 'predict_batch'
), named AS (
  SELECT DISTINCT r.request_id, r.thr, r.lim, u.id
  FROM req r, unnest(r.ledger_ids) AS u(id)
  WHERE r.ledger_ids IS NOT NULL
), rows AS (
  SELECT n.request_id, n.thr, n.lim, l.* FROM named n JOIN invoice_ledger l ON l.id = n.id
  UNION ALL
  SELECT r.request_id, r.thr, r.lim, l.* FROM req r CROSS JOIN invoice_ledger l WHERE r.ledger_ids IS NULL
), picked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY request_id ORDER BY id) AS k FROM rows
), s AS (
  SELECT *, LEAST(GREATEST(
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
  FROM picked WHERE k <= lim
)
SELECT request_id, id AS client_id, COALESCE(cliente, 'Unknown') AS client_name,
       CAST(COALESCE(venta, 0) AS DOUBLE) AS venta_actual, COALESCE(categoria, 'Unknown') AS categoria,
       COALESCE(tipo_de_cliente, 'Unknown') AS tipo_cliente, COALESCE(comercial, 'Unknown') AS comercial,
       bp / 10000.0 AS probability,
       CASE WHEN bp / 10000.0 >= thr THEN 1 ELSE 0 END AS prediction,
       CASE WHEN bp / 10000.0 >= thr THEN 'Sí' ELSE 'No' END AS recommendation,
       CASE WHEN bp >= 7000 THEN 'Alta' WHEN bp >= 5000 THEN 'Media' WHEN bp >= 3000 THEN 'Baja' ELSE 'Muy Baja' END
         AS priority,
       CASE WHEN bp > 6000 OR bp < 4000 THEN 'Alta' ELSE 'Media' END AS confidence, thr AS threshold_used
FROM s
ORDER BY request_id, client_id
