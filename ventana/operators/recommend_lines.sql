-- Cross-sell recommendations among the 100 largest sale lines, top 50 (DuckDB dialect).
WITH c AS (
  SELECT id, cliente, CASE WHEN venta > 0 THEN venta ELSE 0 END AS v, CASE WHEN mb > 0 THEN mb ELSE 0 END AS m,
         COALESCE(tipo_de_cliente, 'Unknown') AS t, COALESCE(categoria, 'Unknown') AS cat
  FROM invoice_ledger
  WHERE trim(cliente) <> '' AND venta IS NOT NULL
  ORDER BY v DESC, id ASC
  LIMIT 100
), n AS (
  SELECT *, ROW_NUMBER() OVER (ORDER BY v DESC, id ASC) AS cand, 0.5 AS thr,
         LEAST(GREATEST(
           3000
           + CASE WHEN v > 10000 THEN 2500 WHEN v > 5000 THEN 1500 WHEN v > 1000 THEN 1000 ELSE 0 END
           + CASE WHEN v > 0 AND m > 0 THEN
               CASE WHEN m > v * 0.30 THEN 2000 WHEN m > v * 0.15 THEN 1000 ELSE 0 END ELSE 0 END
           + CASE WHEN contains(upper(t), 'EMPRESA') THEN 1500 WHEN contains(upper(t), 'GOBIERNO') THEN 2000
                  WHEN contains(upper(t), 'PARTICULAR') THEN 500 ELSE 0 END
           + CASE WHEN contains(upper(cat), 'ELECTRICO') THEN 1000 WHEN contains(upper(cat), 'MECANICO') THEN 800
                  WHEN contains(upper(cat), 'HERRAMIENTA') THEN 1200 ELSE 0 END
           + CAST(('0x' || substr(md5(cliente), 1, 8))::BIGINT % 1001 - 500 AS INTEGER),
         500), 9500) AS bp
  FROM c
), k AS (
  SELECT *, COUNT(*) OVER () AS total_positive FROM n WHERE bp >= 5000 AND bp >= 3000
), r AS (
  SELECT *, ROW_NUMBER() OVER (ORDER BY bp DESC, cand ASC) AS rank FROM k
)
SELECT CAST(rank AS INTEGER) AS rank, id AS client_id, cliente AS client_name, CAST(v AS DOUBLE) AS venta_actual,
       t AS tipo_cliente, cat AS categoria,
       bp / 10000.0 AS probability,
       CASE WHEN bp / 10000.0 >= thr THEN 1 ELSE 0 END AS prediction,
       CASE WHEN bp / 10000.0 >= thr THEN 'Sí' ELSE 'No' END AS recommendation,
       CASE WHEN bp >= 7000 THEN 'Alta' WHEN bp >= 5000 THEN 'Media' WHEN bp >= 3000 THEN 'Baja' ELSE 'Muy Baja' END
         AS priority,
       CASE WHEN bp > 6000 OR bp < 4000 THEN 'Alta' ELSE 'Media' END AS confidence,
       CAST((SELECT COUNT(*) FROM c) AS BIGINT) AS total_evaluated, CAST(total_positive AS BIGINT) AS total_positive
FROM r
WHERE rank <= 50
ORDER BY rank
