-- Rule scores with the dashboard's own priority and confidence bands (DuckDB dialect).
WITH p AS (
  SELECT id, LEAST(GREATEST(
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
)
SELECT id, bp / 10000.0 AS probability,
       CASE WHEN bp >= 8000 THEN 'Alta' WHEN bp >= 6000 THEN 'Media' WHEN bp >= 4000 THEN 'Baja' ELSE 'Muy Baja' END
         AS priority,
       CASE WHEN bp >= 9000 THEN 'Muy Alta' WHEN bp >= 7000 THEN 'Alta' WHEN bp >= 5000 THEN 'Media' ELSE 'Baja' END
         AS confidence
FROM p
ORDER BY id
