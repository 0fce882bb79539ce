-- Cross-sell recommendations over the top 50 customer profiles (DuckDB dialect).
WITH g AS (
  SELECT cliente, tipo_de_cliente, comercial, categoria, codigo, proveedor,
         ROUND(COALESCE(SUM(CASE WHEN venta > 0 THEN venta ELSE 0 END), 0), 2) AS v, ROUND(COALESCE(SUM(CASE WHEN mb > 0 THEN mb ELSE 0 END), 0), 2) AS m
  FROM invoice_ledger
  WHERE trim(cliente) <> ''
  GROUP BY cliente, tipo_de_cliente, comercial, categoria, codigo, proveedor
  HAVING ROUND(COALESCE(SUM(CASE WHEN venta > 0 THEN venta ELSE 0 END), 0), 2) > 0
), r AS (
  SELECT *, ROW_NUMBER() OVER (ORDER BY v DESC, cliente ASC NULLS LAST, tipo_de_cliente ASC NULLS LAST,
           comercial ASC NULLS LAST, categoria ASC NULLS LAST, codigo ASC NULLS LAST, proveedor ASC NULLS LAST) AS rank
  FROM g
), s AS (
  SELECT *, 0.5 AS thr, LEAST(GREATEST(
           3000
           + CASE WHEN v > 10000 THEN 2500 WHEN v > 5000 THEN 1500 WHEN v > 1000 THEN 1000 ELSE 0 END
           + CASE WHEN v > 0 AND m > 0 THEN
               CASE WHEN m > v * 0.30 THEN 2000 WHEN m > v * 0.15 THEN 1000 ELSE 0 END ELSE 0 END
           + CASE WHEN contains(upper(COALESCE(tipo_de_cliente, 'Unknown')), 'EMPRESA') THEN 1500 WHEN contains(upper(COALESCE(tipo_de_cliente, 'Unknown')), 'GOBIERNO') THEN 2000
                  WHEN contains(upper(COALESCE(tipo_de_cliente, 'Unknown')), 'PARTICULAR') THEN 500 ELSE 0 END
           + CASE WHEN contains(upper(COALESCE(categoria, 'Unknown')), 'ELECTRICO') THEN 1000 WHEN contains(upper(COALESCE(categoria, 'Unknown')), 'MECANICO') THEN 800
                  WHEN contains(upper(COALESCE(categoria, 'Unknown')), 'HERRAMIENTA') THEN 1200 ELSE 0 END
           + CAST(('0x' || substr(md5(cliente), 1, 8))::BIGINT % 1001 - 500 AS INTEGER),
         500), 9500) AS bp
  FROM r WHERE rank <= 50
)
SELECT CAST(rank AS INTEGER) AS client_id, cliente, COALESCE(tipo_de_cliente, 'Sin tipo') AS tipo_de_cliente,
       COALESCE(comercial, 'Sin asignar') AS comercial, COALESCE(categoria, 'Sin categoría') AS categoria,
       COALESCE(codigo, 'Sin código') AS codigo_cliente, CAST(v AS DOUBLE) AS venta_total, CAST(m AS DOUBLE) AS mb_total,
       bp / 10000.0 AS probability,
       CASE WHEN bp / 10000.0 >= thr THEN 1 ELSE 0 END AS prediction,
       CASE WHEN bp / 10000.0 >= thr THEN 'Sí' ELSE 'No' END AS recommendation,
       CASE WHEN bp >= 7000 THEN 'Alta' WHEN bp >= 5000 THEN 'Media' WHEN bp >= 3000 THEN 'Baja' ELSE 'Muy Baja' END
         AS priority,
       CASE WHEN bp > 6000 OR bp < 4000 THEN 'Alta' ELSE 'Media' END AS confidence
FROM s
WHERE bp >= 5000 AND bp >= 3000
ORDER BY bp DESC, rank ASC
