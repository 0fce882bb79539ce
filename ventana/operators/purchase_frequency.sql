-- Purchase frequency per customer and type, top 100 (DuckDB dialect).
WITH g AS (
  SELECT cliente, tipo_de_cliente,
         COUNT(DISTINCT factura) AS nf, COUNT(DISTINCT fecha) AS d,
         COALESCE(SUM(cantidad), 0) AS cantidad_total, COALESCE(SUM(venta), 0) AS total_ventas,
         MIN(fecha) AS primera_compra, MAX(fecha) AS ultima_compra
  FROM invoice_ledger
  WHERE cliente IS NOT NULL AND cliente <> '' AND fecha IS NOT NULL
  GROUP BY cliente, tipo_de_cliente
  HAVING COUNT(DISTINCT factura) >= 1
), f AS (
  SELECT *, CASE WHEN d > 1 THEN CAST(nf AS DOUBLE) / GREATEST(1.0, CAST(d AS DOUBLE) / 30.0) ELSE 0.0 END AS fr
  FROM g
)
SELECT cliente, COALESCE(tipo_de_cliente, 'Sin tipo') AS tipo_cliente, CAST(nf AS BIGINT) AS numero_facturas,
       CAST(d AS BIGINT) AS dias_unicos_compra, cantidad_total, total_ventas, primera_compra, ultima_compra,
       fr AS frecuencia_compra
FROM f
ORDER BY fr DESC, total_ventas DESC, cliente ASC NULLS LAST, f.tipo_de_cliente ASC NULLS LAST
LIMIT 100
