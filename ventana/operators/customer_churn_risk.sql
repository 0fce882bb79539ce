-- Purchase rhythm and churn risk per customer from the sale date text (DuckDB dialect).
WITH g AS (
  SELECT cliente, COUNT(DISTINCT CAST(date AS DATE)) AS dias_compra,
         MIN(CAST(date AS DATE)) AS primera_compra, MAX(CAST(date AS DATE)) AS ultima_compra
  FROM (SELECT * EXCLUDE (date), try_strptime(trim(fecha), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%d', '%Y/%m/%d %H:%M:%S', '%Y/%m/%d %H:%M', '%Y/%m/%d', '%m/%d/%Y %H:%M:%S', '%m/%d/%Y %H:%M', '%m/%d/%Y', '%d/%m/%Y %H:%M:%S', '%d/%m/%Y %H:%M', '%d/%m/%Y']) AS date FROM invoice_ledger)
  WHERE trim(cliente) <> '' AND date IS NOT NULL
  GROUP BY cliente
), a AS (
  SELECT *, MAX(ultima_compra) OVER () AS as_of,
         CASE WHEN dias_compra >= 2
              THEN (ultima_compra - primera_compra) / (dias_compra - 1.0) END AS gap
  FROM g
)
SELECT cliente, CAST(dias_compra AS BIGINT) AS dias_compra, primera_compra, ultima_compra,
       ROUND(gap, 1) AS intervalo_medio_dias, CAST(as_of - ultima_compra AS BIGINT) AS dias_sin_comprar,
       CASE WHEN dias_compra < 2 THEN 'Sin historial'
            WHEN (as_of - ultima_compra) > gap * 2 THEN 'Alto'
            WHEN (as_of - ultima_compra) > gap THEN 'Medio'
            ELSE 'Bajo' END AS riesgo
FROM a
ORDER BY dias_sin_comprar DESC, cliente ASC
