-- Shapes of the first 20 distinct date texts (DuckDB dialect).
WITH d AS (
  SELECT DISTINCT fecha FROM invoice_ledger WHERE fecha IS NOT NULL AND fecha <> '' ORDER BY fecha LIMIT 20
), l AS (
  SELECT fecha, CAST(length(fecha) AS INTEGER) AS length FROM d
)
SELECT fecha, length, contains(fecha, '-') AS contains_dash, contains(fecha, '/') AS contains_slash,
       regexp_matches(fecha, '^[0-9]') AS starts_with_digit,
       CAST(COUNT(*) OVER (PARTITION BY length) AS BIGINT) AS length_count,
       list_slice(list(fecha) OVER (PARTITION BY length ORDER BY fecha
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING), 1, 3) AS length_examples
FROM l
ORDER BY fecha
