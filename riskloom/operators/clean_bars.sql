-- Landed data lines with prices rounded half away from zero to decimal(12,4).
WITH lines AS (
  SELECT path, line_no, landed_at,
         regexp_replace(regexp_extract(path, '[^/]*$'), '\.csv$', '') AS symbol,
         CAST(price AS DATE) AS price_date,
         TRY_CAST(round(TRY_CAST(open AS DECIMAL(38,30)), 4) AS DECIMAL(12,4)) AS open_price,
         TRY_CAST(round(TRY_CAST(high AS DECIMAL(38,30)), 4) AS DECIMAL(12,4)) AS high_price,
         TRY_CAST(round(TRY_CAST(low AS DECIMAL(38,30)), 4) AS DECIMAL(12,4)) AS low_price,
         TRY_CAST(round(TRY_CAST(close AS DECIMAL(38,30)), 4) AS DECIMAL(12,4)) AS close_price,
         CASE WHEN isfinite(TRY_CAST(volume AS DOUBLE)) THEN CAST(trunc(TRY_CAST(volume AS DOUBLE)) AS BIGINT) END AS volume
  FROM bar_files WHERE price IS NULL OR price NOT IN ('Ticker', 'Date')
)
SELECT path, line_no, symbol, price_date, open_price, high_price, low_price, close_price, volume FROM lines
