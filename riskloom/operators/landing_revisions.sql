-- Stored bars whose open or close the landed files change.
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
),
events AS (
  SELECT t.symbol, d.price_date, 0 AS src, CAST(NULL AS TIMESTAMPTZ) AS landed_at, CAST(NULL AS VARCHAR) AS path,
         CAST(NULL AS INTEGER) AS line_no, d.open_price, d.high_price, d.low_price, d.close_price, d.volume
  FROM daily_prices d JOIN tickers t ON t.id = d.ticker_id
  UNION ALL
  SELECT symbol, price_date, 1, landed_at, path, line_no, open_price, high_price, low_price, close_price, volume
  FROM lines 
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, price_date ORDER BY src, landed_at, path, line_no) AS first_k,
            row_number() OVER (PARTITION BY symbol, price_date ORDER BY src DESC, landed_at DESC, path DESC, line_no DESC) AS last_k
  FROM events
),
merged AS (
  SELECT f.symbol, f.price_date, l.open_price, f.high_price, f.low_price, l.close_price, f.volume
  FROM ranked f JOIN ranked l ON l.symbol = f.symbol AND l.price_date = f.price_date AND l.last_k = 1
  WHERE f.first_k = 1
)
SELECT t.symbol, d.price_date, d.open_price AS old_open, m.open_price AS new_open,
       d.close_price AS old_close, m.close_price AS new_close
FROM daily_prices d JOIN tickers t ON t.id = d.ticker_id
JOIN merged m ON m.symbol = t.symbol AND m.price_date = d.price_date
WHERE d.open_price IS DISTINCT FROM m.open_price OR d.close_price IS DISTINCT FROM m.close_price
