-- Typed bars of every landed data line, symbol from the file name.
SELECT path, line_no, landed_at,
       regexp_replace(regexp_extract(path, '[^/]*$'), '\.csv$', '') AS symbol,
       CAST(price AS DATE) AS price_date,
       CASE WHEN isfinite(TRY_CAST(open AS DOUBLE)) THEN TRY_CAST(open AS DOUBLE) END AS open,
       CASE WHEN isfinite(TRY_CAST(high AS DOUBLE)) THEN TRY_CAST(high AS DOUBLE) END AS high,
       CASE WHEN isfinite(TRY_CAST(low AS DOUBLE)) THEN TRY_CAST(low AS DOUBLE) END AS low,
       CASE WHEN isfinite(TRY_CAST(close AS DOUBLE)) THEN TRY_CAST(close AS DOUBLE) END AS close,
       CASE WHEN isfinite(TRY_CAST(volume AS DOUBLE)) THEN CAST(trunc(TRY_CAST(volume AS DOUBLE)) AS BIGINT) END AS volume
FROM bar_files WHERE price IS NULL OR price NOT IN ('Ticker', 'Date')
