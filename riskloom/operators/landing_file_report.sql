-- Per landed file: symbol, line counts, repeated dates, load status and registration.
WITH f AS (
  SELECT path, max(landed_at) AS landed_at,
         count(*) FILTER (WHERE price IS NULL OR price NOT IN ('Ticker', 'Date')) AS n_lines,
         count(*) FILTER (WHERE (price IS NULL OR price NOT IN ('Ticker', 'Date'))
                          AND NOT coalesce(isfinite(TRY_CAST(close AS DOUBLE)), false)) AS n_missing_close
  FROM bar_files GROUP BY path
),
r AS (
  SELECT path, count(*) AS n_repeated_dates FROM (
    SELECT path, TRY_CAST(price AS DATE) AS d FROM bar_files
    WHERE TRY_CAST(price AS DATE) IS NOT NULL GROUP BY path, d HAVING count(*) > 1) x GROUP BY path
)
SELECT f.path, regexp_replace(regexp_extract(f.path, '[^/]*$'), '\.csv$', '') AS symbol, f.landed_at, f.n_lines,
       f.n_missing_close, coalesce(r.n_repeated_dates, 0) AS n_repeated_dates,
       CASE WHEN length(regexp_replace(regexp_extract(f.path, '[^/]*$'), '\.csv$', '')) > 10 THEN 'quarantined' ELSE 'loaded' END AS status,
       regexp_replace(regexp_extract(f.path, '[^/]*$'), '\.csv$', '') IN (SELECT symbol FROM tickers) AS registered
FROM f LEFT JOIN r ON r.path = f.path
