-- Dates on two or more data lines of one landed file.
SELECT path, CAST(price AS DATE) AS price_date, count(*) AS n_lines,
       count(DISTINCT to_json(struct_pack(open := open, high := high, low := low, close := close, volume := volume))) = 1 AS identical,
       min(line_no) AS first_line, max(line_no) AS last_line
FROM bar_files WHERE price IS NULL OR price NOT IN ('Ticker', 'Date')
GROUP BY path, CAST(price AS DATE) HAVING count(*) > 1
