-- Every registered symbol with its id.
SELECT symbol, id FROM tickers
