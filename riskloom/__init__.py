"""riskloom: market-risk analytics on daily price bars, written as Spark DataFrame jobs.

The package turns landed per-symbol bar files into a stored price history, computes
portfolio Value-at-Risk and Sharpe ratios, builds per-symbol volatility features,
trains and scores one small recurrent volatility model per symbol on the executors,
and exports dashboard extracts.

Layout:
    sources/    typed table readers, landed-file parsing, CSV and JDBC I/O
    functions/  column-level helpers (parsing, rounding, safe maths)
    operators/  DataFrame-to-DataFrame operators (returns, risk, features, reports)
    models/     the NumPy LSTM kernel used inside grouped pandas UDFs
    plans/      jobs that read tables, run operators and write snapshots
    streaming/  Structured Streaming variants of the landing and reporting jobs
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
