"""Per-symbol model features, training samples, time splits and forecast inputs.

Every step is a window partitioned by ticker id, so after the one shuffle that brings a
symbol's bars together, the rolling volatility, z-score, samples and splits reuse that
partitioning and ordering without another exchange. A symbol holds at most one row per
trading day, which bounds every window partition by the date span.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.operators.returns import own_lag_returns, priced_bars, symbol_aligned_returns
from riskloom.operators.returns import complete_date_stats

SEQ_LEN = 20
VOL_WINDOW = 5
TEST_FRAC = 0.15
VAL_FRAC = 0.15

FEATURE_COLUMNS = ["symbol", "price_date", "log_return", "rolling_vol", "volume_z"]


def _by_symbol() -> Window:
    return Window.partitionBy("ticker_id").orderBy("price_date")


def symbol_returns_for(daily_prices: DataFrame, tickers: DataFrame, align: str = "symbol") -> DataFrame:
    """Return rows over all priced symbols: own returns ('symbol') or complete dates only ('all')."""
    bars = priced_bars(daily_prices, tickers)
    if align == "symbol":
        return symbol_aligned_returns(bars)
    if align != "all":
        raise ValueError(f"align must be 'symbol' or 'all', not {align!r}")
    n_symbols = bars.select(F.count_distinct("ticker_id")).scalar()
    r = own_lag_returns(bars)
    complete = (
        complete_date_stats(r, [])
        .where((F.col("n_returns") == n_symbols) & (F.col("min_prev") == F.col("max_prev")))
        .select("price_date")
    )
    return r.join(F.broadcast(complete), "price_date", "left_semi")


def with_rolling_vol(returns: DataFrame, window: int = VOL_WINDOW) -> DataFrame:
    """Sample stddev of the current and ``window - 1`` preceding return rows; partial frames dropped."""
    frame = _by_symbol().rowsBetween(-(window - 1), 0)
    return (
        returns.select(
            "*",
            F.stddev_samp("log_return").over(frame).alias("rolling_vol"),
            F.count("log_return").over(frame).alias("_frame_n"),
        )
        .where(F.col("_frame_n") == window)
        .drop("_frame_n")
    )


def with_volume_z(rows: DataFrame) -> DataFrame:
    """z-score of ln(volume + 1) over all of a symbol's rows (null volume skipped, never dropped)."""
    whole = Window.partitionBy("ticker_id")
    lv = F.log(F.col("volume").cast("double") + F.lit(1.0))
    s = F.stddev_samp("_lv").over(whole)
    z = F.when(
        F.col("_lv").isNotNull() & (F.count("_lv").over(whole) >= 2) & (s != 0),
        (F.col("_lv") - F.avg("_lv").over(whole)) / s,
    )
    return rows.withColumn("_lv", lv).withColumn("volume_z", z).drop("_lv")


def feature_rows(
    daily_prices: DataFrame, tickers: DataFrame, align: str = "symbol", window: int = VOL_WINDOW
) -> DataFrame:
    """Features keyed by ticker id: log return, rolling volatility and volume z-score."""
    r = symbol_returns_for(daily_prices, tickers, align).select(
        "ticker_id", "symbol", "price_date", "log_return", "volume"
    )
    return with_volume_z(with_rolling_vol(r, window)).select("ticker_id", *FEATURE_COLUMNS)


def aligned_features(daily_prices: DataFrame, tickers: DataFrame, align: str = "symbol") -> DataFrame:
    return feature_rows(daily_prices, tickers, align).select(*FEATURE_COLUMNS)


def rolling_volatility(
    daily_prices: DataFrame, tickers: DataFrame, window: int = VOL_WINDOW, align: str = "symbol"
) -> DataFrame:
    r = symbol_returns_for(daily_prices, tickers, align)
    return with_rolling_vol(r, window).select("symbol", "price_date", "rolling_vol")


def volume_zscore(daily_prices: DataFrame, tickers: DataFrame) -> DataFrame:
    return feature_rows(daily_prices, tickers).select("symbol", "price_date", "volume_z")


def volatility_target(daily_prices: DataFrame, tickers: DataFrame) -> DataFrame:
    """|log return| of each feature row's next feature row; the last row of a symbol has none."""
    f = feature_rows(daily_prices, tickers)
    nxt = F.lead("log_return").over(_by_symbol())
    has_next = F.lead("price_date").over(_by_symbol()).isNotNull()
    return f.select("symbol", "price_date", F.when(has_next, F.abs(nxt)).alias("target"), has_next.alias("_h")).where(
        "_h"
    ).drop("_h")


def feature_vector() -> Column:
    return F.array(F.col("log_return"), F.col("rolling_vol"), F.col("volume_z"))


def sequences_from(features: DataFrame, seq_len: int = SEQ_LEN, label_gap: int = 1) -> DataFrame:
    """Sliding samples: x = the ``seq_len`` rows before row i, y = |return| of row i + label_gap."""
    w = _by_symbol()
    x = F.collect_list(feature_vector()).over(w.rowsBetween(-seq_len, -1))
    if label_gap == 0:
        y, has_label = F.abs("log_return"), F.lit(True)
    else:
        y = F.abs(F.lead("log_return", label_gap).over(w))
        has_label = F.lead("price_date", label_gap).over(w).isNotNull()
    return (
        features.select("ticker_id", "symbol", "price_date", x.alias("x"), y.alias("y"), has_label.alias("_l"))
        .where((F.size("x") == seq_len) & F.col("_l"))
        .drop("_l")
    )


def build_sequences(
    daily_prices: DataFrame, tickers: DataFrame, seq_len: int = SEQ_LEN, label_gap: int = 1
) -> DataFrame:
    f = feature_rows(daily_prices, tickers)
    return sequences_from(f, seq_len, label_gap).select("symbol", "price_date", "x", "y")


def train_count(n: Column, holdout_frac: float) -> Column:
    """Truncated n * (1 - holdout_frac), computed in double precision."""
    return F.floor(n.cast("double") * F.lit(1.0 - holdout_frac))


def with_splits(samples: DataFrame, test_frac: float = TEST_FRAC, val_frac: float | None = VAL_FRAC) -> DataFrame:
    """Adds ``split``: the earliest samples train, the last ``test_frac`` test, and (when
    ``val_frac`` is given) the last ``val_frac`` of the training part validation."""
    w = _by_symbol()
    rn = F.row_number().over(w)
    n = F.count(F.lit(1)).over(Window.partitionBy("ticker_id"))
    k = train_count(n, test_frac)
    split = F.when(rn > k, F.lit("test"))
    if val_frac is not None:
        split = split.when(rn > train_count(k, val_frac), F.lit("validation"))
    return samples.withColumn("split", split.otherwise(F.lit("train")))


def chronological_split(daily_prices: DataFrame, tickers: DataFrame, test_frac: float = TEST_FRAC) -> DataFrame:
    s = sequences_from(feature_rows(daily_prices, tickers)).select("ticker_id", "symbol", "price_date")
    return with_splits(s, test_frac, None).select("symbol", "price_date", "split")


def validation_split(
    daily_prices: DataFrame, tickers: DataFrame, test_frac: float = TEST_FRAC, val_frac: float = VAL_FRAC
) -> DataFrame:
    s = sequences_from(feature_rows(daily_prices, tickers)).select("ticker_id", "symbol", "price_date")
    return with_splits(s, test_frac, val_frac).select("symbol", "price_date", "split")


def latest_windows(features: DataFrame, seq_len: int = SEQ_LEN) -> DataFrame:
    """Each symbol's last ``seq_len`` feature rows in ascending date order (top-k per symbol)."""
    rn = F.row_number().over(Window.partitionBy("ticker_id").orderBy(F.col("price_date").desc()))
    last = features.withColumn("_rn", rn).where(F.col("_rn") <= seq_len)
    g = last.groupBy("ticker_id", "symbol").agg(
        F.count("*").alias("_n"),
        F.min("price_date").alias("first_date"),
        F.max("price_date").alias("last_date"),
        F.sort_array(F.collect_list(F.struct("price_date", feature_vector().alias("v")))).alias("_rows"),
    )
    return g.where(F.col("_n") == seq_len).select(
        "ticker_id", "symbol", "first_date", "last_date", F.transform("_rows", lambda r: r["v"]).alias("window")
    )


def latest_window(daily_prices: DataFrame, tickers: DataFrame, seq_len: int = SEQ_LEN) -> DataFrame:
    return latest_windows(feature_rows(daily_prices, tickers), seq_len).drop("ticker_id")


def next_date(features: DataFrame) -> Column:
    """The latest feature date plus one calendar day, as a scalar subquery (weekends kept)."""
    return features.select(F.date_add(F.max("price_date"), 1)).scalar()


def forecast_date(daily_prices: DataFrame, tickers: DataFrame) -> DataFrame:
    f = feature_rows(daily_prices, tickers)
    return f.agg(F.date_add(F.max("price_date"), 1).alias("forecast_date"))


def dataset_counts(daily_prices: DataFrame, tickers: DataFrame) -> DataFrame:
    """Per priced symbol: bars, feature rows, samples and samples per split (0 where none)."""
    bars = priced_bars(daily_prices, tickers).groupBy("ticker_id", "symbol").agg(F.count("*").alias("n_bars"))
    f = feature_rows(daily_prices, tickers)
    nf = f.groupBy("ticker_id").agg(F.count("*").alias("n_features"))
    s = with_splits(sequences_from(f).select("ticker_id", "price_date"))
    ns = s.groupBy("ticker_id").agg(
        F.count("*").alias("n_samples"),
        F.count_if(F.col("split") == "train").alias("n_train"),
        F.count_if(F.col("split") == "validation").alias("n_validation"),
        F.count_if(F.col("split") == "test").alias("n_test"),
    )
    out = bars.join(nf, "ticker_id", "left").join(ns, "ticker_id", "left")
    counts = ["n_features", "n_samples", "n_train", "n_validation", "n_test"]
    return out.select("symbol", "n_bars", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts])


def naive_volatility_forecast(daily_prices: DataFrame, tickers: DataFrame) -> DataFrame:
    """Baseline forecast: each symbol's latest rolling volatility, stamped with the shared forecast date."""
    f = feature_rows(daily_prices, tickers)
    last = f.groupBy("ticker_id", "symbol").agg(F.max_by("rolling_vol", "price_date").alias("predicted_volatility"))
    return last.select(
        "symbol",
        next_date(f).alias("forecast_date"),
        "predicted_volatility",
        F.lit(1).alias("horizon_days"),
    )


def last_input_vol(seq_len: int = SEQ_LEN) -> Column:
    """The stand-in predictor: rolling volatility of a sample's last input row."""
    return F.col("x")[seq_len - 1][1]


def forecast_errors(daily_prices: DataFrame, tickers: DataFrame) -> DataFrame:
    """Per symbol with test samples: n used, MSE and MAE of the last-volatility predictor."""
    s = with_splits(sequences_from(feature_rows(daily_prices, tickers))).where(F.col("split") == "test")
    pred = last_input_vol()
    ok = pred.isNotNull() & F.col("y").isNotNull()
    err = F.when(ok, pred - F.col("y"))
    # Grouping by ticker id too reuses the samples' partitioning: no further exchange.
    return s.groupBy("ticker_id", "symbol").agg(
        F.count(err).alias("n"), F.avg(err * err).alias("mse"), F.avg(F.abs(err)).alias("mae")
    ).drop("ticker_id")
