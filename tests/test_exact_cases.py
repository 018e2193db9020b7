"""Small hand-checked cases on rows built here (all values are made up for the tests)."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from riskloom.operators import features as feat
from riskloom.operators import portfolio, weights
from riskloom.operators.returns import complete_dates, log_returns
from riskloom.sources.landing import clean_bars, read_raw_bars
from riskloom.sources.tables import BAR_FILES, DAILY_PRICES, PORTFOLIO_HOLDINGS, TICKERS

D0 = dt.date(2024, 1, 1)


def days(n):
    return [D0 + dt.timedelta(days=i) for i in range(n)]


def prices_df(spark, closes: dict[int, list], volume=1000):
    rows = []
    for tid, series in closes.items():
        for d, c in zip(days(len(series)), series):
            if c == "none":
                continue
            rows.append((tid, d, None, None, None, None if c is None else c, volume))
    return spark.createDataFrame(
        [(t, d, o, h, lo, None if c is None else __import__("decimal").Decimal(str(c)), v)
         for t, d, o, h, lo, c, v in rows],
        DAILY_PRICES,
    )


def tickers_df(spark, symbols):
    return spark.createDataFrame([(i + 1, s, None, None) for i, s in enumerate(symbols)], TICKERS)


def holdings_df(spark, rows):
    import decimal

    return spark.createDataFrame(
        [(i + 1, p, t, decimal.Decimal(str(w))) for i, (p, t, w) in enumerate(rows)], PORTFOLIO_HOLDINGS
    )


@pytest.fixture(scope="module")
def gap_case(spark):
    # B has no bar on day 4 (index 3): days 4 and 5 drop for everyone.
    closes = {1: [100, 102, 101, 103, 104, 102, 105], 2: [50, 49, 51, "none", 52, 53, 52]}
    return (
        prices_df(spark, closes),
        tickers_df(spark, ["A", "B"]),
        holdings_df(spark, [(1, 1, 0.5), (1, 2, 0.5)]),
    )


def test_gap_portfolio_returns(gap_case):
    prices, tickers, holdings = gap_case
    p = portfolio.portfolio_returns(holdings, tickers, prices).orderBy("price_date").collect()
    got = {r["price_date"]: round(r["portfolio_return"], 6) for r in p}
    d = days(7)
    assert got == {d[1]: -0.0002, d[2]: 0.015077, d[5]: -0.000185, d[6]: 0.00497}


def test_gap_risk_summary(gap_case):
    prices, tickers, holdings = gap_case
    r = portfolio.risk_summary(holdings, tickers, prices).collect()[0]
    assert r["n_dates"] == 4
    assert round(r["var_95"], 6) == -0.000198
    assert round(r["var_99"], 6) == -0.0002
    assert round(r["param_var_95"], 6) == -0.006924
    assert round(r["sharpe_ratio"], 6) == 10.490203
    assert r["var_99"] <= r["var_95"]


def test_gap_rolling_sharpe(gap_case):
    prices, tickers, holdings = gap_case
    rows = portfolio.rolling_sharpe(holdings, tickers, prices, window=3).orderBy("price_date").collect()
    vals = [None if r["rolling_sharpe"] is None else round(r["rolling_sharpe"], 6) for r in rows]
    assert vals == [None, None, 8.532689, 13.212621]


def test_gap_never_bridged(gap_case):
    prices, tickers, _ = gap_case
    own = log_returns(prices, tickers, align="symbol").where("symbol = 'B'").select("price_date").collect()
    d = days(7)
    assert {r[0] for r in own} == {d[1], d[2], d[5], d[6]}
    assert {r[0] for r in complete_dates(prices, tickers).collect()} == {d[1], d[2], d[5], d[6]}


def test_duplicate_holding_rejects_portfolio(spark, gap_case):
    prices, tickers, _ = gap_case
    h = holdings_df(spark, [(1, 1, 0.5), (1, 1, 0.2), (1, 2, 0.3), (2, 1, 1.0)])
    assert [r[0] for r in portfolio.risk_summary(h, tickers, prices).collect()] == [2]
    assert {r[0] for r in portfolio.align_weights(h, tickers, prices).collect()} == {2}


def test_flat_prices(spark):
    prices = prices_df(spark, {1: [10] * 6})
    tickers = tickers_df(spark, ["F"])
    h = holdings_df(spark, [(1, 1, 1.0)])
    r = portfolio.risk_summary(h, tickers, prices, rf=0.0).collect()[0]
    assert r["var_95"] == 0 and r["var_99"] == 0 and r["sharpe_ratio"] is None


def test_zero_close_gives_no_return(spark):
    prices = prices_df(spark, {1: [10, 0, 11, 12]})
    r = log_returns(prices, tickers_df(spark, ["Z"]), align="symbol").collect()
    assert [x["price_date"] for x in r] == [days(4)[3]]


UPSERT_STORED = [
    ("S1", (10, 12, 9, 11, 100)),
    ("S2", (10, None, 9, 11, 100)),
    ("S4", (10, 12, 9, 11, 100)),
]
UPSERT_INCOMING = [
    ("S1", (20, 22, 19, 21, 200)),
    ("S2", (20, 22, 19, None, 200)),
    ("S3", (20, 22, 19, 21, 200)),
]


def _line(path, line_no, date, vals, landed):
    o, h, lo, c, v = [None if x is None else str(x) for x in vals]
    return (path, line_no, date, c, h, lo, o, v, None, landed)


def test_parsing_rules(spark):
    landed = dt.datetime(2024, 1, 3)
    rows = [
        ("landing/run=x/BRK.B.csv", 2, "Ticker", "BRK.B", "BRK.B", "BRK.B", "BRK.B", "BRK.B", None, landed),
        ("landing/run=x/BRK.B.csv", 3, "Date", None, None, None, None, None, None, landed),
        ("landing/run=x/BRK.B.csv", 4, "2024-01-02", "100.00005", "101.5", "99.25", "99.5", "1200.0", "BRK.B", landed),
        ("landing/run=x/BRK.B.csv", 5, "2024-01-03", "NaN", "100000000", "-0.00005", "", None, "brk.b", landed),
    ]
    bf = spark.createDataFrame(rows, BAR_FILES)
    raw = read_raw_bars(bf).orderBy("line_no").collect()
    assert [r["symbol"] for r in raw] == ["BRK.B", "BRK.B"]
    assert raw[0]["volume"] == 1200 and raw[1]["close"] is None and raw[1]["open"] is None
    clean = clean_bars(bf).orderBy("line_no").collect()
    assert float(clean[0]["close_price"]) == 100.0001
    assert clean[1]["high_price"] is None  # 10^8 does not fit decimal(12,4)
    assert float(clean[1]["low_price"]) == -0.0001  # half away from zero


def test_bad_date_fails(spark):
    rows = [("landing/run=x/A.csv", 4, "02/01/2024", "1", "1", "1", "1", "1", "A", dt.datetime(2024, 1, 3))]
    with pytest.raises(Exception, match="bad bar date"):
        read_raw_bars(spark.createDataFrame(rows, BAR_FILES)).collect()


@pytest.mark.parametrize("n,expected", [(3, 0.3333), (32, 0.0312), (160, 0.0063), (800, 0.0013)])
def test_equal_weight_rounding(n, expected):
    assert weights.equal_weight(n) == expected


def test_equal_weight_portfolios(spark):
    tickers = tickers_df(spark, [f"T{i}" for i in range(32)])
    h = holdings_df(spark, [(1, i + 1, 0.1) for i in range(32)] + [(1, 1, 0.2), (2, 99, 1.0)])
    out = weights.equal_weight_portfolios(h, tickers).collect()
    assert len(out) == 32 and {float(r["weight"]) for r in out} == {0.0312}


def test_set_equal_weights_empty_tickers_keeps_holdings(spark):
    h = holdings_df(spark, [(1, 7, 0.5)])
    out = weights.set_equal_weights(spark.createDataFrame([], TICKERS), h).collect()
    assert [(r["ticker_id"], float(r["weight"])) for r in out] == [(7, 0.5)]


def test_splits_of_100(spark):
    s = spark.createDataFrame([(1, dt.date(2020, 1, 1) + dt.timedelta(days=i)) for i in range(100)],
                              "ticker_id long, price_date date")
    counts = {r["split"]: r["count"] for r in feat.with_splits(s).groupBy("split").count().collect()}
    assert counts == {"train": 72, "validation": 13, "test": 15}


def test_split_point_in_doubles(spark):
    s = spark.createDataFrame([(1, dt.date(2020, 1, 1) + dt.timedelta(days=i)) for i in range(90)],
                              "ticker_id long, price_date date")
    n_train = feat.with_splits(s, test_frac=0.3, val_frac=None).where("split = 'train'").count()
    assert n_train == int(90 * (1 - 0.3)) == 62


@pytest.mark.parametrize("n_dates,n_samples", [(27, 1), (26, 0)])
def test_sample_offsets(spark, n_dates, n_samples):
    closes = [100 + (i % 3) + i * 0.5 for i in range(n_dates)]
    prices = prices_df(spark, {1: closes})
    tickers = tickers_df(spark, ["S"])
    f = feat.feature_rows(prices, tickers)
    assert f.count() == n_dates - 1 - 4
    s = feat.sequences_from(f).collect()
    assert len(s) == n_samples
    if s:
        rows = f.orderBy("price_date").collect()
        assert s[0]["price_date"] == rows[20]["price_date"]
        assert [x[0] for x in s[0]["x"]] == [r["log_return"] for r in rows[:20]]
        assert s[0]["y"] == abs(rows[21]["log_return"])


def test_forecast_date_keeps_weekends(spark):
    fri = dt.date(2026, 8, 14)
    rows = spark.createDataFrame([(1, "S", fri, 0.1, 0.1, 0.1)],
                                 "ticker_id long, symbol string, price_date date, log_return double, "
                                 "rolling_vol double, volume_z double")
    assert rows.select(feat.next_date(rows).alias("d")).first()["d"] == dt.date(2026, 8, 15)


def test_volume_zscore_null_rules(spark):
    closes = [100 + math.sin(i) for i in range(12)]
    prices = prices_df(spark, {1: closes})
    prices = prices.withColumn("volume", F.when(F.dayofmonth("price_date") == 9, None).otherwise(F.col("volume")))
    f = feat.feature_rows(prices, tickers_df(spark, ["V"])).collect()
    # Constant volume has zero spread, so every z-score is null.
    assert all(r["volume_z"] is None for r in f)


def test_all_symbols_portfolio_holding_nothing_priced(spark, gap_case):
    prices, tickers, _ = gap_case
    h = holdings_df(spark, [(1, 1, 0.5), (1, 2, 0.5), (3, 99, 1.0)])
    rows = {r["portfolio_id"]: r for r in portfolio.risk_summary_all_symbols(h, tickers, prices).collect()}
    assert rows[3]["n_dates"] == 4 and rows[3]["var_95"] == 0 and rows[3]["sharpe_ratio"] is None
    assert round(rows[1]["sharpe_ratio"], 6) == 10.490203
