"""Column expressions shared by the operators. All are built-in Spark expressions."""

from __future__ import annotations

import math
import statistics

from pyspark.sql import Column
from pyspark.sql import functions as F

# Normal quantile at 5%: parametric VaR 95 is mean + Z_95 * sd, a loss being negative.
Z_95 = statistics.NormalDist().inv_cdf(0.05)
TRADING_DAYS = 252
RISK_FREE_RATE = 0.04


def finite_double(text: Column) -> Column:
    """Text read as a double; empty, unparsable, NaN and infinite values become null."""
    d = text.try_cast("double")
    return F.when(~F.isnan(d) & (F.abs(d) != F.lit(math.inf)), d)


def truncated_long(text: Column) -> Column:
    """Text read as a number and truncated toward zero ('1200.0' gives 1200); null if not finite."""
    return finite_double(text).try_cast("long")


def decimal_price(text: Column) -> Column:
    """Decimal text rounded half away from zero to 4 places as decimal(12,4).

    The text is read exactly as a decimal with 30 fractional digits, so no binary rounding
    happens before the 4-place rounding; values of 10^8 or more do not fit and become null.
    """
    exact = text.try_cast("decimal(38,30)")
    return F.round(exact, 4).try_cast("decimal(12,4)")


def log_ratio(num: Column, den: Column) -> Column:
    """ln(num / den) when both are above 0, else null (zero or missing prices give no return)."""
    ok = (num > 0) & (den > 0)
    return F.when(ok, F.log(num.cast("double") / den.cast("double")))


def file_stem(path: Column) -> Column:
    """The file name of a path without its '.csv' suffix, exactly as written."""
    name = F.regexp_extract(path, r"([^/]*)$", 1)
    return F.regexp_replace(name, r"\.csv$", "")


def iso_date(text: Column) -> Column:
    """Strict yyyy-mm-dd text to a date; anything else is null."""
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(text, "yyyy-MM-dd"))


def sharpe(mean_excess: Column, sd_excess: Column, periods: int = TRADING_DAYS) -> Column:
    """Annualised Sharpe ratio, null when the standard deviation is 0 or null."""
    return F.when(sd_excess != 0, mean_excess / sd_excess * F.lit(math.sqrt(periods)))


def daily_rate(annual_rate: float, periods: int = TRADING_DAYS) -> float:
    return annual_rate / periods
