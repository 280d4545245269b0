"""Cheap estimates over very large tables.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles use Spark's
mergeable percentile sketch (``percentile_approx``); both aggregate partially on every
map task, so the shuffle carries one small sketch per group and task instead of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.functions import time

# Relative standard deviation for HyperLogLog++; 5% bounds sit at five standard errors.
DISTINCT_RSD = 0.01
# Accuracy of percentile_approx: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_symbols_per_month(lake: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated number of distinct symbols with a stored bar in each UTC month (``YYYY-MM``)."""
    return lake.groupBy(time.utc_month_label("timestamp").alias("month")).agg(
        F.approx_count_distinct("symbol", rsd).cast("double").alias("symbols"))


def approx_distinct_days(history: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct trading days each symbol text's deliveries covered (parseable dates)."""
    ts = time.parse_utc("date")
    return history.where(ts.isNotNull()).groupBy("symbol").agg(
        F.approx_count_distinct(time.trading_day(ts), rsd).cast("double").alias("days"))


def approx_return_quantiles(returns: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Estimated 5th, 50th and 95th percentile of each symbol's daily returns."""
    r = returns.where(F.col("ret").isNotNull())
    q = r.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("ret", [0.05, 0.5, 0.95], accuracy).alias("q"),
    )
    return q.select("symbol", F.col("n").cast("long"),
                    F.col("q")[0].alias("p05"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p95"))


def approx_heavy_symbols(history: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Symbols holding at least ``min_share`` of all landed tabular lines.

    Per-symbol counts are combined on the map side, so the shuffle carries one row per
    symbol and task; the total is a one-row aggregate read to the driver.  The shares are
    exact, which is as cheap as a frequency sketch here and never misses a heavy symbol.
    """
    counts = history.groupBy("symbol").agg(F.count(F.lit(1)).alias("n"))
    total = history.agg(F.count(F.lit(1)).alias("t")).collect()[0]["t"]
    if not total:
        return counts.select("symbol", F.lit(0.0).alias("share")).limit(0)
    share = F.col("n") / F.lit(float(total))
    return counts.where(share >= min_share).select("symbol", share.alias("share"))
