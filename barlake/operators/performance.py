"""Performance and risk of stored symbols: total return, peers, momentum portfolios, risk sheets."""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake import TABULAR_PROVIDER
from barlake.functions import time

#: Symbols of an exchange that are compared at once with as many others.
BLOCK = 500


def finite(value: str) -> Column:
    """Whether a number is there and neither NaN nor infinite."""
    return F.coalesce(F.abs(F.col(value)) < float("inf"), F.lit(False))


def total_return_index(latest: DataFrame, actions: DataFrame) -> DataFrame:
    """Each symbol's growth from 100 with dividends reinvested.

    ``latest`` is the output of ``deliveries.latest_delivery`` and ``actions`` that of
    ``deliveries.corporate_actions``.  Every dividend counts on the first day with a close from its
    own day on, so none is lost on a day without one; those up to the first row don't count.
    Windows hold one symbol's days and dividends, which the calendar bounds.
    """
    closes = latest.where((F.col("provider") == TABULAR_PROVIDER) & finite("close") & (F.col("close") > 0)).select("symbol", "day", "close")
    paid = actions.where("dividend > 0").select("symbol", "day", "dividend")
    events = closes.withColumn("dividend", F.lit(None).cast("double")).unionByName(paid.withColumn("close", F.lit(None).cast("double")))
    # A close sorts last on its day; counting those before an event numbers the row it belongs to.
    before = Window.partitionBy("symbol").orderBy("day", F.col("close").isNotNull()).rowsBetween(Window.unboundedPreceding, -1)
    rows = (
        events.withColumn("row", F.count("close").over(before)).groupBy("symbol", "row")
        .agg(F.max(F.when(F.col("close").isNotNull(), F.col("day"))).alias("day"), F.max("close").alias("close"), F.sum("dividend").alias("paid"))
        .where("close IS NOT NULL")
    )
    by_day = Window.partitionBy("symbol").orderBy("day")
    dividend = F.when(F.col("row") == 0, 0.0).otherwise(F.coalesce("paid", F.lit(0.0)))
    growth = F.coalesce((F.col("close") + F.col("dividend")) / F.lag("close").over(by_day), F.lit(100.0))
    return rows.withColumn("dividend", dividend).withColumn("growth", growth).select(
        "symbol", "day", "close", "dividend", F.product("growth").over(by_day).alias("tr_index")
    )


def correlations(own: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Days that every row of ``own`` shares with every row of ``other``, and their correlation there.

    Rows are series over the same days, NaN where there is no value.  The correlation is NaN where
    one side doesn't vary on the shared days.
    """
    here, there = ~np.isnan(own), ~np.isnan(other)
    # Values near 0 keep the sums exact enough; the shift doesn't change a correlation.
    x, y = (np.where(m, v - np.nanmean(v, axis=1, keepdims=True), 0.0) for v, m in ((own, here), (other, there)))
    m, n = here.astype(float), there.astype(float)
    days = m @ n.T
    sum_x, sum_y = x @ n.T, m @ y.T
    with np.errstate(divide="ignore", invalid="ignore"):
        var_x = (x * x) @ n.T - sum_x**2 / days
        var_y = m @ (y * y).T - sum_y**2 / days
        found = (x @ y.T - sum_x * sum_y / days) / np.sqrt(var_x * var_y)
        # Where little variance is left beside the sums, look at the values themselves.
        unsure = (var_x <= 1e-9 * ((x * x) @ n.T)) | (var_y <= 1e-9 * (m @ (y * y).T))
    for i, j in zip(*np.nonzero(unsure & (days > 1))):
        both = here[i] & there[j]
        a, b = own[i, both], other[j, both]
        found[i, j] = np.corrcoef(a, b)[0, 1] if np.ptp(a) > 0 and np.ptp(b) > 0 else np.nan
    return days.astype(np.int64), np.clip(found, -1.0, 1.0)


def _best(names: list[str], others: list[str], days: np.ndarray, corr: np.ndarray, least_days: int, peers: int) -> list[tuple]:
    """The best ``peers`` of each of ``names`` among ``others``, which are in code point order."""
    usable = (days >= least_days) & ~np.isnan(corr) & (np.array(names, object)[:, None] != np.array(others, object)[None, :])
    ranked = np.argsort(np.where(usable, -np.round(corr, 6), np.inf), axis=1, kind="stable")[:, :peers]
    return [(names[i], others[j], int(days[i, j]), float(corr[i, j])) for i in range(len(names)) for j in ranked[i] if usable[i, j]]


def correlated_peers(
    returns: DataFrame, tickers: DataFrame, first: str = "2025-01-01", last: str = "2025-12-31", least_days: int = 60, peers: int = 5,
    block: int = BLOCK,
) -> DataFrame:
    """For each symbol, the others on its exchange whose daily returns moved most closely with its own.

    ``returns`` is the output of ``series.daily_returns``.  The symbols of an exchange are dealt into
    blocks, and every two blocks meet in one task, which multiplies their matrices of returns and
    passes on only each symbol's best ``peers`` there.  A task holds two blocks, whatever the size
    of the exchange, and pairs are never written.
    """
    period = returns.where(F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date")) & finite("ret"))
    year = period.groupBy("symbol").agg(F.collect_list(F.struct(F.unix_date("day").alias("day"), "ret")).alias("year"))
    listed = year.join(tickers.where("exchange IS NOT NULL").select("symbol", "exchange").distinct(), "symbol")
    blocks = listed.groupBy("exchange").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    dealt = listed.join(blocks, "exchange").withColumn("block", F.pmod(F.xxhash64("symbol"), F.col("blocks")).cast("int"))
    meetings = dealt.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "exchange", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"), "block", "symbol", "year"
    )

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("symbol")
        symbols, block = table["symbol"].to_pylist(), table["block"].to_numpy()
        year = table["year"].combine_chunks()
        row, flat = year.value_parent_indices().to_numpy(), year.flatten()
        dates, day = np.unique(flat.field("day").to_numpy(), return_inverse=True)
        values = np.full((len(symbols), len(dates)), np.nan)
        values[row, day] = flat.field("ret").to_numpy()
        low, high = (block == table[side][0].as_py() for side in ("low", "high"))
        days, corr = correlations(values[low], values[high])
        names, others = list(compress(symbols, low)), list(compress(symbols, high))
        found = _best(names, others, days, corr, least_days, peers)
        if table["low"][0] != table["high"][0]:
            found += _best(others, names, days.T, corr.T, least_days, peers)
        columns = list(zip(*found)) or [[], [], [], []]
        kinds = {"symbol": pa.string(), "peer": pa.string(), "days": pa.int64(), "corr": pa.float64()}
        return pa.table({c: pa.array(v, k) for v, (c, k) in zip(columns, kinds.items())})

    best = meetings.groupBy("exchange", "low", "high").applyInArrow(compare, "symbol string, peer string, days bigint, corr double")
    ranks = Window.partitionBy("symbol").orderBy(F.round("corr", 6).desc(), "peer")
    return best.withColumn("rank", F.row_number().over(ranks)).where(F.col("rank") <= peers).select("symbol", "rank", "peer", "days", "corr")


def momentum_backtest(daily: DataFrame, tickers: DataFrame, portfolios: int = 5) -> DataFrame:
    """How portfolios of last year's losers (1) to winners did in the month after the next.

    ``daily`` is the output of ``series.daily_series``.  Stocks with closes 12 months ago, last month
    and this month are ranked by their growth up to last month and held during the next month.  A
    stock without a close in the held month earns nothing.  Ranks are counted from sums over a
    month's stocks, a window of one row for each stock.
    """
    stocks = tickers.where("asset_class = 'equity'").select("symbol").distinct()
    number = F.year("day") * 12 + F.month("day") - 1
    monthly = (
        daily.where(finite("close") & (F.col("close") > 0)).join(stocks, "symbol", "left_semi")
        .groupBy("symbol", number.alias("month")).agg(F.max_by("close", "day").alias("close"))
    )
    # Each close serves four ranking months: as the oldest, the last, the current and the held one.
    used = monthly.select("symbol", "close", F.inline(F.array(*[
        F.struct((F.col("month") + shift).alias("month"), F.lit(role).alias("role")) for shift, role in ((12, "old"), (1, "last"), (0, "now"), (-1, "held"))
    ])))
    ranked = used.groupBy("symbol", "month").pivot("role", ["old", "last", "now", "held"]).agg(F.first("close")).where(
        "old IS NOT NULL AND last IS NOT NULL AND now IS NOT NULL")
    in_month = Window.partitionBy("month")
    place = F.row_number().over(in_month.orderBy(F.col("last") / F.col("old"), "symbol"))
    held = ranked.select(
        (F.col("month") + 1).alias("month"), (1 + F.floor(portfolios * (place - 1) / F.count("*").over(in_month))).cast("int").alias("portfolio"),
        F.coalesce(F.col("held") / F.col("now") - 1, F.lit(0.0)).alias("earned"),
    )
    known = monthly.select("month").distinct()
    returns = held.join(known, "month", "left_semi").groupBy("month", "portfolio").agg(F.count("*").alias("stocks"), F.avg("earned").alias("ret"))
    so_far = Window.partitionBy("portfolio").orderBy("month")
    label = F.format_string("%04d-%02d", F.floor(F.col("month") / 12).cast("int"), (F.col("month") % 12 + 1).cast("int"))
    return returns.withColumn("growth", F.product(1 + F.col("ret")).over(so_far)).select(label.alias("month"), "portfolio", "stocks", "ret", "growth")


def risk_report(returns: DataFrame, tickers: DataFrame, first: str = "2025-01-01", last: str = "2025-12-31") -> DataFrame:
    """Volatility, deepest fall and beta of every symbol with two returns or more in a period.

    ``returns`` is the output of ``series.daily_returns``.  A symbol's market is the mean return of
    all other symbols of its exchange, from each day's sum and count without the symbol itself.
    """
    period = returns.where(F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    by_day = Window.partitionBy("symbol").orderBy("day")
    priced = period.where(finite("close") & (F.col("close") > 0)).select("symbol", "day", (1 - F.col("close") / F.max("close").over(by_day)).alias("fall"))
    falls = priced.groupBy("symbol").agg(F.max("fall").alias("max_drawdown"), F.max_by("day", F.struct("fall", -F.unix_date("day"))).alias("trough"))
    moved = period.where(finite("ret")).select("symbol", "day", "ret")
    spread = moved.groupBy("symbol").agg(F.count("*").alias("days"), (F.stddev_samp("ret") * F.sqrt(F.lit(252.0))).alias("volatility")).where("days >= 2")
    listed = moved.join(tickers.where("exchange IS NOT NULL").select("symbol", "exchange").distinct(), "symbol")
    market = listed.groupBy("exchange", "day").agg(F.sum("ret").alias("total"), F.count("*").alias("number"))
    beside = listed.join(market.where("number > 1"), ["exchange", "day"]).withColumn(
        "market", (F.col("total") - F.col("ret")) / (F.col("number") - 1))
    level = F.round("market", 12)
    betas = beside.groupBy("symbol").agg(
        F.when((F.count("*") >= 2) & (F.min(level) < F.max(level)), F.covar_samp("ret", "market") / F.var_samp("market")).alias("beta"))
    return spread.join(falls, "symbol", "left").join(betas, "symbol", "left").select(
        "symbol", "days", "volatility", F.coalesce("max_drawdown", F.lit(0.0)).alias("max_drawdown"),
        F.when(F.col("max_drawdown") > 0, F.col("trough")).alias("trough_day"), "beta",
    )
