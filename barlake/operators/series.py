"""Calendar analytics over stored bars.

``daily_series`` keys every stored bar by its trading day and keeps one bar per symbol
and day; everything calendar-based builds on it.  Because a symbol has at most one row
per trading day there, per-symbol windows over it are bounded by the calendar (about 260
rows a year) however many copies the lake holds, so even the heaviest symbol fits one task.

Numbering all stored rows of a symbol (``sort_bars``) is not bounded that way; it counts
copies map-side, turns per-month counts into offsets and expands copies in chunks, so no
task ever holds a whole symbol or a whole group of copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions import measures, time

BAR = ["open", "high", "low", "close", "volume"]


def daily_series(lake: DataFrame) -> DataFrame:
    """One row per symbol and trading day: the stored row with the greatest timestamp,
    then greatest close (nulls last), then greatest volume."""
    best = lake.groupBy("symbol", time.trading_day("timestamp").alias("day")).agg(
        F.max(F.struct("timestamp", "close", "volume", "open", "high", "low")).alias("b")
    )
    return best.select("symbol", "day", *[F.col(f"b.{c}").alias(c) for c in ["timestamp"] + BAR])


def daily_returns(daily: DataFrame) -> DataFrame:
    """Close-to-close return on every day with a close; missing days are skipped, not filled."""
    d = daily.where(F.col("close").isNotNull())
    w = Window.partitionBy("symbol").orderBy("day")
    prev = F.lag("close").over(w)
    return d.select(
        "symbol", "day", "close", prev.alias("prev_close"),
    ).withColumn(
        "ret",
        F.when(F.col("prev_close").isNotNull() & (F.col("prev_close") != 0),
               F.col("close") / F.col("prev_close") - 1),
    )


def moving_average(daily: DataFrame, n: int = 20) -> DataFrame:
    """Simple moving average of the last ``n`` closes (rows, not calendar days)."""
    d = daily.where(F.col("close").isNotNull())
    w = Window.partitionBy("symbol").orderBy("day").rowsBetween(-(n - 1), 0)
    return d.select(
        "symbol", "day", "close",
        F.when(F.count("close").over(w) >= n, F.avg("close").over(w)).alias(f"sma{n}"),
    )


def _rollup(daily: DataFrame, period_col, period_name: str) -> DataFrame:
    clean = daily.select(
        "symbol", "day", period_col.alias(period_name),
        *[measures.nan_to_null(c).alias(c) for c in ["open", "high", "low", "close"]],
        "volume",
    )
    return clean.groupBy("symbol", period_name).agg(
        F.min_by("open", "day").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "day").alias("close"),
        F.sum("volume").cast("long").alias("volume"),
        F.count(F.lit(1)).alias("days"),
    )


def monthly_bars(daily: DataFrame) -> DataFrame:
    """Calendar-month bars (``YYYY-MM``) from daily bars."""
    return _rollup(daily, time.date_month_label("day"), "month")


def weekly_bars(daily: DataFrame) -> DataFrame:
    """Monday-to-Sunday week bars, keyed by the Monday on or before each trading day."""
    return _rollup(daily, F.date_trunc("week", F.col("day")).cast("date"), "week_start")


def calendar_gaps(lake: DataFrame) -> DataFrame:
    """Weekdays with no stored bar between each symbol's first and last trading day.

    Holidays are listed too, as no trading calendar is known.  The calendar is generated
    per symbol (bounded by its date span) and anti-joined with the days present.
    """
    days = lake.select("symbol", time.trading_day("timestamp").alias("day")).distinct()
    span = days.groupBy("symbol").agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    cal = span.where(F.col("lo") < F.col("hi")).select(
        "symbol", F.explode(F.sequence("lo", "hi")).alias("day"))
    weekdays = cal.where(F.dayofweek("day").between(2, 6))
    return weekdays.join(days, ["symbol", "day"], "left_anti")


def stale_symbols(tickers: DataFrame, lake: DataFrame, as_of: str = "2026-01-01", max_lag_days: int = 14) -> DataFrame:
    """Universe symbols whose latest stored trading day is over ``max_lag_days`` before ``as_of``,
    or that were never stored."""
    latest = lake.groupBy("symbol").agg(F.max(time.trading_day("timestamp")).alias("latest_day"))
    t = tickers.select("symbol").join(latest, "symbol", "left")
    behind = F.datediff(F.lit(as_of).cast("date"), F.col("latest_day"))
    return t.where(F.col("latest_day").isNull() | (behind > max_lag_days)).select(
        "symbol", "latest_day", behind.cast("int").alias("days_behind"))


# --------------------------------------------------------------------------------------
# Row numbering
# --------------------------------------------------------------------------------------

def _ordering():
    return [F.col("timestamp").asc_nulls_last()] + [F.col(c).asc_nulls_last() for c in BAR]


COPY_CHUNK = 100_000


def sort_bars(lake: DataFrame, chunk: int = COPY_CHUNK) -> DataFrame:
    """Number every stored row of each symbol from 0 in time order, without gaps.

    Order: timestamp ascending (nulls last), ties by open, high, low, close, volume
    ascending with nulls last; rows tied on all of these are identical.

    No task ever holds a whole symbol or a whole group of copies:

    1. identical rows are counted (combined map-side), so copies cost one row each;
    2. distinct rows are bucketed by UTC month; per-bucket copy counts become running
       offsets (one row per symbol and month), and each distinct row gets the offset of
       its first copy from a window over its own symbol-month;
    3. each distinct row is expanded back into its copies in chunks of ``chunk`` numbers,
       and the chunks are spread over tasks before the final expansion.
    """
    cols = lake.columns
    copies = lake.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    bucket = F.coalesce(time.unix_day("timestamp") - F.dayofmonth(time.utc_date("timestamp")) + 1,
                        F.lit(2**31 - 1))
    b = copies.withColumn("_bucket", bucket)
    per_bucket = b.groupBy("symbol", "_bucket").agg(F.sum("_copies").alias("_n"))
    earlier = Window.partitionBy("symbol").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    before = Window.partitionBy("symbol", "_bucket").orderBy(*_ordering()).rowsBetween(Window.unboundedPreceding, -1)
    first = b.withColumn("_within", F.coalesce(F.sum("_copies").over(before), F.lit(0))).join(
        offsets.select("symbol", "_bucket", "_offset"), ["symbol", "_bucket"])
    first = first.withColumn("_start", F.col("_offset") + F.col("_within"))
    pieces = first.withColumn(
        "_piece", F.explode(F.sequence(F.lit(0), F.floor((F.col("_copies") - 1) / chunk).cast("long"))))
    lo = F.col("_start") + F.col("_piece") * chunk
    hi = F.least(F.col("_start") + F.col("_copies"), lo + chunk) - 1
    spread = pieces.select(*cols, lo.alias("_lo"), hi.alias("_hi")).repartition("symbol", "_lo")
    return spread.select(*cols, F.explode(F.sequence("_lo", "_hi")).alias("seq"))


def latest_bars(lake: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` highest-``seq`` rows of every symbol (``recent`` = 1 for the newest).

    A row-number filter lets Spark keep only ``n`` rows per symbol in each partition
    before the shuffle, so the heaviest symbol costs ``n`` rows per task.
    """
    order = [F.col("timestamp").desc_nulls_first()] + [F.col(c).desc_nulls_first() for c in BAR]
    w = Window.partitionBy("symbol").orderBy(*order)
    return lake.withColumn("recent", F.row_number().over(w)).where(F.col("recent") <= n)
