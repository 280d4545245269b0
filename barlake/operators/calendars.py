"""Trading calendars learnt from the stored lake: gaps to request again, and exchange holidays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake import TABULAR_PROVIDER
from barlake.functions import time
from barlake.operators import series


def weekday_number(day: str) -> Column:
    """Consecutive numbers for Monday to Friday, so that a Friday's successor is the Monday after it."""
    since_monday = F.unix_date(day) + 3  # 1970-01-01 was a Thursday
    return F.floor(since_monday / 7) * 5 + F.pmod(since_monday, F.lit(7))


def lake_gap_requests(lake: DataFrame) -> DataFrame:
    """The requests that would fill the weekday gaps of each stored history, one row per gap.

    Missing days with consecutive weekday numbers form one gap; ``end`` is exclusive.  Windows hold
    the missing days of one symbol, which its calendar bounds.
    """
    by_day = Window.partitionBy("symbol").orderBy("day")
    missing = series.calendar_gaps(lake).withColumn("gap", weekday_number("day") - F.row_number().over(by_day))
    return missing.groupBy("symbol", "gap").agg(
        F.min("day").alias("start"), F.date_add(F.max("day"), 1).alias("end"), F.count("*").cast("int").alias("days")
    ).select("symbol", F.lit(TABULAR_PROVIDER).alias("provider"), "start", "end", "days")


def exchange_holidays(lake: DataFrame, tickers: DataFrame, least_active: int = 3, share: float = 0.5) -> DataFrame:
    """Weekdays on which fewer than ``share`` of an exchange's active symbols have a stored row.

    A symbol is active from its first to its last trading day.  Starts and ends are counted per
    exchange and date and summed up along the calendar, so symbols aren't repeated for every day.
    Dates with fewer than ``least_active`` active symbols are left out; one without any row counts.
    """
    listed = tickers.where("exchange IS NOT NULL").select("symbol", "exchange").distinct()
    days = lake.select("symbol", time.trading_day("timestamp").alias("day")).distinct().join(listed, "symbol")
    spans = days.groupBy("exchange", "symbol").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    steps = (
        spans.select("exchange", F.inline(F.array(
            F.struct(F.col("first").alias("day"), F.lit(1).alias("step")), F.struct(F.date_add("last", 1).alias("day"), F.lit(-1).alias("step")),
        ))).groupBy("exchange", "day").agg(F.sum("step").alias("step"))
    )
    calendar = spans.groupBy("exchange").agg(F.sequence(F.min("first"), F.max("last")).alias("days")).select("exchange", F.explode("days").alias("day"))
    so_far = Window.partitionBy("exchange").orderBy("day")
    active = calendar.join(steps, ["exchange", "day"], "left").withColumn("active", F.sum(F.coalesce("step", F.lit(0))).over(so_far))
    traded = days.groupBy("exchange", "day").agg(F.count("*").alias("traded"))
    return (
        active.join(traded, ["exchange", "day"], "left").withColumn("traded", F.coalesce("traded", F.lit(0)))
        .where(F.dayofweek("day").between(2, 6) & (F.col("active") >= least_active) & (F.col("traded") < F.col("active") * share))
        .select("exchange", "day", F.col("active").cast("long"), F.col("traded").cast("long"))
    )
