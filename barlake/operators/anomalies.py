"""Bad-tick scoring: how unusual each stored bar is against its own symbol's history.

The model per symbol is robust and cheap to learn at scale: the median and the median
absolute deviation (MAD) of its daily log returns and of its log intraday range, both
from mergeable percentile sketches.  A bar's score is the larger of its two robust
z-scores; a bar with a non-positive or missing price where a positive one is expected
scores as infinitely unusual.  Bars with ``score >= threshold`` are flagged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions import time
from barlake.operators import series

# Scale that turns a MAD into a standard deviation for normally distributed data.
MAD_TO_SIGMA = 1.4826
DEFAULT_THRESHOLD = 8.0
# Least standard deviation assumed, so that a symbol which rarely moves isn't flagged for one tick.
LEAST_SIGMA = 0.001


def _robust_z(x, med, mad):
    return F.abs(x - med) / F.greatest(mad * F.lit(MAD_TO_SIGMA), F.lit(LEAST_SIGMA))


def _features(bars: DataFrame) -> DataFrame:
    """Bars with their log return since ``prev_close`` and their log intraday range."""
    close, high, low = F.col("close"), F.col("high"), F.col("low")
    return bars.withColumns({
        "log_return": F.when((close > 0) & (F.col("prev_close") > 0), F.log(close / F.col("prev_close"))),
        "log_range": F.when((close > 0) & (low > 0) & (high >= low), F.log(high / low)),
    })


def bar_anomaly_scores(lake: DataFrame, threshold: float = DEFAULT_THRESHOLD,
                       accuracy: int = 10_000) -> DataFrame:
    """Score every stored row; columns: symbol, day, timestamp, close, log_return,
    log_range, score, flagged.

    The model is learned from one bar per trading day.  A row's return is measured from the
    last positive close of an earlier day, so of two bars stored for a day each is judged.
    """
    until_yesterday = Window.partitionBy("symbol").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    last_close = F.last(F.when(F.col("close") > 0, F.col("close")), ignorenulls=True).over(until_yesterday)
    daily = _features(series.daily_series(lake).withColumn("prev_close", last_close))
    centre = daily.groupBy("symbol").agg(
        F.percentile_approx("log_return", 0.5, accuracy).alias("r_med"),
        F.percentile_approx("log_range", 0.5, accuracy).alias("g_med"),
    )
    model = daily.join(centre, "symbol").groupBy("symbol", "r_med", "g_med").agg(
        F.percentile_approx(F.abs(F.col("log_return") - F.col("r_med")), 0.5, accuracy).alias("r_mad"),
        F.percentile_approx(F.abs(F.col("log_range") - F.col("g_med")), 0.5, accuracy).alias("g_mad"),
    )
    stored = lake.withColumn("day", time.trading_day("timestamp"))
    rows = _features(stored.join(daily.select("symbol", "day", "prev_close"), ["symbol", "day"], "left"))
    positive = (F.col("close") > 0) & (F.col("high") > 0) & (F.col("low") > 0)
    scored = rows.join(model, "symbol", "left").withColumn(
        "score",
        F.when(~F.coalesce(positive, F.lit(False)), F.lit(float("inf"))).otherwise(
            F.greatest(
                F.coalesce(_robust_z(F.col("log_return"), F.col("r_med"), F.col("r_mad")), F.lit(0.0)),
                F.coalesce(_robust_z(F.col("log_range"), F.col("g_med"), F.col("g_mad")), F.lit(0.0)),
            )
        ),
    )
    return scored.select(
        "symbol", "day", "timestamp", "close", "log_return", "log_range", "score",
        (F.col("score") >= threshold).alias("flagged"),
    )
